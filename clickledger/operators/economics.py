"""Channel economics over the campaign mart: conversion, payback, unit costs.

Every ratio is a ratio of sums, computed in exact integer arithmetic and
rounded once, half away from zero (see ``rounded_ratio``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.columns import monday_of, rounded_ratio, week_block_text



def _conversion(mart: DataFrame, keys: list[str]) -> DataFrame:
    sums = [F.sum("leads_count").alias("_l"), F.sum("visitors_count").alias("_v"),
            F.sum("purchases_count").alias("_p")]
    agg = mart.groupBy(*keys).agg(*sums) if keys else mart.agg(*sums)
    v2l = rounded_ratio(F.col("_l") * 100, F.col("_v"))
    l2p = F.when(F.coalesce(F.col("_l"), F.lit(0)) == 0, F.lit(0.0)).otherwise(
        rounded_ratio(F.col("_p") * 100, F.col("_l")))
    return (agg.where(F.col("_v").isNotNull() & (v2l != 0))
            .select(*keys, v2l.alias("visitor_from_lead"), l2p.alias("lead_from_paid")))


def funnel_conversion(mart: DataFrame) -> DataFrame:
    """Overall visitor-to-lead and lead-to-purchase percentages; no row when the
    mart is empty or the first rounds to 0."""
    return _conversion(mart, [])


def funnel_conversion_by_source(mart: DataFrame) -> DataFrame:
    """The same per source, dropping sources whose first rate rounds to 0."""
    return _conversion(mart, ["utm_source"])


def weekly_spend_by_source(mart: DataFrame) -> DataFrame:
    """Attributed spend per seven-day block of the year and source, where > 0."""
    return (mart.groupBy(week_block_text("visit_date").alias("weekpart"), "utm_source")
            .agg(F.sum("total_cost").cast("long").alias("total_cost"))
            .where(F.col("total_cost") > 0)
            .select("weekpart", "total_cost", "utm_source"))


def channel_payback(mart: DataFrame) -> DataFrame:
    """Cost, revenue and revenue minus cost per source with cost or revenue."""
    return (mart.groupBy("utm_source")
            .agg(F.sum(F.coalesce("total_cost", F.lit(0))).cast("long").alias("total_cost"),
                 F.sum(F.coalesce("revenue", F.lit(0))).cast("long").alias("total_revenue"),
                 F.sum("total_cost").alias("_c"), F.sum("revenue").alias("_r"))
            .where((F.col("_c") > 0) | (F.col("_r") > 0))
            .select("utm_source", "total_cost", "total_revenue",
                    (F.col("total_revenue") - F.col("total_cost")).alias("payback")))


def _unit_economics(mart: DataFrame, keys: list[str]) -> DataFrame:
    agg = (mart.groupBy(*keys)
           .agg(F.sum("total_cost").alias("_pos"),
                F.sum(F.coalesce("total_cost", F.lit(0))).alias("_c"),
                F.sum(F.coalesce("revenue", F.lit(0))).alias("_r"),
                F.sum("visitors_count").alias("_v"), F.sum("leads_count").alias("_l"),
                F.sum("purchases_count").alias("_p"))
           .where(F.col("_pos") > 0))
    return agg.select(*keys,
                      rounded_ratio(F.col("_c"), F.col("_v")).alias("cpu"),
                      rounded_ratio(F.col("_c"), F.col("_l")).alias("cpl"),
                      rounded_ratio(F.col("_c"), F.col("_p")).alias("cppu"),
                      rounded_ratio((F.col("_r") - F.col("_c")) * 100, F.col("_c")).alias("roi"))


def unit_economics(mart: DataFrame) -> DataFrame:
    """Cost per visitor, lead and purchase and ROI per source with spend."""
    return _unit_economics(mart, ["utm_source"])


def unit_economics_weekly(mart: DataFrame) -> DataFrame:
    """Unit economics per source and Monday-based week of the visit day."""
    dated = mart.where(F.col("visit_date").isNotNull()).withColumn("week", monday_of("visit_date"))
    return _unit_economics(dated, ["utm_source", "week"])


def cumulative_payback_by_source(mart: DataFrame) -> DataFrame:
    """Running cost, revenue and payback per source by visit day.

    The window runs over one row per (source, day), so its partitions are
    bounded by the calendar, not by traffic.
    """
    daily = (mart.where(F.col("visit_date").isNotNull())
             .groupBy("utm_source", "visit_date")
             .agg(F.sum(F.coalesce("total_cost", F.lit(0))).alias("_c"),
                  F.sum(F.coalesce("revenue", F.lit(0))).alias("_r")))
    w = Window.partitionBy("utm_source").orderBy("visit_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("utm_source", "visit_date",
                        F.sum("_c").over(w).cast("long").alias("cum_cost"),
                        F.sum("_r").over(w).cast("long").alias("cum_revenue")) \
        .withColumn("cum_payback", F.col("cum_revenue") - F.col("cum_cost"))
