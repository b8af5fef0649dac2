"""Spend-side reports: all-time campaign spend, clicks next to spend, platform
reconciliation and day-over-baseline anomalies."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def campaign_spend(feeds: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """All-time spend per source and campaign within each feed; identical rows
    of different feeds are kept once (a distinct union)."""
    out = None
    for _, feed in feeds:
        part = (feed.groupBy("utm_source", "utm_campaign")
                .agg(F.sum("daily_spent").cast("long").alias("daily_spent")))
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def campaign_clicks_and_spend(clicks: DataFrame, spend: DataFrame) -> DataFrame:
    """Spend rows next to the clicks of the same source and campaign; NULL tags
    never match and a campaign with two spend rows repeats its clicks."""
    return (spend.join(clicks, ["utm_source", "utm_campaign"])
            .select("utm_source", "utm_campaign", "daily_spent", "count_click"))


def order_clicks_and_spend(df: DataFrame) -> DataFrame:
    """Dashboard order: source ascending, then spend descending."""
    return df.orderBy(F.col("utm_source").asc_nulls_last(), F.col("daily_spent").desc_nulls_first())


def spend_by_campaign_daily(feeds: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Platform-side spend per feed, campaign id and day with distinct ads and
    campaign names, for reconciling budgets with the platforms."""
    out = None
    for name, feed in feeds:
        part = (feed.groupBy(F.lit(name).alias("feed"), "campaign_id", "campaign_date")
                .agg(F.sum("daily_spent").cast("long").alias("spend"),
                     F.count_distinct("ad_id").alias("ads"),
                     F.count_distinct("campaign_name").alias("campaign_names")))
        out = part if out is None else out.unionByName(part)
    return out


def spend_anomalies(feeds: Iterable[tuple[str, DataFrame]], lookback_days: int = 14,
                    threshold: float = 3.0) -> DataFrame:
    """Campaign days whose spend departs from the previous ``lookback_days``.

    Daily spend per (source, campaign) over both feeds is densified between the
    series' first and last day with zeros, then compared with the mean and
    population standard deviation of the preceding days.  Windows run over one
    row per campaign and day, so they are bounded by the calendar.
    """
    stacked = None
    for _, feed in feeds:
        part = feed.select("utm_source", "utm_campaign", "campaign_date", "daily_spent")
        stacked = part if stacked is None else stacked.unionByName(part)
    daily = (stacked.groupBy("utm_source", "utm_campaign", "campaign_date")
             .agg(F.sum("daily_spent").alias("_s")))
    span = (daily.groupBy("utm_source", "utm_campaign")
            .agg(F.min("campaign_date").alias("_lo"), F.max("campaign_date").alias("_hi")))
    days = span.select("utm_source", "utm_campaign",
                       F.explode(F.sequence("_lo", "_hi")).alias("campaign_date"))
    keyed = daily.select(F.col("utm_source").alias("_src"), F.col("utm_campaign").alias("_camp"),
                         F.col("campaign_date").alias("_day"), "_s")
    on = (days["utm_source"].eqNullSafe(keyed["_src"]) & days["utm_campaign"].eqNullSafe(keyed["_camp"])
          & (days["campaign_date"] == keyed["_day"]))
    series = (days.join(keyed, on, "left")
              .select("utm_source", "utm_campaign", "campaign_date",
                      F.coalesce(F.col("_s"), F.lit(0)).cast("long").alias("spend")))
    w = (Window.partitionBy("utm_source", "utm_campaign").orderBy("campaign_date")
         .rowsBetween(-lookback_days, -1))
    stats = (series.withColumn("_n", F.count(F.lit(1)).over(w))
             .withColumn("baseline_mean", F.avg("spend").over(w))
             .withColumn("_sd", F.stddev_pop("spend").over(w)))
    z = F.when(F.col("_sd") != 0, (F.col("spend") - F.col("baseline_mean")) / F.col("_sd"))
    return (stats.where(F.col("_n") == lookback_days)
            .withColumn("z_score", z)
            .where((F.abs(F.col("z_score")) > threshold)
                   | ((F.col("_sd") == 0) & (F.col("spend") != F.col("baseline_mean"))))
            .select("utm_source", "utm_campaign", F.col("campaign_date").alias("visit_date"),
                    "spend", "baseline_mean", "z_score"))
