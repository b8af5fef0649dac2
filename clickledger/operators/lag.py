"""Time from the last ad click to lead creation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import epoch_micros, interval_hours, micros_to_interval
from clickledger.operators.quantiles import approx_quantiles, discrete_percentile

HOUR_MICROS = 3_600_000_000


def _lag_micros(clicks: DataFrame) -> DataFrame:
    return clicks.where(F.col("lead_id").isNotNull()).withColumn(
        "_lag", epoch_micros("created_at") - epoch_micros("visit_date"))


def lead_lag_percentile(clicks: DataFrame, p: float = 0.9) -> DataFrame:
    """The ceil(p * n)-th smallest click-to-lead time over visitors with a lead,
    as a day-to-second interval.  Always one row; NULL when n is 0."""
    pct = discrete_percentile(_lag_micros(clicks), "_lag", p, [], HOUR_MICROS, out="_p")
    one = clicks.sparkSession.range(1).select(F.lit(1).alias("_one"))
    return (one.join(pct.withColumn("_one", F.lit(1)), "_one", "left")
            .select(micros_to_interval(F.col("_p")).alias("percent_90_leads")))


def lead_lag_percentile_by_source(clicks: DataFrame, p: float = 0.9) -> DataFrame:
    """The same per source of the winning click; NULL for a source whose
    visitors have no lead."""
    sources = clicks.select("utm_source").distinct()
    pct = discrete_percentile(_lag_micros(clicks), "_lag", p, ["utm_source"], HOUR_MICROS, out="_p")
    return (sources.join(pct, sources["utm_source"].eqNullSafe(pct["utm_source"]), "left")
            .select(sources["utm_source"], micros_to_interval(F.col("_p")).alias("percent_90_leads")))


def approx_lead_lag_quantiles(clicks: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of the lag in hours per
    source, with the exact number of lags."""
    lags = clicks.where(F.col("lead_id").isNotNull()).withColumn(
        "_h", interval_hours(F.col("created_at") - F.col("visit_date")))
    return approx_quantiles(lags, "_h", [0.5, 0.9, 0.99], ["utm_source"],
                            ["p50_hours", "p90_hours", "p99_hours"], accuracy)
