"""Validation and de-duplication of raw inputs before they reach the reports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import day_of

# Visits stamped before this instant come from broken clocks.
EARLIEST_VALID_VISIT = "2000-01-01 00:00:00"


def session_problem(visit_date: str = "visit_date", loaded_at: str = "loaded_at") -> F.Column:
    """Why a visit row is invalid, or NULL for a valid row."""
    v, ld = F.col(visit_date), F.col(loaded_at)
    return (F.when(v.isNull(), "null_visit_date")
            .when(v < F.lit(EARLIEST_VALID_VISIT).cast("timestamp_ntz"), "visit_before_2000")
            .when(v > ld, "visit_after_load"))


def clean_sessions(sessions: DataFrame) -> DataFrame:
    """Valid visit rows, each distinct row once, with ``visit_day``; values are
    kept exactly as delivered."""
    return (sessions.where(session_problem().isNull())
            .distinct()
            .withColumn("visit_day", day_of("visit_date")))


def quarantined_sessions(sessions: DataFrame) -> DataFrame:
    """Invalid visit rows with the reason."""
    return sessions.withColumn("reason", session_problem()).where(F.col("reason").isNotNull())


def stacked_spend(feeds: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """All feeds with their feed name in front."""
    out = None
    for name, feed in feeds:
        part = feed.select(F.lit(name).alias("feed"), *feed.columns)
        out = part if out is None else out.unionByName(part)
    return out


def clean_ad_spend(feeds: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Distinct valid spend rows per feed; negative spend is invalid, NULL kept.

    Distinctness includes the feed, so a row delivered by both platforms stays
    twice, once per feed, while rows repeated within a feed collapse.
    """
    return stacked_spend(feeds).where(F.col("daily_spent").isNull() | (F.col("daily_spent") >= 0)).distinct()


def quarantined_ad_spend(feeds: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Spend rows with negative spend, with the reason."""
    return (stacked_spend(feeds).where(F.col("daily_spent") < 0)
            .withColumn("reason", F.lit("negative_spend")))
