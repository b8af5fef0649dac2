"""Ingest jobs: validated, de-duplicated copies of the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import ingest
from clickledger.session import new_work_dir
from clickledger.sources.sinks import store_table
from clickledger.sources.tables import Tables


def store_visits(sessions: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write valid visits by visit day, and the others with the reason.

    They replace ``tables/sessions_ingest`` and ``quarantine/sessions`` under
    ``out_dir``.  Returns both stored tables.
    """
    return (store_table(ingest.clean_sessions(sessions), f"{out_dir}/tables/sessions_ingest", ["visit_day"]),
            store_table(ingest.quarantined_sessions(sessions), f"{out_dir}/quarantine/sessions"))


def store_ad_spend(feeds: list[tuple[str, DataFrame]], out_dir: str) -> tuple[DataFrame, DataFrame]:
    """The same for the spend feeds: ``tables/ad_spend_ingest`` by day, and ``quarantine/ad_spend``."""
    return (store_table(ingest.clean_ad_spend(feeds), f"{out_dir}/tables/ad_spend_ingest", ["campaign_date"]),
            store_table(ingest.quarantined_ad_spend(feeds), f"{out_dir}/quarantine/ad_spend"))


def sessions_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valid, distinct visit rows with their visit day, stored under ``out_dir``."""
    return store_visits(Tables(spark, tables_dir).sessions, out_dir or new_work_dir(spark, "sessions_ingest"))[0]


def ad_spend_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Both spend feeds stacked with the feed name, valid and distinct, stored under ``out_dir``."""
    return store_ad_spend(Tables(spark, tables_dir).ad_feeds(), out_dir or new_work_dir(spark, "ad_spend_ingest"))[0]
