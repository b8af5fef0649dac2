"""Multi-touch attribution jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import multitouch as MT
from clickledger.sources.tables import Tables


def linear_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads and revenue split equally over each lead's paid touches."""
    t = Tables(spark, tables_dir)
    return MT.linear_attribution(t.sessions, t.leads)


def time_decay_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads and revenue split with a seven-day half-life."""
    t = Tables(spark, tables_dir)
    return MT.time_decay_attribution(t.sessions, t.leads)


def position_based_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """40% to first and last touch, 20% shared in between."""
    t = Tables(spark, tables_dir)
    return MT.position_based_attribution(t.sessions, t.leads)


def attribution_model_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads per source under last touch, first touch and linear."""
    t = Tables(spark, tables_dir)
    return MT.attribution_model_comparison(t.sessions, t.leads)


def assisted_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed and assisted leads per source."""
    t = Tables(spark, tables_dir)
    return MT.assisted_conversions(t.sessions, t.leads)


def conversion_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source path of every lead."""
    t = Tables(spark, tables_dir)
    return MT.conversion_paths(t.sessions, t.leads)


def conversion_path_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads, purchases and revenue per source path."""
    t = Tables(spark, tables_dir)
    return MT.conversion_path_counts(t.sessions, t.leads)


def markov_chain_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads per source by the conversions lost without it."""
    t = Tables(spark, tables_dir)
    return MT.markov_chain_attribution(t.sessions, t.leads)


def shapley_channel_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads per source by Shapley values over the sources of each journey."""
    t = Tables(spark, tables_dir)
    return MT.shapley_channel_attribution(t.sessions, t.leads)
