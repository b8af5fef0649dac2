"""Model-based jobs: propensity scores and the lead forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import models, returning
from clickledger.sources.tables import Tables


def visitor_lead_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of leaving a lead for every visitor."""
    t = Tables(spark, tables_dir)
    return models.visitor_lead_propensity(t.sessions, t.leads)


def lead_sale_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability of becoming a sale for every recent lead."""
    t = Tables(spark, tables_dir)
    return models.lead_sale_propensity(t.sessions, t.leads)


def daily_leads_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast of daily leads for the last fourteen days of the history."""
    return models.daily_leads_forecast(Tables(spark, tables_dir).leads)


def returning_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each visitor, the chance that they still come and their visits to expect in the next four weeks."""
    return returning.returning_visitors(Tables(spark, tables_dir).sessions)
