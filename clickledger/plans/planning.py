"""Planning jobs: when reports can be trusted, where to spend, what a pause costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.operators import crm, maturity, planning
from clickledger.operators.attribution import last_paid_click_by_lead
from clickledger.session import stage
from clickledger.sources.tables import Tables


def campaign_report_maturity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each visit day's attributed visitors, leads and revenue some days later."""
    t = Tables(spark, tables_dir)
    return maturity.campaign_report_maturity(t.sessions, crm.lead_history(t.leads, t.lead_changes))


def budget_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The present ad budget split so that it brings the most leads."""
    t = Tables(spark, tables_dir)
    by_lead = last_paid_click_by_lead(t.sessions, t.leads, matched_only=True)
    return planning.split_budget(stage(planning.response_curves(t.ad_feeds(), by_lead), "budget-curves"))


def campaign_pause_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits that each campaign loses when it is cut back, judged by the others."""
    return planning.campaign_pause_effect(Tables(spark, tables_dir).sessions)
