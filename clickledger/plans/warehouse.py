"""The nightly run: from raw tables to stored tables, exports and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import attribution as A
from clickledger.operators import crm
from clickledger.operators import mart as M
from clickledger.plans.attribution import export_top_leads
from clickledger.plans.dashboard import dashboard_reports
from clickledger.plans.ingest import store_ad_spend, store_visits
from clickledger.plans.mart import publish_mart
from clickledger.session import new_work_dir
from clickledger.sources.sinks import store_table, write_table
from clickledger.sources.tables import AD_FEEDS, Tables


def refresh_warehouse(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Rebuild everything under ``out_dir`` from the raw tables of ``tables_dir``.

    * ``tables``: clean visits and spend, current leads, attributed leads and the
      campaign mart, each computed from the stored tables before it;
    * ``quarantine``: invalid visits and spend rows with the reason;
    * ``exports``: the mart and the ten largest attributed deals as ordered CSV;
    * ``reports``: the dashboard reports, each in its own order.

    A rerun replaces all of it.  Returns the control totals, one row per table:
    ``table_name, rows_written, rows_quarantined, money_total``.
    """
    raw, tables = Tables(spark, tables_dir), f"{out_dir}/tables"
    visits, bad_visits = store_visits(raw.sessions, out_dir)
    spend, bad_spend = store_ad_spend(raw.ad_feeds(), out_dir)
    leads = store_table(crm.current_lead_state(raw.leads, raw.lead_changes), f"{tables}/leads_upsert")

    feeds = [(name, spend.where(F.col("feed") == name).drop("feed")) for name, _ in AD_FEEDS]
    credited = store_table(A.last_paid_click_by_lead(visits, leads), f"{tables}/lead_attribution")
    funnel = M.daily_campaign_funnel(A.last_paid_click_by_visitor(visits, leads))
    mart = publish_mart(M.campaign_mart(funnel, M.daily_ad_spend(feeds)), out_dir)
    export_top_leads(credited, f"{out_dir}/exports/top_paid_click_leads")
    for name, report in dashboard_reports(visits, leads, feeds, mart).items():
        write_table(report, f"{out_dir}/reports/{name}")

    def totals(name: str, table: DataFrame, money: str | None, rejected: DataFrame | None = None) -> DataFrame:
        rows = table.select(F.lit(1).alias("written"), (F.col(money) if money else F.lit(None)).cast("long").alias("money"))
        if rejected is not None:
            rows = rows.unionByName(rejected.select(F.lit(0).alias("written"), F.lit(None).cast("long").alias("money")))
        return rows.agg(F.lit(name).alias("table_name"), F.count_if(F.col("written") == 1).alias("rows_written"),
                        F.count_if(F.col("written") == 0).alias("rows_quarantined"), F.sum("money").alias("money_total"))

    return (totals("sessions_ingest", visits, None, bad_visits)
            .unionByName(totals("ad_spend_ingest", spend, "daily_spent", bad_spend))
            .unionByName(totals("leads_upsert", leads, "amount"))
            .unionByName(totals("lead_attribution", credited, "amount"))
            .unionByName(totals("campaign_mart", mart, "revenue")))


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nightly run into a fresh folder of the shared checkpoint folder."""
    return refresh_warehouse(spark, tables_dir, new_work_dir(spark, "warehouse_refresh"))
