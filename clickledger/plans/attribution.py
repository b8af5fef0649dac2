"""Attribution jobs: who gets the credit for each lead."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.columns import is_sale
from clickledger.operators import attribution as A
from clickledger.operators import lag
from clickledger.session import new_work_dir, stage
from clickledger.sources.sinks import export_csv, store_table
from clickledger.sources.tables import Tables


def lead_attribution(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Every lead with the latest paid visit of its visitor at or before it,
    plus one row for the latest paid visit that precedes no lead.

    They are written as a table to ``table_path``, replacing an earlier one.
    """
    t = Tables(spark, tables_dir)
    return store_table(A.last_paid_click_by_lead(t.sessions, t.leads), table_path or new_work_dir(spark, "lead_attribution"))


def export_top_leads(by_lead: DataFrame, path: str, n: int = 10) -> DataFrame:
    """Write the ``n`` largest attributed deals, in order, as CSV to ``path`` and return them."""
    # Ordering the few stored rows again costs less than finding them twice.
    top = A.top_attributed_leads(stage(A.top_attributed_leads(by_lead, n), "top-leads"), n)
    export_csv(top, path)
    return top


def top_paid_click_leads(spark: SparkSession, tables_dir: str, n: int = 10, export_path: str | None = None) -> DataFrame:
    """The ten largest attributed deals with the paid click that brought them, exported to ``export_path``."""
    t = Tables(spark, tables_dir)
    return export_top_leads(A.last_paid_click_by_lead(t.sessions, t.leads),
                            export_path or new_work_dir(spark, "top_paid_click_leads"), n)


def visitor_last_paid_click(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visitor: latest paid visit and at most one lead that followed it."""
    t = Tables(spark, tables_dir)
    return A.last_paid_click_by_visitor(t.sessions, t.leads)


def last_click_from_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per visitor: latest visit from the main ad sources, any medium, and the
    first lead after it."""
    t = Tables(spark, tables_dir)
    return A.last_click_from_sources(t.sessions, t.leads)


def lead_lag_p90(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click-to-lead time within which 90% of attributed leads arrive."""
    return lag.lead_lag_percentile(last_click_from_sources(spark, tables_dir), 0.9)


def lead_lag_p90_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same 90th percentile per ad source."""
    return lag.lead_lag_percentile_by_source(last_click_from_sources(spark, tables_dir), 0.9)


def approx_lead_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate lag quantiles in hours per ad source."""
    return lag.approx_lead_lag_quantiles(last_click_from_sources(spark, tables_dir))


def first_paid_click_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every lead with the earliest paid visit of its visitor, if at or before it."""
    t = Tables(spark, tables_dir)
    return A.first_paid_click_by_lead(t.sessions, t.leads)


def unattributed_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads last-paid-click attribution cannot credit, with the reason."""
    t = Tables(spark, tables_dir)
    return A.unattributed_leads(t.sessions, t.leads)


def landing_page_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, visitors and last-paid-click leads per landing page path."""
    t = Tables(spark, tables_dir)
    path = F.regexp_replace(F.col("landing_page"), r"(?s)[?#].*$", "")
    s = t.sessions.withColumn("landing_path", path)
    traffic = (s.groupBy("landing_path")
               .agg(F.count(F.lit(1)).alias("visits"), F.count_distinct("visitor_id").alias("visitors")))
    ties = ("source", "medium", "campaign", "landing_page")
    credited = A.latest_visit_per_lead(A.paid_visits(s), t.leads, ties=ties, payload=("landing_path",))
    leads_per_path = (credited.where(F.col("visit").isNotNull())
                      .groupBy(F.col("visit.landing_path").alias("landing_path"))
                      .agg(F.count(F.lit(1)).alias("attributed_leads")))
    return (traffic.join(leads_per_path, traffic["landing_path"].eqNullSafe(leads_per_path["landing_path"]), "left")
            .select(traffic["landing_path"], "visits", "visitors",
                    F.coalesce("attributed_leads", F.lit(0)).cast("long").alias("attributed_leads")))


def creative_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend, clicks, last-paid-click leads, sales and revenue per ad creative, to
    decide which ads to switch off.

    Each table is summed per creative first and the sums are stacked, so missing
    tags match each other and a busy creative is never joined.
    """
    t = Tables(spark, tables_dir)
    creative = ("source", "medium", "campaign", "content")
    paid = A.paid_visits(t.sessions)
    credited = (A.latest_visit_per_lead(paid, t.leads, ties=creative, payload=creative)
                .where(F.col("visit").isNotNull()))
    parts = [
        paid.groupBy(*[F.col(c).alias(f"utm_{c}") for c in creative]).agg(F.count(F.lit(1)).alias("clicks")),
        credited.groupBy(*[F.col(f"visit.{c}").alias(f"utm_{c}") for c in creative])
                .agg(F.count(F.lit(1)).alias("leads"), F.count_if(is_sale()).alias("purchases"),
                     F.sum("amount").alias("revenue")),
        *[feed.groupBy(*[f"utm_{c}" for c in creative]).agg(F.sum("daily_spent").alias("spend"))
          for _, feed in t.ad_feeds()],
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("clicks", "leads", "purchases", "revenue")]
    return (stacked.groupBy(*[f"utm_{c}" for c in creative])
            .agg(F.sum("spend").cast("long").alias("spend"), *counts))
