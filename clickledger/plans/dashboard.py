"""Marketing dashboard jobs: traffic, leads, conversion, spend and payback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import browsing, crm, economics, spend, traffic
from clickledger.operators import lag as lag_ops
from clickledger.operators import attribution as A
from clickledger.plans.mart import build_mart
from clickledger.session import stage
from clickledger.sources.tables import Tables


def daily_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Site visits per day, organic included."""
    return traffic.daily_visits(Tables(spark, tables_dir).sessions)


def daily_unique_visitors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct visitors per day."""
    return traffic.daily_unique_visitors(Tables(spark, tables_dir).sessions)


def visits_by_source_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per source and day."""
    return traffic.visits_by_source(Tables(spark, tables_dir).sessions, "day")


def visits_by_source_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per source and Monday-based week."""
    return traffic.visits_by_source(Tables(spark, tables_dir).sessions, "week")


def visits_by_source_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits per source and month."""
    return traffic.visits_by_source(Tables(spark, tables_dir).sessions, "month")


def browsing_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits in browsing sessions that end after half an hour without a visit."""
    return browsing.browsing_sessions(Tables(spark, tables_dir).sessions)


def daily_leads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leads created per day."""
    return traffic.daily_leads(Tables(spark, tables_dir).leads)


def campaign_clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All visits per source and campaign."""
    return traffic.campaign_clicks(Tables(spark, tables_dir).sessions)


def campaign_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time spend per source and campaign within each feed."""
    return spend.campaign_spend(Tables(spark, tables_dir).ad_feeds())


def campaign_clicks_and_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clicks next to all-time spend per campaign."""
    t = Tables(spark, tables_dir)
    return spend.campaign_clicks_and_spend(traffic.campaign_clicks(t.sessions), spend.campaign_spend(t.ad_feeds()))


def funnel_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visitor-to-lead and lead-to-purchase conversion over the mart."""
    return economics.funnel_conversion(build_mart(Tables(spark, tables_dir)))


def funnel_conversion_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversion per ad source over the mart."""
    return economics.funnel_conversion_by_source(build_mart(Tables(spark, tables_dir)))


def weekly_spend_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed spend per week of the year and source."""
    return economics.weekly_spend_by_source(build_mart(Tables(spark, tables_dir)))


def channel_payback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue minus spend per source."""
    return economics.channel_payback(build_mart(Tables(spark, tables_dir)))


def unit_economics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost per visitor, lead, purchase and ROI per source."""
    return economics.unit_economics(build_mart(Tables(spark, tables_dir)))


def unit_economics_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit economics per source and week."""
    return economics.unit_economics_weekly(build_mart(Tables(spark, tables_dir)))


def cumulative_payback_by_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running spend, revenue and payback per source by day."""
    return economics.cumulative_payback_by_source(build_mart(Tables(spark, tables_dir)))


def deal_size_by_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, min and max sale amount per creation day and format."""
    return crm.deal_size_by_format(Tables(spark, tables_dir).leads)


def dashboard_reports(sessions: DataFrame, leads: DataFrame, feeds: list[tuple[str, DataFrame]],
                      mart: DataFrame) -> dict[str, DataFrame]:
    """Every dashboard report by name, its rows in the order the dashboard shows."""
    clicks = spend.campaign_clicks_and_spend(traffic.campaign_clicks(sessions), spend.campaign_spend(feeds))
    by_source = traffic.visits_by_source(sessions, "day")
    return {
        "daily_visits": traffic.daily_visits(sessions).orderBy("visit_date"),
        "daily_unique_visitors": traffic.daily_unique_visitors(sessions).orderBy("visit_date"),
        "visits_by_source_daily": by_source.orderBy("visit_date"),
        "visits_by_source_weekly": traffic.coarser_visits(by_source, "week").orderBy("visit_date"),
        "visits_by_source_monthly": traffic.coarser_visits(by_source, "month").orderBy("visit_date"),
        "daily_leads": traffic.daily_leads(leads).orderBy("created_date"),
        "funnel_conversion": economics.funnel_conversion(mart),
        "funnel_conversion_by_source": economics.funnel_conversion_by_source(mart)
                                                .orderBy(F.col("lead_from_paid").desc()),
        "weekly_spend_by_source": economics.weekly_spend_by_source(mart),
        "channel_payback": economics.channel_payback(mart),
        "campaign_clicks_and_spend": spend.order_clicks_and_spend(clicks),
        "unit_economics": economics.unit_economics(mart),
        "deal_size_by_format": crm.order_deal_size(crm.deal_size_by_format(leads)),
        "lead_lag_p90": lag_ops.lead_lag_percentile(A.last_click_from_sources(sessions, leads)),
    }


def marketing_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dashboard report refreshed in one job.

    Returns one row per report row: the report name and the row as JSON.  The
    campaign mart is computed once and stored for the reports that read it.
    """
    t = Tables(spark, tables_dir)
    mart = stage(build_mart(t), "marketing_dashboard")
    out = None
    for name, df in {"campaign_mart": mart, **dashboard_reports(t.sessions, t.leads, t.ad_feeds(), mart)}.items():
        part = df.select(F.lit(name).alias("report"),
                         F.to_json(F.struct(*[F.col(c) for c in df.columns]), {"ignoreNullFields": "false"}).alias("row"))
        out = part if out is None else out.unionByName(part)
    return out
