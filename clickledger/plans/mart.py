"""Campaign mart jobs and the spend side that feeds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import attribution as A
from clickledger.operators import mart as M
from clickledger.operators import tags
from clickledger.operators.quality import bot_visitor_ids
from clickledger.session import new_work_dir
from clickledger.sources.sinks import export_csv, store_table
from clickledger.sources.tables import Tables


def daily_campaign_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attributed visitors, leads, purchases and revenue per day and tags."""
    t = Tables(spark, tables_dir)
    return M.daily_campaign_funnel(A.last_paid_click_by_visitor(t.sessions, t.leads))


def daily_ad_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend per day and tags for each feed, stacked."""
    return M.daily_ad_spend(Tables(spark, tables_dir).ad_feeds())


def build_mart(t: Tables, sessions: DataFrame | None = None, leads: DataFrame | None = None) -> DataFrame:
    s = t.sessions if sessions is None else sessions
    ld = t.leads if leads is None else leads
    funnel = M.daily_campaign_funnel(A.last_paid_click_by_visitor(s, ld))
    return M.campaign_mart(funnel, M.daily_ad_spend(t.ad_feeds()))


def publish_mart(mart: DataFrame, out_dir: str) -> DataFrame:
    """Write the mart by visit day to ``tables/campaign_mart`` and, in report order, as CSV
    to ``exports/campaign_mart``, replacing earlier ones.  Returns the stored table."""
    stored = store_table(mart, f"{out_dir}/tables/campaign_mart", ["visit_date"])
    export_csv(M.order_mart(stored), f"{out_dir}/exports/campaign_mart")
    return stored


def campaign_mart(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Daily campaign performance: attributed funnel with ad spend attached.

    The mart is stored and exported under ``out_dir``.
    """
    return publish_mart(build_mart(Tables(spark, tables_dir)), out_dir or new_work_dir(spark, "campaign_mart"))


def campaign_mart_reconciled(spark: SparkSession, tables_dir: str, table_path: str | None = None) -> DataFrame:
    """Mart variant whose total cost equals total spend of both feeds.

    It is written to ``table_path`` as a table partitioned by visit day, replacing an
    earlier one.
    """
    t = Tables(spark, tables_dir)
    funnel = M.daily_campaign_funnel(A.last_paid_click_by_visitor(t.sessions, t.leads))
    mart = M.reconciled_mart(funnel, M.merged_ad_spend(t.ad_feeds()))
    return store_table(mart, table_path or new_work_dir(spark, "campaign_mart_reconciled"), ["visit_date"])


def campaign_mart_unified_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reconciled mart with one spelling per tag, so that spend meets its visitors.

    Case and white space are no difference, and a campaign of the ad feeds that no visit
    carries counts for the visit tag it is a misspelling of.
    """
    t = Tables(spark, tables_dir)
    sessions = tags.clean_tags(t.sessions, A.VISIT_TIES)
    spend = M.merged_ad_spend([(name, tags.clean_tags(feed, M.UTM)) for name, feed in t.ad_feeds()])
    funnel = M.daily_campaign_funnel(A.last_paid_click_by_visitor(sessions, t.leads))
    return M.reconciled_mart(funnel, tags.corrected_spend(spend, tags.campaign_corrections(sessions, spend)))


def campaign_mart_without_bots(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    """The mart after removing visitors with an inhuman daily visit count."""
    t = Tables(spark, tables_dir)
    bots = bot_visitor_ids(t.sessions, limit)
    sessions = t.sessions.join(bots, "visitor_id", "left_anti")
    leads = t.leads.join(bots, "visitor_id", "left_anti")
    return build_mart(t, sessions, leads)


def unattributed_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spend groups that match no attributed visitor group of the mart."""
    t = Tables(spark, tables_dir)
    winners = A.latest_visit_per_visitor(A.paid_visits(t.sessions))
    keys = winners.select(F.to_date("visit_date").alias("visit_date"), F.col("source").alias("utm_source"),
                          F.col("medium").alias("utm_medium"), F.col("campaign").alias("utm_campaign"))
    return M.unattributed_spend(M.merged_ad_spend(t.ad_feeds()), keys)


def feed_overlap_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Day and tag keys present in both ad feeds."""
    t = Tables(spark, tables_dir)
    return M.feed_overlap_keys(t.vk_ads, t.ya_ads)
