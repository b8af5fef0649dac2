"""Live results that are sent once and never taken back: leads with their ad click,
browsing sessions, and alerts about visitors who stop coming.

Spark keeps the state of these queries and sends a result when the watermark shows
that no row can change it any more.  The last results of a finite input would wait
for ever, so a run that is told that the input is ``complete`` ends with a closing row
from the far future; rows that come after it are ignored.  Each micro-batch writes a
folder of its own, so one that is repeated after a failure replaces its first attempt.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickledger.functions.columns import epoch_micros, is_paid
from clickledger.operators.attribution import latest_visit_per_lead
from clickledger.operators.browsing import PAUSE_SECONDS, entry_pick, session_columns
from clickledger.session import new_work_dir
from clickledger.sources import schemas
from clickledger.streaming.jobs import run_to_end, stream_table

LATENESS_DAYS = 14       # visits may arrive this long after they happened
CLICK_DAYS = 30          # a click this long before a lead can bring it
QUIET_DAYS = 7           # without a visit, after which a visitor counts as lapsing
LOYAL_VISITS = 3
CLOSING_TIME = dt.datetime(3000, 1, 1)
CLOSING = "closing timestamp_ntz"
# Merges the sessions of a very busy visitor within each task before they meet.
LOCAL_MERGE = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
CLICK_TIES = ("source", "medium", "campaign", "landing_page")

FEED = ("lead_id string, created_at timestamp_ntz, amount long, click_time timestamp_ntz, utm_source string, "
        "utm_medium string, utm_campaign string, click_id string")
ARRIVED = ("visitor_id string, lead_id string, created_at timestamp_ntz, amount long, visit_date timestamp_ntz, "
           "source string, medium string, campaign string, landing_page string, batch int")
BROWSING = ("visitor_id string, session_start timestamp_ntz, session_end timestamp_ntz, visits long, entry_source string, "
            "entry_medium string, entry_campaign string, entry_page string")
PAUSE = "visitor_id string, last_seen timestamp_ntz, visits long, batch int"
ALERT = "visitor_id string, last_seen timestamp_ntz, alert_at timestamp_ntz, visits long"


def event_time(ts: str) -> Column:
    """A zoneless time as the kind of timestamp that watermarks need, whatever the session's zone."""
    return F.timestamp_micros(epoch_micros(ts))


def _with_closing_rows(spark: SparkSession, rows: DataFrame, work: str, visitor: str, time: str) -> DataFrame:
    """Add the closing rows that lie in ``work``, under a visitor id that no other row has."""
    closing = (spark.readStream.schema(CLOSING).parquet(f"{work}/closing")
               .select(F.lit(visitor).alias("visitor_id"), F.col("closing").alias(time)))
    return rows.unionByName(closing, allowMissingColumns=True)


def _send(spark: SparkSession, results: Callable[[], DataFrame], schema: str, work: str, complete: bool, in_steps: bool,
          finish: Callable[[DataFrame, int], DataFrame] = lambda batch, batch_id: batch) -> DataFrame:
    """Run the query to the end of its input, with a closing row if it is ``complete``, and
    return everything sent so far.  ``in_steps`` tells that not all files are read at once;
    ``finish`` turns a batch of results into what is sent."""
    def store(batch: DataFrame, batch_id: int) -> None:
        finish(batch, batch_id).write.mode("overwrite").parquet(f"{work}/sent/batch={batch_id}")

    spark.createDataFrame([], CLOSING).write.mode("ignore").parquet(f"{work}/closing")
    before = spark.conf.get(LOCAL_MERGE)
    # Rows read together with the closing row are still in time.  Files that are read one
    # after another would not be, so they come first.
    for last in [*([False] if in_steps or not complete else []), *([True] if complete else [])]:
        if last:
            spark.createDataFrame([(CLOSING_TIME,)], CLOSING).write.mode("append").parquet(f"{work}/closing")
        writer = (results().writeStream.outputMode("append").foreachBatch(store)
                  .option("checkpointLocation", f"{work}/_checkpoint").trigger(availableNow=True))
        # A query keeps the settings that it is started with.
        spark.conf.set(LOCAL_MERGE, "true")
        try:
            query = writer.start()
        finally:
            spark.conf.set(LOCAL_MERGE, before)
        run_to_end(query)
    return spark.read.schema(schema).parquet(f"{work}/sent").drop("batch")


def click_id(landing_page: str) -> Column:
    """The first parameter ``clid`` of a page's query string, as delivered."""
    query = F.regexp_extract(landing_page, r"^[^?#]*\?([^#]*)", 1)
    return F.nullif(F.regexp_extract(query, r"(?:^|&)clid=([^&]*)", 1), F.lit(""))


def ad_clicks(sessions: DataFrame) -> DataFrame:
    """Paid visits that arrived in time to be reported back to the ad platforms."""
    latest = F.col("visit_date") + F.make_dt_interval(F.lit(LATENESS_DAYS))
    return sessions.where(is_paid() & (F.col("visit_date") <= F.col("loaded_at")) & (F.col("loaded_at") <= latest))


def credited_leads(clicks: DataFrame, leads: DataFrame) -> DataFrame:
    """Each lead with the latest click of its visitor in the ``CLICK_DAYS`` before it; others are left out."""
    found = latest_visit_per_lead(clicks, leads, CLICK_TIES, ("visit_date", *CLICK_TIES))
    return (found.where(F.col("visit.visit_date") >= F.col("created_at") - F.make_dt_interval(F.lit(CLICK_DAYS)))
            .select("lead_id", "created_at", "amount", F.col("visit.visit_date").alias("click_time"),
                    *[F.col(f"visit.{c}").alias(f"utm_{c}") for c in CLICK_TIES[:3]],
                    click_id("visit.landing_page").alias("click_id")))


def conversion_feed(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                    files_per_trigger: int | None = None, complete: bool = True) -> DataFrame:
    """Leads as they come in, each with the latest ad click of its visitor in the thirty
    days before it.

    Visits and leads are both streams.  A lead is sent once, when all clicks before
    it must have arrived: clicks may come two weeks late, and leads in any order within
    two weeks.  Spark keeps the leads that wait; clicks are stored as they arrive, so the
    many clicks of an automated visitor need not fit into the memory of one task.
    """
    work = work_dir or new_work_dir(spark, "conversion_feed")

    def results() -> DataFrame:
        clicks = ad_clicks(stream_table(spark, tables_dir, "sessions", files_per_trigger)).select(
            "visitor_id", "visit_date", *CLICK_TIES)
        clicks = (_with_closing_rows(spark, clicks, work, "no more clicks", "visit_date")
                  .withColumn("clicked", event_time("visit_date")).withWatermark("clicked", f"{LATENESS_DAYS} days"))
        leads = stream_table(spark, tables_dir, "leads", files_per_trigger).where(F.col("visitor_id").isNotNull()).select(
            "visitor_id", "lead_id", "created_at", "amount")
        leads = (_with_closing_rows(spark, leads, work, "no more leads", "created_at")
                 .withColumn("created", event_time("created_at")).withWatermark("created", f"{LATENESS_DAYS} days"))
        # A group is complete, and so leaves the state, when the watermarks of both streams have passed it.
        due = leads.groupBy("created", "visitor_id", "lead_id", "created_at", "amount").agg(F.count(F.lit(1)).alias("copies"))
        return due.drop("created", "copies").unionByName(clicks.drop("clicked"), allowMissingColumns=True)

    def finish(batch: DataFrame, batch_id: int) -> DataFrame:
        batch.write.mode("overwrite").parquet(f"{work}/arrived/batch={batch_id}")
        arrived = spark.read.schema(ARRIVED).parquet(f"{work}/arrived").where(F.col("batch") <= batch_id)
        due = arrived.where((F.col("batch") == batch_id) & F.col("created_at").isNotNull()).select(
            "visitor_id", "lead_id", "created_at", "amount")
        # Two scalars, as text since that has no time zone: only clicks of this time can have brought the leads.
        first, last = [F.lit(time).cast("timestamp_ntz") for time in due.agg(
            F.min("created_at").cast("string"), F.max("created_at").cast("string")).first()]
        since = first - F.make_dt_interval(F.lit(CLICK_DAYS))
        return credited_leads(arrived.where(F.col("visit_date").between(since, last)), due)

    return _send(spark, results, FEED, work, complete, bool(files_per_trigger), finish)


def browsing_sessions_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                             files_per_trigger: int | None = None, complete: bool = True) -> DataFrame:
    """Browsing sessions sent when no visit can join them any more.

    The same sessions as in the batch job, if no visit is over two weeks late.
    """
    work = work_dir or new_work_dir(spark, "browsing_sessions")

    def results() -> DataFrame:
        visits = stream_table(spark, tables_dir, "sessions", files_per_trigger).where(F.col("visit_date").isNotNull())
        visits = (_with_closing_rows(spark, visits, work, "no more visits", "visit_date")
                  .withColumn("visited", event_time("visit_date")).withWatermark("visited", f"{LATENESS_DAYS} days")
                  .dropDuplicates([*schemas.SESSIONS.fieldNames(), "visited"]))
        found = visits.groupBy("visitor_id", F.session_window("visited", f"{PAUSE_SECONDS} seconds")).agg(
            F.min("visit_date").alias("session_start"), F.max("visit_date").alias("session_end"),
            F.count(F.lit(1)).alias("visits"), entry_pick())
        return session_columns(found)

    return _send(spark, results, BROWSING, work, complete, bool(files_per_trigger))


def new_alerts(pauses: DataFrame, batch_id: int) -> DataFrame:
    """Who is reported in a batch: visitors whose visits up to a pause reach ``LOYAL_VISITS``
    for the first time.

    ``pauses`` has the last visit before every pause, with the visits since the one before.
    """
    history = Window.partitionBy("visitor_id").orderBy("last_seen")
    counted = pauses.withColumn("total", F.sum("visits").over(history))
    reached = (F.col("total") >= LOYAL_VISITS) & (F.col("total") - F.col("visits") < LOYAL_VISITS)
    return counted.where(reached & (F.col("batch") == batch_id)).select(
        "visitor_id", "last_seen", (F.col("last_seen") + F.make_dt_interval(F.lit(QUIET_DAYS))).alias("alert_at"),
        F.col("total").alias("visits"))


def lapsing_visitors(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                     files_per_trigger: int | None = None) -> DataFrame:
    """One alert for each visitor who came at least three times and then not for a week.

    Time is the time at which visits are loaded, and files come in that order.  Spark
    keeps the visits since a visitor's last pause, with a timer that runs out as soon as
    any later visit shows that a week is over.  Finished pauses are stored, so a visitor
    who comes back is not reported again.
    """
    work = work_dir or new_work_dir(spark, "lapsing_visitors")

    def results() -> DataFrame:
        # The week is only over when a visit is loaded after it, not at its end.
        visits = (stream_table(spark, tables_dir, "sessions", files_per_trigger)
                  .withColumn("arrived", event_time("loaded_at")).withWatermark("arrived", "1 millisecond")
                  .dropDuplicates([*schemas.SESSIONS.fieldNames(), "arrived"]))
        return visits.groupBy("visitor_id", F.session_window("arrived", f"{QUIET_DAYS} days")).agg(
            F.max("loaded_at").alias("last_seen"), F.count(F.lit(1)).alias("visits")).drop("session_window")

    def finish(batch: DataFrame, batch_id: int) -> DataFrame:
        batch.write.mode("overwrite").parquet(f"{work}/pauses/batch={batch_id}")
        pauses = spark.read.schema(PAUSE).parquet(f"{work}/pauses").where(F.col("batch") <= batch_id)
        now = pauses.where(F.col("batch") == batch_id).select("visitor_id").distinct()
        return new_alerts(pauses.join(now, "visitor_id", "left_semi"), batch_id)

    return _send(spark, results, ALERT, work, False, bool(files_per_trigger), finish)
