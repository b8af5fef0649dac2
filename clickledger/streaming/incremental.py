"""Incremental maintenance of the campaign mart as visits, leads and spend arrive.

Attribution looks at each visitor's whole history, so a new visit can move a
visitor from one day to another.  A run reads only the visits that were loaded
since the last one and merges them into the stored winners, one row per visitor.
The mart is computed from those, compared with the stored one, and exactly the days
that differ are rewritten, whether visits, leads or spend changed them.  Days left
without any group get a marker row (``visitors_count`` 0) that readers drop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.operators import attribution as A
from clickledger.operators import mart as M
from clickledger.session import new_work_dir, stage
from clickledger.sources.sinks import write_table
from clickledger.sources.tables import Tables
from clickledger.streaming.jobs import WINNER_SCHEMA, merge_winners
from clickledger.streaming.state import commit_version, last_committed, read_version

MART_SCHEMA = ("utm_source string, utm_medium string, utm_campaign string, visitors_count long, "
               "total_cost long, leads_count long, purchases_count long, revenue long, visit_date date")
COUNTS = ("visitors_count", "total_cost", "leads_count", "purchases_count", "revenue")


def read_mark(spark: SparkSession, marks: str, version: int) -> dt.datetime:
    """The latest load time that had been read when ``version`` was stored."""
    return spark.read.parquet(f"{marks}/v={version}").first()[0]


def store_mark(spark: SparkSession, marks: str, version: int, reached: dt.datetime) -> None:
    spark.createDataFrame([(reached,)], "loaded_at timestamp_ntz").write.mode("overwrite").parquet(f"{marks}/v={version}")


def read_incremental_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    """The stored mart without marker rows, in the mart's column order."""
    return (spark.read.schema(MART_SCHEMA).parquet(mart_path)
            .where(F.col("visitors_count") > 0).select(*M.MART_COLUMNS))


def _rewrite_changed_days(rows: DataFrame, mart_path: str, first: bool) -> None:
    """Replace the days of the stored mart whose rows are not those of ``rows``."""
    if first:
        write_table(rows.select(*[c for c in M.MART_COLUMNS if c != "visit_date"], "visit_date"), mart_path,
                    ["visit_date"])
        return
    stored = read_incremental_mart(rows.sparkSession, mart_path)
    changed = rows.exceptAll(stored).unionByName(stored.exceptAll(rows)).select("visit_date").distinct()
    days = stage(changed, "changed-days")
    fresh = rows.join(days, rows["visit_date"].eqNullSafe(days["visit_date"]), "left_semi")
    markers = (days.join(rows, days["visit_date"].eqNullSafe(rows["visit_date"]), "left_anti")
               .select(*[F.lit(None).cast("string").alias(c) for c in M.UTM], "visit_date",
                       *[F.lit(0).cast("long").alias(c) for c in COUNTS]))
    write_table(fresh.unionByName(markers).select(*[c for c in M.MART_COLUMNS if c != "visit_date"], "visit_date"),
                mart_path, ["visit_date"], replace_partitions_only=True)


def campaign_mart_incremental(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Bring the stored mart under ``work_dir`` up to date and return it.

    Progress is the latest load time read so far.  Visits with that same time are
    read again, which changes nothing, so none that lands late is missed.
    """
    work = work_dir or new_work_dir(spark, "campaign_mart_incremental")
    state, marks, mart_path = f"{work}/winners", f"{work}/marks", f"{work}/mart"
    t = Tables(spark, tables_dir)
    done = last_committed(spark, state)
    visits = t.sessions
    if done is not None:
        mark = read_mark(spark, marks, done)
        visits = visits.where(F.col("loaded_at") >= F.lit(mark).cast("timestamp_ntz"))
    reached = visits.agg(F.max("loaded_at")).first()[0] or (mark if done is not None else dt.datetime.min)
    winners = stage(merge_winners(read_version(spark, state, WINNER_SCHEMA), visits), "winners")
    funnel = M.daily_campaign_funnel(A.attribution_columns(A.earliest_lead_after(winners, t.leads)))
    rows = stage(M.campaign_mart(funnel, M.daily_ad_spend(t.ad_feeds())).select(*M.MART_COLUMNS), "mart")
    _rewrite_changed_days(rows, mart_path, first=done is None)
    version = 0 if done is None else done + 1
    store_mark(spark, marks, version, reached)
    commit_version(spark, state, version, winners)
    return read_incremental_mart(spark, mart_path)
