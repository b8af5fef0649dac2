"""Audiences of campaigns as small stored summaries, and how much they overlap.

A summary is a theta sketch of a campaign's visitor ids.  Sketches can be united and
intersected, so new visits are merged into the stored ones, and any two campaigns can be
compared without their visits.  Audiences below ``2 ** SKETCH_BITS`` visitors are exact;
for larger ones the estimates are off by about half a percent.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.functions.columns import is_paid
from clickledger.session import new_work_dir
from clickledger.sources.tables import Tables
from clickledger.streaming.incremental import read_mark, store_mark
from clickledger.streaming.state import commit_version, last_committed, read_version

SKETCH_BITS = 15   # at most 8 bytes * 2 ** 15 per campaign
BLOCKS = 8         # groups of campaigns that are compared group by group
SUMMARY = "source string, campaign string, audience binary"


def update_audiences(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """Merge the visits loaded since the last run into the summaries under ``store_dir``.

    Visits with the latest load time read so far are read again, which changes
    nothing, so none that lands late is missed.  Returns the stored summaries.
    """
    state, marks = f"{store_dir}/audiences", f"{store_dir}/marks"
    done = last_committed(spark, state)
    visits, mark = Tables(spark, tables_dir).sessions, dt.datetime.min
    if done is not None:
        mark = read_mark(spark, marks, done)
        visits = visits.where(F.col("loaded_at") >= F.lit(str(mark)).cast("timestamp_ntz"))
    reached = visits.agg(F.max("loaded_at")).first()[0] or mark
    campaigns = (visits.where(is_paid() & F.col("source").isNotNull() & F.col("campaign").isNotNull())
                 .groupBy("source", "campaign").agg(F.theta_sketch_agg("visitor_id", SKETCH_BITS).alias("audience")))
    if done is not None:
        campaigns = (campaigns.unionByName(read_version(spark, state, SUMMARY)).groupBy("source", "campaign")
                     .agg(F.theta_union_agg("audience", SKETCH_BITS).alias("audience")))
    version = 0 if done is None else done + 1
    store_mark(spark, marks, version, reached)
    commit_version(spark, state, version, campaigns)
    return read_version(spark, state, SUMMARY)


def audience_overlap(summaries: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """Estimated audiences of each pair of campaigns and the visitors that both reached.

    The result has a row for every pair.  Campaigns are dealt to ``blocks`` groups, and
    each two groups meet in a task of their own.
    """
    own = F.pmod(F.xxhash64("source", "campaign"), F.lit(blocks))
    dealt = (summaries.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
             .withColumn("meeting", F.struct(F.least("own", "other"), F.greatest("own", "other"))))
    a, b = dealt.alias("a"), dealt.alias("b")
    before = F.struct("a.source", "a.campaign") < F.struct("b.source", "b.campaign")
    # Two campaigns of one group would meet once for each other group.
    once = (F.col("a.own") != F.col("b.own")) | (F.col("a.own") == F.col("a.other")) & (F.col("b.own") == F.col("b.other"))
    shared = F.theta_sketch_estimate(F.theta_intersection("a.audience", "b.audience"))
    return a.join(b, (F.col("a.meeting") == F.col("b.meeting")) & before & once).select(
        F.col("a.source").alias("source_a"), F.col("a.campaign").alias("campaign_a"),
        F.col("b.source").alias("source_b"), F.col("b.campaign").alias("campaign_b"),
        F.theta_sketch_estimate("a.audience").alias("visitors_a"),
        F.theta_sketch_estimate("b.audience").alias("visitors_b"), shared.alias("shared_visitors"))


def campaign_audience_overlap(spark: SparkSession, tables_dir: str, store_dir: str | None = None) -> DataFrame:
    """Bring the stored audience summaries up to date and compare all campaigns."""
    return audience_overlap(update_audiences(spark, tables_dir, store_dir or new_work_dir(spark, "audiences")))
