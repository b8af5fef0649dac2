"""How long leads stay open, counting those that are not closed yet."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.columns import LOST_STATUS, SALE_STATUS, epoch_micros

DAY_MICROS = 86_400_000_000


def last_seen(snapshot: DataFrame, changes: DataFrame) -> dt.datetime | None:
    """The latest time that the CRM tables tell about."""
    stamps = snapshot.select(F.col("updated_at").alias("t")).unionByName(changes.select(F.col("changed_at").alias("t")))
    return stamps.agg(F.max("t")).first()[0]


def lead_ages(history: DataFrame, seen_at: dt.datetime | None) -> DataFrame:
    """``learning_format, day, outcome`` per lead: its age in whole days when it was
    sold, lost or last seen open.

    A lead closes with its first period in a closed status.  One that never did was
    last seen open when its last period ended, or at ``seen_at`` if it still holds.
    Leads without creation time are left out.
    """
    def period(pick, moment: Column, when: Column) -> Column:
        state = F.struct("valid_from", moment.alias("moment"), "created_at", "learning_format", "status_id")
        return pick(F.when(when, state))

    closed = F.coalesce(F.col("status_id").isin(SALE_STATUS, LOST_STATUS), F.lit(False))
    leads = history.groupBy("lead_id").agg(period(F.min, F.col("valid_from"), closed).alias("closing"),
                                           period(F.max, F.col("valid_to"), ~closed).alias("open"))
    state = F.coalesce("closing", "open")
    moment = F.coalesce(state["moment"], F.lit(str(seen_at) if seen_at else None).cast("timestamp_ntz"))
    age = F.floor((epoch_micros(moment) - epoch_micros(state["created_at"])) / DAY_MICROS)
    outcome = (F.when(F.col("closing").isNull(), "open").when(state["status_id"] == SALE_STATUS, "sold").otherwise("lost"))
    return leads.where(state["created_at"].isNotNull()).select(
        state["learning_format"].alias("learning_format"), F.greatest(age, F.lit(0)).alias("day"), outcome.alias("outcome"))


def closing_curve(history: DataFrame, seen_at: dt.datetime | None) -> DataFrame:
    """Shares of leads sold and still open by age, per learning format.

    ``history`` has every lead's states with their periods.  On each day on which
    leads close, only those that were watched for that long count (``at_risk``), so
    leads that are still young do not look unsold.  The open share is the product of
    the daily shares that stay open (Kaplan and Meier); the sold share adds up what
    is sold of it.  The running totals go over one row per format and day.
    """
    daily = (lead_ages(history, seen_at).groupBy("learning_format", "day")
             .agg(F.count(F.lit(1)).alias("leads"), F.count_if(F.col("outcome") == "sold").alias("sold"),
                  F.count_if(F.col("outcome") == "lost").alias("lost")))
    by_day = Window.partitionBy("learning_format").orderBy("day")
    onward, so_far = by_day.rowsBetween(0, Window.unboundedFollowing), by_day.rowsBetween(Window.unboundedPreceding, 0)
    staying = 1 - (F.col("sold") + F.col("lost")) / F.col("at_risk")
    return (daily.withColumn("at_risk", F.sum("leads").over(onward)).where("sold + lost > 0")
            .withColumn("share_open", F.product(staying).over(so_far))
            .withColumn("_before", F.lag("share_open", 1, 1.0).over(by_day))
            .withColumn("share_sold", F.sum(F.col("sold") / F.col("at_risk") * F.col("_before")).over(so_far))
            .select("learning_format", "day", "at_risk", "sold", "lost", "share_open", "share_sold"))
