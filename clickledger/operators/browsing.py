"""Browsing sessions: visits of one visitor without a long pause between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import earliest_first_key, epoch_micros
from clickledger.operators.timeline import bucket_of

PAUSE_SECONDS = 1800
ENTRY = ("source", "medium", "campaign", "landing_page")


def entry_pick() -> Column:
    """The visit that opens a session: the earliest, ties by its tags and page."""
    return F.min(F.struct(earliest_first_key("visit_date", ENTRY).alias("k"), *ENTRY)).alias("entry")


def session_columns(found: DataFrame) -> DataFrame:
    """Output columns from ``visitor_id, session_start, session_end, visits, entry``."""
    names = {"landing_page": "entry_page"}
    return found.select("visitor_id", "session_start", "session_end", "visits",
                        *[F.col(f"entry.{c}").alias(names.get(c, f"entry_{c}")) for c in ENTRY])


def browsing_sessions(sessions: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Each visitor's visits in sessions that end after more than ``pause_seconds``
    without a visit, with the channel and page that opened them.

    Repeated rows count once and visits without time are left out.  Visits within
    half a pause belong together whatever lies between them, so they are reduced to
    one row first; a visitor with very many visits is then no larger than the calendar.
    """
    visits = sessions.where(F.col("visit_date").isNotNull()).distinct()
    short = (visits.groupBy("visitor_id", bucket_of(F.col("visit_date"), pause_seconds // 2).alias("_bucket"))
             .agg(F.min("visit_date").alias("_from"), F.max("visit_date").alias("_to"),
                  F.count(F.lit(1)).alias("_visits"), entry_pick()))
    # A window reaches from the first of its visits to one pause after the last.
    reach = (epoch_micros("_to") - epoch_micros("_from")).cast("decimal(18,6)") / 1_000_000 + pause_seconds
    window = F.session_window("_from", F.make_interval(secs=reach.cast("decimal(18,6)")))
    return session_columns(short.groupBy("visitor_id", window).agg(
        F.min("_from").alias("session_start"), F.max("_to").alias("session_end"), F.sum("_visits").alias("visits"),
        F.min("entry").alias("entry")))
