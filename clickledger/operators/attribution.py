"""Last-click attribution of leads to visits.

Two grains are offered and one cannot be derived from the other:

* per lead (:func:`last_paid_click_by_lead`): each lead is credited to the
  latest paid visit of its visitor at or before the lead's creation;
* per visitor (:func:`last_paid_click_by_visitor`): each visitor's latest paid
  visit, with at most one lead created at or after it.  This is the grain of
  the campaign mart; a visitor who converts and then clicks again is counted
  under the later click, and the earlier lead is not credited.

Every "pick one row per group" step is an aggregate of an orderable struct, so
Spark combines it map-side before the shuffle and a very active visitor never
lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.columns import (
    AD_SOURCES, UNPAID_MEDIA, day_of, earliest_first_key, epoch_micros, is_paid, latest_first_key,
)
from clickledger.operators.timeline import DEFAULT_BUCKET_SECONDS, running_min_before

VISIT_TIES = ("source", "medium", "campaign")
LEAD_COLUMNS = ("lead_id", "created_at", "amount", "closing_reason", "status_id")


def paid_visits(sessions: DataFrame, unpaid: tuple[str, ...] = UNPAID_MEDIA) -> DataFrame:
    """Visits whose medium is present and not an unpaid medium (exact match)."""
    return sessions.where(is_paid("medium", unpaid))


def latest_visit_per_visitor(visits: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per visitor: its latest visit.

    A NULL visit time ranks first; ties go to source, medium, campaign ascending
    with NULLs last.  Rows without a visitor id are ignored.  Returns ``visitor_id, visit_date, source, medium, campaign``
    and ``extra`` columns.
    """
    # Visits without a visitor id belong to no visitor.  Dropping them here also
    # makes every later use of the winners the same plan, so Spark reuses its
    # shuffle instead of recomputing the pick.
    return _latest_per_group(visits.where(F.col("visitor_id").isNotNull()), ("visit_date", *VISIT_TIES, *extra))


def _latest_per_group(visits: DataFrame, payload: tuple[str, ...]) -> DataFrame:
    """The latest visit of each visitor id, NULL being one of them."""
    best = F.min(F.struct(latest_first_key("visit_date", VISIT_TIES).alias("k"),
                          *[F.col(c) for c in payload])).alias("best")
    return (visits.select("visitor_id", *payload).groupBy("visitor_id").agg(best)
            .select("visitor_id", *[F.col(f"best.{c}").alias(c) for c in payload]))


def earliest_lead_after(winners: DataFrame, leads: DataFrame,
                        lead_cols: tuple[str, ...] = LEAD_COLUMNS) -> DataFrame:
    """Attach to each winner row the visitor's earliest lead created at or after
    its ``visit_date`` (smallest ``lead_id`` on equal times), or NULLs.

    ``winners`` holds one row per visitor.  The inner join emits each lead at
    most once, so its size is bounded by the leads table; the pick is an
    aggregate, and the final join back is one-to-one.
    """
    cols = [c for c in lead_cols if c not in ("created_at", "lead_id")]
    ld = leads.where(F.col("visitor_id").isNotNull()).select(
        F.col("visitor_id").alias("_lv"), "lead_id", "created_at", *cols)
    w = winners.select(F.col("visitor_id").alias("_wv"), F.col("visit_date").alias("_wt"))
    pairs = w.join(ld, (F.col("_wv") == F.col("_lv")) & (F.col("created_at") >= F.col("_wt")))
    picked = (pairs.groupBy("_wv")
              .agg(F.min(F.struct("created_at", "lead_id", *cols)).alias("lead"))
              .select(F.col("_wv").alias("visitor_id"),
                      *[F.col(f"lead.{c}").alias(c) for c in ("lead_id", "created_at", *cols)]))
    return winners.join(picked, "visitor_id", "left")


def last_paid_click_by_visitor(sessions: DataFrame, leads: DataFrame,
                               unpaid: tuple[str, ...] = UNPAID_MEDIA) -> DataFrame:
    """Per visitor with a paid visit: its latest paid visit and at most one lead
    that followed it (the mart grain).

    Columns: ``visitor_id, utm_source, utm_medium, utm_campaign, lead_id,
    created_at, closing_reason, status_id, visit_date`` (the visit's day) and
    ``amount`` (NULL as 0, 0 without a lead).
    """
    winners = latest_visit_per_visitor(paid_visits(sessions, unpaid))
    return attribution_columns(earliest_lead_after(winners, leads))


def attribution_columns(joined: DataFrame) -> DataFrame:
    """Output columns of the per-visitor attribution from winners with leads."""
    return joined.select(
        "visitor_id",
        F.col("source").alias("utm_source"),
        F.col("medium").alias("utm_medium"),
        F.col("campaign").alias("utm_campaign"),
        "lead_id", "created_at", "closing_reason", "status_id",
        day_of("visit_date").alias("visit_date"),
        F.coalesce(F.col("amount"), F.lit(0).cast("long")).alias("amount"),
    )


def last_click_from_sources(sessions: DataFrame, leads: DataFrame,
                            sources: tuple[str, ...] = AD_SOURCES) -> DataFrame:
    """Per visitor with a visit from ``sources`` (exact, any medium): its latest
    such visit and the earliest lead created at or after it.

    Columns: ``visitor_id, visit_date`` (full timestamp), ``utm_source,
    lead_id, created_at``.
    """
    winners = latest_visit_per_visitor(sessions.where(F.col("source").isin(*sources)))
    joined = earliest_lead_after(winners, leads, lead_cols=("lead_id", "created_at"))
    return joined.select("visitor_id", "visit_date", F.col("source").alias("utm_source"),
                         "lead_id", "created_at")


def _visit_pick(ties: tuple[str, ...], payload: tuple[str, ...]):
    """Struct ordered latest-first (ties ascending, NULLs last) carrying payload."""
    return F.struct(latest_first_key("visit_date", ties, null_time_first=False).alias("k"),
                    *[F.col(c) for c in payload])


def latest_visit_per_lead(visits: DataFrame, leads: DataFrame,
                          ties: tuple[str, ...] = VISIT_TIES,
                          payload: tuple[str, ...] = ("visitor_id", "visit_date", *VISIT_TIES),
                          bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For each lead with a visitor, the latest visit of that visitor at or
    before ``created_at`` (an inclusive backward as-of join).

    Visits and leads are merged into one timeline per visitor; a visit sorts
    before a lead at the same instant.  Returns the lead columns plus a struct
    ``visit`` holding ``payload`` (NULL when no visit qualifies).
    """
    ld = leads.where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
    # Most visitors never leave a lead; their visits need not be sorted into timelines.
    # A plain hash join of shuffled rows is one that Spark can split for a very busy visitor.
    v = (visits.where(F.col("visit_date").isNotNull())
         .join(ld.select("visitor_id").hint("shuffle_hash"), "visitor_id", "left_semi")
         .select(F.col("visitor_id").alias("_key"), F.col("visit_date").alias("_ts"),
                 F.lit(0).alias("_kind"), _visit_pick(ties, payload).alias("_pick"),
                 F.lit(None).cast("string").alias("_lead")))
    lt = ld.select(F.col("visitor_id").alias("_key"), F.col("created_at").alias("_ts"),
                   F.lit(1).alias("_kind"), F.lit(None).cast(v.schema["_pick"].dataType).alias("_pick"),
                   F.col("lead_id").alias("_lead"))
    timeline = v.unionByName(lt)
    scanned = running_min_before(timeline, "_key", "_ts", [F.col("_kind")], "_pick", "_best",
                                 bucket_seconds=bucket_seconds)
    found = scanned.where(F.col("_kind") == 1).select(
        F.col("_lead").alias("lead_id"),
        F.struct(*[F.col(f"_best.{c}").alias(c) for c in payload]).alias("visit"),
        F.col("_best").isNotNull().alias("_has"))
    # A lead id is unique; keep the struct NULL when nothing qualified.
    found = found.select("lead_id", F.when(F.col("_has"), F.col("visit")).alias("visit"))
    return leads.join(found, "lead_id", "left")


def last_paid_click_by_lead(sessions: DataFrame, leads: DataFrame,
                            unpaid: tuple[str, ...] = UNPAID_MEDIA,
                            matched_only: bool = False,
                            bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Per lead: the latest paid visit of its visitor at or before the lead.

    Leads without such a visit are absent.  Unless ``matched_only``, one more row
    with NULL lead columns stands for the paid visits that precede no lead of
    their visitor: the latest of them (a NULL visit time first).

    Columns: ``visitor_id, visit_date, utm_source, utm_medium, utm_campaign,
    lead_id, created_at, amount, closing_reason, status_id``.
    """
    paid = paid_visits(sessions, unpaid)
    credited = latest_visit_per_lead(paid, leads)
    matched = credited.where(F.col("visit").isNotNull()).select(
        F.col("visit.visitor_id").alias("visitor_id"),
        F.col("visit.visit_date").alias("visit_date"),
        F.col("visit.source").alias("utm_source"),
        F.col("visit.medium").alias("utm_medium"),
        F.col("visit.campaign").alias("utm_campaign"),
        *LEAD_COLUMNS)
    if matched_only:
        return matched
    # Paid visits preceding no lead are untimed or after their visitor's last lead.
    # If a visitor has any, its latest paid visit is the first of them, so one row
    # per visitor meets the leads, not its whole history.
    last_lead = (leads.where(F.col("visitor_id").isNotNull())
                 .groupBy("visitor_id").agg(F.max("created_at").alias("_last_lead")))
    unpaired = (_latest_per_group(paid, ("visit_date", *VISIT_TIES)).join(last_lead, "visitor_id", "left")
                .where(F.col("visit_date").isNull() | F.col("_last_lead").isNull()
                       | (F.col("visit_date") > F.col("_last_lead"))))
    payload = ("visit_date", *VISIT_TIES, "visitor_id")
    rest = (unpaired.agg(F.min(F.struct(latest_first_key("visit_date", VISIT_TIES).alias("k"),
                                        *[F.col(c) for c in payload])).alias("b"))
            .where(F.col("b").isNotNull())
            .select(F.col("b.visitor_id").alias("visitor_id"),
                    F.col("b.visit_date").alias("visit_date"),
                    F.col("b.source").alias("utm_source"),
                    F.col("b.medium").alias("utm_medium"),
                    F.col("b.campaign").alias("utm_campaign"),
                    F.lit(None).cast("string").alias("lead_id"),
                    F.lit(None).cast("timestamp_ntz").alias("created_at"),
                    F.lit(None).cast("long").alias("amount"),
                    F.lit(None).cast("string").alias("closing_reason"),
                    F.lit(None).cast("int").alias("status_id")))
    return matched.unionByName(rest)


def top_attributed_leads(by_lead: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest attributed deals, the visit truncated to its day.

    Order: amount descending NULLs last, visit day, tags ascending NULLs last,
    then lead id.
    """
    return (by_lead.withColumn("visit_date", day_of("visit_date"))
            .orderBy(F.col("amount").desc_nulls_last(), F.col("visit_date").asc_nulls_last(),
                     F.col("utm_source").asc_nulls_last(), F.col("utm_medium").asc_nulls_last(),
                     F.col("utm_campaign").asc_nulls_last(), F.col("lead_id").asc_nulls_last())
            .limit(n))


def first_paid_click_by_lead(sessions: DataFrame, leads: DataFrame,
                             unpaid: tuple[str, ...] = UNPAID_MEDIA) -> DataFrame:
    """Per lead: the earliest paid visit of its visitor, when it is at or before
    the lead.  The earliest visit of a visitor is the same for all of its leads,
    so this is one aggregate per visitor and a one-to-one join, with no pairs.
    """
    payload = ("visit_date", *VISIT_TIES)
    first = (paid_visits(sessions, unpaid).where(F.col("visit_date").isNotNull())
             .groupBy("visitor_id")
             .agg(F.min(F.struct(earliest_first_key("visit_date", VISIT_TIES).alias("k"),
                                 *[F.col(c) for c in payload])).alias("f"))
             .select("visitor_id", *[F.col(f"f.{c}").alias(c) for c in payload]))
    return (leads.where(F.col("visitor_id").isNotNull())
            .join(first, "visitor_id")
            .where(F.col("visit_date") <= F.col("created_at"))
            .select("lead_id", "visitor_id", "visit_date",
                    F.col("source").alias("utm_source"), F.col("medium").alias("utm_medium"),
                    F.col("campaign").alias("utm_campaign"), "amount"))


def unattributed_leads(sessions: DataFrame, leads: DataFrame,
                       unpaid: tuple[str, ...] = UNPAID_MEDIA) -> DataFrame:
    """Leads that last-paid-click attribution cannot credit, with the reason.

    ``no_visitor``: the lead has no visitor id; ``no_visits``: the visitor id
    never occurs in sessions; ``no_paid_visit_before``: no timed paid visit of
    the visitor is at or before the lead.  A lead is creditable exactly when the
    visitor's earliest timed paid visit is at or before it.
    """
    per_visitor = (sessions.groupBy("visitor_id")
                   .agg(F.min(F.when(is_paid("medium", unpaid), F.col("visit_date"))).alias("_first_paid"))
                   .withColumn("_seen", F.lit(True)))
    return (leads.join(per_visitor, "visitor_id", "left")
            .where(F.col("_first_paid").isNull() | (F.col("_first_paid") > F.col("created_at")))
            .select("lead_id", "visitor_id", "created_at",
                    F.when(F.col("visitor_id").isNull(), "no_visitor")
                    .when(F.col("_seen").isNull(), "no_visits")
                    .otherwise("no_paid_visit_before").alias("reason")))


__all__ = [
    "paid_visits", "latest_visit_per_visitor", "earliest_lead_after", "last_paid_click_by_visitor",
    "attribution_columns",
    "last_click_from_sources", "latest_visit_per_lead", "last_paid_click_by_lead",
    "top_attributed_leads", "first_paid_click_by_lead", "unattributed_leads", "epoch_micros",
]
