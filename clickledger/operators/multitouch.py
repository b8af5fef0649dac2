"""Multi-touch attribution: spreading each lead over the visits before it.

A lead's touches are the distinct timed paid visits of its visitor at or before
the lead.  Listing every (touch, lead) pair would grow with the square of a busy
visitor's history.  Two facts avoid that:

* touches of one campaign with no lead between them are credited by the same
  leads, so they are first merged into runs (see :func:`touch_runs`);
* what a run earns is a sum over the leads after it, and what a lead divides by
  is a sum over the runs before it, so both are running totals over the visitor's
  ordered runs and leads.

Runs end with their five-minute bucket.  That spreads a very busy visitor over
many tasks while its visits are merged, and bounds the rows left for the running
totals by the calendar and the number of campaigns, not by the number of visits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickledger.functions.columns import (
    earliest_first_key, epoch_micros, is_sale, latest_first_key, null_last_key,
)
from clickledger.operators.attribution import paid_visits
from clickledger.operators.timeline import DEFAULT_BUCKET_SECONDS, bucket_of

TAGS = ("source", "medium", "campaign")
OUT_TAGS = ("utm_source", "utm_medium", "utm_campaign")
DAY_MICROS = 86_400_000_000
# Length of an era in half-lives.  2^512 and its inverse are exact doubles, and a
# touch two eras old weighs nothing next to a recent one.
ERA_HALF_LIVES = 512


def is_touch() -> Column:
    return F.col("_kind") == 0


def is_lead() -> Column:
    return F.col("_kind") == 1


def _events(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Distinct touches (``_kind`` 0) and leads (``_kind`` 1), dealt by visitor and bucket."""
    touches = (paid_visits(sessions).where(F.col("visitor_id").isNotNull() & F.col("visit_date").isNotNull())
               .withColumns({"_ts": F.col("visit_date"), "_kind": F.lit(0)}))
    created = (leads.where(F.col("visitor_id").isNotNull() & F.col("created_at").isNotNull())
               .select("visitor_id", F.col("created_at").alias("_ts"), F.lit(1).alias("_kind"), "lead_id", "amount"))
    return (touches.unionByName(created, allowMissingColumns=True)
            .withColumn("_bucket", bucket_of(F.col("_ts")))
            .repartition("visitor_id", "_bucket").distinct())


def touch_runs(sessions: DataFrame, leads: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Runs of touches (``_kind`` 0) and moments with leads (``_kind`` 1).

    ``_first`` and ``_at`` are the first and last time of a row, ``_touches``,
    ``_leads`` and ``_amount`` its totals.  ``_weight`` sums 2^(time since the start
    of the bucket / half-life) over the touches.  Repeated rows count once; rows
    without a visitor or a time take no part.
    """
    events = _events(sessions, leads)
    from_here_on = Window.partitionBy("visitor_id", "_bucket").orderBy(F.col("_ts").desc())
    in_bucket = epoch_micros("_ts") - F.col("_bucket") * (DEFAULT_BUCKET_SECONDS * 1_000_000)
    return (events.withColumn("_next_lead", F.min(F.when(is_lead(), F.col("_ts"))).over(from_here_on))
            .groupBy("visitor_id", "_bucket", "_next_lead", "_kind", *TAGS)
            .agg(F.min("_ts").alias("_first"), F.max("_ts").alias("_at"),
                 F.count_if(is_touch()).alias("_touches"), F.count_if(is_lead()).alias("_leads"),
                 F.sum(F.coalesce("amount", F.lit(0))).alias("_amount"),
                 F.sum(F.pow(F.lit(2.0), in_bucket / (half_life_days * DAY_MICROS))).alias("_weight")))


def _in_order(*keys: str) -> WindowSpec:
    """The visitor's rows by time; a lead follows touches of its instant."""
    order = [F.col("_at"), F.col("_kind"), *[part for tag in TAGS for part in null_last_key(tag)]]
    return Window.partitionBy("visitor_id", *keys).orderBy(*order)


def _so_far(*keys: str) -> WindowSpec:
    """All rows of the visitor up to each row."""
    return _in_order(*keys).rowsBetween(Window.unboundedPreceding, 0)


def _from_here(*keys: str) -> WindowSpec:
    """All rows of the visitor from each row on."""
    order = [F.col("_at"), F.col("_kind"), *[part for tag in TAGS for part in null_last_key(tag)]]
    return (Window.partitionBy("visitor_id", *keys).orderBy(*[c.desc() for c in order])
            .rowsBetween(Window.unboundedPreceding, 0))


def _per_campaign(runs: DataFrame, lead_credit: Column, revenue_credit: Column) -> DataFrame:
    return (runs.groupBy(*[F.col(c).alias(o) for c, o in zip(TAGS, OUT_TAGS)])
            .agg(F.sum(lead_credit).alias("lead_credit"), F.sum(revenue_credit).alias("revenue_credit")))


def _with_linear_shares(runs: DataFrame) -> DataFrame:
    """Add what one touch of each run earns: ``_share`` of leads, ``_revenue``."""
    counted = runs.withColumn("_k", F.nullif(F.sum("_touches").over(_so_far()), F.lit(0)))
    return counted.withColumns({
        "_share": F.sum(F.col("_leads") / F.col("_k")).over(_from_here()),
        "_revenue": F.sum(F.when(is_lead(), F.col("_amount") / F.col("_k"))).over(_from_here())})


def linear_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Each lead and its amount split equally over its touches, per campaign."""
    runs = _with_linear_shares(touch_runs(sessions, leads)).where(is_touch() & (F.col("_share") > 0))
    return _per_campaign(runs, F.col("_touches") * F.col("_share"), F.col("_touches") * F.col("_revenue"))


def time_decay_attribution(sessions: DataFrame, leads: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Each lead split over its touches with weights halving every
    ``half_life_days`` before the lead, per campaign.

    Only the ratio of a lead's weights matters, so they are measured from the start
    of the era of its latest touch, which itself weighs at least 1 there.  Broken
    clocks can put visits in 1970: a lead with no other touches still credits them
    in the right proportion.  Each run counts in its own era and, scaled down, in
    the next one; in later eras its weight is below double precision.
    """
    half_life = half_life_days * DAY_MICROS
    half_lives = F.col("_bucket") * (DEFAULT_BUCKET_SECONDS * 1_000_000) / half_life
    era = F.floor(half_lives / ERA_HALF_LIVES)
    runs = (touch_runs(sessions, leads, half_life_days)
            .withColumn("_own_era", F.when(is_touch(), era))
            .withColumns({"_last_era": F.max("_own_era").over(_so_far()),
                          "_later": F.sum("_leads").over(_from_here())})
            .where(F.col("_last_era").isNotNull() & (F.col("_later") > 0)))
    weight = F.col("_weight") * F.pow(F.lit(2.0), half_lives - F.col("_own_era") * ERA_HALF_LIVES)
    places = F.when(is_touch(), F.array(
        F.struct(F.col("_own_era").alias("era"), weight.alias("weight")),
        F.struct((F.col("_own_era") + 1).alias("era"), (weight * 2.0 ** -ERA_HALF_LIVES).alias("weight")),
    )).otherwise(F.array(F.struct(F.col("_last_era").alias("era"), F.lit(0.0).alias("weight"))))
    placed = (runs.withColumn("_place", F.explode(places))
              .withColumns({"_era": F.col("_place.era"), "_w": F.col("_place.weight")})
              .withColumn("_total", F.sum("_w").over(_so_far("_era")))
              .withColumns({
                  "_share": F.sum(F.when(is_lead(), F.col("_leads") / F.col("_total"))).over(_from_here("_era")),
                  "_revenue": F.sum(F.when(is_lead(), F.col("_amount") / F.col("_total"))).over(_from_here("_era"))}))
    none = F.lit(0.0)
    return _per_campaign(placed.where(is_touch()), F.col("_w") * F.coalesce("_share", none),
                         F.col("_w") * F.coalesce("_revenue", none))


def position_based_attribution(sessions: DataFrame, leads: DataFrame, ends: float = 0.4) -> DataFrame:
    """Each lead credits ``ends`` to its first and last touch and shares the
    rest among the touches between; one touch takes all, two share equally."""
    k = F.col("_k")
    at_end = F.when(k == 1, 1.0).when(k == 2, 0.5).otherwise(ends)
    between = F.when(k > 2, (1.0 - 2 * ends) / (k - 2)).otherwise(0.0)
    runs = (touch_runs(sessions, leads)
            .withColumns({"_k": F.sum("_touches").over(_so_far()),
                          # Leads share the number of the run that holds their last touch.
                          "_run": F.count_if(is_touch()).over(_so_far())})
            .where(k > 0))
    same_run = Window.partitionBy("visitor_id", "_run")
    sums = {}
    for name, size in (("lead", F.col("_leads")), ("revenue", F.col("_amount"))):
        given = F.when(is_lead(), size).otherwise(0)
        sums |= {f"_{name}_first": F.sum(given * at_end).over(_from_here()),
                 f"_{name}_last": F.sum(F.when(k > 1, given * at_end).otherwise(0.0)).over(same_run),
                 f"_{name}_between": F.sum(given * between).over(_from_here()),
                 f"_{name}_not_between": F.sum(given * between).over(same_run)}
    runs = runs.withColumns({**sums, "_later": F.sum("_leads").over(_from_here())})
    holds_first = (F.col("_run") == 1).cast("int")

    def credit(name: str) -> Column:
        return (holds_first * F.col(f"_{name}_first") + F.col(f"_{name}_last")
                + (F.col("_touches") - holds_first) * F.col(f"_{name}_between") - F.col(f"_{name}_not_between"))

    return _per_campaign(runs.where(is_touch() & (F.col("_later") > 0)), credit("lead"), credit("revenue"))


def _last_touch_source() -> Column:
    """For each row, a struct holding the source of the visitor's latest touch so
    far (ties by source, medium, campaign ascending, NULLs last)."""
    key = latest_first_key("_at", TAGS, null_time_first=False)
    return F.min(F.when(is_touch(), F.struct(key.alias("key"), "source"))).over(_so_far())


def attribution_model_comparison(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads credited per source under last touch, first touch and linear."""
    first = F.min(F.when(is_touch(), F.struct(earliest_first_key("_first", TAGS).alias("key"), "source")))
    runs = _with_linear_shares(touch_runs(sessions, leads)).withColumns(
        {"_last_touch": _last_touch_source(), "_first_touch": first.over(_so_far())})

    def credit(source: str, last=0, first=0, linear=0.0) -> Column:
        return F.struct(F.col(source).alias("utm_source"), *[
            (F.lit(v) if isinstance(v, (int, float)) else v).cast(t).alias(n) for v, t, n in (
                (last, "long", "last_click_leads"), (first, "long", "first_click_leads"),
                (linear, "double", "linear_leads"))])

    credits = F.when(is_touch(), F.array(credit("source", linear=F.col("_touches") * F.col("_share")))).otherwise(
        F.array(credit("_last_touch.source", last=F.col("_leads")), credit("_first_touch.source", first=F.col("_leads"))))
    return (runs.where((F.col("_share") > 0) & F.col("_k").isNotNull())
            .select(F.inline(credits)).groupBy("utm_source")
            .agg(*[F.sum(c).alias(c) for c in ("last_click_leads", "first_click_leads", "linear_leads")]))


def assisted_conversions(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Per source: leads it closed as last touch and leads it assisted.

    A source is among the touches of exactly the leads after the visitor's first
    touch from it; those that it did not close, it assisted.
    """
    runs = touch_runs(sessions, leads).withColumns(
        {"_last_touch": _last_touch_source(), "_later": F.sum("_leads").over(_from_here())})
    return (runs.where((F.col("_later") > 0) & F.col("_last_touch").isNotNull())
            .groupBy("visitor_id", F.when(is_touch(), F.col("source")).otherwise(F.col("_last_touch.source"))
                     .alias("utm_source"))
            .agg(F.max(F.when(is_touch(), F.col("_later"))).alias("_touched"),
                 F.sum("_leads").alias("_closed"))
            .groupBy("utm_source")
            .agg(F.sum("_closed").alias("last_click_leads"),
                 F.sum(F.col("_touched") - F.col("_closed")).alias("assisted_leads")))


NO_SOURCE = "(none)"
MOST_CHANNELS = 5000  # in the matrix of a Markov chain, which then takes 200 MB


def _source_changes(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads (``_kind`` 1), and the visits (``_kind`` 0) whose source ``_src`` differs from
    that of the visitor's visit before, each with the number ``_pos`` of visits up to it.

    Visits are compared within their bucket.  Only one row per bucket, with its number
    of visits and last source, is then taken along the visitor's history.
    """
    visits = sessions.where(F.col("visit_date").isNotNull() & F.col("visitor_id").isNotNull()).withColumns(
        {"_ts": F.col("visit_date"), "_kind": F.lit(0)})
    created = leads.where(F.col("visitor_id").isNotNull()).select(
        "visitor_id", F.col("created_at").alias("_ts"), F.lit(1).alias("_kind"), "lead_id")
    rows = (visits.unionByName(created, allowMissingColumns=True).withColumn("_bucket", bucket_of(F.col("_ts")))
            .repartition("visitor_id", "_bucket").distinct()
            .withColumn("_src", F.when(is_touch(), F.coalesce("source", F.lit(NO_SOURCE)))))
    in_bucket = Window.partitionBy("visitor_id", "_bucket").orderBy(
        "_ts", "_kind", *[part for tag in TAGS for part in null_last_key(tag)])
    rows = rows.select("visitor_id", "_bucket", "_kind", "lead_id", "_src",
                       F.count("_src").over(in_bucket.rowsBetween(Window.unboundedPreceding, 0)).alias("_pos"),
                       F.last("_src", ignorenulls=True).over(in_bucket.rowsBetween(Window.unboundedPreceding, -1)).alias("_before"))
    earlier = Window.partitionBy("visitor_id").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("visitor_id", "_bucket").agg(F.max(F.when(is_touch(), F.struct("_pos", "_src"))).alias("_end"))
               .select("visitor_id", "_bucket", F.coalesce(F.sum("_end._pos").over(earlier), F.lit(0)).alias("_earlier"),
                       F.last("_end._src", ignorenulls=True).over(earlier).alias("_carried")))
    differs = is_lead() | ~F.equal_null("_before", "_src")
    return (rows.where(differs).join(carried, ["visitor_id", "_bucket"])
            .withColumns({"_pos": F.col("_pos") + F.col("_earlier"), "_before": F.coalesce("_before", "_carried")})
            .where(differs).select("visitor_id", "_kind", "lead_id", "_src", "_pos"))


def conversion_paths(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Per lead: the run-collapsed sequence of sources of its visitor's timed
    visits (any medium) at or before the lead, and the number of those visits.

    Each lead takes the changes of source up to its own place in the visitor's
    history, so the work is the size of the output paths.
    """
    # Most visitors leave no lead; their visits are not carried along.
    converted = leads.where(F.col("visitor_id").isNotNull()).select("visitor_id").distinct()
    changes = _source_changes(sessions.join(converted, "visitor_id", "left_semi"), leads)
    runs = changes.where(is_touch()).select(F.col("visitor_id").alias("_visitor"), F.col("_pos").alias("_start"), "_src")
    paths = (changes.where(is_lead() & (F.col("_pos") > 0)).drop("_src")
             .join(runs, (F.col("visitor_id") == F.col("_visitor")) & (F.col("_start") <= F.col("_pos")))
             .groupBy("lead_id", "_pos").agg(F.array_sort(F.collect_list(F.struct("_start", "_src"))).alias("_runs")))
    return paths.select("lead_id", F.transform("_runs", lambda r: r["_src"]).alias("path"),
                        F.col("_pos").cast("int").alias("touches"))


def conversion_path_counts(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads, purchases and revenue per distinct source path."""
    paths = conversion_paths(sessions, leads)
    outcome = leads.select("lead_id", is_sale().alias("_sale"), F.coalesce("amount", F.lit(0)).alias("_amt"))
    return (paths.join(outcome, "lead_id")
            .groupBy("path")
            .agg(F.count(F.lit(1)).alias("leads"), F.count_if("_sale").alias("purchases"),
                 F.sum("_amt").cast("long").alias("revenue")))


def _journeys(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Touch runs and leads with their ``_journey`` and ``_channel``.

    A journey is a visitor's touches since the previous lead.  It ends with the next
    lead, or stays open.  A channel is a source; leads have none.
    """
    earlier_leads = F.count_if(is_lead()).over(_so_far()) - is_lead().cast("int")
    return touch_runs(sessions, leads).withColumns({
        "_journey": earlier_leads, "_channel": F.when(is_touch(), F.coalesce("source", F.lit(NO_SOURCE)))})


def _removal_credit(steps: pd.DataFrame) -> pd.DataFrame:
    """Share the leads by how many conversions are lost without each channel.

    ``steps`` counts the moves between channels.  Without a channel, a journey that
    reaches it ends there, so what is lost is the probability of reaching it times
    that of converting from it on.
    """
    touches = steps[steps["target"].notna()]
    channels = sorted(touches["target"].unique())
    number = {name: i for i, name in enumerate(channels)}
    size = len(channels)
    if size > MOST_CHANNELS:
        raise ValueError(f"{size} different sources are more than the {MOST_CHANNELS} that one task can hold; "
                         "clean the source tags first")
    # The last row is the start; the last two columns are a lead and an open end.
    moves = np.zeros((size + 1, size + 2))
    rows = [number.get(name, size) for name in steps["origin"]]
    columns = [size + (not lead) if name is None else number[name] for name, lead in zip(steps["target"], steps["lead"])]
    np.add.at(moves, (rows, columns), steps["moves"].to_numpy())
    moves /= moves.sum(axis=1, keepdims=True)
    visits = np.linalg.inv(np.eye(size) - moves[:size, :size])
    reached = moves[size, :size] @ visits / np.diag(visits)
    lost = reached * (visits @ moves[:size, size])
    converted = moves[size, :size] @ visits @ moves[:size, size]
    return pd.DataFrame({"utm_source": channels, "removal_effect": lost / converted if converted else lost,
                         "lead_credit": steps["leads"].sum() * lost / (lost.sum() or 1.0)})


def _moves(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Every move of a journey as ``origin, target, lead, leads``.

    The start has no ``origin``; a lead and an open end have no ``target``.  Touches are
    taken one by one in time order.  Only the first and last row of a bucket meet those
    of the visitor's other buckets, so a very busy visitor stays spread over many tasks.
    """
    order = [F.col("_ts"), F.col("_kind"), *[part for tag in TAGS for part in null_last_key(tag)]]
    in_bucket, in_history = (Window.partitionBy(*keys).orderBy(*order)
                             for keys in (("visitor_id", "_bucket"), ("visitor_id",)))
    channel = F.when(is_touch(), F.coalesce("source", F.lit(NO_SOURCE)))
    # Leads of one moment end a journey together.
    rows = (_events(sessions, leads).groupBy("visitor_id", "_bucket", "_ts", "_kind", *TAGS)
            .agg(F.count_if(is_lead()).alias("_leads"))
            .withColumns({"_channel": channel, "_opens": F.lag("_kind").over(in_bucket).isNull(),
                          "_closes": F.lead("_kind").over(in_bucket).isNull()})
            .withColumn("_origin", F.lag("_channel").over(in_bucket)))
    ends = rows.where(F.col("_opens") | F.col("_closes")).withColumns({
        "_origin": F.lag("_channel").over(in_history), "_last": F.lead("_kind").over(in_history).isNull()})

    def move(origin: str, target: Column, lead: Column, leads_: Column) -> Column:
        return F.struct(F.col(origin).alias("origin"), target.alias("target"), lead.alias("lead"), leads_.alias("leads"))

    arrival = move("_origin", F.col("_channel"), is_lead(), F.col("_leads"))
    open_end = move("_channel", F.lit(None).cast("string"), F.lit(False), F.lit(0).cast("long"))
    between = ends.select(F.inline(F.array_compact(F.array(
        F.when(F.col("_opens"), arrival), F.when(is_touch() & F.col("_last"), open_end)))))
    # Repeated touches of a channel are no move, nor is a lead without touches.
    return (rows.where(~F.col("_opens")).select(arrival.alias("move")).select("move.*").unionByName(between)
            .where(~F.equal_null("origin", "target")))


def markov_chain_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads credited to each source by its removal effect in a first-order Markov chain.

    ``removal_effect`` is the share of conversions lost without the source, and
    ``lead_credit`` shares out the leads that end a journey in that proportion.  The
    chain is estimated from all journeys; only its counts per pair of sources meet in
    one task.
    """
    return (_moves(sessions, leads)
            .groupBy("origin", "target", "lead").agg(F.count(F.lit(1)).alias("moves"), F.sum("leads").alias("leads"))
            .groupBy().applyInPandas(_removal_credit, "utm_source string, removal_effect double, lead_credit double"))


def shapley_channel_attribution(sessions: DataFrame, leads: DataFrame) -> DataFrame:
    """Leads credited to each source by Shapley values over the sets of sources on journeys.

    A set of sources is worth the leads of all journeys that need no other source.
    The Shapley value of that game splits the leads of each journey equally among its
    distinct sources, so no subsets need to be listed.  ``journeys`` also counts those
    without a lead, and ``credit_per_journey`` compares sources of different reach.
    """
    sets = (_journeys(sessions, leads).groupBy("visitor_id", "_journey")
            .agg(F.array_sort(F.collect_set("_channel")).alias("_channels"), F.sum("_leads").alias("_leads"))
            .groupBy("_channels").agg(F.count(F.lit(1)).alias("_journeys"), F.sum("_leads").alias("_leads")))
    return (sets.select(F.explode("_channels").alias("utm_source"), "_journeys",
                        (F.col("_leads") / F.size("_channels")).alias("_credit"))
            .groupBy("utm_source").agg(F.sum("_credit").alias("lead_credit"), F.sum("_journeys").alias("journeys"))
            .withColumn("credit_per_journey", F.col("lead_credit") / F.col("journeys")))
