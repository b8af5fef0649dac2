"""Mix sources to target weights by repeating or thinning their documents.

Every source gets a share of the whole corpus by weight, but never more than
``max_repeats`` times its own size; what a small source cannot take goes to the
others by weight.  A document is then repeated floor(rate) times, plus one copy
drawn with the remaining fraction as probability.  The draw is a seeded hash of
the document id, so reruns and retried tasks agree.  Each source uses the one of a few
seeds that brings its words nearest to its target.

Only one row per source is ever gathered in a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.session import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
HASH_BITS = 53  # as many as a double holds exactly
SEEDS = 64      # tried for each source


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weight_cycle: tuple[float, ...] = (1, 2, 3),
                   max_repeats: float = 3) -> DataFrame:
    """Target size per source: ``source, source_size, target, rate``.

    ``sizes`` has ``source`` and ``size``, one row per document.  Sources in code
    point order, null last, take the weights of ``weight_cycle`` in turn.  The
    targets add up to the size of the corpus.  A source without words has target
    and rate 0; an empty input gives an empty result.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weight_cycle])
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(cycle, ((F.row_number().over(by_name) - 1) % len(weight_cycle) + 1)
                                                  .cast("int")))
               .withColumn("cap", F.col("source_size") * F.lit(float(max_repeats))))
    # Sources fill up in the order of cap / weight.  `level` is the share per unit
    # of weight if exactly the sources before this one are full; its maximum over
    # all sources is the level at which the targets add up to the corpus.
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    onward = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    target = F.least(F.col("cap"), F.col("weight") * F.max("level").over(everything))
    return (sources.withColumn("level", level)
            .select("source", "source_size", target.alias("target"))
            .withColumn("rate", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size"))
                        .otherwise(F.lit(0.0))))


def copies(rate: Column, doc_id: Column, seed: Column) -> Column:
    """How often a document is emitted: floor(rate) plus a seeded draw of the rest."""
    draw = F.shiftrightunsigned(F.xxhash64(seed, doc_id), 64 - HASH_BITS) / F.lit(float(2 ** HASH_BITS))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def source_plan(sizes: DataFrame, weight_cycle: tuple[float, ...], max_repeats: float, seed: int) -> DataFrame:
    """``source_targets`` with a ``seed`` for each source, stored.

    One draw per document leaves a source with few or uneven documents off its target.
    So ``SEEDS`` seeds are tried in one pass over the stored ``sizes``, and each source
    takes the one whose words come nearest; the smaller seed of two equally near.
    """
    targets = stage(source_targets(sizes, weight_cycle, max_repeats), "mixing-targets")
    joined = sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
    seeds = range(seed, seed + SEEDS)
    taken = [F.sum(F.col("d.size") * copies(F.col("t.rate"), F.col("d.doc_id"), F.lit(s))).alias(f"taken_{s}") for s in seeds]
    off = [F.struct(F.abs(F.col(f"taken_{s}") - F.col("target")).alias("off"), F.lit(s).alias("seed")) for s in seeds]
    tried = joined.groupBy("t.source", "t.source_size", "t.target", "t.rate").agg(*taken)
    return stage(tried.select("source", "source_size", "target", "rate", F.array_min(F.array(*off))["seed"].alias("seed")),
                 "mixing-plan")


def planned_copies(docs: DataFrame, weight_cycle: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3,
                   seed: int = 17) -> DataFrame:
    """The mix as a plan: ``doc_id, size, source_size, target, rate, copies``.

    ``docs`` has ``doc_id``, ``text`` and ``source``; other columns are ignored.
    Null text has size 0, null sources form one source, and rows that repeat a
    ``doc_id`` share one draw.  Texts are counted once; the plan is joined from
    the stored counts.
    """
    sizes = stage(docs.select("doc_id", "source", word_count("text").alias("size")), "mixing-sizes")
    plan = source_plan(sizes, weight_cycle, max_repeats, seed)
    joined = sizes.alias("d").join(plan.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")), "left")
    return joined.select("d.doc_id", "d.size", "t.source_size", "t.target", "t.rate",
                         copies(F.col("t.rate"), F.col("d.doc_id"), F.col("t.seed")).alias("copies"))


def mix_sources(docs: DataFrame, weight_cycle: tuple[float, ...] = (1, 2, 3), max_repeats: float = 3,
                seed: int = 17) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as its plan says.

    All columns of ``docs`` are returned as they are, whatever their names; the
    null and repeated-row rules are those of ``planned_copies``.
    """
    sizes = stage(docs.select("doc_id", "source", word_count("text").alias("size")), "mixing-sizes")
    plan = source_plan(sizes, weight_cycle, max_repeats, seed)
    rows = docs.select("doc_id", "source", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    times = copies(F.col("t.rate"), F.col("d.doc_id"), F.col("t.seed"))
    return (rows.alias("d").join(plan.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")), "inner")
            .select("d.row", F.explode(F.array_repeat(F.lit(True), times.cast("int"))))
            .select("row.*"))
