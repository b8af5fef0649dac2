"""Connected components of a link table, computed in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.session import stage


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a, b``, both bigint).

    ``component`` is the smallest node reachable.  Alternating star contraction:
    each pass links the neighbours of a node to the smallest node known nearby,
    until every component is one star.  Neighbourhoods are only ever reduced to
    their minimum, never gathered, and each pass is stored in the shared
    checkpoint folder.  Rows with a null end are ignored.
    """
    edges = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "components")
    before = None
    while True:
        edges = stage(_small_star(_large_star(edges)), "components")
        # A star forest is the fixed point: the links no longer change.
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    hubs = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(hubs)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    nearest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("hub"))
    return (both.join(nearest, "a").where("b > a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
            .where("a <> b").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    nearest = edges.groupBy("a").agg(F.min("b").alias("hub"))
    moved = edges.join(nearest, "a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
    return moved.unionByName(nearest.select("a", F.col("hub").alias("b"))).where("a <> b").distinct()
