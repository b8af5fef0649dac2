"""Near-duplicate documents by SimHash fingerprints and vantage-point trees.

A document's 64-bit fingerprint has each bit set that is set in more than half of
the hashes of its word shingles.  Documents whose fingerprints differ in at most
``max_bits`` bits are linked, and linked documents form a component.

Fingerprints are searched as one vantage-point tree spread over the cluster.  Its
top levels, built from a bounded sample, cut the fingerprints into shards; one
within ``max_bits`` of a shard's boundary is also sent there as a query.  Within a
shard a local tree prunes branches by the triangle inequality, so every linked
pair is found exactly.  Equal fingerprints enter the search once, and a shard
returns a spanning forest of its links instead of all pairs of a group.

Fingerprints of unlike texts are nearly random, so many lie near a boundary.  At three
bits each one goes to about 6 shards when there are a million different fingerprints, to
30 at 17 million, 70 at 67 million and 110 at 270 million.  A shard then receives some
seven million rows, which is about as far as the search should be taken in one piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.batches import by_text_size
from clickledger.llm.components import connected_components
from clickledger.session import stage

HASH_SEED = 42
SAMPLE_ROWS = 4096      # fingerprints the top of the tree is built from
SHARD_ROWS = 65_536     # fingerprints a shard owns, about
LEAF_ROWS = 64          # fingerprints compared one by one
BLOCK_ROWS = 16_384     # queries compared with a leaf at once


def fingerprint(text: bytes, shingle_words: int = 3) -> bytes:
    """SimHash of one UTF-8 text, eight bytes, highest bit first.

    A-Z count as a-z and words end at ASCII white space.  A text of fewer words
    than a shingle is one shingle; a text without words has fingerprint zero.
    """
    words = text.lower().split()
    if not words:
        return bytes(8)
    shifted = [words[i:] for i in range(min(shingle_words, len(words)))]
    hashes = b"".join([xxhash.xxh64_digest(b" ".join(shingle), HASH_SEED) for shingle in zip(*shifted)])
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(rows), 4096):
        counts += np.unpackbits(rows[start:start + 4096], axis=1).sum(axis=0, dtype=np.int64)
    return np.packbits(2 * counts > len(rows)).tobytes()


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (bigint) per row of ``docs``; null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            found = [fingerprint(t, shingle_words) for t in batch.column("text").cast(pa.binary()).to_pylist()]
            values = np.frombuffer(b"".join(found), ">i8").astype("i8")
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(values)], ["doc_id", "fingerprint"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, fingerprint bigint")


def _distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


class _Tree:
    """A vantage-point tree over unsigned 64-bit fingerprints.

    A node keeps its vantage point and radius; points within the radius go to the
    inner branch, the others to the outer one.
    """

    def __init__(self, points: np.ndarray, leaf_rows: int, depth: int = 64) -> None:
        self.points, self.leaves = points, []
        self.root = self._build(np.arange(len(points)), leaf_rows, depth)

    def _build(self, members: np.ndarray, leaf_rows: int, depth: int):
        if depth and len(members) > leaf_rows:
            vantage = self.points[members[len(members) // 2]]
            away = _distance(self.points[members], vantage)
            radius = int(np.median(away))
            inner = away <= radius
            if inner.all():  # more than half lie at the largest distance
                inner, radius = away < radius, radius - 1
            if inner.any() and not inner.all():
                return (vantage, radius, self._build(members[inner], leaf_rows, depth - 1),
                        self._build(members[~inner], leaf_rows, depth - 1))
        self.leaves.append(members)
        return len(self.leaves) - 1

    def visit(self, queries: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
        """Each leaf with the positions in ``queries`` that may have a point within ``reach`` there."""
        open_nodes = [(self.root, np.arange(len(queries)))]
        while open_nodes:
            node, asked = open_nodes.pop()
            if not len(asked):
                continue
            if isinstance(node, int):
                yield node, asked
                continue
            vantage, radius, inner, outer = node
            away = _distance(queries[asked], vantage).astype(np.int16)
            open_nodes.append((inner, asked[away <= radius + reach]))
            open_nodes.append((outer, asked[away > radius - reach]))


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    found = parent[nodes]
    while True:
        above = parent[found]
        if np.array_equal(above, found):
            return found
        found = above


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of ``a[i]`` and ``b[i]`` for all i; the smallest node is the root."""
    while len(a):
        x, y = _roots(parent, a), _roots(parent, b)
        parent[a], parent[b] = np.minimum(parent[a], x), np.minimum(parent[b], y)
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(parent, np.maximum(x, y), np.minimum(x, y))


def shard_links(own: np.ndarray, guests: np.ndarray, max_bits: int) -> np.ndarray:
    """A spanning forest of the links between ``own`` and ``own`` or ``guests``.

    Returns the root position of every fingerprint, own ones first.
    """
    everything = np.concatenate([own, guests])
    parent = np.arange(len(everything))
    tree = _Tree(own, LEAF_ROWS)
    for leaf, asked in tree.visit(everything, max_bits):
        members = tree.leaves[leaf]
        for start in range(0, len(asked), BLOCK_ROWS):
            block = asked[start:start + BLOCK_ROWS]
            for first in range(0, len(members), LEAF_ROWS):
                some = members[first:first + LEAF_ROWS]
                near = np.nonzero(_distance(everything[block][:, None], own[some][None, :]) <= max_bits)
                a, b = block[near[0]], some[near[1]]
                _unite(parent, a[a != b], b[a != b])
    return _roots(parent, np.arange(len(everything)))


def similar_links(nodes: DataFrame, max_bits: int = 3, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Links ``a, b`` that connect all nodes within ``max_bits`` of each other.

    ``nodes`` is a stored table ``fingerprint, node`` with distinct fingerprints.
    """
    count = nodes.count()
    depth = max(0, int(np.ceil(np.log2(max(count, 1) / shard_rows))))
    # Each task offers only its share of the sample.
    share = int(min(1.0, 2 * SAMPLE_ROWS / max(count, 1)) * (1 << 30))
    place = F.pmod(F.xxhash64("fingerprint"), F.lit(1 << 30))
    sample = nodes.select("fingerprint").where(place < share).orderBy(place, "fingerprint").limit(SAMPLE_ROWS).collect()
    top = _Tree(np.array([r[0] for r in sample], "i8").view("u8"), 1, depth)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column("fingerprint").to_numpy().view("u8")
            home = np.empty(len(prints), np.int32)
            for leaf, asked in top.visit(prints, 0):
                home[asked] = leaf
            for leaf, asked in top.visit(prints, max_bits):
                part = batch.take(pa.array(asked))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(asked), leaf, np.int32)), *part.columns, pa.array(home[asked] == leaf)],
                    ["shard", "fingerprint", "node", "own"])

    def search(shard: pa.Table) -> pa.Table:
        own = shard.column("own").to_numpy()
        prints, node = shard.column("fingerprint").to_numpy().view("u8"), shard.column("node").to_numpy()
        order = np.concatenate([np.flatnonzero(own), np.flatnonzero(~own)])
        prints, node = prints[order], node[order]
        roots = shard_links(prints[:own.sum()], prints[own.sum():], max_bits)
        linked = roots != np.arange(len(roots))
        return pa.table({"a": node[linked], "b": node[roots[linked]]})

    dealt = nodes.select("fingerprint", "node").mapInArrow(
        deal, "shard int, fingerprint bigint, node bigint, own boolean")
    return dealt.groupBy("shard").applyInArrow(search, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 lower-case hex digits; ``component_id`` is the smallest
    ``doc_id`` reachable over links.  Null text counts as empty, and documents
    without words are linked to each other.  A row without ``doc_id`` takes the
    component of the documents with its fingerprint, or null if there is none.
    Repeated rows get equal results; an empty input gives an empty result.
    """
    prints = stage(fingerprints(docs, shingle_words), "simhash-prints")
    nodes = stage(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
                  "simhash-nodes")
    links = similar_links(nodes.select("fingerprint", F.col("fingerprint").alias("node")), max_bits)
    groups = stage(nodes.join(connected_components(links).withColumnRenamed("node", "fingerprint"), "fingerprint"),
                   "simhash-groups")
    named = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = groups.join(named, "component").select("fingerprint", "component_id")
    labelled = stage(nodes.join(linked, "fingerprint", "left")
                     .select("fingerprint", F.coalesce("component_id", "first_id").alias("component_id")), "simhash-labels")
    return prints.join(labelled, "fingerprint", "left").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The document with the smallest id of each component, with all its columns.

    Rows without ``doc_id`` cannot be told apart and stay.  Different texts that share a
    ``doc_id`` are only dropped together, so no text goes for another's sake.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    dropped = (found.groupBy(F.col("doc_id").alias("dropped_id")).agg(F.bool_and(F.col("doc_id") != F.col("component_id")).alias("go"))
               .where("go").select("dropped_id"))
    rows = docs.select("doc_id", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(dropped, rows.doc_id == dropped.dropped_id, "left_anti").select("row.*")
