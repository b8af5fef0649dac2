"""A prefix trie over conversations, to find beginnings that many of them share.

Turns are numbered by digest, so a conversation is a path of turn ids.  Equal
conversations are merged first.  The trie is built as a burst trie: all paths start in
one container under the root.  A container with more than ``CONTAINER_PATHS`` distinct
paths bursts into one for each next turn id, below the longest beginning that all its
paths share, until every container is small.  Containers are then dealt to tasks,
sorted, and swept into nodes, one container in memory at a time.  The few nodes above
them take their totals from the containers below.

A trie of N distinct paths has at most N / ``CONTAINER_PATHS`` burst containers per
level, and one level is burst at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.session import stage

CONTAINER_PATHS = 1000
MEMBER_RANGE = 10_000   # conversation ids that are listed in one piece
DIGEST, SIZE = 32, 8    # hex digits of a turn's digest and of its text's length
WIDTH = DIGEST + SIZE
NOBODY = hashlib.sha256().hexdigest()
NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
        "saved_tokens bigint, ends_sha256 string")
PLACE = "struct<conv_id:bigint,depth:bigint>"  # names a node: its smallest member and its depth


def turn_id(turn: Column) -> Column:
    """Digest of a turn's role and text, followed by the length of the text in code points."""
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    whole = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.concat(F.substring(F.sha2(whole, 256), 1, DIGEST), F.lpad(F.hex(F.length(text)), SIZE, "0"))


def _beginning(path: Column | str, turns: Column) -> Column:
    return F.substring(path, F.lit(1), (turns * WIDTH).cast("int"))


def _merge_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its lists of members, which come in ascending order."""
    rows, digest = [], hashlib.sha256()
    for batch in batches:
        for path, members, first, ids in zip(*[c.to_pylist() for c in batch.columns]):
            if rows and rows[-1][0] == path:
                digest.update(b"," + ids.encode())
                rows[-1] = (path, rows[-1][1] + members, rows[-1][2], digest.hexdigest())
            else:
                digest = hashlib.sha256(ids.encode())
                rows.append((path, members, first, digest.hexdigest()))
        # The last path may go on in the next batch.
        if len(rows) > 1:
            yield _record_batch(rows[:-1], ["path", "members", "conv_id", "ends"])
            rows = rows[-1:]
    if rows:
        yield _record_batch(rows, ["path", "members", "conv_id", "ends"])


def _record_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    text = ("path", "ends", "ends_sha256")
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.string() if n in text else pa.int64()) for n, c in zip(names, zip(*rows))], names)


def distinct_paths(conversations: DataFrame) -> DataFrame:
    """``path, members, conv_id, ends``: each different conversation, how many there are,
    their smallest id, and the SHA-256 of all their ids, ascending and joined by commas.

    Ids are first listed by ranges, so that a conversation with very many copies
    reaches its task as a few long lists.
    """
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    paths = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.array_join(F.transform(turns, turn_id), "").alias("path"))
    ids = F.sort_array(F.collect_set("conv_id"))
    listed = (paths.groupBy("path", F.floor(F.col("conv_id") / MEMBER_RANGE).alias("range")).agg(ids.alias("ids"))
              .select("path", "range", F.size("ids").cast("long").alias("members"), F.col("ids")[0].alias("conv_id"),
                      F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids")))
    return (listed.repartition("path").sortWithinPartitions("path", "range").drop("range")
            .mapInArrow(_merge_members, "path string, members bigint, conv_id bigint, ends string"))


def burst(paths: DataFrame, container_paths: int = CONTAINER_PATHS) -> tuple[DataFrame, DataFrame | None]:
    """Deal stored ``paths`` to containers of at most ``container_paths`` paths.

    Returns the paths with ``reach``, the depth of their container's head, and
    ``line``, the burst containers above it; and the burst containers, if any.  A
    path that ends where a container bursts has a ``reach`` beyond its own length.
    """
    waiting = paths.withColumns({"reach": F.lit(0), "line": F.array().cast(f"array<{PLACE}>")})
    settled, burst_ones = [], []
    while True:
        head = _beginning("path", F.col("reach"))
        unfinished = F.length("path") >= F.col("reach") * WIDTH
        shortest = (F.least(F.length("low"), F.length("high")) / WIDTH).cast("int")
        same = F.filter(F.sequence(F.lit(0), shortest), lambda i: _beginning("low", i) == _beginning("high", i))
        large = (waiting.where(unfinished).groupBy(head.alias("head"))
                 .agg(F.count(F.lit(1)).alias("paths"), F.sum("members").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                      F.min("path").alias("low"), F.max("path").alias("high"), F.max("line").alias("above"))
                 .where(F.col("paths") > container_paths)
                 .select("head", "n_convs", "conv_id", "low", "above", (F.length("head") / WIDTH).cast("long").alias("top"),
                         (F.size(same) - 1).cast("long").alias("bottom")))
        large = stage(large, "trie-bursts")
        if large.isEmpty():
            settled.append(waiting)
            return reduce(DataFrame.unionByName, settled), reduce(DataFrame.unionByName, burst_ones) if burst_ones else None
        burst_ones.append(large)
        place = F.struct(F.col("b.conv_id").alias("conv_id"), F.col("b.bottom").alias("depth"))
        again = unfinished & F.col("b.head").isNotNull()
        dealt = stage(waiting.alias("w").join(large.alias("b"), head == F.col("b.head"), "left").select(
            "path", "members", "w.conv_id", "ends", again.alias("again"),
            F.when(again, F.col("b.bottom") + 1).otherwise(F.col("reach")).cast("int").alias("reach"),
            F.when(again, F.concat("line", F.array(place))).otherwise(F.col("line")).alias("line")), "trie-containers")
        settled.append(dealt.where("not again").drop("again"))
        waiting = dealt.where("again").drop("again")


def container_nodes(rows: list[tuple[str, int, int, str]], reach: int, above: int | None) -> list[tuple]:
    """The nodes of one container from its sorted ``path, members, conv_id, ends``.

    ``reach`` is the depth of the container's head, ``above`` names the head's parent.
    """
    nodes: list[dict] = []
    line: list[int] = []  # numbers of the nodes on the current path
    before = ""
    for path, members, conv_id, ends in rows:
        turns, kept = len(path) // WIDTH, min(len(line), 1)  # all share the head
        while kept < len(line) and path[(at := (reach + kept - 1) * WIDTH):at + WIDTH] == before[at:at + WIDTH]:
            kept += 1
        del line[kept:]
        for depth in range(reach + kept, turns + 1):
            size = int(path[depth * WIDTH - SIZE:depth * WIDTH], 16) if depth else 0
            nodes.append({"first": conv_id, "depth": depth, "parent": line[-1] if line else None, "members": 0,
                          "children": 0, "leaves": 0, "saved": 0, "size": size, "ends": NOBODY})
            line.append(len(nodes) - 1)
        nodes[line[-1]].update(members=members, first=conv_id, ends=ends)
        before = path
    for node in reversed(nodes):  # children come after their parents
        node["leaves"] = node["leaves"] or 1
        node["saved"] += (node["members"] - 1) * node["size"]
        if node["parent"] is not None:
            parent = nodes[node["parent"]]
            parent["first"] = min(parent["first"], node["first"])
            parent["children"] += 1
            for total in ("members", "leaves", "saved"):
                parent[total] += node[total]
    return [(n["first"], n["depth"], above if n["parent"] is None else nodes[n["parent"]]["first"], n["members"],
             n["children"], n["leaves"], n["saved"], n["ends"]) for n in nodes]


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all containers in a task, whose rows come sorted by path."""
    names = [column.split()[0] for column in NODE.split(", ")]
    held, head, reach, above = [], None, 0, None
    for batch in batches:
        nodes = []
        for path, members, conv_id, ends, row_reach, row_above in zip(*[c.to_pylist() for c in batch.columns]):
            if path[:row_reach * WIDTH] != head:
                if held:
                    nodes += container_nodes(held, reach, above)
                held, head, reach, above = [], path[:row_reach * WIDTH], row_reach, row_above
            held.append((path, members, conv_id, ends))
        if nodes:
            yield _record_batch(nodes, names)
    if held:
        yield _record_batch(container_nodes(held, reach, above), names)


def _upper_nodes(bursts: DataFrame, lower: DataFrame, ended: DataFrame) -> DataFrame:
    """The nodes of burst containers, from the totals of the containers below them.

    A burst container stands for the nodes from its ``top``, where it was opened, to its
    ``bottom``, the end of what its paths share.
    """
    lengths = F.transform(F.sequence("top", "bottom"), lambda d: F.when(d > 0, F.conv(
        F.substring("low", (d * WIDTH - SIZE + 1).cast("int"), F.lit(SIZE)), 16, 10).cast("long")).otherwise(F.lit(0)))
    saved = F.transform(lengths, lambda size: size * (F.col("n_convs") - 1))
    own = F.struct("conv_id", F.col("bottom").alias("depth"))
    bursts = bursts.select("conv_id", "top", "bottom", "n_convs", "above", own.alias("place"), saved.alias("saved"))
    parent = F.try_element_at("above", F.lit(-1))
    none = F.lit(0).cast("long")
    heads = lower.alias("l").join(bursts.alias("b"), (F.col("l.parent_conv_id") == F.col("b.conv_id"))
                                  & (F.col("l.depth") == F.col("b.bottom") + 1), "left_semi")
    below = (heads
             .select(F.struct(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth")).alias("place"),
                     F.lit(1).cast("long").alias("children"), F.col("n_leaves").alias("leaves"),
                     F.col("saved_tokens").alias("saved")))
    inner = bursts.where(F.size("above") > 0).select(parent.alias("place"), F.lit(1).cast("long").alias("children"),
                                                     none.alias("leaves"), none.alias("saved"))
    chains = bursts.select("place", none.alias("children"), none.alias("leaves"),
                           F.aggregate("saved", none, lambda a, b: a + b).alias("saved"))
    direct = (below.unionByName(inner).unionByName(chains).groupBy("place")
              .agg(*[F.sum(c).alias(c) for c in ("children", "leaves", "saved")]))
    line = bursts.select("place", F.explode(F.concat("above", F.array("place"))).alias("upper"))
    whole = (line.join(direct, "place").groupBy(F.col("upper").alias("place"))
             .agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("all_saved")))
    found = (bursts.join(direct.select("place", "children"), "place").join(whole, "place").join(ended, "place", "left")
             .select("*", F.posexplode(F.sequence("top", "bottom")).alias("step", "depth")))
    last = F.col("depth") == F.col("bottom")
    earlier = F.aggregate(F.slice("saved", F.lit(1), F.col("step")), none, lambda a, b: a + b)
    return found.select(
        "conv_id", "depth", F.when(F.col("step") > 0, F.col("conv_id")).otherwise(parent["conv_id"]).alias("parent_conv_id"),
        "n_convs", F.when(last, F.col("children")).otherwise(F.lit(1)).cast("long").alias("n_children"), "n_leaves",
        (F.col("all_saved") - earlier).alias("saved_tokens"),
        F.when(last & F.col("ends").isNotNull(), F.col("ends")).otherwise(F.lit(NOBODY)).alias("ends_sha256"))


def conversation_trie(conversations: DataFrame, container_paths: int = CONTAINER_PATHS) -> DataFrame:
    """Every different beginning of the conversations, as a node of their trie.

    ``conversations`` has ``conv_id`` and ``turns``, an array of ``role, text``, one
    row per conversation; other columns are ignored.  Null turns, roles and texts are
    empty.  A conversation without turns belongs to the root alone, repeated rows
    count once, and rows without ``conv_id`` are left out.  No conversations give no
    nodes.

    Returns ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens, ends_sha256``: a node is named by its depth and its smallest member.
    ``saved_tokens`` is what storing each text of its subtree once saves, in code
    points; ``ends_sha256`` covers the ids of the conversations that end at the node.
    """
    paths = stage(distinct_paths(conversations), "trie-paths")
    dealt, bursts = burst(paths, container_paths)
    above = F.try_element_at("line", F.lit(-1))
    inside = F.length("path") >= F.col("reach") * WIDTH
    swept = (dealt.where(inside).repartition(_beginning("path", F.col("reach"))).sortWithinPartitions("path")
             .select("path", "members", "conv_id", "ends", F.col("reach").cast("long"), above["conv_id"].alias("above"))
             .mapInArrow(_sweep, NODE))
    if bursts is None:
        return swept
    lower = stage(swept, "trie-nodes")
    ended = dealt.where(~inside).select(above.alias("place"), "ends")
    return lower.unionByName(_upper_nodes(bursts, lower, ended))
