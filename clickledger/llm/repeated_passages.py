"""Remove passages that already occur in an earlier document, by suffix arrays.

A byte goes when it is covered by a string of ``MATCH`` bytes that also starts in
a document with a smaller ``doc_id``.  Strings are compared on the texts as given,
and never across documents.

The strings of a text are cut into runs with a common landmark, the smallest hash
of ``LANDMARK`` bytes inside the string.  Bytes that a sample shows to be common, such
as those of a short footer, are a landmark only for strings that hold nothing else;
otherwise all surroundings of the footer would meet in one task.  Equal strings have
equal landmarks, whatever the sample shows, so:

1. landmarks are dealt to shards by hash, where those of a single document drop out;
2. the remaining runs, as short pieces of text, go to the shard of their landmark;
3. each shard sorts the suffixes of its distinct pieces, and common prefixes of
   ``MATCH`` bytes name the first document of every string.  A shard with much text
   has several suffix arrays, which are merged by binary search;
4. the covered ranges return to their documents.

Shards and parts grow in number with the corpus and not in size.  Equal pieces are
sent once per part, so that groups of copies stay small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.llm.batches import by_text_size
from clickledger.llm.suffix_arrays import common_prefixes, find_prefixes, suffix_array, words_at

MATCH = 50
LANDMARK = 16            # bytes, a multiple of eight
PART_BYTES = 3_000_000   # text in a part of the corpus, and landmarks' share of a shard, about
ARRAY_BYTES = 2_000_000  # text under one suffix array
SAMPLE_BYTES = 4_000_000  # text searched for common landmarks, at least about
SAMPLE_SHARE = 1 / 2000   # of a large corpus, enough to see each landmark that would fill a part
GROUP_BYTES = 250_000     # of the sample counted in a task
SEPARATOR = b"\xff"      # never part of UTF-8


def _hashes(joined: bytes) -> np.ndarray:
    """A 63-bit hash of the ``LANDMARK`` bytes from each position on; ``joined`` has twice as many of padding."""
    size = len(joined) - 2 * LANDMARK
    words = words_at(np.frombuffer(joined, np.uint8), size + LANDMARK - 8, "<u8") * np.uint64(0x9E3779B97F4A7C15)
    words ^= words >> np.uint64(32)
    key = words[:size].copy()
    for offset in range(8, LANDMARK, 8):
        key *= np.uint64(0xC2B2AE3D27D4EB4F)
        key += words[offset:offset + size]
    key *= np.uint64(0xBF58476D1CE4E5B9)
    key ^= key >> np.uint64(31)
    key >>= np.uint64(1)
    return key


class Runs:
    """Runs of string starts with a common landmark in a list of texts.

    ``common`` has the sorted hashes that are landmarks only where there is no other.
    """

    def __init__(self, texts: list[bytes], shards: int, common: np.ndarray) -> None:
        self.joined = b"".join(texts) + bytes(2 * LANDMARK)
        size = len(self.joined) - 2 * LANDMARK
        lengths = np.array([len(t) for t in texts], np.int64)
        self.begin = np.cumsum(lengths) - lengths
        key = _hashes(self.joined)
        if len(common):
            # Few hashes share their leading bits with a common one.
            leading = np.zeros(1 << 20, bool)
            leading[common >> np.uint64(43)] = True
            maybe = np.flatnonzero(leading[key >> np.uint64(43)])
            near = common[np.minimum(np.searchsorted(common, key[maybe]), len(common) - 1)]
            key[maybe[near == key[maybe]]] |= np.uint64(1 << 63)
        span, reach = MATCH - LANDMARK + 1, 1  # hashes in a string; hashes reduced so far
        while reach < span:
            step = min(reach, span - reach)
            np.minimum(key[:-step], key[step:], out=key[:-step])
            reach += step
        whole = np.repeat(self.begin + lengths, lengths) - np.arange(size) >= MATCH
        same = (key[1:] == key[:-1]) & whole[1:] & whole[:-1]
        starts = np.flatnonzero(whole & ~np.concatenate([[False], same])[:size])
        ends = np.flatnonzero(whole & ~np.concatenate([same, [False]])[:size])
        self.text = np.searchsorted(self.begin, starts, side="right") - 1
        self.start = starts - self.begin[self.text]
        self.count = ends - starts + 1
        mixed = key[starts] * np.uint64(0x94D049BB133111EB)
        self.shard = ((mixed >> np.uint64(32)) % np.uint64(shards)).astype(np.int64)
        self.key = mixed.astype(np.uint32)

    def once_a_text(self) -> np.ndarray:
        """One run for each landmark of each text."""
        landmark = self.shard << 32 | self.key
        order = np.lexsort((landmark, self.text))
        new = (np.diff(landmark[order], prepend=-1) != 0) | (np.diff(self.text[order], prepend=-1) != 0)
        return order[new]

    def piece(self, run: int) -> bytes:
        """All bytes of the strings of one run."""
        at = self.begin[self.text[run]] + self.start[run]
        return self.joined[at:at + self.count[run] + MATCH - 1]


def _packed(groups: np.ndarray, group_name: str, columns: dict[str, np.ndarray]) -> pa.Table:
    """One row per group, each column's values packed into a binary."""
    order = np.argsort(groups, kind="stable")
    heads = np.flatnonzero(np.diff(groups[order], prepend=-1))
    bounds = np.append(heads, len(order))
    table = {group_name: pa.array(groups[order][heads].astype(np.int32))}
    for name, values in columns.items():
        raw = values[order]
        table[name] = pa.array([raw[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
    return pa.table(table)


def _unpacked(table: pa.Table, name: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(table.column(name).to_pylist()), kind)


def _versions(ids: list, texts: list[bytes]) -> np.ndarray:
    """The number of each text among the distinct texts of its ``doc_id``."""
    known: dict = {}
    for doc_id, text in zip(ids, texts):
        known.setdefault(doc_id, set()).add(text)
    number = {(i, t): n for i, found in known.items() if len(found) > 1 for n, t in enumerate(sorted(found))}
    return np.array([number.get((i, t), 0) if number else 0 for i, t in zip(ids, texts)], np.uint32)


def common_landmarks(rows: DataFrame, total: int, part_bytes: int = PART_BYTES) -> np.ndarray:
    """Sorted hashes of the bytes whose surroundings would fill a part, judged by a sample of ``rows``.

    ``total`` is the size of all texts.  The sample only decides how evenly the work is spread.
    """
    share = min(1.0, max(SAMPLE_BYTES / max(total, 1), SAMPLE_SHARE))
    groups = int(share * total // GROUP_BYTES) + 1
    most = max(part_bytes / (2 * MATCH) * share, 3)

    def sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            key = _hashes(b"".join(texts) + bytes(2 * LANDMARK))
            yield from _packed((key % np.uint64(groups)).astype(np.int64), "part", {"key": key}).to_batches()

    def counted(group: pa.Table) -> pa.Table:
        key, count = np.unique(_unpacked(group, "key", "<i8"), return_counts=True)
        return pa.table({"keys": pa.array([key[count > most].tobytes()], pa.binary())})

    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    found = (chosen.select("text").mapInArrow(sampled, "part int, key binary")
             .groupBy("part").applyInArrow(counted, "keys binary").collect())
    return np.sort(np.frombuffer(b"".join(bytes(r[0]) for r in found), "<u8"))


def _shared_landmarks(shard: pa.Table, parts: int) -> pa.Table:
    """The landmarks of one shard that occur in more than one document, for each part that has them."""
    key, doc = _unpacked(shard, "key", "<u4"), _unpacked(shard, "doc", "<i8")
    order = np.argsort(key, kind="stable")
    heads = np.flatnonzero(np.concatenate([[True], np.diff(key[order]) != 0]))
    several = np.minimum.reduceat(doc[order], heads) != np.maximum.reduceat(doc[order], heads)
    kept = order[np.repeat(several, np.diff(np.append(heads, len(order))))]
    wanted = np.unique((doc[kept] % parts) << 32 | key[kept])
    found = _packed(wanted >> 32, "part", {"key": wanted.astype(np.uint32)})
    return found.append_column("shard", pa.array([shard.column("shard")[0].as_py()] * len(found), pa.int32()))


def _pieces(docs: pa.Table, shared: pa.Table, shards: int, common: np.ndarray) -> pa.Table:
    """Pieces of one part's texts to compare, by shard, with the places they stand."""
    names = ["shard", "pieces", "lengths", "piece", "doc", "version", "start"]
    empty = pa.table({n: pa.array([], pa.int32() if n == "shard" else pa.binary()) for n in names})
    docs = docs.filter(docs.column("doc_id").is_valid())
    if not docs.num_rows or not shared.num_rows:
        return empty
    texts = docs.column("text").cast(pa.binary()).to_pylist()
    ids, runs = docs.column("doc_id").to_numpy(), Runs(texts, shards, common)
    sizes = pc.binary_length(shared.column("key")).to_numpy() // 4
    wanted = np.repeat(shared.column("shard").to_numpy().astype(np.int64), sizes) << 32 | _unpacked(shared, "key", "<u4")
    kept = np.flatnonzero(np.isin(runs.shard << 32 | runs.key, wanted))
    kept = kept[np.argsort(runs.shard[kept], kind="stable")]
    if not len(kept):
        return empty
    versions = _versions(ids.tolist(), texts)
    rows = []
    for group in np.split(kept, np.flatnonzero(np.diff(runs.shard[kept])) + 1):
        number: dict[bytes, int] = {}
        piece = [number.setdefault(runs.piece(r), len(number)) for r in group.tolist()]
        rows.append((int(runs.shard[group[0]]), b"".join(number), np.array([len(p) for p in number], "<u4").tobytes(),
                     np.array(piece, "<u4").tobytes(), ids[runs.text[group]].tobytes(),
                     versions[runs.text[group]].tobytes(), runs.start[group].astype("<u4").tobytes()))
    return pa.table([pa.array(c, f.type) for c, f in zip(zip(*rows), empty.schema)], names=names)


def first_documents(pieces: list[bytes], docs: np.ndarray, array_bytes: int = ARRAY_BYTES) -> np.ndarray:
    """The smallest document that holds each string of the pieces, piece by piece.

    ``docs`` has the smallest document of each piece as a whole.
    """
    lengths = np.array([len(p) + 1 for p in pieces])
    block = (np.cumsum(lengths) - lengths) // array_bytes
    arrays = []
    for at, end in zip(bounds := np.searchsorted(block, np.unique(block)).tolist(), [*bounds[1:], len(pieces)]):
        raw = SEPARATOR.join([*pieces[at:end], b""])
        text, size = np.frombuffer(raw + bytes(MATCH + 8), np.uint8), lengths[at:end]
        starts = np.cumsum(size) - size
        order = suffix_array(text, len(raw))
        # Only suffixes with MATCH bytes of their own piece left are strings.
        strings = np.repeat(starts + size - 1, size) - np.arange(len(raw)) >= MATCH
        new = common_prefixes(text, order, starts, starts + size - MATCH, MATCH) < MATCH
        heads = np.flatnonzero(new)
        first = np.minimum.reduceat(np.repeat(docs[at:end], size)[order], heads)
        group = np.empty(len(raw), np.int64)
        group[order] = np.cumsum(new) - 1
        known = np.flatnonzero(strings[order[heads]])
        arrays.append((text, order[heads[known]], known, first, group[strings]))
    merged = [first.copy() for *_, first, _ in arrays]
    for i, (text, heads, known, *_) in enumerate(arrays):
        for other, other_heads, other_known, other_first, _ in arrays[:i] + arrays[i + 1:]:
            found = find_prefixes(other, other_heads, text, heads, MATCH)
            hit = known[found >= 0]
            merged[i][hit] = np.minimum(merged[i][hit], other_first[other_known[found[found >= 0]]])
    return np.concatenate([first[group] for first, (*_, group) in zip(merged, arrays)])


def _covered(shard: pa.Table, parts: int) -> pa.Table:
    """Byte ranges of one shard's strings that an earlier document holds too."""
    number: dict[bytes, int] = {}
    piece = []
    for row in shard.select(["pieces", "lengths", "piece"]).to_pylist():
        ends = np.cumsum(np.frombuffer(row["lengths"], "<u4").astype(np.int64)).tolist()
        here = np.array([number.setdefault(row["pieces"][a:b], len(number)) for a, b in zip([0, *ends], ends)])
        piece.append(here[np.frombuffer(row["piece"], "<u4")])
    piece, doc = np.concatenate(piece), _unpacked(shard, "doc", "<i8")
    start, version = _unpacked(shard, "start", "<u4").astype(np.int64), _unpacked(shard, "version", "<u4")
    own = np.full(len(number), np.iinfo(np.int64).max)
    np.minimum.at(own, piece, doc)
    size = np.array([len(p) for p in number])
    # Where a later document has the whole piece, all of it is covered.
    later = np.flatnonzero(doc > own[piece])
    found = [(later, start[later], start[later] + size[piece[later]])]
    # In the piece's first document, strings of other pieces may still be earlier.
    strings = size - MATCH + 1
    offset = np.cumsum(strings) - strings
    earlier = first_documents(list(number), own) < np.repeat(own, strings)
    at_end = np.zeros(len(earlier) + 1, bool)
    at_end[offset], at_end[-1] = True, True
    begins = np.flatnonzero(earlier & (at_end[:-1] | ~np.concatenate([[False], earlier[:-1]])))
    ends = np.flatnonzero(earlier & (at_end[1:] | ~np.append(earlier[1:], False)))
    holder = np.searchsorted(offset, begins, side="right") - 1
    ranges = np.bincount(holder, minlength=len(number))
    rows = np.flatnonzero((doc == own[piece]) & (ranges[piece] > 0))
    many = ranges[piece[rows]]
    which = np.repeat((np.cumsum(ranges) - ranges)[piece[rows]] - np.cumsum(many) + many, many) + np.arange(many.sum())
    rows = np.repeat(rows, many)
    shift = start[rows] - offset[piece[rows]]
    found.append((rows, shift + begins[which], shift + ends[which] + MATCH))
    rows, begins, ends = (np.concatenate(c) for c in zip(*found))
    return _packed(doc[rows] % parts, "part", {"doc": doc[rows], "version": version[rows],
                                               "begin": begins.astype("<u4"), "end": ends.astype("<u4")})


def _remaining(docs: pa.Table, ranges: pa.Table) -> pa.Table:
    """What is left of one part's texts, with the ranges removed."""
    doc, version = _unpacked(ranges, "doc", "<i8"), _unpacked(ranges, "version", "<u4")
    begin, end = _unpacked(ranges, "begin", "<u4").astype(np.int64), _unpacked(ranges, "end", "<u4").astype(np.int64)
    order = np.lexsort((begin, version, doc))
    doc, version, begin, end = doc[order], version[order], begin[order], end[order]
    heads = np.flatnonzero((np.diff(doc, prepend=0) != 0) | (np.diff(version.astype(np.int64), prepend=-1) != 0))
    where = {(int(doc[a]), int(version[a])): slice(a, b) for a, b in zip(heads, np.append(heads[1:], len(doc)))}
    ids, texts = docs.column("doc_id").to_pylist(), docs.column("text").cast(pa.binary()).to_pylist()
    kept, spans = [], []
    for doc_id, text, number in zip(ids, texts, _versions(ids, texts).tolist()):
        mine = where.get((doc_id, number))
        if mine is None:
            kept.append(text)
            spans.append([])
            continue
        reach = np.maximum.accumulate(end[mine])
        new = np.concatenate([[True], begin[mine][1:] > reach[:-1]])
        begins = begin[mine][new].tolist()
        ends = reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)].tolist()
        kept.append(b"".join([text[a:b] for a, b in zip([0, *ends], [*begins, len(text)])]))
        spans.append([{"start": a, "end": b} for a, b in zip(begins, ends)])
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    return pa.table({"doc_id": pa.array(ids, pa.int64()), "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                     "kept": pa.array(kept, pa.binary()), "removed": pa.array(spans, pa.list_(span))})


def remove_repeated_passages(docs: DataFrame, part_bytes: int = PART_BYTES) -> DataFrame:
    """``doc_id, n_bytes, kept, removed`` for every row and whole text of ``docs``.

    ``kept`` holds the remaining bytes, ``removed`` the maximal removed ranges as
    ``start, end`` byte offsets.  Null text counts as empty.  A row without
    ``doc_id`` has no order among the others: it loses nothing and takes nothing
    away.  Rows that repeat a ``doc_id`` do not remove each other's passages.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = shards = int(total // part_bytes) + 1
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    common = common_landmarks(rows, total, part_bytes)

    def landmarks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches):
            runs = Runs(batch.column("text").cast(pa.binary()).to_pylist(), shards, common)
            once, ids = runs.once_a_text(), batch.column("doc_id").to_numpy()
            yield from _packed(runs.shard[once], "shard",
                               {"key": runs.key[once], "doc": ids[runs.text[once]]}).to_batches()

    # Functions that run on the executors take one group at a time.
    shared = (rows.where("doc_id is not null").mapInArrow(landmarks, "shard int, key binary, doc binary")
              .groupBy("shard").applyInArrow(lambda t: _shared_landmarks(t, parts), "part int, key binary, shard int"))
    by_part = rows.withColumn("part", F.coalesce(F.pmod("doc_id", F.lit(parts)), F.lit(0)).cast("int"))
    pieces = (by_part.groupBy("part").cogroup(shared.groupBy("part"))
              .applyInArrow(lambda d, s: _pieces(d, s, shards, common),
                            "shard int, pieces binary, lengths binary, piece binary, doc binary, version binary, "
                            "start binary"))
    ranges = pieces.groupBy("shard").applyInArrow(
        lambda t: _covered(t, parts), "part int, doc binary, version binary, begin binary, end binary")
    return by_part.groupBy("part").cogroup(ranges.groupBy("part")).applyInArrow(
        _remaining, "doc_id bigint, n_bytes bigint, kept binary, removed array<struct<start:bigint,end:bigint>>")
