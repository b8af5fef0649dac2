"""Document fingerprints by context-triggered piecewise hashing.

A rolling hash over the last seven bytes decides where a chunk ends, so that an
edit changes only the chunks near it.  Each chunk becomes one character of a
signature, and the block size follows the length of the text, so that a signature
has 32 to 64 characters as a rule.  A fingerprint is ``block size:signature:
signature at twice the block size``.

Fingerprints are alike by the edit distance of their signatures, compared at a
block size that both have.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from clickledger.llm.batches import by_text_size
from clickledger.session import stage

ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
SIGNATURE_LENGTH = 64
MIN_BLOCK = 3
WINDOW = 7
TEXT_BYTES = 1_000_000  # of text turned into fingerprints at a time, about
SHARED_RUN = 7  # equal characters in a row that alike signatures must have


def _signature(mixed: np.ndarray, block: int, length: int) -> str:
    """One character per chunk; what follows the last possible boundary is one chunk."""
    ends = np.flatnonzero(mixed % np.uint32(block) == block - 1)[:length - 1] + 1
    starts = np.concatenate([[0], ends])
    starts = starts[starts < len(mixed)]
    sums = np.add.reduceat(mixed, starts, dtype=np.uint64)
    return ALPHABET[(sums * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(58)].tobytes().decode()


def fuzzy_hash(text: str) -> str:
    """Fingerprint of one text, taken as UTF-8 bytes.  An empty text gives ``3::``."""
    data = np.frombuffer(text.encode(), np.uint8).astype(np.uint32)
    size = len(data)
    if not size:
        return f"{MIN_BLOCK}::"
    rolling = np.zeros(size, np.uint32)
    for back in range(min(WINDOW, size)):
        rolling[back:] += data[:size - back] * np.uint32(pow(0x01000193, back + 1, 2 ** 32))
    mixed = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
    mixed ^= mixed >> np.uint32(12)
    block = MIN_BLOCK
    while block * SIGNATURE_LENGTH < size:
        block *= 2
    while True:
        signature = _signature(mixed, block, SIGNATURE_LENGTH)
        if len(signature) >= SIGNATURE_LENGTH // 2 or block == MIN_BLOCK:
            return f"{block}:{signature}:{_signature(mixed, 2 * block, SIGNATURE_LENGTH // 2)}"
        block //= 2


def _signature_likeness(a: list[str], b: list[str]) -> np.ndarray:
    """Likeness of signature pairs from 0 to 1, all pairs at once.

    Characters kept in order are counted with one 64-bit word per pair; the rest
    are insertions and deletions.  Pairs without a run of equal characters get 0.
    """
    pairs = len(a)
    none = len(ALPHABET)
    symbol = np.full(256, none, np.uint8)
    symbol[ALPHABET] = np.arange(none)

    def coded(texts: list[str]) -> np.ndarray:
        raw = np.array([t.encode() for t in texts], f"S{SIGNATURE_LENGTH}")
        return symbol[raw.view(np.uint8).reshape(pairs, SIGNATURE_LENGTH)]

    x, y, rows = coded(a), coded(b), np.arange(pairs)
    length_a, length_b = (x < none).sum(axis=1), (y < none).sum(axis=1)
    where = np.zeros((pairs, none + 1), np.uint64)
    for place in range(SIGNATURE_LENGTH):
        where[rows, x[:, place]] |= np.uint64(1 << place)
    where[:, none] = 0
    needed = np.minimum(SHARED_RUN, (np.minimum(length_a, length_b) + 1) // 2)
    open_bits = np.full(pairs, 2 ** 64 - 1, np.uint64)
    runs = np.zeros((SHARED_RUN, pairs), np.uint64)
    shared = np.zeros(pairs, bool)
    for place in range(SIGNATURE_LENGTH):
        equal = where[rows, y[:, place]]
        kept = open_bits & equal
        open_bits = (open_bits + kept) | (open_bits - kept)
        runs[1:] = (runs[:-1] << np.uint64(1)) & equal
        runs[0] = equal
        shared |= runs[np.maximum(needed, 1) - 1, rows] > 0
    in_order = np.bitwise_count(~open_bits)
    return np.where(shared, 2 * in_order / np.maximum(length_a + length_b, 1), 0.0)


def fingerprint_likeness(a: list[str | None], b: list[str | None]) -> np.ndarray:
    """Likeness of fingerprint pairs: 1 if equal, 0 if no block size is shared."""
    likeness = np.zeros(len(a))
    rows, left, right = [], [], []
    for row, (x, y) in enumerate(zip(a, b)):
        if not x or not y:
            continue
        if x == y:
            likeness[row] = 1.0
            continue
        (size_x, *sign_x), (size_y, *sign_y) = x.split(":"), y.split(":")
        blocks_x = {int(size_x): sign_x[0], 2 * int(size_x): sign_x[1]}
        blocks_y = {int(size_y): sign_y[0], 2 * int(size_y): sign_y[1]}
        for block in blocks_x.keys() & blocks_y.keys():
            rows.append(row)
            left.append(blocks_x[block])
            right.append(blocks_y[block])
    if rows:
        np.maximum.at(likeness, rows, _signature_likeness(left, right))
    return likeness


@F.pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness column of two fingerprint columns; 0 if either is null."""
    return pd.Series(fingerprint_likeness(a.where(a.notna(), None).tolist(), b.where(b.notna(), None).tolist()))


def compare_versions(docs: DataFrame) -> DataFrame:
    """How alike each text is to its edited version and to the following document.

    ``docs`` has ``doc_id, text, edited_text, next_id``.  Returns ``doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next``, one row
    per input row; null texts count as empty.  The fingerprints are stored once, and
    only they are joined.  ``near_next`` is 0 if no document has the id ``next_id``.
    """
    carried = ["doc_id", "next_id", "n_chars", "edited_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, max_bytes=TEXT_BYTES):
            prints = [pa.array(map(fuzzy_hash, batch.column(c).to_pylist()), pa.string()) for c in ("text", "edited_text")]
            yield pa.RecordBatch.from_arrays([*map(batch.column, carried), *prints],
                                             [*carried, "fingerprint", "edited_fingerprint"])

    text, edited = F.coalesce("text", F.lit("")), F.coalesce("edited_text", F.lit(""))
    ids = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.col("next_id").cast(ids), F.length(text).cast("long").alias("n_chars"),
                       F.sha2(edited, 256).alias("edited_sha256"), text.alias("text"), edited.alias("edited_text"))
    prints = stage(rows.mapInArrow(run, f"doc_id {ids}, next_id {ids}, n_chars bigint, edited_sha256 string, "
                                        "fingerprint string, edited_fingerprint string"), "fingerprints")
    following = prints.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("next_fingerprint"))
    return prints.join(following.dropDuplicates(["next_id"]), "next_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "next_fingerprint").alias("near_next"))
