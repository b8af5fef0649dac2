"""Byte-pair encoding and decoding with a word-level BPE vocabulary file.

A text is normalised and split into words as its tokenizer file says, and each
word is encoded on its own.  The adjacent symbol pairs of a word are the leaves
of a segment tree that keeps the smallest merge rank, leftmost first.  The root
is the next merge; merging updates the leaves beside it in logarithmic time, until
no pair can be merged.  Frequent words are remembered per Python worker, in
caches of fixed size.
"""

from __future__ import annotations

import json
import struct
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache
from sys import getsizeof

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from clickledger.llm.batches import by_text_size

CACHE_BYTES = 96_000_000  # of remembered words, and as much of text between spaces
CACHED_CHARS = 64
ENTRY_BYTES = 100         # that a dictionary needs for an entry, about
TEXT_BYTES = 2_000_000  # of text turned into tokens at a time
# A merge in the segment tree is one integer: rank, merged token, position.
POSITION_BITS, TOKEN_BITS = 26, 17
POSITION_MASK, TOKEN_MASK = (1 << POSITION_BITS) - 1, (1 << TOKEN_BITS) - 1
NO_MERGE = 1 << 61


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    code points from 256 on, in order.
    """
    shown = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class _Remembered(dict):
    """Results of ``make`` by key, up to about ``limit`` bytes; frequent keys come early.

    Long keys, such as text without spaces, hardly ever come again and are not kept.
    """

    def __init__(self, make: Callable[[str], bytes], limit: int = CACHE_BYTES) -> None:
        super().__init__()
        self.make, self.free = make, limit

    def __missing__(self, key: str) -> bytes:
        value = self.make(key)
        if self.free > 0 and len(key) <= CACHED_CHARS:
            self[key] = value
            self.free -= getsizeof(key) + getsizeof(value) + ENTRY_BYTES
        return value


class WordBpe:
    """Encoder and decoder for one tokenizer file, given as its JSON text.

    Supported are files that normalise by NFC and lower case, keep the matches of
    one pattern as words, map bytes to symbols and mark the last symbol of a word
    with a suffix.  Special tokens written out in a text are encoded as such.
    """

    def __init__(self, tokenizer_json: str) -> None:
        config = json.loads(tokenizer_json)
        model = config["model"]
        splits = [p["pattern"]["Regex"] for p in config["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        if model["type"] != "BPE" or len(splits) != 1 or not model.get("end_of_word_suffix"):
            raise ValueError("the tokenizer file does not hold a word-level BPE model")
        self.vocab: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.words = regex.compile(splits[0])
        self.tokens = [""] * (1 + max([*self.vocab.values(), *self.special.values()]))
        for token, number in [*self.vocab.items(), *self.special.items()]:
            self.tokens[number] = token
        suffix = model["end_of_word_suffix"]
        symbols = byte_symbols()
        self.inner = [self.vocab[s] for s in symbols]
        self.last = [self.vocab[s + suffix] for s in symbols]
        self.merges: dict[tuple[int, int], int] = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            merged = rank << TOKEN_BITS | self.vocab[left + right]
            self.merges[self.vocab[left], self.vocab[right]] = merged << POSITION_BITS
        self.special_pattern = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self._word_ids = _Remembered(self.encode_word)
        self._chunk_ids = _Remembered(self._encode_chunk)

    def encode_word(self, word: str) -> bytes:
        """Token ids of one word as little-endian unsigned 32-bit integers."""
        data = word.encode()
        ids = [self.inner[b] for b in data]
        ids[-1] = self.last[data[-1]]
        if len(ids) > 1:
            ids = self._merge(ids)
        return struct.pack(f"<{len(ids)}I", *ids)

    def _merge(self, ids: list[int]) -> list[int]:
        """Apply merges, lowest rank first and leftmost among equals, until none is left."""
        found = self.merges.get
        pairs = len(ids) - 1
        size = 1 << (pairs - 1).bit_length()
        # Leaf i is the pair that starts at symbol i: its merge, then its position.
        # Merges are numbered so that their order is the order of their ranks.
        level = [found(pair, NO_MERGE) + leaf for leaf, pair in enumerate(zip(ids, ids[1:]), size)]
        level += [NO_MERGE] * (size - pairs)
        levels = [level]
        while len(level) > 1:
            level = list(map(min, level[::2], level[1::2]))
            levels.append(level)
        tree = [NO_MERGE]
        for level in reversed(levels):
            tree += level
        after, before = list(range(1, pairs + 3)), list(range(-1, pairs + 1))
        while (best := tree[1]) < NO_MERGE:
            leaf = best & POSITION_MASK
            left = leaf - size
            right = after[left]
            merged = ids[left] = best >> POSITION_BITS & TOKEN_MASK
            ids[right] = -1
            follower = after[left] = after[right]
            before[follower] = left
            if follower <= pairs:
                changed = [(leaf, found((merged, ids[follower]), NO_MERGE) + leaf), (size + right, NO_MERGE)]
            else:
                changed = [(leaf, NO_MERGE)]
            if left:
                start = before[left]
                changed.append((size + start, found((ids[start], merged), NO_MERGE) + size + start))
            for node, value in changed:
                # Climb only as far as the smallest merge below a node changes.
                while tree[node] != value:
                    tree[node] = value
                    if node == 1:
                        break
                    beside = tree[node ^ 1]
                    if beside < value:
                        value = beside
                    node >>= 1
        return [i for i in ids if i >= 0]

    def encode(self, text: str) -> bytes:
        """Token ids of a text, little-endian unsigned 32-bit."""
        if self.special and self.special_pattern.search(text):
            return b"".join(np.array([self.special[part]], "<u4").tobytes() if part in self.special
                            else self._encode_plain(part) for part in self.special_pattern.split(text))
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        # Capital sigma has one lower case here, whatever its place in a word.
        lowered = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        # No word holds a space, and finding words is only needed for new chunks.
        return b"".join(map(self._chunk_ids.__getitem__, lowered.split(" ")))

    def _encode_chunk(self, chunk: str) -> bytes:
        return b"".join(map(self._word_ids.__getitem__, self.words.findall(chunk)))

    def decode(self, ids: bytes) -> str:
        """The tokens of ``ids`` joined by spaces, word-end marks included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def load_model(tokenizer_json: str) -> WordBpe:
    """The model of a tokenizer file; a Python worker keeps it from task to task."""
    return WordBpe(tokenizer_json)


def tokenize(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id, token_ids, n_tokens, decoded`` for every row and whole text of ``docs``.

    ``token_ids`` holds little-endian unsigned 32-bit ids, the form in which
    training shards are stored; ``decoded`` is their text.  Null and empty texts
    have no tokens, repeated rows get equal results, and an empty table an empty one.  ``tokenizer_file`` is read once, where the job is started.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(shared.value)
        for batch in by_text_size(batches, max_bytes=TEXT_BYTES):
            ids = [model.encode(t) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array([len(i) // 4 for i in ids], pa.int64()),
                 pa.array([model.decode(i) for i in ids], pa.string())],
                ["doc_id", "token_ids", "n_tokens", "decoded"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {ids}, token_ids binary, n_tokens bigint, decoded string")
