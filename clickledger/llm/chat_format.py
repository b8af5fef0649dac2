r"""Format conversations for training a chat model, with a mask over what it should learn.

A turn is written as ``<|turn|>role<|says|>text<|end|>``.  The three marks are
single tokens of their own.  Roles and texts cannot hold a mark: where they have a
``<`` followed by a bar, a backslash is put between the two, and one more if there are
some already, so that the original is always recovered.

A whole conversation is rendered and encoded once.  Its tokens come with their place
in the text, and the tokens of a turn are found by binary search in these places.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from clickledger.llm.bpe import byte_symbols
from clickledger.llm.turns import ordered_turns

TOKENIZER_FILE = "byte_bpe_50k.json"
TURN, SAYS, END = MARKS = ("<|turn|>", "<|says|>", "<|end|>")
LEARNED_ROLES = ("assistant",)
BATCH_CHARS = 2_000_000  # of formatted text returned at once, about


def escape(text: str) -> str:
    """``text`` without anything that could be read as a mark."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]], learned: tuple[str, ...] = LEARNED_ROLES) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where the texts of the ``learned`` roles stand in it."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{TURN}{escape(role)}{SAYS}", escape(text)
        at += len(head)
        if role in learned:
            spans.append((at, at + len(body)))
        at += len(body) + len(END)
        parts += [head, body, END]
    return "".join(parts), spans


def parse(formatted: str) -> list[tuple[str, str]]:
    """The turns of a formatted conversation."""
    turns = [part.removeprefix(TURN).split(SAYS) for part in formatted.split(END)[:-1]]
    return [(unescape(role), unescape(text)) for role, text in turns]


def covered(starts: np.ndarray, ends: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens, given by sorted places, have a character in one of the sorted ``spans``."""
    begin, stop = np.array(spans, np.int64).reshape(-1, 2).T
    first, last = np.searchsorted(ends, begin, side="right"), np.searchsorted(starts, stop, side="left")
    steps = np.zeros(len(starts) + 1, np.int64)
    filled = (first < last) & (begin < stop)
    np.add.at(steps, first[filled], 1)
    np.add.at(steps, last[filled], -1)
    return np.cumsum(steps[:-1]) > 0


class ChatTokenizer:
    """A byte-level vocabulary, given as the text of its tokenizer file, with the marks added."""

    def __init__(self, tokenizer_json: str) -> None:
        if (json.loads(tokenizer_json)["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError("the tokenizer file does not hold a byte-level vocabulary")
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.add_special_tokens(list(MARKS))
        byte = {symbol: number for number, symbol in enumerate(byte_symbols())}
        added = {t.content for t in self.library.get_added_tokens_decoder().values()}
        vocabulary = self.library.get_vocab()
        self.content = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            self.content[number] = token.encode() if token in added else bytes(map(byte.__getitem__, token))

    def encode(self, text: str, spans: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of a formatted text, and the mask of those in ``spans``."""
        found = self.library.encode(text, add_special_tokens=False)
        starts, ends = np.array(found.offsets, np.int64).reshape(-1, 2).T
        return np.array(found.ids, "<u4"), covered(starts, ends, spans)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.content.__getitem__, ids.tolist())).decode()


@lru_cache(maxsize=1)
def load_tokenizer(tokenizer_json: str) -> ChatTokenizer:
    """The tokenizer of a file; a Python worker keeps it from task to task."""
    return ChatTokenizer(tokenizer_json)


def _file_content(docs: DataFrame, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())


def format_conversations(conversations: DataFrame, tokenizer_file: str,
                         learned: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """``conv_id, token_ids, loss_mask`` per conversation, as training shards hold them.

    ``conversations`` has ``conv_id, turn, role, text``; other columns are ignored.
    ``token_ids`` holds little-endian unsigned 32-bit ids and ``loss_mask`` one byte per
    token, 1 for the texts of the ``learned`` roles.  Null roles and texts become
    empty, repeated rows stay repeated turns, and rows without ``conv_id`` form one
    conversation.  An empty table gives an empty result.
    """
    shared = _file_content(conversations, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        for batch in batches:
            turns = batch.column("turns")
            roles, texts = (turns.flatten().field(c).to_pylist() for c in ("role", "text"))
            ends = np.cumsum(pc.list_value_length(turns).to_numpy()).tolist()
            rows, begin, held = [], 0, 0
            for number, (start, stop) in enumerate(zip([0, *ends], ends), 1):
                text, spans = render(list(zip(roles[start:stop], texts[start:stop])), learned)
                ids, mask = tokenizer.encode(text, spans)
                rows.append((ids.tobytes(), mask.astype(np.uint8).tobytes()))
                held += len(text)
                if held > BATCH_CHARS or number == len(ends):
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("conv_id").slice(begin, len(rows)), *[pa.array(c, pa.binary()) for c in zip(*rows)]],
                        ["conv_id", "token_ids", "loss_mask"])
                    rows, begin, held = [], number, 0

    ids = conversations.schema["conv_id"].dataType.simpleString()
    return ordered_turns(conversations).mapInArrow(run, f"conv_id {ids}, token_ids binary, loss_mask binary")


def read_conversations(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """What the rows of ``format_conversations`` hold: ``conv_id, turns, learned, formatted_chars``.

    ``turns`` is an array of ``role, text``; ``learned`` has the text under each
    unbroken stretch of the loss mask.  Both are read from the tokens alone.
    """
    shared = _file_content(formatted, tokenizer_file)
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        for batch in batches:
            rows = []
            for tokens, mask in zip(batch.column("token_ids").to_pylist(), batch.column("loss_mask").to_pylist()):
                ids, text = np.frombuffer(tokens, "<u4"), tokenizer.decode(np.frombuffer(tokens, "<u4"))
                edges = np.flatnonzero(np.diff(np.frombuffer(mask, np.int8), prepend=0, append=0)).reshape(-1, 2)
                rows.append(([{"role": r, "text": t} for r, t in parse(text)],
                             [unescape(tokenizer.decode(ids[a:b])) for a, b in edges], len(text)))
            if rows:
                kinds = (pa.list_(turn), pa.list_(pa.string()), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id"), *[pa.array(c, k) for c, k in zip(zip(*rows), kinds)]],
                    ["conv_id", "turns", "learned", "formatted_chars"])

    ids = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "token_ids", "loss_mask").mapInArrow(
        run, f"conv_id {ids}, turns array<struct<role:string,text:string>>, learned array<string>, formatted_chars bigint")
