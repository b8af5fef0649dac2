"""The prefix trie and the chat format against plain computations; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from clickledger.llm import chat_format, prefix_trie
from clickledger.llm.turns import ordered_turns

TURNS = "conv_id long, turns array<struct<role:string,text:string>>"


def plain_trie(conversations):
    """Every beginning with its members, children, leaves, savings and finished conversations."""
    members, finished = defaultdict(set), defaultdict(set)
    for conv_id, turns in conversations:
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv_id)
        finished[tuple(turns)].add(conv_id)
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        inner = {p[:-1] for p in below}
        yield (min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids),
               sum(len(p) == len(path) + 1 for p in below), sum(p not in inner for p in below),
               sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p),
               hashlib.sha256(",".join(map(str, sorted(finished[path]))).encode()).hexdigest())


@pytest.mark.parametrize("container_paths", [1000, 7, 1])
def test_trie_has_every_beginning(spark, container_paths):
    rng = random.Random(4)
    opening = [("system", "é" * 5), ("user", ""), ("assistant", "yes")]
    conversations = [(i, opening[:rng.randint(0, 3)] + [(rng.choice("ab"), rng.choice(["x", "yy"]))
                                                        for _ in range(rng.randint(0, 4))]) for i in range(120)]
    # Copies with ids far apart, and one row twice.
    conversations += [(i * 7001 + 500, opening) for i in range(9)]
    table = spark.createDataFrame([*conversations, conversations[0], (None, opening)], TURNS).repartition(5)
    found = prefix_trie.conversation_trie(table, container_paths).collect()
    assert sorted(map(tuple, found), key=str) == sorted(plain_trie(conversations), key=str)


def test_tries_of_almost_nothing(spark):
    empty = spark.createDataFrame([(5, []), (3, None)], TURNS)
    nobody_left = hashlib.sha256(b"3,5").hexdigest()
    assert [tuple(r) for r in prefix_trie.conversation_trie(empty).collect()] == [(3, 0, None, 2, 0, 1, 0, nobody_left)]
    assert prefix_trie.conversation_trie(empty.limit(0)).count() == 0


def test_turns_are_ordered_and_filled(spark):
    rows = [(1, 2, None, "b"), (1, None, "user", None), (1, 0, "user", "a"), (1, 0, "assistant", "a"), (2, 0, "user", "c")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in ordered_turns(table).collect()}
    assert found == {1: [("user", ""), ("assistant", "a"), ("user", "a"), ("", "b")], 2: [("user", "c")]}


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], chat_format.TOKENIZER_FILE)


def test_formatted_conversations_are_read_back(spark, vocabulary):
    rng = random.Random(6)
    pieces = ["<", "|", "\\", ">", "end", "<|end|>", "<|says|>", "<|turn|>", "<|endoftext|>", " ", "\n", "é", "漢字", "😀", "ok", "\0"]
    conversations = {i: [(rng.choice(["user", "assistant", "sys<|end|>tem", ""]), "".join(rng.choices(pieces, k=rng.randint(0, 9))))
                         for _ in range(rng.randint(1, 6))] for i in range(200)}
    conversations[1000] = [("assistant", "long text " * 200_000)]
    rows = [(c, n, role, text or None, 1) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, token_ids int").repartition(4)
    formatted = chat_format.format_conversations(table, vocabulary)
    found = chat_format.read_conversations(formatted, vocabulary).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == conversations
    for row in found:
        # An empty text has no tokens to learn.
        assert row.learned == [text for role, text in conversations[row.conv_id] if role == "assistant" and text]
    assert chat_format.format_conversations(table.limit(0), vocabulary).count() == 0


def test_tokens_across_a_border_are_covered():
    starts, ends = np.array([0, 3, 3, 5, 9]), np.array([3, 5, 5, 9, 12])
    assert chat_format.covered(starts, ends, [(4, 5), (6, 6), (9, 12)]).tolist() == [False, True, True, False, True]
    assert not chat_format.covered(starts, ends, []).any()
