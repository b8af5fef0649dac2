"""A small documents table with nulls, ties, repeated rows and clashing columns."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, digest string, `row` int, copies int"
PASSAGE = "the quick brown fox jumps over the lazy dog while seven wizards watch from the hill "


@pytest.fixture(scope="session")
def odd_docs(spark):
    texts = [(1, "Hello World again"), (2, "hello world AGAIN"), (3, None), (4, ""), (5, "12 34 !!"), (6, PASSAGE * 2),
             (7, "An other start. " + PASSAGE), (8, "É école straße"), (9, "e École"), (10, "word " * 30_000),
             (11, "le chat est dans la maison"), (11, "le chat est dans la maison"), (None, "no id here")]
    return spark.createDataFrame([(i, t, "fr" if (i or 0) > 8 else "en", None if i == 4 else f"s{(i or 0) % 3}", None,
                                   "x", 1, 9) for i, t in texts], SCHEMA).repartition(3)
