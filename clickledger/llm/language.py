"""Language identification by rank-order n-gram profiles.

A language's profile is the list of its most frequent character n-grams, in
order.  A document is ranked the same way and compared with every profile by
out-of-place distance: how far each of its n-grams stands from its place in the
profile.  The nearest profile names the language.

N-grams are the letters, letter pairs and letter triples of lower-cased text; a
triple may begin or end at a word boundary.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickledger.llm.batches import by_text_size
from clickledger.session import stage

PROFILE_SIZE = 300
UNDETERMINED = "und"
CODE_BITS = 21                    # of a code point
ABSENT = (1 << CODE_BITS) - 1     # fills up n-grams shorter than three
CHUNK_BYTES = 2_000_000


def count_ngrams(texts: list[str], groups: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams per group: group, n-gram and count, sorted by the first two.

    ``groups`` numbers the group of each text from 0 on.  An n-gram is one integer
    made of three code points; 0 is a word boundary.
    """
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), "<u4")
    seen = np.flatnonzero(np.bincount(codes))
    letters = np.array([c for c in seen.tolist() if chr(c).isalpha()], np.int64)
    # Letters are numbered in code point order, between boundary and absent.
    alphabet = np.concatenate([[0], letters, [ABSENT]])
    number = np.zeros(int(seen[-1]) + 1, np.uint64)
    number[letters] = np.arange(1, len(letters) + 1)
    group_count, base = int(groups.max()) + 1, len(alphabet)
    # Sorting is the main cost, and half as long on 32-bit keys.
    kind = np.uint32 if group_count * base ** 3 < 2 ** 32 else np.uint64
    here = number[codes].astype(kind)
    start = np.repeat(groups, [len(t) + 1 for t in lowered]).astype(kind) * kind(base ** 3)
    previous, following = np.roll(here, 1), np.roll(here, -1)
    letter = here > 0
    none, pair = kind(base - 1), letter & (following > 0)
    keys = np.concatenate([
        (start + (here * kind(base) + none) * kind(base) + none)[letter],
        (start + (here * kind(base) + following) * kind(base) + none)[pair],
        (start + (previous * kind(base) + here) * kind(base) + following)[letter],
    ])
    keys.sort()
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    counts = np.diff(np.append(first, len(keys)))
    group, gram = np.divmod(keys[first].astype(np.int64), base ** 3)
    a, rest = np.divmod(gram, base ** 2)
    b, c = np.divmod(rest, base)
    return group, alphabet[a] << 2 * CODE_BITS | alphabet[b] << CODE_BITS | alphabet[c], counts


def learn_profiles(docs: DataFrame, profile_size: int = PROFILE_SIZE) -> DataFrame:
    """``lang, ngram, place`` learned from all rows of ``docs`` with text and ``lang``.

    Equally frequent n-grams are placed in code point order.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, max_bytes=CHUNK_BYTES):
            names, groups = np.unique(np.array(batch.column("lang").to_pylist(), object), return_inverse=True)
            group, gram, count = count_ngrams(batch.column("text").to_pylist(), groups)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names[group], pa.string()), pa.array(gram), pa.array(count)], ["lang", "ngram", "n"])

    counts = (docs.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(run, "lang string, ngram bigint, n bigint")
              .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.col("n").desc(), "ngram")
    return (counts.withColumn("place", F.row_number().over(order) - 1)
            .where(F.col("place") < profile_size).select("lang", "ngram", "place"))


class ProfileModel:
    """Language profiles as arrays: one row per n-gram, one column per language."""

    def __init__(self, rows: list[tuple[str, int, int]], profile_size: int) -> None:
        self.languages = sorted({r[0] for r in rows})
        self.worst = profile_size
        column = {name: i for i, name in enumerate(self.languages)}
        self.ngrams = np.unique(np.array([r[1] for r in rows], np.int64))
        # A row beyond the last n-gram stands for n-grams that no profile has.
        self.places = np.full((len(self.ngrams) + 1, len(self.languages)), -1, np.int64)
        for name, ngram, place in rows:
            self.places[np.searchsorted(self.ngrams, ngram), column[name]] = place

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Language and score of each text.

        The score is 1 when the ranking equals the profile's and 0 when they share
        no n-gram.  Ties go to the language that is first in code point order.
        """
        size = len(texts)
        doc, gram, count = count_ngrams(texts, np.arange(size))
        if not self.languages or not len(doc):
            return [UNDETERMINED] * size, np.zeros(size)
        rarity = count.max() - count
        order = np.argsort(doc * (rarity.max() + 1) + rarity, kind="stable")
        doc, gram = doc[order], gram[order]
        place = np.arange(len(doc)) - np.searchsorted(doc, np.arange(size))[doc]
        top = place < self.worst
        doc, gram, place = doc[top], gram[top], place[top]
        row = np.searchsorted(self.ngrams, gram)
        row[self.ngrams[np.minimum(row, len(self.ngrams) - 1)] != gram] = len(self.ngrams)
        grams = np.bincount(doc, minlength=size)
        distance = np.empty((size, len(self.languages)))
        for column in range(len(self.languages)):
            expected = self.places[row, column]
            off = np.where(expected < 0, self.worst, np.abs(expected - place))
            distance[:, column] = np.bincount(doc, off, size)
        nearest = distance.argmin(axis=1)
        score = 1 - distance[np.arange(size), nearest] / (np.maximum(grams, 1) * self.worst)
        names = [self.languages[n] if g else UNDETERMINED for n, g in zip(nearest.tolist(), grams.tolist())]
        return names, np.where(grams > 0, score, 0.0)


def identify_languages(docs: DataFrame, profiles: DataFrame, profile_size: int = PROFILE_SIZE) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row and whole text of ``docs``.

    Only the text is looked at.  ``lang_pred`` is ``und`` with score 0 for a text
    that is null or has no letter, and for every text if there are no profiles.
    The profiles hold ``profile_size`` rows per language and go to every task.
    """
    model = ProfileModel([tuple(r) for r in profiles.select("lang", "ngram", "place").collect()], profile_size)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_text_size(batches, max_bytes=CHUNK_BYTES):
            names, scores = model.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores)],
                                             ["doc_id", "lang_pred", "score"])

    ids = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {ids}, lang_pred string, score double")


def keep_identified(docs: DataFrame, min_score: float = 0.0) -> DataFrame:
    """The rows of ``docs`` whose text is in one of the languages they are labelled with.

    Rows are dropped when their language is undetermined or scores ``min_score`` or
    less, that is, when the text shares no n-gram with any profile.  The columns of
    ``docs`` stay as they are, except that a null ``lang`` becomes the predicted one.
    Without a single labelled text there is nothing to judge by, and all rows stay.
    """
    ids = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    model = stage(learn_profiles(docs), "language-profiles")
    if model.isEmpty():
        return docs
    packed = docs.select(ids.alias("doc_id"), "text")
    found = identify_languages(packed, model).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") > min_score))
    return found.select(*[F.coalesce("doc_id.lang", "lang_pred").alias(c) if c == "lang" else F.col(f"doc_id.`{c}`")
                          for c in docs.columns])
