"""Prepare a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
stored and becomes the next stage's ``docs``.  All stages but the last return the
columns of ``documents``.

A null text counts as empty; it is in no language, so the first stage drops it.  Empty
tables give empty results, other columns are passed on whatever their names, and rows
that repeat both text and ``doc_id`` are one document from the second stage on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickledger.llm import bpe, exact_dedup, jobs, language, mixing, simhash
from clickledger.session import stage


def identified_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that are in no known language."""
    return language.keep_identified(docs)


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text."""
    index = jobs.new_digest_index(spark)
    kept = exact_dedup.drop_duplicates(docs, index)
    index.close()
    return kept


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or thin out documents until their sources have the wanted shares."""
    return mixing.mix_sources(docs, weight_cycle=(1, 2, 3), max_repeats=3)


def tokenized(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    return bpe.tokenize(docs, jobs.tokenizer_path())


STAGES = [
    ("language identification", identified_languages),
    ("exact de-duplication", without_copies),
    ("near-duplicate removal", without_near_copies),
    ("source mixing", mixed_sources),
    ("tokenization", tokenized),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = jobs.documents(spark, tables_dir)
    for _, function in STAGES:
        docs = stage(function(spark, docs, tables_dir), "pipeline")
    return docs
