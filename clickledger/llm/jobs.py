"""Ready-made jobs over the tables ``documents`` and ``pages`` of one folder.

Each job is ``job(spark, tables_dir) -> DataFrame``.  It applies one operator to
every row of its table and reduces texts to digests, so that results stay small
and can be compared between runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.llm import (bpe, exact_dedup, language, mixing, personal_data, repeated_passages, simhash,
                             url_filter, web_archive)
from clickledger.session import new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"),
             ("block", "net/es/"), ("block", "net/fr/")]


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/pages.parquet")


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_digest_index(spark: SparkSession) -> exact_dedup.DigestIndex:
    """An empty index in the shared checkpoint folder."""
    return exact_dedup.DigestIndex(spark, new_work_dir(spark, "digest-index"), f"digest_index_{uuid.uuid4().hex}")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    The other third, chosen by a checksum of the id, is marked ``held_out`` and
    shows how well the profiles work on unseen texts.
    """
    docs = documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = language.identify_languages(docs, language.learn_profiles(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another's text, and which copy stays."""
    index = new_digest_index(spark)
    marked = exact_dedup.mark_duplicates(documents(spark, tables_dir), index)
    index.close()
    return marked


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without passages of earlier documents."""
    found = repeated_passages.remove_repeated_passages(documents(spark, tables_dir))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, with digests of the ids and of their decoded text."""
    found = bpe.tokenize(documents(spark, tables_dir), tokenizer_path())
    return found.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    folder = new_work_dir(spark, "web-archive")
    files = web_archive.write_archives(web_archive.with_references(pages(spark, tables_dir)), folder)
    return web_archive.read_archives(files, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to crawl, judged by their URL alone."""
    return url_filter.judge_urls(pages(spark, tables_dir), url_filter.train_url_model(spark), URL_RULES)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(documents(spark, tables_dir), shingle_words=3, max_bits=3)


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds personal data.

    Counts and digest cover the standard forms; ``spans`` also lists what the
    trained model adds, as ``kind:start:end``.
    """
    found = personal_data.find_personal_data(documents(spark, tables_dir))
    standard = F.filter("spans", lambda s: ~s["added"])

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(standard, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(listed(standard), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes.

    Sources weigh 1, 2 and 3 in turn, and none is repeated more than three times.
    """
    plan = mixing.planned_copies(documents(spark, tables_dir), weight_cycle=(1, 2, 3), max_repeats=3)
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
