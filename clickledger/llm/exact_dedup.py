"""Exact de-duplication against a persistent index of text digests.

The index is a table of ``digest, keep_id``, bucketed and sorted by digest.  New
documents are reduced to one row per digest, the digests already indexed are
removed by a sort-merge anti-join that reads the index in its stored layout, and
the rest is appended.  A document stays when the index names it as the keeper of
its digest, so adding the same batch twice, or again after a failure, changes
nothing.

Copies are counted before any shuffle, and the result is joined from stored
tables, where adaptive execution can split a digest that holds many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickledger.session import stage

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def fold_ascii_case(text: Column) -> Column:
    """Lower-case A-Z only and leave every other letter; null becomes empty."""
    return F.coalesce(F.translate(text, UPPER, UPPER.lower()), F.lit(""))


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest`` with the SHA-256 (hex) of each case-folded text."""
    return docs.select("doc_id", F.sha2(fold_ascii_case(F.col("text")), 256).alias("digest"))


class DigestIndex:
    """A bucketed digest table at ``path``, opened or created under ``table``."""

    def __init__(self, spark: SparkSession, path: str, table: str, buckets: int = 64) -> None:
        self.spark, self.path, self.table, self.buckets = spark, path, table, buckets
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest STRING, keep_id BIGINT) USING parquet "
                  f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{path}'")

    def add(self, digests: DataFrame) -> None:
        """Index the digests that are new, each with the largest ``doc_id`` of the batch."""
        batch = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
        known = self.spark.table(self.table).select("digest")
        fresh = batch.join(known.hint("merge"), "digest", "left_anti")
        # Partitioned like the buckets, each task writes one sorted file.
        (stage(fresh, "dedup-fresh").select("digest", "keep_id").repartition(self.buckets, "digest")
         .write.mode("append").insertInto(self.table))
        self.spark.catalog.refreshTable(self.table)

    def close(self) -> None:
        """Take the table out of the catalogue.  Its files stay, and opening the same path goes on with them."""
        self.spark.sql(f"DROP TABLE IF EXISTS {self.table}")

    def keepers(self) -> DataFrame:
        """All indexed digests, read without the bucket layout so that a join on
        them can be split when one digest has very many documents."""
        return self.spark.read.schema("digest string, keep_id bigint").parquet(self.path)


def mark_duplicates(docs: DataFrame, index: DigestIndex, batches: int = 2) -> DataFrame:
    """Add ``docs`` to ``index`` and decide for each row whether it stays.

    They are added in ``batches`` of about equal size, larger ids first, so that each is
    only joined and appended for what those before it lack.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input
    row.  ``keep_id`` is the indexed keeper, which may come from an earlier batch;
    ``group_size`` counts the equal texts of this batch.  Null text equals empty
    text.  A row without ``doc_id`` is kept only if no equal text has an id.  Rows
    that repeat both text and id are marked alike; ``drop_duplicates`` returns one.
    An empty input gives an empty result.
    """
    digests = stage(text_digests(docs), "dedup-digests")
    shares = [i / batches for i in range(batches - 1, 0, -1)]
    cuts = digests.agg(F.percentile_approx("doc_id", [*shares, 0.0], 100)).first()[0] or [None]
    upper = None
    for lower in [*cuts[:-1], None]:
        part = digests if lower is None else digests.where(F.col("doc_id") >= lower)
        index.add(part if upper is None else part.where(F.col("doc_id").isNull() | (F.col("doc_id") < upper)))
        upper = lower
    sizes = digests.groupBy("digest").agg(F.count(F.lit(1)).alias("group_size"))
    groups = stage(sizes.join(index.keepers(), "digest"), "dedup-groups")
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns, once each."""
    kept = mark_duplicates(docs, index).where("kept").select("doc_id", F.col("text_sha256").alias("digest")).distinct()
    rows = docs.select("doc_id", F.sha2(fold_ascii_case(F.col("text")), 256).alias("digest"),
                       F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = rows.doc_id.eqNullSafe(kept.doc_id) & (rows.digest == kept.digest)
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "digest"]).select("row.*")
