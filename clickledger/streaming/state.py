"""State tables with a commit log, for exactly-once batch updates.

A state has two slots.  Each batch writes the complete new state into the slot that
the committed one does not use (overwriting a half-written attempt of the same
batch) and then records its id in ``<root>/_commits``.  Readers use the slot of the
highest committed id, so a batch replayed after a failure gives the same state again
and is never applied twice, and storage does not grow with the number of batches.
Batch ids must therefore follow each other without gaps.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _slot(root: str, batch_id: int) -> str:
    return f"{root}/slot={batch_id % 2}"


def last_committed(spark: SparkSession, root: str) -> int | None:
    """Highest committed batch id under ``root``, or None."""
    try:
        row = spark.read.parquet(f"{root}/_commits").agg(F.max("batch_id")).collect()[0]
    except AnalysisException as exc:
        # Before the first batch the commit log does not exist yet.
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return row[0]


def read_version(spark: SparkSession, root: str, schema) -> DataFrame | None:
    """The committed state, or None before the first commit."""
    last = last_committed(spark, root)
    if last is None:
        return None
    return spark.read.schema(schema).parquet(_slot(root, last))


def commit_version(spark: SparkSession, root: str, batch_id: int, state: DataFrame) -> None:
    """Write ``state`` as the result of batch ``batch_id`` and then record the commit."""
    state.write.mode("overwrite").parquet(_slot(root, batch_id))
    spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("append").parquet(f"{root}/_commits")
