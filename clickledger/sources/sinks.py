"""Writers: partitioned tables and ordered CSV exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType, TimestampType

# Text form of zoneless timestamps in exports: milliseconds, no zone.
EXPORT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSS"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                replace_partitions_only: bool = False) -> None:
    """Write ``df`` as Parquet, replacing the previous version.

    With ``replace_partitions_only`` only the partitions present in ``df`` are
    replaced (dynamic partition overwrite) and the others are kept.  Rows are
    gathered by partition first, so a partition gets few files; adaptive execution
    splits one that is too large for a task.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite")
    if replace_partitions_only:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def store_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` in place of the table at ``path`` and return the stored table."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def _export_field(name: str, kind: DataType) -> Column:
    """A value as it stands in an export; NULL is an empty field."""
    value = F.col(f"`{name}`")
    if isinstance(kind, (TimestampType, TimestampNTZType)):
        value = F.date_format(value, EXPORT_TIMESTAMP_FORMAT)
    elif isinstance(kind, StringType):
        value = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(value.cast("string"), F.lit(""))


def export_csv(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header, NULL as an empty field, timestamps to milliseconds.
    Text is always quoted, so that ids made of digits stay text; numbers are not.

    An ordered ``df`` is written as ordered part files (a range partitioning), each
    with the header, so no single task has to hold the whole export.
    """
    header = ",".join(df.columns)
    line = F.concat_ws(",", *[_export_field(f.name, f.dataType) for f in df.schema])
    # The lower 33 bits number the rows of a partition.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    df.select(F.when(first, F.concat(F.lit(header + "\n"), line)).otherwise(line)).write.mode("overwrite").text(path)
    if df.sparkSession.read.text(path).isEmpty():
        df.sparkSession.createDataFrame([(header,)], "header string").coalesce(1).write.mode("overwrite").text(path)
