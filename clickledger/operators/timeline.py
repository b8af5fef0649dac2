"""Skew-safe ordered scans over each visitor's history.

Attribution asks, for every lead, for the best visit of the same visitor at or
before the lead.  Joining every visit to every later lead of a visitor explodes
for very active visitors (an automated visitor can hold a large share of all
visits), and a window over a whole visitor puts that visitor in one task.

Here the timeline of a visitor is cut into fixed time buckets.  Within a
bucket a running window does the ordered scan; the running result of all
earlier buckets is carried in by a second window over one row per bucket.
Each window partition is therefore bounded by the bucket width, and the carry
window by the number of active buckets of a visitor, not by its row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.columns import epoch_micros

# Width of a timeline bucket.  Five minutes keeps a bucket of even a very busy
# automated visitor small while a human visitor rarely has two buckets a day.
DEFAULT_BUCKET_SECONDS = 300


def bucket_of(ts: Column, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> Column:
    return F.floor(epoch_micros(ts) / (bucket_seconds * 1_000_000)).cast("long")


def running_min_before(events: DataFrame, key: str, ts: str, order: list[Column], value: str,
                       out: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
                       num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the minimum of ``value`` over the rows of the same ``key``
    that precede each row in ``(ts, *order)`` order, the row itself included.

    ``value`` may be any orderable type (structs compare field by field) and
    NULLs are ignored.  ``ts`` must be non-NULL.
    """
    e = events.withColumn("_bucket", bucket_of(F.col(ts), bucket_seconds))
    parts = [num_partitions] if num_partitions else []
    # Cluster on (key, bucket) so one busy key is spread over many tasks.
    e = e.repartition(*parts, key, "_bucket")
    within = Window.partitionBy(key, "_bucket").orderBy(F.col(ts), *order) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    e = e.withColumn("_within", F.min(value).over(within))
    carry = (e.groupBy(key, "_bucket").agg(F.min(value).alias("_bucket_min"))
             .withColumn("_carry", F.min("_bucket_min").over(
                 Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
             .select(key, "_bucket", "_carry"))
    return (e.join(carry, [key, "_bucket"])
            .withColumn(out, F.least("_within", "_carry"))
            .drop("_bucket", "_within", "_carry"))
