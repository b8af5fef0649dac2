"""Spark session defaults for running the jobs.

On a cluster the session usually comes from ``spark-submit``; these helpers only
fill in settings that are still unset, so cluster configuration always wins.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on.  Adaptive execution coalesces the small shuffles of
# the reports and splits skewed partitions of the visitor-keyed joins at runtime.
JOB_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(app_name: str = "clickledger", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session, applying ``JOB_DEFAULTS`` where unset."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in {**JOB_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder, recorded
    in the session so later calls agree.  A cluster session must name a folder
    that all executors share; without one this raises ``ValueError``, since each
    executor would otherwise write to its own disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        configured = tempfile.mkdtemp(prefix="clickledger-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured


# Folders made by this process, to be removed when it needs them no more.
_work_dirs: list[str] = []


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared checkpoint folder."""
    _work_dirs.append(f"{checkpoint_dir(spark).rstrip('/')}/{job}/{uuid.uuid4().hex}")
    return _work_dirs[-1]


def remove_work_dirs(spark: SparkSession) -> None:
    """Delete all folders that ``new_work_dir`` named in this process.

    Call it once the results are stored elsewhere: DataFrames that were returned so
    far may still read these folders.
    """
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    while _work_dirs:
        path = hadoop.Path(_work_dirs.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    The stored copy survives lost executors, is computed once however often it
    is used, and gives the planner the table's true size.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
