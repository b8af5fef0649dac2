"""Streams and the incremental mart over tables that arrive in several files."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from clickledger.functions.columns import rounded_ratio
from clickledger.plans import mart
from clickledger.sources.sinks import export_csv
from clickledger.streaming import incremental
from tests.helpers import rows_of


@pytest.fixture()
def split_tables(spark, data_dir, tmp_path):
    """The smallest sample with the visits as three part files, newest first."""
    source, target = data_dir / "sf0.001", tmp_path / "tables"
    target.mkdir()
    for name in ("leads", "lead_changes", "vk_ads", "ya_ads"):
        shutil.copy(source / f"{name}.parquet", target / f"{name}.parquet")
    visits = spark.read.parquet(str(source / "sessions.parquet"))
    for low, high in (("2023-08-15", "2100-01-01"), ("2023-07-10", "2023-08-15"), ("1900-01-01", "2023-07-10")):
        (visits.where((F.col("loaded_at") >= low) & (F.col("loaded_at") < high)).coalesce(1)
         .write.mode("append").parquet(str(target / "sessions.parquet")))
    return str(source), str(target)


def test_incremental_mart_follows_visits_leads_and_spend(spark, data_dir, tmp_path):
    source, tables, work = str(data_dir / "sf0.001"), tmp_path / "tables", str(tmp_path / "work")
    cut = {"sessions": F.col("loaded_at") < "2023-07-20", "leads": F.col("created_at") < "2023-08-01",
           "vk_ads": F.col("campaign_date") < "2023-07-01", "ya_ads": F.lit(True)}
    for changed in ([], ["sessions"], ["leads"], ["vk_ads"]):
        for name in changed or cut:
            rows = spark.read.parquet(f"{source}/{name}.parquet")
            (rows if changed else rows.where(cut[name])).write.mode("overwrite").parquet(str(tables / f"{name}.parquet"))
        spark.catalog.clearCache()
        got = rows_of(incremental.campaign_mart_incremental(spark, str(tables), work))
        assert got == rows_of(mart.campaign_mart(spark, str(tables))), changed


def test_ratio_is_rounded_once(spark):
    row = spark.range(1).select(rounded_ratio(F.lit(50_000), F.lit(10_000_001)).alias("low"),
                                rounded_ratio(F.lit(1), F.lit(200)).alias("half"),
                                rounded_ratio(F.lit(-1), F.lit(200)).alias("negative"),
                                rounded_ratio(F.lit(1), F.lit(0)).alias("none")).first()
    assert tuple(row) == (0.0, 0.01, -0.01, None)


def test_export_quotes_text_and_leaves_null_empty(spark, tmp_path):
    rows = spark.createDataFrame([("007", None, 1), ('say "é", ok', "", None)], "id string, note string, n int")
    for name, table, lines in (("some", rows.coalesce(1), '"007",,1\n"say ""é"", ok","",\n'), ("none", rows.limit(0), "")):
        export_csv(table, str(tmp_path / name))
        text = "".join(p.read_text(encoding="utf-8") for p in (tmp_path / name).glob("part-*"))
        assert text == "id,note,n\n" + lines
