"""Jobs that keep tables: reruns, storage, exports, and the change feed in parts."""

from __future__ import annotations

import csv
from pathlib import Path

from pyspark.sql import functions as F

from clickledger.plans import attribution, dashboard, ingest, mart, warehouse
from clickledger.operators.mart import order_mart
from clickledger.session import new_work_dir, remove_work_dirs
from clickledger.sources.tables import Tables
from tests.helpers import rows_of


def exported(folder):
    """Header and rows of an ordered export."""
    parts = [list(csv.reader(p.open(encoding="utf-8"))) for p in sorted(folder.glob("part-*"))]
    return parts[0][0], [row for part in parts for row in part[1:]]


def test_refresh_can_be_repeated_and_publishes_in_order(spark, data_dir, tmp_path):
    tables, out = str(data_dir / "sf0.001"), tmp_path / "out"
    first = rows_of(warehouse.refresh_warehouse(spark, tables, str(out)))
    assert rows_of(warehouse.refresh_warehouse(spark, tables, str(out))) == first
    stored = {name: spark.read.parquet(str(out / "tables" / name)) for name, *_ in first}
    assert {name: table.count() for name, table in stored.items()} == {name: n for name, n, *_ in first}
    header, rows = exported(out / "exports" / "campaign_mart")
    assert [r[header.index("revenue")] for r in rows] == [str(r.revenue) for r in order_mart(stored["campaign_mart"]).collect()]
    header, rows = exported(out / "exports" / "top_paid_click_leads")
    amounts = [int(r[header.index("amount")]) for r in rows]
    assert len(rows) == 10 and amounts == sorted(amounts, reverse=True)
    lines = [line for p in sorted((out / "exports" / "top_paid_click_leads").glob("part-*"))
             for line in p.read_text(encoding="utf-8").splitlines()[1:]]
    ids = [r[header.index("lead_id")] for r in rows]
    assert all(f',"{lead_id}",' in line for lead_id, line in zip(ids, lines) if lead_id)
    assert spark.read.parquet(str(out / "quarantine" / "sessions")).where("reason IS NULL").count() == 0
    assert {p.name for p in (out / "reports").iterdir()} >= {"daily_visits", "funnel_conversion", "deal_size_by_format"}


def test_jobs_store_their_tables(spark, data_dir, tmp_path):
    tables, out = str(data_dir / "odd"), str(tmp_path)
    for _ in range(2):
        visits, spend = ingest.sessions_ingest(spark, tables, out), ingest.ad_spend_ingest(spark, tables, out)
        credited = attribution.lead_attribution(spark, tables, f"{out}/tables/lead_attribution")
        top = attribution.top_paid_click_leads(spark, tables, export_path=f"{out}/exports/top")
        daily = mart.campaign_mart(spark, tables, out)
    for name, got in (("sessions_ingest", visits), ("ad_spend_ingest", spend), ("lead_attribution", credited), ("campaign_mart", daily)):
        assert rows_of(spark.read.parquet(f"{out}/tables/{name}").select(*got.columns)) == rows_of(got)
    bad = spark.read.parquet(f"{out}/quarantine/sessions")
    assert bad.count() > 0 and bad.where("reason IS NULL").count() == 0
    assert visits.count() == Tables(spark, tables).sessions.distinct().count() - bad.drop("reason").distinct().count()
    for path, rows in (("top", top), ("campaign_mart", order_mart(daily))):
        header, lines = exported(tmp_path / "exports" / path)
        assert header == rows.columns and len(lines) == rows.count()
        at = header.index("utm_campaign")
        assert [line[at] for line in lines] == [r.utm_campaign or "" for r in rows.collect()]


def test_work_folders_can_be_removed(spark, tmp_path):
    other = spark.range(3)
    path = new_work_dir(spark, "test-removal")
    other.write.parquet(path)
    other.write.parquet(str(tmp_path / "kept"))
    remove_work_dirs(spark)
    assert not Path(path.removeprefix("file:")).exists() and spark.read.parquet(str(tmp_path / "kept")).count() == 3


def test_dashboard_holds_every_report(spark, data_dir):
    tables = str(data_dir / "sf0.001")
    counts = {r.report: r["count"] for r in
              dashboard.marketing_dashboard(spark, tables).groupBy("report").count().collect()}
    assert counts["campaign_mart"] == mart.campaign_mart(spark, tables).count()
    assert counts["daily_leads"] == dashboard.daily_leads(spark, tables).count()
    assert counts["lead_lag_p90"] == 1 and len(counts) >= 14


def test_creatives_hold_all_spend_and_credited_leads(spark, data_dir):
    tables = str(data_dir / "odd")
    total = attribution.creative_performance(spark, tables).agg(F.sum("spend"), F.sum("leads")).first()
    spent = sum(feed.agg(F.sum("daily_spent")).first()[0] or 0 for _, feed in Tables(spark, tables).ad_feeds())
    assert tuple(total) == (spent, attribution.lead_attribution(spark, tables).where("lead_id IS NOT NULL").count())
