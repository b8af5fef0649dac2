"""Live feeds over files that arrive one by one, stopped and started again."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickledger.plans import dashboard, reference_sql
from clickledger.sources import schemas
from clickledger.streaming import feeds
from tests.helpers import duckdb_rows, rows_of


@pytest.fixture(scope="module")
def arrivals(spark, data_dir, tmp_path_factory):
    """Writes the visits and leads that arrive in one period as new files of a folder."""
    tables = tmp_path_factory.mktemp("arrivals")
    source = str(data_dir / "sf0.01")

    def arrive(folder, start, end):
        for name, time in (("sessions", "loaded_at"), ("leads", "created_at")):
            rows = spark.read.parquet(f"{source}/{name}.parquet").where((F.col(time) >= start) & (F.col(time) < end))
            if folder == "browsing_sessions_stream" and name == "sessions":
                # The stream may leave out visits that arrive over two weeks late.
                rows = rows.where("loaded_at <= visit_date + INTERVAL 14 DAYS")
            rows.coalesce(1).write.mode("append").parquet(str(tables / folder / f"{name}.parquet"))
        return str(tables / folder)
    return source, arrive


PERIODS = (("1900-01-01", "2023-07-05"), ("2023-07-05", "2023-08-10"), ("2023-08-10", "2023-09-01"), ("2023-09-01", "2200-01-01"))


@pytest.mark.parametrize("name", ["conversion_feed", "browsing_sessions_stream", "lapsing_visitors"])
def test_feeds_send_everything_once(spark, arrivals, tmp_path, name):
    source, arrive = arrivals
    job, sent = getattr(feeds, name), []
    for number, period in enumerate(PERIODS, 1):
        tables = arrive(name, *period)
        options = {} if name == "lapsing_visitors" else {"complete": number == len(PERIODS)}
        sent.append(rows_of(job(spark, tables, str(tmp_path / "work"), 1, **options)))
    # Results are sent while visits still arrive, and never changed.
    assert 0 < len(sent[1]) < len(sent[2]) < len(sent[3])
    assert all(set(a) <= set(b) for a, b in zip(sent, sent[1:]))
    assert sent[-1] == (rows_of(dashboard.browsing_sessions(spark, tables)) if name == "browsing_sessions_stream"
                        else duckdb_rows(source, reference_sql(name)))
    assert rows_of(job(spark, tables, str(tmp_path / "work"))) == sent[-1]


def test_clicks_of_a_busy_visitor_do_not_wait_in_memory(spark, tmp_path):
    start, tables, work = dt.datetime(2023, 7, 1), str(tmp_path / "tables"), str(tmp_path / "work")
    times = [start + dt.timedelta(minutes=m) for m in range(2000)]
    spark.createDataFrame([("busy", t, f"http://a.example/?clid={n}", "vk", "cpc", None, None, t) for n, t in enumerate(times)],
                          schemas.SESSIONS).write.parquet(f"{tables}/sessions.parquet")
    spark.createDataFrame([(str(n), "busy", times[n] + dt.timedelta(seconds=30), n, None, None, None, times[n])
                           for n in (0, 700, 1999)], schemas.LEADS).write.parquet(f"{tables}/leads.parquet")
    assert feeds.conversion_feed(spark, tables, work, complete=False).count() == 0
    # Only the leads wait for clicks that may still arrive; no join keeps the clicks.
    kept = spark.read.format("state-metadata").load(f"{work}/_checkpoint").select("operatorName").collect()
    assert [r.operatorName for r in kept] == ["stateStoreSave"]
    assert spark.read.format("statestore").load(f"{work}/_checkpoint").count() == 3
    sent = feeds.conversion_feed(spark, tables, work).select("lead_id", "click_time", "click_id").collect()
    assert sorted(map(tuple, sent)) == [(str(n), times[n], str(n)) for n in (0, 1999, 700)]


def test_click_ids(spark):
    pages = {"http://a.example/?x=1&clid=a%20b&clid=c#clid=d": "a%20b", "http://a.example/?clid=&clid=c": None,
             "http://a.example/clid=1": None, "http://a.example/?xclid=1": None, "http://a.example/#?clid=1": None, None: None}
    rows = spark.createDataFrame([(p,) for p in pages], "page string").select("page", feeds.click_id("page")).collect()
    assert dict(map(tuple, rows)) == pages
