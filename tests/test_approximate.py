"""The approximate reports stay within their error bounds on every row."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from clickledger.functions.columns import interval_hours
from clickledger.plans import attribution


@pytest.fixture(params=["sf0.1", "odd"])
def tables_dir(request, data_dir):
    return str(data_dir / request.param)


def assert_close_counts(estimated, exact, column):
    """Within 3% or 2 of the exact number, and the same groups."""
    exact = {tuple(r)[:-1]: r[-1] for r in exact.collect()}
    rows = estimated.collect()
    assert len(rows) == len(exact)
    for r in rows:
        true = exact[tuple(r)[:len(next(iter(exact)))]]
        assert abs(r[column] - true) <= max(0.03 * true, 2)


def test_lag_quantiles(spark, tables_dir):
    clicks = attribution.last_click_from_sources(spark, tables_dir).where("lead_id IS NOT NULL")
    lags = {r[0]: r[1] for r in clicks.groupBy("utm_source").agg(
        F.collect_list(interval_hours(F.col("created_at") - F.col("visit_date")))).collect()}
    rows = attribution.approx_lead_lag_quantiles(spark, tables_dir).collect()
    assert {r.utm_source: r.n for r in rows} == {source: len(v) for source, v in lags.items()}
    for r in rows:
        for q, value in ((0.5, r.p50_hours), (0.9, r.p90_hours), (0.99, r.p99_hours)):
            rank, slack = math.ceil(q * r.n), math.ceil(0.01 * r.n)
            assert sum(v < value for v in lags[r.utm_source]) <= rank + slack - 1
            assert sum(v <= value for v in lags[r.utm_source]) >= rank - slack
