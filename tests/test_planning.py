"""Budgets against exhaustive search, and pauses with a known effect."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.functions.columns import is_paid
from clickledger.operators import planning
from clickledger.plans import planning as jobs
from clickledger.sources import schemas
from clickledger.sources.tables import Tables

CURVES = planning.CURVE


def test_curve_has_the_smallest_error():
    rng = np.random.default_rng(2)
    for case in range(20):
        spend = rng.integers(1, 5000, 60).astype(float)
        leads = rng.poisson(9 * spend / (spend + [50, 900, 30_000, 5][case % 4])) * (case > 0)
        a, b = planning.fit_curve(spend, leads)
        error = ((leads - a * spend / (spend + b)) ** 2).sum()
        halves = np.exp(np.linspace(0, np.log(10 * spend.max()), 20_000))[:, None]
        shape = spend / (spend + halves)
        most = (shape @ leads / (shape ** 2).sum(axis=1))[:, None]
        assert error <= 1.001 * ((leads - most * shape) ** 2).sum(axis=1).min() + 1e-9
        assert a >= 0 and 1 <= b <= 10 * spend.max() * (1 + 1e-9)


@pytest.mark.parametrize("campaigns", [
    [(5.0, 100.0, 300.0), (2.0, 10.0, 100.0), (9.0, 5000.0, 200.0)],
    [(5.0, 100.0, 10.0), (0.0, 1.0, 20.0), (0.01, 900.0, 30.0)],
])
def test_no_split_is_better(spark, campaigns):
    table = spark.createDataFrame([("s", "m", str(i), *c) for i, c in enumerate(campaigns)], CURVES)
    plan = planning.split_budget(table).orderBy("utm_campaign").toPandas()
    budget = sum(c[2] for c in campaigns)
    assert plan["planned_spend"].sum() == pytest.approx(budget) and (plan["planned_spend"] >= 0).all()
    shares = np.linspace(0, 1, 201)
    splits = np.array([(x, y, 1 - x - y) for x, y in itertools.product(shares, shares) if x + y <= 1]) * budget
    most, half, _ = np.array(campaigns).T
    assert plan["expected_leads"].sum() >= (most * splits / (splits + half)).sum(axis=1).max() - 1e-9


def test_budget_without_leads_stays(spark):
    table = spark.createDataFrame([("s", "m", "a", 0.0, 1.0, 7.0), ("s", "m", "b", 0.0, 1.0, 3.0)], CURVES)
    assert sorted(r.planned_spend for r in planning.split_budget(table).collect()) == [3, 7]
    assert planning.split_budget(table.limit(0)).count() == 0


def test_planted_pause_is_measured(spark):
    rng = np.random.default_rng(5)
    season = 40 + 20 * np.sin(np.arange(90) / 5)
    rows = []
    for campaign, size in enumerate([1, 2, 0.5, 1.5, 1]):
        for day, count in enumerate(rng.poisson(size * season)):
            at = dt.datetime(2023, 6, 1) + dt.timedelta(days=day)
            rows += [(f"{rng.integers(16):x}", at, None, "s", "cpc", f"c{campaign}", None, at) for _ in range(count)]
    sessions = spark.createDataFrame(rows, schemas.SESSIONS)
    found = planning.campaign_pause_effect(sessions, dt.date(2023, 8, 1)).toPandas()
    late = [r for r in rows if r[1] >= dt.datetime(2023, 8, 1)]
    for row in found.itertuples():
        full = [r[0] for r in late if r[5] == row.utm_campaign]
        lost = sum(v < "8" for v in full)
        assert row.actual_visits == len(full) - lost
        assert abs(row.lost_visits - lost) < 0.15 * len(full)
    assert planning.campaign_pause_effect(sessions.limit(0)).count() == 0


def test_large_campaigns_are_estimated_well(spark, data_dir):
    tables = str(data_dir / "sf0.1")
    visits = Tables(spark, tables).sessions.where(is_paid() & (F.col("visit_date") >= "2023-09-01"))
    actual = {(r.source, r.campaign): r["count"] for r in visits.groupBy("source", "campaign").count().collect()}
    large = [(r.expected_visits, actual[r.utm_source, r.utm_campaign]) for r in jobs.campaign_pause_effect(spark, tables).collect()
             if actual[r.utm_source, r.utm_campaign] >= 1000]
    assert large and all(abs(expected / count - 1) < 0.25 for expected, count in large)
