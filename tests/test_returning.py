"""The forecast of returning visitors: chances that add up, simulated visitors, and held-out weeks."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from clickledger.operators import returning
from clickledger.sources import schemas
from clickledger.sources.tables import Tables

WEEK = dt.timedelta(days=7)


def history(weeks):
    """Weeks watched, weeks with a visit, and the last of those, from a list of yes and no."""
    return len(weeks), sum(weeks), max((i + 1 for i, seen in enumerate(weeks) if seen), default=0)


def test_chances_of_all_histories_add_up():
    model = returning.ReturnModel(np.log([0.7, 2.0, 0.4, 3.0]), 8)
    for length in range(9):
        found = np.array([history(h) for h in itertools.product((0, 1), repeat=length)]).reshape(-1, 3).T
        assert model.likelihood(*found).sum() == pytest.approx(1)


def test_simulated_visitors_are_understood():
    rng, count, horizon = np.random.default_rng(4), 200_000, 4
    truth = np.array([0.8, 2.5, 0.6, 3.5])
    chance, leaving = rng.beta(*truth[:2], count), rng.beta(*truth[2:], count)
    weeks = rng.integers(0, 13, count)
    left = rng.geometric(leaving)  # the first week in which they are gone
    seen = (rng.random((count, 16)) < chance[:, None]) & (np.arange(1, 17) < left[:, None])
    past = seen & (np.arange(16) < weeks[:, None])
    future = (seen & ~past & (np.arange(16) < weeks[:, None] + horizon)).sum(axis=1)
    last = np.where(past, np.arange(1, 17), 0).max(axis=1)
    people = pd.DataFrame({"weeks": weeks, "returns": past.sum(axis=1), "last_return": last, "future": future,
                           "here": left > weeks})
    groups = people.groupby(list(returning.HISTORY), as_index=False).agg(
        visitors=("future", "size"), future=("future", "mean"), here=("here", "mean"))
    fitted = np.exp(returning.fit_returns(groups))
    assert fitted[0] / fitted[:2].sum() == pytest.approx(truth[0] / truth[:2].sum(), rel=0.05)
    assert fitted[2] / fitted[2:].sum() == pytest.approx(truth[2] / truth[2:].sum(), rel=0.1)
    large = returning.expected_returns(groups, np.log(fitted), horizon).query("visitors > 2000")
    assert len(large) > 10 and np.abs(large["expected_weeks"] - large["future"]).max() < 0.1
    assert np.abs(large["still_coming"] - large["here"]).max() < 0.06


def test_histories_equal_a_plain_loop(spark, data_dir):
    sessions = Tables(spark, str(data_dir / "odd")).sessions
    now, weeks = sessions.agg(F.max("loaded_at")).first()[0], defaultdict(set)
    for row in sessions.collect():
        if row.visit_date and dt.timedelta(0) <= now - row.visit_date < 52 * WEEK:
            weeks[row.visitor_id].add((now - row.visit_date) // WEEK)
    want = {(v, max(w), len(w) - 1, max(w) - min(w)) for v, w in weeks.items()}
    assert {tuple(r) for r in returning.visit_histories(sessions, now).collect()} == want
    found = returning.returning_visitors(sessions)
    assert found.count() == len(want) and found.where("still_coming between 0 and 1 and expected_weeks between 0 and 4").count() == len(want)


def test_held_out_weeks_are_foreseen(spark, data_dir):
    visits = Tables(spark, str(data_dir / "sf0.1")).sessions.where(F.col("visit_date") > "2023-01-01")
    now = visits.agg(F.max("loaded_at")).first()[0] - 4 * WEEK
    found = returning.returning_visitors(visits.where(F.col("loaded_at") <= now), now)
    later = visits.where((F.col("visit_date") > now) & (F.col("visit_date") <= now + 4 * WEEK)).select(
        "visitor_id", F.floor(F.datediff("visit_date", F.lit(now.date())) / 7).alias("week")).distinct()
    came = later.groupBy("visitor_id").agg(F.count(F.lit(1)).alias("came"))
    rows = found.join(came, "visitor_id", "left").fillna(0, ["came"]).toPandas()
    assert rows["expected_weeks"].sum() == pytest.approx(rows["came"].sum(), rel=0.2)
    best = rows.nlargest(len(rows) // 5, "expected_weeks")
    assert best["came"].sum() > 2 * rows["came"].sum() / 5


def test_no_visits(spark):
    nothing = spark.createDataFrame([], schemas.SESSIONS)
    assert returning.returning_visitors(nothing).count() == 0
