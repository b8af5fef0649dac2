"""Multi-touch credits worked out by hand, and the number of shuffles they take."""

from __future__ import annotations

import datetime as dt

import pytest

from clickledger.operators import attribution as A
from clickledger.operators import multitouch as MT
from clickledger.plans import multitouch as jobs
from clickledger.sources import schemas


def at(text):
    return dt.datetime.fromisoformat(text)


def tables(spark, visits, leads):
    sessions = spark.createDataFrame(
        [("v", at(t), None, source, "cpc", None, None, at(t)) for t, source in visits], schemas.SESSIONS)
    return sessions, spark.createDataFrame(
        [(f"l{i}", "v", at(t), amount, None, 1, None, at(t)) for i, (t, amount) in enumerate(leads)], schemas.LEADS)


def credits(df):
    return {r.utm_source: (pytest.approx(r.lead_credit, abs=1e-9), pytest.approx(r.revenue_credit, abs=1e-6))
            for r in df.collect()}


@pytest.mark.parametrize("visits, lead", [
    (["1970-01-01 00:00", "1970-01-01 23:00"], "2023-06-01 00:00"),
    (["2019-01-20 00:00", "2019-01-30 12:00"], "2019-02-01 00:00"),
    (["1970-01-01 00:00", "2023-05-30 00:00"], "2023-06-01 00:00"),
])
def test_time_decay_at_any_distance(spark, visits, lead):
    sessions, leads = tables(spark, list(zip(visits, "ab")), [(lead, 100)])
    half_lives = (at(visits[1]) - at(visits[0])) / dt.timedelta(days=7)
    older = 2.0 ** -half_lives / (1 + 2.0 ** -half_lives)
    assert credits(MT.time_decay_attribution(sessions, leads)) == {
        "a": (older, 100 * older), "b": (1 - older, 100 * (1 - older))}


def test_position_based_shares(spark):
    visits = [("2023-06-01 10:00", "a"), ("2023-06-01 10:01", "b"), ("2023-06-01 10:02", "a"),
              ("2023-06-03 10:00", "c"), ("2023-06-09 10:00", "d")]
    leads = [("2023-06-01 10:00", 10), ("2023-06-01 10:01", 10), ("2023-06-04 10:00", 100), ("2023-06-05 10:00", None)]
    got = credits(MT.position_based_attribution(*tables(spark, visits, leads)))
    # One touch, two touches, then twice a, b, a, c.
    assert got == {"a": (1 + 0.5 + 2 * 0.5, 10 + 5 + 50), "b": (0.5 + 2 * 0.1, 5 + 10), "c": (2 * 0.4, 40)}


def test_latest_visit_after_the_last_lead_stands_alone(spark):
    sessions, leads = tables(spark, [("2023-06-01 10:00", "a"), ("2023-06-03 10:00", "b")], [("2023-06-02 10:00", 5)])
    got = {(r.lead_id, r.utm_source) for r in A.last_paid_click_by_lead(sessions, leads).collect()}
    assert got == {("l0", "a"), (None, "b")}


def test_channel_models_on_four_journeys(spark):
    # a, b, lead; c, lead; a lead without touches; a, still open.
    visits = [("2023-06-01 10:00", "a"), ("2023-06-02 10:00", "b"), ("2023-06-04 10:00", "c"), ("2023-06-07 10:00", "a")]
    leads = [("2023-06-03 10:00", 1), ("2023-06-05 10:00", 1), ("2023-06-06 10:00", 1)]
    sessions, leads = tables(spark, visits, leads)
    markov = {r.utm_source: (r.removal_effect, r.lead_credit)
              for r in MT.markov_chain_attribution(sessions, leads).collect()}
    assert markov == {c: (pytest.approx(1 / 2), pytest.approx(2 / 3)) for c in "abc"}
    shapley = {r.utm_source: (r.lead_credit, r.journeys) for r in MT.shapley_channel_attribution(sessions, leads).collect()}
    assert shapley == {"a": (0.5, 2), "b": (0.5, 1), "c": (1.0, 1)}
    assert MT.markov_chain_attribution(sessions.limit(0), leads).count() == 0
    assert MT.shapley_channel_attribution(sessions.limit(0), leads).count() == 0


@pytest.mark.parametrize("times", [("10:00", "10:01", "10:02", "10:03"), ("10:03", "10:04", "10:05", "10:15")])
def test_markov_chain_keeps_returns_to_a_channel(spark, times):
    # a, b, a, lead: half of the moves from a lead to b, which always leads back.
    *visits, lead = [f"2023-06-01 {t}" for t in times]
    found = MT.markov_chain_attribution(*tables(spark, list(zip(visits, "aba")), [(lead, 1), (lead, 2)])).collect()
    assert {r.utm_source: (r.removal_effect, r.lead_credit) for r in found} == {
        "a": (pytest.approx(1), pytest.approx(4 / 3)), "b": (pytest.approx(1 / 2), pytest.approx(2 / 3))}


def test_channel_models_share_out_the_same_leads(spark, data_dir):
    for folder in ("sf0.001", "odd"):
        markov, shapley = (job(spark, str(data_dir / folder)).toPandas()
                           for job in (jobs.markov_chain_attribution, jobs.shapley_channel_attribution))
        assert set(markov["utm_source"]) == set(shapley["utm_source"])
        assert markov["lead_credit"].sum() == pytest.approx(shapley["lead_credit"].sum())
        assert markov["removal_effect"].between(0, 1 + 1e-9).all()


@pytest.mark.parametrize("name", ["linear_attribution", "time_decay_attribution", "position_based_attribution",
                                  "attribution_model_comparison", "assisted_conversions"])
def test_models_shuffle_visits_once(spark, data_dir, name):
    plan = getattr(jobs, name)(spark, str(data_dir / "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") <= 4
