"""Hand-built visits, leads and spend with results derived by hand.

The rows cover a later same-day click winning, an organic last visit, a lead at
the same instant as its click, a NULL medium, a NULL campaign key, a lead
without a paid click, and spend with and without attributed visitors.
"""

from __future__ import annotations

import datetime as dt

import pytest

from clickledger.operators import attribution as A
from clickledger.operators import economics, lag, spend, traffic
from clickledger.operators import mart as M
from clickledger.sources import schemas


def ts(text):
    return dt.datetime.fromisoformat(f"2023-{text}")


def day(text):
    return dt.date.fromisoformat(f"2023-{text}")


VISITS = [
    ("v1", "06-01 09:00", "vk", "cpc", "a"),
    ("v1", "06-01 18:00", "yandex", "cpc", "b"),
    ("v1", "06-02 08:00", "yandex", "organic", None),
    ("v2", "06-01 10:00", "vk", "cpc", "a"),
    ("v2", "06-04 10:00", "vk", "cpc", "a"),
    ("v3", "06-01 12:00", "yandex", "cpc", "b"),
    ("v4", "06-03 12:00", "telegram", "cpp", "c"),
    ("v5", "06-02 12:00", "vk", None, "a"),
    ("v6", "06-05 12:00", "vk", "cpc", None),
]
WON = "Успешная продажа"
LEADS = [
    ("l1", "v1", "06-03 08:00", 1000, WON, 142, "group"),
    ("l2", "v2", "06-02 10:00", 500, None, 142, "group"),
    ("l3", "v3", "06-01 12:00", 200, "lost", 143, "solo"),
    ("l4", "v3", "06-03 12:00", 301, WON, 142, "group"),
    ("l5", "v4", "06-05 18:00", 700, WON, 143, "solo"),
    ("l6", "v5", "06-02 13:00", None, None, 1, "solo"),
]
VK = [("06-01", "vk", "cpc", "a", 100), ("06-04", "vk", "cpc", "a", 40), ("06-05", "vk", "cpc", None, 30)]
YA = [("06-01", "yandex", "cpc", "b", 250), ("06-01", "yandex", "cpc", "b", 50)]


@pytest.fixture(scope="module")
def inputs(spark):
    sessions = spark.createDataFrame(
        [(v, ts(t), None, s, m, c, None, ts(t)) for v, t, s, m, c in VISITS], schemas.SESSIONS)
    leads = spark.createDataFrame(
        [(i, v, ts(t), a, r, st, f, ts(t)) for i, v, t, a, r, st, f in LEADS], schemas.LEADS)

    def feed(rows):
        return spark.createDataFrame(
            [(1, 1, "n", day(d), s, m, c, None, x) for d, s, m, c, x in rows], schemas.AD_SPEND)
    return sessions, leads, [("vk", feed(VK)), ("ya", feed(YA))]


@pytest.fixture(scope="module")
def the_mart(inputs):
    sessions, leads, feeds = inputs
    funnel = M.daily_campaign_funnel(A.last_paid_click_by_visitor(sessions, leads))
    return M.campaign_mart(funnel, M.daily_ad_spend(feeds))


def test_mart_rows_in_export_order(the_mart):
    got = [tuple(r) for r in M.order_mart(the_mart).collect()]
    assert got == [
        ("yandex", "cpc", "b", day("06-01"), 2, 300, 2, 1, 1200),
        ("telegram", "cpp", "c", day("06-03"), 1, None, 1, 1, 700),
        ("vk", "cpc", "a", day("06-04"), 1, 40, 0, 0, 0),
        ("vk", "cpc", None, day("06-05"), 1, None, 0, 0, 0),
    ]


def test_lead_grain_attribution(inputs):
    sessions, leads, _ = inputs
    top = A.top_attributed_leads(A.last_paid_click_by_lead(sessions, leads))
    got = [(r.lead_id, r.visitor_id, r.utm_source) for r in top.collect()]
    assert got == [("l1", "v1", "yandex"), ("l5", "v4", "telegram"), ("l2", "v2", "vk"),
                   ("l4", "v3", "yandex"), ("l3", "v3", "yandex"), (None, "v6", "vk")]


def test_visitor_grain_attribution(inputs):
    sessions, leads, _ = inputs
    got = {r.visitor_id: r.lead_id for r in A.last_paid_click_by_visitor(sessions, leads).collect()}
    assert got == {"v1": "l1", "v2": None, "v3": "l3", "v4": "l5", "v6": None}


def test_first_click_and_unattributed(inputs):
    sessions, leads, _ = inputs
    first = {r.lead_id: r.utm_source for r in A.first_paid_click_by_lead(sessions, leads).collect()}
    assert first == {"l1": "vk", "l2": "vk", "l3": "yandex", "l4": "yandex", "l5": "telegram"}
    lost = {r.lead_id: r.reason for r in A.unattributed_leads(sessions, leads).collect()}
    assert lost == {"l6": "no_paid_visit_before"}


def test_conversion_and_economics(the_mart):
    assert [tuple(r) for r in economics.funnel_conversion(the_mart).collect()] == [(60.0, 66.67)]
    by_source = {r[0]: tuple(r[1:]) for r in economics.funnel_conversion_by_source(the_mart).collect()}
    assert by_source == {"telegram": (100.0, 100.0), "yandex": (100.0, 50.0)}
    weekly = sorted(tuple(r) for r in economics.weekly_spend_by_source(the_mart).collect())
    assert weekly == [("22", 300, "yandex"), ("23", 40, "vk")]
    payback = {r[0]: tuple(r[1:]) for r in economics.channel_payback(the_mart).collect()}
    assert payback == {"yandex": (300, 1200, 900), "telegram": (0, 700, 700), "vk": (40, 0, -40)}
    units = {r[0]: tuple(r[1:]) for r in economics.unit_economics(the_mart).collect()}
    assert units == {"yandex": (150.0, 150.0, 300.0, 300.0), "vk": (20.0, None, None, -100.0)}


def test_clicks_and_spend(inputs):
    sessions, _, feeds = inputs
    got = sorted(tuple(r) for r in spend.campaign_clicks_and_spend(
        traffic.campaign_clicks(sessions), spend.campaign_spend(feeds)).collect())
    assert got == [("vk", "a", 140, 4), ("yandex", "b", 300, 2)]


def test_lead_lag(inputs):
    sessions, leads, _ = inputs
    clicks = A.last_click_from_sources(sessions, leads)
    assert lag.lead_lag_percentile(clicks).collect()[0][0] == dt.timedelta(hours=54)
    per = {r[0]: r[1] for r in lag.lead_lag_percentile_by_source(clicks).collect()}
    assert per == {"yandex": dt.timedelta(hours=24), "vk": dt.timedelta(hours=1),
                   "telegram": dt.timedelta(hours=54)}


def test_feeds_sharing_a_key_double_the_funnel(inputs):
    sessions, leads, feeds = inputs
    spark = sessions.sparkSession
    extra = spark.createDataFrame([(1, 1, "n", day("06-01"), "yandex", "cpc", "b", None, 300)], schemas.AD_SPEND)
    doubled = [("vk", feeds[0][1].unionByName(extra)), feeds[1]]
    funnel = M.daily_campaign_funnel(A.last_paid_click_by_visitor(sessions, leads))
    row = M.campaign_mart(funnel, M.daily_ad_spend(doubled)).where("utm_campaign = 'b'").collect()[0]
    assert (row.visitors_count, row.total_cost, row.leads_count, row.purchases_count, row.revenue) == \
        (4, 600, 4, 2, 2400)
    rec = M.reconciled_mart(funnel, M.merged_ad_spend(doubled)).where("utm_campaign = 'b'").collect()[0]
    assert (rec.visitors_count, rec.total_cost, rec.revenue) == (2, 600, 1200)


def test_empty_inputs(spark):
    sessions = spark.createDataFrame([], schemas.SESSIONS)
    leads = spark.createDataFrame([], schemas.LEADS)
    feed = spark.createDataFrame([], schemas.AD_SPEND)
    mart = M.campaign_mart(M.daily_campaign_funnel(A.last_paid_click_by_visitor(sessions, leads)),
                           M.daily_ad_spend([("vk", feed), ("ya", feed)]))
    assert mart.count() == 0
    assert economics.funnel_conversion(mart).count() == 0
    assert A.last_paid_click_by_lead(sessions, leads).count() == 0
    assert lag.lead_lag_percentile(A.last_click_from_sources(sessions, leads)).collect()[0][0] is None
