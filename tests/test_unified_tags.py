"""The mart with one spelling per tag, on made-up rows and on the samples."""

from __future__ import annotations

import datetime as dt

import pytest
from clickledger.plans import mart
from clickledger.sources import schemas


def write(spark, folder, **tables):
    for name, schema in schemas.BY_TABLE.items():
        spark.createDataFrame(tables.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")


def test_spend_meets_its_visitors(spark, tmp_path):
    day = dt.datetime(2023, 7, 1, 12)
    visits = [(v, day, None, source, medium, campaign, None, day) for v, source, medium, campaign in [
        ("a", "VK", "cpc", "Python-Start"), ("b", "vk ", "CPC", "python-start"), ("c", "vk", "cpc", "python-smart"),
        ("d", "vk", "cpc", "python-smart"), ("e", "vk", " Organic", "python-start"), ("f", "vk", "cpc", " ")]]
    spend = [(1, 1, "x", day.date(), "vk", "cpc", campaign, None, money) for campaign, money in [
        ("python-strat", 10), ("PYTHON-START", 100), ("python-start", None), ("python-sart", 1000), ("golang", 7)]]
    write(spark, tmp_path, sessions=visits, vk_ads=spend)
    found = {r.utm_campaign: (r.visitors_count, r.total_cost) for r in mart.campaign_mart_unified_tags(spark, str(tmp_path)).collect()}
    # "sart" is one edit from both campaigns and goes to the one with more visits.
    assert found == {"python-start": (2, 1110), "python-smart": (2, None), None: (1, None), "golang": (0, 7)}
