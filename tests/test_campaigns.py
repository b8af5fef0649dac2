"""Campaign tags, levels and audiences against plain computations."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.functions.columns import is_paid
from clickledger.operators import levels
from clickledger.sources.tables import Tables
from clickledger.streaming import audiences


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def plain_cuts(values, shortest):
    """All ways to cut the series, the best by price, number and place."""
    price = 3 * np.mean(np.diff(values) ** 2) / 2 * np.log(len(values))
    options = []
    for count in range(len(values) // shortest):
        for cuts in itertools.combinations(range(1, len(values)), count):
            runs = np.split(values, cuts)
            if min(map(len, runs)) >= shortest:
                options.append((round(sum(((r - r.mean()) ** 2).sum() for r in runs) + count * price, 6), count, cuts))
    return list(min(options)[2])


def test_cuts_equal_exhaustive_search():
    rng = np.random.default_rng(8)
    for _ in range(40):
        values = rng.integers(0, 4, 15).astype(float) + np.repeat(rng.integers(0, 12, 3), 5)
        assert levels.level_cuts(values, 3) == plain_cuts(values, 3)
    assert levels.level_cuts(np.full(30, 5.0)) == [] and levels.level_cuts(np.arange(13.0)) == []
    planted = np.repeat([100.0, 160.0, 90.0], [30, 20, 25]) + rng.normal(size=75)
    assert levels.level_cuts(planted) == [30, 50]


def exact_overlap(sessions):
    paid = sessions.where(is_paid()).select("source", "campaign", "visitor_id").dropna().distinct().toPandas()
    people = {key: set(rows) for key, rows in paid.groupby(["source", "campaign"])["visitor_id"]}
    return {(*a, *b): (len(people[a]), len(people[b]), len(people[a] & people[b]), len(people[a] | people[b]))
            for a, b in itertools.combinations(sorted(people), 2)}


@pytest.mark.parametrize("folder, bits", [("sf0.1", 15), ("odd", 15), ("sf0.1", 10)])
def test_audiences_grow_with_new_visits(spark, data_dir, tmp_path, monkeypatch, folder, bits):
    monkeypatch.setattr(audiences, "SKETCH_BITS", bits)
    sessions = Tables(spark, str(data_dir / folder)).sessions
    target = str(tmp_path / "tables" / "sessions.parquet")
    for low, high in (("1900-01-01", "2023-07-15"), ("2023-07-15", "2200-01-01")):
        # Only the visits that are new lie in the folder.
        sessions.where((F.col("loaded_at") >= low) & (F.col("loaded_at") < high)).write.mode("overwrite").parquet(target)
        found = audiences.campaign_audience_overlap(spark, str(tmp_path / "tables"), str(tmp_path / "store")).collect()
    exact = exact_overlap(sessions)
    assert len(found) == len(exact)
    allowed = 0.03 if bits == 15 else 0.12
    for row in found:
        a, b, both, either = exact[tuple(row)[:4]]
        assert abs(row.visitors_a - a) <= max(allowed * a, 2) and abs(row.visitors_b - b) <= max(allowed * b, 2)
        assert abs(row.shared_visitors - both) <= max(allowed * either, 2)
