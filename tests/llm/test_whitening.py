"""Whitened embeddings against numpy's own eigenvectors, and odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from clickledger.llm import whitening

RNG = np.random.default_rng(7)


@pytest.mark.parametrize("matrix", [
    np.eye(12), np.zeros((4, 4)), np.ones((1, 1)), np.diag([5.0, 5, 5, 1, 1, 0]), np.ones((6, 6)),
    np.cov(RNG.normal(size=(40, 300))), np.diag(np.geomspace(1, 1e-9, 35)), np.kron(np.eye(3), np.cov(RNG.normal(size=(9, 50)))),
], ids=["equal", "zero", "single", "clusters", "one direction", "random", "falling fast", "three times"])
def test_components_are_eigenvectors(matrix):
    values, vectors = whitening.leading_components(matrix, 32)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:32], atol=1e-14)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)


@pytest.mark.parametrize("kind, offset", [("bigint", 10 ** 6), ("double", 0), ("float", 3)])
def test_projections_have_unit_variance(spark, kind, offset):
    points = np.round(RNG.normal(size=(300, 6)) * [900, 500, 100, 90, 20, 9]) + offset
    rows = [(i, p.astype(int).tolist() if kind == "bigint" else p.tolist(), "x") for i, p in enumerate(points)]
    rows += [(0, rows[0][1], "x")]  # counts twice
    odd = [(900, None), (901, [None] * 6), (902, rows[1][1][:3]), (903, [])]
    if kind != "bigint":
        odd += [(904, [float("nan")] * 6), (905, [float("inf")] + [1.0] * 5)]
    table = spark.createDataFrame(rows + [(*r, "x") for r in odd], f"vec_id long, embedding array<{kind}>, n string")
    found = whitening.whiten(table.repartition(3), components=4).toPandas().sort_values("vec_id", kind="stable")
    everything = np.array([p for _, p, _ in sorted(rows, key=lambda r: r[0])], float)
    white = np.array(found.whitened.tolist())
    assert white.shape == (301, 4) and (found.n == 301).all() and found.identity_error.max() < 1e-9
    assert np.allclose(np.cov(white.T, bias=True), np.eye(4), atol=1e-8)
    shares = np.linalg.eigvalsh(np.cov(everything.T, bias=True))[::-1]
    assert np.allclose(found.explained.iloc[0], (shares / shares.sum())[:4])
    gaps = 301 * everything - everything.sum(axis=0)
    assert np.allclose(found.deviation.astype(float), (gaps ** 2).sum(axis=1), rtol=0 if kind == "bigint" else 1e-9)


def test_tables_without_variance(spark):
    table = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(3)], "vec_id long, embedding array<double>")
    assert [r.whitened for r in whitening.whiten(table).collect()] == [[]] * 3
    assert whitening.whiten(table.limit(0)).count() == 0
