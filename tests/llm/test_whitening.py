"""Whitened embeddings against exact sums in plain Python."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from farescope.llm import whitening
from farescope.llm.queries import whitened_embeddings


def test_products_are_exact():
    rng = np.random.default_rng(1)
    small = rng.integers(-300, 300, (1000, 7))
    large = np.array([[2**63 - 1, -(2**63), 5], [-(2**63), 2**63 - 1, 5], [0, 1, 5]])
    for x in (small, large, small[:1], np.zeros((70, 2), np.int64)):
        exact = x.astype(object).T @ x.astype(object)
        assert (whitening.product_sums(x) == exact).all()


def _expected(rows):
    """vec_id -> exact deviation, and the exact covariance, from (vec_id, vector) rows."""
    whole = [(i, tuple(math.floor(256 * float(c)) for c in v)) for i, v in rows
             if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    fit = [list(v) for v in {v for _, v in whole}]
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    deviation = [(i, sum((n * x - s) ** 2 for x, s in zip(v, sums))) for i, v in whole]
    centred = np.array([[n * x - s for x, s in zip(v, sums)] for v in fit], object)
    covariance = (centred.T @ centred / n**3).astype(float)
    return whole, n, sums, deviation, covariance


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_whitened_embeddings(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    table = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    whole, n, sums, deviation, covariance = _expected([(r.vec_id, r.embedding) for r in table.collect()])
    got = whitened_embeddings(spark, data_dir).collect()
    assert len(got) == 4 * len(whole)
    assert sorted((r.vec_id, r.deviation) for r in got if r.component == 1) == sorted(deviation)
    variances, axes = np.linalg.eigh(covariance)
    x = {i: np.array(v) - np.array(sums) / n for i, v in whole}
    for component in range(1, 5):
        rows = [r for r in got if r.component == component]
        plain = np.array([x[r.vec_id] @ axes[:, -component] for r in rows]) / math.sqrt(variances[-component])
        found = np.array([r.whitened for r in rows])
        assert min(abs(found - plain).max(), abs(found + plain).max()) < 1e-8
        assert {r.n for r in rows} == {n}
        assert all(math.isclose(r.explained, variances[-component] / variances.sum(), rel_tol=1e-9) for r in rows)
    assert len({r.identity_error for r in got}) == 1 and got[0].identity_error < 1e-9


def _whitened(table):
    whole = whitening.whole_vectors(table)
    return whitening.whiten(whole, whitening.fit_whitening(whole))


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (1, [1.0, 2.0]), (2, [1.0]), (3, [3.0, -0.0]), (4, None), (5, [nan, 1.0]), (6, [inf, 1.0]), (7, [None, 1.0]), (None, [0.5, 0.5]), (8, [])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<float>, x int, component int")
    got = _whitened(table).collect()
    assert sorted((str(r.vec_id), r.component) for r in got) == sorted((str(i), c) for i in (1, 1, 2, 3, None, 8) for c in (1, 2))
    first = np.array([r.whitened for r in got if r.component == 1 and r.vec_id != 1] + [next(r.whitened for r in got if r.vec_id == 1)])
    assert abs(first.mean()) < 1e-9 and abs(first.std() - 1) < 1e-9  # of the five distinct vectors


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert {(r.deviation, r.whitened) for r in _whitened(same).collect()} == {(0, None)}
    assert _whitened(same.limit(0)).count() == 0
    assert _whitened(spark.createDataFrame([(1, [])], "vec_id long, embedding array<float>")).count() == 0
    far = spark.createDataFrame([(1, [1e30]), (2, [-1e30])], "vec_id long, embedding array<float>")
    assert {r.deviation for r in _whitened(far).collect()} == {None}
