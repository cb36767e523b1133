"""Whitened embeddings against plain linear algebra. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedback_digest.llm import jobs, whitening

INF, NAN = float("inf"), float("nan")


def table(spark, vectors):
    rows = [(k, v) for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns(
        {c: F.lit("x") for c in ("x", "key", "component", "n", "c", "k", "v", "whitened")})


def exact_polynomial(matrix):
    """By Faddeev and LeVerrier, in whole numbers."""
    size = len(matrix)
    one = np.array([[int(i == j) for j in range(size)] for i in range(size)], object)
    c, n = [0] * size + [1], one * 0
    for k in range(1, size + 1):
        n = matrix @ n + c[size - k + 1] * one
        c[size - k] = -(matrix @ n).trace() // k
    return c


@pytest.mark.parametrize("size", [1, 2, 3, 9])
def test_characteristic_polynomial(spark, size):
    a = np.random.default_rng(size).integers(-9, 9, (size, size)).astype(object)
    a[0] = 0  # singular, so a pivot may be missing
    matrix = a @ a.T * 10 ** 12
    assert whitening.characteristic_polynomial(spark, matrix) == exact_polynomial(matrix)


def test_repeated_and_close_roots():
    matrix = np.diag([10 ** 15 + 1, 10 ** 15, 4, 4, 0]).astype(object)
    found = whitening.largest_roots(exact_polynomial(matrix), 9)
    assert [(round(float(r - 10 ** 15)) if r > 9 else round(float(r)), n) for r, n in found] == [(1, 1), (0, 1), (4, 2)]
    axes = np.vstack([whitening.null_space(matrix, *root) for root in found])
    assert np.allclose(np.abs(axes[:2]), np.eye(5)[:2], atol=1e-14) and np.allclose(axes @ axes.T, np.eye(4), atol=1e-14)


def test_whitened_matches_plain_linear_algebra(spark, monkeypatch):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(300, 20)) * np.linspace(1, 3, 20) + 40).astype(np.float32)
    vectors[100:200] = vectors[7]  # a vector that many rows share counts once
    odd = [None, [], [NAN] * 20, [1.0] * 19 + [-INF], [1.0] * 19 + [None], [1.0] * 3]
    docs = table(spark, [*vectors.tolist(), *odd])
    monkeypatch.setattr(jobs, "read", lambda *_: docs)
    got = jobs.whitened_embeddings(spark, "").orderBy("vec_id", "component").toPandas()
    assert len(got) == 300 * 16 and got.identity_error.max() < 1e-9

    x = np.floor(64 * vectors.astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov((fit - 1_000_000).T, bias=True))
    values, axes = values[::-1], axes[:, ::-1]
    want = (x - sums / n) @ axes[:, :16] / np.sqrt(values[:16])
    found = got.whitened.to_numpy().reshape(300, 16)
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-7)
    assert np.allclose(got.explained[:16], values[:16] / values.sum(), rtol=1e-9)
    assert (got.deviation.to_numpy().reshape(300, 16) == ((n * x - sums) ** 2).sum(axis=1)[:, None]).all()
    assert (got.n == n).all()


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 5])
def test_without_variance_there_are_no_components(spark, vectors):
    assert whitening.whiten(table(spark, vectors), "vec_id", "embedding").collect() == []


def test_fewer_components_than_dimensions(spark):
    """Points on a line in three dimensions, far from the origin."""
    got = whitening.whiten(table(spark, [[1e6 + k, 5.0, -2.0 * k] for k in range(-3, 4)]), "vec_id", "embedding").toPandas()
    assert set(got.component) == {1} and got.explained.round(9).eq(1).all()
    assert np.allclose(np.abs(got.sort_values("vec_id").whitened), np.abs(np.arange(-3, 4)) / 2)


def test_entries_beyond_exact_floating_point():
    x = np.array([[2 ** 40, 1], [3, -2 ** 41], [5, 7]])
    assert (whitening._products(x) == x.astype(object).T @ x.astype(object)).all()
