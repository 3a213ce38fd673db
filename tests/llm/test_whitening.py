"""Singular vectors against numpy, and whitened vectors against their covariance."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from finledger.llm import bidiagonal, vector_sum, whitening


def check_vectors(matrix: np.ndarray) -> None:
    squares, vectors = bidiagonal.right_singular(matrix)
    expected = np.linalg.svd(matrix, compute_uv=False) ** 2
    scale = max(expected.max(), 1e-300)
    assert len(squares) == (expected > 1e-26 * scale).sum()
    assert np.allclose(squares, expected[: len(squares)], rtol=1e-9, atol=1e-13 * scale)
    assert np.allclose(vectors.T @ vectors, np.eye(len(squares)), atol=1e-9)
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * squares, atol=1e-9 * scale)


def test_singular_vectors_of_odd_matrices():
    chosen = np.random.default_rng(1)
    for matrix in (np.zeros((3, 3)), np.eye(5), np.ones((4, 4)), np.diag([1.0, 2, 2, 0, 5]), np.array([[3.0]])):
        check_vectors(matrix)
    for _ in range(60):
        check_vectors(chosen.integers(-2, 3, (6, 6)).astype(float))
    for _ in range(30):  # groups of equal and nearly equal values
        size = chosen.integers(3, 30)
        left, right = (np.linalg.qr(chosen.standard_normal((size, size)))[0] for _ in range(2))
        check_vectors(left @ np.diag(chosen.choice([0.1, 1, 1 + 1e-12, 1 + 1e-8, 2, 3], size)) @ right)


def test_whitened_vectors_are_uncorrelated(spark, monkeypatch):
    monkeypatch.setattr(vector_sum, "GROUP", 2)  # triangles are combined in several rounds
    chosen = np.random.default_rng(2)
    vectors = chosen.standard_normal((300, 6)) @ chosen.standard_normal((6, 6)) + 1e6
    vectors[:, 4] = 7.0  # no variance
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(i, vectors[0].tolist(), "x") for i in range(50)]
    odd = [(900, None, "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x"), (902, [float("nan")] * 6, None), (None, [float("inf")] * 6, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string").repartition(5)
    fitted = whitening.fit(table, dimensions=16)
    assert fitted.count == 300 and len(fitted.variances) == 5 and fitted.identity_error < 1e-9
    covariance = np.cov(vectors.T, bias=True)
    assert np.allclose(covariance @ fitted.directions, fitted.directions * fitted.variances, atol=1e-6)
    assert np.isclose(fitted.total_variance, np.trace(covariance))
    found = whitening.whiten(table, fitted).collect()
    assert len(found) == 350
    white = np.array([r.whitened for r in found if r.vec_id >= 50])
    expected = (vectors[50:] - vectors.mean(0)) @ fitted.directions / np.sqrt(fitted.variances)
    assert np.allclose(sorted(map(tuple, white)), sorted(map(tuple, expected)), atol=1e-6)


def test_few_vectors(spark):
    rows = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [])], "vec_id long, embedding array<float>")
    one = rows.where("vec_id < 3")
    assert len(whitening.fit(one, 2).variances) == 0
    assert [r.whitened for r in whitening.whiten(one, whitening.fit(one, 2)).collect()] == [[], []]
    fitted = whitening.fit(rows, 2)  # the empty vector counts as (0, 0)
    assert sorted(round(r.whitened[0] ** 2, 9) for r in whitening.whiten(rows, fitted).collect()) == [1, 1, 1]
    none = rows.where(F.lit(False))
    assert whitening.whiten(none, whitening.fit(none, 2)).count() == 0
