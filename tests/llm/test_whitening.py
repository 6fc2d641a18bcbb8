"""Whitening: the solver against known factors, all columns against a direct computation, odd rows."""

from __future__ import annotations

import os

import numpy as np
import pytest

from coinframe.llm.bidiagonal import right_singular
from coinframe.llm.whitening import whiten, whitened_embeddings


def orthogonal(n: int, seed: int) -> np.ndarray:
    return np.linalg.qr(np.random.default_rng(seed).normal(size=(n, n)))[0]


@pytest.mark.parametrize("values", [
    np.linspace(9, 1, 24), np.logspace(0, -6, 24), np.repeat([3.0, 2.0, 1.0], 8), np.array([2.0] + [0.0] * 7), np.ones(5), np.zeros(3), np.array([4.0])])
def test_singular_vectors_of_known_matrices(values):
    n = len(values)
    matrix = orthogonal(n, 1) * values @ orthogonal(n, 2).T
    found, vectors = right_singular(matrix)
    assert np.abs(found - values ** 2).max() <= 1e-14 * max(values) ** 2
    assert np.abs(vectors.T @ vectors - np.eye(n)).max() < 1e-9
    assert np.abs(matrix.T @ (matrix @ vectors) - vectors * found).max() <= 1e-13 * max(values) ** 2


def test_small_singular_values_keep_their_digits():
    """Entries of a triangular matrix with columns from 1 down to 1e-12."""
    matrix = np.triu(np.random.default_rng(3).uniform(1, 2, (12, 12))) * np.logspace(0, -12, 12)
    exact = np.linalg.svd(matrix, compute_uv=False) ** 2
    assert np.abs(right_singular(matrix)[0] / exact - 1)[:8].max() < 1e-6


def test_all_columns_equal_a_direct_computation(spark, data_root):
    folder = os.path.join(data_root, "odd")
    given = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    kept = {r.vec_id: r.embedding for r in given if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)}
    x = np.floor(64 * np.array(list(kept.values()))).astype(np.int64) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    off = x - total / n
    values, vectors = np.linalg.eigh(off.T @ off / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    rows = whitened_embeddings(spark, folder).collect()
    assert len(rows) == n * 32 and len({(r.vec_id, r.component) for r in rows}) == n * 32
    table = np.zeros((n, 32))
    at = {v: i for i, v in enumerate(kept)}
    deviation = ((n * x - total) ** 2).sum(axis=1)
    for r in rows:
        assert (r.n, r.deviation) == (n, deviation[at[r.vec_id]]) and r.identity_error < 1e-9
        assert r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-10)
        table[at[r.vec_id], r.component - 1] = r.whitened
    want = off @ vectors[:, :32] / np.sqrt(values[:32])
    assert np.abs(table - want * np.sign((table * want).sum(axis=0))).max() < 1e-6


def test_odd_rows(spark):
    kind = "id long, v array<float>, component string"
    rows = [(1, [0.0, 0.0]), (2, [2.0, 0.0]), (2, [2.0, 0.0]), (None, [0.0, 0.0]), (3, None), (4, []), (5, [1.0, None]), (6, [float("nan"), 1.0]), (7, [1.0]), (8, [3e38, 1.0])]
    got = whiten(spark.createDataFrame([(*r, "x") for r in rows], kind), "id", "v").collect()
    assert sorted((r.id or 0, r.component, r.n, r.deviation, abs(round(r.whitened, 9)), r.explained) for r in got) == [
        (0, 1, 4, 256 ** 2, 1.0, 1.0), (1, 1, 4, 256 ** 2, 1.0, 1.0), (2, 1, 4, 256 ** 2, 1.0, 1.0), (2, 1, 4, 256 ** 2, 1.0, 1.0)]
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], "x"), (2, [1.0, 2.0], "x")], kind), "id", "v").count() == 0
    assert whiten(spark.createDataFrame([], kind), "id", "v").count() == 0
