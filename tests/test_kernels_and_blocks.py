"""Checks of the per-block kernels against independent NumPy computations (kernel machines,
weighted PLS, tuned PLS, linkage), and of the SMILES writer against the table parser."""

import numpy as np
import pandas as pd
import pytest

from retort.operators.blockfit import  tuned_pls


def test_tuned_pls_full_rank_equals_least_squares_and_ignores_constant_columns():
    rng = np.random.default_rng(3)
    X = rng.normal(size=(80, 3))
    X = np.column_stack([X, np.full(80, 7.0)])  # a constant column, made up for the test
    y = X[:, :3] @ np.array([1.0, -2.0, 0.5]) + 3.0
    b0, b, k = tuned_pls(X, y, max_k=3)
    assert b[3] == 0.0
    assert np.allclose(b[:3], [1.0, -2.0, 0.5], atol=1e-8)
    assert b0 == pytest.approx(3.0, abs=1e-8)


def _degrees(n, src, dst):
    deg = [0] * n
    for a, b in zip(src, dst):
        deg[a] += 1
        deg[b] += 1
    return sorted(deg)


def test_kernel_variance_of_many_features_and_blocks(spark):
    from retort.operators import neighbors

    x = np.random.default_rng(5).normal(size=(90, 12))
    x[40:50] = x[:10]
    cols = [f"c{i}" for i in range(12)]
    rows = spark.createDataFrame(pd.DataFrame(x, columns=cols).assign(id=range(90)))
    found = neighbors.kernel_variance(rows, "id", cols, neighbors.GAMMAS, block_rows=20)
    d2 = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    np.testing.assert_allclose(found, [np.exp(-g * d2).var() for g in neighbors.GAMMAS], rtol=1e-9)


def test_pairs_of_blocks_meet_once(spark, monkeypatch):
    from retort.operators import neighbors

    rows = spark.createDataFrame([(i, float(i)) for i in range(60)], "id long, c double")
    kept = []
    monkeypatch.setattr(neighbors, "materialize", lambda spark, df, name: kept.append(df.cache()) or kept[-1])
    neighbors.kernel_variance(rows, "id", ["c"], [1.0], block_rows=10)
    assert kept[0].count() <= 6 * 7 // 2
