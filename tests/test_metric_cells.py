"""The neighbour search through metric cells against all distances computed in NumPy."""

import numpy as np
import pandas as pd
import pytest
from retort.operators.neighbors import knn_join


def table(spark, points, ids=None):
    frame = pd.DataFrame(points, columns=[f"x{i}" for i in range(points.shape[1])])
    frame.insert(0, "id", np.arange(len(points)) if ids is None else ids)
    frame["fold"] = frame["id"] % 3
    return spark.createDataFrame(frame)


def nearest(queries, train, k, same=True, folds=False):
    out = {}
    for i, q in enumerate(queries):
        d = np.sqrt(((train - q) ** 2).sum(axis=1))
        rows = [(x, j) for j, x in enumerate(d) if np.isfinite(x) and not (same and i == j) and not (folds and i % 3 == j % 3)]
        positive = [x for x, _ in rows if x > 0]
        out[i] = sorted(rows)[:k], min(positive, default=None)
    return out


@pytest.mark.parametrize("folds,positive", [(False, False), (True, False), (False, True)])
def test_neighbours_equal_brute_force_with_many_ties(spark, folds, positive):
    rng = np.random.default_rng(4)
    points = np.vstack([
        rng.integers(0, 6, (300, 3)),  # a grid with many equal distances and repeated points
        np.tile([[50, 50, 50]], (60, 1)),  # more copies than neighbours asked for
        1e6 + rng.integers(0, 4, (80, 3)),  # far from the origin
        [[-900, 3, 3], [np.nan, 1, 1]],
    ]).astype(float)
    rows = table(spark, points)
    found = knn_join(rows, rows, "id", "id", ["x0", "x1", "x2"], 7, block_rows=25, group="fold" if folds else None, with_min_positive=positive).toPandas()
    wanted = nearest(points, points, 7, folds=folds)
    assert set(found["query_id"]) == {i for i, (near, _) in wanted.items() if near}
    for i, part in found.sort_values("rank").groupby("query_id"):
        near, least = wanted[i]
        assert part["train_id"].tolist() == [j for _, j in near]
        assert np.allclose(part["distance"], [d for d, _ in near])
        if positive:
            assert np.allclose(part["min_positive"], least)


def test_few_or_no_rows(spark):
    some, none = table(spark, np.array([[1.0], [2.0], [2.0]])), table(spark, np.zeros((1, 1))).limit(0)
    assert knn_join(some, some, "id", "id", ["x0"], 5, block_rows=1).count() == 6
    assert knn_join(none, some, "id", "id", ["x0"], 5, block_rows=1).count() == 0
    assert knn_join(some, none, "id", "id", ["x0"], 5, block_rows=1).count() == 0
