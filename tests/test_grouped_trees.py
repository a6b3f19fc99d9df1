"""Trees grown for many groups at once: the separating feature leads, whatever the group sizes."""

import numpy as np
import pandas as pd
import pytest

from retort.operators.grouped_trees import tree_importances


@pytest.mark.parametrize("trees", [1, 20])
def test_the_shifted_feature_leads_in_every_group(spark, trees):
    rng = np.random.default_rng(6)
    parts = []
    for group in range(6):
        x = pd.DataFrame(rng.normal(size=(400 + 300 * group, 4)), columns=list("abcd"))
        x["y"] = (np.arange(len(x)) < 8 + 20 * group).astype(int)
        x.loc[x["y"] == 1, "abcd"[group % 4]] += 6
        parts.append(x.assign(g=group))
    parts.append(parts[0].assign(g=7, y=1))  # one class only
    rows = spark.createDataFrame(pd.concat(parts)).repartition(5)
    found = tree_importances(rows, "g", list("abcd"), "y", depth=3, trees=trees).toPandas()
    assert set(found["g"]) == set(range(6))
    assert np.allclose(found.groupby("g")["importance"].sum(), 1)
    lead = found.loc[found.groupby("g")["importance"].idxmax()].set_index("g")["feature"]
    assert [lead[g] for g in range(6)] == list("abcdab")


def test_first_split_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(0, 9, (60, 3)).astype(float)
    y = (x[:, 1] + rng.integers(0, 5, 60) > 6).astype(int)
    rows = spark.createDataFrame([(1, *map(float, v), int(t)) for v, t in zip(x, y)] + [(1, None, 1.0, 1.0, 1)], "g int, a double, b double, c double, y int")
    gini = lambda part: 2 * part.sum() * (len(part) - part.sum()) / len(part)
    best = max((gini(y) - gini(y[x[:, f] <= cut]) - gini(y[x[:, f] > cut]), -f) for f in range(3) for cut in range(9)
               if min((x[:, f] <= cut).sum(), (x[:, f] > cut).sum()) >= 3)
    found = tree_importances(rows, "g", ["a", "b", "c"], "y", depth=1).collect()
    assert [(r.feature, r.importance) for r in found] == [("abc"[-best[1]], 1.0)]
