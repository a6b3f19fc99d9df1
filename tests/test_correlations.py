"""Correlations are summed up in tasks, block by block."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from retort.operators.stats import correlations


def test_correlations_of_many_blocks_equal_those_of_all_rows(spark):
    # values are made up for the test: c is constant, d has hardly any row in common with a
    rng = np.random.default_rng(1)
    a = rng.normal(size=90) + 1000
    table = pd.DataFrame({"unit": np.arange(90) % 2, "t": np.arange(90), "a": a, "b": a + rng.normal(size=90), "c": 0.1, "d": rng.normal(size=90)})
    table.loc[table["t"] % 7 == 0, "b"] = np.nan
    table.loc[table["t"] > 1, "d"] = np.nan
    found = correlations(spark.createDataFrame(table), list("abcd"), "unit", F.floor(F.col("t") / 20))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "covar_samp" not in plan and "GroupsInArrow" in plan
    got = {(r.unit, r.col_a, r.col_b): (r.n, r.r) for r in found.collect()}
    assert len(got) == 32
    for (unit, x, y), (n, r) in got.items():
        both = table[table["unit"] == unit][[x, y]].dropna() if x != y else table[table["unit"] == unit][[x]].dropna()
        assert n == len(both)
        if "c" in (x, y) or "d" in (x, y):
            assert r is None
        else:
            assert abs(r - (1.0 if x == y else np.corrcoef(both[x], both[y])[0, 1])) < 1e-12
        assert got[unit, y, x] == (n, r)
