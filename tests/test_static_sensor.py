"""The static soft sensor adds lagged features where a model is applied; readings here are made up."""

import numpy as np
from pyspark.sql import functions as F

from retort.plans import plant
from retort.sources.tables import SENSORS


def test_lagged_features_are_not_stored(spark):
    x = np.random.default_rng(1).normal(size=(60, len(SENSORS)))
    rows = [(i, 7, 2 * i, *map(float, row), float(i // 4)) for i, row in enumerate(x)]
    schema = ", ".join(["reading_id long, unit_id long, tick long", *(f"{c} double" for c in [*SENSORS, "y"])])
    frame, feats = plant.sensor_frame(spark.createDataFrame(rows, schema), max_lag=6, step=3, n_test=20)
    assert not set(feats) - set(SENSORS) & set(frame.columns) and len(feats) == 3 * len(SENSORS)

    b = np.arange(1.0, len(feats) + 1)
    models = spark.range(1).select(F.lit(7).cast("long").alias("unit_id"), F.lit(0.5).alias("b0"), F.lit(b.tolist()).alias("b"))
    for split, start in ((None, 0), ("test", 40)):
        found = plant.score_static(frame, feats, models, split).orderBy("pos").collect()
        assert [r.pos for r in found] == list(range(start, 60))
        assert [r.pos for r in found if r.measured_test] == [i for i in range(max(start, 1), 60) if i % 4 == 0]
        for r in found:
            parts = [x[r.pos - lag, i] if r.pos >= lag else np.nan for i in range(len(SENSORS)) for lag in (3, 6)]
            want = 0.5 + b @ np.array([*x[r.pos], *parts])
            assert r.predicted is None if np.isnan(want) else abs(r.predicted - want) < 1e-9
