"""Fault models meet blocks of readings, not single ones."""

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from retort.functions.columns import uniform
from retort.plans import monitoring
from retort.sources.tables import SENSORS


def test_scores_come_from_blocks_and_follow_the_formula(spark):
    # sensor values are made up for the test; every 50th reading lacks one
    tick = F.col("id") % 300
    rows = spark.range(600).select(
        F.col("id").alias("reading_id"), (F.col("id") % 2).alias("unit_id"), tick.alias("tick"), F.timestamp_seconds(tick * 60).cast("timestamp_ntz").alias("ts"),
        *[F.when((F.col("id") % 50 > 0) | (F.lit(c) != SENSORS[3]), uniform(i, "id") * 10).alias(c) for i, c in enumerate(SENSORS)],
    )
    start = dt.datetime(1970, 1, 1)
    periods = spark.createDataFrame([(1, "normal", start, start + dt.timedelta(minutes=99))], "unit_id long, kind string, started_at timestamp_ntz, ended_at timestamp_ntz")
    flags = monitoring.normal_flags(rows, periods).where("is_normal").groupBy("unit_id").agg(F.max("tick")).collect()
    assert dict(flags) == {0: 88, 1: 99}

    models = monitoring.fit_fault_models(rows, periods).cache()
    scores = monitoring.score_readings(rows, models)
    plan = scores._jdf.queryExecution().optimizedPlan().toString()
    assert "CoGroupsInArrow" in plan
    got = {r.reading_id: r.score for r in scores.collect()}
    by_unit = {m.unit_id: m for m in models.collect()}
    for r in rows.collect():
        assert (got[r.reading_id] is None) == (r.reading_id % 50 == 0)
        if got[r.reading_id] is not None:
            m = by_unit[r.unit_id]
            x = np.array([(r[c] - m[f"m_{c}"]) / m[f"s_{c}"] for c in SENSORS])
            kernel = np.exp(-m.gamma * ((np.array(m._lm) - x) ** 2).sum(axis=1))
            assert abs(got[r.reading_id] - (kernel @ np.array(m.a) - m.rho)) < 1e-9
