"""Laws of the model, domain, fragment and sensor jobs on the sf0.01 tables."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from retort.plans import adaptive, monitoring, plant


def test_fault_alarms_rare_on_normal_rows(spark, sf001):
    r = plant.readings(spark, sf001)
    scored = monitoring.fault_detect(spark, sf001)
    flags = monitoring.normal_flags(r, plant.fault_periods(spark, sf001))
    share = scored.join(flags.where("is_normal"), "reading_id").agg(F.avg(F.col("alarm").cast("double"))).collect()[0][0]
    assert share <= monitoring.NU + 0.02


def test_adaptive_sensor_never_looks_ahead(spark, sf0001):
    r = plant.readings(spark, sf0001)
    unit = r.groupBy("unit_id").count().orderBy(F.desc("count")).first()["unit_id"]
    cut = r.where(F.col("unit_id") == unit).agg(F.percentile_approx("tick", 0.5)).first()[0]
    changed = r.withColumn("y", F.when((F.col("unit_id") == unit) & (F.col("tick") > cut), F.col("y") + 100.0).otherwise(F.col("y")))
    a = adaptive.moving_window_raw(r, n_test=None).where((F.col("unit_id") == unit) & (F.col("tick") <= cut + adaptive.DELAY))
    b = adaptive.moving_window_raw(changed, n_test=None).where((F.col("unit_id") == unit) & (F.col("tick") <= cut + adaptive.DELAY))
    left = {x["reading_id"]: x["predicted"] for x in a.collect()}
    right = {x["reading_id"]: x["predicted"] for x in b.collect()}
    assert left.keys() == right.keys()
    for k in left:
        assert left[k] == pytest.approx(right[k], nan_ok=True) if left[k] is not None else right[k] is None
