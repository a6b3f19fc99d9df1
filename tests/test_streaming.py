"""Streaming jobs equal their batch counterparts across micro-batch cuts and restarts."""

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from retort.plans import adaptive, monitoring, plant
from retort.sources.tables import SENSORS
from retort.streaming import plant_stream


@pytest.fixture(scope="module")
def landing(spark, sf0001):
    """The readings table cut into four files in arrival order, as a landing folder."""
    root = tempfile.mkdtemp(prefix="landing-")
    raw = plant.raw_readings(spark, sf0001)
    ordered = raw.withColumn("_part", F.ntile(4).over(Window.orderBy("received_at", "reading_id"))).toPandas()
    for p, part in ordered.groupby("_part"):
        table = pa.Table.from_pandas(part.drop(columns="_part"), preserve_index=False)
        pq.write_table(table, os.path.join(root, f"batch-{p}.parquet"), coerce_timestamps="us")
    return root


def _same(a, b, key, cols):
    left = {tuple(r[c] for c in key): tuple(r[c] for c in cols) for r in a.collect()}
    right = {tuple(r[c] for c in key): tuple(r[c] for c in cols) for r in b.collect()}
    assert left.keys() == right.keys()
    for k in left:
        for x, y in zip(left[k], right[k]):
            if isinstance(x, float) and isinstance(y, float):
                assert x == pytest.approx(y, rel=1e-9, abs=1e-9)
            else:
                assert x == y


def test_ingest_survives_restart(spark, sf0001, landing):
    work = tempfile.mkdtemp(prefix="ingest-")
    store, ckpt = os.path.join(work, "store"), os.path.join(work, "ckpt")
    plant_stream.ingest(spark, landing, store, ckpt, max_files=1, stop_after_batches=2)
    plant_stream.ingest(spark, landing, store, ckpt, max_files=1)
    got = plant_stream.read_store(spark, store)
    assert got.count() == got.select("reading_id").distinct().count()
    want = plant.readings(spark, sf0001).withColumn("quality", F.upper(F.trim("quality")))
    _same(got, want, ["reading_id"], ["received_at", "tick", "x01", "y", "quality"])


def test_stream_sensor_equals_batch(spark, sf0001, landing):
    work = tempfile.mkdtemp(prefix="sensor-")
    plant_stream.stream_sensor(spark, landing, work, "pls", max_files=1, stop_after_batches=2)
    store, preds = plant_stream.stream_sensor(spark, landing, work, "pls", max_files=1)
    got = plant_stream.sensor_result(spark, store, preds, "pls")
    want = adaptive.moving_window_predictions(plant.readings(spark, sf0001))
    _same(got, want, ["reading_id"], ["tick", "predicted"])


def test_stream_alarms_equal_batch(spark, sf0001, landing):
    work = tempfile.mkdtemp(prefix="alarms-")
    r = plant.readings(spark, sf0001)
    models = monitoring.fit_fault_models(r, plant.fault_periods(spark, sf0001)).cache()
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    plant_stream.stream_alarms(spark, landing, models, out, ckpt, max_files=1, stop_after_batches=2)
    plant_stream.stream_alarms(spark, landing, models, out, ckpt, max_files=1)
    got = spark.read.parquet(out)
    assert got.count() == got.select("reading_id").distinct().count()
    _same(got, monitoring.score_readings(r, models), ["reading_id"], ["score", "alarm"])


@pytest.fixture
def readings_folder(spark, tmp_path):
    """A folder whose plant_readings table is a folder of several files; the readings are made up for the test."""
    values = [f"CAST(id % {7 + i} AS DOUBLE) AS {c}" for i, c in enumerate(SENSORS)]
    rows = spark.range(120).selectExpr(
        "id AS reading_id", "'P' AS plant", "id % 2 AS unit_id", "id DIV 2 AS tick", "timestampadd(MINUTE, id, TIMESTAMP_NTZ'2026-01-01 00:00:00') AS ts",
        "timestampadd(MINUTE, id + 1, TIMESTAMP_NTZ'2026-01-01 00:00:00') AS received_at", *values, "CAST(id % 5 AS DOUBLE) AS y", "'GOOD' AS quality")
    rows.repartition(3).write.parquet(str(tmp_path / "plant_readings.parquet"))
    log = "log_id long, plant string, unit_id long, kind string, fault_code string, started_at timestamp_ntz, ended_at timestamp_ntz, note string"
    spark.createDataFrame([], log).write.parquet(str(tmp_path / "fault_log.parquet"))
    return str(tmp_path)


def test_ingest_reads_a_table_of_several_files(spark, readings_folder):
    assert sorted(r.reading_id for r in plant_stream.ingest_plant_readings(spark, readings_folder).collect()) == list(range(120))


def test_ingest_reads_a_table_of_one_file(spark, readings_folder, tmp_path):
    (tmp_path / "one").mkdir()
    pq.write_table(pq.read_table(os.path.join(readings_folder, "plant_readings.parquet")), tmp_path / "one" / "plant_readings.parquet", coerce_timestamps="us")
    assert sorted(r.reading_id for r in plant_stream.ingest_plant_readings(spark, str(tmp_path / "one")).collect()) == list(range(120))


def test_alarms_of_a_table_of_several_files(spark, readings_folder):
    assert sorted(r.reading_id for r in plant_stream.stream_fault_detect(spark, readings_folder).collect()) == list(range(120))


def test_soft_sensor_of_a_table_of_several_files(spark, readings_folder):
    assert sorted(r.reading_id for r in plant_stream.stream_soft_sensor(spark, readings_folder).collect()) == list(range(120))
