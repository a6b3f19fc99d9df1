"""Process monitoring: per-unit one-class models of normal operation that raise alarms
(fault detection), and trees that name the sensors which separate a fault from it
(fault diagnosis and the fault report).

Normal rows of a unit are its readings inside logged 'normal' periods, or its first
30% of ticks when it has none. Every unit gets its own standardization, kernel width
(variance rule on its landmarks) and kernel-mean score; the model table holds only
landmark-sized arrays per unit. Blocks of readings meet the model of their unit in one
task; on a stream it is joined to them on the unit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retort.functions.columns import all_finite, finite_or_null
from retort.operators import series
from retort.operators.grouped_trees import tree_importances
from retort.operators.kernels import (
    LANDMARKS,
    kernel_mean_weights,
    kernel_rows,
    landmark_matrix,
    pick_landmarks,
    variance_gamma,
)
from retort.operators.neighbors import GAMMAS
from retort.plans.plant import UNIT, fault_periods, readings
from retort.session import materialize, scratch_path
from retort.sources.tables import SENSORS

NU = 0.003
EARLY_SHARE = 0.3


def _flagged(r: DataFrame, periods: DataFrame) -> DataFrame:
    """The readings with `is_normal`."""
    spans = periods.where(F.col("kind") == "normal").groupBy(UNIT).agg(F.collect_list(F.struct("started_at", "ended_at")).alias("_spans"))
    ts = F.col("ts")
    logged = F.exists("_spans", lambda s: (ts >= s["started_at"]) & (s["ended_at"].isNull() | (ts <= s["ended_at"])))
    early = F.col("_pos") < F.lit(EARLY_SHARE) * F.col("_n")
    rows = series.positions(r, UNIT, "tick", "_pos", size="_n").join(spans, UNIT, "left")
    flag = F.when(F.col("_spans").isNotNull(), F.coalesce(logged, F.lit(False))).otherwise(early)
    return rows.select(*r.columns, flag.alias("is_normal"))


def normal_flags(r: DataFrame, periods: DataFrame) -> DataFrame:
    """reading_id, unit_id, tick, is_normal for every reading."""
    return _flagged(r.select("reading_id", UNIT, "tick", "ts"), periods).select("reading_id", UNIT, "tick", "is_normal")


def _unit_stats(normal: DataFrame) -> DataFrame:
    aggs = [F.avg(finite_or_null(c)).alias(f"m_{c}") for c in SENSORS] + [F.stddev_samp(finite_or_null(c)).alias(f"s_{c}") for c in SENSORS]
    return normal.groupBy(UNIT).agg(*aggs)


def _scaled() -> list[Column]:
    """Sensor values in units of their deviation on normal rows."""
    return [(F.col(c) - F.col(f"m_{c}")) / F.when(F.col(f"s_{c}") > 0, F.col(f"s_{c}")).otherwise(F.lit(1.0)) for c in SENSORS]


def _unit_kernel(pdf: pd.DataFrame) -> pd.DataFrame:
    L = np.vstack(pdf.sort_values("lm")["x"].to_numpy())
    return pd.DataFrame({UNIT: [int(pdf[UNIT].iloc[0])], "gamma": [variance_gamma(L, GAMMAS)], "_lm": [L.tolist()]})


def _beside_models(rows: DataFrame, model: DataFrame, fn, schema: str) -> DataFrame:
    """Run fn(readings, model) on blocks of a unit's readings, each with the unit's one row of `model`.

    A model is as large as thousands of readings, so it travels once per block and not once per reading.
    """
    rows = rows.withColumn("_blk", series.block_of("tick"))
    # fresh column identities, so the cogroup of two branches of one plan is unambiguous
    blocks = rows.select(F.col(UNIT).alias("_u"), F.col("_blk").alias("_b")).distinct()
    models = blocks.join(model, F.col("_u") == F.col(UNIT)).drop(UNIT).withColumnsRenamed({"_u": UNIT, "_b": "_blk"})
    return rows.groupBy(UNIT, "_blk").cogroup(models.groupBy(UNIT, "_blk")).applyInArrow(fn, schema)


def _kernels(rows: pa.Table, model: pa.Table) -> Iterator[np.ndarray]:
    """Kernel values between readings, some at a time, and the landmarks of their unit."""
    m = model.to_pylist()[0]
    scale = np.array([m[f"s_{c}"] or 1.0 for c in SENSORS])
    x = np.column_stack([rows[c].to_numpy() for c in SENSORS]) - np.array([m[f"m_{c}"] for c in SENSORS])
    return kernel_rows(x / scale, np.array(m["_lm"]), m["gamma"])


def _kernel_sums(rows: pa.Table, model: pa.Table) -> pa.Table:
    """Sums of the kernel values of a block, one per landmark."""
    if not len(rows) or not len(model):
        return pa.table({UNIT: pa.array([], pa.int64()), "n": pa.array([], pa.float64()), "ksum": pa.array([], pa.list_(pa.float64()))})
    ksum = sum(k.sum(axis=0) for k in _kernels(rows, model))
    return pa.table({UNIT: model[UNIT].cast(pa.int64()), "n": [float(len(rows))], "ksum": [ksum.tolist()]})


def _kernel_scores(rows: pa.Table, model: pa.Table) -> pa.Table:
    """Kernel-mean score of every reading; null where a sensor value is missing or the unit has no model."""
    raw = np.full(len(rows), np.nan)
    known = np.all([np.isfinite(rows[c].to_numpy()) for c in SENSORS], axis=0)
    if len(model) and known.any():
        weights = np.array(model["a"][0].as_py())
        raw[known] = np.concatenate([(k * weights).sum(axis=1) for k in _kernels(rows.filter(pa.array(known)), model)])
    ids = {c: rows[c].cast(pa.int64()) for c in ("reading_id", UNIT, "tick")}
    return pa.table({**ids, "raw": pa.array(raw, from_pandas=True)})


def _solve_unit(model: pd.DataFrame, sums: pd.DataFrame) -> pd.DataFrame:
    if len(model) == 0 or len(sums) == 0:
        return pd.DataFrame(columns=[UNIT, "a"])
    L = np.vstack(model["_lm"].iloc[0])
    mean_k = np.sum(np.vstack(sums["ksum"].to_numpy()), axis=0) / sums["n"].sum()
    a = kernel_mean_weights(landmark_matrix(L, float(model["gamma"].iloc[0])), mean_k)
    return pd.DataFrame({UNIT: [int(model[UNIT].iloc[0])], "a": [a.tolist()]})


def fit_fault_models(r: DataFrame, periods: DataFrame, nu: float = NU) -> DataFrame:
    """One row per unit: standardization, landmarks, kernel width, weights and offset."""
    spark = r.sparkSession
    values = [F.col(c).cast("double").alias(c) for c in SENSORS]
    normal = materialize(spark, _flagged(r, periods).where("is_normal").select("reading_id", UNIT, "tick", *values), "normal-readings")
    stats = _unit_stats(normal)
    complete = normal.where(all_finite(SENSORS))
    lm = pick_landmarks(complete.join(stats, UNIT).select("reading_id", UNIT, F.array(*_scaled()).alias("_x")), "reading_id", "_x", LANDMARKS, keys=[UNIT])
    kernels = lm.groupBy(UNIT).applyInPandas(_unit_kernel, f"{UNIT} long, gamma double, _lm array<array<double>>")
    model = materialize(spark, stats.join(kernels, UNIT), "fault-kernels")
    sums = _beside_models(complete, model, _kernel_sums, f"{UNIT} long, n double, ksum array<double>")
    weights = model.groupBy(UNIT).cogroup(sums.groupBy(UNIT)).applyInPandas(_solve_unit, f"{UNIT} long, a array<double>")
    model = materialize(spark, model.join(weights, UNIT), "fault-weights")
    offsets = _raw_scores(complete, model).groupBy(UNIT).agg(F.percentile_approx("raw", F.lit(float(nu)), F.lit(100000)).alias("rho"))
    return model.join(offsets, UNIT)


SCORES = f"reading_id long, {UNIT} long, tick long, raw double"


def _raw_scores(rows: DataFrame, model: DataFrame) -> DataFrame:
    """reading_id, unit_id, tick, raw: the kernel-mean score before the unit's offset."""
    values = [F.col(c).cast("double").alias(c) for c in SENSORS]
    rows = rows.select("reading_id", UNIT, "tick", *values)
    if rows.isStreaming:  # a stream cannot be grouped beside its models
        return rows.join(model, UNIT, "left").mapInArrow(_joined_scores, SCORES)
    return _beside_models(rows, model, _kernel_scores, SCORES)


def _joined_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The scores of readings that carry their unit's model."""
    for batch in batches:
        joined = pa.Table.from_batches([batch])
        rows = joined.select(["reading_id", UNIT, "tick", *SENSORS])
        for unit in joined[UNIT].unique():
            same = pc.is_in(joined[UNIT], value_set=pa.array([unit.as_py()], joined[UNIT].type))
            model = joined.slice(pc.index(same, True).as_py(), 1).filter(pc.is_valid(pc.field("gamma")))
            yield from _kernel_scores(rows.filter(same), model).to_batches()


def score_readings(r: DataFrame, model: DataFrame) -> DataFrame:
    """reading_id, unit_id, tick, score, alarm; score is null when a sensor value is missing."""
    out = _raw_scores(r, model).join(model.select(UNIT, "rho"), UNIT, "left").withColumn("score", F.col("raw") - F.col("rho"))
    return out.select("reading_id", UNIT, "tick", "score", (F.col("score") < 0).alias("alarm"))


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return materialize(spark, readings(spark, folder, [UNIT, "tick", "ts", *SENSORS]), "readings")


def fault_detect(spark: SparkSession, folder: str, nu: float = NU) -> DataFrame:
    """Alarms from per-unit one-class models of normal operation, for every reading."""
    r = _readings(spark, folder)
    return score_readings(r, materialize(spark, fit_fault_models(r, fault_periods(spark, folder), nu), "fault-models"))


# ---------------------------------------------------------------- diagnosis

def _logged(periods: DataFrame) -> DataFrame:
    return periods.where(F.col("kind") == "fault").select("log_id", UNIT, "fault_code", "started_at", "ended_at")


def _during(r: DataFrame, faults: DataFrame) -> DataFrame:
    """Every fault's readings: those of its unit from its start to its end, if it has one."""
    span = faults.select("log_id", F.col(UNIT).alias("_u"), F.col("started_at").alias("_from"), F.col("ended_at").alias("_to"))
    inside = (F.col(UNIT) == F.col("_u")) & (F.col("ts") >= F.col("_from")) & (F.col("_to").isNull() | (F.col("ts") <= F.col("_to")))
    return r.join(span, inside).drop("_u", "_to")


def _separating(positive: DataFrame, normal: DataFrame, faults: DataFrame, trees: int) -> DataFrame:
    """(log_id, sensor, importance, rank) of all sensors, from `positive` (log_id, sensors) against the unit's `normal` readings."""
    values = [finite_or_null(c).alias(c) for c in SENSORS]
    against = normal.join(faults.select("log_id", UNIT), UNIT).select("log_id", *values, F.lit(0).alias("_y"))
    found = tree_importances(positive.select("log_id", *values, F.lit(1).alias("_y")).unionByName(against), "log_id", SENSORS, "_y", trees=trees)
    sensors = faults.select("log_id", F.explode(F.lit(SENSORS)).alias("sensor"))
    rows = sensors.join(found.withColumnRenamed("feature", "sensor"), ["log_id", "sensor"], "left").fillna(0.0, "importance")
    rank = F.row_number().over(Window.partitionBy("log_id").orderBy(F.col("importance").desc(), "sensor"))
    return rows.select("log_id", "sensor", "importance", rank.alias("rank"))


def fault_diagnose(spark: SparkSession, folder: str, method: str = "tree") -> DataFrame:
    """Sensor importances separating each logged fault period from its unit's normal periods.

    `method` is 'tree' or 'forest' (50 trees). The trees of all faults grow together.
    """
    r = _readings(spark, folder)
    periods = fault_periods(spark, folder)
    faults = _logged(periods)
    during = materialize(spark, _during(r, faults), "fault-readings")
    normal = _during(r, periods.where(F.col("kind") == "normal")).select("reading_id").distinct()
    normal = normal.join(during, "reading_id", "left_anti")
    return _separating(during, r.join(normal, "reading_id", "left_semi"), faults, 50 if method == "forest" else 1)


def fault_report(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """One line per logged fault: when the alarms noticed it, how late, and which sensor explains it.

    The alarm of every reading is written to `alarms` and the report to `report`, both in `out_dir`
    (a new folder if it isn't given). A fault without alarms has no delay and no sensor.
    """
    out = out_dir or scratch_path(spark, "fault-report")
    r = _readings(spark, folder)
    periods = fault_periods(spark, folder)
    score_readings(r, materialize(spark, fit_fault_models(r, periods), "fault-models")).write.parquet(f"{out}/alarms")
    alarms = spark.read.parquet(f"{out}/alarms").select("reading_id", "alarm")

    faults = materialize(spark, _logged(periods), "faults")
    during = materialize(spark, _during(r, faults).join(alarms, "reading_id"), "fault-readings")
    first = F.min(F.when(F.col("alarm"), F.col("ts")))
    counts = during.groupBy("log_id").agg(F.count("*").alias("n_readings"), F.count_if("alarm").alias("n_alarms"), first.alias("first_alarm_at"))
    normal = _flagged(r, periods).where("is_normal")
    noticed = faults.join(counts.where("n_alarms > 0"), "log_id", "left_semi")
    top = _separating(during.where("alarm"), normal, noticed, 1).where("rank = 1").select("log_id", F.col("sensor").alias("top_sensor"))
    delay = F.unix_micros(F.col("first_alarm_at").cast("timestamp")) - F.unix_micros(F.col("started_at").cast("timestamp"))
    report = faults.join(counts, "log_id", "left").join(top, "log_id", "left").fillna(0, ["n_readings", "n_alarms"])
    report.select("log_id", UNIT, "fault_code", "started_at", "n_readings", "n_alarms", "first_alarm_at", (delay / 1e6).alias("delay_s"), "top_sensor").write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")
