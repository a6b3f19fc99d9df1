"""Process historian jobs over `plant_readings` and `fault_log`: deduplication,
count-based windows, splits, statistics, period labels and soft sensors.

Each unit_id is one time series ordered by tick; re-deliveries of a reading are
removed by keeping its earliest received_at copy.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retort.functions.columns import finite_or_null
from retort.operators import series, stats
from retort.operators.linear import fit_linear
from retort.operators.moments import column_means, moments_frame, moments_from_pandas
from retort.operators.rank import rank_within
from retort.operators.split import tail_split as _tail_split
from retort.operators.tuning import choose_least_best, cv_press, pooled_r2
from retort.session import materialize, scratch_path
from retort.sources.tables import SENSORS, read_table

UNIT = "unit_id"


def raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "plant_readings")


def dedup_readings(df: DataFrame) -> DataFrame:
    """One row per reading_id: the copy with the earliest received_at (map-side combined)."""
    cols = [c for c in df.columns if c != "reading_id"]
    best = df.groupBy("reading_id").agg(F.min_by(F.struct(*cols), "received_at").alias("_r"))
    return best.select("reading_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def readings(spark: SparkSession, folder: str, cols: Sequence[str] | None = None) -> DataFrame:
    """Deduplicated readings; with `cols`, only those columns and reading_id are moved."""
    raw = raw_readings(spark, folder)
    return dedup_readings(raw) if cols is None else dedup_readings(raw.select("reading_id", "received_at", *cols)).drop("received_at")


def positioned(spark: SparkSession, folder: str) -> DataFrame:
    return series.positions(readings(spark, folder), UNIT, "tick")


def tail_split(spark: SparkSession, folder: str, n_test: int = 1000) -> DataFrame:
    """The last n_test ticks of every unit are its test set."""
    out = _tail_split(readings(spark, folder), UNIT, "tick", n_test)
    return out.select("reading_id", UNIT, "tick", "split")


def measured_rows(spark: SparkSession, folder: str, keep_first: bool = True) -> DataFrame:
    """Ticks where a new laboratory value arrives (y changes)."""
    flagged = series.measured_flag(positioned(spark, folder), UNIT, "pos", "y", keep_first)
    return flagged.where("measured").select("reading_id", UNIT, "tick", "y")


def latest_rows(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The newest n measured rows of every unit."""
    m = measured_rows(spark, folder)
    return series.newest(m, UNIT, "tick", n).select("reading_id", UNIT, "tick", "y")


def lag_features(spark: SparkSession, folder: str, max_lag: int = 30, step: int = 3) -> DataFrame:
    """Time-delayed copies of every sensor per unit, as a map column."""
    df = positioned(spark, folder)
    lagged = series.lag_features(df, UNIT, "pos", SENSORS, max_lag, step)
    lags = list(range(step, max_lag + 1, step)) if max_lag > 0 and step > 0 else []
    names = [f"{c}_lag_{L}" for c in SENSORS for L in lags]
    lag_map = F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[F.col(n).cast("double") for n in names])) if names else F.create_map().cast("map<string,double>")
    return lagged.select("reading_id", UNIT, "tick", lag_map.alias("lags"))


def label_availability(spark: SparkSession, folder: str, delay: int = 5) -> DataFrame:
    """Measured values of the unit usable at each tick under a measurement delay."""
    flagged = series.measured_flag(positioned(spark, folder), UNIT, "pos", "y", True)
    out = series.versions(flagged, UNIT, "pos", "measured", delay)
    return out.select("reading_id", UNIT, "tick", "version")


def sensor_box_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of every sensor per plant."""
    long_df = stats.unpivot(readings(spark, folder), ["plant"], SENSORS).withColumn("value", finite_or_null("value"))
    return stats.box_stats(long_df, ["plant", "column"])


CORR_COLS = SENSORS + ["y"]


def sensor_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson r of every ordered pair of sensors and y, per unit, on pairwise-complete rows."""
    return stats.correlations(readings(spark, folder, [UNIT, "tick", *CORR_COLS]), CORR_COLS, UNIT, series.block_of("tick"))


def top_correlated_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Per unit, the sensor with the greatest |r| to y (ties to the lower sensor number)."""
    corr = sensor_correlations(spark, folder).where((F.col("col_a") == "y") & (F.col("col_b") != "y") & F.col("r").isNotNull())
    best = corr.groupBy(UNIT).agg(F.min_by(F.struct("col_b", "r"), F.struct(-F.abs(F.col("r")), F.col("col_b"))).alias("_b"))
    return best.select(UNIT, F.col("_b.col_b").alias("sensor"), F.col("_b.r").alias("r"))


def fault_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Log entries with repeated entries (same content, new log_id) counted once."""
    log = read_table(spark, folder, "fault_log")
    content = ["plant", UNIT, "kind", "fault_code", "started_at", "ended_at", "note"]
    return log.groupBy(*content).agg(F.min("log_id").alias("log_id"))


KIND_PRIORITY = {"fault": 0, "maintenance": 1, "normal": 2}


def label_by_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Each reading's logged period (fault > maintenance > normal, later start, smaller id)."""
    r = readings(spark, folder).select("reading_id", UNIT, "ts")
    log = fault_periods(spark, folder)
    prio = F.when(F.col("kind") == "fault", 0).when(F.col("kind") == "maintenance", 1).otherwise(2)
    log = log.select(F.col(UNIT).alias("_u"), "kind", "fault_code", "started_at", "ended_at", "log_id", prio.alias("_prio"))
    cond = (F.col(UNIT) == F.col("_u")) & (F.col("ts") >= F.col("started_at")) & (F.col("ended_at").isNull() | (F.col("ts") <= F.col("ended_at")))
    matched = r.join(log, cond, "inner")
    best = matched.groupBy("reading_id").agg(
        F.min_by(F.struct("kind", "fault_code"), F.struct("_prio", -F.unix_micros(F.col("started_at").cast("timestamp")), "log_id")).alias("_b")
    )
    out = r.select("reading_id").join(best, "reading_id", "left")
    return out.select("reading_id", F.coalesce(F.col("_b.kind"), F.lit("unlabelled")).alias("label"), F.col("_b.fault_code").alias("fault_code"))


# ---------------------------------------------------------------- static soft sensor

STATIC_COLUMNS = [UNIT, "tick", *SENSORS, "y"]


def sensor_frame(df: DataFrame, max_lag: int = 30, step: int = 3, n_test: int = 1000):
    """Positions and the tail split of deduplicated readings, and the names of the model's features.

    The frame holds each reading once and is written. Lagged features, which are many times as
    large, are added in the tasks that fit or apply a model.
    """
    lags = list(range(step, max_lag + 1, step)) if max_lag > 0 and step > 0 else []
    feats = SENSORS + [f"{c}_lag_{L}" for c in SENSORS for L in lags]
    rows = series.positions(df.select("reading_id", *STATIC_COLUMNS), UNIT, "tick", size="_n")
    rows = rows.withColumn("to_test", F.col("_n") - n_test - F.col("pos")).drop("_n")
    split = F.when(F.col("to_test") <= 0, "test").otherwise("train")
    return materialize(df.sparkSession, rows.withColumn("split", split), "sensor-rows"), feats


def _with_lags(rows: pa.Table, feats: Sequence[str]) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Consecutive readings in order, their features (missing: NaN) and where a new laboratory value arrives."""
    rows = rows.sort_by("pos")
    x = np.full((len(rows), len(feats)), np.nan)
    for i, feature in enumerate(feats):
        sensor, _, lag = feature.partition("_lag_")
        lag = int(lag or 0)
        x[lag:, i] = rows[sensor].to_numpy()[:max(len(rows) - lag, 0)]
    y, known = rows["y"].to_numpy(), rows["y"].is_valid().to_numpy()
    same = (y[1:] == y[:-1]) | (np.isnan(y[1:]) & np.isnan(y[:-1]))
    new = known.copy()
    new[1:] &= ~known[:-1] | ~same
    return rows, x, new


def _blocks(frame: DataFrame, feats: Sequence[str]) -> DataFrame:
    """Readings by (unit, _blk), each block with the earlier readings that its lags reach (_halo)."""
    reach = max(int(f.partition("_lag_")[2] or 1) for f in feats)
    return series.with_halo(frame.withColumn("y", F.col("y").cast("double")), "pos", reach, series.BLOCK)


def _training_rows(frame: DataFrame, feats: Sequence[str]) -> DataFrame:
    """(unit, pos, features, y) of measured training readings with all features."""

    def complete(rows: pa.Table) -> pa.Table:
        rows, x, new = _with_lags(rows, feats)
        y = rows["y"].to_numpy()
        keep = new & np.isfinite(y) & np.isfinite(x).all(axis=1) & ~rows["_halo"].to_numpy()
        columns = [rows[UNIT].filter(pa.array(keep)), rows["pos"].filter(pa.array(keep)), *x[keep].T, y[keep]]
        return pa.table([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], [UNIT, "pos", *feats, "y"])

    schema = f"{UNIT} long, pos long, " + ", ".join(f"{c} double" for c in [*feats, "y"])
    return _blocks(frame.where(F.col("split") == "train"), feats).groupBy(UNIT, "_blk").applyInArrow(complete, schema)


def _fit_units(feats: list[str], shift: np.ndarray, max_k: int, overdetermined: bool):
    m = len(feats) + 1

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        unit = pdf[UNIT].iloc[0]
        folds = {(f,): moments_from_pandas(g, m, shift) for f, g in pdf.groupby("fold")}
        total = None
        for mo in folds.values():
            total = mo if total is None else total + mo
        n = total.n
        var = np.diag(total.centered) / max(n - 1, 1)
        keep = [j for j in range(len(feats)) if var[j] > 1e-12 * (1.0 + total.mean[j] ** 2)]
        if not keep or (overdetermined and n < len(keep) + 2):
            return pd.DataFrame({UNIT: [unit], "k": [None], "b0": [None], "b": [None], "n_train": [int(n)]})
        sub = [*keep, m - 1]
        kf = {key: mo.sub(sub) for key, mo in folds.items()}
        names = [feats[j] for j in keep]
        kmax = max(1, min(max_k, len(keep), int(n) - 2))
        press, _ = cv_press(kf, "pls", names, kmax)
        k = choose_least_best(pooled_r2(kf, press)) + 1
        model = fit_linear("pls", total.sub(sub), names, k)
        b = np.zeros(len(feats))
        b[keep] = model.slopes[k - 1]
        return pd.DataFrame({UNIT: [unit], "k": [k], "b0": [model.intercepts[k - 1]], "b": [list(map(float, b))], "n_train": [int(n)]})

    return fit


def fit_static_sensor(frame: DataFrame, feats: list[str], max_k: int = 10, overdetermined: bool = False) -> DataFrame:
    """Per-unit PLS models (unit_id, k, b0, b, n_train), tuned by contiguous 5-fold CV.

    Moments per (unit, fold) are summed by Spark; each unit's model is fitted on an
    executor from its own moments, so no unit's rows are ever gathered. PLS needs no more rows
    than features; with `overdetermined` a unit that has fewer gets no model all the same.
    """
    cols = [*feats, "y"]
    train = materialize(frame.sparkSession, _training_rows(frame, feats), "sensor-training-rows")
    ranked = rank_within(train, F.floor(F.col("pos") / F.lit(series.BLOCK)), [F.col("pos")], [UNIT], "_r", size="_n")
    with_folds = ranked.withColumn("fold", F.floor(F.col("_r") * 5 / F.col("_n")).cast("int"))
    shift = column_means(train, cols)
    mom = moments_frame(with_folds, cols, [UNIT, "fold"], shift)
    schema = f"{UNIT} long, k int, b0 double, b array<double>, n_train long"
    return mom.groupBy(UNIT).applyInPandas(_fit_units(feats, shift, max_k, overdetermined), schema)


def score_static(frame: DataFrame, feats: list[str], models: DataFrame, split: str | None = None) -> DataFrame:
    """Predictions for every reading, or those of one split, written once.

    `measured_test` marks new laboratory values but for the first row of a series. Every block of a
    series meets its unit's model in the task that adds the lags, so lagged features never move.
    """
    cols = ["reading_id", UNIT, "tick", "pos", "split", "y", "measured_test"]

    def predict(rows: pa.Table, model: pa.Table) -> pa.Table:
        rows, x, new = _with_lags(rows, feats)
        fitted = len(model) > 0 and model["b"][0].is_valid
        predicted = model["b0"][0].as_py() + x @ np.array(model["b"][0].as_py()) if fitted else np.full(len(rows), np.nan)
        rows = rows.append_column("measured_test", pa.array(new & (rows["pos"].to_numpy() > 0)))
        rows = rows.append_column("predicted", pa.array(predicted, from_pandas=True))
        keep = ~rows["_halo"].to_numpy()
        if split is not None:
            keep &= rows["split"].to_numpy() == split
        return rows.filter(pa.array(keep)).select([*cols, "predicted"])

    reach = max(int(f.partition("_lag_")[2] or 1) for f in feats)
    near = frame.where(F.col("to_test") <= reach) if split == "test" else frame
    blocks = near.select(F.col(UNIT).alias("_unit"), series.block_of("pos").alias("_at")).distinct()
    blocks = blocks.join(models.select(F.col(UNIT).alias("_unit"), "b0", "b"), "_unit")
    schema = f"reading_id long, {UNIT} long, tick long, pos long, split string, y double, measured_test boolean, predicted double"
    by_block = _blocks(near, feats).groupBy(UNIT, "_blk").cogroup(blocks.groupBy("_unit", "_at"))
    return materialize(frame.sparkSession, by_block.applyInArrow(predict, schema), "sensor-predictions")


def _static_predictions(df: DataFrame, split: str | None = None) -> DataFrame:
    frame, feats = sensor_frame(df)
    models = materialize(df.sparkSession, fit_static_sensor(frame, feats), "sensor-models")
    return score_static(frame, feats, models, split)


def soft_sensor(spark: SparkSession, folder: str) -> DataFrame:
    """Static soft sensor: per-unit PLS on early measured rows, estimating every test tick."""
    test = _static_predictions(readings(spark, folder, STATIC_COLUMNS), "test")
    filled = series.fill_forward(test, UNIT, "pos", "predicted", 0.0)
    return filled.select("reading_id", UNIT, "tick", "predicted")


def backtest(predictions: DataFrame, by=(UNIT, "method")) -> DataFrame:
    """r2, RMSE and MAE at measured test ticks (first row of a series excluded)."""
    rows = predictions.where(F.col("measured_test") & (F.col("split") == "test"))
    return stats.regression_metrics(rows, "y", "predicted", list(by))


def sensor_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of the soft-sensor predictions per unit and method at measured test ticks."""
    scored = _static_predictions(readings(spark, folder, STATIC_COLUMNS), "test")
    test = series.fill_forward(scored, UNIT, "pos", "predicted", 0.0)
    return backtest(test.withColumn("method", F.lit("static_pls"))).select(UNIT, "method", "n", "r2", "rmse", "mae")


def sensor_quality_model(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: readings to a tuned, evaluated per-unit quality model, written with predictions."""
    out = out_dir or scratch_path(spark, "sensor_quality_model")
    df = readings(spark, folder, [*STATIC_COLUMNS, "quality"])
    bad = F.upper(F.trim(F.col("quality"))) == "BAD"
    df = df.select(*[F.when(bad, F.lit(None).cast("double")).otherwise(F.col(c)).alias(c) if c in SENSORS + ["y"] else F.col(c) for c in df.columns])
    frame, feats = sensor_frame(df)
    fit_static_sensor(frame, feats, overdetermined=True).write.mode("overwrite").parquet(f"{out}/models")
    models = spark.read.parquet(f"{out}/models")
    scored = score_static(frame, feats, models)
    filled = series.fill_forward(scored, UNIT, "pos", "predicted", 0.0)
    filled.select("reading_id", UNIT, "tick", "split", "predicted").write.mode("overwrite").parquet(f"{out}/predictions")
    rows = filled.where(F.col("measured_test"))
    metrics = stats.regression_metrics(rows, "y", "predicted", [UNIT, "split"])
    usable = models.select(UNIT, F.col("k").isNotNull().alias("_ok"))
    metrics = metrics.join(usable, UNIT, "left").select(UNIT, "split", "n", F.when(F.col("_ok"), F.col("r2")).alias("r2"))
    metrics.write.mode("overwrite").parquet(f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def fill_forward(spark: SparkSession, folder: str, initial: float = 0.0) -> DataFrame:
    """Soft-sensor predictions with gaps filled by the previous prediction of the unit."""
    scored = _static_predictions(readings(spark, folder, STATIC_COLUMNS))
    filled = series.fill_forward(scored, UNIT, "pos", "predicted", initial)
    return filled.select(UNIT, "tick", "predicted")
