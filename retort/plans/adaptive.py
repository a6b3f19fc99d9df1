"""Adaptive soft sensors over many process units at once: moving-window PLS,
just-in-time PLS on nearest history rows, and locally weighted PLS.

At a test tick the model may only use laboratory values already released under the
measurement delay (`label_availability`): a value measured at position s serves
ticks from s + delay + 1 on. The training set at a tick therefore depends on the
labels alone, never on earlier predictions, so all ticks are computed in parallel.

Layout: the test ticks of a unit are cut into blocks of consecutive positions. Each
block is cogrouped with the labelled history rows any of its ticks can see (the
newest `window` or `history` measured rows before its versions), so a group holds
at most block + history rows whatever the length of the series, and each group is
fitted by NumPy inside one Arrow-batched task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retort.functions.columns import finite_or_null
from retort.operators import series
from retort.operators.blockfit import lwpls_predict, nearest, standardize_on, tuned_pls_many
from retort.plans.plant import UNIT, readings
from retort.session import materialize
from retort.sources.tables import SENSORS

DELAY = 5
MAX_LAG = 30
LAG_STEP = 3
N_TEST = 1000
WINDOW = 100
HISTORY = 10000
NEIGHBOURS = 100
TEST_BLOCK = 100
# Similarity widths tried when tuning locally weighted PLS: 2^-9 .. 2^5.
LAMBDAS = [2.0**j for j in range(-9, 6)]
LW_MAX_K = 2
# Width used by a unit with too few initial training rows to tune on.
LW_DEFAULT_LAM = 2.0**2


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return readings(spark, folder, [UNIT, "tick", "y", *SENSORS])


def adaptive_frame(df: DataFrame, delay: int = DELAY, max_lag: int = MAX_LAG, step: int = LAG_STEP, n_test: int | None = N_TEST):
    """Deduplicated readings with position, lagged features (each a column, and all in _x), measured flag,
    the index of each measured row among its unit's measured rows, the release version and the split.

    Without `n_test`, every tick is scored (a stream does not know a unit's last ticks in advance).
    """
    sensors = F.array(*[finite_or_null(c).cast("double") for c in SENSORS]).alias("_s")
    rows = series.positions(df.select("reading_id", UNIT, "tick", "y", sensors), UNIT, "tick", size="_n")
    flagged = series.measured_flag(rows, UNIT, "pos", "y", True)
    counted = series.running_count(flagged, UNIT, "pos", "measured", "_cum")
    lags = list(range(step, max_lag + 1, step)) if max_lag > 0 and step > 0 else []
    lagged = series.lag_columns(counted, UNIT, "pos", ["_s", "_cum"], sorted({*lags, delay + 1}))
    split = F.lit("test") if n_test is None else F.when(F.col("pos") >= F.col("_n") - n_test, "test").otherwise("train")
    feats = {c: F.get("_s", F.lit(i)) for i, c in enumerate(SENSORS)}
    feats |= {f"{c}_lag_{L}": F.get(f"_s_lag_{L}", F.lit(i)) for i, c in enumerate(SENSORS) for L in lags}
    out = lagged.select(
        "reading_id", UNIT, "tick", "pos", "measured", split.alias("split"), finite_or_null("y").alias("y"),
        F.when(F.col("measured"), F.col("_cum") - 1).alias("m_index"), F.coalesce(f"_cum_lag_{delay + 1}", F.lit(0)).alias("version"),
        F.concat("_s", *[f"_s_lag_{L}" for L in lags]).alias("_x"), *[x.alias(c) for c, x in feats.items()],
    )
    return out, list(feats)


def _used_rows(df: DataFrame, delay: int, n_test: int | None = N_TEST) -> DataFrame:
    """The readings that are scored or measured, with their features, written once; others serve only through lags."""
    frame, feats = adaptive_frame(df, delay, n_test=n_test)
    complete = F.coalesce(F.forall("_x", lambda v: v.isNotNull()), F.lit(False)).alias("_complete")
    return materialize(df.sparkSession, frame.where("split = 'test' OR measured").drop(*feats).select("*", complete), "adaptive-rows")


def _test_and_history(frame: DataFrame, reach: int, block: int = TEST_BLOCK):
    """Test rows keyed by (unit, block) and the labelled history rows each block can see."""
    test = frame.where(F.col("split") == "test").select(
        "reading_id", UNIT, "tick", "pos", "version", "_complete", "_x",
        F.floor(F.col("pos") / F.lit(block)).cast("long").alias("_blk"),
    )
    ranges = test.groupBy(F.col(UNIT).alias("_ru"), F.col("_blk").alias("_rb")).agg(F.min("version").alias("_vmin"), F.max("version").alias("_vmax"))
    hist = frame.where("measured AND y IS NOT NULL AND _complete").select(UNIT, "m_index", F.col("tick").alias("_ht"), "y", "_x")
    cond = (F.col(UNIT) == F.col("_ru")) & (F.col("m_index") >= F.col("_vmin") - F.lit(reach)) & (F.col("m_index") < F.col("_vmax"))
    # fresh column identities, so the cogroup of two branches of one plan is unambiguous
    hist_b = hist.join(ranges, cond).select(F.col("_ru").alias(UNIT), F.col("_rb").alias("_blk"), "m_index", F.col("_ht").alias("tick"), "y", F.col("_x").alias("_x"))
    return test, hist_b


OUT_SCHEMA = f"reading_id long, {UNIT} long, tick long, pos long, predicted double"


def _arrays(hist: pd.DataFrame):
    hist = hist.sort_values("m_index")
    X = np.vstack(hist["_x"].to_numpy()).astype(np.float64) if len(hist) else np.zeros((0, 0))
    return X, hist["y"].to_numpy(np.float64), hist["m_index"].to_numpy(np.int64), hist["tick"].to_numpy(np.int64)


def _emit(test: pd.DataFrame, preds: list) -> pd.DataFrame:
    return pd.DataFrame({"reading_id": test["reading_id"].to_numpy(), UNIT: test[UNIT].to_numpy(), "tick": test["tick"].to_numpy(), "pos": test["pos"].to_numpy(), "predicted": pd.array(preds, dtype="Float64")})


def _moving_window(window: int, max_k: int):
    def run(test: pd.DataFrame, hist: pd.DataFrame) -> pd.DataFrame:
        if len(test) == 0:
            return pd.DataFrame(columns=["reading_id", UNIT, "tick", "pos", "predicted"])
        X, y, idx, _ = _arrays(hist)
        versions = np.unique(test["version"])
        models = dict(zip(versions, tuned_pls_many(X, y, [np.flatnonzero((idx >= v - window) & (idx < v)) for v in versions], max_k)))
        preds = []
        for v, ok, xq in zip(test["version"].to_numpy(), test["_complete"].to_numpy(), test["_x"].to_numpy()):
            m = models[v]
            preds.append(None if (m is None or not ok) else m[0] + float(np.asarray(xq, dtype=np.float64) @ m[1]))
        return _emit(test, preds)

    return run


def _just_in_time(history: int, k: int, max_k: int):
    def run(test: pd.DataFrame, hist: pd.DataFrame) -> pd.DataFrame:
        if len(test) == 0:
            return pd.DataFrame(columns=["reading_id", UNIT, "tick", "pos", "predicted"])
        X, y, idx, ticks = _arrays(hist)
        near = [np.zeros(0, dtype=int)] * len(test)
        complete = test["_complete"].to_numpy()
        for v in np.unique(test["version"]):
            seen = np.flatnonzero((idx >= v - history) & (idx < v))
            asking = np.flatnonzero((test["version"].to_numpy() == v) & complete)
            if len(seen) and len(asking):
                Zh, Zq = standardize_on(X[seen], np.vstack(test["_x"].iloc[asking].to_numpy()))
                for i, zq in zip(asking, Zq):
                    near[i] = seen[nearest(Zh, ticks[seen], zq, k)]
        models = tuned_pls_many(X, y, near, max_k)
        return _emit(test, [None if m is None else m[0] + float(np.asarray(xq, dtype=np.float64) @ m[1]) for m, xq in zip(models, test["_x"])])

    return run


def _locally_weighted(history: int):
    def run(test: pd.DataFrame, hist: pd.DataFrame) -> pd.DataFrame:
        if len(test) == 0:
            return pd.DataFrame(columns=["reading_id", UNIT, "tick", "pos", "predicted"])
        X, y, idx, _ = _arrays(hist)
        preds = []
        for v, ok, xq, k, lam in zip(test["version"].to_numpy(), test["_complete"].to_numpy(), test["_x"].to_numpy(), test["_k"].to_numpy(), test["_lam"].to_numpy()):
            sel = (idx >= v - history) & (idx < v)
            if not ok or sel.sum() < 2:
                preds.append(None)
                continue
            xq = np.asarray(xq, dtype=np.float64)
            Zh, zq = standardize_on(X[sel], xq[None, :])
            out = lwpls_predict(Zh, y[sel], zq[0], int(k), [float(lam)])[0, int(k) - 1]
            preds.append(float(out) if np.isfinite(out) else None)
        return _emit(test, preds)

    return run


def _cogroup(test: DataFrame, hist_b: DataFrame, fn) -> DataFrame:
    return test.groupBy(UNIT, "_blk").cogroup(hist_b.groupBy(UNIT, "_blk")).applyInPandas(fn, OUT_SCHEMA)


def _filled(preds: DataFrame, method: str | None) -> DataFrame:
    preds = materialize(preds.sparkSession, preds, "predictions")  # filling reads them twice
    filled = series.fill_forward(preds, UNIT, "pos", "predicted", 0.0)
    cols = ["reading_id", UNIT, "tick"] + ([F.lit(method).alias("method")] if method else []) + ["predicted"]
    return filled.select(*cols)


def moving_window_raw(df: DataFrame, window: int = WINDOW, max_k: int = 10, delay: int = DELAY, n_test: int | None = N_TEST) -> DataFrame:
    """Unfilled predictions (reading_id, unit_id, tick, pos, predicted) of the scored ticks."""
    frame = _used_rows(df, delay, n_test)
    test, hist_b = _test_and_history(frame, window)
    return _cogroup(test, hist_b, _moving_window(window, max_k))


def moving_window_predictions(df: DataFrame, window: int = WINDOW, max_k: int = 10, delay: int = DELAY) -> DataFrame:
    return _filled(moving_window_raw(df, window, max_k, delay), "pls")


def moving_window_sensor(spark: SparkSession, folder: str, window: int = WINDOW) -> DataFrame:
    """PLS refitted on the newest `window` released labelled rows at every test tick, size retuned."""
    return moving_window_predictions(_readings(spark, folder), window)


def just_in_time_raw(df: DataFrame, k: int = NEIGHBOURS, history: int = HISTORY, max_k: int = 10, delay: int = DELAY, n_test: int | None = N_TEST) -> DataFrame:
    """Unfilled predictions (reading_id, unit_id, tick, pos, predicted) of the scored ticks."""
    frame = _used_rows(df, delay, n_test)
    test, hist_b = _test_and_history(frame, history)
    return _cogroup(test, hist_b, _just_in_time(history, k, max_k))


def just_in_time_predictions(df: DataFrame, k: int = NEIGHBOURS, history: int = HISTORY, max_k: int = 10, delay: int = DELAY) -> DataFrame:
    return _filled(just_in_time_raw(df, k, history, max_k, delay), "pls")


def just_in_time_sensor(spark: SparkSession, folder: str, k: int = NEIGHBOURS, history: int = HISTORY) -> DataFrame:
    """PLS fitted per test tick on its k nearest rows of the released history."""
    return just_in_time_predictions(_readings(spark, folder), k, history)


def _tune_unit(max_k: int, lams: list[float], n_folds: int = 5):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        unit = int(pdf[UNIT].iloc[0])
        pdf = pdf.sort_values("m_index")
        X = np.vstack(pdf["_x"].to_numpy()).astype(np.float64)
        y = pdf["y"].to_numpy(np.float64)
        n = len(y)
        if n < n_folds * 2:
            return pd.DataFrame({UNIT: [unit], "_k": [LW_MAX_K], "_lam": [LW_DEFAULT_LAM]})
        Z = standardize_on(X)[0]
        # folds are a seeded shuffle of the rows, balanced in size
        fold = np.random.default_rng(0).permutation(np.arange(n) % n_folds)
        press = np.zeros((len(lams), max_k))
        for i in range(n):
            tr = fold != fold[i]
            pr = lwpls_predict(Z[tr], y[tr], Z[i], max_k, lams)
            err = np.where(np.isfinite(pr), pr, 99999.0) - y[i]
            press += err * err
        ss = float(((y - y.mean()) ** 2).sum())
        score = 1 - press / ss if ss > 0 else np.zeros_like(press)
        order = [(k, li) for k in range(max_k) for li in range(len(lams))]
        best = max(range(len(order)), key=lambda j: (score[order[j][1], order[j][0]], -j))
        k, li = order[best]
        return pd.DataFrame({UNIT: [unit], "_k": [k + 1], "_lam": [lams[li]]})

    return run


def locally_weighted_predictions(df: DataFrame, history: int = HISTORY, delay: int = DELAY) -> DataFrame:
    frame = _used_rows(df, delay)
    train = frame.where("split = 'train' AND measured AND y IS NOT NULL AND _complete").select(UNIT, "m_index", "y", "_x")
    params = train.groupBy(UNIT).applyInPandas(_tune_unit(LW_MAX_K, LAMBDAS), f"{UNIT} long, _k int, _lam double")
    test, hist_b = _test_and_history(frame, history)
    units = frame.select(UNIT).distinct()
    params = units.join(params, UNIT, "left").select(UNIT, F.coalesce("_k", F.lit(LW_MAX_K)).alias("_k"), F.coalesce("_lam", F.lit(LW_DEFAULT_LAM)).alias("_lam"))
    test = test.join(params, UNIT, "left")
    return _filled(_cogroup(test, hist_b, _locally_weighted(history)), None)


def locally_weighted_sensor(spark: SparkSession, folder: str, history: int = HISTORY) -> DataFrame:
    """Locally weighted PLS per test tick on the released history, parameters tuned per unit."""
    return locally_weighted_predictions(_readings(spark, folder), history)
