"""Superconductor composition jobs: cleaning, splits, PCA, PLS/PCR, cross-validation,
subspace ensembles and their summaries.

All jobs read `material_samples` (one row per material, 86 element amounts and a
critical temperature). Training rows are those with a measured critical_temp.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retort.functions.columns import all_finite, finite_or_null, linear_form
from retort.operators import clean, split, stats
from retort.operators.linalg import pca_axes, standardize_moments
from retort.operators.linear import LinearSet, coefficient_table, fit_linear, score_keyed
from retort.operators.matrix import numerical_rank
from retort.operators.moments import Moments, column_means, cross_moments
from retort.operators.tuning import choose_least_best, cv_press, pooled_r2, total_of
from retort.sources.tables import ELEMENTS, read_table

ID = "material_id"
TARGET = "critical_temp"
HIGH_TC = 90.0
SPLIT_SEED = 42
TEST_SIZE = 0.2


def load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "material_samples")


def labelled(df: DataFrame) -> DataFrame:
    return df.where(F.col(TARGET).isNotNull())


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", F.when(F.col(TARGET) >= HIGH_TC, "positive").otherwise("negative"))


# ---------------------------------------------------------------- simple tables

def label_high_tc(spark: SparkSession, folder: str) -> DataFrame:
    """High-temperature superconductor label: 'positive' when critical_temp >= 90 K."""
    return with_label(labelled(load(spark, folder))).select(ID, TARGET, "label")


def split_materials(spark: SparkSession, folder: str, test_size: float | int = TEST_SIZE, seed: int = SPLIT_SEED) -> DataFrame:
    """Exact-count seeded train/test split of the labelled materials."""
    return split.random_split(labelled(load(spark, folder)).select(ID), ID, test_size, seed).select(ID, "split")


def clean_feature_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Element columns fit for modelling over the labelled rows."""
    return clean.fit_columns(labelled(load(spark, folder)), ELEMENTS)


def material_fractions(spark: SparkSession, folder: str) -> DataFrame:
    """Element amounts divided by the row sum, as a map of present elements."""
    return fractions_of(load(spark, folder)).select(ID, "n_elements", "fractions", TARGET)


def fractions_of(df: DataFrame) -> DataFrame:
    amounts = [F.coalesce(finite_or_null(e), F.lit(0.0)) for e in ELEMENTS]
    total = amounts[0]
    for a in amounts[1:]:
        total = total + a
    entries = F.array(*[F.struct(F.lit(e).alias("k"), a.alias("v")) for e, a in zip(ELEMENTS, amounts)])
    present = F.filter(entries, lambda s: s["v"] != 0)
    with_total = df.withColumn("_present", present).withColumn("_total", total)
    frac = F.map_from_entries(
        F.transform(F.col("_present"), lambda s: F.struct(s["k"], s["v"] / F.col("_total")))
    )
    return with_total.select(
        "*",
        F.when(F.col("_total") != 0, F.size("_present")).otherwise(0).cast("int").alias("n_elements"),
        F.when(F.col("_total") != 0, frac).otherwise(F.create_map().cast("map<string,double>")).alias("fractions"),
    ).drop("_present", "_total")


def critical_temp_histogram(spark: SparkSession, folder: str, col: str = TARGET, bins: int = 20) -> DataFrame:
    """Equal-width histogram of one column, empty bins included."""
    return stats.histogram(load(spark, folder), col, bins)


def align_to_training(spark: SparkSession, folder: str) -> DataFrame:
    """Every material complete in the kept training columns, as an id and a feature map."""
    df = load(spark, folder)
    kept = clean.kept_list(clean.fit_columns(labelled(df), ELEMENTS))
    return clean.align_to_training(df, ID, kept)


def assign_folds(spark: SparkSession, folder: str, k: int = 5, mode: str = "contiguous", seed: int = 0) -> DataFrame:
    """Cross-validation folds of the labelled materials (contiguous, stratified or random)."""
    rows = with_label(labelled(load(spark, folder))).select(ID, "label")
    out = split.assign_folds(rows, ID, k, mode, "label", seed)
    return out.select(F.col(ID).alias("id"), "fold")


def feature_subspaces(spark: SparkSession, folder: str, n_models: int = 30, rate: float = 0.7, seed: int = 0) -> DataFrame:
    """Random feature subsets (ceil(p * rate) each) of the kept element columns."""
    kept = clean.kept_list(clean.fit_columns(labelled(load(spark, folder)), ELEMENTS))
    return split.feature_subspaces(spark, kept, n_models, rate, seed)


def material_matrix_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Numerical rank of the standardized element matrix (rows with no missing element)."""
    df = load(spark, folder)
    rows = df.where(all_finite(ELEMENTS))
    cols = clean.drop_constant_columns(rows, ELEMENTS)
    n_rows = rows.count()
    rank = 0
    if cols and n_rows:
        m = cross_moments(rows, cols, (), column_means(rows, cols))[()]
        rank = numerical_rank(rows, cols, m.mean, m.std, n_rows)
    return spark.createDataFrame([(int(n_rows), len(cols), int(rank))], "n_rows bigint, n_cols int, rank int")


# ---------------------------------------------------------------- modelling context

class ModelRows(NamedTuple):
    """The rows and columns that a material model works with."""

    rows: DataFrame  # every row complete in the screened columns
    train: DataFrame  # those of them that the model is fitted on
    cols: list[str]  # screened columns that vary over `train`
    screened: list[str]


def model_rows(df: DataFrame, is_train: Column | None = None) -> ModelRows:
    """Screen the element columns over the training rows (by default the labelled ones) and set
    aside the rows with a missing cell in any of them."""
    is_train = F.col(TARGET).isNotNull() if is_train is None else is_train
    screened = clean.kept_list(clean.fit_columns(df.where(is_train), ELEMENTS))
    rows = complete(df, screened)
    train = rows.where(is_train)
    return ModelRows(rows, train, clean.drop_constant_columns(train, screened), screened)


@dataclass
class Fit:
    """Training design of a materials model: kept columns, moments and rank."""

    kept: list[str]
    moments: Moments
    rank: int

    @property
    def std(self):
        return standardize_moments(self.moments, len(self.kept))


def fit_design(train: DataFrame, kept: list[str], with_rank: bool = True) -> Fit:
    cols = [*kept, TARGET]
    m = cross_moments(train, cols, (), column_means(train, cols))[()]
    rank = numerical_rank(train, kept, m.mean[:-1], m.std[:-1], m.n) if with_rank else len(kept)
    return Fit(kept, m, rank)


def fold_moments(train_folds: DataFrame, kept: list[str]) -> dict[tuple, Moments]:
    cols = [*kept, TARGET]
    return cross_moments(train_folds, cols, ["fold"], column_means(train_folds, cols))


def contiguous_folds(train: DataFrame, k: int = 5) -> DataFrame:
    return split.assign_folds(train, ID, k, "contiguous")


def complete(df: DataFrame, kept: list[str]) -> DataFrame:
    return df.where(all_finite(kept))


def tune_table(spark: SparkSession, train: DataFrame, kept: list[str], max_k: int, methods=("pls", "pcr")) -> DataFrame:
    folds = fold_moments(contiguous_folds(train), kept)
    rows = []
    for method in methods:
        press, _ = cv_press(folds, method, kept, max_k)
        r2 = pooled_r2(folds, press)
        best = choose_least_best(r2)
        rows += [(method, k + 1, float(r2[k]), k == best) for k in range(max_k)]
    return spark.createDataFrame(rows, "method string, k int, r2 double, chosen boolean")


def chosen_k(train: DataFrame, kept: list[str], max_k: int, method: str = "pls") -> int:
    folds = fold_moments(contiguous_folds(train), kept)
    press, _ = cv_press(folds, method, kept, max_k)
    return choose_least_best(pooled_r2(folds, press)) + 1


# ---------------------------------------------------------------- PCA

def _pca(spark: SparkSession, folder: str):
    data = model_rows(load(spark, folder))
    fit = fit_design(data.train, data.cols, with_rank=False)
    st = fit.std
    corr = st.ZZ / (st.n - 1)
    vals, axes = pca_axes(corr)
    return data.rows, fit, st, vals, axes


def material_pca_loadings(spark: SparkSession, folder: str) -> DataFrame:
    """Principal axes of the standardized kept element columns."""
    _, fit, _, _, axes = _pca(spark, folder)
    rows = [(a + 1, c, float(axes[a, j])) for a in range(axes.shape[0]) for j, c in enumerate(fit.kept)]
    return spark.createDataFrame(rows, "component int, column string, loading double")


def material_pca_scores(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Scores of every complete material on the first k principal axes."""
    rows, fit, st, _, axes = _pca(spark, folder)
    sx = np.where(st.std_x > 0, st.std_x, 1.0)
    scores = []
    for a in range(min(k, axes.shape[0])):
        slopes = axes[a] / sx
        scores.append(linear_form(fit.kept, slopes, float(-(slopes @ st.mean_x))))
    return rows.select(ID, F.posexplode(F.array(*scores)).alias("_c", "score")).select(
        ID, (F.col("_c") + 1).cast("int").alias("component"), "score"
    )


def material_pca_variance(spark: SparkSession, folder: str) -> DataFrame:
    """Eigenvalue, explained-variance ratio and running total per component."""
    _, _, _, vals, _ = _pca(spark, folder)
    vals = np.maximum(vals, 0.0)
    total = vals.sum()
    cum = np.cumsum(vals / total) if total > 0 else np.zeros_like(vals)
    rows = [(a + 1, float(vals[a]), float(vals[a] / total) if total > 0 else None, float(cum[a])) for a in range(len(vals))]
    return spark.createDataFrame(rows, "component int, eigenvalue double, ratio double, cumulative double")


# ---------------------------------------------------------------- PLS / PCR

def material_pls(spark: SparkSession, folder: str, max_k: int = 10) -> DataFrame:
    """PLS1 predictions of critical temperature for k = 1..max_k (capped by the rank)."""
    data = model_rows(load(spark, folder))
    fit = fit_design(data.train, data.cols)
    k = max(1, min(max_k, fit.rank))
    model = fit_linear("pls", fit.moments, fit.kept, k)
    return model.predict_k(data.rows, [ID])


def material_pcr(spark: SparkSession, folder: str, k: int = 8) -> DataFrame:
    """Principal-component regression with k components (at most the rank)."""
    data = model_rows(load(spark, folder))
    fit = fit_design(data.train, data.cols)
    kk = max(1, min(k, fit.rank))
    model = fit_linear("pcr", fit.moments, fit.kept, kk)
    return model.predict_at(data.rows, kk).select(ID, "predicted")


def cross_val_predict_pls(spark: SparkSession, folder: str, max_k: int = 10) -> DataFrame:
    """Out-of-fold PLS predictions for k = 1..max_k, each fold standardized on the others."""
    _, train, cols, _ = model_rows(load(spark, folder))
    fit = fit_design(train, cols)
    k = max(1, min(max_k, fit.rank))
    with_folds = contiguous_folds(train)
    folds = fold_moments(with_folds, fit.kept)
    _, sets = cv_press(folds, "pls", fit.kept, k)
    entries = [(key, ls) for key, ls in sets.items()]
    table = coefficient_table(spark, ["fold"], [T.IntegerType()], entries)
    scored = score_keyed(with_folds, [ID], fit.kept, ["fold"], table, len(entries) * k * len(fit.kept))
    return scored.select(ID, "k", "predicted")


def tune_components(spark: SparkSession, folder: str, max_k: int = 10) -> DataFrame:
    """Pooled cross-validated r2 for PLS and PCR component counts, least best k chosen."""
    _, train, cols, _ = model_rows(load(spark, folder))
    fit = fit_design(train, cols)
    return tune_table(spark, train, fit.kept, max(1, min(max_k, fit.rank)))


# ---------------------------------------------------------------- the property job

@dataclass
class PropertyModel:
    kept: list[str]
    screened: list[str]
    k: int
    model: LinearSet
    tuning: DataFrame
    predictions: DataFrame  # material_id, split, actual, predicted (null where a cell is missing)


def fit_property_model(spark: SparkSession, df: DataFrame, test_size=TEST_SIZE, seed=SPLIT_SEED, max_k: int = 10) -> PropertyModel:
    """Split, screen columns on train rows, tune PLS size by CV on train rows, fit, predict."""
    lab = labelled(df)
    splits = split.random_split(lab.select(ID), ID, test_size, seed)
    rows = lab.join(splits, ID, "inner")
    data = model_rows(rows, F.col("split") == "train")
    train = data.train
    fit = fit_design(train, data.cols)
    kmax = max(1, min(max_k, fit.rank))
    tuning = tune_table(spark, train, fit.kept, kmax, ("pls",))
    k = [r["k"] for r in tuning.where("chosen").collect()][0]
    model = fit_linear("pls", fit.moments, fit.kept, k)
    predicted = F.when(all_finite(data.screened), model.expr_at(k))
    preds = rows.select(ID, "split", F.col(TARGET).alias("actual"), predicted.alias("predicted"))
    return PropertyModel(fit.kept, data.screened, k, model, tuning, preds)


def evaluate_regression(spark: SparkSession, folder: str) -> DataFrame:
    """r2, RMSE and MAE per split of the PLS model of all labelled materials, at its tuned size."""
    df = load(spark, folder)
    data = model_rows(df)
    fit = fit_design(data.train, data.cols)
    k = chosen_k(data.train, fit.kept, max(1, min(10, fit.rank)))
    scored = fit_linear("pls", fit.moments, fit.kept, k).predict_at(data.train, k)
    splits = split.random_split(labelled(df).select(ID), ID, TEST_SIZE, SPLIT_SEED)
    return stats.regression_metrics(scored.join(splits, ID), TARGET, "predicted", ["split"])


def material_property_job(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Whole job: clean, split, tune, fit and evaluate; writes features, predictions, metrics, model."""
    from retort.operators.model_store import save_linear
    from retort.session import scratch_path

    out = out_dir or scratch_path(spark, "material_property_job")
    df = load(spark, folder)
    pm = fit_property_model(spark, df)
    clean.align_to_training(df, ID, pm.screened).write.mode("overwrite").parquet(f"{out}/features")
    pm.predictions.write.mode("overwrite").parquet(f"{out}/predictions")
    stats.regression_metrics(pm.predictions, "actual", "predicted", ["split"]).write.mode("overwrite").parquet(f"{out}/metrics")
    save_linear(spark, pm.model, f"{out}/model", chosen_k=pm.k)
    return spark.read.parquet(f"{out}/predictions")


# ---------------------------------------------------------------- subspace ensemble

def subspace_ensemble(spark: SparkSession, df: DataFrame, n_models: int = 30, rate: float = 0.7, seed: int = 0, max_k: int = 10):
    """Per submodel: PLS on its feature subset, size tuned by CV, all from one moments pass."""
    rows, train, kept, screened = model_rows(df)
    fit = fit_design(train, kept)
    subsets = split.feature_subspaces(spark, screened, n_models, rate, seed).where(F.col("feature").isin(kept)).collect()
    by_model: dict[int, list[int]] = {}
    pos = {c: i for i, c in enumerate(kept)}
    for r in subsets:
        by_model.setdefault(r["model_id"], []).append(pos[r["feature"]])
    folds = fold_moments(contiguous_folds(train), kept)
    total = total_of(folds)
    models = []
    for mid in sorted(by_model):
        idx = sorted(by_model[mid])
        kmax = max(1, min(max_k, len(idx), fit.rank))
        press, _ = cv_press(folds, "pls", kept, kmax, idx)
        k = choose_least_best(pooled_r2(folds, press)) + 1
        feats = [kept[i] for i in idx]
        ls = fit_linear("pls", total.sub([*idx, len(kept)]), feats, k)
        models.append((mid, ls.expr_at(k)))
    preds = F.array(*[F.struct(F.lit(mid).alias("model_id"), e.alias("predicted")) for mid, e in models])
    return rows.select(ID, F.inline(preds)), kept, fit


def subspace_ensemble_pls(spark: SparkSession, folder: str, n_models: int = 30, rate: float = 0.7, seed: int = 0) -> DataFrame:
    """Thirty tuned PLS submodels on random element subsets: one prediction per (material, model)."""
    preds, _, _ = subspace_ensemble(spark, load(spark, folder), n_models, rate, seed)
    return preds.select(ID, F.col("model_id").cast("int"), "predicted")


def combine_predictions(preds: DataFrame, center: str = "median") -> DataFrame:
    c = F.median("predicted") if center == "median" else F.avg("predicted")
    return preds.groupBy(ID).agg(
        c.alias("center"), F.stddev_samp("predicted").alias("std"), F.count(F.lit(1)).cast("int").alias("n_models")
    ).select(ID, "center", F.when(F.col("n_models") > 1, F.col("std")).alias("std"), "n_models")


def ensemble_regress(spark: SparkSession, folder: str, center: str = "median") -> DataFrame:
    """Median (or mean) of the submodel predictions and their sample deviation per material."""
    return combine_predictions(subspace_ensemble_pls(spark, folder), center)


def prediction_band(spark: SparkSession, folder: str, z: float = 3.0) -> DataFrame:
    """Full PLS prediction at the tuned k with +/- z ensemble deviations."""
    df = load(spark, folder)
    rows, train, cols, _ = model_rows(df)
    fit = fit_design(train, cols)
    k = chosen_k(train, fit.kept, max(1, min(10, fit.rank)))
    full = fit_linear("pls", fit.moments, fit.kept, k).predict_at(rows, k).select(ID, "predicted")
    ens = combine_predictions(subspace_ensemble(spark, df)[0])
    band = full.join(ens.select(ID, "std"), ID, "inner")
    return band.select(
        ID, "predicted", (F.col("predicted") - z * F.col("std")).alias("lower"), (F.col("predicted") + z * F.col("std")).alias("upper")
    )


def error_vs_uncertainty(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Mean absolute error of the ensemble centre per equal-width bin of its deviation (test rows)."""
    df = load(spark, folder)
    ens = combine_predictions(subspace_ensemble(spark, df)[0])
    test = split.random_split(labelled(df).select(ID, TARGET), ID, TEST_SIZE, SPLIT_SEED).where(F.col("split") == "test")
    rows = ens.join(test, ID, "inner").where(F.col("std").isNotNull())
    lo, hi = stats.value_range(rows, ["std"])["std"]
    if lo is None:
        return spark.createDataFrame([], "bin int, n bigint, mean_std double, mean_abs_error double")
    from retort.functions.columns import equal_width_bin

    binned = rows.withColumn("bin", equal_width_bin(F.col("std"), F.lit(lo), F.lit(hi), bins))
    return binned.groupBy("bin").agg(
        F.count(F.lit(1)).alias("n"), F.avg("std").alias("mean_std"), F.avg(F.abs(F.col(TARGET) - F.col("center"))).alias("mean_abs_error")
    )


def model_registry(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Fit the critical-temperature model, save it with its column list and training
    statistics, reload it and score every complete material with the reloaded model."""
    from retort.operators.model_store import load_linear, save_linear
    from retort.session import scratch_path

    df = load(spark, folder)
    pm = fit_property_model(spark, df)
    lab = labelled(df)
    train = complete(lab, pm.screened).join(pm.predictions.where(F.col("split") == "train").select(ID), ID, "left_semi")
    fit = fit_design(train, pm.kept, with_rank=False)
    path = out_dir or scratch_path(spark, "model_registry")
    save_linear(spark, pm.model, path, features=pm.screened, k=pm.k, target=TARGET, means=[float(v) for v in fit.moments.mean[:-1]], stds=[float(v) for v in fit.moments.std[:-1]])
    model, meta = load_linear(spark, path)
    k = int(meta["k"])
    rows = complete(df, meta["features"])
    return model.predict_at(rows, k).select(ID, F.lit(k).alias("k"), "predicted")
