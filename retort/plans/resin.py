"""Polymer recipe jobs over `resin_trials`: statistics, scaling, distances,
neighbours, linear, locally weighted and multi-target models, Pareto design.

Features are the five recipe columns; property_a and property_b are the measured
outcomes (null while a trial is pending).
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retort.functions.columns import linear_form, uniform
from retort.operators import split, stats
from retort.operators.linalg import pseudo_inverse, standardize_moments
from retort.operators.linear import fit_linear, ols_set
from retort.operators.lwpls import lwpls
from retort.operators.moments import Moments, column_means, cross_moments
from retort.operators.neighbors import GAMMAS, choose_gamma, kernel_variance, knn_join, pair_table
from retort.operators.pareto import pareto_front
from retort.operators.tuning import choose_least_best, cv_press, pooled_r2
from retort.sources.tables import RESIN_FEATURES, RESIN_PROPERTIES, read_table

ID = "trial_id"
ALL = RESIN_FEATURES + RESIN_PROPERTIES
LAMBDAS = [2.0**j for j in range(-9, 6)]


def load(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "resin_trials")


def _stats(df: DataFrame, cols) -> tuple[np.ndarray, np.ndarray]:
    row = df.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(cols)], *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(cols)]).collect()[0]
    mean = np.array([row[f"m{i}"] if row[f"m{i}"] is not None else np.nan for i in range(len(cols))], dtype=float)
    std = np.array([row[f"s{i}"] if row[f"s{i}"] is not None else np.nan for i in range(len(cols))], dtype=float)
    return mean, std


def zscore(df: DataFrame, cols, mean, std, keep=()) -> DataFrame:
    return df.select(*keep, *[((F.col(c) - float(m)) / float(s)).alias(c) for c, m, s in zip(cols, mean, std)])


def describe_resin(spark: SparkSession, folder: str) -> DataFrame:
    """n, min, median, max, mean, sample variance and deviation of every numeric column."""
    return stats.describe(load(spark, folder), ALL)


def resin_covariance(spark: SparkSession, folder: str) -> DataFrame:
    """Sample covariance of every ordered pair of recipe features."""
    return stats.covariance_matrix(load(spark, folder), RESIN_FEATURES)


def standardize_resin(spark: SparkSession, folder: str) -> DataFrame:
    """z-scores of features and properties with statistics of fully measured trials."""
    df = load(spark, folder)
    train = df.where(F.col("property_a").isNotNull() & F.col("property_b").isNotNull())
    mean, std = _stats(train, ALL)
    keep = [(c, m, s) for c, m, s in zip(ALL, mean, std) if np.isfinite(s) and s > 0]
    return df.select(ID, *[((F.col(c) - float(m)) / float(s)).alias(c) for c, m, s in keep])


def quadratic_terms(cols) -> dict:
    """Columns by name: the given ones, the square of each (`a^2`) and each product of two (`a*b`, the earlier first)."""
    terms = {c: F.col(c) for c in cols} | {f"{c}^2": F.col(c) * F.col(c) for c in cols}
    return terms | {f"{a}*{b}": F.col(a) * F.col(b) for a, b in combinations(cols, 2)}


def resin_quadratic_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Recipe features of every trial with their squares and products, for models of curved responses."""
    terms = quadratic_terms(RESIN_FEATURES)
    return load(spark, folder).select(ID, F.create_map(*[x for name, value in terms.items() for x in (F.lit(name), value.cast("double"))]).alias("terms"))


def resin_pair_density(spark: SparkSession, folder: str, bins: int = 10) -> DataFrame:
    """Counts on an equal-width grid for every pair of resin columns."""
    return stats.pair_density(load(spark, folder), ALL, bins)


def resin_pairwise_distance(spark: SparkSession, folder: str, metric: str = "euclidean") -> DataFrame:
    """Distances between every ordered pair of trials on standardized recipe features."""
    df = load(spark, folder)
    mean, std = _stats(df, RESIN_FEATURES)
    z = zscore(df, RESIN_FEATURES, mean, std, keep=[ID])
    scale = None
    if metric == "seuclidean":
        return pair_table(df, ID, RESIN_FEATURES, "seuclidean", scale=np.sqrt(_stats(df, RESIN_FEATURES)[1] ** 2))
    return pair_table(z, ID, RESIN_FEATURES, metric, scale)


def resin_pareto_front(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Measured trials not beaten on both properties (both maximised)."""
    rows = load(spark, folder).select(ID, "property_a", "property_b")
    return pareto_front(rows, "property_a", "property_b", strict).select(ID, "property_a", "property_b")


def _train_a(df: DataFrame) -> DataFrame:
    return df.where(F.col("property_a").isNotNull())


def resin_knn_join(spark: SparkSession, folder: str, k: int = 5, exclude_self: bool = True) -> DataFrame:
    """k nearest measured trials of every trial on standardized recipe features."""
    df = load(spark, folder)
    mean, std = _stats(_train_a(df), RESIN_FEATURES)
    z = zscore(df, RESIN_FEATURES, mean, std, keep=[ID, "property_a"])
    return knn_join(z, _train_a(z), ID, ID, RESIN_FEATURES, k, exclude_self)


def resin_mahalanobis_knn(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Nearest measured trials under the (pseudo-)inverse training covariance."""
    df = load(spark, folder)
    train = _train_a(df)
    m = cross_moments(train, RESIN_FEATURES, (), column_means(train, RESIN_FEATURES))[()]
    cov = m.centered / (m.n - 1)
    vals, vecs = np.linalg.eigh(pseudo_inverse(cov))
    root = vecs * np.sqrt(np.maximum(vals, 0.0))
    white = [linear_form(RESIN_FEATURES, root[:, a]).alias(f"w{a}") for a in range(root.shape[1])]
    w = df.select(ID, "property_a", *white)
    cols = [f"w{a}" for a in range(root.shape[1])]
    return knn_join(w, _train_a(w), ID, ID, cols, k, True)


def _ols_model(df: DataFrame):
    train = _train_a(df)
    cols = [*RESIN_FEATURES, "property_a"]
    m = cross_moments(train, cols, (), column_means(train, cols))[()]
    st = standardize_moments(m, len(RESIN_FEATURES))
    model, b = ols_set(st, RESIN_FEATURES)
    return model, b, st


def resin_ols(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum-norm least squares of property_a on the standardized recipe."""
    df = load(spark, folder)
    model, _, _ = _ols_model(df)
    return model.predict_at(df, 1, "predicted_a").select(ID, "predicted_a")


def resin_ols_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Standardized and raw-unit coefficients of the least-squares model, plus the intercept."""
    df = load(spark, folder)
    model, b, st = _ols_model(df)
    rows = [(f, float(bs), float(br)) for f, bs, br in zip(RESIN_FEATURES, b, model.slopes[0])]
    rows.append(("intercept", 0.0, float(model.intercepts[0])))
    return spark.createDataFrame(rows, "feature string, std_coef double, raw_coef double")


def tuned_pls(df: DataFrame, target: str, max_k: int = 5):
    """PLS of one property, components by contiguous 5-fold pooled r2 on its measured rows."""
    train = df.where(F.col(target).isNotNull())
    folds_df = split.assign_folds(train, ID, 5, "contiguous")
    cols = [*RESIN_FEATURES, target]
    shift = column_means(train, cols)
    folds = cross_moments(folds_df, cols, ["fold"], shift)
    total = cross_moments(train, cols, (), shift)[()]
    kmax = max(1, min(max_k, len(RESIN_FEATURES), int(total.n) - 1))
    press, _ = cv_press(folds, "pls", RESIN_FEATURES, kmax)
    k = choose_least_best(pooled_r2(folds, press)) + 1
    return fit_linear("pls", total, RESIN_FEATURES, k), k


def resin_multi_target(spark: SparkSession, folder: str) -> DataFrame:
    """One tuned PLS per property; both predictions for every trial."""
    df = load(spark, folder)
    ma, ka = tuned_pls(df, "property_a")
    mb, kb = tuned_pls(df, "property_b")
    return df.select(ID, ma.expr_at(ka).alias("predicted_a"), mb.expr_at(kb).alias("predicted_b"))


def resin_lwpls(spark: SparkSession, folder: str, max_k: int = 2, lam: float = 2.0**-2) -> DataFrame:
    """Locally weighted PLS of property_a for every trial, k = 1..max_k."""
    df = load(spark, folder)
    train = _train_a(df)
    mean, std = _stats(train, RESIN_FEATURES)
    zq = zscore(df, RESIN_FEATURES, mean, std, keep=[ID])
    zt = zscore(train, RESIN_FEATURES, mean, std, keep=[ID, "property_a"])
    out = lwpls(zq, zt, ID, ID, RESIN_FEATURES, "property_a", max_k, [lam])
    preds = out.select(F.col("query_id").alias(ID), "k", F.col("predicted").alias("predicted_a"))
    grid = zq.select(ID).withColumn("k", F.explode(F.sequence(F.lit(1), F.lit(max_k))))
    return grid.join(preds, [ID, "k"], "left")


def tune_lwpls(spark: SparkSession, folder: str, max_k: int = 2, seed: int = 0) -> DataFrame:
    """Cross-validated score 1 - PRESS/SS of every (components, lam) pair; random 5 folds."""
    df = load(spark, folder)
    train = _train_a(df)
    mean, std = _stats(train, RESIN_FEATURES)
    z = zscore(train, RESIN_FEATURES, mean, std, keep=[ID, "property_a"])
    z = split.assign_folds(z, ID, 5, "random", seed=seed)
    out = lwpls(z, z, ID, ID, RESIN_FEATURES, "property_a", max_k, LAMBDAS, fold="fold")
    actual = z.select(F.col(ID).alias("query_id"), "property_a")
    joined = out.join(actual, "query_id", "inner")
    err = F.coalesce(F.col("predicted"), F.lit(99999.0)) - F.col("property_a")
    press = joined.groupBy("k", "lam").agg(F.sum(err * err).alias("press"))
    ss = train.agg((F.var_pop("property_a") * F.count("property_a")).alias("ss")).collect()[0]["ss"]
    scored = press.select("k", "lam", (1 - F.col("press") / F.lit(ss)).alias("score")).collect()
    by = {(r["k"], r["lam"]): r["score"] for r in scored}
    order = [(k, lam) for k in range(1, max_k + 1) for lam in LAMBDAS]
    best = choose_least_best([by.get(o, float("nan")) for o in order])
    rows = [(k, lam, by.get((k, lam)), i == best) for i, (k, lam) in enumerate(order)]
    return spark.createDataFrame(rows, "k int, lam double, score double, chosen boolean")


def kernel_gamma(spark: SparkSession, folder: str) -> DataFrame:
    """Variance of Gaussian kernel values over all ordered pairs for gamma = 2^-20..2^10."""
    df = load(spark, folder)
    mean, std = _stats(df, RESIN_FEATURES)
    z = zscore(df, RESIN_FEATURES, mean, std, keep=[ID])
    var = kernel_variance(z, ID, RESIN_FEATURES, GAMMAS)
    best = choose_gamma(var)
    return spark.createDataFrame([(g, float(v), i == best) for i, (g, v) in enumerate(zip(GAMMAS, var))], "gamma double, variance double, chosen boolean")


# ---------------------------------------------------------------- domain and design

def knn_threshold(train_z: DataFrame, id_col: str, cols, k: int = 5, rate: float = 0.8) -> float | None:
    """The m-th smallest mean distance of a training row to its k nearest other training
    rows, m = max(1, round(n * rate)) with half-to-even rounding."""
    nn = knn_join(train_z, train_z, id_col, id_col, cols, k, True)
    mean_d = nn.groupBy("query_id").agg(F.avg("distance").alias("mean_distance"))
    n = mean_d.count()
    m = max(1, int(round(n * rate)))
    return stats.order_statistic(mean_d, "mean_distance", m)


def resin_design_job(spark: SparkSession, folder: str, out_dir: str | None = None, k: int = 5, rate: float = 0.8) -> DataFrame:
    """Predict both properties of pending trials and flag them inside the training domain."""
    from retort.session import scratch_path

    df = load(spark, folder)
    ma, ka = tuned_pls(df, "property_a")
    mb, kb = tuned_pls(df, "property_b")
    measured = df.where(F.col("property_a").isNotNull() & F.col("property_b").isNotNull())
    mean, std = _stats(measured, RESIN_FEATURES)
    zt = zscore(measured, RESIN_FEATURES, mean, std, keep=[ID])
    thr = knn_threshold(zt, ID, RESIN_FEATURES, k, rate)
    pending = df.where(F.col("property_a").isNull() & F.col("property_b").isNull())
    zp = zscore(pending, RESIN_FEATURES, mean, std, keep=[ID])
    nn = knn_join(zp, zt, ID, ID, RESIN_FEATURES, k, True)
    md = nn.groupBy(F.col("query_id").alias(ID)).agg(F.avg("distance").alias("_md"))
    preds = pending.select(ID, ma.expr_at(ka).alias("predicted_a"), mb.expr_at(kb).alias("predicted_b"))
    out = preds.join(md, ID, "left").select(ID, "predicted_a", "predicted_b", F.coalesce(F.col("_md") <= F.lit(thr), F.lit(False)).alias("inside"))
    path = out_dir or scratch_path(spark, "resin_design_job")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def design_resin_tradeoffs(spark: SparkSession, folder: str, n: int = 100000, seed: int = 7, out_dir: str | None = None, k: int = 5, rate: float = 0.8) -> DataFrame:
    """Random recipes: predict both properties, keep those inside the domain, return the Pareto set."""
    from retort.session import scratch_path

    df = load(spark, folder)
    ma, ka = tuned_pls(df, "property_a")
    mb, kb = tuned_pls(df, "property_b")
    measured = df.where(F.col("property_a").isNotNull() & F.col("property_b").isNotNull())
    mean, std = _stats(measured, RESIN_FEATURES)
    zt = zscore(measured, RESIN_FEATURES, mean, std, keep=[ID])
    thr = knn_threshold(zt, ID, RESIN_FEATURES, k, rate)
    rng = measured.agg(F.min("temperature"), F.max("temperature"), F.min("time"), F.max("time")).collect()[0]
    cid = F.col("candidate_id")
    u = [uniform(seed, cid, F.lit(j)) for j in range(5)]
    s = u[0] + u[1] + u[2]
    cand = spark.range(n).select(
        F.col("id").alias("candidate_id"),
        (u[0] / s).alias("raw_material_1"),
        (u[1] / s).alias("raw_material_2"),
        (u[2] / s).alias("raw_material_3"),
        (F.lit(rng[0]) + u[3] * F.lit(rng[1] - rng[0])).alias("temperature"),
        (F.lit(rng[2]) + u[4] * F.lit(rng[3] - rng[2])).alias("time"),
    )
    zc = zscore(cand, RESIN_FEATURES, mean, std, keep=["candidate_id"])
    nn = knn_join(zc, zt, "candidate_id", ID, RESIN_FEATURES, k, False)
    inside = nn.groupBy(F.col("query_id").alias("candidate_id")).agg(F.avg("distance").alias("_md")).where(F.col("_md") <= F.lit(thr))
    scored = cand.join(inside.select("candidate_id"), "candidate_id", "left_semi").select(
        "*", ma.expr_at(ka).alias("predicted_a"), mb.expr_at(kb).alias("predicted_b")
    )
    front = pareto_front(scored, "predicted_a", "predicted_b")
    path = out_dir or scratch_path(spark, "design_resin_tradeoffs")
    front.select("candidate_id", *RESIN_FEATURES, "predicted_a", "predicted_b").write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
