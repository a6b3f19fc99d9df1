"""Seeded, exact and partition-independent splits, folds and feature subsets."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retort.functions.columns import seeded_key
from retort.operators.rank import hash_rank, id_rank, rank_within


def test_count(n: int, test_size: float | int) -> int:
    """A count is taken as is; a fraction becomes round(n * fraction), half to even."""
    if isinstance(test_size, int) and not isinstance(test_size, bool) and test_size >= 1:
        return min(int(test_size), n)
    return int(round(n * float(test_size)))


def _lookup(mapping: dict, key_col: str, default=0):
    expr = F.lit(default)
    for k, v in mapping.items():
        expr = F.when(F.col(key_col) == F.lit(k), F.lit(v)).otherwise(expr)
    return expr


def random_split(df: DataFrame, id_col: str, test_size: float | int = 0.2, seed: int = 42) -> DataFrame:
    """Add split = 'test' for exactly the test count of rows with the least md5('seed:id')."""
    n = df.count()
    t = test_count(n, test_size)
    ranked = hash_rank(df, id_col, seed)
    return ranked.withColumn("split", F.when(F.col("_rank") < t, "test").otherwise("train")).drop("_rank")


def largest_remainder(counts: dict[str, int], total: int) -> dict[str, int]:
    """Class quotas floor(total * share) plus one for the largest remainders (lesser label first)."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    exact = {k: total * c / n for k, c in counts.items()}
    quota = {k: int(math.floor(v)) for k, v in exact.items()}
    left = total - sum(quota.values())
    order = sorted(counts, key=lambda k: (-(exact[k] - quota[k]), k))
    for k in order[:left]:
        quota[k] += 1
    return quota


def stratified_split(df: DataFrame, id_col: str, label: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Split keeping class shares: largest-remainder quotas, seeded hash order within a class."""
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    total = test_count(sum(counts.values()), test_size)
    quota = largest_remainder(counts, total)
    ranked = hash_rank(df, id_col, seed, partition_cols=[label])
    return ranked.withColumn(
        "split", F.when(F.col("_rank") < _lookup(quota, label), "test").otherwise("train")
    ).drop("_rank")


def assign_folds(
    df: DataFrame,
    id_col: str,
    k: int = 5,
    mode: str = "contiguous",
    label: str | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add fold in 0..k-1: contiguous by id, stratified per label by id, or random by hash."""
    if mode == "stratified":
        if label is None:
            raise ValueError("stratified folds need a label column")
        counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
        ranked = id_rank(df, id_col, partition_cols=[label])
        n_col = _lookup(counts, label, 1)
    else:
        n = df.count()
        ranked = hash_rank(df, id_col, seed) if mode == "random" else id_rank(df, id_col)
        n_col = F.lit(max(n, 1))
        if mode not in ("random", "contiguous"):
            raise ValueError(f"unknown fold mode {mode!r}")
    fold = F.floor(F.col("_rank") * F.lit(k) / n_col).cast("int")
    return ranked.withColumn("fold", fold).drop("_rank")


def feature_subspaces(spark: SparkSession, features: Sequence[str], n_models: int = 30, rate: float = 0.7, seed: int = 0) -> DataFrame:
    """Rows (model_id, feature): each model gets ceil(p * rate) distinct features.

    The choice is the features with the least md5('seed:model:feature'), so it depends
    only on the seed and the feature list.
    """
    m = int(math.ceil(len(features) * rate))
    models = spark.range(n_models).select(F.col("id").cast("int").alias("model_id"))
    pairs = models.select("model_id", F.explode(F.array(*[F.lit(f) for f in features])).alias("feature"))
    key = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("model_id").cast("string"), F.col("feature")))
    w = Window.partitionBy("model_id").orderBy(key, F.col("feature"))
    return pairs.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= m).drop("_r")


def tail_split(df: DataFrame, series: str, order: str, n_test: int = 1000, block: int = 4096) -> DataFrame:
    """Per series, the last n_test rows by `order` are 'test' and the rest 'train'.

    Ranks are computed in blocks of `block` consecutive order values per series, so a
    very long series never lands in a single window partition.
    """
    counts = df.groupBy(series).agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_within(df, F.floor(F.col(order) / block), [F.col(order)], [series], "_pos")
    ranked = ranked.join(counts, series, "inner")
    return ranked.withColumn(
        "split", F.when(F.col("_pos") >= F.col("_n") - n_test, "test").otherwise("train")
    ).drop("_n")
