"""Exact global ranks without a single-partition window.

A global rank is the rank inside a range bucket plus the number of rows in all
earlier buckets. Buckets come from a monotone function of the sort key, so
the per-bucket window runs in parallel and only one count per bucket (a few
thousand numbers at most) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retort.functions.columns import hash_bucket, seeded_key


def _offsets(df: DataFrame, bucket: str, partition_cols: Sequence[str]) -> DataFrame:
    """Per (partition keys, bucket): rows in earlier buckets of the same partition keys, and in all."""
    counts = df.groupBy(*partition_cols, bucket).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*partition_cols).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    size = F.sum("_n").over(Window.partitionBy(*partition_cols))
    return counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).withColumn("_size", size).drop("_n")


def rank_within(
    df: DataFrame,
    bucket: Column,
    order: Sequence[Column],
    partition_cols: Sequence[str] = (),
    name: str = "_rank",
    size: str | None = None,
) -> DataFrame:
    """0-based rank by `order` (a unique ordering) within each group of partition_cols; with `size`,
    a column of that name has the group's number of rows.

    `bucket` must be non-decreasing in `order`. The offsets table has one row per
    (group, bucket); without groups it holds at most a few thousand rows and is
    broadcast, with groups it is joined by a shuffle on the group keys.
    """
    b = "_bucket"
    keyed = df.withColumn(b, bucket)
    offsets = _offsets(keyed, b, partition_cols)
    w = Window.partitionBy(*partition_cols, b).orderBy(*order)
    ranked = keyed.withColumn("_local", F.row_number().over(w) - 1)
    if not partition_cols:
        offsets = F.broadcast(offsets)
    out = ranked.join(offsets, [*partition_cols, b], "inner")
    if size:
        out = out.withColumn(size, F.col("_size"))
    return out.withColumn(name, (F.col("_offset") + F.col("_local")).cast("long")).drop(
        "_offset", "_local", "_size", b
    )


def hash_rank(
    df: DataFrame,
    id_col: str,
    seed: int,
    partition_cols: Sequence[str] = (),
    name: str = "_rank",
) -> DataFrame:
    """Rank rows by md5('seed:id') (ties by id): a seeded shuffle, exact and repeatable."""
    key = seeded_key(seed, id_col)
    keyed = df.withColumn("_hkey", key)
    out = rank_within(
        keyed,
        hash_bucket(F.col("_hkey"), 4),
        [F.col("_hkey"), F.col(id_col)],
        partition_cols,
        name,
    )
    return out.drop("_hkey")


def id_rank(
    df: DataFrame,
    id_col: str,
    partition_cols: Sequence[str] = (),
    name: str = "_rank",
    n_buckets: int = 512,
) -> DataFrame:
    """Rank rows by a unique numeric id, bucketed on approximate quantiles of the id."""
    probs = [i / n_buckets for i in range(1, n_buckets)]
    bounds = df.agg(F.percentile_approx(F.col(id_col), probs, 10000).alias("b")).collect()[0]["b"]
    bounds = sorted(set(int(v) for v in (bounds or [])))
    arr = F.array(*[F.lit(v).cast("long") for v in bounds]) if bounds else F.array().cast("array<long>")
    bucket = F.size(F.filter(arr, lambda v: v < F.col(id_col)))
    return rank_within(df, bucket, [F.col(id_col)], partition_cols, name)
