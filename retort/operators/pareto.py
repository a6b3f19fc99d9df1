"""Pareto fronts of two maximised objectives without comparing all pairs.

Rows are collapsed to distinct values of the first objective with the best second
objective, then a running maximum over strictly greater first objectives tells each
row whether a rival beats it. The running maximum is computed per value-range bucket
plus a prefix over bucket maxima, so no window holds the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _max_above(df: DataFrame, a: str, b: str, n_buckets: int = 256) -> DataFrame:
    """Per distinct a: the max b over rows with a strictly greater (null if none), and max b at a."""
    g = df.groupBy(a).agg(F.max(b).alias("_mb"))
    cuts = [i / n_buckets for i in range(1, n_buckets)]
    bounds = g.agg(F.percentile_approx(a, cuts, 1000).alias("b")).collect()[0]["b"] or []
    bounds = sorted(set(float(v) for v in bounds))
    arr = F.array(*[F.lit(v) for v in bounds]) if bounds else F.array().cast("array<double>")
    g = g.withColumn("_bk", F.size(F.filter(arr, lambda v: v < F.col(a))))
    per_bucket = g.groupBy("_bk").agg(F.max("_mb").alias("_bmax"))
    wb = Window.orderBy(F.desc("_bk")).rowsBetween(Window.unboundedPreceding, -1)
    prefix = per_bucket.withColumn("_prefix", F.max("_bmax").over(wb)).select("_bk", "_prefix")
    wi = Window.partitionBy("_bk").orderBy(F.desc(a)).rowsBetween(Window.unboundedPreceding, -1)
    g = g.withColumn("_inner", F.max("_mb").over(wi)).join(F.broadcast(prefix), "_bk", "inner")
    above = F.greatest(F.col("_inner"), F.col("_prefix"))
    return g.select(a, "_mb", above.alias("_above"))


def pareto_front(df: DataFrame, a: str, b: str, strict: bool = False) -> DataFrame:
    """Rows not beaten: weak front drops a row only if a rival is strictly larger on both.

    With strict, a row also goes when a rival is >= on both and > on one. Identical rows
    never remove each other.
    """
    rows = df.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    m = _max_above(rows, a, b)
    joined = rows.join(m, a, "inner")
    beaten = F.coalesce(F.col("_above") > F.col(b), F.lit(False))
    if strict:
        ge_max = F.greatest(F.col("_above"), F.col("_mb"))
        beaten = beaten | F.coalesce(F.col("_above") >= F.col(b), F.lit(False)) | (ge_max > F.col(b))
    return joined.where(~beaten).drop("_mb", "_above")
