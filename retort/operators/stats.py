"""Summary statistics as tables: describe, histograms, exact quantiles, box plots,
correlations and covariances. All aggregates run in Spark; per-group results stay
DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retort.functions.columns import equal_width_bin, finite_or_null


def unpivot(df: DataFrame, id_cols: Sequence[str], cols: Sequence[str], name: str = "column", value: str = "value") -> DataFrame:
    """Wide to long: one row per (id, column) with the value cast to double."""
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])
    return df.select(*id_cols, F.inline(pairs))


def values_at_positions(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    positions: Sequence,
    n_buckets: int = 64,
) -> DataFrame:
    """Values at 0-based sorted positions per group, exactly.

    `positions` are functions of the group's count column `n` giving a position. Values
    are first collapsed to (group, value, count), so heavily repeated values cost one
    row. Running counts are computed inside value-range buckets (from approximate group
    quantiles) plus bucket offsets, so no window holds a whole group. Nulls and NaN are
    skipped. Output: group_cols, n, v0, v1, ... in the order of positions.
    """
    g = list(group_cols)
    data = long_df.where(F.col(value).isNotNull() & ~F.isnan(value))
    counts = data.groupBy(*g, value).agg(F.count(F.lit(1)).alias("_c"))
    cuts = [i / n_buckets for i in range(1, n_buckets)]
    bounds = data.groupBy(*g).agg(F.percentile_approx(value, cuts, 1000).alias("_bounds"))
    keyed = (
        counts.join(bounds, g, "inner") if g else counts.join(F.broadcast(bounds), how="cross")
    ).withColumn("_b", F.size(F.filter("_bounds", lambda b: b < F.col(value)))).drop("_bounds")
    bucket_tot = keyed.groupBy(*g, "_b").agg(F.sum("_c").alias("_bc"))
    wb = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bucket_tot = bucket_tot.withColumn("_off", F.coalesce(F.sum("_bc").over(wb), F.lit(0)))
    totals = bucket_tot.groupBy(*g).agg(F.sum("_bc").alias("n"))
    wv = Window.partitionBy(*g, "_b").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = keyed.withColumn("_before", F.coalesce(F.sum("_c").over(wv), F.lit(0))).join(
        bucket_tot.select(*g, "_b", "_off"), [*g, "_b"], "inner"
    )
    ranked = ranked.withColumn("_start", F.col("_off") + F.col("_before")).withColumn("_end", F.col("_start") + F.col("_c") - 1)
    ranked = ranked.join(totals, g, "inner") if g else ranked.join(F.broadcast(totals), how="cross")
    pos_cols = [fn(F.col("n")) for fn in positions]
    covers = [(F.col("_start") <= pc) & (F.col("_end") >= pc) for pc in pos_cols]
    any_cover = covers[0]
    for c in covers[1:]:
        any_cover = any_cover | c
    picked = ranked.where(any_cover)
    res = picked.groupBy(*g, "n").agg(*[F.max(F.when(c, F.col(value))).alias(f"v{i}") for i, c in enumerate(covers)])
    return res


def exact_quantiles(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value: str,
    probs: Sequence[float],
    n_buckets: int = 64,
) -> DataFrame:
    """Exact quantiles per group, linear interpolation at 0-based position (n - 1) p.

    Output: group_cols, n and q0, q1, ... in probs order.
    """
    positions = []
    for p in probs:
        positions.append(lambda n, p=p: F.floor((n - 1).cast("double") * F.lit(float(p))))
        positions.append(lambda n, p=p: F.ceil((n - 1).cast("double") * F.lit(float(p))))
    res = values_at_positions(long_df, group_cols, value, positions, n_buckets)
    out = [F.col(c) for c in group_cols] + [F.col("n")]
    for qi, p in enumerate(probs):
        pos = (F.col("n") - 1).cast("double") * F.lit(float(p))
        frac = pos - F.floor(pos)
        lo, hi = F.col(f"v{2 * qi}"), F.col(f"v{2 * qi + 1}")
        out.append((lo + (hi - lo) * frac).alias(f"q{qi}"))
    return res.select(*out)


def order_statistic(df: DataFrame, value: str, m: int) -> float | None:
    """The m-th smallest (1-based) non-null value, exactly."""
    row = values_at_positions(df.select(value), [], value, [lambda n: F.lit(m - 1)]).collect()
    return row[0]["v0"] if row else None


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """n, min, exact median, max, mean, sample variance and deviation per column."""
    long_df = unpivot(df, [], cols).withColumn("value", finite_or_null("value"))
    med = exact_quantiles(long_df, ["column"], "value", [0.5]).select("column", F.col("q0").alias("median"))
    basic = long_df.groupBy("column").agg(
        F.count("value").alias("n"),
        F.min("value").alias("minimum"),
        F.max("value").alias("maximum"),
        F.avg("value").alias("mean"),
        F.var_samp("value").alias("variance"),
        F.stddev_samp("value").alias("std"),
    )
    res = basic.join(med, "column", "left")
    var_ok = F.col("n") >= 2
    return res.select(
        "column",
        "n",
        "minimum",
        "median",
        "maximum",
        "mean",
        F.when(var_ok, F.col("variance")).alias("variance"),
        F.when(var_ok, F.col("std")).alias("std"),
    )


def value_range(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float | None, float | None]]:
    """(min, max) of each column over finite values: one aggregate, two numbers per column."""
    row = df.agg(
        *[F.min(finite_or_null(c)).alias(f"lo_{i}") for i, c in enumerate(cols)],
        *[F.max(finite_or_null(c)).alias(f"hi_{i}") for i, c in enumerate(cols)],
    ).collect()[0]
    return {c: (row[f"lo_{i}"], row[f"hi_{i}"]) for i, c in enumerate(cols)}


def bin_edges(lo: float, hi: float, bins: int) -> tuple[float, float]:
    """The histogram range; a single value is widened by 0.5 on each side."""
    return (lo - 0.5, hi + 0.5) if lo == hi else (lo, hi)


def histogram(df: DataFrame, value: str, bins: int = 20) -> DataFrame:
    """Equal-width counts over min..max of the non-null values, empty bins included."""
    vals = df.select(finite_or_null(F.col(value).cast("double")).alias("v")).where(F.col("v").isNotNull())
    lo, hi = value_range(vals, ["v"])["v"]
    spark = df.sparkSession
    if lo is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    counts = vals.groupBy(equal_width_bin(F.col("v"), F.lit(lo), F.lit(hi), bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("count")
    )
    a, b = bin_edges(lo, hi, bins)
    width = (b - a) / bins
    grid = spark.range(1, bins + 1).select(
        F.col("id").cast("int").alias("bin"),
        (F.lit(a) + F.lit(width) * (F.col("id") - 1)).alias("lower"),
        F.when(F.col("id") == bins, F.lit(b)).otherwise(F.lit(a) + F.lit(width) * F.col("id")).alias("upper"),
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")
    )


def box_stats(long_df: DataFrame, group_cols: Sequence[str], value: str = "value") -> DataFrame:
    """Quartiles, 1.5 IQR whisker ends and outlier counts per group."""
    g = list(group_cols)
    q = exact_quantiles(long_df, g, value, [0.25, 0.5, 0.75]).select(
        *g, "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    fences = q.select(*g, (F.col("q1") - 1.5 * F.col("iqr")).alias("_lo"), (F.col("q3") + 1.5 * F.col("iqr")).alias("_hi"))
    data = long_df.where(F.col(value).isNotNull()).join(fences, g, "inner")
    v = F.col(value)
    ends = data.groupBy(*g).agg(
        F.min(F.when(v >= F.col("_lo"), v)).alias("whisker_low"),
        F.max(F.when(v <= F.col("_hi"), v)).alias("whisker_high"),
    )
    res = q.join(ends, g, "inner")
    outl = data.join(ends, g, "inner").groupBy(*g).agg(
        F.count(F.when((v < F.col("whisker_low")) | (v > F.col("whisker_high")), 1)).alias("n_outliers")
    )
    return res.join(outl, g, "inner").select(*g, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")


def _pair_sums(x: np.ndarray) -> np.ndarray:
    """For every column pair (a, b), over the rows that have both: n, mean of a, squared deviations of a, cross product."""
    m = x.shape[1]
    out = np.zeros((4, m, m))
    for j in range(m):
        part = x[~np.isnan(x[:, j])]
        known = ~np.isnan(part)
        n = known.sum(axis=0)
        least = np.where(n > 0, np.fmin.reduce(part, axis=0, initial=np.inf), 0.0)  # a constant column has no deviation at all
        d = np.where(known, part - least, 0.0)
        mean = d.sum(axis=0) / np.maximum(n, 1)
        d = np.where(known, d - mean, 0.0)
        out[:, :, j] = n, least + mean, (d * d).sum(axis=0), d.T @ d[:, j]
    out[3] = np.triu(out[3]) + np.triu(out[3], 1).T
    return out


def _merged_pairs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sums of two blocks together, by the update of Chan, Golub and LeVeque."""
    n, delta = a[0] + b[0], b[1] - a[1]
    share = a[0] * b[0] / np.maximum(n, 1)
    return np.stack([n, a[1] + delta * b[0] / np.maximum(n, 1), a[2] + b[2] + delta * delta * share, a[3] + b[3] + delta * delta.T * share])


def correlations(df: DataFrame, cols: Sequence[str], key: str, block: Column) -> DataFrame:
    """Pearson r on pairwise-complete rows for every ordered column pair, per key.

    NaN and infinities count as missing. r is null when fewer than two rows or a
    zero deviation. A task sums up the rows of a key that share a `block`.
    """
    cols = list(cols)
    names = [(a, b) for a in cols for b in cols]

    def sums(rows: pa.Table) -> pa.Table:
        x = np.column_stack([rows[c].to_numpy() for c in cols])
        return pa.table({key: rows[key].slice(0, 1), "sums": [_pair_sums(x).ravel().tolist()]})

    def pearson(blocks: pa.Table) -> pa.Table:
        n, _, squares, cross = reduce(_merged_pairs, (np.reshape(s, (4, len(cols), len(cols))) for s in blocks["sums"].to_pylist()))
        scale = np.sqrt(squares) * np.sqrt(squares.T)
        r = np.clip(cross / np.where(scale > 0, scale, 1.0), -1.0, 1.0)
        np.fill_diagonal(r, 1.0)
        keys = pa.chunked_array([blocks[key].slice(0, 1).combine_chunks()] * len(names))
        values = pa.array(r.ravel(), mask=((n < 2) | (scale == 0)).ravel())
        return pa.table({key: keys, "col_a": [a for a, _ in names], "col_b": [b for _, b in names], "n": n.ravel().astype(np.int64), "r": values})

    kind = dict(df.dtypes)[key]
    clean = df.select(key, block.alias("_blk"), *[finite_or_null(c).cast("double").alias(c) for c in cols])
    parts = clean.groupBy(key, "_blk").applyInArrow(sums, f"{key} {kind}, sums array<double>")
    return parts.groupBy(key).applyInArrow(pearson, f"{key} {kind}, col_a string, col_b string, n long, r double")


def covariance_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Sample covariance (divisor n - 1) for every ordered pair of columns."""
    cols = list(cols)
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    wide = df.agg(*[F.covar_samp(F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")).alias(f"c_{i}_{j}") for i, j in pairs])
    entries = []
    for i, j in pairs:
        entries.append(F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), F.col(f"c_{i}_{j}").alias("covariance")))
        if i != j:
            entries.append(F.struct(F.lit(cols[j]).alias("col_a"), F.lit(cols[i]).alias("col_b"), F.col(f"c_{i}_{j}").alias("covariance")))
    return wide.select(F.inline(F.array(*entries)))


def pair_density(df: DataFrame, cols: Sequence[str], bins: int = 10) -> DataFrame:
    """Row counts on an equal-width grid for every column pair (col_a before col_b)."""
    cols = list(cols)
    rng = value_range(df, cols)
    binned = df.select(
        *[
            F.when(F.col(c).isNotNull(), equal_width_bin(F.col(c).cast("double"), F.lit(rng[c][0]), F.lit(rng[c][1]), bins)).alias(f"b{i}")
            for i, c in enumerate(cols)
        ]
    )
    pairs = [
        F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"), F.col(f"b{i}").alias("bin_a"), F.col(f"b{j}").alias("bin_b"))
        for i in range(len(cols))
        for j in range(i + 1, len(cols))
    ]
    long_df = binned.select(F.inline(F.array(*pairs))).where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
    return long_df.groupBy("col_a", "col_b", "bin_a", "bin_b").agg(F.count(F.lit(1)).alias("n"))


def regression_metrics(df: DataFrame, actual: str, predicted: str, by: Sequence[str] = ()) -> DataFrame:
    """n, r2 = 1 - SSE/SST (SST about the group's own mean), RMSE and MAE per group."""
    d = df.where(F.col(actual).isNotNull() & F.col(predicted).isNotNull())
    err = F.col(actual) - F.col(predicted)
    res = d.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(actual).alias("_vp"),
        F.avg(F.abs(err)).alias("mae"),
    )
    sst = F.col("_vp") * F.col("n")
    return res.select(
        *by,
        "n",
        F.when(sst > 0, 1 - F.col("_sse") / sst).alias("r2"),
        F.sqrt(F.col("_sse") / F.col("n")).alias("rmse"),
        "mae",
    )


def class_counts(df: DataFrame, label: str) -> DataFrame:
    """Rows per label and their share of labelled rows."""
    counts = df.where(F.col(label).isNotNull()).groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).collect()[0][0] or 0
    return counts.select(F.col(label).alias("label"), "n", (F.col("n") / F.lit(float(max(total, 1)))).alias("share"))
