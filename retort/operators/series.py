"""Count-based windows over many time series at once.

A series is cut into blocks of consecutive positions; every window is partitioned
by (series, block), and blocks carry a halo of the previous block's last rows when
a window looks back. A very long series therefore never lands in one task, and
running totals are completed with per-block offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retort.operators.rank import rank_within

BLOCK = 65536


def positions(df: DataFrame, series: str, order: str, name: str = "pos", block: int = BLOCK, size: str | None = None) -> DataFrame:
    """0-based position of each row in its series by `order` (unique within the series), and the
    number of rows of the series as column `size`, if that is named."""
    return rank_within(df, F.floor(F.col(order) / F.lit(block)), [F.col(order)], [series], name, size)


def block_of(pos: str, block: int = BLOCK) -> Column:
    return F.floor(F.col(pos) / F.lit(block)).cast("long")


def with_halo(df: DataFrame, pos: str, halo: int, block: int) -> DataFrame:
    """Rows get their block; the last `halo` rows of a block are copied into the next one."""
    b = block_of(pos, block)
    native = df.withColumn("_blk", b).withColumn("_halo", F.lit(False))
    if halo <= 0:
        return native
    tail = df.where(F.col(pos) % F.lit(block) >= F.lit(block - halo)).withColumn("_blk", b + 1).withColumn("_halo", F.lit(True))
    return native.unionByName(tail)


def lag_columns(df: DataFrame, series: str, pos: str, cols: Sequence[str], lags: Sequence[int], block: int = BLOCK, name=lambda c, L: f"{c}_lag_{L}") -> DataFrame:
    """Add col_lag_L = value L positions earlier in the series (null before the start)."""
    max_lag = max(lags) if lags else 0
    if max_lag == 0:
        return df
    halo = with_halo(df, pos, max_lag, block)
    w = Window.partitionBy(series, "_blk").orderBy(pos)
    out = halo.select("*", *[F.lag(c, L).over(w).alias(name(c, L)) for c in cols for L in lags])
    # a lag that reaches before the halo belongs to a position < 0 of the series
    return out.where(~F.col("_halo")).drop("_blk", "_halo")


def lag_features(df: DataFrame, series: str, pos: str, cols: Sequence[str], max_lag: int = 30, step: int = 3, block: int = BLOCK) -> DataFrame:
    """Lagged copies at step, 2 step, ... <= max_lag; the first max_lag rows of a series go."""
    if max_lag <= 0 or step <= 0:
        return df
    lags = list(range(step, max_lag + 1, step))
    out = lag_columns(df, series, pos, cols, lags, block)
    return out.where(F.col(pos) >= max_lag)


def measured_flag(df: DataFrame, series: str, pos: str, y: str, keep_first: bool = True, block: int = BLOCK) -> DataFrame:
    """Add `measured`: y non-null and different from the previous row's y (null differs)."""
    lagged = lag_columns(df, series, pos, [y], [1], block, name=lambda c, L: "_prev_y")
    flag = F.col(y).isNotNull() & (F.col("_prev_y").isNull() | (F.col(y) != F.col("_prev_y")))
    if not keep_first:
        flag = flag & (F.col(pos) > 0)
    return lagged.withColumn("measured", flag).drop("_prev_y")


def running_count(df: DataFrame, series: str, pos: str, flag: str, name: str, block: int = BLOCK) -> DataFrame:
    """Number of flagged rows at or before each position of its series."""
    keyed = df.withColumn("_blk", F.floor(F.col(pos) / F.lit(block)).cast("long"))
    per_block = keyed.groupBy(series, "_blk").agg(F.count(F.when(F.col(flag), 1)).alias("_bc"))
    wb = Window.partitionBy(series).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.withColumn("_off", F.coalesce(F.sum("_bc").over(wb), F.lit(0))).drop("_bc")
    w = Window.partitionBy(series, "_blk").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    inner = keyed.withColumn("_in", F.count(F.when(F.col(flag), 1)).over(w))
    return inner.join(offsets, [series, "_blk"], "inner").withColumn(name, (F.col("_off") + F.col("_in")).cast("long")).drop("_blk", "_off", "_in")


def versions(df: DataFrame, series: str, pos: str, flag: str, delay: int, name: str = "version", block: int = BLOCK) -> DataFrame:
    """Measured values usable at each position: those measured at s <= pos - delay - 1."""
    counted = running_count(df, series, pos, flag, "_cum", block)
    shifted = counted.select(F.col(series).alias("_s"), (F.col(pos) + F.lit(delay + 1)).alias("_p"), F.col("_cum").alias("_usable"))
    out = counted.join(shifted, (F.col(series) == F.col("_s")) & (F.col(pos) == F.col("_p")), "left")
    return out.withColumn(name, F.coalesce(F.col("_usable"), F.lit(0)).cast("long")).drop("_s", "_p", "_usable", "_cum")


def fill_forward(df: DataFrame, series: str, pos: str, value: str, initial: float = 0.0, block: int = BLOCK) -> DataFrame:
    """A null or NaN value takes the last earlier valid one in its series, else `initial`."""
    valid = F.when(~F.isnan(F.col(value)), F.col(value))
    keyed = df.withColumn("_v", valid).withColumn("_blk", F.floor(F.col(pos) / F.lit(block)).cast("long"))
    last_in_block = keyed.where(F.col("_v").isNotNull()).groupBy(series, "_blk").agg(F.max_by("_v", pos).alias("_last"))
    wb = Window.partitionBy(series).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_in_block.withColumn("_carry", F.last("_last", ignorenulls=True).over(wb)).select(series, "_blk", "_carry")
    w = Window.partitionBy(series, "_blk").orderBy(pos).rowsBetween(Window.unboundedPreceding, 0)
    inner = keyed.withColumn("_ff", F.last("_v", ignorenulls=True).over(w))
    joined = inner.join(carry, [series, "_blk"], "left")
    filled = F.coalesce(F.col("_ff"), F.col("_carry"), F.lit(float(initial)))
    return joined.withColumn(value, filled).drop("_v", "_blk", "_ff", "_carry")


def newest(df: DataFrame, series: str, order: str, n: int, block: int = BLOCK) -> DataFrame:
    """Per series, the n rows with the greatest `order` value."""
    counts = df.groupBy(series).agg(F.count(F.lit(1)).alias("_n"))
    ranked = rank_within(df, F.floor(F.col(order) / F.lit(block)), [F.col(order)], [series], "_r").join(counts, series, "inner")
    return ranked.where(F.col("_r") >= F.col("_n") - n).drop("_r", "_n")
