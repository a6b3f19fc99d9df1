"""Column screening and row alignment for modelling tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retort.functions.columns import all_finite, finite_or_null, is_finite


def nonfinite_to_null(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """NaN, +inf and -inf become NULL in the given columns."""
    return df.select(*[finite_or_null(c).alias(c) if c in set(cols) else F.col(c) for c in df.columns])


def column_screen(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row per column: position (1-based), and min, max and n_nonzero of its finite values.

    Computed by a single aggregate over the training rows.
    """
    cols = list(cols)
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c)
        aggs += [
            F.min(finite_or_null(x)).alias(f"lo{i}"),
            F.max(finite_or_null(x)).alias(f"hi{i}"),
            F.count(F.when(is_finite(x) & (x != 0), 1)).alias(f"nz{i}"),
        ]
    wide = train.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column"),
                F.lit(i + 1).alias("position"),
                F.col(f"lo{i}").alias("minimum"),
                F.col(f"hi{i}").alias("maximum"),
                F.col(f"nz{i}").alias("n_nonzero"),
            )
            for i, c in enumerate(cols)
        ]
    )
    return wide.select(F.inline(entries))


def fit_columns(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Columns whose finite training values vary. A missing cell costs its row, never the column."""
    kept = column_screen(train, cols).where(F.col("minimum") < F.col("maximum"))
    return kept.select("column", F.col("position").cast("int"), "minimum", "maximum", F.col("n_nonzero").cast("long"))


def kept_list(screen: DataFrame) -> list[str]:
    """The kept column names in table order (at most one row per column reaches the driver)."""
    return [r["column"] for r in screen.orderBy("position").select("column").collect()]


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose given columns are all non-null and finite."""
    return df.where(all_finite(cols))


def align_to_training(df: DataFrame, id_col: str, kept: Sequence[str]) -> DataFrame:
    """New rows restricted to the training columns, incomplete rows dropped, as an id + map."""
    rows = complete_rows(df, kept)
    fmap = F.map_from_arrays(F.array(*[F.lit(c) for c in kept]), F.array(*[F.col(c).cast("double") for c in kept]))
    return rows.select(id_col, fmap.alias("features"))


def drop_constant_columns(train: DataFrame, cols: Sequence[str]) -> list[str]:
    """Columns whose training min differs from max (exact, order independent)."""
    if not cols:
        return []
    row = train.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)], *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)]).collect()[0]
    return [c for i, c in enumerate(cols) if row[f"lo{i}"] is not None and row[f"lo{i}"] < row[f"hi{i}"]]
