"""Fitted linear models as small coefficient sets, and scoring them in Spark.

A model is an intercept and slopes in raw units per (model keys, k). Unkeyed
models score as one projection; keyed ones (fold, unit, submodel) join a small
coefficient table on their keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retort.functions.columns import dot, features_array, linear_form
from retort.operators.linalg import Standardized, min_norm_lstsq, pcr, pls1, to_raw, standardize_moments
from retort.operators.moments import Moments, column_means, cross_moments

# Coefficient tables up to this many numbers are broadcast; larger ones are shuffle-joined.
BROADCAST_COEFS = 4_000_000


@dataclass
class LinearSet:
    """Raw-unit intercepts and slopes for component counts k = 1..len(intercepts)."""

    features: list[str]
    intercepts: list[float]
    slopes: list[np.ndarray]
    meta: dict = field(default_factory=dict)

    def predict_k(self, df: DataFrame, id_cols: Sequence[str], name: str = "predicted") -> DataFrame:
        """One row per (id, k) with the k-component prediction."""
        preds = F.array(*[linear_form(self.features, b, b0) for b0, b in zip(self.intercepts, self.slopes)])
        return df.select(*id_cols, F.posexplode(preds).alias("_k", name)).select(
            *id_cols, (F.col("_k") + 1).cast("int").alias("k"), name
        )

    def predict_at(self, df: DataFrame, k: int, name: str = "predicted") -> DataFrame:
        b0, b = self.intercepts[k - 1], self.slopes[k - 1]
        return df.withColumn(name, linear_form(self.features, b, b0))

    def expr_at(self, k: int):
        return linear_form(self.features, self.slopes[k - 1], self.intercepts[k - 1])


def fit_moments(df: DataFrame, features: Sequence[str], target: str, keys: Sequence[str] = ()) -> dict[tuple, Moments]:
    cols = [*features, target]
    shift = column_means(df, cols)
    return cross_moments(df, cols, keys, shift)


def pls_set(st: Standardized, features: Sequence[str], max_k: int) -> LinearSet:
    B = pls1(st.ZZ, st.Zy, max_k)
    raws = [to_raw(st, b) for b in B]
    return LinearSet(list(features), [r[0] for r in raws], [r[1] for r in raws])


def pcr_set(st: Standardized, features: Sequence[str], max_k: int) -> LinearSet:
    raws = [to_raw(st, pcr(st.ZZ, st.Zy, k)) for k in range(1, max_k + 1)]
    return LinearSet(list(features), [r[0] for r in raws], [r[1] for r in raws])


def ols_set(st: Standardized, features: Sequence[str]) -> tuple[LinearSet, np.ndarray]:
    b = min_norm_lstsq(st.ZZ, st.Zy)
    b0, slopes = to_raw(st, b)
    return LinearSet(list(features), [b0], [slopes]), b


def fit_linear(kind: str, m: Moments, features: Sequence[str], max_k: int) -> LinearSet:
    st = standardize_moments(m, len(features))
    if kind == "pls":
        return pls_set(st, features, max_k)
    if kind == "pcr":
        return pcr_set(st, features, max_k)
    raise ValueError(f"unknown linear model {kind!r}")


def coefficient_table(spark: SparkSession, key_names: Sequence[str], key_types: Sequence[T.DataType], entries: list[tuple[tuple, LinearSet]]) -> DataFrame:
    """Rows (keys..., k, b0, b) for keyed model sets."""
    rows = []
    for key, ls in entries:
        for k, (b0, b) in enumerate(zip(ls.intercepts, ls.slopes), start=1):
            rows.append((*key, k, float(b0), [float(v) for v in b]))
    schema = T.StructType(
        [T.StructField(n, t) for n, t in zip(key_names, key_types)]
        + [T.StructField("k", T.IntegerType()), T.StructField("b0", T.DoubleType()), T.StructField("b", T.ArrayType(T.DoubleType()))]
    )
    return spark.createDataFrame(rows, schema)


def score_keyed(df: DataFrame, id_cols: Sequence[str], features: Sequence[str], keys: Sequence[str], coefs: DataFrame, n_coefs: int, name: str = "predicted") -> DataFrame:
    """Join rows to their model set on keys and score every k: one row per (id, keys, k)."""
    table = F.broadcast(coefs) if n_coefs <= BROADCAST_COEFS else coefs
    data = df.select(*id_cols, *[k for k in keys if k not in id_cols], features_array(features).alias("_x"))
    joined = data.join(table, list(keys), "inner")
    return joined.select(*id_cols, *[k for k in keys if k not in id_cols], "k", (F.col("b0") + dot(F.col("_x"), F.col("b"))).alias(name))
