"""Numerical rank by tall-skinny QR: R factors per Arrow batch, merged in a two-level tree."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retort.operators.linalg import rank_from_r_factor


def _r_rows(r: np.ndarray, group: int) -> pd.DataFrame:
    return pd.DataFrame({"g": np.full(r.shape[0], group, dtype=np.int32), "row": [list(map(float, x)) for x in r]})


def r_factor(df: DataFrame, cols: Sequence[str], means: np.ndarray, stds: np.ndarray, fan_in: int = 32) -> np.ndarray:
    """The R factor of the standardized matrix (rows complete in cols)."""
    cols = list(cols)
    p = len(cols)
    n_parts = max(1, df.rdd.getNumPartitions())
    groups = max(1, n_parts // fan_in)
    scale = np.where(stds > 0, stds, 1.0)

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ctx = TaskContext.get()
        gid = (ctx.partitionId() if ctx else 0) % groups
        acc = None
        for pdf in batches:
            z = (pdf[cols].to_numpy(dtype=np.float64) - means) / scale
            block = z if acc is None else np.vstack([acc, z])
            acc = np.linalg.qr(block, mode="r")
        if acc is not None:
            yield _r_rows(acc, gid)

    def merge(pdf: pd.DataFrame) -> pd.DataFrame:
        stacked = np.vstack([np.asarray(r, dtype=np.float64) for r in pdf["row"]])
        return _r_rows(np.linalg.qr(stacked, mode="r"), int(pdf["g"].iloc[0]))

    data = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).na.drop()
    partial = data.mapInPandas(local, "g int, row array<double>")
    merged = partial.groupBy("g").applyInPandas(merge, "g int, row array<double>").collect()
    if not merged:
        return np.zeros((0, p))
    stacked = np.vstack([np.asarray(r["row"], dtype=np.float64) for r in merged])
    return np.linalg.qr(stacked, mode="r")


def numerical_rank(df: DataFrame, cols: Sequence[str], means: np.ndarray, stds: np.ndarray, n_rows: float) -> int:
    return rank_from_r_factor(r_factor(df, cols, means, stds), n_rows)
