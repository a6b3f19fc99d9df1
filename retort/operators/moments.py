"""Keyed first and second moments, computed per Arrow batch and summed by Spark.

Each batch emits its row count, column sums and upper-triangle cross products
(of values minus a fixed shift, for numerical stability) as long rows
`(keys..., i, j, v)`. A `groupBy(keys, i, j).sum` merges them with map-side
combining, so the shuffle carries at most partitions x keys x m(m+1)/2 rows and the
driver receives keys x m(m+1)/2 numbers, independent of the row count.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Count, shifted sums and shifted cross products of m columns."""

    n: float
    s: np.ndarray  # sum of (x - shift)
    S: np.ndarray  # sum of (x - shift)(x - shift)'
    shift: np.ndarray

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(self.n + other.n, self.s + other.s, self.S + other.S, self.shift)

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(self.n - other.n, self.s - other.s, self.S - other.S, self.shift)

    @property
    def mean(self) -> np.ndarray:
        return self.shift + self.s / self.n

    @property
    def centered(self) -> np.ndarray:
        """Sum of (x - mean)(x - mean)' over the rows."""
        return self.S - np.outer(self.s, self.s) / self.n

    @property
    def std(self) -> np.ndarray:
        """Sample deviations (divisor n - 1)."""
        return np.sqrt(np.maximum(np.diag(self.centered), 0.0) / (self.n - 1))

    def sub(self, idx: Sequence[int]) -> "Moments":
        ix = np.asarray(idx)
        return Moments(self.n, self.s[ix], self.S[np.ix_(ix, ix)], self.shift[ix])

    @staticmethod
    def zero(m: int, shift: np.ndarray | None = None) -> "Moments":
        return Moments(0.0, np.zeros(m), np.zeros((m, m)), np.zeros(m) if shift is None else shift)


def _batch_moments(keys: list[str], cols: list[str], shift: np.ndarray):
    m = len(cols)
    iu, ju = np.triu_indices(m)

    def emit(pdf: pd.DataFrame) -> pd.DataFrame:
        x = pdf[cols].to_numpy(dtype=np.float64) - shift
        cross = x.T @ x
        s = x.sum(axis=0)
        i = np.concatenate([[-1], np.full(m, -1), iu])
        j = np.concatenate([[-1], np.arange(m), ju])
        v = np.concatenate([[float(len(x))], s, cross[iu, ju]])
        out = pd.DataFrame({"i": i.astype(np.int32), "j": j.astype(np.int32), "v": v})
        for k in keys:
            out.insert(0, k, pdf[k].iloc[0])
        return out

    def fn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if len(pdf) == 0:
                continue
            if keys:
                parts = [emit(g) for _, g in pdf.groupby(keys, sort=False, dropna=False)]
                yield pd.concat(parts, ignore_index=True)
            else:
                yield emit(pdf)

    return fn


def cross_moments(
    df: DataFrame,
    cols: Sequence[str],
    keys: Sequence[str] = (),
    shift: Sequence[float] | None = None,
) -> dict[tuple, Moments]:
    """Moments of `cols` per distinct value of `keys`, rows with a null in cols skipped.

    Returns {key tuple: Moments}; the unkeyed result is under the key ().
    """
    cols, keys = list(cols), list(keys)
    m = len(cols)
    sh = np.zeros(m) if shift is None else np.asarray(shift, dtype=np.float64)
    data = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).na.drop(subset=cols)
    key_fields = [f.simpleString() for f in data.schema.fields if f.name in keys]
    schema = ", ".join([*[f"`{k}` {t.split(':', 1)[1]}" for k, t in zip(keys, key_fields)], "i int", "j int", "v double"])
    partial = data.mapInPandas(_batch_moments(keys, cols, sh), schema)
    rows = partial.groupBy(*keys, "i", "j").agg(F.sum("v").alias("v")).collect()
    out: dict[tuple, Moments] = {}
    for r in rows:
        key = tuple(r[k] for k in keys)
        mo = out.get(key)
        if mo is None:
            mo = out[key] = Moments.zero(m, sh)
        i, j, v = r["i"], r["j"], r["v"]
        if i == -1 and j == -1:
            mo.n = v
        elif i == -1:
            mo.s[j] = v
        else:
            mo.S[i, j] = v
            mo.S[j, i] = v
    return out


def column_means(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Means of cols over complete rows: the shift that keeps cross products well conditioned."""
    data = df.na.drop(subset=list(cols))
    row = data.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).collect()[0]
    return np.array([0.0 if row[f"m{i}"] is None else row[f"m{i}"] for i in range(len(cols))])


def moments_frame(df: DataFrame, cols: Sequence[str], keys: Sequence[str], shift: Sequence[float] | None = None) -> DataFrame:
    """Keyed moments as a DataFrame (keys..., moments) that stays distributed.

    A row holds the count, sums and upper-triangle cross products that one Arrow batch has for a
    key; `moments_from_pandas` adds them up. For many keys (units, submodels) the per-key models
    are then fitted on executors by a grouped Arrow stage instead of on the driver.
    """
    cols, keys = list(cols), list(keys)
    sh = np.zeros(len(cols)) if shift is None else np.asarray(shift, dtype=np.float64)
    upper = np.triu_indices(len(cols))
    data = df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]).na.drop(subset=cols)
    types = dict(data.dtypes)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values = pdf[cols].to_numpy(dtype=np.float64) - sh
            rows = []
            for key, at in pdf.groupby(keys, sort=False).indices.items():
                x = values[at]
                rows.append((*key, np.concatenate([[len(x)], x.sum(axis=0), (x.T @ x)[upper]])))
            yield pd.DataFrame(rows, columns=[*keys, "moments"])

    return data.mapInPandas(partial, ", ".join([*[f"`{k}` {types[k]}" for k in keys], "moments array<double>"]))


def moments_from_pandas(pdf: pd.DataFrame, m: int, shift: np.ndarray) -> Moments:
    total = np.sum(np.vstack(pdf["moments"].to_numpy()), axis=0)
    S = np.zeros((m, m))
    S[np.triu_indices(m)] = total[m + 1:]
    return Moments(total[0], total[1:m + 1], S + np.triu(S, 1).T, shift.copy())
