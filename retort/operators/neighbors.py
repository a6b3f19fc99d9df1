"""Exact nearest neighbours, pair distances and kernel-width selection on block pairs.

Rows of both sides are put into blocks; every pair of blocks that meets is one cogrouped
task that computes its distances in NumPy and reduces them on the spot (top-k per query,
or running sums). Only those reductions leave the task, so memory per task is bounded by
the block size, and the only pairs ever written are the k neighbours (or, for the explicit
pair table, the pairs asked for). Neighbour searches put rows that lie close together into
one block and leave out the blocks that are too far away to matter.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retort.functions.columns import features_array
from retort.operators.metric_cells import MetricCells, searchable
from retort.session import materialize

BLOCK_ROWS = 2048
_CHUNK_CELLS = 4_000_000  # query rows x train rows x dims per NumPy chunk
VARIANCE_ROWS = 16384
_TILE = 256  # rows of either side whose kernel values fit a processor's cache
_SQUARINGS = 5
_SEARCHES = 8  # masked searches that run side by side


def _blocks(n: int, block_rows: int) -> int:
    return max(1, math.ceil(n / block_rows))


def _replicate(df: DataFrame, id_col: str, own: int, other: int, own_name: str, other_name: str) -> DataFrame:
    """Give each row its own block and one copy per block of the other side.

    Columns are re-aliased so two replicas of one plan can be cogrouped unambiguously.
    """
    df = df.select(*[F.col(c).alias(c) for c in df.columns])
    return df.withColumn(own_name, F.pmod(F.xxhash64(F.col(id_col)), F.lit(own)).cast("int")).withColumn(
        other_name, F.explode(F.sequence(F.lit(0), F.lit(other - 1)))
    )


def _pair_distance(a: np.ndarray, b: np.ndarray, metric: str, scale: np.ndarray | None = None) -> np.ndarray:
    """Distances between all rows of a and b, by explicit differences (exact zeros for copies)."""
    out = np.empty((a.shape[0], b.shape[0]))
    p = max(a.shape[1], 1)
    step = max(1, _CHUNK_CELLS // max(1, b.shape[0] * p))
    for s in range(0, a.shape[0], step):
        d = a[s : s + step, None, :] - b[None, :, :]
        if scale is not None:
            d = d / scale
        if metric == "cityblock":
            out[s : s + step] = np.abs(d).sum(axis=2)
        else:
            sq = (d * d).sum(axis=2)
            out[s : s + step] = sq if metric == "sqeuclidean" else np.sqrt(sq)
    return out


def _tile_distance(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows: by differences for few features, else by a matrix product."""
    if a.shape[1] < 8:
        return _pair_distance(a, b, "sqeuclidean")
    return np.maximum((a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None] - 2.0 * (a @ b.T), 0.0)


def _stack(series: pd.Series, p: int) -> np.ndarray:
    if len(series) == 0:
        return np.zeros((0, p))
    return np.vstack([np.asarray(v, dtype=np.float64) for v in series])


def _prepare(df: DataFrame, id_col: str, cols: Sequence[str] | str) -> DataFrame:
    x = F.col(cols).cast("array<double>") if isinstance(cols, str) else features_array(cols)
    return df.select(F.col(id_col).cast("long").alias("_id"), x.alias("_x"))


def _gram_top(a, b, banned, qi, ti, k, top_of):
    """Top-k by BLAS distances, re-scored with explicit differences.

    Gram-matrix distances carry rounding, so every train row up to the k-th distance and a
    margin above that rounding is scored again: exact copies stay at distance 0, and of rows at
    equal distance none is lost before ties go to the smaller id.
    """
    sq = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2.0 * (a @ b.T)
    sq[banned] = np.inf
    margin = 1e-9 * (1.0 + (a * a).sum(1).max(initial=0.0) + (b * b).sum(1).max(initial=0.0))
    kth = np.partition(sq, min(k, len(ti)) - 1, axis=1)[:, min(k, len(ti)) - 1]
    rows, near = np.nonzero((sq <= kth[:, None] + margin) & ~banned)
    d = np.full((len(qi), len(ti)), np.inf)
    step = max(1, _CHUNK_CELLS // max(1, a.shape[1]))
    for s in range(0, len(rows), step):
        r, c = rows[s : s + step], near[s : s + step]
        diff = a[r] - b[c]
        d[r, c] = np.sqrt((diff * diff).sum(axis=1))
    return top_of(d, qi, ti, 0)


def _meet(queries: DataFrame, cells: MetricCells, part_rows: int, search, schema: str) -> DataFrame:
    """`search` over every part of the cells and the queries sent to it, `part_rows` queries at a time."""
    place = ["_cell", "_part"]
    turns = queries.groupBy(*place).agg(F.ceil(F.count("*") / part_rows).cast("int").alias("_turns"))
    asking = queries.join(turns, place).withColumn("_turn", F.pmod(F.xxhash64("_id", F.lit(1)), F.col("_turns")).cast("int"))
    turns = turns.select(*[F.col(c).alias(c) for c in turns.columns])  # its own column ids, for the cogroup
    held = cells.rows.join(turns, place).withColumn("_turn", F.explode(F.sequence(F.lit(0), F.col("_turns") - 1)))
    return asking.groupBy(*place, "_turn").cogroup(held.groupBy(*place, "_turn")).applyInPandas(search, schema)


def _search_cells(q: DataFrame, cells: MetricCells, k: int, part_rows: int, search, schema: str, with_min_positive: bool) -> DataFrame:
    """Candidates of every query: first from the part it lies in, then from all parts within reach of those."""
    spark = q.sparkSession
    q = materialize(spark, cells.home(q), "queries")
    near = materialize(spark, _meet(q, cells, part_rows, search, schema), "near")
    reach = F.when(F.count("*") >= k, F.max("distance")).otherwise(float("inf"))
    if with_min_positive:
        reach = F.greatest(reach, F.min("min_positive"))
    asking = q.join(near.groupBy(F.col("query_id").alias("_id")).agg(reach.alias("_reach")), "_id", "left").fillna(float("inf"), "_reach")

    def within(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = search(left, right)
        return found[found["distance"] <= found["query_id"].map(left.groupby("_id")["_reach"].max())]

    return near.unionByName(_meet(cells.within_reach(asking), cells, part_rows, within, schema))


def _masked_searches(queries: DataFrame, train: DataFrame, q_id: str, t_id: str, cols: Sequence[str] | str, masks: Sequence[Sequence[int]], **options) -> DataFrame:
    """The neighbours of every model, each searched in cells of its own features and written."""

    def one(model: int) -> DataFrame:
        used = [F.get(cols, F.lit(i)) if isinstance(cols, str) else F.col(cols[i]) for i in masks[model]]
        cut = lambda df: df.withColumn("_used", F.array(*[c.cast("double") for c in used]))
        found = knn_join(cut(queries), cut(train), q_id, t_id, "_used", **options)
        return materialize(queries.sparkSession, found.select(F.lit(model).cast("int").alias("model_id"), "*"), "neighbours")

    with ThreadPoolExecutor(_SEARCHES) as pool:
        return reduce(DataFrame.unionByName, pool.map(one, range(len(masks))))


def knn_join(
    queries: DataFrame,
    train: DataFrame,
    q_id: str,
    t_id: str,
    cols: Sequence[str] | str,
    k: int,
    exclude_self: bool = True,
    with_min_positive: bool = False,
    block_rows: int = BLOCK_ROWS,
    group: str | None = None,
    masks: Sequence[Sequence[int]] | None = None,
) -> DataFrame:
    """Exact k nearest train rows per query by Euclidean distance, ties to the smaller train id.

    Output: query_id, rank (1..k), train_id, distance [, min_positive: the query's least
    positive distance to any train row]. A query never matches its own id when exclude_self,
    nor a train row of its own `group` (e.g. its fold) when group is given. With `masks`
    (one list of feature positions per model) every model finds its own neighbours and a
    model_id column is added.

    A train table of more than `block_rows` rows is put into cells, anew for every model; a query
    visits only those that can hold one of its neighbours. Rows with a missing or infinite feature
    have no neighbours and are none.
    """
    q = _prepare(queries, q_id, cols)
    t = _prepare(train, t_id, cols)
    if group is not None:
        q = q.join(queries.select(F.col(q_id).cast("long").alias("_id"), F.col(group).alias("_g")), "_id")
        t = t.join(train.select(F.col(t_id).cast("long").alias("_id"), F.col(group).alias("_g")), "_id")
    else:
        q, t = q.withColumn("_g", F.lit(0)), t.withColumn("_g", F.lit(1))
    mask_mat = None
    if masks is not None:
        p_all = len(cols) if not isinstance(cols, str) else max(max(m) for m in masks) + 1
        mask_mat = np.zeros((p_all, len(masks)))
        for mi, m in enumerate(masks):
            mask_mat[list(m), mi] = 1.0
    else:
        q, t = searchable(q), searchable(t)
    n_t = t.count()
    if masks is not None and n_t > block_rows:
        return _masked_searches(queries, train, q_id, t_id, cols, masks, k=k, exclude_self=exclude_self, with_min_positive=with_min_positive, block_rows=block_rows, group=group)

    def top_of(d, qi, ti, model):
        pos = np.where((d > 0) & np.isfinite(d), d, np.inf).min(axis=1)
        kk = min(k, len(ti))
        order_t = np.argsort(ti, kind="stable")
        ds = d[:, order_t]
        idx = np.argsort(ds, axis=1, kind="stable")[:, :kk]
        dist = np.take_along_axis(ds, idx, axis=1)
        tid = ti[order_t][idx]
        keep = np.isfinite(dist)
        rows_q = np.repeat(qi, kk).reshape(len(qi), kk)
        return pd.DataFrame(
            {
                "model_id": np.full(int(keep.sum()), model, dtype=np.int32),
                "query_id": rows_q[keep],
                "train_id": tid[keep],
                "distance": dist[keep],
                "min_positive": np.repeat(pos, kk).reshape(len(qi), kk)[keep],
            }
        )

    def cell(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if len(left) == 0 or len(right) == 0:
            return pd.DataFrame({"model_id": [], "query_id": [], "train_id": [], "distance": [], "min_positive": []})
        a = _stack(left["_x"], 0)
        b = _stack(right["_x"], a.shape[1])
        qi = left["_id"].to_numpy(np.int64)
        ti = right["_id"].to_numpy(np.int64)
        banned = np.zeros((len(qi), len(ti)), dtype=bool)
        if exclude_self:
            banned |= qi[:, None] == ti[None, :]
        if group is not None:
            banned |= left["_g"].to_numpy()[:, None] == right["_g"].to_numpy()[None, :]
        if mask_mat is None:
            if a.shape[1] >= 8 and len(ti) > 4 * k and not with_min_positive:
                return _gram_top(a, b, banned, qi, ti, k, top_of)
            d = _pair_distance(a, b, "euclidean")
            d[banned] = np.inf
            return top_of(d, qi, ti, 0)
        outs = []
        for mi in range(mask_mat.shape[1]):
            used = mask_mat[:, mi] > 0
            d = _pair_distance(a[:, used], b[:, used], "euclidean")
            d[banned] = np.inf
            outs.append(top_of(d, qi, ti, mi))
        return pd.concat(outs, ignore_index=True)

    schema = "model_id int, query_id long, train_id long, distance double, min_positive double"
    if n_t > block_rows:
        cand = _search_cells(q, MetricCells(t, n_t, block_rows), k, block_rows, cell, schema, with_min_positive)
    else:
        bq, bt = _blocks(q.count(), block_rows), _blocks(n_t, block_rows)
        qr = _replicate(q, "_id", bq, bt, "_qb", "_tb")
        tr = _replicate(t, "_id", bt, bq, "_tb", "_qb")
        cand = qr.groupBy("_qb", "_tb").cogroup(tr.groupBy("_qb", "_tb")).applyInPandas(cell, schema)
    w = Window.partitionBy("model_id", "query_id").orderBy("distance", "train_id")
    top = cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    cols_out = (["model_id"] if masks is not None else []) + ["query_id", "rank", "train_id", "distance"]
    if with_min_positive:
        mp = cand.groupBy("model_id", "query_id").agg(F.min("min_positive").alias("min_positive"))
        mp = mp.withColumn("min_positive", F.when(F.col("min_positive") < float("inf"), F.col("min_positive")))
        return top.drop("min_positive").join(mp, ["model_id", "query_id"], "left").select(*cols_out, "min_positive")
    return top.select(*cols_out)


def pair_table(df: DataFrame, id_col: str, cols: Sequence[str], metric: str = "euclidean", scale: Sequence[float] | None = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Every ordered pair (left_id, right_id, distance), self pairs included."""
    x = _prepare(df, id_col, cols)
    n = x.count()
    b = _blocks(n, block_rows)
    left = _replicate(x, "_id", b, b, "_qb", "_tb")
    right = _replicate(x, "_id", b, b, "_tb", "_qb")
    sc = None if scale is None else np.asarray(scale, dtype=np.float64)

    def cell(l: pd.DataFrame, r: pd.DataFrame) -> pd.DataFrame:
        if len(l) == 0 or len(r) == 0:
            return pd.DataFrame({"left_id": [], "right_id": [], "distance": []})
        a = _stack(l["_x"], 0)
        bb = _stack(r["_x"], a.shape[1])
        d = _pair_distance(a, bb, "euclidean" if metric == "seuclidean" else metric, sc)
        li = np.repeat(l["_id"].to_numpy(np.int64), len(r))
        ri = np.tile(r["_id"].to_numpy(np.int64), len(l))
        return pd.DataFrame({"left_id": li, "right_id": ri, "distance": d.ravel()})

    return left.groupBy("_qb", "_tb").cogroup(right.groupBy("_qb", "_tb")).applyInPandas(
        cell, "left_id long, right_id long, distance double"
    )


def _kernel_sums(d2: np.ndarray, gammas: np.ndarray) -> np.ndarray:
    """Count, mean and squared deviations of exp(-gamma d2) for every gamma.

    A width that is twice one just computed takes the square of its values, at most
    `_SQUARINGS` times in a row, as each doubles the rounding error.
    """
    out, known, kv = np.empty((len(gammas), 3)), None, None
    for i in np.argsort(gammas, kind="stable"):
        if known is not None and gammas[i] == 2 * known and turns < _SQUARINGS:
            np.multiply(kv, kv, out=kv)
            turns += 1
        else:
            kv, turns = np.exp(-gammas[i] * d2), 0
        known = gammas[i]
        mean = kv.mean()
        off = kv - mean
        out[i] = kv.size, mean, np.dot(off, off)
    return out


def _merged(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sums of two sets of pairs together, by the update of Chan, Golub and LeVeque."""
    n, delta = a[:, 0] + b[:, 0], b[:, 1] - a[:, 1]
    return np.stack([n, a[:, 1] + delta * b[:, 0] / n, a[:, 2] + b[:, 2] + delta * delta * a[:, 0] * b[:, 0] / n], axis=1)


def kernel_variance(df: DataFrame, id_col: str, cols: Sequence[str], gammas: Sequence[float], block_rows: int | None = None) -> list[float]:
    """Population variance of exp(-gamma d^2) over all ordered pairs, for every gamma.

    Two blocks meet once, as distances are the same both ways. Blocks grow with the table up to
    `VARIANCE_ROWS` rows, so that rows are copied a few times only; a task compares them in
    small tiles. Each pair of blocks returns one line of sums per gamma.
    """
    x = _prepare(df, id_col, cols)
    n = x.count()
    b = _blocks(n, block_rows or min(VARIANCE_ROWS, max(BLOCK_ROWS, n // 16)))
    own = F.pmod(F.xxhash64("_id"), F.lit(b)).cast("int")
    placed = x.withColumn("_b", own).withColumn("_o", F.explode(F.sequence(F.lit(0), F.lit(b - 1))))
    placed = placed.select(F.least("_b", "_o").alias("_low"), F.greatest("_b", "_o").alias("_high"), "_b", "_x")
    g = np.asarray(gammas, dtype=np.float64)

    def cell(rows: pd.DataFrame) -> pd.DataFrame:
        low, high = rows["_low"].iloc[0], rows["_high"].iloc[0]
        left, right = rows.loc[rows["_b"] == low, "_x"], rows.loc[rows["_b"] == high, "_x"]
        if len(left) == 0 or len(right) == 0:
            return pd.DataFrame({"gi": [], "n": [], "mean": [], "m2": []})
        left = _stack(left, 0)
        right = left if low == high else _stack(right, 0)
        total = None
        for s in range(0, len(left), _TILE):
            for t in range(0, len(right), _TILE):
                sums = _kernel_sums(_tile_distance(left[s : s + _TILE], right[t : t + _TILE]).ravel(), g)
                total = sums if total is None else _merged(total, sums)
        total[:, [0, 2]] *= 1 if low == high else 2  # every pair of rows in both orders
        return pd.DataFrame({"gi": np.arange(len(g)), "n": total[:, 0], "mean": total[:, 1], "m2": total[:, 2]})

    parts = materialize(df.sparkSession, placed.groupBy("_low", "_high").applyInPandas(cell, "gi int, n double, mean double, m2 double"), "kernel-sums")
    means = parts.groupBy("gi").agg((F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("all"))
    off = F.col("mean") - F.col("all")
    found = parts.join(F.broadcast(means), "gi").groupBy("gi").agg((F.sum(F.col("m2") + F.col("n") * off * off) / F.sum("n")).alias("v"))
    by = {r["gi"]: r["v"] for r in found.collect()}
    return [by.get(i, float("nan")) for i in range(len(g))]


GAMMAS = [2.0**j for j in range(-20, 11)]


def choose_gamma(variances: Sequence[float]) -> int:
    best, bi = -np.inf, 0
    for i, v in enumerate(variances):
        if v > best:
            best, bi = v, i
    return bi


def k3n_error(df: DataFrame, id_col: str, space1: str, space2: str, k: int = 10) -> DataFrame:
    """Neighbour-preservation error between two representations of the same rows."""
    base = df.select(F.col(id_col).cast("long").alias("_id"), F.col(space1).cast("array<double>").alias("s1"), F.col(space2).cast("array<double>").alias("s2"))

    def direction(src: str, dst: str) -> DataFrame:
        nn_src = knn_join(base, base, "_id", "_id", src, k)
        nn_dst = knn_join(base, base, "_id", "_id", dst, k, with_min_positive=True)
        minpos = nn_dst.select("query_id", "min_positive").distinct()
        q = base.select(F.col("_id").alias("query_id"), F.col(dst).alias("_qv"))
        t = base.select(F.col("_id").alias("train_id"), F.col(dst).alias("_tv"))
        a = nn_src.join(q, "query_id").join(t, "train_id")
        diff = F.zip_with("_qv", "_tv", lambda u, v: (u - v) * (u - v))
        a = a.withColumn("d", F.sqrt(F.aggregate(diff, F.lit(0.0), lambda s, v: s + v))).join(minpos, "query_id", "left")
        fix = lambda c: F.when(F.col(c) == 0, F.col("min_positive")).otherwise(F.col(c))
        a = a.withColumn("a", fix("d"))
        wa = Window.partitionBy("query_id").orderBy("a", "train_id")
        a = a.withColumn("rank", F.row_number().over(wa)).select("query_id", "rank", "a")
        b = nn_dst.withColumn("b", fix("distance")).select("query_id", "rank", "b")
        e = a.join(b, ["query_id", "rank"]).groupBy("query_id").agg(F.avg((F.col("a") - F.col("b")) / F.col("b")).alias("e"))
        return e.agg(F.avg("e").alias("err"))

    e12 = direction("s1", "s2").collect()[0]["err"]
    e21 = direction("s2", "s1").collect()[0]["err"]
    spark = df.sparkSession
    total = None if e12 is None or e21 is None else e12 + e21
    return spark.createDataFrame([(e12, e21, total)], "error_12 double, error_21 double, k3n double")
