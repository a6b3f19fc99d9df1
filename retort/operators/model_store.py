"""Saving and reloading fitted models as Parquet tables (no pickles)."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import SparkSession

from retort.operators.linear import LinearSet


def save_linear(spark: SparkSession, model: LinearSet, path: str, **meta) -> str:
    """One row per (k, feature) slope plus one intercept row per k; metadata as JSON."""
    rows = []
    for k, (b0, b) in enumerate(zip(model.intercepts, model.slopes), start=1):
        rows.append((k, "__intercept__", -1, float(b0)))
        rows += [(k, f, j, float(v)) for j, (f, v) in enumerate(zip(model.features, b))]
    df = spark.createDataFrame(rows, "k int, feature string, position int, value double")
    info = json.dumps({**model.meta, **meta})
    df.coalesce(1).write.mode("overwrite").option("comment", info).parquet(f"{path}/coefficients")
    spark.createDataFrame([(info,)], "meta string").coalesce(1).write.mode("overwrite").json(f"{path}/meta")
    return path


def load_linear(spark: SparkSession, path: str) -> tuple[LinearSet, dict]:
    rows = spark.read.parquet(f"{path}/coefficients").collect()
    meta = json.loads(spark.read.json(f"{path}/meta").collect()[0]["meta"])
    ks = sorted({r["k"] for r in rows})
    feats = sorted({(r["position"], r["feature"]) for r in rows if r["position"] >= 0})
    names = [f for _, f in feats]
    intercepts, slopes = [], []
    for k in ks:
        kr = [r for r in rows if r["k"] == k]
        intercepts.append([r["value"] for r in kr if r["position"] < 0][0])
        b = np.zeros(len(names))
        for r in kr:
            if r["position"] >= 0:
                b[r["position"]] = r["value"]
        slopes.append(b)
    return LinearSet(names, intercepts, slopes, meta), meta
