"""Connected components of a link table, without gathering links or components in one place."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retort.session import materialize

LINK_SCHEMA = "src long, dst long"


def union_find(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Group the ends of the links; returns every node that is not its group's smallest, and that smallest."""
    nodes, ends = np.unique(np.concatenate([src, dst]), return_inverse=True)
    parent = list(range(len(nodes)))

    def root(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    half = len(src)
    for a, b in zip(ends[:half].tolist(), ends[half:].tolist()):
        a, b = root(a), root(b)
        if a != b:
            parent[max(a, b)] = min(a, b)
    roots = np.fromiter(map(root, range(len(nodes))), np.int64, len(nodes))
    inner = np.flatnonzero(roots != np.arange(len(nodes)))
    return nodes[inner], nodes[roots[inner]]


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        src, dst = union_find(batch.column(0).to_numpy(), batch.column(1).to_numpy())
        yield pa.record_batch([pa.array(src), pa.array(dst)], names=["src", "dst"])


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in `links` (src, dst: long); component is the smallest id reachable.

    Union-find inside the tasks first leaves at most one link per node and batch. The trees of
    different tasks then grow together in rounds: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours too, until only stars around the smallest ids
    remain. Both steps need a minimum per node and one join, so a node with very many links is
    pre-aggregated and its rows can be split over tasks. An empty table gives an empty result.
    """
    spark = links.sparkSession
    links = links.where("src <> dst").mapInArrow(_forest, LINK_SCHEMA)
    before = None
    while True:
        links = materialize(spark, links, "links")
        total = links.agg(F.count("*"), F.sum(F.hash("src", "dst").cast("long"))).first()
        if total == before or not total[0]:
            return links.select(F.col("src").alias("id"), F.col("dst").alias("component")).unionByName(
                links.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct()
            )
        before = total
        both = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
        larger = both.where("dst > src").join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        larger = larger.where("src <> dst").distinct()
        least = larger.groupBy("src").agg(F.min("dst").alias("low"))
        smaller = larger.join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        links = smaller.where("src <> dst").unionByName(least.select("src", F.col("low").alias("dst"))).distinct()
