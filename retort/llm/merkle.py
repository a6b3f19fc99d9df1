"""A Merkle manifest of a dataset: proofs that a row belongs to it, from a tree stored at every second level.

Every row has a digest, its leaf. Leaves of one group (a source, say) form a tree in which each run
of 16 nodes becomes the digest of their digests, and the groups' roots form one more such tree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retort.llm.columns import let
from retort.llm.numbering import numbered
from retort.session import materialize

RUN = 16  # nodes that make one parent
STEP = 2  # only every second level is stored
SUBTREE = RUN**STEP


def digest(texts: Column) -> Column:
    """Lower-case hex SHA-256 of an array of strings, joined."""
    return F.sha2(F.array_join(texts, ""), 256)


def row_digest(*columns: str | Column) -> Column:
    """A leaf: the digest of all values, each as its length in bytes, a colon and the value, or `-` for null."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _levels(digests: Column, count: Column) -> Column:
    """All levels of an aligned subtree, from its stored digests up to the next stored level or the tree's root."""
    folds = sum(((count > RUN**i).cast("int") for i in range(STEP)), F.lit(0))
    parents = lambda nodes: F.transform(F.sequence(F.lit(1), F.size(nodes), F.lit(RUN)), lambda at: digest(F.slice(nodes, at, RUN)))
    return F.aggregate(F.array_repeat(F.lit(0), folds), F.array(digests), lambda levels, _: F.concat(levels, F.array(let(F.element_at(levels, -1), parents))))


def _store(nodes: DataFrame, path: str) -> DataFrame:
    """Write nodes (tree, position, count, digest, item) as aligned subtrees, one row each."""
    subtree = F.floor(F.col("position") / SUBTREE).alias("subtree")
    rows = nodes.groupBy("tree", subtree).agg(F.first("count").alias("count"), F.array_sort(F.collect_list(F.struct("position", "digest", "item"))).alias("nodes"))
    rows.write.parquet(path)
    return nodes.sparkSession.read.parquet(path)


def write_manifest(rows: DataFrame, folder: str, group: str = "source", order: str = "doc_id", leaf: str = "leaf", keep: Sequence[str] = ()) -> None:
    """Write the tree over `rows` to a new folder: one tree per value of `group`, leaves ascending by `order`.

    Only every second level is stored, as subtrees of at most 256 nodes, so no task or row grows
    with a group. A null group is a group of its own and comes first; groups are ordered bytewise.
    Rows that tie in `order` are ordered by their leaves, so equal tables give equal roots. The
    columns in `keep` are stored with the leaves. An empty table gives an empty manifest.
    """
    spark = rows.sparkSession
    leaves = materialize(spark, rows.select(F.col(group).alias("key"), F.col(order).alias("by"), F.col(leaf).alias("digest"), F.struct(order, *keep).alias("item")), "leaves")
    nodes = numbered(leaves, ["key"], ["by", "digest"]).select(F.col("group").alias("tree"), "position", F.col("group_size").alias("count"), "digest", "item")
    stored = []
    for kind in ("group", "root"):
        while True:
            path = f"{folder}/{len(stored)}"
            subtrees = _store(nodes, path)
            stored.append((len(stored), kind))
            top = F.element_at(_levels(F.col("nodes.digest"), F.col("count")), -1)[0]
            nodes = subtrees.select("tree", F.col("subtree").alias("position"), F.ceil(F.col("count") / SUBTREE).alias("count"), top.alias("digest"), F.lit(None).cast("long").alias("item"))
            if (subtrees.agg(F.max("count")).first()[0] or 0) <= SUBTREE:
                break
        if kind == "group":
            roots = numbered(nodes.select("tree", "digest"), [], ["tree"])
            nodes = roots.select(F.lit(0).alias("tree"), "position", F.col("group_size").alias("count"), "digest", F.col("tree").alias("item"))
    spark.createDataFrame(stored, "level int, kind string").coalesce(1).write.parquet(f"{folder}/contents")


def _siblings(place: Column, levels: Column) -> Column:
    """The other nodes of each run on the way up from a node of the lowest level."""
    def run(level: Column, height: Column) -> Column:
        at = F.floor(place / F.pow(F.lit(RUN), height)).cast("int")
        inside = at % RUN
        others = F.concat(F.slice(level, at - inside + 1, inside), F.slice(level, at + 2, RUN - 1 - inside))
        return F.struct(inside.alias("place"), others.alias("siblings"))
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), run)


def proofs(spark: SparkSession, folder: str) -> DataFrame:
    """A proof for every row of a manifest: its `item` (order column and kept columns), leaf, subroot, root and proof.

    `proof` lists the steps from the leaf to the root: the node's place in its run and the digests
    of the others. It is worked out from the top: the missing levels of each stored subtree are
    made again from its nodes, give their siblings and are dropped.
    """
    steps = "array<struct<place: int, siblings: array<string>>>"
    above = kind_above = None
    for level, kind in sorted(map(tuple, spark.read.parquet(f"{folder}/contents").collect()), reverse=True):
        subtrees = spark.read.parquet(f"{folder}/{level}")
        levels = _levels(F.col("nodes.digest"), F.col("count"))
        if above is None:
            subtrees = subtrees.select("*", F.element_at(levels, -1)[0].alias("root"), F.lit(None).cast("string").alias("subroot"), F.array().cast(steps).alias("rest"))
        else:
            if kind != kind_above:  # a node of the upper tree is the root of a group's tree
                above = above.select(F.col("item").alias("tree"), F.lit(0).alias("position"), "root", F.col("digest").alias("subroot"), "proof")
            subtrees = subtrees.join(above.select("tree", F.col("position").alias("subtree"), "root", "subroot", F.col("proof").alias("rest")), ["tree", "subtree"])
        own = let(levels, lambda all_levels: F.transform("nodes", lambda node: F.struct(node.alias("node"), _siblings(node["position"] % SUBTREE, all_levels).alias("steps"))))
        nodes = subtrees.select("tree", "root", "subroot", "rest", F.explode(own).alias("own"))
        above = nodes.select("tree", "root", "subroot", "own.node.*", F.concat("own.steps", "rest").alias("proof"))
        kind_above = kind
    return above.select("item", F.col("digest").alias("leaf"), "subroot", "root", "proof")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it differs from the manifest's if the row was changed."""
    return F.aggregate(proof, leaf, lambda node, step: digest(
        F.concat(F.slice(step["siblings"], F.lit(1), step["place"]), F.array(node), F.slice(step["siblings"], step["place"] + 1, F.lit(RUN)))))


def proof_digest(proof: Column) -> Column:
    """One digest of all siblings of a proof, from the leaf upwards."""
    return digest(F.flatten(F.transform(proof, lambda step: step["siblings"])))
