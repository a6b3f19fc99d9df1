"""Near-duplicate documents: SuperMinHash signatures, banding, verification, grouping."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retort.llm.columns import free_name
from retort.llm.components import LINK_SCHEMA, connected_components, union_find
from retort.llm.numbering import with_row_number
from retort.llm.shingles import mix, shingle_sets, slices
from retort.llm.superminhash import bands, signatures
from retort.session import materialize
from retort.sources.tables import read_table

BANDS, BAND_ROWS = 20, 4
CELL_SETS, CELL_SHINGLES = 512, 1_000_000


def _fingerprints(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            values, counts = shingle_sets(part.column("text"), size)
            total = np.zeros((2, len(values) + 1), np.uint64)
            for i in range(2):
                np.cumsum(mix(values + np.uint64(i + 1)), out=total[i, 1:])
            ends = np.cumsum(counts)
            keys = (total[:, ends] - total[:, ends - counts]).view(np.int64)
            buckets = bands(signatures(values, counts, BANDS * BAND_ROWS), BAND_ROWS)
            yield pa.record_batch(
                [part.column("doc_id"), pa.array(counts, pa.int64()), pa.array(keys[0]), pa.array(keys[1]),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1) * BANDS, pa.int32()), pa.array(buckets.ravel()))],
                names=["doc_id", "n_shingles", "key_a", "key_b", "bands"],
            )
    return run


def _verified_pairs(size: int, percent: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "src_text")):
            (a, n), (b, m) = (shingle_sets(part.column(c), size) for c in ("src_text", "dst_text"))
            a, b = np.split(a, np.cumsum(n)[:-1]), np.split(b, np.cumsum(m)[:-1])
            both = np.array([len(np.intersect1d(x, y, assume_unique=True)) for x, y in zip(a, b)], np.int64)
            linked = pa.array(100 * both >= percent * (n + m - both))
            yield pa.record_batch([part.column(c).filter(linked) for c in ("src", "dst")], names=["src", "dst"])
    return run


def _linked_in_cell(size: int, percent: int):
    """All links between the sets of one cell, from a matrix product over the shingles they share."""
    def run(cell: pa.Table) -> pa.Table:
        ids = cell.column("doc_id").to_numpy()
        values, counts = shingle_sets(cell.column("text").combine_chunks(), size)
        _, column, seen = np.unique(values, return_inverse=True, return_counts=True)
        shared = seen[column] > 1
        _, column = np.unique(column[shared], return_inverse=True)
        row = np.repeat(np.arange(len(ids)), counts)[shared]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        both = np.zeros((len(ids), len(ids)), np.float32)
        for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
            a, b = np.searchsorted(column, (at, at + 4096))
            has = np.zeros((len(ids), 4096), np.float32)
            has[row[a:b], column[a:b] - at] = 1
            both += has @ has.T
        group = cell.column("component").to_numpy()
        linked = (100 * both >= percent * (counts[:, None] + counts[None] - both)) & (group[:, None] < group[None])
        a, b = np.nonzero(linked)
        src, dst = union_find(ids[a], ids[b])
        return pa.table({"src": src, "dst": dst})
    return run


def _links(docs: DataFrame, sets: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between different shingle sets (doc_id, n_shingles, bands), enough to connect all that belong together."""
    spark = docs.sparkSession
    places = sets.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    full = places.groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("total"), F.sum(F.xxhash64("doc_id").cast("decimal(20,0)")).alias("who")
    ).where("n > 1")
    full = full.groupBy("n", "total", "who").agg(F.min("bucket").alias("bucket"))  # bands often bring the same sets together
    places = materialize(spark, places.join(full.drop("who"), "bucket"), "buckets")

    # a set that meets many others stands in the middle of its group: compare the rest with it first
    standing = places.groupBy("doc_id").agg(F.sum("n").alias("standing"))
    centre = places.join(standing, "doc_id").groupBy("bucket").agg(F.max(F.struct("standing", "doc_id"))["doc_id"].alias("dst"))
    pairs = places.join(centre, "bucket").where("doc_id <> dst").select(F.col("doc_id").alias("src"), "dst").distinct()
    wanted = places.select("doc_id").distinct().hint("merge")  # grows with the input: the same join at every size
    texts = materialize(spark, docs.join(wanted, "doc_id", "left_semi"), "candidates")
    pairs = pairs.join(texts.toDF("src", "src_text"), "src").join(texts.toDF("dst", "dst_text"), "dst")
    first = materialize(spark, pairs.mapInArrow(_verified_pairs(size, percent), LINK_SCHEMA), "links")

    # buckets that still hold several groups: every set against every other, in cells of bounded size
    places = places.where("n > 2").join(connected_components(first).withColumnRenamed("id", "doc_id"), "doc_id", "left")
    places = places.withColumn("component", F.coalesce("component", "doc_id"))
    mixed = places.groupBy("bucket").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
    blocks = F.ceil(F.greatest(F.col("n") / CELL_SETS, F.col("total") / CELL_SHINGLES)).cast("int")
    cells = (
        places.join(mixed, "bucket", "left_semi")
        .withColumn("block", F.pmod(F.xxhash64("doc_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("bucket", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "doc_id", "component")
    )
    rest = cells.join(texts, "doc_id").groupBy("bucket", "low", "high").applyInArrow(_linked_in_cell(size, percent), LINK_SCHEMA)
    return first.unionByName(rest)


def near_duplicates(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Group documents (doc_id: integer, text) whose sets of `size`-word shingles are alike.

    Two documents are linked if their shingle sets have a Jaccard similarity of at least
    `percent` hundredths; A-Z count as a-z. Returns one row per row of `docs`: doc_id,
    n_shingles, component_id (smallest doc_id reachable over links) and kept (doc_id is
    component_id).

    Equal sets are merged first, so a group of copies costs one comparison however large it is.
    Signatures only propose pairs; full sets decide. A text shorter than a shingle counts as one
    shingle. A null or blank text links with nothing. Rows that repeat a doc_id stand for one
    document with all their texts. Rows without a doc_id join a group only by an equal set.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    prints = materialize(spark, docs.mapInArrow(
        _fingerprints(size), "doc_id long, n_shingles long, key_a long, key_b long, bands array<long>"), "fingerprints")
    sets = prints.where("n_shingles > 0").groupBy("key_a", "key_b").agg(
        F.min("doc_id").alias("first"), F.min_by("bands", "doc_id").alias("bands"), F.max("n_shingles").alias("n_shingles"))
    alike = _links(docs, sets.where("first is not null").select(F.col("first").alias("doc_id"), "n_shingles", "bands"), size, percent)
    groups = connected_components(alike).withColumnRenamed("id", "first")
    sets = sets.join(groups, "first", "left").select("key_a", "key_b", F.coalesce("component", "first").alias("component"))
    return prints.drop("bands").join(sets, ["key_a", "key_b"], "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    ).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def keep_one_of_each_group(docs: DataFrame, percent: int = 80, stored: bool = False) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest doc_id stays, whole.

    Only texts decide: rows without a doc_id, or with the same one, are documents of their own. A
    null or blank text has no copies and stays. An empty table stays empty. With `stored`, `docs` is a
    Parquet table just as it was read, and needs no copy to tell its rows apart.
    """
    row = free_name(docs, "_row")
    rows = with_row_number(docs, row, stored)
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), percent).select(F.col("doc_id").alias(row), F.col("component_id").alias("group"))
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(row).alias("row"))
    kept = groups.join(rows.select(row, place.alias("place")), row).groupBy("group").agg(F.min("place")["row"].alias(row))
    return rows.join(kept, row, "left_semi").drop(row)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their five-word shingles."""
    return near_duplicates(read_table(spark, folder, "documents"), percent=85)
