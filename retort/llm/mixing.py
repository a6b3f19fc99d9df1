"""Mixing sources to target weights by weighted fair queueing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retort.llm.columns import free_name, words_of
from retort.llm.numbering import with_row_number
from retort.session import materialize
from retort.sources.tables import read_table


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Adds `target` to one row per source (source, source_size: words).

    Sources in code-point order, null last, take the weights in turn and share the total of all
    sizes. No target exceeds `most` times its source; what that frees is shared out again by
    weight. So a target is the lesser of its limit and weight x level, where the level is the
    highest reached when the sources run into their limits one after the other.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    limit = (F.lit(most) * F.col("source_size")).cast("double")
    rows = sizes.withColumn("weight", F.get(F.lit([float(w) for w in weights]), turn)).withColumn("limit", limit)
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    rest = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(by_limit), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(by_limit), F.lit(0.0))
    rows = rows.withColumn("level", rest / sharing)
    return rows.select("source", "source_size", F.least("limit", F.col("weight") * F.max("level").over(everything)).alias("target"))


def _mix(rows: DataFrame, weights: Sequence[int], most: int, seed: int) -> DataFrame:
    """The mix of `rows` (row: unique number, doc_id, source, size), with `finish`: the times of the copies that enter."""
    spark = rows.sparkSession
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    rows = materialize(spark, rows.select("row", "doc_id", "source", "size", order.alias("order"), F.shiftrightunsigned(order, 52).alias("part")), "sizes")

    # running totals: within a part of the queue, plus all parts before it
    parts = rows.groupBy("source", "part").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0)))
    targets = source_targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    parts = parts.alias("p").join(targets.alias("t"), F.expr("p.source <=> t.source")).select("p.source", "part", "before", "source_size", "target")
    queue = Window.partitionBy("r.source", "r.part").orderBy("order", "doc_id", "size", "row").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.alias("r").join(parts.alias("p"), F.expr("r.source <=> p.source AND r.part = p.part")).select(
        "row", "order", "doc_id", "size", "source_size", "target", (F.col("before") + F.sum("size").over(queue)).alias("reached"))
    times = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda turn: (turn * F.col("source_size") + F.col("reached")) / F.col("target"))
    rows = materialize(spark, rows.withColumn("finish", F.when(F.col("size") > 0, times).otherwise(F.array().cast("array<double>"))), "queue")

    # all copies in one line by finish time, cut before the first that no longer fits the budget
    place = ["time", "order", "row"]
    line = rows.select(F.explode("finish").alias("time"), "order", "row", "size").repartitionByRange(*place)
    line = materialize(spark, line.withColumn("range", F.spark_partition_id()), "line")
    ranges = line.groupBy("range").agg(F.sum("size").alias("words")).withColumn("filled", F.sum("words").over(Window.orderBy("range")))
    budget = rows.agg(F.sum("size").alias("budget"))
    full = ranges.join(budget, F.col("filled") > F.col("budget")).orderBy("range").limit(1)
    last = line.join(F.broadcast(full), "range").withColumn("filled", F.col("filled") - F.col("words") + F.sum("size").over(Window.orderBy(*place)))
    cut = last.where("filled > budget").agg(F.min(F.struct(*place)).alias("cut")).first()["cut"]
    if cut is None:
        return rows
    end = F.struct(*[F.lit(cut[c]).alias(c) for c in place])
    return rows.withColumn("finish", F.filter("finish", lambda time: F.struct(time.alias("time"), "order", "row") < end))


def _sized(docs: DataFrame, row: Column) -> DataFrame:
    return docs.select(row.alias("row"), "doc_id", F.col("source").cast("string").alias("source"), F.size(words_of(F.col("text"))).cast("long").alias("size"))


def mix_sources(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """How often each document (doc_id, text, source) enters the mix.

    Returns per row doc_id, size (words), source_size, target (words, its source's), copies (0 to
    `most`) and taken (size x copies). Documents queue within their source in an order shuffled by
    a hash of doc_id, up to `most` times over. A copy's virtual finish time is its source's words
    up to its end divided by the source's target; copies enter by that time until the next one
    would exceed the total budget (the sum of all sizes). The same table and seed give the same mix. A
    null or blank text has size 0 and does not enter; an empty table gives an empty result.
    """
    copies = F.size("finish")
    return _mix(_sized(docs, F.monotonically_increasing_id()), weights, most, seed).select(
        "doc_id", "size", "source_size", "target", copies.alias("copies"), (F.col("size") * copies).alias("taken"))


def mixed_documents(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3, seed: int = 0, stored: bool = False) -> DataFrame:
    """The documents of the mix, each row as often as it enters, sorted by finish time.

    Any stretch of the result holds the sources in about their target shares, and the copies of a
    document lie far apart. Rows are told apart by their place, so ids may be null or repeated. With
    `stored`, `docs` is a Parquet table just as it was read, and needs no copy for that.
    """
    row, time = free_name(docs, "_row"), free_name(docs, "_time")
    rows = with_row_number(docs, row, stored)
    mix = _mix(_sized(rows, F.col(row)), weights, most, seed).select(F.col("row").alias(row), F.explode("finish").alias(time))
    return rows.join(mix, row).repartitionByRange(time, row).sortWithinPartitions(time, row).select(*[F.col(f"`{c}`") for c in docs.columns])


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The share of every document in a mix of all sources with weights 1, 2 and 3 in turn."""
    return mix_sources(read_table(spark, folder, "documents")).drop("copies")
