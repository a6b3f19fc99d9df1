"""Finding benchmark items inside training documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retort.llm.columns import let, words_of
from retort.session import materialize
from retort.sources.tables import read_table


def _shingles(words: Column, size: int) -> Column:
    """Hashes of all runs of `size` words; a shorter text is one run, an empty one has none."""
    runs = F.transform(F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0))), lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, size)]))
    return F.when(F.size(words) >= size, runs).when(F.size(words) > 0, F.array(F.xxhash64(F.array_join(words, " ")))).otherwise(
        F.array().cast("array<long>"))


def _with_shingles(rows: DataFrame, size: int) -> DataFrame:
    return rows.withColumn("shingles", let(words_of(F.lower("text")), lambda words: _shingles(words, size))).drop("text")


def contaminated(docs: DataFrame, benchmark: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it contains.

    An item is contained if at least `percent` hundredths of its distinct `size`-word shingles
    occur in the document, however long that is; case does not count. Returns doc_id, item_id,
    shared and item_shingles, one row per pair.

    Search: items fall into partitions by size. A partition's sketch holds each item's shingles
    of least hash, all of them in small items and 16 to 64 in larger ones, so that a contained
    item fails to show a quarter of its sketch less than once in a million. Documents are looked
    up shingle by shingle, without a sketch of their own, which would thin out with their length.
    The pairs found are then decided on all shingles. A null or blank text on either side
    matches nothing; an item shorter than a shingle matches only documents that consist of it.
    Rows that repeat an id count as one, with the best match of any of them.
    """
    spark = docs.sparkSession
    items = _with_shingles(benchmark.select("item_id", "text"), size).withColumn("shingles", F.array_distinct("shingles"))
    items = materialize(spark, items.where(F.size("shingles") > 0), "items")
    n = F.size("shingles")
    places = F.when(n <= 64, 16).when(n <= 1024, 32).otherwise(64)
    sketch = items.select("item_id", F.slice(F.array_sort("shingles"), F.lit(1), places).alias("sketch"))
    sketch = sketch.select("item_id", F.size("sketch").alias("places"), F.explode("sketch").alias("shingle"))
    sketch = materialize(spark, sketch, "sketch")  # its true size decides how it is joined
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    seen = _with_shingles(texts, size).select("doc_id", F.explode_outer("shingles").alias("shingle"))
    found = seen.join(sketch, "shingle").groupBy("doc_id", "item_id", "places").agg(F.count_distinct("shingle").alias("hits"))
    found = materialize(spark, found.where("4 * hits >= places").select("doc_id", "item_id").distinct(), "found")

    suspects = texts.join(found.select("doc_id").distinct().hint("merge"), "doc_id", "left_semi")
    suspects = _with_shingles(suspects, size).withColumnRenamed("shingles", "all")
    shared = F.size(F.array_intersect("shingles", "all"))
    pairs = suspects.join(found, "doc_id").join(items, "item_id").select("doc_id", "item_id", shared.alias("shared"), n.alias("item_shingles"))
    return pairs.where(100 * F.col("shared") >= percent * F.col("item_shingles")).groupBy("doc_id", "item_id").agg(
        F.max("shared").alias("shared"), F.max("item_shingles").alias("item_shingles"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, percent: int = 80) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns."""
    leaks = contaminated(docs, benchmark, percent).select(F.col("doc_id").alias("_leak")).distinct()
    return docs.join(leaks, docs["doc_id"] == leaks["_leak"], "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
