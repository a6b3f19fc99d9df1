"""Passages that documents share: repeated word k-mers, compacted into paths, removed after their first home."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retort.llm.shingles import mix, slices, windows, word_hashes
from retort.session import materialize
from retort.sources.tables import read_table

PART = 5  # words of an anchor


def _anchored(texts: pa.Array, size: int) -> tuple[np.ndarray, ...]:
    """Every window of `size` words: its row, first word, hash, and the anchor inside it.

    The anchor is the run of five words with the least hash. Equal windows have equal anchors,
    and neighbouring windows mostly share one, so anchors are far fewer than windows.
    """
    words, counts = word_hashes(texts)
    values, at = windows(words, counts, size)
    parts = np.zeros(len(words), np.uint64)
    found, places = windows(words, counts, PART)
    parts[places] = found
    least, offset = parts[at], np.zeros(len(at), np.int64)
    for j in range(1, size - PART + 1):
        here = parts[at + j]
        lower = here < least
        least, offset = np.where(lower, here, least), np.where(lower, j, offset)
    begins = np.cumsum(counts) - counts
    row = np.repeat(np.arange(len(counts)), np.maximum(counts - size + 1, 0))
    return row, at - begins[row], values.view(np.int64), at + offset - begins[row], least.view(np.int64)


def _prints(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A hash of each row's whole word sequence."""
    begins = np.cumsum(counts) - counts
    place = (np.arange(len(words)) - np.repeat(begins, counts)).astype(np.uint64)
    total = np.append(np.uint64(0), np.cumsum(mix(words + mix(place))))
    return mix(total[begins + counts] - total[begins]).view(np.int64)


def _sequences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (p for batch in batches for p in slices(batch, "text")):
        words, counts = word_hashes(part.column("text"))
        yield pa.record_batch([part.column("doc_id"), pa.array(counts.astype(np.int32)), pa.array(_prints(words, counts))], names=["doc_id", "words", "print"])


def _anchors(size: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            row, _, _, place, anchor = _anchored(part.column("text"), size)
            new = np.ones(len(row), bool)
            new[1:] = (row[1:] != row[:-1]) | (place[1:] != place[:-1])
            yield pa.record_batch([part.column("doc_id").take(pa.array(row[new])), pa.array(place[new].astype(np.int32)), pa.array(anchor[new])],
                                  names=["doc_id", "place", "anchor"])
    return run


def _stretches(size: int):
    """Neighbouring k-mers that share an anchor, as one row: a hash of them all, where they start, and the k-mers."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in slices(batch, "text")):
            row, at, kmer, place, _ = _anchored(part.column("text"), size)
            lists = part.column("places")
            owner = np.repeat(np.arange(part.num_rows), np.asarray(lists.value_lengths()))
            home = row << 32 | place
            keep = np.isin(home, owner << 32 | np.asarray(lists.flatten(), dtype=np.int64))
            row, at, kmer, home = row[keep], at[keep], kmer[keep], home[keep]
            starts = np.flatnonzero(np.append(True, home[1:] != home[:-1])[:len(home)])
            ends = np.append(starts, len(home)).astype(np.int32)
            step = (np.arange(len(home)) - np.repeat(starts, np.diff(ends))).astype(np.uint64)
            whole = np.add.reduceat(mix(kmer.view(np.uint64) + step), starts) if len(starts) else np.empty(0, np.uint64)
            yield pa.record_batch([pa.array(mix(whole).view(np.int64)), part.column("doc_id").take(pa.array(row[starts])), pa.array(at[starts].astype(np.int32)),
                                   pa.ListArray.from_arrays(pa.array(ends), pa.array(kmer))], names=["stretch", "doc_id", "at", "kmers"])
    return run


def whole_copies(docs: DataFrame, size: int = 13) -> DataFrame:
    """Documents of `size` words or more whose whole word sequence a smaller doc_id has: doc_id, words, source_id.

    An id with several different texts is not a copy.
    """
    prints = materialize(docs.sparkSession, docs.mapInArrow(_sequences, "doc_id long, words int, print long").where(F.col("words") >= size), "prints")
    first = prints.groupBy("print", "words").agg(F.min("doc_id").alias("source_id"))
    single = prints.groupBy("doc_id").agg(F.min("print").alias("print"), F.max("print").alias("other"), F.max("words").alias("words")).where("print = other")
    return single.join(first, ["print", "words"]).where("source_id < doc_id").select("doc_id", "words", "source_id")


def repeated_spans(docs: DataFrame, size: int = 13) -> DataFrame:
    """Passages of documents (doc_id, text) that also stand in a document with a smaller doc_id.

    Returns doc_id, start (first word), words, source_id and source_start, one row per path of
    repeated k-mers (runs of `size` words). K-mers are the edges of a De Bruijn graph. An edge
    leads to its first home: the smallest doc_id, and the first place there. Neighbouring edges
    whose homes are neighbours too form a path without a branch and are compacted into one span;
    so a span's two pairs of coordinates vouch for every word of it.

    A whole copy of an earlier document is one span and adds no edge, since the earlier document
    has them all. Elsewhere, only k-mers whose anchor occurs in several documents are looked at,
    which loses none. Those around one anchor travel as one stretch; equal stretches are reduced
    to their first home before their k-mers are compared, so a passage costs its k-mers once,
    however many documents have it. Null, empty and short texts have no k-mers. Documents without
    an id are left out; rows that repeat an id count as one document.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    copies = materialize(spark, whole_copies(docs, size), "copies")
    anchors = docs.mapInArrow(_anchors(size), "doc_id long, place int, anchor long").join(copies.select("doc_id"), "doc_id", "left_anti")
    shared = anchors.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    shared = materialize(spark, shared, "anchors").hint("merge")
    places = anchors.join(shared, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_list("place").alias("places"))
    places = materialize(spark, places, "places").hint("merge")

    stretches = docs.join(places, "doc_id").mapInArrow(_stretches(size), "stretch long, doc_id long, at int, kmers array<long>")
    stretches = materialize(spark, stretches, "stretches")
    distinct = stretches.groupBy("stretch").agg(F.min(F.struct("doc_id", "at", "kmers")).alias("home"), F.max("doc_id").alias("last"))
    edges = distinct.select("stretch", F.col("home.doc_id").alias("doc_id"), F.col("home.at").alias("at"), "last", F.posexplode("home.kmers").alias("step", "kmer"))
    edges = materialize(spark, edges, "edges")
    homes = edges.groupBy("kmer").agg(F.min(F.struct("doc_id", (F.col("at") + F.col("step")).alias("place"))).alias("home"), F.max("last").alias("last")).where("home.doc_id < last")
    homes = homes.select("kmer", F.col("home.doc_id").alias("source_id"), F.col("home.place").alias("source_at")).hint("merge")
    # k-mers of a stretch with one source and shift: what lies between the first and the last of them is equal too
    parts = edges.join(homes, "kmer").groupBy("stretch", "source_id", (F.col("source_at") - F.col("step")).alias("source_at")).agg(
        F.min("step").alias("first"), F.max("step").alias("final")).hint("merge")
    found = stretches.select("stretch", "doc_id", "at").join(parts, "stretch").where("source_id < doc_id").select(
        "doc_id", (F.col("at") + F.col("first")).alias("start"), (F.col("at") + F.col("final") + size).alias("end"),
        "source_id", (F.col("source_at") - F.col("at")).alias("shift"))

    line = Window.partitionBy("doc_id").orderBy("start", "end")
    starts = F.when((F.col("start") <= F.lag("end").over(line)) & (F.lag("source_id").over(line) == F.col("source_id"))
                    & (F.lag("shift").over(line) == F.col("shift")), 0).otherwise(1)
    paths = found.withColumn("new", starts).withColumn("path", F.sum("new").over(line.rowsBetween(Window.unboundedPreceding, 0)))
    spans = paths.groupBy("doc_id", "path").agg(
        F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("words"), F.min("source_id").alias("source_id"),
        F.min(F.col("start") + F.col("shift")).alias("source_start")).drop("path")
    return spans.unionByName(copies.select("doc_id", F.lit(0).alias("start"), "words", "source_id", F.lit(0).alias("source_start")))


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, left = [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = (text.as_py() or "").encode().split()  # bytes split at the six ASCII spaces only
            keep = np.ones(len(words), bool)
            for span in spans.as_py() or ():
                keep[span["start"]:span["start"] + span["words"]] = False
            total.append(len(words))
            removed.append(len(words) - int(keep.sum()))
            left.append(b" ".join(words if keep.all() else [words[i] for i in np.flatnonzero(keep)]).decode())
        yield pa.record_batch([batch.column("doc_id"), pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(left, pa.string())],
                              names=["doc_id", "n_words", "n_removed", "text"])


def without_repeats(docs: DataFrame, size: int = 13) -> DataFrame:
    """Every document (doc_id, text) less its repeated spans: doc_id, n_words, n_removed, text (words joined by a space)."""
    spans = repeated_spans(docs, size).groupBy("doc_id").agg(F.collect_list(F.struct("start", "words")).alias("spans"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(spans.hint("merge"), "doc_id", "left")
    return rows.mapInArrow(_remove, "doc_id long, n_words long, n_removed long, text string")


def document_remainders(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and a digest of what is left of each document without passages seen in earlier ones."""
    rest = without_repeats(read_table(spark, folder, "documents"))
    return rest.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
