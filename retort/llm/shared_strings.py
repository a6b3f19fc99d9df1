"""Strings of 50 bytes and more that documents share: found with suffix arrays over shards, removed after their first home."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retort.llm.shingles import mix, slices
from retort.llm.suffix_arrays import common_prefixes, suffix_array
from retort.session import materialize
from retort.sources.tables import read_table

CORE = 24  # bytes of the core of a string
BLOCK = 1 << 20
PIECE = 16  # a text is cut at one core in so many, by the core's hash
COMMON = 256  # a core in more documents is a part of its own
SHARD = 2 << 20  # bytes of one suffix array
GROUP = 64 << 20  # bytes of text whose cores are compared in one task
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_FACTORS = mix(np.arange(3, dtype=np.uint64)) | np.uint64(1)


def _text(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and where each text begins and ends."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _cores(text: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where neighbouring strings of `size` bytes change their core, and a hash of the core.

    The core is the run of 24 bytes with the least hash, so equal strings have equal cores. A text's
    last `size` - 1 positions start no string; the first of them is marked with the hash 0.
    """
    found, values, last = [], [], np.zeros(1, np.uint64)
    edges = np.zeros(len(text) + 1, np.int64)
    np.add.at(edges, np.maximum(offsets[:-1], offsets[1:] - size + 1), 1)
    np.add.at(edges, offsets[1:], -1)
    closed = np.cumsum(edges[:-1]) > 0
    for at in range(0, len(text), BLOCK):
        part = np.append(text[at:at + BLOCK + size - 1], np.zeros(max(0, at + BLOCK + size - 1 - len(text)), np.uint8))
        words = np.ndarray(len(part) - 7, "<u8", part, strides=(1,))
        least = mix(sum((words[8 * j:len(part) - CORE + 1 + 8 * j] * f for j, f in enumerate(_FACTORS)), np.uint64(0)))
        width = 1
        while width < size - CORE + 1:
            step = min(width, size - CORE + 1 - width)
            least = np.minimum(least[:-step], least[step:])
            width += step
        least = np.where(closed[at:at + BLOCK], 0, mix(least[:len(text) - at]) | np.uint64(1))
        new = np.flatnonzero(least != np.append(last, least[:-1]))
        found.append(new + at)
        values.append(least[new])
        last = least[-1:]
    return (np.concatenate(found), np.concatenate(values)) if found else (np.empty(0, np.int64), np.empty(0, np.uint64))


def _pieces(row: np.ndarray, cores: np.ndarray) -> np.ndarray:
    """Which cores begin a piece of their text. Copies are cut at the same places."""
    return np.append(True, row[1:] != row[:-1])[:len(row)] | ((cores >> np.uint64(8)) % np.uint64(PIECE) == 0)


def _lists(by: np.ndarray, **columns: np.ndarray) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Columns sorted by `by` as one list per value."""
    starts = np.flatnonzero(np.append(True, by[1:] != by[:-1])[:len(by)])
    ends = pa.array(np.append(starts, len(by)).astype(np.int32))
    return by[starts], {name: pa.ListArray.from_arrays(ends, pa.array(values)) for name, values in columns.items()}


def _emit_cores(size: int, groups: int):
    """All cores of a task's documents, packed into a row per group, so that a core costs few bytes."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0

        def packed() -> pa.RecordBatch:
            docs, at, cores = (np.concatenate(x) for x in zip(*held))
            group = ((cores >> np.uint64(32)) % np.uint64(groups)).astype(np.int32)
            by = np.argsort(group, kind="stable")
            names, lists = _lists(group[by], docs=docs[by], at=at[by], cores=cores[by].astype(np.uint32).view(np.int32))
            return pa.record_batch([pa.array(names), *lists.values()], names=["group", "docs", "at", "cores"])

        for part in (p for batch in batches for p in slices(batch, "text")):
            text, offsets = _text(part.column("text"))
            places, cores = _cores(text, offsets, size)
            places, cores = places[cores > 0], cores[cores > 0]
            row = np.searchsorted(offsets, places, side="right") - 1
            piece = places[np.maximum.accumulate(np.where(_pieces(row, cores), np.arange(len(row)), 0))] - offsets[row]
            held.append((part.column("doc_id").to_numpy()[row], piece.astype(np.int32), cores))
            n += len(places)
            if n > 1 << 21:
                yield packed()
                held, n = [], 0
        if n:
            yield packed()
    return run


def _shared_cores(rows: pa.Table) -> pa.Table:
    """Of one group's cores, those of several documents: who has them, and the part they belong to.

    A core belongs to a piece of the first document that has it, so that what a copy shares with its
    original stays together. One that very many documents have is a part of its own.
    """
    docs, at, cores = (rows.column(c).combine_chunks().flatten().to_numpy() for c in ("docs", "at", "cores"))
    by = np.lexsort((docs, cores))
    docs, at, cores = docs[by], at[by], cores[by].view(np.uint32)
    starts = np.flatnonzero(np.append(True, cores[1:] != cores[:-1])[:len(cores)])
    sizes = np.diff(np.append(starts, len(cores)))
    home = docs[starts]
    first = np.minimum.reduceat(np.where(docs == np.repeat(home, sizes), at, np.iinfo(np.int32).max), starts)
    part = np.where(sizes > COMMON, mix(cores[starts].astype(np.uint64)), mix(home.astype(np.uint64)) + first.astype(np.uint64))
    shared = np.repeat(home != docs[starts + sizes - 1], sizes)
    part = np.repeat(mix(part).astype(np.uint32).view(np.int32), sizes)[shared]
    group = rows.column("group")[0].as_py() if len(rows) else 0
    return pa.table([pa.array(docs[shared]), pa.array(group << 32 | cores[shared].astype(np.int64)), pa.array(part)], names=["doc_id", "core", "part"])


def _stretches(size: int, groups: int):
    """Runs of neighbouring strings whose cores are of one part and piece, with their text."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in (p for batch in batches for p in slices(batch, "text")):
            found = piece.column("found").flatten()
            known, first = np.unique(found.field("core").to_numpy(), return_index=True)
            parts = found.field("part").to_numpy()[first]

            text, offsets = _text(piece.column("text"))
            places, cores = _cores(text, offsets, size)
            code = ((cores >> np.uint64(32)) % np.uint64(groups)).astype(np.int64) << 32 | cores.astype(np.uint32)
            at = np.minimum(np.searchsorted(known, code), len(known) - 1)
            shared = (known[at] == code) & (cores > 0)
            part = np.where(shared, parts[at], 0)
            row = np.searchsorted(offsets, places, side="right") - 1
            new = np.append(True, (shared[1:] != shared[:-1]) | (part[1:] != part[:-1]))[:len(row)]
            starts = np.flatnonzero(new | _pieces(row, cores))
            begins, ends = places[starts], np.append(places[starts[1:]], len(text))
            keep = shared[starts]
            starts, begins, ends = starts[keep], begins[keep], np.minimum(ends[keep] + size - 1, offsets[row[starts[keep]] + 1])
            raw = text.tobytes()
            yield pa.record_batch([piece.column("doc_id").take(pa.array(row[starts])), piece.column("print").take(pa.array(row[starts])), pa.array(part[starts]),
                                   pa.array(begins - offsets[row[starts]]), pa.array([raw[a:b] for a, b in zip(begins.tolist(), ends.tolist())], pa.binary())],
                                  names=["doc_id", "print", "part", "at", "text"])
    return run


def _repeats(size: int):
    """For each stretch of a shard, the spans whose strings also start in a stretch of a smaller document."""
    def run(rows: pa.Table) -> pa.Table:
        _, part, count = np.unique(rows.column("part").to_numpy(), return_inverse=True, return_counts=True)
        several = pa.array(count[part] > 1)
        alone, rows = rows.filter(pc.invert(several)), rows.filter(several)  # a stretch alone in its part has only copies
        spans = [pa.array([[]] * len(alone), SPANS)]
        if len(rows):
            spans.append(_spans(rows.column("text").to_pylist(), rows.column("first").to_numpy(), size))
        rows = pa.concat_tables([alone, rows])
        return pa.table([rows.column("code"), rows.column("first"), pa.chunked_array(spans, SPANS)], names=["code", "first", "spans"])
    return run


def _spans(texts: list[bytes], docs: np.ndarray, size: int) -> pa.ListArray:
    text = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)  # no UTF-8 text has this byte
    lengths = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(lengths)
    owner = np.repeat(np.arange(len(texts)), lengths)
    order = suffix_array(text)
    apart = common_prefixes(text, order)[order] < size
    whole = order + size < ends[owner[order]]
    doc = docs[owner[order]]
    starts = np.flatnonzero(apart)
    least = np.minimum.reduceat(np.where(whole, doc, np.iinfo(np.int64).max), starts)
    again = np.sort(order[whole & (np.repeat(least, np.diff(np.append(starts, len(order)))) < doc)])
    new = np.flatnonzero(np.append(True, (np.diff(again) > size) | (np.diff(owner[again]) > 0))[:len(again)])
    begins, final = again[new], again[np.append(new[1:], len(again)) - 1] if len(again) else again
    home = owner[begins]
    shift = (ends - lengths)[home]
    offsets = pa.array(np.searchsorted(home, np.arange(len(texts) + 1)).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays([pa.array(begins - shift), pa.array(final + size - shift)], ["start", "end"]))


def shared_strings(docs: DataFrame, size: int = 50) -> DataFrame:
    """Spans of documents (doc_id, text) covered by strings of `size` bytes that also start in a smaller doc_id.

    Returns doc_id, print (a hash of the text, for ids that repeat), start and end in bytes; spans
    can overlap. Every string of `size` bytes has a core that depends on nothing else. Only text around
    cores that several documents have is looked at, and it is dealt to shards by its core, so equal strings
    meet. A suffix array of each shard puts them side by side, and their common prefixes decide
    byte by byte. Equal stretches are reduced to their first home before. Null, empty and
    short texts share nothing; documents without an id are left out; rows that repeat an id are one document.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("print")).where("doc_id is not null")
    groups = 1 + (docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // GROUP
    cores = docs.select("doc_id", "text").mapInArrow(_emit_cores(size, groups), "group int, docs array<long>, at array<int>, cores array<int>")
    cores = cores.groupBy("group").applyInArrow(_shared_cores, "doc_id long, core long, part int")
    found = materialize(spark, cores, "cores").groupBy("doc_id").agg(F.collect_list(F.struct("core", "part")).alias("found"))
    stretches = docs.join(found.hint("merge"), "doc_id").mapInArrow(_stretches(size, groups), "doc_id long, print long, part int, at long, text binary")
    stretches = materialize(spark, stretches.withColumn("code", F.unhex(F.md5("text"))), "stretches")

    distinct = stretches.groupBy("part", "code", "text").agg(F.min("doc_id").alias("first"))
    shards = 1 + (stretches.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // SHARD
    repeats = distinct.withColumn("shard", F.pmod(F.hash("part"), F.lit(shards))).groupBy("shard").applyInArrow(
        _repeats(size), "code binary, first long, spans array<struct<start: long, end: long>>")
    repeats = materialize(spark, repeats, "repeats")
    places = stretches.select("doc_id", "print", "at", F.octet_length("text").cast("long").alias("length"), "code").join(repeats, "code")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("length").alias("end")))
    spans = F.explode(F.when(F.col("doc_id") > F.col("first"), whole).otherwise(F.col("spans")))
    return places.select("doc_id", "print", "at", spans.alias("span")).select("doc_id", "print", (F.col("at") + F.col("span.start")).alias("start"), (F.col("at") + F.col("span.end")).alias("end"))


def _remove(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            kept, at, runs, removed = [], 0, 0, 0
            for span in sorted((s["start"], s["end"]) for s in spans.as_py() or ()):
                start, end = max(span[0], at), span[1]
                if end > at:
                    runs += start > at or not runs
                    kept.append(data[at:start])
                    removed += end - start
                    at = end
            kept.append(data[at:])
            rows.append((len(data), removed, runs, b"".join(kept)))
        n_bytes, n_removed, n_spans, kept = zip(*rows) if rows else ((),) * 4
        yield pa.record_batch([batch.column("doc_id"), pa.array(n_bytes, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(n_spans, pa.int64()), pa.array(kept, pa.binary())],
                              names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def without_shared_strings(docs: DataFrame, size: int = 50) -> DataFrame:
    """Every document (doc_id, text) less what `shared_strings` finds: doc_id, n_bytes, n_removed, n_spans (removed runs), kept (the bytes left)."""
    spans = shared_strings(docs, size).groupBy("doc_id", "print").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.xxhash64(F.col("text").cast("string")).alias("print"))
    return rows.join(spans.hint("merge"), ["doc_id", "print"], "left").select("doc_id", "text", "spans").mapInArrow(
        _remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_shared_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Byte counts and a digest of what is left of each document without strings seen in earlier ones."""
    rest = without_shared_strings(read_table(spark, folder, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
