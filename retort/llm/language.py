"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts up to three bytes long. A text belongs to the language
whose frozen statistics give it the shortest code.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retort.llm.shingles import slices
from retort.sources.tables import read_table

PIECE = 1 << 20
CELLS = 1 << 24  # most code lengths a worker keeps: contexts x 256 bytes x languages
_TREES: dict[bytes, ContextTrees] = {}


def _bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case UTF-8 of all texts in one array, and where each begins (one more entry than texts)."""
    texts = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None:
        return np.empty(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _count_grams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of four bytes per language."""
    for part in (p for batch in batches for p in slices(batch, "text")):
        for lang in pc.unique(part.column("lang")):
            text, offsets = _bytes(part.column("text").filter(pc.equal(part.column("lang"), lang)))
            b = text.astype(np.uint32)
            gram = b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]
            inside = np.ones(len(gram), bool)
            for back in (1, 2, 3):  # runs across the border of two texts don't count
                border = offsets[1:-1] - back
                inside[border[(border >= 0) & (border < len(gram))]] = False
            gram, n = np.unique(gram[inside], return_counts=True)
            yield pa.record_batch([pa.array([lang.as_py()] * len(gram), pa.string()), pa.array(gram.astype(np.int64)), pa.array(n)],
                                  names=["lang", "gram", "n"])


class ContextTrees:
    """Code lengths of every byte after every context kept, for all languages side by side.

    After a context a language has seen t times, with d different next bytes, byte x has the
    probability (n(x) + d p(x)) / (t + d), where d stands for the escapes and p is the
    probability after the context one byte shorter. The contexts seen most often are kept.
    """

    def __init__(self, lang: np.ndarray, gram: np.ndarray, n: np.ndarray, langs: int):
        shorter = np.full((1, 256, langs), 1 / 256)
        self.node = np.zeros(1 << 24, np.uint16)
        tables, total, room = [], 0, min(CELLS // (256 * langs), 1 << 16)
        kept = np.zeros(1, np.int64)
        for order in range(4):
            context = (gram >> 8) & ((1 << 8 * order) - 1)
            seen, pooled = np.unique(context, return_inverse=True)
            often = np.bincount(pooled, weights=n)
            limit = max(1, (room - total) // (2 if order == 2 else 1))
            chosen = np.sort(seen[np.argsort(-often, kind="stable")[:limit]])
            if order:
                parent = np.searchsorted(kept, chosen & ((1 << 8 * (order - 1)) - 1))
                parent = np.minimum(parent, len(kept) - 1)
                found = kept[parent] == chosen & ((1 << 8 * (order - 1)) - 1)
                chosen, parent = chosen[found], parent[found]
                shorter = tables[-1][parent]
            at = np.minimum(np.searchsorted(chosen, context), len(chosen) - 1)
            hit = chosen[at] == context
            counts = np.zeros((len(chosen), 256, langs), np.float32)
            np.add.at(counts, (at[hit], gram[hit] & 255, lang[hit]), n[hit])
            times, kinds = counts.sum(1, keepdims=True), (counts > 0).sum(1, keepdims=True)
            unseen = times == 0
            tables.append(((counts + np.where(unseen, 1, kinds) * shorter) / (times + np.where(unseen, 1, kinds))).astype(np.float32))
            span = self.node.reshape(-1, 1 << 8 * order)
            span[:, chosen] = total + np.arange(len(chosen))
            total, kept = total + len(chosen), chosen
        self.bits = -np.log2(np.concatenate(tables).reshape(-1, langs))

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits of every whole text (a row each) under every language."""
        text, offsets = _bytes(texts)
        total = np.zeros((len(texts), self.bits.shape[1]))
        rows = np.flatnonzero(np.diff(offsets))
        for a in range(0, len(text), PIECE):
            b = np.append(np.zeros(max(0, 3 - a), np.uint8), text[max(0, a - 3):a + PIECE]).astype(np.int64)
            node = self.node[b[:-3] << 16 | b[1:-2] << 8 | b[2:-1]].astype(np.int64)
            end = a + len(node)
            begins = offsets[rows]
            for i in range(3):  # a text's first bytes have no context
                first = begins + i - a
                node[first[(first >= 0) & (first < len(node))]] = 0
            here = rows[(begins < end) & (offsets[rows + 1] > a)]
            total[here] += np.add.reduceat(self.bits[node * 256 + b[3:]], np.maximum(offsets[here] - a, 0), axis=0, dtype=np.float64)
        return total


def _predict(langs: list[str], statistics: bytes):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if langs and statistics not in _TREES:
            _TREES.clear()
            lang, gram, n = np.frombuffer(statistics, np.int64).reshape(3, -1)
            _TREES[statistics] = ContextTrees(lang, gram, n, len(langs))
        for part in (p for batch in batches for p in slices(batch, "text")):
            texts = part.column("text")
            known = np.asarray(pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False)) & bool(langs)
            best, score = np.zeros(len(texts), np.int64), np.zeros(len(texts))
            if langs:
                bits = _TREES[statistics].code_lengths(texts)
                best = bits.argmin(axis=1)
                score = 1 / np.exp2(np.minimum(bits.min(axis=1, keepdims=True) - bits, 0)).sum(axis=1)
            names = np.array([*langs, "und"], object)[np.where(known, best, len(langs))]
            yield pa.record_batch([part.column("doc_id"), part.column("held_out"), pa.array(names, pa.string()), pa.array(np.where(known, score, 0.0))],
                                  names=["doc_id", "held_out", "lang_pred", "score"])
    return run


def identify_language(docs: DataFrame, sample: int = 2000) -> DataFrame:
    """Predict the language of every whole text (doc_id, text, lang).

    Learns from rows with a text and a lang, except the fifth of doc_ids held out by CRC-32; of
    each language it takes about `sample` documents, chosen by a hash of doc_id, or all if there
    are fewer. Returns doc_id, held_out, lang_pred (a learnt language, `und` for a text without a
    letter or if nothing could be learnt) and score (the language's posterior probability if all
    were equally likely before).
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"), held_out.alias("held_out"))
    learn = rows.where("not held_out and lang is not null and text is not null")
    share = {r["lang"]: min(1.0, sample / r["count"]) for r in learn.groupBy("lang").count().collect()}
    langs = sorted(share)
    chance = F.element_at(F.create_map(*[F.lit(x) for pair in share.items() for x in pair]), F.col("lang")) if share else F.lit(0.0)
    learn = learn.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < chance * 1_000_000)
    grams = learn.select("lang", "text").mapInArrow(_count_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    grams = grams.orderBy("lang", "gram").toArrow()
    code = pc.index_in(grams.column("lang"), pa.array(langs, pa.string()))
    statistics = np.stack([np.asarray(c, dtype=np.int64) for c in (code, grams.column("gram"), grams.column("n"))]).tobytes()
    return rows.select("doc_id", "held_out", "text").mapInArrow(
        _predict(langs if len(grams) else [], statistics), docs.select("doc_id").schema.add("held_out", "boolean").add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_language(read_table(spark, folder, "documents"))
