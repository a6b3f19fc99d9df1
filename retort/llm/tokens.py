"""Token-id files: equal-length sequences and masks in Arrow files, with an index of documents."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retort.llm.files import create, open_file
from retort.llm.shingles import slices
from retort.session import scratch_path
from retort.sources.tables import read_table

SEQUENCE, BATCH = 2048, 64
INDEX_SCHEMA = "doc_id long, part int, file string, first long, n_tokens long"
_ENDING = ".,;:!?*$%&#|"  # marks that a split pattern always parts from the letters before them
_SMALL = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿß"
_LETTERS = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_ENCODERS: dict[str, WordEncoder] = {}


class WordEncoder:
    """Encodes whole texts, through a cache of words if the tokenizer never joins across white space."""

    def __init__(self, definition: str, limit: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.limit = Tokenizer.from_str(definition), limit
        self.dtype = np.uint16 if self.tokenizer.get_vocab_size() <= 1 << 16 else np.uint32
        self.pieces: dict[str, list[int]] = {}
        # a word of small letters passes the steps before the model with at most its letters respelt
        first = self.tokenizer.pre_tokenizer
        self.spelling = {ord(c): first.pre_tokenize_str(c)[0][0] if first else c for c in _SMALL if ord(c) > 127}
        self.plain = all(self.tokenizer.encode(w, add_special_tokens=False).ids == self._plain(w)
                         for w in ("a", "word", "internationalization", "garçon", _SMALL[::-1]))

        # which short cuts give the ids of the whole text
        self.by_word = self._whole("Two words, 2") == [i for w in ("Two", "words,", "2") for i in self._whole(w)]
        self.parted = all(self._whole("word" + mark) == self._whole("word") + self._whole(mark) for mark in _ENDING)
        self.caseless = all(self._whole(w) == self._whole(w.lower()) for w in ("Word", "WORD", "ÀÉ", "ØÞ"))

    def _whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _plain(self, word: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(word if word.isascii() else word.translate(self.spelling))]

    def _ids(self, words: pa.Array) -> list[list[int]]:
        words = words.to_numpy(zero_copy_only=False).tolist()
        known = self.pieces
        if len(known) > self.limit:
            known.clear()
        new = [w for w in words if w not in known]
        if self.plain:
            known.update((w, self._plain(w)) for w in new if not w.strip(_SMALL) and w)
            new = [w for w in new if w not in known]
        known.update(zip(new, (e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False))))
        return [known[w] for w in words]

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of all texts, each text followed by `end`, and the number of ids per text."""
        if not self.by_word:
            found = self.tokenizer.encode_batch_fast(pc.fill_null(texts, "").to_pylist(), add_special_tokens=False)
            counts = np.array([len(e.ids) + 1 for e in found], np.int64)
            return np.fromiter(chain.from_iterable((*e.ids, end) for e in found), self.dtype, int(counts.sum())), counts
        split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        words = split.flatten().dictionary_encode()
        # a word of letters and closing marks is looked up in two parts, as far fewer parts differ
        stem = pc.utf8_rtrim(words.dictionary, _ENDING)
        parted = pc.and_(pc.match_substring_regex(stem, _LETTERS), self.parted)
        stems = pc.if_else(parted, pc.utf8_lower(stem) if self.caseless else stem, words.dictionary).dictionary_encode()
        marks = pc.if_else(parted, pc.replace_substring_regex(words.dictionary, "^[A-Za-zÀ-ÖØ-öø-ÿ]+", ""), "").dictionary_encode()
        ids = [*self._ids(stems.dictionary), *self._ids(marks.dictionary), [end], []]
        length = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), self.dtype, int(length.sum()))
        # two entries per word and per end of text
        pairs = np.array([[len(ids) - 2, len(ids) - 1]])
        pairs = np.concatenate([np.stack([np.asarray(stems.indices), np.asarray(marks.indices) + len(stems.dictionary)], axis=1), pairs])
        counts = np.asarray(pc.list_value_length(split), dtype=np.int64)
        code = pairs[np.insert(np.asarray(words.indices, dtype=np.int64), np.cumsum(counts), len(pairs) - 1)].ravel()
        size = length[code]
        begin = (np.cumsum(length) - length)[code]
        total = np.append(0, np.cumsum(size))
        ends = total[2 * np.cumsum(counts + 1)]
        return flat[np.repeat(begin - total[:-1], size) + np.arange(total[-1])], np.diff(ends, prepend=0)


def _write(definition: str, folder: str, end: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition not in _ENCODERS:  # a worker process keeps its cache from task to task
            _ENCODERS[definition] = WordEncoder(definition)
        encoder = _ENCODERS[definition]
        out = writer = None
        rest, first = np.empty(0, encoder.dtype), 0
        schema = pa.schema([("tokens", pa.list_(pa.from_numpy_dtype(encoder.dtype), SEQUENCE)), ("mask", pa.list_(pa.bool_(), SEQUENCE))])

        def write(ids: np.ndarray) -> None:
            padded = np.zeros(-(-len(ids) // SEQUENCE) * SEQUENCE, encoder.dtype)
            padded[:len(ids)] = ids
            columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), SEQUENCE) for x in (padded, np.arange(len(padded)) < len(ids))]
            writer.write_batch(pa.record_batch(columns, schema=schema))

        for part in (p for batch in batches for p in slices(batch, "text")):
            if writer is None:
                name, number, out = create(folder, ".arrow")
                writer = pa.ipc.new_file(out, schema)
            ids, counts = encoder.encode(part.column("text"), end)
            rest = np.concatenate([rest, ids])
            while len(rest) >= SEQUENCE * BATCH:
                write(rest[:SEQUENCE * BATCH])
                rest = rest[SEQUENCE * BATCH:]
            n = len(counts)
            yield pa.record_batch([part.column("doc_id"), pa.array([number] * n, pa.int32()), pa.array([name] * n),
                                   pa.array(first + np.cumsum(counts) - counts), pa.array(counts)],
                                  names=["doc_id", "part", "file", "first", "n_tokens"])
            first += int(counts.sum())
        if writer is not None:
            if len(rest):
                write(rest)
            writer.close()
            out.close()
    return run


class TokenFile:
    """One token file; sequences and ids are found by position, without reading what lies before."""

    def __init__(self, folder: str, name: str):
        self.reader = pa.ipc.open_file(open_file(folder, name))

    def batch(self, i: int) -> tuple[np.ndarray, pa.Array]:
        """Sequences (a row each) and masks of batch i, as views of the file."""
        batch = self.reader.get_batch(i)
        return batch.column("tokens").flatten().to_numpy().reshape(-1, SEQUENCE), batch.column("mask")

    def ids(self, first: int, n: int) -> np.ndarray:
        """n ids from position `first` of the file's running text."""
        size = SEQUENCE * BATCH
        found = [self.batch(i)[0].reshape(-1)[max(0, first - i * size):first + n - i * size] for i in range(first // size, -(-(first + n) // size))]
        return np.concatenate(found) if len(found) > 1 else found[0]


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end: int = 1, by_id: bool = True) -> None:
    """Encode whole texts (doc_id, text) and write them to a new folder, in ascending doc_id order.

    Without `by_id`, every partition of `docs` is written in the order it has, such as that of a mix.
    Each range of ids or partition gives one Arrow file of fixed-size-list batches: `tokens` holds sequences of
    2048 ids that run on over document borders, `mask` is false only where the file's last
    sequence is padded. `index`, a Parquet table beside them, says where each document lies. Every
    document ends with the id `end`; a null or empty text is that id alone. Documents without an
    id come first, rows with equal ids follow one another. An empty table writes an empty index.
    `tokenizer` is a definition file for the tokenizers library; those that split at white space are fastest.
    """
    with open(tokenizer, encoding="utf-8") as file:
        definition = file.read()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if by_id:
        rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    rows.mapInArrow(_write(definition, f"{folder}/tokens", end), INDEX_SCHEMA).write.parquet(f"{folder}/index")


def _checksums(folder: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = tokens = None
        for batch in batches:
            sums = []
            for file, first, n in zip(*(batch.column(c).to_pylist() for c in ("file", "first", "n_tokens"))):
                if file != name:
                    name, tokens = file, TokenFile(folder, file)
                sums.append(zlib.crc32(tokens.ids(first, n).astype("<u4")))
            yield pa.record_batch([batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])
    return run


def read_checksums(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of a token folder: doc_id, start (ids before it), n_tokens and the CRC-32 of its ids as 32-bit numbers."""
    index = spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    index = index.join(files, "part").withColumn("start", F.col("before") + F.col("first"))
    index = index.repartitionByRange("file", "first").sortWithinPartitions("file", "first")
    return index.select("doc_id", "start", "n_tokens", "file", "first").mapInArrow(
        _checksums(f"{folder}/tokens"), "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(spark: SparkSession, docs: DataFrame, tokenizer: str | None = None, by_id: bool = True) -> DataFrame:
    """Write the documents as token files under the checkpoint folder and list what the files hold."""
    folder = scratch_path(spark, "tokens")
    write_tokens(docs, folder, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), by_id=by_id)
    return read_checksums(spark, folder)


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Position, length and checksum of every document in the token files."""
    return encoded_documents(spark, read_table(spark, folder, "documents"))
