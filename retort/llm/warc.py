"""Web archives: WARC files, and a two-level capture index to find records in them."""

from __future__ import annotations

import base64
import bisect
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retort.llm.files import create, open_file
from retort.session import materialize, scratch_path
from retort.sources.tables import read_table

BLOCK_LINES = 1000
CAPTURE_SCHEMA = "key string, page_id long, file string, offset long, length long"
SHARD_SCHEMA = "key string, page_id long, file string"
RECORD_SCHEMA = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
_UNSAFE = re.compile(r"[\x00-\x20\x7f]")
_IDS = uuid.UUID("6d1f3c52-8a0e-4f7b-0000-000000000000").int
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str | None) -> str:
    """Sort key of a URL with its host reversed, so that the pages of a domain lie together."""
    try:
        parts = urlsplit(_UNSAFE.sub("", url or ""))
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return ")" + _UNSAFE.sub("", url or "")
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def _record_id(page_id: int) -> str:
    return f"<urn:uuid:{uuid.UUID(int=_IDS | page_id & 0xFFFFFFFFFFFFFFFF)}>"


def _page_id(record_id: str) -> int:
    low = uuid.UUID(record_id.strip("<>")).int & 0xFFFFFFFFFFFFFFFF
    return low - (1 << 64) if low >> 63 else low


def _record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One record as a gzip member of its own."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_record_id(page_id)}",
            f"WARC-Date: {date}", "WARC-Target-URI: " + (_UNSAFE.sub(lambda m: f"%{ord(m[0]):02X}", url) if url else "about:blank"),
            "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {_record_id(refers_to)}", f"WARC-Profile: {_REVISIT}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + packer.flush()


def parse_record(member: bytes) -> dict:
    """A record's fields; a response whose payload does not match its digest raises ValueError."""
    head, _, body = zlib.decompress(member, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    response = fields["WARC-Type"] == "response"
    if response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    size = next(int(x.split(b": ")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))
    return {"page_id": _page_id(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"], "payload_bytes": size,
            "payload_digest": digest.hex(), "refers_to": None if response else _page_id(fields["WARC-Refers-To"]), "payload": payload if response else None}


def _write_archives(folder: str, date: str):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at = None, 0
        for batch in batches:
            rows = []
            for page_id, url, html, refers_to in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))):
                if out is None:
                    name, _, out = create(folder, ".warc.gz")
                member = _record(page_id.as_py(), url.as_py(), (html.as_py() or "").encode(), refers_to.as_py(), date)
                out.write(member)
                rows.append({"key": url_key(url.as_py()), "page_id": page_id.as_py(), "file": name, "offset": at, "length": len(member)})
                at += len(member)
            if rows:
                yield pa.RecordBatch.from_pylist(rows)
        if out is not None:
            out.close()
    return run


def _write_index(folder: str):
    """A shard: compressed blocks of sorted capture lines, then the sparse directory of their first keys, then its place."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, at, lines, directory = None, 0, [], []

        def flush() -> None:
            nonlocal at
            block = zlib.compress("\n".join(lines).encode())
            out.write(block)
            directory.append("\t".join([*lines[0].split("\t")[:2], str(at), str(len(block))]))
            at += len(block)
            lines.clear()

        for row in (r for batch in batches for r in batch.to_pylist()):
            if out is None:
                name, _, out = create(folder, ".cdx")
                yield pa.RecordBatch.from_pylist([{"key": row["key"], "page_id": row["page_id"], "file": name}])
            lines.append("\t".join(str(row[c]) for c in ("key", "page_id", "file", "offset", "length")))
            if len(lines) == BLOCK_LINES:
                flush()
        if out is not None:
            if lines:
                flush()
            packed = zlib.compress("\n".join(directory).encode())
            out.write(packed + at.to_bytes(8, "little"))
            out.close()
    return run


class IndexShard:
    """Looks captures up by (key, page_id): binary search in the directory, one range read, binary search in the block."""

    def __init__(self, folder: str, name: str):
        self.file = open_file(folder, name)
        size = self.file.size()
        at = int.from_bytes(self.file.read_at(8, size - 8), "little")
        rows = [x.split("\t") for x in zlib.decompress(self.file.read_at(size - 8 - at, at)).decode().split("\n")]
        self.first = [(key, int(page)) for key, page, _, _ in rows]
        self.place = [(int(at), int(n)) for _, _, at, n in rows]
        self.held = -1

    def find(self, key: str, page_id: int) -> list[str] | None:
        i = bisect.bisect_right(self.first, (key, page_id)) - 1
        if i < 0:
            return None
        if i != self.held:
            at, n = self.place[i]
            self.lines = [x.split("\t") for x in zlib.decompress(self.file.read_at(n, at)).decode().split("\n")]
            self.keys = [(x[0], int(x[1])) for x in self.lines]
            self.held = i
        j = bisect.bisect_left(self.keys, (key, page_id))
        return self.lines[j] if j < len(self.keys) and self.keys[j] == (key, page_id) else None


def write_archives(pages: DataFrame, folder: str, least: int = 1000, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write every page (page_id, url, html) to WARC files in a new folder, and an index of them.

    Of pages with equal payloads of at least `least` bytes the one with the largest page_id is
    stored; the others become revisit records that point to it. A null html is an empty payload, a
    null url `about:blank`. Rows without a page_id are left out; equal rows are stored once.
    """
    spark = pages.sparkSession
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.col("html").cast("string").alias("html")).where("page_id is not null")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    digests = pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")).where(F.col("size") >= least)
    stored = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("low")).where("low < refers_to")
    revisits = materialize(spark, digests.join(stored, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    rows = pages.withColumn("digest", F.sha1(payload)).join(revisits, ["page_id", "digest"], "left")
    captures = rows.select("page_id", "url", "html", "refers_to").mapInArrow(_write_archives(f"{folder}/archives", date), CAPTURE_SCHEMA)
    captures = materialize(spark, captures, "captures").dropDuplicates(["key", "page_id"])
    captures = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    captures.mapInArrow(_write_index(f"{folder}/index"), SHARD_SCHEMA).write.parquet(f"{folder}/shards")


def _locate(folder: str, shards: list[tuple[str, int, str]]):
    firsts = [x[:2] for x in shards]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, shard = None, None
        for batch in batches:
            found = []
            for key, page_id in zip(batch.column("key").to_pylist(), batch.column("page_id").to_pylist()):
                i = bisect.bisect_right(firsts, (key, page_id)) - 1
                if i >= 0 and i != held:
                    held, shard = i, IndexShard(folder, shards[i][2])
                if i >= 0 and (line := shard.find(key, page_id)):
                    found.append({"file": line[2], "offset": int(line[3]), "length": int(line[4])})
            if found:
                yield pa.RecordBatch.from_pylist(found)
    return run


def _read(folder: str, schema: pa.Schema):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = []
                for name, places in groupby(batch.slice(at, 256).to_pylist(), lambda x: x["file"]):
                    with open_file(folder, name) as file:
                        rows += [parse_record(file.read_at(x["length"], x["offset"])) for x in places]
                yield pa.RecordBatch.from_pylist(rows, schema=schema)
    return run


def _keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch([pa.array(map(url_key, batch.column("url").to_pylist()), pa.string()), batch.column("page_id")], names=["key", "page_id"])


def read_captures(wanted: DataFrame, folder: str) -> DataFrame:
    """The records of the wanted pages (page_id, url), found through the index of an archive folder.

    Wanted keys are sorted, so a task opens few shards and unpacks each block once. The driver
    holds one key per index shard. Pages that the archives don't have give no row.
    """
    spark = wanted.sparkSession
    shards = sorted(tuple(r) for r in spark.read.schema(SHARD_SCHEMA).parquet(f"{folder}/shards").collect())
    keys = wanted.select(F.col("url").cast("string").alias("url"), F.col("page_id").cast("long").alias("page_id")).where("page_id is not null")
    keys = keys.mapInArrow(_keys, "key string, page_id long").distinct().repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    places = keys.mapInArrow(_locate(f"{folder}/index", shards), "file string, offset long, length long")
    places = places.repartitionByRange("file", "offset").sortWithinPartitions("file", "offset")
    types = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
             "refers_to": pa.int64(), "payload": pa.binary()}
    return places.mapInArrow(_read(f"{folder}/archives", pa.schema(types)), RECORD_SCHEMA)


def archived_pages_of(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive the pages under the checkpoint folder and read all of them back through the index."""
    archives = scratch_path(spark, "warc")
    write_archives(pages, archives)
    return read_captures(pages, archives)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read them back through the index and list the records."""
    records = archived_pages_of(spark, read_table(spark, folder, "pages"))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
