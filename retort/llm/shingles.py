"""Vectorised word and shingle hashing over Arrow batches of text.

Words are runs of bytes other than the six ASCII white-space characters. Every word gets a
64-bit hash computed straight from the UTF-8 buffer, and a shingle's hash combines the hashes
of its words, so no Python string is made per word. All hashes are the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit finalizer (splitmix64); every input bit reaches every output bit."""
    x = (x + np.uint64(0x9E3779B97F4A7C15)).astype(np.uint64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE = mix(np.arange(256, dtype=np.uint64))
_PLACE = mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)


def _powers(n: int) -> np.ndarray:
    base = np.full(n, 0x5851F42D4C957F2D, dtype=np.uint64)
    base[:1] = 1
    return np.multiply.accumulate(base)


def _block_words(text: np.ndarray, breaks: np.ndarray, lower: bool) -> tuple[np.ndarray, np.ndarray]:
    space = _SPACE[text]
    first = ~space
    first[1:] &= space[:-1]
    first[breaks] = ~space[breaks]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.empty(0, np.uint64), starts
    text, space = text[starts[0]:], space[starts[0]:]
    lengths = np.diff(np.append(starts, starts[0] + len(text)))
    place = np.arange(len(text)) - np.repeat(starts - starts[0], lengths)
    value = _BYTE[_LOWER[text] if lower else text] * _powers(int(lengths.max()))[place]
    value[space] = 0
    return mix(np.add.reduceat(value, starts - starts[0])), starts


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each row (null: none).

    With lower, A-Z count as a-z. The work arrays cover a block of text at a time, cut at
    white space, so a very long text needs memory for its word hashes only.
    """
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint64), np.zeros(len(texts), np.int64)
    text = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    hashes, starts, at = [], [], 0
    while at < len(text):
        end = min(at + BLOCK_BYTES, len(text))
        while end < len(text):
            gap = np.flatnonzero(_SPACE[text[end:end + BLOCK_BYTES]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(end + BLOCK_BYTES, len(text))
        breaks = offsets[np.searchsorted(offsets, at):np.searchsorted(offsets, end)] - at
        h, s = _block_words(text[at:end], breaks, lower)
        hashes.append(h)
        starts.append(s + at)
        at = end
    starts = np.concatenate(starts)
    return np.concatenate(hashes), np.diff(np.searchsorted(starts, offsets))


def windows(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of `size` words inside one row, and the position of its first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    total = np.zeros(n, np.uint64)
    for j in range(size):
        total += words[j:j + n] * _PLACE[j]
    left = np.repeat(np.cumsum(counts), counts)[:n] - np.arange(n)
    at = np.flatnonzero(left >= size)
    return mix(total[at]), at


def shingle_sets(texts: pa.Array, size: int = 5, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every row: (hashes sorted within a row, their number per row).

    A row of fewer than `size` words has its whole word sequence as one shingle; a row
    without words has none.
    """
    words, counts = word_hashes(texts, lower)
    sizes = np.where(counts >= size, counts - size + 1, counts > 0)
    ends = np.cumsum(sizes)
    values = np.empty(int(sizes.sum()), np.uint64)
    long_rows = np.repeat(counts >= size, sizes)
    values[long_rows] = windows(words, counts, size)[0]
    begins = np.cumsum(counts) - counts
    for n in range(1, size):
        rows = np.flatnonzero(counts == n)
        whole = np.full(len(rows), n, np.uint64)
        for j in range(n):
            whole += words[begins[rows] + j] * _PLACE[j]
        values[ends[rows] - 1] = mix(whole)
    for a, b in zip(ends - sizes, ends):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[(ends - sizes)[sizes > 0]] = True
    total = np.append(0, np.cumsum(new))
    return values[new], total[ends] - total[ends - sizes]


def slices(batch: pa.RecordBatch, column: str, limit: int = 8 * BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose text stays near `limit` bytes (at least one row each)."""
    size = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0), dtype=np.int64))
    at = 0
    while at < batch.num_rows:
        before = size[at - 1] if at else 0
        end = max(at + 1, int(np.searchsorted(size, before + limit, side="right")))
        yield batch.slice(at, end - at)
        at = end
