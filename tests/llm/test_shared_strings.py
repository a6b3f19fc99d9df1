"""Suffix arrays, and what they remove from documents, against plain Python."""

import random

import numpy as np
import pytest

from retort.llm import shared_strings
from retort.llm.suffix_arrays import common_prefixes, suffix_array

SCHEMA = "doc_id long, text string, print string, code int"


def test_suffix_arrays_match_plain_sorting():
    rng = random.Random(1)
    for k in range(600):
        text = bytes(rng.choices(b"ab\xffc"[:rng.randint(1, 4)], k=rng.randint(0, 60) if k % 3 else rng.randint(200, 500)))
        data = np.frombuffer(text, np.uint8)
        order = suffix_array(data)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
        common = common_prefixes(data, order) if text else ()
        for a, b in zip(order, order[1:]):
            n = common[b]
            assert text[a:a + n] == text[b:b + n] and text[a + n:a + n + 1] != text[b + n:b + n + 1]


def plain(rows, size=50):
    first, out = {}, []
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        for i in range(len(data) - size + 1):
            first[data[i:i + size]] = min(doc_id, first.get(data[i:i + size], doc_id))
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - size + 1):
            if first[data[i:i + size]] < doc_id:
                gone[i:i + size] = b"\1" * size
        runs = sum(g and not before for g, before in zip(gone, b"\0" + gone))
        out.append((doc_id, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with shared passages, copies, near copies and a line that very many have."""
    rng = random.Random(7)
    prose = lambda n: " ".join("".join(rng.choices("aeioué", k=rng.randint(2, 6))) for _ in range(n))
    passages, long = [prose(12) for _ in range(6)], prose(3000)
    rows = [(i, " ".join([prose(rng.randint(0, 30)), rng.choice(passages), prose(rng.randint(0, 30))]), "x", 1) for i in range(60)]
    rows += [(100 + i, long[:500 * i] + "#" + long[500 * i:], None, None) for i in range(6)] + [(110, long, "x", 1), (111, long, "x", 1)]
    rows += [(200 + i, f"{i} " + "shown on every page of this site, whatever else it says " * 2 + str(i % 7), "x", 1) for i in range(300)]
    rows += [(600, None, "x", 1), (601, "", "x", 1), (602, "x" * 49, "x", 1), (603, "x" * 49, "x", 1), (604, "x" * 400, "x", 1), (605, "x" * 51, "x", 1)]
    return rows + [(7, passages[0], "x", 1), (606, long[:300], "x", 1), (606, prose(9) + long[:300], "x", 1), (606, long[:300], "x", 1)]


@pytest.mark.parametrize("sizes", [{}, {"SHARD": 3000, "GROUP": 20_000}])
def test_removal_matches_a_plain_version(spark, monkeypatch, rows, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(shared_strings, name, value)
    found = shared_strings.without_shared_strings(spark.createDataFrame(rows, SCHEMA))
    assert sorted((*r[:4], bytes(r.kept)) for r in found.collect()) == sorted(plain(rows))


def test_documents_without_an_id_stay_whole(spark):
    text = "made up for this test, and long enough to count as a string"
    found = shared_strings.without_shared_strings(spark.createDataFrame([(None, text, "x", 1), (1, text, "x", 1), (None, text, "x", 1)], SCHEMA))
    assert [bytes(r.kept).decode() for r in found.collect()] == [text] * 3
    assert shared_strings.without_shared_strings(spark.createDataFrame([], SCHEMA)).count() == 0
