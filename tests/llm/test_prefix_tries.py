"""The conversation prefix tree against a plain one; all turns are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from retort.llm import prefix_tries

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string, node int"


def plain_tree(rows):
    members = {}
    for conv_id, turns, *_ in rows:
        path = tuple((role or "", text or "") for role, text in turns or ())
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append((conv_id, len(path)))
    for node, ids in members.items():
        inside = [n for n in members if n[:len(node)] == node]
        children = lambda x: sum(len(n) == len(x) + 1 and n[:len(x)] == x for n in members)
        ends = ",".join(str(c) for c, depth in sorted(ids) if depth == len(node))
        yield (min(ids)[0], len(node), min(members[node[:-1]])[0] if node else None, len(ids), children(node), sum(not children(n) for n in inside),
               sum((len(members[n]) - 1) * len(n[-1][1]) for n in inside if n), hashlib.sha256(ends.encode()).hexdigest())


@pytest.mark.parametrize("shard, piece", [(5000, 4096), (3, 2), (1, 1)])
def test_tree_matches_a_plain_one(spark, monkeypatch, shard, piece):
    monkeypatch.setattr(prefix_tries, "SHARD", shard)
    monkeypatch.setattr(prefix_tries, "PIECE", piece)
    rng = random.Random(3)
    rows = [(i, [(rng.choice(["user", "model"]), rng.choice(["a", "ab", "é", ""])) for _ in range(rng.randint(0, 5))], "x", 1) for i in range(60)]
    rows += [(i, [("user", "hello"), ("model", "hi")], None, None) for i in range(100, 115)]  # one conversation that many repeat
    rows += [(200, None, "x", 1), (201, [], "x", 1), (202, [(None, None)], "x", 1), (202, [("", "")], "x", 1), (203, [("user", "x")] * 300, "x", 1)]
    key = lambda r: (r[1], r[0], r[3:])
    found = prefix_tries.prefix_tree(spark.createDataFrame(rows, SCHEMA))
    assert sorted(map(tuple, found.collect()), key=key) == sorted(plain_tree(rows), key=key)


def test_no_conversations_have_no_nodes(spark):
    assert prefix_tries.prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0
    assert prefix_tries.prefix_tree(spark.createDataFrame([(None, [("user", "x")], None, None)], SCHEMA)).count() == 0


def test_double_array_finds_what_it_holds():
    rng = random.Random(4)
    keys = sorted({tuple(rng.choices(range(40), k=rng.randint(1, 6))) for _ in range(500)})
    shared = [next((d for d, (a, b) in enumerate(zip(x, y)) if a != b), min(len(x), len(y))) for x, y in zip(keys, keys[1:])]
    trie = prefix_tries.DoubleArray([np.array(k) for k in keys], np.array([0, *shared]))
    prefixes = {k[:d] for k in keys for d in range(len(k) + 1)}
    places = {}
    for key in [*prefixes, *[tuple(rng.choices(range(45), k=3)) for _ in range(500)]]:
        state = np.array([0])
        for c in key:
            state = trie.child(state, np.array([c])) if state[0] >= 0 else state
        assert (state[0] >= 0) == (key in prefixes)
        if key in prefixes:
            places[key] = int(state[0])
    assert len(set(places.values())) == len(prefixes)
