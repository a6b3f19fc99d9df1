"""The tree of conversation prefixes, from double-array tries over sorted ranges of conversations.

A node is a distinct sequence of first turns. What conversations have in common is found once,
however many of them begin alike, and every node knows how much text its subtree would save.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retort.llm.numbering import numbered
from retort.session import materialize

SHARD = 5000  # distinct conversations of one trie
PIECE = 4096  # ids that are joined into one text before they are hashed
TURN = 20  # bytes of a turn: 16 of its digest, 4 of its text's length
NODE_SCHEMA = ("node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, "
               "saved_tokens long, ends_sha256 string")


class DoubleArray:
    """A trie over sorted, distinct sequences of dense ids, as two arrays.

    The child of state s under id c is base[s] + c, and check of that place is s; state 0 is the root.
    """

    def __init__(self, sequences: list[np.ndarray], shared: np.ndarray):
        """`shared`: how many ids each sequence has in common with the one before it."""
        self._base, self._check, self._used, self._next = [0], [-1], bytearray(b"\1"), 1
        todo = [(0, 0, len(sequences), 0)]
        while todo:
            state, low, high, depth = todo.pop()
            if low < high and len(sequences[low]) == depth:
                low += 1  # ends here
            if high - low == 1:
                for c in sequences[low][depth:].tolist():
                    state = self._place(state, [c])
            elif low < high:
                cuts = [low, *(low + 1 + np.flatnonzero(shared[low + 1:high] == depth)).tolist(), high]
                ids = [int(sequences[i][depth]) for i in cuts[:-1]]
                self._place(state, ids)
                todo += [(self._base[state] + c, a, b, depth + 1) for c, a, b in zip(ids, cuts, cuts[1:])]
        self.base, self.check = np.array(self._base), np.array(self._check)

    def _place(self, state: int, ids: list[int]) -> int:
        """Give a state's children free places; returns the last one."""
        low, reach = min(ids), max(ids) + 1
        slot = max(self._next, low + 1)  # of the smallest id
        while True:
            missing = slot - low + reach - len(self._used)
            if missing > 0:
                missing += len(self._used) // 2
                self._used += bytes(missing)
                self._base += [0] * missing
                self._check += [-1] * missing
            base = slot - low
            if not any(self._used[base + c] for c in ids):
                break
            slot = self._free(slot + 1)
        for c in ids:
            self._used[base + c] = 1
            self._check[base + c] = state
        self._base[state] = base
        if slot == self._next:
            self._next = self._free(slot)
        return base + ids[-1]

    def _free(self, start: int) -> int:
        slot = self._used.find(0, start)
        return slot if slot >= 0 else max(start, len(self._used))

    def child(self, states: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The children of states under ids, -1 where there is none."""
        places = self.base[states] + ids
        inside = places < len(self.check)
        places = np.where(inside, places, 0)
        return np.where(inside & (self.check[places] == states), places, -1)


def _nodes(rows: pa.Table) -> pa.Table:
    """What one range of sorted conversations adds to each node on their paths."""
    rows = rows.sort_by("position")
    paths = rows.column("path").to_pylist()
    own = rows.column("own").to_numpy()
    size = np.array([len(p) // TURN for p in paths])
    records = pa.FixedSizeBinaryArray.from_buffers(pa.binary(TURN), int(size.sum()), [None, pa.py_buffer(b"".join(paths))])
    coded = records.dictionary_encode()
    lengths = np.frombuffer(b"".join(paths), np.uint8).reshape(-1, TURN)[:, 16:].copy().view(">u4").ravel().astype(np.int64)

    # one element for every node on every path: the root, then one per turn
    ends = np.cumsum(size + 1)
    begins = ends - size - 1
    owner = np.repeat(np.arange(len(paths)), size + 1)
    depth = np.arange(ends[-1]) - begins[owner]
    ids, tokens = np.full(ends[-1], -1), np.zeros(ends[-1], np.int64)
    ids[depth > 0], tokens[depth > 0] = coded.indices.to_numpy(), lengths
    before = np.maximum(owner - 1, 0)
    same = (owner > 0) & (depth <= size[before])
    same &= ids == ids[np.where(same, begins[before] + depth, 0)]
    common = np.minimum.reduceat(np.where(same, depth + size.max() + 2, depth), begins)  # the first depth that is new
    common = np.where(common > size, size + 1, common)
    new = depth >= common[owner]
    leaf = np.append(common[1:] <= size[:-1], True)

    # walk all own conversations through the trie, a turn at a time
    mine = np.flatnonzero(own)
    trie = DoubleArray([ids[begins[i] + 1:ends[i]] for i in mine], np.append(0, common[mine[1:]] - 1))
    state = np.zeros(len(ids), np.int64)
    for d in range(1, int(size[mine].max()) + 1):
        at = begins[mine[size[mine] >= d]] + d
        state[at] = trie.child(state[at - 1], ids[at])

    # subtree sums of a path: what lies at or below each of its nodes
    n = rows.column("n").to_numpy()
    def below(values: np.ndarray) -> np.ndarray:
        upto = np.cumsum(values)
        return upto[ends - 1][owner] - upto + values

    saved = n[owner] * below(tokens) - below(tokens * new)
    used = np.flatnonzero(own[owner])
    states, first, index = np.unique(state[used], return_index=True, return_inverse=True)
    first = used[first]

    def total(values: np.ndarray, places: np.ndarray = index) -> np.ndarray:
        out = np.zeros(len(states), np.int64)
        np.add.at(out, places, values)
        return out

    least = np.full(len(states), np.iinfo(np.int64).max)
    np.minimum.at(least, index, rows.column("conv_id").to_numpy()[owner[used]])
    inner = depth[used] > 0
    parent = np.searchsorted(states, state[used[inner] - 1])
    digests, stack = {}, [hashlib.md5(usedforsecurity=False)]
    digests[0] = stack[0].digest()
    for node in np.sort(first).tolist():
        if d := int(depth[node]):
            i = owner[node]
            path = stack[d - 1].copy()
            path.update(paths[i][(d - 1) * TURN:d * TURN])
            stack[d:] = [path]
            digests[int(state[node])] = path.digest()
    closing = dict(zip(state[ends[mine] - 1].tolist(), rows.column("ends_sha256").take(pa.array(mine)).to_pylist()))
    return pa.table([
        pa.array([digests[s] for s in states.tolist()], pa.binary()),
        pa.array([digests[int(state[f - 1])] if depth[f] else None for f in first.tolist()], pa.binary()),
        pa.array(depth[first]), pa.array(least), pa.array(total(n[owner[used]])), pa.array(total(new[used[inner]], parent)),
        pa.array(total(leaf[owner[used]])), pa.array(total(saved[used])), pa.array([closing.get(s) for s in states.tolist()], pa.string()),
    ], names=["node", "parent", "depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"])


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 per group over its sorted pieces, which may span batches."""
    now = total = None
    for batch in batches:
        groups, found = [], []
        for group, ids in zip(batch.column("group").to_pylist(), batch.column("ids").to_pylist()):
            if group != now:
                if total is not None:
                    groups.append(now)
                    found.append(total.hexdigest())
                now, total = group, hashlib.sha256(ids.encode())
            else:
                total.update(b"," + ids.encode())
        yield pa.record_batch([pa.array(groups, pa.int64()), pa.array(found, pa.string())], names=["group", "ends_sha256"])
    if total is not None:
        yield pa.record_batch([pa.array([now]), pa.array([total.hexdigest()])], names=["group", "ends_sha256"])


def _path(turns: Column) -> Column:
    """A conversation as bytes that sort by its turns: for each one a digest of role and text, and the text's length."""
    def turn(t: Column) -> Column:
        role, text = F.coalesce(t["role"], F.lit("")), F.coalesce(t["text"], F.lit(""))
        return F.concat(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.char_length(text)), 8, "0"))
    return F.unhex(F.array_join(F.transform(F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>")), turn), ""))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """The nodes of all prefixes of `conversations` (conv_id long, turns array<struct<role, text>>).

    A node stands for a distinct sequence of first turns (role and text), the root for none; its
    members are the conversations that start with it. Returns per node conv_id (the smallest
    member), depth, parent_conv_id (null at the root), n_convs (members), n_children, n_leaves
    (childless nodes in its subtree, itself included), saved_tokens (the code points that storing
    every text of the subtree once would save) and ends_sha256 (digest of the ascending,
    comma-joined ids of members that end at the node).

    Equal conversations are counted first and enter once. The distinct ones are sorted, cut into
    ranges of 5,000 and packed into a trie per range; nodes on the border of ranges, such as a first
    turn that very many share, get their parts added up. Null turns count as none, null roles and texts
    as empty; rows without an id are left out, rows that repeat one are members of their own. An
    empty table has no nodes.
    """
    spark = conversations.sparkSession
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), _path(F.col("turns")).alias("path"))
    rows = materialize(spark, numbered(materialize(spark, rows, "paths"), ["path"], ["conv_id"]), "conversations")

    pieces = rows.groupBy("group", F.floor(F.col("position") / PIECE).alias("piece")).agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = pieces.repartition("group").sortWithinPartitions("group", "piece").select("group", "ids").mapInArrow(_digests, "group long, ends_sha256 string")
    distinct = rows.where("position = 0").select("path", "conv_id", F.col("group_size").alias("n"), "group").join(ends, "group").drop("group")

    line = numbered(materialize(spark, distinct, "distinct"), [], ["path"])
    shard, place = F.floor(F.col("position") / SHARD), F.col("position") % SHARD
    # the ends of a range are shown to its neighbours as well, who need them to tell which nodes are new
    shards = F.array_compact(F.array(shard, F.when(place == 0, shard - 1), F.when(place == SHARD - 1, shard + 1)))
    line = line.withColumn("shard", F.explode(shards)).where((F.col("shard") >= 0) & (F.col("shard") * SHARD < F.col("group_size")))
    line = line.select("shard", "position", (F.col("shard") == shard).alias("own"), "path", "conv_id", "n", "ends_sha256")
    nodes = line.groupBy("shard").applyInArrow(_nodes, NODE_SCHEMA)

    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    nodes = nodes.groupBy("node").agg(F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *sums, F.max("ends_sha256").alias("ends_sha256"))
    nodes = materialize(spark, nodes, "nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
