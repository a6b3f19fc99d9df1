"""The dataset manifest against a plain tree."""

import hashlib

from pyspark.sql import functions as F

from retort.llm import merkle

SCHEMA = "doc_id long, source string, text string, position string, count int"


def join(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([join(levels[-1][i:i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_proofs(rows):
    """(doc_id, leaf, subroot, root, steps) of every row, worked out with whole trees in memory."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {}
    for doc_id, source, text, *_ in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, join([field(doc_id), field(text)])))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [plain_levels([leaf for *_, leaf in sorted(groups[s])]) for s in names]
    top = plain_levels([tree[-1][0] for tree in trees])
    for g, (name, tree) in enumerate(zip(names, trees)):
        for i, (known, doc_id, leaf) in enumerate(sorted(groups[name])):
            steps = []
            for levels, at in ((tree, i), (top, g)):
                for level in levels[:-1]:
                    run = level[at - at % 16:at - at % 16 + 16]
                    steps.append((at % 16, run[:at % 16] + run[at % 16 + 1:]))
                    at //= 16
            yield doc_id if known else None, leaf, tree[-1][0], top[-1][0], steps


def proofs_of(spark, rows, tmp_path):
    table = spark.createDataFrame(rows, SCHEMA).withColumn("leaf", merkle.row_digest("doc_id", "text"))
    merkle.write_manifest(table, str(tmp_path / "manifest"), keep=["text", "position"])
    return merkle.proofs(spark, str(tmp_path / "manifest"))


def test_proofs_match_whole_trees(spark, tmp_path):
    # a source of three stored levels, one of exactly 16 rows, lone rows, ties, nulls and repeated rows
    rows = [(i, "hot", f"text {i}", "x", 1) for i in range(4400)] + [(i, "b", None, None, 2) for i in range(16)]
    rows += [(i, f"s{i}", "é", "x", None) for i in range(20)] + [(7, None, "a", "x", 1), (7, None, "a", "x", 1), (7, None, "b", "x", 1), (None, None, "", "x", 1)]
    found = proofs_of(spark, rows, tmp_path).select("item.doc_id", "leaf", "subroot", "root", "proof").collect()
    key = lambda r: (str(r[0]), r[1], str(r[4]))
    found = sorted(((*r[:4], [(s.place, s.siblings) for s in r.proof]) for r in found), key=key)
    assert found == sorted(plain_proofs(rows), key=key)


def test_an_altered_row_does_not_fold_to_the_root(spark, tmp_path):
    proofs = proofs_of(spark, [(i, "ab"[i % 2], f"Text {i}", "x", 1) for i in range(40)], tmp_path)
    copy = merkle.row_digest("item.doc_id", F.when(F.col("item.doc_id") % 5 == 0, F.lower("item.text")).otherwise(F.col("item.text")))
    same = proofs.select("item.doc_id", (merkle.folded(copy, F.col("proof")) == F.col("root")).alias("same")).collect()
    assert {r.doc_id: r.same for r in same} == {i: i % 5 != 0 for i in range(40)}


def test_a_lone_row_is_the_root_and_an_empty_table_has_no_proofs(spark, tmp_path):
    lone = proofs_of(spark, [(1, "a", "x", None, None)], tmp_path / "lone").first()
    assert lone.leaf == lone.subroot == lone.root and lone.proof == []
    assert proofs_of(spark, [], tmp_path / "none").count() == 0
