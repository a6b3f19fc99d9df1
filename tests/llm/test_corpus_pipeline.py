"""Mixing against a plain version, rows with missing or repeated ids, tokenizers of other kinds, and the whole pipeline."""

import json
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retort.llm import mixing, near_duplicates, numbering, tokens

SCHEMA = "doc_id long, text string, source string, _copies int, _row string"


def prose(seed, n):
    """Made-up words for the tests."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def plain_mix(rows, targets):
    """Copies per row (doc_id, size, source, order), from one sorted line of all finish times."""
    line = []
    for source, target in targets.items():
        reached, mine = 0, sorted((r for r in rows if r[2] == source), key=lambda r: r[3] % 2**64)  # the hash as an unsigned number
        for _ in range(3):
            for doc_id, size, _, order in mine:
                reached += size
                line.append((reached / target, order, doc_id, size))
    budget, copies = sum(r[1] for r in rows), dict.fromkeys((r[0] for r in rows), 0)
    for _, _, doc_id, size in sorted(line):
        budget -= size
        if budget < 0:
            break
        copies[doc_id] += 1
    return copies


@pytest.mark.parametrize("sizes", [[100] * 20, [1 + i * i % 90 for i in range(200)], [5000] + [3] * 50])
def test_mix_is_cut_exactly_at_the_budget(spark, sizes):
    docs = spark.createDataFrame([(i, "w " * n, "ab"[i % 2], 7, "x") for i, n in enumerate(sizes)], SCHEMA)
    found = mixing.mix_sources(docs).withColumn("order", F.xxhash64("doc_id", F.lit(0))).collect()
    rows = [(r.doc_id, r.size, "ab"[r.doc_id % 2], r.order) for r in found]
    assert {r.doc_id: r.copies for r in found} == plain_mix(rows, {"ab"[r.doc_id % 2]: r.target for r in found})
    if len(set(sizes)) == 1:
        assert sum(r.taken for r in found) == sum(sizes)


def test_mixed_rows_come_in_the_order_of_the_mix(spark):
    docs = spark.createDataFrame([(None if i % 9 == 0 else i // 2, "w " * 10, "ab"[i % 2], 7, str(i)) for i in range(400)], SCHEMA)
    mixed = mixing.mixed_documents(docs)
    found = mixed.collect()
    assert mixed.columns == docs.columns and len(found) == 400
    for start in range(0, 400, 60):  # one third and two thirds by weight
        share = sum(r.source == "a" for r in found[start:start + 60]) / len(found[start:start + 60])
        assert 0.25 < share < 0.42
    assert max(sum(r._row == str(i) for r in found) for i in range(400)) <= 3


def test_texts_without_an_id_or_with_the_same_one_are_documents_of_their_own(spark):
    copy = prose(1, 60)
    rows = [(None, prose(2, 60)), (None, prose(3, 60)), (None, copy), (7, prose(4, 60)), (7, prose(5, 60)), (9, copy), (8, copy + " more"), (None, None)]
    docs = spark.createDataFrame([(i, t, "a", 1, "x") for i, t in rows], SCHEMA)
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, (r for r in rows if r[1] is None or copy not in r[1] or r[0] == 8)))


def test_stored_tables_are_mixed_and_thinned_without_a_copy_of_their_rows(spark, tmp_path, monkeypatch):
    docs = spark.createDataFrame([(i // 2, prose(i % 90, 30), "ab"[i % 2], 7, str(i)) for i in range(120)], SCHEMA)
    docs.repartition(5).write.parquet(str(tmp_path / "docs"))
    docs, written = spark.read.parquet(str(tmp_path / "docs")), []
    monkeypatch.setattr(numbering, "materialize", lambda spark, df, name: written.append(name))
    kept = near_duplicates.keep_one_of_each_group(docs, stored=True).collect()
    assert len(kept) == 90 and len({r.text for r in kept}) == 90
    mixed = mixing.mixed_documents(docs, stored=True).collect()
    assert len(mixed) == 120 and max(sum(r._row == str(i) for r in mixed) for i in range(120)) <= 3
    assert not written


@pytest.mark.parametrize("change", [{"normalizer": None}, {"normalizer": None, "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}}])
def test_other_tokenizers_get_their_own_ids(change):
    import pyarrow as pa
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = json.dumps(json.load(file) | change)
    texts = ["Hello World, hello WORLD.", "", None, "ÀÉ  two\nlines; x2"]
    plain = [[*Tokenizer.from_str(definition).encode(t or "", add_special_tokens=False).ids, 1] for t in texts]
    ids, counts = tokens.WordEncoder(definition).encode(pa.array(texts), 1)
    assert counts.tolist() == [len(p) for p in plain] and ids.tolist() == sum(plain, [])


def test_pipeline_keeps_clean_documents_and_writes_them_in_the_order_of_the_mix(spark, tmp_path):
    item = prose(999, 40)
    docs = [(i, "ab"[i % 2], "en", prose(i, 80) + ".") for i in range(60)]
    docs += [(100, "a", "en", docs[0][3]), (101, "b", "en", prose(101, 50) + " " + item + "."), (102, "a", None, None), (103, None, "en", "*** " * 50)]
    spark.createDataFrame([(i, s, lang, len(t or ""), t) for i, s, lang, t in docs], "doc_id long, source string, lang string, n_chars long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).orderBy("start").collect()
    ids = [r.doc_id for r in found]
    assert set(ids) <= set(range(60)) and len(set(ids)) > 40 and len(ids) >= 58
    assert ids != sorted(ids) and all(a != b for a, b in zip(ids, ids[1:]))
    assert [r.start for r in found] == np.cumsum([0] + [r.n_tokens for r in found])[:-1].tolist()
    text = {i: t for i, _, _, t in docs}
    encoder = tokens.WordEncoder(open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8").read())
    assert all(r.ids_crc32 == zlib.crc32(np.array([*encoder._whole(text[r.doc_id]), 1], "<u4").tobytes()) for r in found)
