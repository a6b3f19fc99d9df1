"""The text jobs on small tables built here, against plain Python and with odd rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest

from retort.llm import decontamination, language, licenses, mixing, near_duplicates, quality, repeated_spans, site_style, tokens, warc
from retort.llm.superminhash import signatures

SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def prose(seed: int, n: int) -> list[str]:
    """Made-up words for the tests."""
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows():
    base = prose(1, 200)
    near = base[:150] + ["changed"] + base[151:]
    return [
        (1, " ".join(base), "en", "a", "x"), (2, " ".join(near), "en", "a", "x"), (3, " ".join(near).upper(), "en", None, None),
        (4, " ".join(prose(2, 300) + base[:60]), "de", "b", "x"), (5, "", None, "b", "x"), (6, None, None, None, None),
        (7, "two words", "de", "a", "x"), (8, "Two \n words", "de", "a", "x"), (9, " \t\n", "de", "c", "x"),
        (10, " ".join(prose(3, 30_000)), "de", "c", "x"), (11, " ".join(prose(4, 40)), "en", "b", "x"), (11, " ".join(prose(4, 40)), "en", "b", "x"),
    ]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()}


def test_signature_places_estimate_similarity():
    rng = np.random.default_rng(1)
    a = rng.integers(0, 1 << 63, 1000).astype(np.uint64)
    b = np.append(a[:800], rng.integers(0, 1 << 63, 200).astype(np.uint64))
    s = signatures(np.concatenate([a, b, a[:1]]), np.array([1000, 1000, 0, 1]), 100)
    assert abs((s[0] == s[1]).mean() - 800 / 1200) < 0.15
    assert (s[2] == np.iinfo(np.uint64).max).all() and len(np.unique(s[3] >> np.uint64(32))) == 100


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(5), []
    for family in range(12):
        base = prose(family, 120)
        for _ in range(15):
            copy = list(base)
            for _ in range(rng.randint(0, 6)):
                copy[rng.randrange(120)] = "edit" + str(rng.random())
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if 100 * both >= 80 * (len(sets[i]) + len(sets[j]) - both):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(group))


def test_near_duplicates_of_odd_rows(docs, none, rows):
    found = [tuple(r) for r in near_duplicates.near_duplicates(docs).collect()]
    assert len(found) == len(rows)
    assert {(i, n, c) for i, n, c, _ in found} == {(i, len(shingles(t)), {2: 1, 3: 1, 8: 7}.get(i, i)) for i, t, *_ in rows}
    kept = near_duplicates.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6, 7, 9, 10, 11]
    assert near_duplicates.near_duplicates(none).count() == 0


def test_quality_keeps_prose_and_drops_symbols(spark, docs, none):
    junk = [(i, " ".join(w + "***" for w in prose(i, 60)), "en", "a", "x") for i in range(100, 120)]
    good = [(i, " ".join(prose(i, 60)) + ".", "en", "a", "x") for i in range(200, 400)]
    table = spark.createDataFrame(junk + good, SCHEMA)
    assert {r.doc_id for r in quality.quality(table).where("kept").collect()} == {r[0] for r in good}
    assert {r.doc_id for r in quality.keep_good(table).collect()} == {r[0] for r in good}
    odd = {r.doc_id: r for r in quality.quality(docs).collect()}
    assert odd[6].n_words == 0 and odd[6].base_failed and not odd[6].kept and odd[10].n_words == 30_000
    repeated = spark.createDataFrame([(1, "a b c d e f a b c d e\nx\nx\n \n \n")], "doc_id long, text string")
    row = quality.quality(repeated).first()
    assert (row.n_words, row.n_repeat_words, row.n_dup_lines, row.word_chars) == (13, 10, 1, 13)
    assert quality.quality(none).count() == quality.keep_good(none).count() == 0


def test_benchmark_items_are_found_by_containment(spark, docs, none):
    base = prose(2, 300)
    items = [(1, " ".join(base[100:140]).upper()), (2, " ".join(base[100:130] + prose(9, 30))), (3, None), (4, ""), (5, "two words"), (6, " ".join(prose(3, 30_000)[-50:]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()}
    assert found == {(4, 1), (7, 5), (8, 5), (10, 6)}
    assert {r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()} == {1, 2, 3, 5, 6, 9, 11}
    assert decontamination.contaminated(none, benchmark).count() == decontamination.contaminated(docs, benchmark.limit(0)).count() == 0


def test_mix_meets_targets(spark, docs, none):
    sizes = [(i, "w " * (1 + i % 7), "en", s, "x") for i, s in enumerate(["a"] * 3000 + ["b"] * 300 + [None] * 900)]
    found = mixing.mix_sources(spark.createDataFrame(sizes, SCHEMA)).toPandas()
    assert found.taken.le(3 * found["size"]).all() and found["size"].sum() - 30 <= found.taken.sum() <= found["size"].sum()
    by = found.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert ((by.taken - by.target).abs() <= 60).all()
    assert by.target.max() <= 3 * by.index.max() and by.target.sum() == pytest.approx(found["size"].sum())
    assert mixing.mix_sources(docs).count() == docs.count() and mixing.mix_sources(none).count() == 0
    assert mixing.mixed_documents(docs).columns == docs.columns


def test_token_files_round_trip(spark, docs, none, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoder, start, want = Tokenizer.from_file(path), 0, []
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 1]
        want.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in tokens.encoded_documents(spark, docs, path).collect()) == want
    assert tokens.encoded_documents(spark, none, path).count() == 0


def test_repeated_passages_go_from_later_documents(docs, none, rows):
    unique = {i: (t or "").split() for i, t, *_ in rows}
    first = {}
    for i in sorted(unique):
        for k in range(len(unique[i]) - 12):
            first.setdefault(tuple(unique[i][k:k + 13]), i)
    for r in repeated_spans.without_repeats(docs).collect():
        words = unique[r.doc_id]
        cut = {j for k in range(len(words) - 12) if first[tuple(words[k:k + 13])] < r.doc_id for j in range(k, k + 13)}
        assert (r.n_words, r.n_removed, r.text) == (len(words), len(cut), " ".join(w for j, w in enumerate(words) if j not in cut))
    assert repeated_spans.without_repeats(none).count() == 0


def test_languages_are_told_apart(spark, none):
    texts = {"aa": "kalo mana tiro ", "bb": "schtr pfung krrz "}
    table = spark.createDataFrame([(i, texts[lang] * (i % 5 + 1), lang, "s", "x") for i in range(60) for lang in [("aa", "bb")[i % 2]]]
                                  + [(90, None, "aa", "s", "x"), (91, "12 34", "aa", "s", "x"), (92, "schtr", None, "s", "x")], SCHEMA)
    found = {r.doc_id: r for r in language.identify_language(table).collect()}
    assert all(found[i].lang_pred == ("aa", "bb")[i % 2] and 0 <= found[i].score <= 1 for i in range(60))
    assert [found[i].lang_pred for i in (90, 91, 92)] == ["und", "und", "bb"]
    assert found[7].held_out == (zlib.crc32(b"7") % 5 == 0)
    assert language.identify_language(none).count() == 0


def test_page_text_leaves_out_what_surrounds_it(spark):
    page = ("<html><body><nav>menu</nav><div class='cookie-notice'>ok</div><article><h1>Title &amp; more</h1><p>One <b>bold</b>\n line<p>Two<br>lines"
            "<aside>x</aside></article><div id=comments>first!</div><footer>f</footer></body></html>")
    site = [(i, "http://h.example/", f"<div><p>Shown everywhere</p><section>text {i}</section></div>") for i in range(10, 20)]
    found = {r.page_id: r for r in site_style.main_text(spark.createDataFrame([(1, "http://a.example", page), (2, None, None), *site], "page_id long, url string, html string")).collect()}
    assert found[1].text == "Title & more\n\nOne bold line\n\nTwo lines" and found[1].n_chars == len(found[1].text)
    assert found[2].text == "" and found[12].text == "text 12"


def test_page_text_survives_copies_and_shared_headings(spark):
    pages = [(i, "http://copies.example/", "<div><p>One page, captured often</p></div>") for i in range(6)]
    pages += [(i, "http://cook.example/", f"<main><p>Our kitchen</p><article><h2>Ingredients</h2><p>{'same' if i < 190 else i}</p></article></main>") for i in range(10, 200)]
    found = {r.page_id: r.text for r in site_style.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found[0] == "One page, captured often"
    assert found[10] == "Ingredients\n\nsame" and found[195] == "Ingredients\n\n195"


@pytest.mark.parametrize("page, text", [
    ("<div class='content has-sidebar'><p>Body</p></div>", "Body"),
    ("<article class='post comments-open'><p>Body</p></article>", "Body"),
    ("<article class='post share'><p>Body</p></article>", "Body"),
    ("<div class='content sidebar'><div><article><p>Body</p></article></div></div><p>x</p>", "Body"),
    ("<div class='related'><article><p>Body</p></article></div>", "Body"),
    ("<div class=widget role=main><p>Body</p></div>", "Body"),
    ("<article><p>Body</p></article><div id=comments><article class=comment><p>First!</p></article></div>", "Body"),
    ("<div><p>Body</p></div><div class='menu'><p>Home</p></div><div class='Cookie-Notice'>ok</div>", "Body"),
])
def test_class_words_do_not_remove_the_article(page, text):
    assert "\n\n".join(x for _, _, x in site_style.blocks(page)) == text


def test_archives_round_trip(spark):
    same = "é" * 600
    pages = [(1, "http://www.a.example/x", same), (2, "http://b.example", same), (3, None, None), (4, "not a url", "short"), (5, "http://[bad", "short"), (5, "http://[bad", "short")]
    found = {r.page_id: r for r in warc.archived_pages_of(spark, spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    for i, _, html in pages:
        payload = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert found[i].payload == (None if i == 1 else payload)


def test_license_notices(spark, none):
    lines = ["Released under the MIT License.", "this work is licensed under the GNU General Public License, version 3", "She renewed her driving licence on the way home."]
    table = spark.createDataFrame([(1, "\n".join(["plain words", *lines])), (2, None), (3, "")], "doc_id long, text string")
    found = {(r.doc_id, r.paragraph): (r.family, r.confirmed) for r in licenses.license_notices(table).collect()}
    assert found == {(1, 1): ("MIT", True), (1, 2): ("GPL", True)}
    assert licenses.license_notices(none).count() == 0


def test_license_notices_in_other_words(spark):
    # made-up notices, none of them a template
    notices = {"Available under CC BY 4.0.": "CC-BY", "Distributed under GPLv3 or later": "GPL", "Apache-2.0": "Apache", "The code may be shared under the MIT License": "MIT",
               "This work is licensed under the GNU Lesser General Public License, version 3.": None, "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.": None}
    table = spark.createDataFrame([(i, x) for i, x in enumerate([*notices, *(" ".join(prose(i, 12)) for i in range(200))])], "doc_id long, text string")
    found = {r.doc_id: r for r in licenses.license_notices(table).collect()}
    assert set(found) == set(range(len(notices)))
    for i, family in enumerate(notices.values()):
        assert found[i].family == family if family else not found[i].confirmed
