"""Quality filtering by weak supervision: simple rules vote, their reliability is learnt, the posterior decides."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retort.llm.columns import SPACES, count_of, free_name, let, words_of
from retort.session import materialize
from retort.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
STOPS = ".!?\u3002\u0964"  # ends of sentences
WINDOW = 5
BAD, ABSTAIN, GOOD = 0, 1, 2
BELIEF = (0.995, 0.2)  # how often a vote is right on good and on bad documents, before any are seen


def _repeated_words(words: Column) -> Column:
    """Words covered by a five-word window that occurs twice or more in the text."""
    hashes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, *[F.get(words, i + j) for j in range(1, WINDOW)]),
    )

    def covered(found: Column) -> Column:
        ordered = F.array_sort(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(ordered, lambda s: F.filter(
            s, lambda x, k: F.coalesce(x["h"] == F.get(s, k - 1)["h"], F.lit(False)) | F.coalesce(x["h"] == F.get(s, k + 1)["h"], F.lit(False))))
        starts = F.array_sort(F.transform(twice, lambda x: x["i"]))
        steps = let(starts, lambda p: F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def measured(docs: DataFrame, name: str) -> DataFrame:
    """Add a struct column of counts over the whole text: words, symbols, lines and repetition."""
    words, rest = free_name(docs, "_words"), free_name(docs, "_rest")
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    word_chars = F.length(F.array_join(words, ""))
    docs = docs.withColumn(words, words_of(text))
    docs = docs.withColumn(rest, F.regexp_replace(F.array_join(words, ""), r"\p{L}+", ""))  # all but letters
    return docs.withColumn(name, F.struct(
        F.size(words).cast("long").alias("n_words"),
        word_chars.cast("long").alias("word_chars"),
        count_of(F.col(rest), SYMBOLS).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        let(F.col(words), _repeated_words).cast("long").alias("n_repeat_words"),
        count_of(F.col(rest), STOPS).cast("long").alias("n_stops"),
        (word_chars - F.length(rest)).cast("long").alias("n_letters"),
    )).drop(words, rest)


def failed_base(m: Column) -> Column:
    """Too short to judge, or largely made of repeated passages."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def votes(m: Column) -> list[Column]:
    """One vote per rule: BAD below or above its limits, GOOD well inside them, else ABSTAIN."""
    def vote(good: Column, bad: Column) -> Column:
        return F.when(bad, F.lit(BAD)).when(good, F.lit(GOOD)).otherwise(F.lit(ABSTAIN))

    n = m["n_words"]
    return [
        vote(50 * m["n_symbols"] <= n, 10 * m["n_symbols"] > n),
        vote(100 * m["n_letters"] >= 80 * m["word_chars"], 100 * m["n_letters"] < 65 * m["word_chars"]),
        vote(m["word_chars"].between(3 * n, 10 * n), ~m["word_chars"].between(2 * n, 15 * n)),
        vote(m["n_dup_lines"] == 0, 20 * m["n_dup_lines"] > n),
        vote(20 * m["n_repeat_words"] <= n, 10 * m["n_repeat_words"] > n),
        vote(60 * m["n_stops"] >= n, 400 * m["n_stops"] < n),
    ]


def reliability(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> tuple[float, list[tuple[float, float]]]:
    """Expectation-maximisation over counted vote patterns.

    Returns the share of good documents and, per rule, how often its vote is right on good and
    on bad documents. Each starts from a belief that weighs as much as one percent of the
    documents, so a rule that hardly votes stays near it: a rule seldom accuses a good document,
    and knows only one of the many kinds of bad ones.
    """
    total = sum(patterns.values())
    weight = 0.01 * total + 1
    rules = len(next(iter(patterns), ()))
    share, right = 0.9, [BELIEF] * rules
    for _ in range(rounds):
        seen = [[BELIEF[0] * weight, weight, BELIEF[1] * weight, weight] for _ in range(rules)]
        good = 0.9 * weight
        for pattern, n in patterns.items():
            p = posterior(pattern, share, right)
            good += p * n
            for s, vote in zip(seen, pattern):
                if vote != ABSTAIN:
                    s[0] += p * n * (vote == GOOD)
                    s[1] += p * n
                    s[2] += (1 - p) * n * (vote == BAD)
                    s[3] += (1 - p) * n
        share, right = good / (total + weight), [(a / b, c / d) for a, b, c, d in seen]
    return share, right


def posterior(pattern: tuple[int, ...], share: float, right: list[tuple[float, float]]) -> float:
    """Probability that a document with these votes is good."""
    odds = math.log(share / (1 - share))
    for vote, (on_good, on_bad) in zip(pattern, right):
        if vote == GOOD:
            odds += math.log(on_good / (1 - on_bad))
        elif vote == BAD:
            odds += math.log((1 - on_good) / on_bad)
    return 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))


def _judge(rows: DataFrame, m: Column) -> Column:
    """Posterior quality per row, learnt from the votes of all rows that pass the base rules.

    Only counts of vote patterns reach the driver: at most 3 to the power of the rule count.
    """
    cast = votes(m)
    code = reduce(lambda total, v: total * 3 + v, cast, F.lit(0))
    counted = rows.where(~failed_base(m)).groupBy(code.alias("code")).count().collect()
    decode = lambda c: tuple(c // 3 ** i % 3 for i in range(len(cast) - 1, -1, -1))
    share, right = reliability({decode(r["code"]): r["count"] for r in counted})
    table = [posterior(decode(c), share, right) if right else 1.0 for c in range(3 ** len(cast))]
    return F.get(F.lit(table), code)


def quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Judge every document (doc_id, text) on its whole text.

    Returns per row doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept and probability (that the document is good). A document is kept if it
    passes the base rules and its probability reaches `threshold`. A null, empty or blank text
    has no words and fails the base rules. Equal texts get equal results.
    """
    rows = materialize(docs.sparkSession, measured(docs.select("doc_id", "text"), "m").select("doc_id", "m"), "quality")
    m = F.col("m")
    return rows.withColumn("p", _judge(rows, m)).select(
        "doc_id", *[m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        failed_base(m).alias("base_failed"), (~failed_base(m) & (F.col("p") >= threshold)).alias("kept"), F.col("p").alias("probability"))


def keep_good(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that `quality` keeps, with all their columns."""
    name = free_name(docs, "_m")
    rows = materialize(docs.sparkSession, measured(docs, name), "quality")  # filters would repeat the counting
    m = F.col(name)
    return rows.where(~failed_base(m)).where(_judge(rows, m) >= threshold).drop(name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return quality(read_table(spark, folder, "documents"))
