"""Two-class Gini trees for many groups, grown side by side.

All trees of all groups gain one level from one histogram of their rows, so the number of jobs
depends on the depth alone. Groups may be of any size: histograms are summed before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retort.functions.columns import uniform
from retort.session import materialize

QUANTILES = 20  # candidate cuts per feature and class
MIN_LEAF = 3


def _binned(rows: DataFrame, group: str, features: Sequence[str], label: str) -> DataFrame:
    """(group, y, bins): for every feature how many of its group's cuts lie below the value.

    Cuts are quantiles of each class, its ends included, so a rare class has cuts of its own.
    """
    shares = [i / QUANTILES for i in range(QUANTILES + 1)]
    by_class = rows.groupBy(group, label).agg(*[F.percentile_approx(c, shares, 10_000).alias(c) for c in features])
    cuts = by_class.groupBy(group).agg(*[F.array_distinct(F.flatten(F.collect_list(c))).alias(f"_{c}") for c in features])
    place = lambda c: F.size(F.filter(f"_{c}", lambda cut: cut < F.col(c))).cast("short")
    return rows.join(cuts, group).select(group, F.col(label).cast("int").alias("y"), F.array(*[place(c) for c in features]).alias("bins"))


def tree_importances(rows: DataFrame, group: str, features: Sequence[str], label: str, depth: int = 5, trees: int = 1, seed: int = 0) -> DataFrame:
    """How much each feature separates the two classes of its group: (group, feature, importance).

    `label` is 0 or 1. Importances are the Gini gains of a tree of `depth` levels with at least
    MIN_LEAF rows per leaf, as shares of 1. With several `trees`, each sees a bootstrap of the rows
    and about half of the features at every node, and the gains of all are added up. Rows with a missing feature take no part; a
    feature that is never split on, or a group of one class, has no row.
    """
    spark = rows.sparkSession
    complete = rows.dropna(subset=[*features, label, group])
    level = materialize(spark, _binned(complete, group, features, label).withColumn("row", F.monotonically_increasing_id()), "binned")
    draw, weight = uniform(seed, F.col("row"), F.col("tree")), F.lit(0)
    for passed in (0.3679, 0.7358, 0.9197, 0.9810, 0.9963):  # the Poisson distribution of mean 1
        weight = weight + (draw > passed).cast("int")
    level = level.withColumn("tree", F.explode(F.sequence(F.lit(1), F.lit(trees)))).withColumn("node", F.lit(1))
    level = level.withColumn("w", weight if trees > 1 else F.lit(1)).where("w > 0").drop("row")

    node, gains = [group, "tree", "node"], []
    for _ in range(depth):
        seen = level.select(*node, "y", "w", F.posexplode("bins").alias("feature", "bin"))
        if trees > 1:
            seen = seen.where(uniform(seed + 1, F.col("tree"), F.col("node"), F.col("feature")) < 0.5)
        seen = seen.groupBy(*node, "feature", "bin").agg(F.sum("w").alias("n"), F.sum(F.col("w") * F.col("y")).alias("p"))
        all_bins = Window.partitionBy(*node, "feature")
        upto = all_bins.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
        seen = seen.select(*node, "feature", "bin", *[F.sum(c).over(w).alias(f"{side}_{c}") for side, w in (("left", upto), ("all", all_bins)) for c in ("n", "p")])
        seen = seen.withColumn("right_n", F.col("all_n") - F.col("left_n")).withColumn("right_p", F.col("all_p") - F.col("left_p"))
        seen = seen.where((F.col("left_n") >= MIN_LEAF) & (F.col("right_n") >= MIN_LEAF))
        impurity = lambda side: 2 * F.col(f"{side}_p") * (F.col(f"{side}_n") - F.col(f"{side}_p")) / F.col(f"{side}_n")
        seen = seen.withColumn("gain", impurity("all") - impurity("left") - impurity("right")).where("gain > 1e-9")
        best = F.max(F.struct("gain", (-F.col("feature")).alias("f"), (-F.col("bin")).alias("b")))
        splits = materialize(spark, seen.groupBy(*node).agg(best.alias("s")).select(*node, "s.gain", (-F.col("s.f")).alias("feature"), (-F.col("s.b")).alias("cut")), "splits")
        gains.append(splits)
        right = (F.get("bins", F.col("feature")) > F.col("cut")).cast("int")
        level = materialize(spark, level.join(splits, node).withColumn("node", 2 * F.col("node") + right).drop("gain", "feature", "cut"), "level")
    total = gains[0]
    for more in gains[1:]:
        total = total.unionByName(more)
    total = total.groupBy(group, "feature").agg(F.sum("gain").alias("gain"))
    name = F.get(F.lit(list(features)), F.col("feature"))
    return total.select(group, name.alias("feature"), (F.col("gain") / F.sum("gain").over(Window.partitionBy(group))).alias("importance"))
