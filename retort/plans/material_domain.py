"""Materials classification and applicability domain by nearest neighbours, their
tuning and evaluation, and subspace voting ensembles."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retort.operators import split, stats
from retort.operators.neighbors import knn_join
from retort.plans.materials import ID, SPLIT_SEED, TARGET, TEST_SIZE, complete, labelled, load, model_rows, with_label
from retort.session import materialize


def standardized(df: DataFrame, train: DataFrame, kept: list[str], keep_cols=(ID,)) -> DataFrame:
    """Complete rows of `df` on the scale of the training rows, written once: neighbour searches read
    them many times, and planning slows down with every copy of the arithmetic on all the columns."""
    row = train.agg(*[F.avg(c).alias(f"m{i}") for i, c in enumerate(kept)], *[F.stddev_samp(c).alias(f"s{i}") for i, c in enumerate(kept)]).collect()[0]
    z = [((F.col(c) - F.lit(row[f"m{i}"])) / F.lit(row[f"s{i}"] if row[f"s{i}"] else 1.0)).alias(c) for i, c in enumerate(kept)]
    return materialize(df.sparkSession, complete(df, kept).select(*keep_cols, *z), "standardized")


def knn_domain(all_z: DataFrame, train_z: DataFrame, kept: list[str], k: int = 5, rate: float = 0.8, id_col: str = ID, exclude_self: bool = True):
    """Mean distance to the k nearest training rows; inside when <= the training order statistic."""
    train_nn = knn_join(train_z, train_z, id_col, id_col, kept, k, True)
    train_mean = train_nn.groupBy("query_id").agg(F.avg("distance").alias("mean_distance"))
    n = train_mean.count()
    m = max(1, int(round(n * rate)))
    threshold = stats.order_statistic(train_mean, "mean_distance", m)
    nn = knn_join(all_z, train_z, id_col, id_col, kept, k, exclude_self)
    md = nn.groupBy(F.col("query_id").alias(id_col)).agg(F.avg("distance").alias("mean_distance"))
    out = all_z.select(id_col).join(md, id_col, "left")
    return out.select(id_col, "mean_distance", F.lit(threshold).cast("double").alias("threshold"), F.coalesce(F.col("mean_distance") <= F.lit(threshold), F.lit(False)).alias("inside")), threshold


def _setup(spark: SparkSession, folder: str):
    """All materials, the complete ones, those of them with a label, and the model's columns."""
    df = load(spark, folder)
    rows, train, kept, _ = model_rows(df)
    return df, rows, train, kept


def material_knn_domain(spark: SparkSession, folder: str, k: int = 5, rate: float = 0.8) -> DataFrame:
    """Inside/outside the applicability domain by mean distance to the nearest training materials."""
    df, rows, train, kept = _setup(spark, folder)
    all_z = standardized(rows, train, kept, (ID, TARGET))
    train_z = labelled(all_z)
    out, _ = knn_domain(all_z, train_z, kept, k, rate)
    return out


def splits_of(df: DataFrame) -> DataFrame:
    return split.random_split(labelled(df).select(ID), ID, TEST_SIZE, SPLIT_SEED).select(ID, "split")


def vote(neighbours: DataFrame, labels: DataFrame, keys=("query_id",)) -> DataFrame:
    """Most frequent neighbour label per key; ties go to the lesser label."""
    lab = neighbours.join(labels.select(F.col(ID).alias("train_id"), "label"), "train_id")
    counts = lab.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("votes"))
    best = counts.groupBy(*keys).agg(F.min_by(F.struct("label", "votes"), F.struct(-F.col("votes"), F.col("label"))).alias("_w"))
    return best.select(*keys, F.col("_w.label").alias("predicted"), F.col("_w.votes").cast("int").alias("n_votes"))


def knn_classify(df: DataFrame, rows: DataFrame, train: DataFrame, kept: list[str], k: int = 5) -> DataFrame:
    splits = splits_of(df)
    all_z = standardized(rows, train, kept, (ID, TARGET))
    labels = with_label(labelled(all_z)).select(ID, "label").join(splits.where(F.col("split") == "train"), ID, "left_semi")
    train_z = all_z.join(labels, ID, "left_semi")
    nn = knn_join(all_z, train_z, ID, ID, kept, k, True)
    return vote(nn, labels).withColumnRenamed("query_id", ID)


def material_knn_classify(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """High/low critical-temperature class by majority of the k nearest training materials."""
    df, rows, train, kept = _setup(spark, folder)
    return knn_classify(df, rows, train, kept, k).select(ID, "predicted", "n_votes")


def tune_knn(spark: SparkSession, folder: str, max_neighbors: int = 20) -> DataFrame:
    """Pooled cross-validated accuracy of k-NN for 1..20 neighbours, stratified 5 folds."""
    _, _, train, kept = _setup(spark, folder)
    z = standardized(train, train, kept, (ID, TARGET))
    labels = with_label(z).select(ID, "label")
    folds = split.assign_folds(labels, ID, 5, "stratified", "label")
    z = z.join(folds.select(ID, "fold"), ID)
    nn = knn_join(z, z, ID, ID, kept, max_neighbors, True, group="fold")
    lab = nn.join(labels.select(F.col(ID).alias("train_id"), "label"), "train_id")
    per_n = lab.withColumn("n_neighbors", F.explode(F.sequence(F.col("rank"), F.lit(max_neighbors))))
    counts = per_n.groupBy("query_id", "n_neighbors", "label").agg(F.count(F.lit(1)).alias("votes"))
    win = counts.groupBy("query_id", "n_neighbors").agg(F.min_by("label", F.struct(-F.col("votes"), F.col("label"))).alias("predicted"))
    scored = win.join(labels.select(F.col(ID).alias("query_id"), F.col("label").alias("actual")), "query_id")
    acc = scored.groupBy("n_neighbors").agg(F.avg((F.col("predicted") == F.col("actual")).cast("double")).alias("accuracy")).collect()
    by = {r["n_neighbors"]: r["accuracy"] for r in acc}
    best = max(range(1, max_neighbors + 1), key=lambda n: (by.get(n, -1.0), -n))
    rows = [(n, by.get(n), n == best) for n in range(1, max_neighbors + 1)]
    return spark.createDataFrame(rows, "n_neighbors int, accuracy double, chosen boolean")


def evaluate_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion matrix over the training labels (descending) and accuracy per split."""
    df, rows, train, kept = _setup(spark, folder)
    preds = knn_classify(df, rows, train, kept)
    actual = with_label(train).select(ID, F.col("label").alias("actual")).join(splits_of(df), ID)
    scored = materialize(spark, actual.join(preds.select(ID, "predicted"), ID, "inner"), "classified")
    train_labels = [r["actual"] for r in scored.where(F.col("split") == "train").select("actual").distinct().collect()]
    train_labels = sorted(train_labels, reverse=True)
    grid = spark.createDataFrame([(s, a, p) for s in ("train", "test") for a in train_labels for p in train_labels], "split string, actual string, predicted string")
    counts = scored.groupBy("split", "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    acc = scored.groupBy("split").agg(F.avg((F.col("actual") == F.col("predicted")).cast("double")).alias("accuracy"))
    return grid.join(counts, ["split", "actual", "predicted"], "left").join(acc, "split", "left").select(
        "split", "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).alias("n"), "accuracy"
    )


def domain_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, outside rows and their share, and support rows of the distance domain per split."""
    df, rows, train, kept = _setup(spark, folder)
    all_z = standardized(rows, train, kept, (ID, TARGET))
    train_z = labelled(all_z)
    dom, _ = knn_domain(all_z, train_z, kept)
    flagged = dom.join(splits_of(df), ID, "left").withColumn("split", F.coalesce(F.col("split"), F.lit("unlabelled")))
    return flagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(~F.col("inside"), 1)).alias("n_outside"),
    ).select("split", "n", "n_outside", (F.col("n_outside") / F.col("n")).alias("share_outside"), F.lit(0).cast("long").alias("n_support"))


def ensemble_vote(spark: SparkSession, folder: str, n_models: int = 30, rate: float = 0.7, seed: int = 0, k: int = 5) -> DataFrame:
    """Votes of k-NN submodels on random element subsets: per label votes, share and winner."""
    df = load(spark, folder)
    rows, train, kept, screened = model_rows(df)
    subsets = split.feature_subspaces(spark, screened, n_models, rate, seed).where(F.col("feature").isin(kept)).collect()
    pos = {c: i for i, c in enumerate(kept)}
    masks = [[] for _ in range(n_models)]
    for r in subsets:
        masks[r["model_id"]].append(pos[r["feature"]])
    splits = splits_of(df)
    all_z = standardized(rows, train, kept, (ID, TARGET))
    labels = with_label(labelled(all_z)).select(ID, "label").join(splits.where(F.col("split") == "train"), ID, "left_semi")
    train_z = all_z.join(labels, ID, "left_semi")
    nn = knn_join(all_z, train_z, ID, ID, kept, k, True, masks=masks)
    per_model = materialize(spark, vote(nn, labels, keys=("model_id", "query_id")), "votes")
    votes = per_model.groupBy(F.col("query_id").alias(ID), F.col("predicted").alias("label")).agg(F.count(F.lit(1)).cast("int").alias("votes"))
    total = per_model.groupBy(F.col("query_id").alias(ID)).agg(F.count(F.lit(1)).alias("_m"))
    winner = votes.groupBy(ID).agg(F.max_by("label", F.struct("votes", "label")).alias("winner"))
    return votes.join(total, ID).join(winner, ID).select(ID, "label", "votes", (F.col("votes") / F.col("_m")).alias("share"), "winner")
