"""From raw documents to token files: filter, deduplicate, decontaminate, mix, encode.

Each stage is written as Parquet and read again before the next one starts, so a lost executor
never costs more than the stage at hand. Run it with

    corpus_pipeline.run(spark, "s3a://bucket/tables").write.parquet("s3a://bucket/tokens_index")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retort.llm import decontamination, mixing, near_duplicates, quality, tokens
from retort.session import materialize
from retort.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.keep_one_of_each_group(docs, stored=True)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the `benchmark` table."""
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs, stored=True)


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files that follow the order of the mix; returns where each document lies in them."""
    return tokens.encoded_documents(spark, docs, by_id=False)


STAGES = [
    ("quality rules", filter_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the `documents` table in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
