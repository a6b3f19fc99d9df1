"""Files of SMILES, one structure per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_smiles(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Structures of headerless files: path, smiles, and `rest`, what follows the line's first tab (null without one).

    White space around a structure is dropped, and lines without a structure are skipped.
    """
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("path"), F.split("value", "\t", 2).alias("fields"))
    smiles = F.regexp_replace(F.get("fields", F.lit(0)), r"^\s+|\s+$", "")
    return lines.select("path", smiles.alias("smiles"), F.get("fields", F.lit(1)).alias("rest")).where("smiles <> ''")
