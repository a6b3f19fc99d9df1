"""Reading the project's Parquet tables from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The 86 element columns of a composition table, hydrogen (Z = 1) to radon (Z = 86),
# in atomic-number order, spelled as the columns are named.
ELEMENTS = [
    "H", "He", "Li", "Be", "B", "C", "N", "O", "F", "Ne",
    "Na", "Mg", "Al", "Si", "P", "S", "Cl", "Ar", "K", "Ca",
    "Sc", "Ti", "V", "Cr", "Mn", "Fe", "Co", "Ni", "Cu", "Zn",
    "Ga", "Ge", "As", "Se", "Br", "Kr", "Rb", "Sr", "Y", "Zr",
    "Nb", "Mo", "Tc", "Ru", "Rh", "Pd", "Ag", "Cd", "In", "Sn",
    "Sb", "Te", "I", "Xe", "Cs", "Ba", "La", "Ce", "Pr", "Nd",
    "Pm", "Sm", "Eu", "Gd", "Tb", "Dy", "Ho", "Er", "Tm", "Yb",
    "Lu", "Hf", "Ta", "W", "Re", "Os", "Ir", "Pt", "Au", "Hg",
    "Tl", "Pb", "Bi", "Po", "At", "Rn",
]

RESIN_FEATURES = ["raw_material_1", "raw_material_2", "raw_material_3", "temperature", "time"]
RESIN_PROPERTIES = ["property_a", "property_b"]
SENSORS = [f"x{i:02d}" for i in range(1, 13)]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table `name` under `folder` (a local path or any Hadoop URI)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def write_table(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "overwrite") -> str:
    """Write a result table in parallel; CSV keeps a header row."""
    writer = df.write.mode(mode)
    if fmt == "csv":
        writer.option("header", "true").csv(path)
    else:
        writer.format(fmt).save(path)
    return path


def read_samples(spark: SparkSession, path: str, encoding: str = "UTF-8", schema=None) -> DataFrame:
    """A header CSV sample table; the encoding may be e.g. Shift_JIS."""
    reader = spark.read.option("header", "true").option("encoding", encoding)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)
