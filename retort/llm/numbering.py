"""Places of rows in a sorted order, found without bringing a group into one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retort.session import materialize


def with_row_number(docs: DataFrame, name: str, stored: bool = False) -> DataFrame:
    """The table with `name`, a number that no other row has and that every later use of the result sees.

    With `stored`, `docs` is a Parquet table just as it was read: rows are numbered by their place in
    its files. Any other table is written first, as its rows may come in another order next time.
    """
    spark = docs.sparkSession
    if not stored:
        return materialize(spark, docs.withColumn(name, F.monotonically_increasing_id()), "rows")
    paths = sorted(r["path"] for r in docs.select(F.col("_metadata.file_path").alias("path")).distinct().collect())
    files = spark.createDataFrame(list(enumerate(paths)), "_file long, _path string")
    rows = docs.select("*", F.col("_metadata.file_path").alias("_path"), F.col("_metadata.row_index").alias("_index"))
    place = F.shiftleft("_file", 40) + F.col("_index")
    return rows.join(F.broadcast(files), "_path").select(*[F.col(f"`{c}`") for c in docs.columns], place.alias(name))


def numbered(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The rows with `position`, their 0-based place by `order` among rows of equal `keys`, `group` and `group_size`.

    `group` is a number for each set of equal keys, ascending in key order; nulls are equal and come
    first. `group_size` counts its rows. Rows are sorted over ranges and written once, so a key may hold any share of them. Rows
    that tie in `order` follow one another in no fixed order. The table must have no column of
    the names `position`, `group`, `group_size`, `_row`, `_part`.
    """
    line = rows.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    line = materialize(rows.sparkSession, line.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    line = line.withColumn("_part", F.shiftright("_row", 33))
    # a run is what one range holds of one key: there are at most as many as ranges and keys together
    same = Window.partitionBy(*keys)
    runs = line.groupBy(*keys, "_part").agg(F.min("_row").alias("first"), F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(same.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(*keys, "_part", (before - F.col("first")).alias("shift"), F.min("first").over(same).alias("group"), F.sum("n").over(same).alias("group_size"))
    match = F.col("l._part") == F.col("r._part")
    for key in keys:
        match = match & F.col(f"l.`{key}`").eqNullSafe(F.col(f"r.`{key}`"))
    return line.alias("l").join(runs.alias("r"), match).select(
        *[F.col(f"l.`{c}`") for c in rows.columns], (F.col("_row") + F.col("shift")).alias("position"), "group", "group_size")
