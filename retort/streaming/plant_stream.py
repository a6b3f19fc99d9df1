"""Structured Streaming jobs over arriving plant readings: deduplicated ingest, online
fault alarms from frozen models, and the online adaptive soft sensor.

Readings arrive as Parquet files in a landing folder, in arrival order. A reading can
be delivered twice (the copy may carry a later received_at) and can arrive up to
`MAX_LATENESS` after its sample time.

* `ingest` keeps the earliest copy of every reading_id. Each micro-batch first keeps
  its own earliest copies, then drops ids already stored by earlier batches, and
  writes its rows to a folder named by the batch id. A batch replayed after a restart
  rewrites the same folder, so no reading is lost or stored twice.
* `stream_alarms` scores every new reading with per-unit models fitted once and
  frozen: Spark's stateful dropDuplicates plus a stream-static broadcast join, written
  by the checkpointed file sink (exactly once).
* `stream_sensor` predicts a tick once no earlier reading of its unit can still
  arrive (its sample time is older than the newest arrival minus the lateness bound).
  Such ticks are scored by the same batch predictor on the settled readings, so the
  streamed predictions equal the batch ones for any cutting into micro-batches.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retort.plans import adaptive
from retort.plans.plant import UNIT
from retort.sources.tables import SENSORS

MAX_LATENESS = timedelta(hours=6)

READING_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("plant", T.StringType()),
        T.StructField(UNIT, T.LongType()),
        T.StructField("tick", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        *[T.StructField(c, T.DoubleType()) for c in SENSORS],
        T.StructField("y", T.DoubleType()),
        T.StructField("quality", T.StringType()),
    ]
)
COLUMNS = [f.name for f in READING_SCHEMA.fields]


def reading_stream(spark: SparkSession, source: str, glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """A stream of readings from Parquet files landing in `source`, with a fixed schema."""
    reader = spark.readStream.schema(READING_SCHEMA).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _normalize(df: DataFrame) -> DataFrame:
    return df.withColumn("quality", F.upper(F.trim(F.col("quality"))))


def _earliest_copies(df: DataFrame) -> DataFrame:
    cols = [c for c in COLUMNS if c != "reading_id"]
    best = df.groupBy("reading_id").agg(F.min_by(F.struct(*cols), "received_at").alias("_r"))
    return best.select("reading_id", *[F.col(f"_r.{c}").alias(c) for c in cols])


def _stored(spark: SparkSession, store: str, before_batch: int) -> DataFrame | None:
    try:
        old = spark.read.parquet(store)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise  # only a store that does not exist yet is an empty one
        return None
    return old.where(F.col("batch_id") < before_batch)


def _write_batch(df: DataFrame, store: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{store}/batch_id={batch_id}")


def _ingest_batch(store: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = _earliest_copies(_normalize(batch))
        old = _stored(spark, store, batch_id)
        if old is not None:
            fresh = fresh.join(old.select("reading_id"), "reading_id", "left_anti")
        _write_batch(fresh.select(*COLUMNS), store, batch_id)

    return run


def ingest(spark: SparkSession, source: str, store: str, checkpoint: str, glob: str = "*.parquet", max_files: int | None = None, stop_after_batches: int | None = None) -> str:
    """Run the deduplicating ingest until the landing folder is drained; returns `store`.

    With `stop_after_batches`, the query is stopped after that many micro-batches (a
    planned stop); starting again with the same checkpoint resumes where it stopped.
    """
    q = reading_stream(spark, source, glob, max_files).writeStream.foreachBatch(_ingest_batch(store)).option("checkpointLocation", checkpoint)
    _run(q, stop_after_batches)
    return store


def _run(writer, stop_after_batches: int | None) -> None:
    if stop_after_batches is None:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while query.isActive and (query.lastProgress is None or query.lastProgress["batchId"] + 1 < stop_after_batches):
            query.awaitTermination(0.5)
            progress = query.recentProgress
            if progress and progress[-1]["batchId"] + 1 >= stop_after_batches:
                break
    finally:
        query.stop()


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.parquet(store).select(*COLUMNS)


# ---------------------------------------------------------------- alarms

def stream_alarms(spark: SparkSession, source: str, models: DataFrame, out: str, checkpoint: str, glob: str = "*.parquet", max_files: int | None = None, stop_after_batches: int | None = None) -> str:
    """Append (reading_id, unit_id, tick, score, alarm) for every distinct arriving reading."""
    from retort.plans.monitoring import score_readings

    readings = reading_stream(spark, source, glob, max_files).dropDuplicates(["reading_id"])
    scored = score_readings(readings, models)
    writer = scored.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    _run(writer, stop_after_batches)
    return out


# ---------------------------------------------------------------- soft sensor

PREDICTORS = {
    "pls": lambda df: adaptive.moving_window_raw(df, n_test=None),
    "jit": lambda df: adaptive.just_in_time_raw(df, n_test=None),
}


def _sensor_batch(store: str, preds: str, method: str):
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _ingest_batch(store)(batch, batch_id)
        settled_predictions(spark, store, preds, method, batch_id, final=False)

    return run


def settled_predictions(spark: SparkSession, store: str, preds: str, method: str, batch_id: int, final: bool) -> None:
    """Predict the ticks that have settled since the last batch and write them under batch_id."""
    readings = read_store(spark, store)
    if final:
        settled = readings
    else:
        newest = readings.agg(F.max("received_at")).collect()[0][0]
        if newest is None:
            return
        settled = readings.where(F.col("ts") < F.lit(newest - MAX_LATENESS))
    done = _stored(spark, preds, batch_id)
    raw = PREDICTORS[method](settled)
    if done is not None:
        raw = raw.join(done.select("reading_id"), "reading_id", "left_anti")
    _write_batch(raw.select("reading_id", UNIT, "tick", "predicted"), preds, batch_id)


def stream_sensor(spark: SparkSession, source: str, work: str, method: str = "pls", glob: str = "*.parquet", max_files: int | None = None, stop_after_batches: int | None = None) -> tuple[str, str]:
    """Run the online sensor over the landing folder; returns (readings store, predictions).

    When the folder is drained (no stop requested), the ticks still inside the lateness
    bound are flushed, since no further reading can arrive.
    """
    store, preds, checkpoint = f"{work}/readings", f"{work}/predictions", f"{work}/checkpoint"
    writer = reading_stream(spark, source, glob, max_files).writeStream.foreachBatch(_sensor_batch(store, preds, method)).option("checkpointLocation", checkpoint)
    _run(writer, stop_after_batches)
    if stop_after_batches is None:
        settled_predictions(spark, store, preds, method, 1 << 30, final=True)
    return store, preds


def sensor_result(spark: SparkSession, store: str, preds: str, method: str = "pls", n_test: int = adaptive.N_TEST) -> DataFrame:
    """The test-tick predictions of a finished stream, gaps filled as in batch."""
    from retort.operators import series
    from retort.operators.split import tail_split

    readings = read_store(spark, store)
    test = tail_split(readings.select("reading_id", UNIT, "tick"), UNIT, "tick", n_test).where(F.col("split") == "test")
    raw = spark.read.parquet(preds).select("reading_id", "predicted")
    joined = test.join(raw, "reading_id", "inner")
    pos = series.positions(joined, UNIT, "tick")
    filled = series.fill_forward(pos, UNIT, "pos", "predicted", 0.0)
    return filled.select("reading_id", UNIT, "tick", F.lit(method).alias("method"), "predicted")


# ---------------------------------------------------------------- jobs over a table folder

def _table(folder: str) -> str:
    """The plant_readings table of `folder`, as a pattern: a stream takes a single file only from one.

    It matches the table whether that is one Parquet file or a folder of them.
    """
    return f"{folder.rstrip('/')}/plant_readings.{{parquet}}"


def ingest_plant_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the plant_readings table of `folder` into a deduplicated store and read it back."""
    from retort.session import scratch_path

    work = scratch_path(spark, "ingest_plant_readings")
    return read_store(spark, ingest(spark, _table(folder), f"{work}/readings", f"{work}/checkpoint"))


def stream_fault_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Fit per-unit normal-operation models once, then score plant_readings as a stream."""
    from retort.plans.monitoring import fit_fault_models
    from retort.plans.plant import fault_periods, readings
    from retort.session import scratch_path

    models = fit_fault_models(readings(spark, folder), fault_periods(spark, folder)).cache()
    work = scratch_path(spark, "stream_fault_detect")
    out = stream_alarms(spark, _table(folder), models, f"{work}/alarms", f"{work}/checkpoint")
    return spark.read.parquet(out)


def stream_soft_sensor(spark: SparkSession, folder: str, method: str = "pls") -> DataFrame:
    """Online moving-window (or just-in-time) soft sensor over plant_readings as a stream."""
    from retort.session import scratch_path

    work = scratch_path(spark, "stream_soft_sensor")
    store, preds = stream_sensor(spark, _table(folder), work, method)
    return sensor_result(spark, store, preds, method)
