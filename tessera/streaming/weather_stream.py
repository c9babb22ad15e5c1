"""Weather responses as a stream: incremental table loads and hourly observation windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.calendar import utc_date
from tessera.plans import weather
from tessera.session import new_run_dir, use_utc
from tessera.streaming.common import (EPOCH, committed, epoch_sink, file_stream, latest_updates, run_available,
                                      table_glob, write_epoch)

# Observations may land this long after their hour and must still count.
LATE_ALLOWANCE = "12 days"
ENDPOINTS = ["current", "forecast", "history"]


def _schema(spark: SparkSession, data_dir: str):
    use_utc(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/weather_responses.parquet").schema


# ---------------------------------------------------------------- hourly windows of current observations

def current_observations(responses: DataFrame) -> DataFrame:
    """Good current replies as (response_id, postal_code, observed_at, temperature); stream or batch."""
    return weather.readings(responses, "current").select("response_id", "postal_code", F.col("reading_at").alias("observed_at"), "temperature")


def hourly_windows(observations: DataFrame, streaming: bool) -> DataFrame:
    """Readings, mean and maximum temperature per postal code and UTC hour.

    In a stream, copies of a response are dropped with state that the
    event-time watermark expires after ``LATE_ALLOWANCE``; windows stay
    open just as long, so late rows within the allowance still count.
    """
    if streaming:
        observations = (observations.withWatermark("observed_at", LATE_ALLOWANCE)
                                    .dropDuplicates(["response_id", "observed_at"]))
    else:
        observations = observations.dropDuplicates(["response_id"])
    return observations.groupBy("postal_code", F.window("observed_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.col("temperature").cast("double")).alias("mean_temperature"),
        F.max("temperature").alias("max_temperature"))


def start_hourly_windows(spark: SparkSession, source: str, out_dir: str, schema,
                         max_files_per_trigger: int | None = None):
    stream = file_stream(spark, source, schema, max_files_per_trigger)
    builder = (hourly_windows(current_observations(stream), streaming=True).writeStream.outputMode("update")
               .foreachBatch(epoch_sink(f"{out_dir}/window_updates")))
    return run_available(builder, f"{out_dir}/_checkpoint")


def hourly_windows_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_updates(spark, f"{out_dir}/window_updates", ["postal_code", "window_start"])


def run_hourly_stream_windows(spark, data_dir, out_dir: str | None = None):
    out_dir = out_dir or new_run_dir(spark, "weather_hourly_stream_windows")
    start_hourly_windows(spark, table_glob(data_dir, "weather_responses"), out_dir, _schema(spark, data_dir))
    return hourly_windows_result(spark, out_dir)


# ---------------------------------------------------------------- incremental table loads

def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(0).collect()
        return True
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return False
        raise


def ingest_batch(batch: DataFrame, epoch_id: int, out_dir: str, tz: str = "UTC", horizon_hours: int = 25) -> None:
    """Load one micro-batch: append rows, rejects and ids of the replies that no earlier batch had.

    Ids are kept with the day of their request, which a copy shares, so of all ids
    a batch reads only those of its own days: files of other days are skipped by
    their statistics. A replay of this epoch rewrites only
    this epoch's partitions, so nothing is counted twice after a failure or restart.
    """
    spark = batch.sparkSession
    loaded = f"{out_dir}/{weather.LOADED_REPLIES}"
    flat = weather.flatten(batch)
    if _exists(spark, loaded):
        first, last = batch.select(utc_date("requested_at").alias("day")).agg(F.min("day"), F.max("day")).first()
        seen = spark.read.parquet(loaded).where((F.col(EPOCH) < F.lit(epoch_id)) & F.col("requested_on").between(first, last))
        flat = flat.join(seen.select("response_id"), "response_id", "left_anti")
    # Cut the lineage once: each body is parsed a single time, and every write reads the flat rows.
    flat = flat.distinct().checkpoint(eager=True)

    weather.load_all(flat, lambda rows, table: write_epoch(rows, f"{out_dir}/{table}", epoch_id), tz, horizon_hours)


def start_ingest(spark: SparkSession, source: str, out_dir: str, schema, max_files_per_trigger: int | None = None):
    stream = file_stream(spark, source, schema, max_files_per_trigger)
    builder = stream.writeStream.foreachBatch(lambda df, epoch_id: ingest_batch(df, epoch_id, out_dir))
    return run_available(builder, f"{out_dir}/_checkpoint")


def ingest_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per endpoint: good responses loaded, rows appended and responses rejected so far."""
    ids = committed(spark, f"{out_dir}/{weather.LOADED_REPLIES}").groupBy("endpoint").agg(
        F.count_if(F.col("reason").isNull()).alias("responses_loaded"),
        F.count_if(F.col("reason").isNotNull()).alias("responses_rejected"))
    rows = None
    for endpoint in ENDPOINTS:
        path = f"{out_dir}/weather_{endpoint}"
        counted = (committed(spark, path).agg(F.count(F.lit(1)).alias("rows_loaded"))
                   .select(F.lit(endpoint).alias("endpoint"), "rows_loaded")) if _exists(spark, path) else None
        if counted is not None:
            rows = counted if rows is None else rows.unionByName(counted)
    out = ids if rows is None else ids.join(rows, "endpoint", "left")
    return out.select("endpoint", "responses_loaded",
                      F.coalesce(F.col("rows_loaded") if rows is not None else F.lit(None), F.lit(0))
                      .cast("long").alias("rows_loaded"),
                      "responses_rejected")


def run_stream_ingest(spark, data_dir, out_dir: str | None = None):
    out_dir = out_dir or new_run_dir(spark, "weather_stream_ingest")
    start_ingest(spark, table_glob(data_dir, "weather_responses"), out_dir, _schema(spark, data_dir))
    return ingest_summary(spark, out_dir)
