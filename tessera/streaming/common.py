"""Shared pieces: file stream sources and an idempotent micro-batch sink."""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EPOCH = "epoch"


def table_glob(data_dir: str, name: str) -> str:
    """Stream source path for a table stored as ``<name>.parquet``, a file or a folder of files.

    A stream takes a single file only by a pattern; this one matches no other name.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def file_stream(spark: SparkSession, source: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over Parquet files landing under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


ATTEMPT = "attempt"


def write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Write one micro-batch's rows into a new folder ``epoch=<id>/attempt=<a>``.

    Nothing is overwritten or deleted. A micro-batch replayed after a
    failure writes a second, identical attempt; readers keep exactly one
    attempt per epoch (the newest), so a replay never duplicates rows. A
    write that failed midway leaves no data files, since Spark's commit
    protocol only publishes files of a finished job.
    """
    attempt = f"{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(f"{path}/{EPOCH}={int(epoch_id)}/{ATTEMPT}={attempt}")


def committed(spark: SparkSession, path: str) -> DataFrame:
    """All rows written under ``path``, keeping only the newest attempt of each epoch."""
    rows = spark.read.parquet(path)
    newest = rows.groupBy(EPOCH).agg(F.max(ATTEMPT).alias(ATTEMPT))
    return rows.join(newest, [EPOCH, ATTEMPT], "left_semi").drop(ATTEMPT)


def epoch_sink(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function storing each micro-batch's updated rows under its epoch."""
    def sink(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, path, epoch_id)
    return sink


def latest_updates(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current result of an update-mode stream: per key, the row of the latest epoch."""
    from tessera.operators.latest import latest_per_key

    updates = spark.read.parquet(path)
    return latest_per_key(updates, keys, [EPOCH, ATTEMPT]).drop(EPOCH, ATTEMPT)


def run_available(query_builder, checkpoint: str):
    """Start a query that processes every file available now, and wait for it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
