"""Hourly receipt totals as a stream: every line counts, however late it lands.

The aggregation has no watermark on purpose: a line for an old hour still
updates that hour. State is one row per hour that ever sold something,
which grows with the calendar, not with the number of lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.bakery import MONEY, line_revenue
from tessera.session import new_run_dir
from tessera.streaming.common import epoch_sink, file_stream, latest_updates, run_available, table_glob


def hourly_totals(lines: DataFrame) -> DataFrame:
    """Lines, units and revenue per one-hour window of ``sale_datetime`` (batch or stream)."""
    dated = lines.where(F.col("sale_datetime").isNotNull())
    return dated.groupBy(F.window("sale_datetime", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("quantity"),
        F.coalesce(F.sum(line_revenue()), F.lit(0)).cast(MONEY).alias("revenue"))


def start_hourly_revenue(spark: SparkSession, source: str, out_dir: str, schema,
                         max_files_per_trigger: int | None = None):
    """Run the stream over every file available under ``source``; updates land in ``out_dir``."""
    stream = file_stream(spark, source, schema, max_files_per_trigger)
    builder = (hourly_totals(stream).writeStream.outputMode("update")
               .foreachBatch(epoch_sink(f"{out_dir}/hourly_updates")))
    return run_available(builder, f"{out_dir}/_checkpoint")


def hourly_revenue_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_updates(spark, f"{out_dir}/hourly_updates", ["window_start"])


def run_hourly_revenue_stream(spark, data_dir, out_dir: str | None = None):
    out_dir = out_dir or new_run_dir(spark, "bakery_hourly_revenue_stream")
    schema = spark.read.parquet(f"{data_dir.rstrip('/')}/bakery_receipts.parquet").schema
    start_hourly_revenue(spark, table_glob(data_dir, "bakery_receipts"), out_dir, schema)
    return hourly_revenue_result(spark, out_dir)
