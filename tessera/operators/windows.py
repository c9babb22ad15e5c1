"""Ordered window measures: running totals, trailing means, previous values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(partition_by: list[str], order_by: list[Column]):
    return Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)


def running_sum(df: DataFrame, value: str, partition_by: list[str], order_by: list[Column], name: str) -> DataFrame:
    """Sum of ``value`` over the partition's rows up to and including this one."""
    w = _window(partition_by, order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.sum(value).over(w))


def trailing_mean(df: DataFrame, value: Column, partition_by: list[str], order_by: list[Column], rows: int,
                  name: str, count_rows: Column | None = None) -> DataFrame:
    """Mean of ``value`` over this row and the ``rows - 1`` before it.

    NULL until ``rows`` rows qualify. A row qualifies when ``count_rows`` is
    not NULL (by default every row qualifies); NULL values are skipped by the
    mean itself.
    """
    w = _window(partition_by, order_by).rowsBetween(-(rows - 1), Window.currentRow)
    qualifying = F.count(F.lit(1) if count_rows is None else count_rows).over(w)
    return df.withColumn(name, F.when(qualifying >= F.lit(rows), F.avg(value).over(w)))


def previous_value(df: DataFrame, value: str, partition_by: list[str], order_by: list[Column], name: str) -> DataFrame:
    """The value of the row just before, in order; NULL for the first row."""
    return df.withColumn(name, F.lag(value).over(_window(partition_by, order_by)))


def next_strictly_later(df: DataFrame, partition_by: list[str], day: str, value: str, name: str) -> DataFrame:
    """Smallest ``value`` among rows of the partition on a strictly later ``day`` (a date column).

    Rows are first reduced to one per partition key and day (a grouped
    minimum, combined map-side), so the window only sees each key's
    distinct days, a number bounded by the calendar however many rows a
    hot key has. On that table the window runs in descending day order
    over every earlier row (``UNBOUNDED PRECEDING .. 1 PRECEDING``), a
    frame that only grows and is evaluated in one pass; the result is
    joined back on key and day, so same-day rows never see each other.
    As in a self-join on the key, a row with a NULL key gets NULL.
    """
    days = df.groupBy(*partition_by, day).agg(F.min(value).alias("_day_min"))
    w = (Window.partitionBy(*partition_by).orderBy(F.col(day).desc())
         .rowsBetween(Window.unboundedPreceding, -1))
    days = days.select(*partition_by, day, F.min("_day_min").over(w).alias(name))
    return df.join(days, [*partition_by, day], "left")


def bucketed_rank(df: DataFrame, group_by: list[str], order_col: str, name: str,
                  bucket_width: int = 1 << 16) -> DataFrame:
    """``RANK()`` of a long column within groups, without sorting a whole group in one task.

    Values are cut into buckets of ``bucket_width``; a group's rank is the
    number of its rows in earlier buckets (a grouped count, then a running
    sum over the group's buckets) plus the rank within the bucket (a window
    over group and bucket). Equal values share a bucket, so ties rank as
    ``RANK()`` does. No window partition holds more than one bucket of one
    group, however large the group.
    """
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width))
    tagged = df.withColumn("_bucket", bucket)
    counts = tagged.groupBy(*group_by, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select(*group_by, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = F.rank().over(Window.partitionBy(*group_by, "_bucket").orderBy(order_col))
    ranked = tagged.withColumn("_within", within).alias("r")
    match = [F.col(f"r.{c}").eqNullSafe(F.col(f"c.{c}")) for c in group_by] + [F.col("r._bucket") == F.col("c._bucket")]
    out = ranked.join(counts.alias("c"), match, "inner")
    return (out.select("r.*", (F.col("c._offset") + F.col("r._within")).cast("int").alias(name))
               .drop("_bucket", "_within"))
