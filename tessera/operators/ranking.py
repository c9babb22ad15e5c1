"""Ranks and top-k with ties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_rank(df: DataFrame, partition_by: list[str], order_by: list[Column], name: str) -> DataFrame:
    """``RANK()``: equal values share a rank and the next rank skips (1, 2, 2, 4)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by) if partition_by else Window.orderBy(*order_by)
    return df.withColumn(name, F.rank().over(w).cast("int"))


def top_k_with_ties(df: DataFrame, partition_by: list[str], order_by: list[Column], k: int,
                    name: str) -> DataFrame:
    """Rows ranked at most ``k`` within their partition, ties kept.

    Spark plans ``rank() <= k`` with a window group limit, so each partition
    is cut to its top rows before the full window sort.
    """
    return with_rank(df, partition_by, order_by, name).where(F.col(name) <= F.lit(k))
