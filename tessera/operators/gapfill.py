"""Gap filling: dense series over a calendar range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def date_spine(df: DataFrame, date_col: str, name: str | None = None) -> DataFrame:
    """Every calendar date from the smallest to the largest ``date_col``.

    The bounds come from one global aggregate; the dates are generated on an
    executor with ``sequence``, so nothing passes through the driver. The
    spine has one row per day of the range, however large the table.
    """
    name = name or date_col
    return (df.agg(F.min(date_col).alias("_lo"), F.max(date_col).alias("_hi"))
              .where(F.col("_lo").isNotNull())
              .select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 DAY"))).alias(name)))


def fill_dates(aggregated: DataFrame, spine: DataFrame, date_col: str, zeros: dict[str, object]) -> DataFrame:
    """Left-join an aggregate onto a date spine, filling missing measures."""
    joined = spine.join(aggregated, on=date_col, how="left")
    return joined.select(date_col, *[F.coalesce(F.col(c), F.lit(v).cast(aggregated.schema[c].dataType)).alias(c)
                                      for c, v in zeros.items()])
