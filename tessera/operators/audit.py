"""Data-quality audits that work on any table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegerType, LongType, ShortType, ByteType

NUMERIC_TYPES = (ByteType, ShortType, IntegerType, LongType, FloatType, DoubleType, DecimalType)


def any_null(columns: list[str]):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def null_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with a NULL in any of ``columns`` (all columns by default), repeats kept."""
    return df.where(any_null(columns or df.columns))


def duplicate_groups(df: DataFrame, columns: list[str] | None = None, count_name: str = "row_count") -> DataFrame:
    """One row per group of rows equal in ``columns`` holding more than one row.

    ``groupBy`` treats NULL as equal to NULL, and the count is combined
    map-side before the shuffle.
    """
    columns = columns or df.columns
    return (df.groupBy(*columns).agg(F.count(F.lit(1)).alias(count_name))
              .where(F.col(count_name) > F.lit(1)))


def numeric_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Mean (as a double, never truncated), maximum and minimum of each column, in one pass."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"average_{c}"), F.max(c).alias(f"max_{c}"),
                 F.min(c).alias(f"min_{c}")]
    return df.agg(*aggs)


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, row_count, null_count, from one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(f"`{c}`").isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    counted = df.agg(*aggs)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                      for i, c in enumerate(df.columns)])
    return counted.select(F.lit(table_name).alias("table_name"), F.col("_rows").alias("row_count"),
                          F.inline(pairs)).select("table_name", "column_name", "row_count", "null_count")


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """Row count, distinct rows, repeated groups, extra rows and repeated first-column values.

    One shuffle of the table (grouping by every column, combined map-side);
    the first-column count then runs on the distinct rows.
    """
    cols = [F.col(f"`{c}`") for c in df.columns]
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    rows = groups.agg(
        F.sum("_n").cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("_n") > 1).alias("repeated_groups"),
    )
    # Repeated first-column values come from the distinct rows and their counts, so the
    # table is scanned and shuffled once for both results.
    first = df.columns[0]
    keys = (groups.where(F.col(f"`{first}`").isNotNull()).groupBy(F.col(f"`{first}`"))
                  .agg(F.sum("_n").alias("_k"))
                  .agg(F.count_if(F.col("_k") > 1).alias("key_repeats")))
    # Both aggregates are single rows; stack them and fold into one row.
    both = (rows.withColumn("key_repeats", F.lit(None).cast("long"))
                .unionByName(keys.select(F.lit(None).cast("long").alias("row_count"),
                                         F.lit(None).cast("long").alias("distinct_rows"),
                                         F.lit(None).cast("long").alias("repeated_groups"), "key_repeats")))
    folded = both.agg(*[F.max(c).alias(c) for c in ["row_count", "distinct_rows", "repeated_groups", "key_repeats"]])
    return folded.select(F.lit(table_name).alias("table_name"),
                         F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
                         F.coalesce("distinct_rows", F.lit(0)).cast("long").alias("distinct_rows"),
                         F.coalesce("repeated_groups", F.lit(0)).cast("long").alias("repeated_groups"),
                         (F.coalesce("row_count", F.lit(0)) - F.coalesce("distinct_rows", F.lit(0)))
                         .cast("long").alias("extra_rows"),
                         F.coalesce("key_repeats", F.lit(0)).cast("long").alias("key_repeats"))


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def numeric_column_profile(df: DataFrame, table_name: str) -> DataFrame | None:
    """One row per numeric column: value_count, mean, min_value, max_value, all from one scan."""
    names = numeric_columns(df)
    if not names:
        return None
    aggs = []
    for i, c in enumerate(names):
        v = F.col(f"`{c}`").cast("double")
        aggs += [F.count(v).alias(f"_c{i}"), F.avg(v).alias(f"_a{i}"), F.min(v).alias(f"_lo{i}"),
                 F.max(v).alias(f"_hi{i}")]
    stats = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("value_count"),
                               F.col(f"_a{i}").alias("mean"), F.col(f"_lo{i}").alias("min_value"),
                               F.col(f"_hi{i}").alias("max_value")) for i, c in enumerate(names)])
    return df.agg(*aggs).select(F.lit(table_name).alias("table_name"), F.inline(stats))
