"""Audits that run over every project table: NULLs, repeats and numeric ranges.

Each table is scanned once per audit; the per-table results are unioned.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import audit
from tessera.sources.tables import PROJECT_TABLES, read_table


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and column with the table's row count and the column's NULL count."""
    return _union([audit.null_counts(df, name) for name, df in tables.items()])


def duplicate_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table: rows, distinct rows, repeated groups, extra rows, repeated first-column values."""
    return _union([audit.duplicate_summary(df, name) for name, df in tables.items()])


def numeric_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per numeric column of every table: count, mean, min and max as doubles."""
    frames = [audit.numeric_column_profile(df, name) for name, df in tables.items()]
    return _union([f for f in frames if f is not None])


def project_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in PROJECT_TABLES}


def run_null_counts(spark, data_dir):
    return null_counts(project_tables(spark, data_dir))


def run_duplicate_summary(spark, data_dir):
    return duplicate_summary(project_tables(spark, data_dir))


def run_numeric_profile(spark, data_dir):
    return numeric_profile(project_tables(spark, data_dir))
