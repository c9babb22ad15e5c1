"""Tables that a job writes once and reads several times, in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tessera.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared folder and read back: later steps repeat no earlier work."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
