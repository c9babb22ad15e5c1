"""Latest row per key: merge repeated loads or polls into one current row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` values are greatest.

    ``order`` is compared as a struct, left to right, so later entries break
    ties. The row is carried through ``max_by``, a declarative aggregate with a
    map-side partial step: a hot key is reduced on every mapper before the
    shuffle, so its size does not land on one task.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    rank = F.struct(*[_col(o) for o in order])
    return df.groupBy(*keys).agg(F.max_by(row, rank).alias("_latest")).select("_latest.*")
