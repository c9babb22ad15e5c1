"""Which labelled rows a classifier learns from: a bounded, repeatable sample, fetched in two steps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(column: str, parts: int) -> Column:
    """The part of a fixed split that a row is in, by the CRC-32 of its id as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % parts


def labelled_sample(labels: DataFrame, docs: DataFrame, label: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of at most ``most`` labelled documents, the same ones for the same table.

    The ids are chosen first, by hash; texts are read only for those.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).select("doc_id", label)
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(most)
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
