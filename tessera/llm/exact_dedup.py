"""Exact duplicates by Grace hashing: equal texts meet in one bucket, and every bucket fits a table of whole contents.

1. The copies in each batch of input are combined, so that a text with very many
   copies travels once a batch and not once a copy.
2. Records are dealt to buckets by a hash of their content. If one shuffle can't
   have enough buckets, records are first spilled to a folder for each part of the hash.
3. A task fills an open-addressing table with the distinct contents of its bucket
   and compares complete contents. What a full table has no room for is spilled to
   files in the shared folder and dealt anew by another hash, as often as needed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from tessera.llm.batches import release_memory, text_bytes
from tessera.llm.tables import stored
from tessera.session import new_run_dir

#: What doesn't count when texts are compared: ASCII blanks and line breaks.
BLANKS = b" \t\n\v\f\r"
#: Bytes of content that a table may hold, and the most buckets of one shuffle.
TABLE_BYTES, MOST_BUCKETS = 64 << 20, 20_000


class ContentTable:
    """Numbers for distinct contents: open addressing with linear probing, at most half full of at most ``most_bytes``."""

    def __init__(self, most_bytes: int):
        self.most_bytes, self.held, self.full = most_bytes, 0, False
        self.slots, self.keys, self.contents, self.twins = [-1] * 1024, [], [], []

    def number(self, key: int, content: bytes) -> int:
        """The number of ``content``; -1 if it is new and the table is full. A full table stays so, and the first content always fits."""
        mask, twin = len(self.slots) - 1, 0
        at = (key >> 20) & mask
        while (found := self.slots[at]) >= 0:
            if self.keys[found] == key:
                if self.contents[found] == content:
                    return found
                twin += 1
            at = (at + 1) & mask
        self.full = self.full or bool(self.contents) and self.held + len(content) > self.most_bytes
        if self.full:
            return -1
        self.slots[at] = len(self.contents)
        self.keys.append(key)
        self.contents.append(content)
        self.twins.append(twin)  # how many others have the same key
        self.held += len(content)
        if 2 * len(self.contents) > len(self.slots):
            self._grow()
        return len(self.contents) - 1

    def _grow(self) -> None:
        self.slots = [-1] * (4 * len(self.slots))
        mask = len(self.slots) - 1
        for number, key in enumerate(self.keys):
            at = (key >> 20) & mask
            while self.slots[at] >= 0:
                at = (at + 1) & mask
            self.slots[at] = number


def _combined(docs: DataFrame) -> DataFrame:
    """One row for each distinct content of a batch: its key, SHA-256 and bytes, and the ``members`` that have it."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"key long, text_sha256 string, content binary, members array<struct<length:long,doc_id:{id_type},place:long>>"

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table, numbers = ContentTable(1 << 62), np.empty(batch.num_rows, np.int64)
            data, offsets = text_bytes(batch.column(1))
            offsets = offsets.tolist()
            for i, (start, end) in enumerate(zip(offsets, offsets[1:])):
                content = data[start:end].tobytes().translate(None, BLANKS)
                numbers[i] = table.number(xxh3_64_intdigest(content), content)
            order = pa.array(np.argsort(numbers, kind="stable"))
            length = pc.fill_null(pc.utf8_length(batch.column(1)), 0).cast(pa.int64())
            members = pa.StructArray.from_arrays([c.take(order) for c in (length, batch.column(0), batch.column(2))], names=["length", "doc_id", "place"])
            ends = np.cumsum([0, *np.bincount(numbers)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(np.array(table.keys, np.uint64).view(np.int64)),
                pa.array([hashlib.sha256(c).hexdigest() for c in table.contents]),
                pa.array(table.contents, pa.binary()), pa.ListArray.from_arrays(pa.array(ends), members)], names=["key", "text_sha256", "content", "members"])
        release_memory()

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.monotonically_increasing_id().alias("place"))
    return rows.mapInArrow(combine, schema)


def _fill(level: int, most_bytes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give the records of a bucket the number of their content among those of equal key; records that find no room keep their content."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ContentTable(most_bytes)
        for batch in batches:
            keys, contents = batch.column("key").to_numpy(False).view(np.uint64).tolist(), batch.column("content").to_pylist()
            numbers = [table.number(key, content) for key, content in zip(keys, contents)]
            twins = pa.array([(level << 32) + table.twins[n] if n >= 0 else None for n in numbers], pa.int64())
            left = pa.array([None if n >= 0 else content for n, content in zip(numbers, contents)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("text_sha256"), left, batch.column("members"), twins], names=[*batch.schema.names, "twin"])
        release_memory()

    return fill


def _settled(records: DataFrame, size: int, level: int, table_bytes: int) -> Iterator[DataFrame]:
    """The records with ``twin``: equal contents, and no others, agree in ``key`` and ``twin``."""
    buckets = max(int(records.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-2 * size // table_bytes))
    dealt = F.xxhash64("key", F.lit(level))
    if (folders := -(-buckets // MOST_BUCKETS)) > 1:
        path = new_run_dir(records.sparkSession, "content-parts")
        records.withColumn("part", F.pmod(dealt, F.lit(folders))).write.partitionBy("part").parquet(path)
        spilled = records.sparkSession.read.schema(StructType([*records.schema.fields, StructField("part", LongType())])).parquet(path)
        for part in range(folders):
            yield from _settled(spilled.where(F.col("part") == part).drop("part"), size // folders, level + 1, table_bytes)
        return
    schema = StructType([*records.schema.fields, StructField("twin", LongType())])
    passed = stored(records.repartition(buckets, dealt).mapInArrow(_fill(level, table_bytes), schema), "content-groups")
    yield passed.where("content is null").drop("content")
    left = passed.where("content is not null").drop("twin")
    if more := left.agg(F.sum(F.octet_length("content"))).first()[0]:
        yield from _settled(left, more, level + 1, table_bytes)


def equal_texts(docs: DataFrame, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row of ``docs``.

    Texts are equal if they differ in ASCII blanks and line breaks alone; null counts
    as empty. Of equal texts the longest stays, then the one with the smallest id
    (rows without an id come last), and of rows equal in both, one. ``text_sha256`` is
    that of the text without blanks. ``table_bytes`` bounds what a task holds; a
    single longer text is held whole.
    """
    size = docs.agg(F.sum(F.octet_length(F.col("text").cast("string")))).first()[0] or 0
    groups = reduce(DataFrame.unionByName, _settled(_combined(docs), size, 0, table_bytes))
    ranks = F.transform("members", lambda m: F.struct((-m["length"]).alias("length"), m["doc_id"].isNull().alias("unnamed"), m["doc_id"].alias("doc_id"), m["place"].alias("place")))
    known = groups.groupBy("key", "twin").agg(F.min(F.array_min(ranks)).alias("best"), F.sum(F.size("members")).alias("group_size"))
    rows = groups.join(known, ["key", "twin"]).select("best", "group_size", "text_sha256", F.explode("members").alias("m"))
    return rows.select("m.doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", (F.col("m.place") == F.col("best.place")).alias("kept"), "text_sha256")
