"""Statistics over the 64-bit keys of text parts: which are rare, which occur in several places.

Corpora have far more distinct keys than memory holds. What tasks get to know is
of bounded size (a table of ranks, a bit table), and being approximate it never
decides anything: it orders keys, or lets a few keys too many pass to an exact check.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import binary_array, release_memory, runs, text_bytes
from tessera.llm.tables import stored

#: Bits of a filter per key, and the most bits it may have (32 MB); a fuller filter only lets more rows through.
FILTER_BITS, MOST_FILTER_BITS = 16, 1 << 28
#: A table arrives in so many pieces, each fetched by a job of its own.
PIECES = 8
#: A key sets three bits of one 64-bit word; these are the places in the key that say which.
MARKS = (0, 28, 34)
BUCKETS = 1 << 16
FLUSH_KEYS = 1 << 19


class KeyFilter:
    """A bit table of keys: no key that was put in is missed, a few others pass."""

    def __init__(self, keys: DataFrame, column: str = "key"):
        distinct = stored(keys.select(F.col(column).alias("key")).where("key is not null").distinct(), "keys")
        wanted = FILTER_BITS * max(64, distinct.count())
        self.bits = min(MOST_FILTER_BITS, 1 << wanted.bit_length())
        place = F.col("key").bitwiseAND(F.lit(self.bits - 1))
        marks = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {s}) & 63 as int))") for s in MARKS]
        words = distinct.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(F.bit_or(reduce(Column.bitwiseOR, marks)).alias("set"))

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.RecordBatch.from_arrays([pa.array([x.to_numpy(False).tobytes()], pa.binary()) for x in batch.columns], names=["word", "set"])

        self.table = np.zeros(max(1, self.bits // 64), np.uint64)
        for row in words.mapInArrow(pack, "word binary, set binary").repartition(PIECES).toLocalIterator():
            self.table[np.frombuffer(row.word, np.int32)] = np.frombuffer(row.set, np.uint64)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        place = keys & np.uint64(self.bits - 1)
        found, all_set = self.table.take((place >> np.uint64(6)).astype(np.int64)), np.uint64(1)
        for shift in MARKS:
            all_set = all_set & (found >> ((keys >> np.uint64(shift)) & np.uint64(63)))
        return all_set != 0


def rarity(texts: DataFrame, keys: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """Ranks for ``ranked``: keys are counted over all texts in 65,536 buckets, rare buckets first.

    ``keys`` gives the keys in a run of texts (bytes and offsets); ``texts`` has one column.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for low, high in runs(offsets):
                start = offsets[low]
                found = keys(data[start : offsets[high]], offsets[low : high + 1] - start)
                total += np.bincount((found & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["bucket", "n"])
        release_memory()

    found = texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS, np.int64)
    total[found["bucket"].to_numpy(np.int64)] = found["n"].to_numpy(np.int64)
    ranks = np.empty(BUCKETS, np.uint64)
    ranks[np.argsort(total, kind="stable")] = np.arange(BUCKETS, dtype=np.uint64)
    return ranks << np.uint64(48)


def ranked(keys: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """The keys as other keys, one for one, whose numeric order puts rare ones first."""
    return ranks.take((keys & np.uint64(BUCKETS - 1)).astype(np.int64)) | (keys >> np.uint64(16))


def shared_keys(docs: DataFrame, keys: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``key``: every key that occurs with two different owners.

    ``docs`` has the columns ``doc_id`` (long) and ``text``; ``keys`` gives keys
    and owners in a run of texts (bytes, offsets, ids). They travel in arrays, one
    for each part of the key space, and meet there.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        key, owner = (np.concatenate(x) for x in zip(*found))
        part = ((key ^ (key >> np.uint64(21))) % np.uint64(parts)).astype(np.int32)
        order = np.argsort(part, kind="stable")
        some, first = np.unique(part[order], return_index=True)
        bounds = np.append(first, len(order))
        return pa.RecordBatch.from_arrays([pa.array(some), binary_array(key[order], bounds), binary_array(owner[order], bounds)], names=["part", "keys", "owners"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            ids = batch.column(0).to_numpy(False)
            for low, high in runs(offsets):
                start = offsets[low]
                held.append(keys(data[start : offsets[high]], offsets[low : high + 1] - start, ids[low:high]))
                n += len(held[-1][0])
                if n > FLUSH_KEYS:
                    yield deal(held)
                    held, n = [], 0
        if n:
            yield deal(held)
        held.clear()
        release_memory()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(text_bytes(b.column(1))[0].view(np.uint64), text_bytes(b.column(2))[0].view(np.uint64)) for b in _whole(batches)]
        if held:
            key, owner = (np.concatenate(x) for x in zip(*held))
            order = np.argsort(key)
            key, owner = key[order], owner[order]
            # if the owners of a key are not all one, two neighbours differ
            differ = (key[1:] == key[:-1]) & (owner[1:] != owner[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(key[1:][differ]).view(np.int64))], names=["key"])

    sent = docs.select("doc_id", "text").mapInArrow(send, "part int, keys binary, owners binary")
    return sent.repartition("part").mapInArrow(meet, "key long")


def _whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches whose buffers begin with their own first row."""
    for batch in batches:
        if batch.num_rows:
            yield pa.RecordBatch.from_arrays([pa.concat_arrays([c, c.slice(0, 0)]) if c.offset else c for c in batch.columns], names=batch.schema.names)
