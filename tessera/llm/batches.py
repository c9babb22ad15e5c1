"""Work on whole texts in Arrow batches: a few documents at a time, as one array of bytes.

Numpy code is fastest on arrays that fit the processor's cache, and a worker's
memory must not depend on how long the texts are. So every batch is cut into
runs of documents of about ``CHUNK_BYTES``; a longer document is a run of its
own and is never split.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

CHUNK_BYTES = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 (or binary) data of a column and its rows' offsets; null counts as empty."""
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    if len(column) == 0 or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8), offsets.astype(np.int64)


def runs(offsets: np.ndarray, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes, at least one row each."""
    low, last = 0, len(offsets) - 1
    while low < last:
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + size, side="right")) - 1)
        yield low, high
        low = high


def binary_array(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType = pa.binary()) -> pa.Array:
    """Rows of ``data`` (any item size) that start at ``offsets``, as a binary column."""
    ends = (np.asarray(offsets, np.int64) * data.itemsize).astype(np.int32)
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(data))])


def release_memory() -> None:
    """Give freed memory back to the system: a Python worker outlives its task and would hold on to it."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def append_columns(df: DataFrame, compute: Callable[[np.ndarray, np.ndarray], list[pa.Array]], schema: str,
                   text: str = "text", keep_text: bool = True) -> DataFrame:
    """``df`` with the columns of ``schema``, which ``compute`` makes from the bytes and offsets of a run of texts.

    A column of ``df`` that has the name of a new one is replaced. Without
    ``keep_text`` the texts are not sent back from Python, nor are they in the result.
    """
    added = StructType.fromDDL(schema)
    kept = df.drop(*[name for name in added.names if name.lower() != text.lower()])
    at = [c.lower() for c in kept.columns].index(text.lower())
    stay = [i for i in range(len(kept.columns)) if keep_text or i != at]
    out = StructType([kept.schema.fields[i] for i in stay] + added.fields)
    names = out.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(at))
            for low, high in runs(offsets):
                start, end = offsets[low], offsets[high]
                new = compute(data[start:end], offsets[low : high + 1] - start)
                rows = batch.slice(low, high - low)
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in stay), *new], names=names)
        release_memory()

    return kept.mapInArrow(run, out)


def aligned(data: np.ndarray) -> np.ndarray:
    """``data`` as 64-bit words with room to read past its end."""
    words = np.zeros(len(data) // 8 + 3, np.uint64)
    words.view(np.uint8)[: len(data)] = data
    return words


def eight_bytes(words: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The eight bytes from each byte position, the first one lowest."""
    word, shift = at >> 3, ((at & 7) << 3).astype(np.uint64)
    return (words.take(word) >> shift) | ((words.take(word + 1) << np.uint64(1)) << (np.uint64(63) - shift))


def slice_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit key, never 0, for each slice of ``data``; equal slices have equal keys."""
    words, length = aligned(data), (ends - starts).astype(np.uint64)

    def masked(value: np.ndarray, left: np.ndarray) -> np.ndarray:
        return value & (np.uint64(0xFFFFFFFFFFFFFFFF) >> ((np.uint64(8) - np.clip(left, 1, 8).astype(np.uint64)) << np.uint64(3)))

    keys = (masked(eight_bytes(words, starts), ends - starts) ^ (length * np.uint64(0xD6E8FEB86659FD93))) * MIX
    rest, done = np.flatnonzero(ends - starts > 8), 8
    while len(rest):
        at = starts[rest] + done
        part = masked(eight_bytes(words, at), ends[rest] - at)
        keys[rest] = (keys[rest] ^ (keys[rest] >> np.uint64(31)) ^ part) * np.uint64(0xBF58476D1CE4E5B9) + MIX
        done += 8
        rest = rest[ends[rest] - starts[rest] > done]
    keys ^= keys >> np.uint64(32)
    keys *= MIX
    return keys | np.uint64(1)


def ragged(begin: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The indices begin[0], begin[0] + 1, ... for count[0] steps, then those of begin[1], and so on."""
    ends = np.cumsum(count)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + count, count)
