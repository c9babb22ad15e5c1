"""Byte-level BPE by a vocabulary of ranks: texts to token ids and back, byte for byte."""

from __future__ import annotations

import base64
import functools
import heapq
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.batches import append_columns, binary_array, ragged
from tessera.llm.pieces import PieceCache

LONG = 200


@functools.lru_cache(maxsize=4)
def read_ranks(vocabulary: bytes) -> dict[bytes, int]:
    """Lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines()) if token}


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Join the neighbouring pair of lowest rank, leftmost first, until none is in the vocabulary."""
    if piece in ranks:
        return [ranks[piece]]
    if len(piece) > LONG:
        return _merge_long(piece, ranks)
    none = len(ranks) + 1
    parts = [piece[i : i + 1] for i in range(len(piece))]
    pairs = [ranks.get(piece[i : i + 2], none) for i in range(len(piece) - 1)]
    while pairs and (low := min(pairs)) < none:
        i = pairs.index(low)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
        del pairs[i]
        if i < len(pairs):
            pairs[i] = ranks.get(parts[i] + parts[i + 1], none)
        if i:
            pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
    return [ranks[p] for p in parts]


def _merge_long(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The same with a heap, for pieces whose pairs are too many to search one by one."""
    ends, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece)))
    heap = [(r, i, i + 2) for i in range(len(piece) - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
    heapq.heapify(heap)

    def offer(start: int) -> None:
        if start >= 0 and ends[start] < len(piece) and (r := ranks.get(piece[start : ends[ends[start]]])) is not None:
            heapq.heappush(heap, (r, start, ends[ends[start]]))

    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if middle == 0 or middle >= len(piece) or ends[middle] != end:
            continue  # one of the two has been joined with another since
        ends[start], ends[middle], before[end] = end, 0, start
        offer(start)
        offer(before[start])
    out, at = [], 0
    while at < len(piece):
        out.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return out


@functools.lru_cache(maxsize=2)
def _cache(vocabulary: bytes) -> PieceCache:
    ranks = read_ranks(vocabulary)
    return PieceCache(lambda pieces: [merge(p, ranks) for p in pieces])


@functools.lru_cache(maxsize=2)
def _token_bytes(vocabulary: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in one array, with the start and length of each id."""
    ranks = read_ranks(vocabulary)
    length = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
    for token, rank in ranks.items():
        length[rank] = len(token)
    flat = b"".join(sorted(ranks, key=ranks.get))
    return np.frombuffer(flat, np.uint8), np.cumsum(length) - length, length


def encode(docs: DataFrame, vocabulary: str | Path) -> DataFrame:
    """``docs`` with ``token_ids`` and ``token_offsets``, both little-endian unsigned 32-bit integers in a binary.

    ``vocabulary`` is a file of base64 tokens and ranks that holds every single
    byte; it is read here and sent to the tasks (its size is that of the
    vocabulary, not of the data). Offsets are the byte of the text at which each
    token starts. A null or empty text has no tokens. Every row gives one row;
    columns of these two names are replaced and all others kept.
    """
    ranks = Path(vocabulary).read_bytes()

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        ids, bounds = _cache(ranks).tokens(data, offsets)
        length = _token_bytes(ranks)[2][ids]
        at = np.cumsum(length) - length - np.repeat(offsets[:-1], np.diff(bounds))
        return [binary_array(ids.astype("<u4"), bounds), binary_array(at.astype("<u4"), bounds)]

    return append_columns(docs, compute, "token_ids binary, token_offsets binary")


def encode_and_check(docs: DataFrame, vocabulary: str | Path) -> DataFrame:
    """``docs`` without ``text``, but with its ``token_ids`` as of ``encode``, and ``exact``: whether they decode to the very bytes of the text.

    Both happen in one pass, so a task holds one copy of the vocabulary.
    """
    ranks = Path(vocabulary).read_bytes()

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        ids, bounds = _cache(ranks).tokens(data, offsets)
        flat, begin, length = _token_bytes(ranks)
        decoded, upto = flat[ragged(begin[ids], length[ids])], np.concatenate([[0], np.cumsum(length[ids])])[bounds]
        exact = [np.array_equal(decoded[a:b], data[c:d]) for a, b, c, d in zip(upto, upto[1:], offsets, offsets[1:])]
        return [binary_array(ids.astype("<u4"), bounds), pa.array(exact, pa.bool_())]

    return append_columns(docs, compute, "token_ids binary, exact boolean", keep_text=False)


def decode(tokens: DataFrame, vocabulary: str | Path) -> DataFrame:
    """``tokens`` with ``decoded``: the bytes of each row's ``token_ids``; null and empty ids give no bytes."""
    ranks = Path(vocabulary).read_bytes()

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        flat, begin, length = _token_bytes(ranks)
        ids = np.frombuffer(data.tobytes(), "<u4")
        upto = np.concatenate([[0], np.cumsum(length[ids])])
        return [binary_array(flat[ragged(begin[ids], length[ids])], upto[offsets // 4])]

    return append_columns(tokens, compute, "decoded binary", text="token_ids")
