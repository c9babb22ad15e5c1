"""Remove passages that an earlier document already has, byte for byte, keeping the first copy.

A byte goes if some string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id. That is the question longest-previous-factor arrays
answer: sort all suffixes; the nearest suffixes before and after one that belong
to smaller documents share the most with it, and if that is ``LENGTH`` bytes or
more, the string there is a later copy.

One suffix array of the whole corpus would not fit any machine, so suffixes are
brought together only where they can match. Of the short strings inside a window
of ``LENGTH`` bytes the rarest is its anchor; equal windows have equal anchors.
Neighbouring windows with one anchor form a context:

1. Contexts whose anchor occurs in one document only are left alone: most text.
2. Contexts with a common anchor meet in a task, equal ones as one with its
   smallest document. Their suffixes are sorted and give the previous factors.
3. Each document looks up its contexts: later copies of a context go whole, the
   first one where its suffixes match another, earlier context.

Anchors are chosen by rarity, so those of a very common passage stand only for
windows inside it, whose contexts are all equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import MIX, aligned, binary_array, eight_bytes, ragged, runs, slice_keys, text_bytes
from tessera.llm.keys import KeyFilter, ranked, rarity, shared_keys
from tessera.llm.tables import stored

LENGTH, ANCHOR = 50, 20
LAST = (1 << 63) - 1
GROUP_WINDOWS = 1 << 18


def anchor_keys(data: np.ndarray) -> np.ndarray:
    """A key for each string of ``ANCHOR`` (16 + 4) bytes, by doubling."""
    power, keys, four = MIX, data.astype(np.uint64), None
    for size in (1, 2, 4, 8):
        if size == 4:
            four, four_power = keys, power
        keys = keys[: max(0, len(keys) - size)] * power + keys[size:]
        power = np.uint64(int(power) ** 2 & 0xFFFFFFFFFFFFFFFF)
    n = max(0, len(data) - ANCHOR + 1)
    keys = keys[:n] * four_power + four[16 : 16 + n]
    keys ^= keys >> np.uint64(31)
    return keys * np.uint64(0xBF58476D1CE4E5B9)


def contexts(data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors and the byte ranges of their contexts, in text order."""
    if len(data) < LENGTH:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    least, span, width = ranked(anchor_keys(data), ranks), 1, LENGTH - ANCHOR + 1
    while span < width:  # the least of so many neighbours
        step = min(span, width - span)
        least = np.minimum(least[: len(least) - step], least[step:])
        span += step
    inside = np.ones(len(least), bool)  # windows that end in their own text
    for end in offsets[1:-1]:
        inside[max(0, end - LENGTH + 1) : end] = False
    first = inside.copy()
    first[1:] &= (least[1:] != least[:-1]) | ~inside[:-1]
    last = inside.copy()
    last[:-1] &= (least[1:] != least[:-1]) | ~inside[1:]
    starts = np.flatnonzero(first)
    return least[starts], starts, np.flatnonzero(last) + LENGTH


def context_keys(data: np.ndarray, anchors: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return (slice_keys(data, starts, ends) ^ anchors) * MIX


def previous_factors(data: np.ndarray, offsets: np.ndarray, anchors: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every window of every context: whether a previous factor of full length exists; and each context's first window.

    Suffixes are sorted by anchor, their first ``LENGTH`` bytes and document.
    With equal ones in the order of documents, the nearest smaller position of a
    suffix stands before it, and a next smaller one shares fewer bytes.
    """
    counts = np.diff(offsets) - LENGTH + 1
    context = np.repeat(np.arange(len(counts)), counts)
    at = ragged(offsets[:-1], counts)
    source = aligned(data)
    words = [eight_bytes(source, at + i).byteswap() for i in range(0, LENGTH - 7, 8)]
    if LENGTH % 8:
        words.append(eight_bytes(source, at + LENGTH - 8).byteswap())
    order = np.lexsort((docs[context], *reversed(words), anchors[context]))
    equal = np.ones(max(0, len(order) - 1), bool)  # as long a common prefix as wanted, with the suffix before
    for key in (*words, anchors[context]):
        sorted_key = key[order]
        equal &= sorted_key[1:] == sorted_key[:-1]
    run = np.cumsum(np.concatenate([[True], ~equal])[: len(order)]) - 1
    owner = docs[context][order]
    smallest = owner[np.flatnonzero(np.concatenate([[True], ~equal])[: len(order)])]
    found = np.zeros(len(at), bool)
    found[order] = smallest[run] < owner
    return found, np.cumsum(counts) - counts


def _context_rows(docs: DataFrame, ranks: np.ndarray, wanted: KeyFilter) -> DataFrame:
    """``anchor``, ``context`` bytes, ``first_id`` and ``last_id`` of contexts with a wanted anchor, equal ones of a run once."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            ids = batch.column(0).to_numpy(False)
            for low, high in runs(offsets):
                part, bounds = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
                anchors, starts, ends = contexts(part, bounds, ranks)
                keep = np.flatnonzero(wanted.passes(anchors))
                anchors, starts, ends = anchors[keep], starts[keep], ends[keep]
                owner = ids[low + np.searchsorted(bounds, starts, side="right") - 1]
                keys = context_keys(part, anchors, starts, ends)
                order = np.lexsort((owner, keys))
                new = np.concatenate([[True], keys[order][1:] != keys[order][:-1], [True]])
                one, final = order[new[:-1][: len(order)]], order[new[1:][: len(order)]]
                sizes = ends[one] - starts[one]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors[one].view(np.int64)), binary_array(part[ragged(starts[one], sizes)], np.concatenate([[0], np.cumsum(sizes)])), pa.array(owner[one]), pa.array(owner[final])],
                    names=["anchor", "context", "first_id", "last_id"])

    return docs.mapInArrow(cut, "anchor long, context binary, first_id long, last_id long")


def _decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contexts that occur again or match another: ``key``, ``first_id`` and the ``spans`` that the first one loses.

    Rows come sorted by anchor; whole anchors are worked on in groups of bounded size where they allow it.
    """

    def group(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        anchors, first, last = (table.column(c).to_numpy() for c in ("anchor", "first_id", "last_id"))
        anchors = anchors.view(np.uint64)
        data, offsets = text_bytes(table.column("context").chunk(0))
        data, offsets = data[offsets[0] : offsets[-1]], offsets - offsets[0]
        keys = context_keys(data, anchors, offsets[:-1], offsets[1:])
        _, which, n = np.unique(anchors, return_inverse=True, return_counts=True)
        several = np.flatnonzero(n[which] > 1)
        spans = [[] for _ in keys]
        if len(several):
            sizes = np.diff(offsets)[several]
            found, begin = previous_factors(data[ragged(offsets[several], sizes)], np.concatenate([[0], np.cumsum(sizes)]), anchors[several], first[several])
            edge = np.zeros(len(found) + 1, bool)
            edge[begin] = edge[-1] = True
            before, after = np.concatenate([[False], found[:-1]]), np.concatenate([found[1:], [False]])
            opens, closes = np.flatnonzero(found & (~before | edge[:-1])), np.flatnonzero(found & (~after | edge[1:]))
            owner = np.searchsorted(begin, opens, side="right") - 1
            for k, a, b in zip(several[owner].tolist(), (opens - begin[owner]).tolist(), (closes - begin[owner]).tolist()):
                spans[k].append({"start": a, "end": b + LENGTH})
        keep = [i for i, s in enumerate(spans) if s or last[i] > first[i]]
        return pa.RecordBatch.from_arrays([pa.array(keys[keep].view(np.int64)), pa.array(first[keep]), pa.array([spans[i] for i in keep], SPANS)], names=["key", "first_id", "spans"])

    held, size = [], 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.column(1).nbytes
        if size >= GROUP_WINDOWS * 2:
            table = pa.Table.from_batches(held)
            anchors = table.column("anchor").to_numpy()
            cut = int(np.flatnonzero(anchors != anchors[-1])[-1]) + 1 if anchors[0] != anchors[-1] else 0
            if cut:  # the last anchor may go on in the next batch
                yield from _pieces(table.slice(0, cut), group)
                held = table.slice(cut).to_batches()
                size = sum(b.column(1).nbytes for b in held)
    if held:
        yield from _pieces(pa.Table.from_batches(held), group)


SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _pieces(table: pa.Table, work) -> Iterator[pa.RecordBatch]:
    """``work`` on runs of whole anchors, about ``GROUP_WINDOWS`` context bytes each."""
    anchors = table.column("anchor").to_numpy()
    upto = np.cumsum(np.concatenate([[0], pc.binary_length(table.column("context")).to_numpy()]))
    cuts = np.append(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, len(anchors))
    low = 0
    while low < len(anchors):
        far = np.searchsorted(upto, upto[low] + GROUP_WINDOWS, side="right") - 1
        k = np.searchsorted(cuts, far, side="right") - 1
        high = int(cuts[k]) if k >= 0 and cuts[k] > low else int(cuts[np.searchsorted(cuts, low, side="right")])
        yield work(table.slice(low, high - low))
        low = high


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``start`` and ``end``: byte ranges, possibly overlapping, that copy a document with a smaller id.

    Ids may be missing or repeated, so the ``text_key`` tells which text of an id is meant.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    ranks = rarity(docs.select("text"), lambda data, offsets: anchor_keys(data) if len(data) >= ANCHOR else np.zeros(0, np.uint64))

    def owned(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        anchors, starts, _ = contexts(data, offsets, ranks)
        return anchors, ids[np.searchsorted(offsets, starts, side="right") - 1].view(np.uint64)

    wanted = KeyFilter(shared_keys(docs, owned))
    rows = _context_rows(docs, ranks, wanted).repartition("anchor").groupBy("anchor", "context").agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"))
    decided = stored(rows.sortWithinPartitions("anchor").mapInArrow(_decide, "key long, first_id long, spans array<struct<start: int, end: int>>"), "contexts")
    known = KeyFilter(decided)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            ids, texts = (batch.column(c).to_numpy(False) for c in (0, 2))
            for low, high in runs(offsets):
                part, bounds = data[offsets[low] : offsets[high]], offsets[low : high + 1] - offsets[low]
                anchors, starts, ends = contexts(part, bounds, ranks)
                keep = np.flatnonzero(wanted.passes(anchors))
                keys = context_keys(part, anchors[keep], starts[keep], ends[keep])
                hit = known.passes(keys)
                keep, keys = keep[hit], keys[hit]
                doc = np.searchsorted(bounds, starts[keep], side="right") - 1
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (keys.view(np.int64), ids[low + doc], texts[low + doc], starts[keep] - bounds[doc], ends[keep] - bounds[doc])],
                                                 names=["key", "doc_id", "text_key", "start", "end"])

    found = docs.withColumn("text_key", F.xxhash64("text")).mapInArrow(look_up, "key long, doc_id long, text_key long, start long, end long").join(decided, "key")
    whole = F.array(F.struct(F.col("start"), F.col("end")))
    parts = F.transform("spans", lambda s: F.struct((F.col("start") + s["start"]).alias("start"), (F.col("start") + s["end"]).alias("end")))
    return found.select("doc_id", "text_key", F.explode(F.when(F.col("doc_id") > F.col("first_id"), whole).otherwise(parts)).alias("span")).select("doc_id", "text_key", "span.*")


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans`` (maximal removed runs).

    Document ids order the copies; a null id comes last, and rows with equal ids
    do not remove each other's text, but each loses what it copies itself. Null texts are empty. Columns with the new
    names are replaced, all others kept.
    """
    spans = repeated_spans(docs).groupBy(F.col("doc_id").alias("_removed_id"), F.col("text_key").alias("_text_key")).agg(F.collect_set(F.struct("start", "end")).alias("removed"))
    flat = spans.select("_removed_id", "_text_key", F.transform("removed", lambda s: s["start"]).alias("_removed_from"), F.transform("removed", lambda s: s["end"]).alias("_removed_to"))
    names = ["kept", "n_bytes", "n_removed", "n_spans"]
    keyed = docs.drop(*names).withColumns({"_removed_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)), "_text_key": F.xxhash64(F.col("text").cast("string"))})
    joined = keyed.join(flat, ["_removed_id", "_text_key"], "left").drop("_removed_id", "_text_key")
    columns = joined.columns
    start_at, end_at, text_at = (columns.index(c) for c in ("_removed_from", "_removed_to", "text"))
    schema = docs.drop(*names).schema.add("kept", "binary").add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(text_at))
            for low, high in runs(offsets):
                part = batch.slice(low, high - low)
                kept, sizes = [], []
                for k, (a, b) in enumerate(zip(part.column(start_at), part.column(end_at))):
                    text = data[offsets[low + k] : offsets[low + k + 1]]
                    edges = np.zeros(len(text) + 1, np.int64)
                    if a.is_valid:
                        np.add.at(edges, a.values.to_numpy(), 1)
                        np.add.at(edges, b.values.to_numpy(), -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    kept.append(text[~gone].tobytes())
                    sizes.append((len(text), int(gone.sum()), int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(text) else 0))
                new = [pa.array(kept, pa.binary()), *(pa.array([s[i] for s in sizes], pa.int64()) for i in range(3))]
                yield pa.RecordBatch.from_arrays([c for i, c in enumerate(part.columns) if i not in (start_at, end_at)] + new, names=schema.names)

    return joined.mapInArrow(cut, schema)
