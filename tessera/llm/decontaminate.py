"""Find benchmark passages in documents: a prefix-filtered join of word shingles, verified word by word.

A window is 13 consecutive words of a benchmark item, or all words of a shorter
item. A document holds a window only if it holds all shingles of it, so one
necessary shingle is enough to find it: the rarest one, by its count over all
documents. Documents send only the places of such shingles into the join. A
match tells where the window would lie; it must fit into the document and equal
the document's words there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import append_columns, runs, text_bytes
from tessera.llm.keys import KeyFilter
from tessera.llm.tables import stored
from tessera.llm.words import plain_words, shingle_keys, word_keys

SHINGLE = 3


def item_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Each distinct window's ``item_id``, ``words`` and ``shingles`` (key, and the number of words before it)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            for row, item in enumerate(batch.column(0).to_pylist()):
                text, starts, ends = plain_words(own := data[offsets[row] : offsets[row + 1]], np.array([0, len(own)]))
                size = min(window_words, len(starts))
                if not size:
                    continue
                words = text.tobytes().decode().split(" ")
                words = [w for w in words if w]
                keys = shingle_keys(word_keys(text, starts, ends), min(SHINGLE, size)).view(np.int64).tolist()
                last = size - min(SHINGLE, size) + 1
                at = range(len(words) - size + 1)
                yield pa.RecordBatch.from_pylist(
                    [{"item_id": item, "words": words[i : i + size], "shingles": [{"key": k, "before": b} for b, k in enumerate(keys[i : i + last])]} for i in at], SCHEMA)

    SCHEMA = pa.schema([("item_id", pa.string()), ("words", pa.list_(pa.string())), ("shingles", pa.list_(pa.struct([("key", pa.int64()), ("before", pa.int32())])))])
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text"))
    return items.mapInArrow(cut, "item_id string, words array<string>, shingles array<struct<key: long, before: int>>").distinct()


def _found(data: np.ndarray, offsets: np.ndarray, sizes: list[int], wanted: KeyFilter):
    """The runs' words, and for each shingle size the words at which a wanted shingle starts, with its key."""
    text, starts, ends = plain_words(data, offsets)
    bounds, keys, hits = np.searchsorted(starts, offsets), word_keys(text, starts, ends), []
    for size in sizes:
        shingles = shingle_keys(keys, size)
        at = np.flatnonzero(wanted.passes(shingles))
        inside = bounds[np.searchsorted(bounds, at, side="right")] >= at + size
        hits.append((at[inside], shingles[at[inside]]))
    at, found = (np.concatenate(x) for x in zip(*hits)) if hits else (np.zeros(0, np.int64), np.zeros(0, np.uint64))
    return text, starts, ends, bounds, at, found


def _rarest(windows: DataFrame, docs: DataFrame, sizes: list[int]) -> DataFrame:
    """``windows`` with the ``key`` of their rarest shingle over all documents and the words ``before`` it."""
    shingles = windows.select(F.explode("shingles").alias("s")).select("s.key")
    wanted = KeyFilter(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(0))
            for low, high in runs(offsets):
                start = offsets[low]
                keys, n = np.unique(_found(data[start : offsets[high]], offsets[low : high + 1] - start, sizes, wanted)[-1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], names=["key", "n"])

    counts = docs.select("text").mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    ranked = windows.withColumn("s", F.explode("shingles")).join(counts.withColumnRenamed("key", "counted"), F.col("s.key") == F.col("counted"), "left")
    return ranked.groupBy("item_id", "words").agg(F.min(F.struct(F.coalesce("n", F.lit(0)), "s.key", "s.before")).alias("rarest")).select(
        "item_id", "words", F.col("rarest.key").alias("key"), F.col("rarest.before").alias("before"))


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 13, one_in: int = 20) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside an occurrence of a window), ``item_ids`` and ``contaminated``.

    ``item_ids`` are the items with an occurring window, as sorted strings. A
    document is contaminated if at least one word, and at least one word in
    ``one_in``, is hit. Words are runs of letters and digits, all of non-ASCII
    characters included; A-Z are lower-cased. Null texts have no words. Rows
    equal in id and text count as one; a benchmark item without an id hits
    words but is not listed. Other columns are left out.
    """
    return _judged(docs, benchmark, window_words, one_in).drop("row")


def _judged(docs: DataFrame, benchmark: DataFrame, window_words: int, one_in: int) -> DataFrame:
    """``contamination`` with the ``row`` that tells texts of one id, or of none, apart."""
    windows = stored(item_windows(benchmark, window_words), "windows")
    sizes = [r[0] for r in windows.select(F.least(F.size("words"), F.lit(SHINGLE))).distinct().collect()]
    windows = stored(_rarest(windows, docs, sizes), "rarest") if sizes else windows.selectExpr("item_id", "words", "0L key", "0 before")
    wanted, around = KeyFilter(windows), window_words

    def places(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        text, starts, ends, bounds, at, found = _found(data, offsets, sizes, wanted)
        order = np.argsort(at, kind="stable")
        at, found = at[order], found[order]
        doc = np.searchsorted(bounds, at, side="right") - 1
        first, last = np.maximum(at - around, bounds[doc]), np.minimum(at + around, bounds[doc + 1])
        raw = text.tobytes()
        # only ASCII blanks part words, which is how bytes are split; the words may hold others
        near = [b" ".join(raw[a:b].split()).decode().split(" ") for a, b in zip(starts[first].tolist(), ends[last - 1].tolist())]
        rows = pa.StructArray.from_arrays(
            [pa.array(found.view(np.int64)), pa.array((at - bounds[doc]).astype(np.int32)), pa.array((first - bounds[doc]).astype(np.int32)), pa.array(near, pa.list_(pa.string()))],
            names=["key", "at", "first", "near"])
        return [pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(np.searchsorted(at, bounds).astype(np.int32)), rows)]

    scanned = append_columns(docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row")), places,
                             "n_words long, places array<struct<key: long, at: int, first: int, near: array<string>>>").drop("text")
    # documents without a place keep a row of their own, under a key that spreads them
    rows = scanned.select("doc_id", "row", "n_words", F.explode_outer("places").alias("p")).withColumn("key", F.coalesce("p.key", "row"))
    start = F.col("p.at") - F.col("before")
    fits = (start >= 0) & (start + F.size("words") <= F.col("n_words"))
    same = F.slice("p.near", F.greatest(start - F.col("p.first"), F.lit(0)) + 1, F.size("words")) == F.col("words")
    hits = rows.join(windows.withColumnRenamed("key", "wanted"), (F.col("key") == F.col("wanted")) & fits & same, "left").select(
        "doc_id", "row", "n_words", "item_id", F.when(F.col("words").isNotNull(), F.struct(start.alias("start"), (start + F.size("words")).alias("end"))).alias("span"))
    found = hits.groupBy("doc_id", "row").agg(F.max("n_words").alias("n_words"), F.sort_array(F.collect_set("span")).alias("spans"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("n")), lambda sofar, span: F.struct(
        F.greatest(sofar["upto"], span["end"]).alias("upto"), (sofar["n"] + F.greatest(span["end"] - F.greatest(span["start"], sofar["upto"]), F.lit(0))).alias("n")))["n"]
    return found.select("doc_id", "row", "n_words", covered.alias("n_hit"), "item_ids").withColumn(
        "contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window_words: int = 13, one_in: int = 20) -> DataFrame:
    """``docs`` without the contaminated ones; each row is judged by its own text, whether or not it has an id of its own."""
    found = _judged(docs, benchmark, window_words, one_in).where("contaminated").select(F.struct("doc_id", "row").alias("_row"))
    return docs.withColumn("_row", F.struct("doc_id", F.xxhash64("doc_id", "text").alias("row"))).join(found, "_row", "left_anti").drop("_row")
