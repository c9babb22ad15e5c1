"""Remove lines that are nearly equal to an earlier line of the corpus: an exact set-similarity join.

A line is the set of its five-word shingles. Sets with a Jaccard similarity of at
least ``SIMILAR`` share one of the first few shingles if every set is ordered in
the same way, and ordering by rarity makes such a shared one telling. The steps:

1. Equal sets are one class, placed where it occurs first.
2. Lines whose class occurs twice, or whose prefix shares a shingle with another
   class, are candidates; all other lines, most of a corpus, go no further.
3. Each candidate is compared with the earliest class at each of its prefix
   shingles. That settles large groups of variants without comparing all pairs.
4. Those still without a match are compared with every earlier candidate they
   share a prefix shingle with.

Sizes and positions rule out pairs before shingles are compared. Decisions are
made on the corpus as given: a line goes if any earlier line matches, also one
that goes itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import MIX, release_memory, runs, text_bytes
from tessera.llm.keys import KeyFilter, ranked, rarity, shared_keys
from tessera.llm.tables import stored
from tessera.llm.words import plain_words, shingle_keys, word_keys

WORDS = 5
#: Jaccard similarity of at least 4/5, in whole numbers.
SIMILAR = (4, 5)


def line_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where the lines of all texts start, and the last ends; a line keeps its line feed."""
    return np.unique(np.concatenate([offsets, np.flatnonzero(data == 10) + 1]))


def line_shingles(data: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shingle keys and their lines, in text order. A line of one to four words has one shingle, all of it."""
    text, starts, ends = plain_words(data, lines)
    bounds, keys = np.searchsorted(starts, lines), word_keys(text, starts, ends)
    count = np.diff(bounds)
    line = np.repeat(np.arange(len(count)), count)
    full = shingle_keys(keys, WORDS)
    at = np.flatnonzero(np.arange(len(full)) + WORDS <= bounds[line[: len(full)] + 1])
    found, of = [full[at]], [line[at]]
    for size in range(1, WORDS):
        short = np.flatnonzero(count == size)
        found.append(shingle_keys(keys, size)[bounds[short]] ^ np.uint64(size))
        of.append(short)
    return np.concatenate(found), np.concatenate(of)


class Lines:
    """The lines with words of a run of texts: distinct shingles in order of rarity, sizes and classes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, ranks: np.ndarray):
        self.starts = line_offsets(data, offsets)
        keys, line = line_shingles(data, self.starts)
        keys = ranked(keys, ranks)
        order = np.argsort(keys)
        few = len(self.starts) <= 1 << 16  # short integers are sorted in linear time
        order = order[np.argsort(line[order].astype(np.uint16 if few else np.int64), kind="stable")]
        keys, line = keys[order], line[order]
        new = np.ones(len(keys), bool)
        new[1:] = (keys[1:] != keys[:-1]) | (line[1:] != line[:-1])
        self.keys, self.line = keys[new], line[new]
        self.lines, self.first = np.unique(self.line, return_index=True)
        self.size = np.diff(np.append(self.first, len(self.keys)))
        mixed = (self.keys ^ (self.keys >> np.uint64(27))) * MIX
        total = np.add.reduceat(mixed ^ (mixed >> np.uint64(31)), self.first) if len(self.first) else mixed
        self.classes = (total ^ self.size.astype(np.uint64)) * MIX
        self.position = np.arange(len(self.keys)) - np.repeat(self.first, self.size)
        need = -(-self.size * SIMILAR[0] // SIMILAR[1])
        self.in_prefix = self.position <= np.repeat(self.size - need, self.size)


def _places(found: Lines, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts and line numbers of the lines of a run whose texts start at ``bounds``."""
    doc = np.searchsorted(bounds, found.starts[found.lines], side="right") - 1
    return doc, (found.lines - np.searchsorted(found.starts, bounds[doc])).astype(np.int32)


def _shared(docs: DataFrame, ranks: np.ndarray) -> KeyFilter:
    """Classes that occur at two places and prefix shingles that occur in two classes."""

    def keys(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = Lines(data, offsets, ranks)
        _, first = np.unique(found.classes, return_index=True)
        _, back = np.unique(found.classes[::-1], return_index=True)
        ends = np.union1d(first, len(found.classes) - 1 - back)  # two places tell as much as all
        doc, number = (x[ends] for x in _places(found, offsets))
        sent = np.zeros(len(found.classes), bool)
        sent[first] = True
        sent = np.repeat(sent, found.size) & found.in_prefix
        return (np.concatenate([found.classes[ends], found.keys[sent]]),
                np.concatenate([(ids[doc].astype(np.uint64) + np.uint64(1)) * MIX + number.astype(np.uint64), np.repeat(found.classes, found.size)[sent]]))

    return KeyFilter(shared_keys(docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text"), keys))


def _line_rows(docs: DataFrame, ranks: np.ndarray, schema: str, describe: Callable[[Lines, np.ndarray, pa.RecordBatch, np.ndarray], list[pa.Array]],
               texts: KeyFilter | None = None) -> DataFrame:
    """Rows that ``describe`` makes of a run's lines, given where its texts start, their rows, and which lines are the first of a class.

    The third column of ``docs`` is the key of the text; with ``texts``, others than those are passed over.
    """
    names = [part.split()[0] for part in schema.split(", ")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if texts:
                batch = batch.filter(pa.array(texts.passes(batch.column(2).to_numpy(False).view(np.uint64))))
            data, offsets = text_bytes(batch.column(1))
            for low, high in runs(offsets):
                bounds = offsets[low : high + 1] - offsets[low]
                found = Lines(data[offsets[low] : offsets[high]], bounds, ranks)
                if len(found.lines):
                    first = np.zeros(len(found.lines), bool)
                    first[np.unique(found.classes, return_index=True)[1]] = True
                    yield pa.RecordBatch.from_arrays(describe(found, bounds, batch.slice(low, high - low), first), names=names)
        release_memory()

    return docs.withColumn("text_key", F.xxhash64("text")).mapInArrow(cut, schema)


def _lists(count: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(count)]).astype(np.int32)), pa.array(values))


def _candidates(docs: DataFrame, ranks: np.ndarray, shared: KeyFilter) -> DataFrame:
    """Every line with a shared class or prefix shingle: its text and number, class, count of shingles, and the shared shingles
    of its prefix with their positions. Of the lines of a class in a run of texts, only the first lists those."""

    def describe(found: Lines, bounds: np.ndarray, rows: pa.RecordBatch, first: np.ndarray) -> list[pa.Array]:
        hit = found.in_prefix & np.repeat(first, found.size)
        hit[hit] = shared.passes(found.keys[hit])
        hits = np.add.reduceat(hit, found.first, dtype=np.int64)
        keep = (hits > 0) | shared.passes(found.classes)
        doc, number = _places(found, bounds)
        ids, texts = (rows.column(c).to_numpy(False)[doc[keep]] for c in (0, 2))
        return [pa.array(ids), pa.array(texts), pa.array(number[keep]), pa.array(found.classes[keep].view(np.int64)), pa.array(found.size[keep].astype(np.int32)),
                _lists(hits[keep], found.keys[hit].view(np.int64)), _lists(hits[keep], found.position[hit].astype(np.int32))]

    schema = "doc_id long, text_key long, line int, class long, size int, keys array<long>, positions array<int>"
    return _line_rows(docs, ranks, schema, describe)


def _shingle_sets(docs: DataFrame, ranks: np.ndarray, wanted: KeyFilter, texts: KeyFilter) -> DataFrame:
    """``class`` and ``shingles`` of the wanted classes, all of which occur in ``texts``, and of a few others."""

    def describe(found: Lines, bounds: np.ndarray, rows: pa.RecordBatch, first: np.ndarray) -> list[pa.Array]:
        keep = first & wanted.passes(found.classes)
        return [pa.array(found.classes[keep].view(np.int64)), _lists(found.size[keep], found.keys[np.repeat(keep, found.size)].view(np.int64))]

    return _line_rows(docs, ranks, "class long, shingles array<long>", describe, texts).groupBy("class").agg(F.first("shingles").alias("shingles"))


def _enough(a: Column, b: Column, shared: Column) -> Column:
    """Whether sets of sizes a and b that share so many have the wanted similarity."""
    return shared * (SIMILAR[0] + SIMILAR[1]) >= (a + b) * SIMILAR[0]


def _matched(pairs: DataFrame, docs: DataFrame, ranks: np.ndarray, known: DataFrame) -> DataFrame:
    """The classes ``later`` of pairs whose shingles really are similar to those of ``earlier``.

    Sets of shingles are as large as the texts, so only those of these pairs are
    taken from the texts, and only from those in which a class occurs ``first``.
    """
    pairs = stored(pairs.select("later", "earlier").distinct(), "pairs")
    wanted = stored(pairs.select(F.explode(F.array("later", "earlier")).alias("class")).distinct().join(known.select("class", "first.text_key"), "class"), "wanted")
    sets = _shingle_sets(docs, ranks, KeyFilter(wanted, "class"), KeyFilter(wanted, "text_key"))
    both = pairs.join(sets.toDF("later", "x"), "later").join(sets.toDF("earlier", "y"), "earlier")
    similar = _enough(F.size("x"), F.size("y"), F.size(F.array_intersect("x", "y")))
    return stored(both.where(similar).select(F.col("later").alias("class")).distinct(), "similar")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and ``line`` (from 0) of every line that matches an earlier one, by document id and then line number.

    Lines without letters or digits never match. Rows without an id come last.
    Different texts of one id, or of none, are documents of their own, in the
    order of their keys; rows equal in id and text count as one.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)).alias("doc_id"), F.col("text").cast("string").alias("text"))
    ranks = rarity(docs.select("text"), lambda data, offsets: line_shingles(data, line_offsets(data, offsets))[0])

    lines = stored(_candidates(docs, ranks, _shared(docs, ranks)), "lines")
    place = F.struct("doc_id", "text_key", "line")
    known = stored(lines.groupBy("class").agg(F.min(place).alias("first"), F.count("*").alias("n"), F.max("size").alias("size")), "classes")
    prefixes = lines.select("class", F.explode(F.arrays_zip("keys", "positions")).alias("p")).select("class", "p.keys", "p.positions").distinct()
    rows = stored(prefixes.join(known, "class").select("class", "first", "size", F.col("keys").alias("key"), F.col("positions").alias("position")), "prefixes")

    def may_match(pairs: DataFrame) -> DataFrame:
        # At its first shared shingle, a similar pair has all it shares still before it: that one and those after it.
        # Pairs that meet only where less is left are not similar, and similar ones need to pass just there.
        rest = F.least(F.col("size") - F.col("position"), F.col("size2") - F.col("position2"))
        return pairs.where(_enough(F.col("size"), F.col("size2"), rest)).select(F.col("class").alias("later"), F.col("class2").alias("earlier"))

    earliest = rows.groupBy("key").agg(F.min(F.struct("first", "class", "size", "position")).alias("e")).select(
        "key", F.col("e.class").alias("class2"), F.col("e.size").alias("size2"), F.col("e.position").alias("position2"))
    settled = _matched(may_match(rows.join(earliest, "key").where("class != class2")), docs, ranks, known)
    open_rows = rows.join(settled, "class", "left_anti")
    others = rows.toDF("class2", "first2", "size2", "key", "position2")
    rest = _matched(may_match(open_rows.join(others, "key").where("first2 < first")), docs, ranks, known)
    near = settled.unionByName(rest).distinct().withColumn("near", F.lit(True))
    gone = known.select("class", "first", "n").join(near, "class", "left").where("n > 1 or near")
    again = gone.select("class", "first", F.coalesce("near", F.lit(False)).alias("near"))
    return lines.select("doc_id", "text_key", "line", "class").join(again, "class").where(F.col("near") | (place != F.col("first"))).select("doc_id", "text_key", "line")


def _by_key(docs: DataFrame, wanted: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` in two parts: those whose ``_id`` and ``_text_key`` may be in ``wanted``, and those that need not be joined with it.

    Texts are by far the widest column, so a join should shuffle no more of them than it changes.
    """
    known = KeyFilter(wanted.select(F.xxhash64("_id", "_text_key").alias("key")))
    marked = docs.withColumn("_key", F.xxhash64("_id", "_text_key"))

    def part(inside: bool) -> DataFrame:
        def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column(batch.num_columns - 1).to_numpy(False).view(np.uint64)
                yield batch.filter(pa.array(known.passes(keys) == inside))
            release_memory()

        return marked.mapInArrow(pick, marked.schema).drop("_key")

    return part(True), part(False)


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without repeated lines, and ``n_lines`` and ``n_removed``: how many lines a text had and lost.

    The text that stays is its other lines in order. A null text stays null and
    has no lines. Columns of these two names are replaced, all others kept.
    """
    gone = stored(repeated_lines(docs).groupBy(F.col("doc_id").alias("_id"), F.col("text_key").alias("_text_key")).agg(F.collect_set("line").alias("_gone")), "gone")
    keys = {"_id": F.coalesce(F.col("doc_id").cast("long"), F.lit((1 << 63) - 1)), "_text_key": F.xxhash64(F.col("text").cast("string"))}
    losing, intact = _by_key(docs.drop("n_lines", "n_removed").withColumns(keys), gone)
    cut = F.split("text", "\n", -1)
    joined = losing.join(gone, ["_id", "_text_key"], "left").unionByName(intact.withColumn("_gone", F.lit(None).cast("array<int>")))
    keep = F.filter(F.transform(cut, lambda line, i: F.when(~F.array_contains("_gone", i), line)), lambda line: line.isNotNull())
    text = F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(keep, "\n"))
    lines = F.when(F.col("text").isNull(), 0).otherwise(F.size(cut))
    joined = joined.withColumns({"n_lines": lines, "n_removed": F.when(F.col("_gone").isNull(), 0).otherwise(F.size("_gone"))})
    return joined.withColumn("text", text).drop("_gone", "_id", "_text_key")
