"""Near-duplicate documents by SimHash fingerprints that differ in a few bits.

Comparing all fingerprints is out of the question, so each one is embedded as
the bit counts of its 32 two-bit segments. The Manhattan distance of two such
vectors never exceeds the number of differing bits. The segments are dealt to
slabs of a grid: at most ``max_bits`` slabs can differ between linked
fingerprints, so three slabs are equal and name a cell in which both are found.
Only pairs that meet in a cell, and within it pass the distance of the counts,
are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm.batches import append_columns
from tessera.llm.links import components
from tessera.llm.tables import stored

SEED = 42
EVERY_OTHER = 0x5555555555555555
SHARED_SLABS = 3


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bit b is set if it is set in over half of the hashes of the text's shingles of lower-case words."""
    joined = b" ".join(text.lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 0x20)
    starts, ends = [0, *(gaps + 1).tolist()], [*gaps.tolist(), len(joined)]
    pairs = zip(starts, ends[shingle_words - 1 :]) if len(starts) >= shingle_words else [(0, len(joined))]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in pairs], np.uint64)
    blocks, votes = np.arange(0, len(hashes), 255), np.zeros((8, 8), np.int64)
    for bit in range(8):  # eight counters a word; 255 additions fit each
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        votes[:, bit] = np.add.reduceat(lanes, blocks).view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return int(np.packbits((2 * votes > len(hashes)).ravel(), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and the 64-bit ``fingerprint`` (as a signed long) of each row's whole text.

    A text with fewer words has one shingle, all its words; a null text or one
    without words has fingerprint 0.
    """

    def compute(data: np.ndarray, offsets: np.ndarray) -> list[pa.Array]:
        raw, bounds = data.tobytes(), offsets.tolist()
        found = [fingerprint(raw[a:b], shingle_words) for a, b in zip(bounds, bounds[1:])]
        return [pa.array(np.array(found, np.uint64).view(np.int64))]

    return append_columns(docs.select("doc_id", "text"), compute, "fingerprint long").drop("text")


def segment_counts(bits: Column) -> Column:
    """The counts 0, 1 and 2 of the two-bit segments, written 00, 01 and 11: differing bits then add up to Manhattan distance."""
    other = F.shiftrightunsigned(bits, 1)
    return F.shiftleft(bits.bitwiseAND(other).bitwiseAND(F.lit(EVERY_OTHER)), 1).bitwiseOR(bits.bitwiseOR(other).bitwiseAND(F.lit(EVERY_OTHER)))


def close_pairs(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """``a`` < ``b``: all pairs of distinct fingerprints that differ in at most ``max_bits`` bits, each pair once."""
    slabs = max_bits + SHARED_SLABS
    edges = [round(64 * i / slabs / 2) * 2 for i in range(slabs + 1)]
    masks = [((1 << high) - (1 << low)) for low, high in zip(edges, edges[1:])]
    signed = lambda x: F.lit(x - (1 << 64) if x >> 63 else x).cast("long")
    counts = F.col("counts")
    cells = []
    for number, chosen in enumerate(combinations(range(slabs), SHARED_SLABS)):
        # a pair counts only in its first common cell: there, all slabs passed over differ
        passed = sum(1 << s for s in range(chosen[-1]) if s not in chosen)
        cells.append(F.struct(F.lit(number).alias("cell"), counts.bitwiseAND(signed(sum(masks[s] for s in chosen))).alias("place"), F.lit(passed).alias("passed")))
    placed = (prints.select(F.col("fingerprint").alias("bits")).distinct().withColumn("counts", segment_counts(F.col("bits")))
              .select("bits", "counts", F.explode(F.array(*cells)).alias("at")).select("bits", "counts", "at.*"))
    a, b = placed.alias("a"), placed.alias("b")
    apart = F.col("a.counts").bitwiseXOR(F.col("b.counts"))
    differ = sum((F.when(apart.bitwiseAND(signed(m)) != 0, 1 << s).otherwise(0) for s, m in enumerate(masks)), F.lit(0))
    # Spark measures the fingerprints, not their many cells, and would broadcast those
    return a.hint("merge").join(b, (F.col("a.cell") == F.col("b.cell")) & (F.col("a.place") == F.col("b.place")) & (F.col("a.bits") < F.col("b.bits"))
                  & (F.bit_count(apart) <= max_bits) & (F.bit_count(F.col("a.bits").bitwiseXOR(F.col("b.bits"))) <= max_bits)
                  & (differ.bitwiseAND(F.col("a.passed")) == F.col("a.passed"))).select(F.col("a.bits").alias("a"), F.col("b.bits").alias("b"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``: the smallest id that can be reached over linked documents.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits. Copies share a fingerprint and are compared as one. Every row gives
    one row; a null id is never the smallest unless no other is in reach.
    No join is left to be broadcast: files of fingerprints are far smaller than
    their rows in memory, and there is one row per document.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    reach = components(close_pairs(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    linked = reach.hint("merge").join(first, "fingerprint")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("smallest"))
    classes = first.hint("merge").join(linked.hint("merge").join(smallest, "root").select("fingerprint", "smallest"), "fingerprint", "left")
    classes = classes.select("fingerprint", F.coalesce("smallest", "first_id").alias("component_id"))
    return prints.hint("merge").join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` without near-duplicates: of each component the document with the smallest id stays.

    Different texts of one id, or of none, are documents of their own; those
    without an id come last. Rows equal in id and text stay or go together, but
    of equal texts without an id only one stays.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("doc_id"), F.xxhash64("text").alias("text_key"))
    later = near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle_words, max_bits).where("doc_id != component_id")
    once = docs.where("doc_id is not null").unionByName(docs.where("doc_id is null").dropDuplicates(["text"]))
    return once.withColumn("_row", row).join(later.select(F.col("doc_id").alias("_row")).distinct(), "_row", "left_anti").drop("_row")
