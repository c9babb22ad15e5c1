"""Near-duplicate embeddings, found through the reference points that are nearest to them.

Close vectors see the same pivots as their nearest ones. Every vector is
described by its nearest pivots in order and entered in those pivots' lists. In
a list, vectors that share enough pivots are candidates, and the cosine of each
candidate pair is computed in double precision. A pair is judged in the list of
its lowest common pivot only. Long lists are cut into blocks that meet two by
two, so no task holds more than two blocks, and what leaves a list is a count
and one link per vector, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from tessera.llm.links import components
from tessera.llm.tables import stored

BLOCK = 1500
#: Pivots are at most this similar to each other, so that a large group of copies does not supply them all.
APART = 0.8


def choose_pivots(vectors: DataFrame, pivots: int, sample: int) -> np.ndarray:
    """Unit vectors from a bounded sample of ``sample`` vectors, the same ones for the same table."""
    rows = vectors.select("vec_id", "embedding").orderBy(F.xxhash64("vec_id", "embedding")).limit(sample).collect()
    width, chosen = max((len(r.embedding) for r in rows), default=1), []
    for row in rows:
        v = np.zeros(width)
        v[: len(row.embedding)] = row.embedding
        v /= np.linalg.norm(v)
        if len(chosen) < pivots and (not chosen or np.max(np.array(chosen) @ v) < APART):
            chosen.append(v)
    return np.array(chosen).reshape(-1, width)


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def nearest_pivots(vectors: DataFrame, pivots: np.ndarray, near: int) -> DataFrame:
    """``vectors`` with ``near``: the numbers of the nearest pivots, nearest first."""

    def add(batches):
        for batch in batches:
            found = []
            for embedding in batch.column("embedding"):
                v = embedding.values.to_numpy(False)[: pivots.shape[1]]
                found.append(np.argsort(-(pivots[:, : len(v)] @ v), kind="stable")[:near].astype(np.int32))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int32()))], names=[*batch.schema.names, "near"])

    return vectors.mapInArrow(add, StructType([*vectors.schema.fields, StructField("near", ArrayType(IntegerType()))]))


def _judge(table: pa.Table, least_cosine: float, shared: int) -> pa.Table:
    """The links of one pair of blocks: how many copies each vector is linked to, and the smallest id it reaches here."""
    ids, copies, block = (table.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
    x, near, pivot = _matrix(table.column("embedding")).astype(float), _matrix(table.column("near")), table.column("pivot")[0].as_py()
    x /= np.linalg.norm(x, axis=1)[:, None]
    has = np.zeros((len(ids), int(near.max()) + 1), np.float32)
    np.put_along_axis(has, near.astype(np.int64), 1, axis=1)
    linked = (x @ x.T >= least_cosine) & (has @ has.T >= min(shared, near.shape[1])) & (has[:, :pivot] @ has[:, :pivot].T == 0)
    np.fill_diagonal(linked, False)
    if table.column("i")[0].as_py() != table.column("j")[0].as_py():
        linked &= block[:, None] != block[None, :]
    root = ids.copy()
    while True:
        lower = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == root).all():
            break
        root = lower
    keep = linked.any(axis=1)
    return pa.table({"vec_id": ids[keep], "links": (linked @ copies)[keep], "root": root[keep]})


def near_duplicates(embeddings: DataFrame, least_cosine: float = 0.93, pivots: int = 128, near: int = 8, shared: int = 3, sample: int = 2000) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` (the smallest id in reach) and ``kept`` (whether that is its own).

    Only vectors with equal labels, not null, and equal lengths are compared.
    Null or zero vectors and those with null or non-finite components link with
    nothing. Equal vectors are always linked and compared with others as one.
    Pivots come from a sample of ``sample`` vectors; every vector is indexed.
    Larger tables want more pivots: lists grow with rows and shrink with pivots.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf"))) & F.exists("embedding", lambda v: v != 0)
    usable = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite)
    distinct = stored(usable.groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "vectors")
    points = choose_pivots(distinct, pivots, sample)
    placed = nearest_pivots(distinct, points, near)
    width = F.size("embedding").alias("width")
    lists = placed.select("*", width, F.explode("near").alias("pivot"))
    blocks = lists.groupBy("label", "width", "pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    lists = lists.join(blocks, ["label", "width", "pivot"]).withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    lists = lists.withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")})
    found = stored(lists.groupBy("label", "width", "pivot", "i", "j").applyInArrow(lambda t: _judge(t, least_cosine, shared), "vec_id long, links long, root long"), "vector-links")
    counts = found.groupBy("vec_id").agg(F.sum("links").alias("links")).withColumnRenamed("vec_id", "node")
    known = (distinct.join(counts, F.col("vec_id") == F.col("node"), "left").drop("node")
             .join(components(found.select("vec_id", "root")), F.col("vec_id") == F.col("node"), "left")
             .select("label", "embedding", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "vec_id").alias("component_id")))
    same = (rows["label"] == known["label"]) & (rows["embedding"] == known["embedding"]) & rows["vec_id"].isNotNull()
    result = rows.join(known, same, "left").select(rows["vec_id"], F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", rows["vec_id"]).alias("component_id"))
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
