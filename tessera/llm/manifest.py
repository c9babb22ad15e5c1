"""A Merkle manifest: one hash that stands for a whole table, and for every row the proof that leads to it.

Rows are the leaves of one tree for each group (say, a language), in an order of
their own; the tops of these trees are the leaves of a last tree. A node is the
SHA-256 of up to ``fanout`` neighbours below it. No task sees a whole tree:

1. Rows are put in order by range and numbered, so that every row knows its place.
2. Each aligned block of neighbouring rows is hashed to one node by one task.
3. Blocks then meet in aligned groups that swap their nodes. Every
   block hashes the ancestors for itself and so learns the next part of its own
   proof; no result has to be sent back down. Each round joins larger subtrees, and members stand at the same place of their subtrees, as in a
   butterfly network. After the last round every block holds the top.
4. Each block's rows are read once more and given their proofs.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.tables import stored

#: Most rows that form a block, and most blocks that meet in a group.
BLOCK_NODES, GROUP_NODES = 4096, 16
PROOF = "array<struct<before:string,after:string>>"


def row_hash(*values: Column | str) -> Column:
    """SHA-256 of a row's values in hex: each value as its length in UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def levels_within(nodes: int, fanout: int) -> int:
    """How many levels a task can climb if it takes at most ``nodes`` nodes; one at least."""
    levels = 1
    while fanout ** (levels + 1) <= nodes:
        levels += 1
    return levels


def height(leaves: int, fanout: int) -> int:
    """How many levels a tree has above its leaves."""
    levels = 0
    while fanout**levels < leaves:
        levels += 1
    return levels


def climb(nodes: list[str], levels: int, fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Hash runs of ``fanout`` nodes, ``levels`` times: the last node left, and for each level what stands before and after each node in its run."""
    sides = []
    for _ in range(levels):
        above, around = [], []
        for start in range(0, len(nodes), fanout):
            run = nodes[start : start + fanout]
            around += [("".join(run[:i]), "".join(run[i + 1 :])) for i in range(len(run))]
            above.append(hashlib.sha256("".join(run).encode()).hexdigest())
        sides.append(around)
        nodes = above
    return nodes[0], sides


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``_at``, the place in its ``_tree`` from 0 by ``order`` and ``leaf``, and ``_size``, how many leaves the tree has."""
    by = ["_tree", *order, "leaf", "_at"]
    sorted_rows = rows.withColumn("_at", F.monotonically_increasing_id()).repartitionByRange(*by).sortWithinPartitions(*by)
    placed = stored(sorted_rows.withColumn("_at", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("_at", 33).alias("_part")
    parts = placed.groupBy("_tree", part).agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    tree = Window.partitionBy("_tree")
    before = F.coalesce(F.sum("_n").over(tree.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select("_tree", "_part", (before - F.col("_first")).alias("_shift"), F.sum("_n").over(tree).alias("_size"))
    return placed.withColumn("_part", part).join(parts, ["_tree", "_part"]).withColumn("_at", F.col("_at") + F.col("_shift")).drop("_part", "_shift")


def _exchange(blocks: DataFrame, block_levels: int, fanout: int) -> DataFrame:
    """``_tree``, ``_block``, ``top`` and ``upper``: the top of each block's tree, and the proof that leads there from the block's node."""
    levels = levels_within(GROUP_NODES, fanout)
    width = fanout**levels
    last = blocks.groupBy("_tree").agg(F.max("_size").alias("_size"), (F.max("_block") + 1).alias("_count")).withColumn("_span", F.lit(1).cast("long"))
    most, rounds = last.agg(F.max("_count")).first()[0] or 1, 0
    while width**rounds < most:
        rounds += 1
        last = last.withColumn("_span", F.when(F.col("_count") >= width**rounds, width**rounds).otherwise(F.col("_span")))
    # empty places fill the last subtree, so that every block finds a partner in each of the others
    full = F.ceil(F.col("_count") / F.col("_span")) * F.col("_span")
    empty = last.where(full > F.col("_count")).select("_tree", F.explode(F.sequence("_count", full - 1)).alias("_block"), "_size", F.lit(None).cast("string").alias("node"))
    held = blocks.unionByName(empty).withColumn("upper", F.array().cast(PROOF))

    for number in range(rounds):
        span, done = width**number, block_levels + number * levels

        def swap(key: tuple, met: pa.Table) -> pa.Table:
            met = met.sort_by("_block")
            nodes = [n for n in met["node"].to_pylist() if n is not None]
            rest = min(levels, height(met["_size"][0].as_py(), fanout) - done)
            if not nodes or rest <= 0:
                return met
            node, sides = climb(nodes, rest, fanout)
            own = (met["_block"].to_numpy() // span % width).tolist()
            upper = [[*known, *({"before": b, "after": a} for b, a in (side[min(i // fanout**level, len(side) - 1)] for level, side in enumerate(sides)))]
                     for i, known in zip(own, met["upper"].to_pylist())]
            return pa.table([met["_tree"], met["_block"], met["_size"], pa.array([node] * len(met)), pa.array(upper, met.schema.field("upper").type)], schema=met.schema)

        meeting = [F.col("_tree"), F.floor(F.col("_block") / (span * width)).alias("_high"), (F.col("_block") % span).alias("_low")]
        held = stored(held.groupBy(*meeting).applyInArrow(swap, held.schema), "exchange")
    return held.join(last.select("_tree", "_count"), "_tree").where("_block < _count").select("_tree", "_block", F.col("node").alias("top"), "upper")


def _climb_block(block: pa.Table, levels: int, fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """``climb`` from the leaves of a block, which spans at most ``levels`` levels."""
    return climb(block["leaf"].to_pylist(), min(height(block["_size"][0].as_py(), fanout), levels), fanout)


def _trees(rows: DataFrame, tree: Column, order: list[str], fanout: int) -> tuple[DataFrame, DataFrame]:
    """``rows`` with their places in the trees of equal ``tree``; and the blocks of places, each with the ``top`` of its tree and the proof from its node to there."""
    block_levels = levels_within(BLOCK_NODES, fanout)
    placed = _numbered(rows.withColumn("_tree", F.struct(tree.alias("tree"))), order)
    leaves = stored(placed.withColumn("_block", F.floor(F.col("_at") / fanout**block_levels)), "leaves")
    schema = leaves.select("_tree", "_block", "_size", F.col("leaf").alias("node")).schema

    def hash_block(key: tuple, block: pa.Table) -> pa.Table:
        node, _ = _climb_block(block.sort_by("_at"), block_levels, fanout)
        first = block.slice(0, 1)
        return pa.table([first["_tree"], first["_block"], first["_size"], pa.array([node])], names=schema.names)

    nodes = leaves.select("_tree", "_block", "_size", "_at", "leaf").groupBy("_tree", "_block")
    return leaves, _exchange(stored(nodes.applyInArrow(hash_block, schema), "blocks"), block_levels, fanout)


def _proved(leaves: DataFrame, blocks: DataFrame, fanout: int) -> DataFrame:
    """``leaves`` with the columns of their blocks and a ``proof`` that leads through the block and then on by its ``upper``."""
    block_levels = levels_within(BLOCK_NODES, fanout)
    kept = [name for name in leaves.columns if name not in ("_tree", "_at", "_size", "_block")]
    above = [name for name in blocks.columns if name not in ("_tree", "_block", "upper")]
    out = StructType([*leaves.select(*kept).schema.fields, *blocks.select(*above, F.col("upper").alias("proof")).schema.fields])

    def complete(block: pa.Table, info: pa.Table) -> pa.Table:
        block, upper = block.sort_by("_at"), info["upper"][0].as_py()
        _, sides = _climb_block(block, block_levels, fanout)
        starts = np.cumsum([0, *map(len, sides)])
        path = [starts[level] + np.arange(len(block)) // fanout**level for level in range(len(sides))]
        path += [np.full(len(block), starts[-1] + i) for i in range(len(upper))]
        flat = [pair for side in sides for pair in side] + [(u["before"], u["after"]) for u in upper]
        at = pa.array(np.stack(path, axis=1).ravel() if path else np.zeros(0, np.int64))
        steps = pa.StructArray.from_arrays([pa.array([pair[k] for pair in flat], pa.string()).take(at) for k in (0, 1)], names=["before", "after"])
        proof = pa.ListArray.from_arrays(pa.array(np.arange(len(block) + 1) * len(path), pa.int32()), steps)
        return pa.table([*(block[name] for name in kept), *(pa.array([info[name][0].as_py()] * len(block)) for name in above), proof], names=out.names)

    return leaves.groupBy("_tree", "_block").cogroup(blocks.groupBy("_tree", "_block")).applyInArrow(complete, out)


def build_manifest(rows: DataFrame, group: str, order: str, fanout: int = 2) -> DataFrame:
    """``rows`` (with ``leaf``, see ``row_hash``) and ``subroot``, ``root`` and ``proof``: one tree for each value of ``group``, and one over their tops.

    ``proof`` has what stands beside a row's path on each level, lowest first. Groups
    stand in the order of their values, null first, and so do rows in their group; rows
    equal in ``order`` stand by their hash, so equal tables give equal roots. Every row
    gives one row; repeated rows are leaves of their own. Columns of the new names are
    replaced. A single row is its own tree: its hash is the root and its proof is empty.
    """
    leaves, blocks = _trees(rows.drop("subroot", "root", "proof"), F.col(group), [order], fanout)
    tops = blocks.where("_block = 0").select("_tree", F.col("_tree.tree").alias("group"), F.col("top").alias("leaf"))
    last = _proved(*_trees(tops.withColumnRenamed("_tree", "of"), F.lit(0), ["group"], fanout), fanout)
    last = last.select(F.col("of").alias("_tree"), F.col("top").alias("root"), F.col("proof").alias("rest"))
    # the last tree's part joins the proofs of the blocks, which are few, and not those of the rows
    blocks = blocks.join(last, "_tree").select("_tree", "_block", F.col("top").alias("subroot"), "root", F.concat("upper", "rest").alias("upper"))
    return _proved(leaves, blocks, fanout)


def fold(leaf: Column | str, proof: Column | str = "proof") -> Column:
    """The root that a leaf's hash and a proof lead to."""
    return F.aggregate(proof, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column | str = "proof") -> Column:
    """SHA-256 of all hashes of a proof, lowest level first, each level from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)
