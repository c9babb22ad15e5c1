"""Roots and proofs against a tree that is built in one piece."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tessera.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain(leaves: list[str], fanout: int) -> tuple[str, list[str]]:
    """The root, and for each leaf all siblings on its way there."""
    beside, nodes, of = [""] * len(leaves), leaves, list(range(len(leaves)))
    while len(nodes) > 1:
        for i, at in enumerate(of):
            run = at // fanout * fanout
            beside[i] += "".join(nodes[k] for k in range(run, min(run + fanout, len(nodes))) if k != at)
        nodes = [sha("".join(nodes[k : k + fanout])) for k in range(0, len(nodes), fanout)]
        of = [at // fanout for at in of]
    return nodes[0], beside


def plain_manifest(rows, fanout):
    groups = {}
    for lang, i, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(lang, []).append((i, leaf))
    tops = {lang: plain([leaf for _, leaf in members], fanout) for lang, members in groups.items()}
    root, above = plain([top for top, _ in tops.values()], fanout)
    return root, sorted((i or -1, leaf, tops[lang][0], sha(own + upper))
                        for (lang, members), upper in zip(groups.items(), above) for (i, leaf), own in zip(members, tops[lang][1]))


@pytest.mark.parametrize("fanout, block, group", [(2, 4, 4), (2, 8, 2), (3, 9, 3), (2, 4096, 16)])
def test_equals_a_tree_in_one_piece(spark, monkeypatch, fanout, block, group):
    monkeypatch.setattr(manifest, "BLOCK_NODES", block)
    monkeypatch.setattr(manifest, "GROUP_NODES", group)
    sizes = {"en": 333, None: 1, "de": 65, "fr": 64, "é": 5, "": 17, "z": 2}
    rows = [(lang, i, sha(f"{lang} {i}")) for lang, n in sizes.items() for i in range(n)]
    rows += [("de", 3, sha("de 3")), ("de", 3, sha("another")), ("de", None, sha("none"))]
    random.Random(5).shuffle(rows)
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], "lang string, doc_id long, leaf string, proof string, root string").repartition(5)
    found = manifest.build_manifest(table, "lang", "doc_id", fanout)
    found = found.withColumn("folded", manifest.fold("leaf")).withColumn("digest", manifest.proof_digest()).collect()
    root, expected = plain_manifest(rows, fanout)
    assert {r.root for r in found} == {root} == {r.folded for r in found}
    assert sorted((r.doc_id or -1, r.leaf, r.subroot, r.digest) for r in found) == expected


def test_row_hashes_tell_values_apart(spark):
    rows = [(1, "ab", "c"), (1, "a", "bc"), (1, None, "-"), (1, "-", None), (None, "é", "")]
    hashed = [r[0] for r in spark.createDataFrame(rows, "a long, b string, c string").select(manifest.row_hash("a", "b", "c")).collect()]
    assert hashed == [sha(t) for t in ("1:12:ab1:c", "1:11:a2:bc", "1:1-1:-", "1:11:--", "-2:é0:")]


def test_a_changed_row_leads_elsewhere(spark):
    table = spark.range(40).select(F.col("id").alias("doc_id"), (F.col("id") % 3).cast("string").alias("lang"), manifest.row_hash("id").alias("leaf"), manifest.row_hash(F.col("id") + F.when(F.col("id") == 7, 1).otherwise(0)).alias("shown"))
    found = manifest.build_manifest(table, "lang", "doc_id")
    assert [r.doc_id for r in found.where(manifest.fold("shown") != F.col("root")).collect()] == [7]


def test_an_empty_table_and_a_single_row(spark):
    table = spark.createDataFrame([("en", 1, sha("x"))], "lang string, doc_id long, leaf string")
    assert manifest.build_manifest(table.limit(0), "lang", "doc_id").count() == 0
    only = manifest.build_manifest(table, "lang", "doc_id").first()
    assert only.root == only.subroot == only.leaf and only.proof == []
