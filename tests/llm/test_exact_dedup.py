"""Groups of equal texts against a plain dictionary, with tables that overflow and keys that collide."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from tessera.llm import exact_dedup


def plain(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i or 0))
    out = []
    for i, text in rows:
        content = re.sub("[\x20\x09-\x0D]", "", text or "")
        best = min(groups[content])
        out.append((i, None if best[1] else best[2], len(groups[content]), hashlib.sha256(content.encode()).hexdigest()))
    return sorted(out, key=str)


def made_rows():
    rng = random.Random(4)
    texts = ["", "a", "é ü", "x" * 5000, *(f"text {i} " * (i % 40) for i in range(150))]
    rows = [(i, rng.choice(texts).replace(" ", rng.choice([" ", "\n", "\t ", ""]))) for i in range(900)]
    return rows + [(i, "one very common text") for i in range(1000, 1500)] + [(2000, None), (None, None), (None, "a"), (None, "only here"), (3, rows[3][1])]


@pytest.mark.parametrize("table_bytes, buckets", [(64 << 20, 20_000), (2000, 20_000), (20_000, 5)])
def test_equals_a_dictionary(spark, monkeypatch, table_bytes, buckets):
    monkeypatch.setattr(exact_dedup, "MOST_BUCKETS", buckets)
    rows = made_rows()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, keep_id string, place int").repartition(7)
    found = exact_dedup.equal_texts(docs, table_bytes).collect()
    assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in found], key=str) == plain(rows)
    kept = [r for r in found if r.kept]
    assert len(kept) == len({r.text_sha256 for r in found}) and all(r.doc_id == r.keep_id for r in kept)


def test_contents_of_one_key_are_told_apart():
    table = exact_dedup.ContentTable(1000)
    assert [table.number(7, c) for c in (b"a", b"b", b"a", b"", b"b")] == [0, 1, 0, 2, 1] and table.twins == [0, 1, 2]
    many = [table.number(k << 20, str(k).encode()) for k in range(3000)]
    assert -1 in many and [table.number(k << 20, str(k).encode()) for k in range(3000)] == many


def test_an_empty_table(spark):
    assert exact_dedup.equal_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
