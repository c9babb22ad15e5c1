"""Fingerprints, links and components against a brute-force comparison of all pairs."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tessera.llm import links, simhash, tables


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def roots(nodes, pairs) -> dict:
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_close_pairs_are_those_of_brute_force(spark):
    rng = random.Random(1)
    values = {0, (1 << 64) - 1}
    for _ in range(60):
        base = rng.getrandbits(64)
        for _ in range(5):
            values.add(base)
            for bit in rng.sample(range(64), rng.randint(0, 3)):
                base ^= 1 << bit
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    pairs = {(r.a, r.b) for r in simhash.close_pairs(spark.createDataFrame([(v,) for v in signed * 2], "fingerprint long")).collect()}
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 4}
    assert pairs == expected and len(expected) > 100
    assert simhash.close_pairs(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).count() == len(expected)


def test_cells_are_never_broadcast(spark, scratch):
    spark.range(100).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{scratch}/prints")
    prints = spark.read.parquet(f"{scratch}/prints")
    plan = simhash.close_pairs(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_documents_and_links_are_never_broadcast(spark, scratch, monkeypatch):
    words = [f"w{i}" for i in range(60)]
    spark.createDataFrame([(i, " ".join(words[: 60 - i % 3])) for i in range(30)], "doc_id long, text string").write.parquet(f"{scratch}/docs")
    plans, plan = [], lambda df: df._jdf.queryExecution().executedPlan().toString()

    def noted(df, name):
        plans.append(plan(df))
        return tables.stored(df, name)

    monkeypatch.setattr(links, "stored", noted)
    plans.append(plan(simhash.near_duplicates(spark.read.parquet(f"{scratch}/docs"))))
    assert sum("SortMergeJoin" in p for p in plans) > 2 and not any("Broadcast" in p for p in plans)


def test_components_of_long_chains_and_stars(spark):
    rng = random.Random(2)
    pairs = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(7, 7), (300, 301), (301, 300)]
    pairs += [(rng.randint(1000, 1100), rng.randint(1000, 1100)) for _ in range(60)]
    rng.shuffle(pairs)
    found = {r.node: r.root for r in links.components(spark.createDataFrame([*pairs, (None, 3)], "a long, b long")).collect()}
    real = [(a, b) for a, b in pairs if a != b]
    assert found == roots({x for p in real for x in p}, real)


def test_documents_and_odd_rows(spark):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    rows = [(0, None), (1, ""), (2, " \t"), (3, "One"), (4, "one two three"), (5, "ONE\ntwo  three"), (6, "É é 	x")]
    for base in range(10, 200, 10):
        text = rng.choices(words, k=rng.randint(30, 400))
        for copy in range(rng.randint(1, 6)):
            rows.append((base + copy, " ".join(text)))
            text = list(text)
            text[rng.randrange(len(text))] = rng.choice(words)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: r.fingerprint % (1 << 64) for i, r in found.items()} == prints
    pairs = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    assert {i: r.component_id for i, r in found.items()} == roots(prints, pairs)
    kept = {r.doc_id for r in simhash.keep_one(docs).collect()}
    assert kept == {i for i, r in found.items() if r.component_id == i}


def test_copies_without_an_id_go_and_other_texts_stay(spark):
    one, two, three = (" ".join(f"{x}{i}" for i in range(40)) for x in "abc")
    rows = [(1, one), (None, one), (None, two), (None, two), (None, two.upper()), (4, three), (4, one), (None, None)]
    kept = [(r.doc_id, (r.text or "").lower()) for r in simhash.keep_one(spark.createDataFrame(rows, "doc_id long, text string")).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (None, two), (4, three), (None, "")], key=str)


def test_an_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_manhattan_distance_of_the_counts(spark):
    row = spark.range(1).select(simhash.segment_counts(F.lit(0b11_10_01_00)).alias("c")).first()
    assert row.c == 0b11_01_01_00
