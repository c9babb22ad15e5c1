"""Removed bytes against a plain search for every string of 50 bytes in all earlier documents."""

from __future__ import annotations

import random

from tessera.llm import passages


def plain(rows) -> dict:
    seen, out = set(), {}
    groups = {}
    for i, text in rows:
        groups.setdefault(i if i is not None else 1 << 62, []).append((i, (text or "").encode()))
    for _, same in sorted(groups.items()):
        for i, text in same:
            gone = [False] * len(text)
            for k in range(len(text) - 49):
                if text[k : k + 50] in seen:
                    gone[k : k + 50] = [True] * 50
            runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
            out[i] = (len(text), sum(gone), runs, bytes(b for b, g in zip(text, gone) if not g))
        for _, text in same:
            seen.update(text[k : k + 50] for k in range(len(text) - 49))
    return out


def test_equals_a_plain_search(spark):
    rng = random.Random(8)
    letters = "abcdefghij é"
    make = lambda n: "".join(rng.choices(letters, k=n))
    common = [make(n) for n in (30, 49, 50, 51, 70, 200, 900)]
    rows = [(0, None), (1, ""), (2, "x" * 49), (3, "x" * 500), (4, "y" + "x" * 80), (5, "ab" * 200), (6, "ba" * 60), (None, common[5] + make(60))]
    for i in range(10, 150):
        parts = [make(rng.randint(0, 90))]
        for _ in range(rng.randint(0, 4)):
            body = rng.choice(common)
            low = rng.randint(0, 20)
            parts += [body[low : len(body) - rng.randint(0, 20)], make(rng.choice([0, 1, 40, 200]))]
        rows.append((i, "".join(parts)))
    rows += [(200, rows[60][1]), (201, rows[60][1]), (202, rows[61][1] + rows[60][1])]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, kept string").repartition(5)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in passages.drop_repeated_passages(docs).collect()}
    expected = plain(rows)
    assert {i for i in expected if found[i] != expected[i]} == set()
    assert len(found) == len(rows)


def test_each_text_of_a_shared_id_loses_only_its_own_copies(spark):
    rng = random.Random(9)
    make = lambda n: "".join(rng.choices("abcdefghij ", k=n))
    common = make(80)
    rows = [(1, common), *((i, t) for i in (2, None) for t in (make(60) + common, make(200), make(9), common + make(70)))]
    found = {(r.doc_id, r.text): (r.n_removed, bytes(r.kept).decode()) for r in passages.drop_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {(i, t): (80, t.replace(common, "")) if i != 1 and common in t else (0, t) for i, t in rows}


def test_an_empty_table(spark):
    assert passages.drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
