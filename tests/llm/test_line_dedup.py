"""Repeated lines against a comparison of every line with all earlier ones."""

from __future__ import annotations

import random
import re

from tessera.llm import line_dedup


def shingles(line: str) -> frozenset:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), line))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def plain(rows) -> dict:
    earlier, kept = [], {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        out = []
        for line in (text or "").split("\n"):
            own = shingles(line)
            if not own or not any(5 * len(own & e) >= 4 * len(own | e) for e in earlier):
                out.append(line)
            if own:
                earlier.append(own)
        kept[i] = None if text is None else "\n".join(out)
    return kept


def test_equals_comparing_all_lines(spark):
    rng = random.Random(6)
    words = ["the", "of", "été", *(f"w{i}" for i in range(80))]
    lines = [" ".join(rng.choices(words, k=rng.choice([1, 2, 4, 5, 6, 20, 40, 60]))) for _ in range(60)]
    rows = [(0, None), (1, ""), (2, "\n\n"), (3, "?!\n?!"), (4, "one line\n"), (5, "One, line\n\nx")]
    for i in range(10, 130):
        made = []
        for _ in range(rng.randint(1, 8)):
            line = rng.choice(lines).split() if rng.random() < 0.7 else rng.choices(words, k=rng.randint(1, 50))
            for _ in range(rng.choice([0, 0, 1, 2, 3])):
                line[rng.randrange(len(line))] = rng.choice(words)
            made.append(" ".join(line))
        rows.append((i, "\n".join(made)))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, n_lines string").repartition(3)
    found = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    expected = plain(rows)
    assert {i: r.text for i, r in found.items()} == expected
    assert sum(r.n_removed for r in found.values()) > 100
    assert all(r.n_lines == (0 if t is None else t.count("\n") + 1) for i, t in rows for r in [found[i]])


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    again = "this line stands in two of the texts"
    rows = [(1, "first line of all\nsome other words")]
    for i in (2, None):
        rows += [(i, f"first line of all\nonly here {i}"), (i, f"a line of its own {i}\nand one more {i}"), (i, f"{again} {i}\nleft {i}"), (i, f"{again} {i}\nright {i}")]
    found = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    lines = sorted(line for r in found for line in r.text.split("\n"))
    assert lines == sorted({line for _, text in rows for line in text.split("\n")})
    assert sum(r.n_removed for r in found) == 4 and len(found) == len(rows)


def test_an_empty_table(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
