"""Variants against a comparison of all words with each other."""

from __future__ import annotations

import random
import re

import pytest

from tessera.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[same:] == b[same + 1 :] or a[same + 1 :] == b[same + 1 :] and len(a) == len(b))


def plain(counts: dict[str, int]) -> dict:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best is not None and counts[best] >= 2 * counts[word] else None
    out = {}
    for word in counts:
        root = word
        while form[root] is not None:
            root = form[root]
        out[word] = (counts[word], len(near[word]), form[word], counts.get(form[word]), root)
    return out


@pytest.mark.parametrize("symbols", [2, 8])
def test_equals_comparing_all_words(spark, symbols):
    rng = random.Random(12)
    words = {"".join(rng.choices("abcdeé÷", k=rng.randint(1, 9))) for _ in range(150)} | {"a", "aaaaaaaa", "aaaaaaa", "", "x" * 3000, "x" * 3001, "日本", "日本語", "𝒳𝒳"}
    for word in sorted(words):
        for _ in range(3):
            at = rng.randrange(len(word) + 1)
            word = word[:at] + rng.choice(["", "a", "é", "ß"]) + word[at + rng.choice([0, 1]) :]
            words.add(word)
    counts = {w: 2 ** rng.randint(0, 9) for w in words}
    found = spelling.spelling_variants(spark.createDataFrame([(w, n, "x") for w, n in counts.items()], "word string, n long, root string"), symbols).collect()
    assert {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in found} == plain(counts) and len(found) == len(counts)


def test_neighbours_are_never_broadcast(spark):
    near = spelling.near_words(spark.createDataFrame([("apple", 9), ("aple", 3)], "word string, n long"))
    plan = near._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_parts_of_a_text_keep_words_whole():
    text = "é one two  threefour 5 six, " * 20
    parts = list(spelling.text_parts(text, size=7))
    assert "".join(parts) == text and len(parts) > 30
    assert sum((re.findall(spelling.LETTERS + "+", p) for p in parts), []) == re.findall(spelling.LETTERS + "+", text)
    assert list(spelling.text_parts("")) == []


def test_words_of_whole_texts(spark):
    texts = ["Apple apple, APPLE-pies and Éclair éclair éclairs", None, "", "apples" * 50 + " apple", "1apple2"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n int").repartition(3)
    expected = {}
    for word in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), " ".join(t or "" for t in texts))):
        expected[word] = expected.get(word, 0) + 1
    assert {r.word: r.n for r in spelling.word_counts(docs, 5, 1).collect()} == {w: n for w, n in expected.items() if len(w) >= 5}
    assert [(r.word, r.n) for r in spelling.word_counts(docs).collect()] == [("apple", 5)]


def test_an_empty_table(spark):
    assert spelling.spelling_variants(spelling.word_counts(spark.createDataFrame([(1, None)], "doc_id long, text string"))).count() == 0
