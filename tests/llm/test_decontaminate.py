"""Contamination against a plain search for every window in every document."""

from __future__ import annotations

import random
import re

from tessera.llm import decontaminate


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(text, items) -> tuple:
    words, hit, found = plain_words(text), set(), set()
    for item, body in items:
        own = plain_words(body)
        size = min(13, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(words), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(words)


def test_equals_a_plain_search(spark):
    rng = random.Random(4)
    words = ["the", "of", "and", "Ünder", "été", "x1", "B-c", "漢字", "hard\u00a0blank", "\u2003", *(f"w{i}" for i in range(25))]
    make = lambda n: " ".join(rng.choices(words, k=n))
    items = [(i, make(rng.choice([1, 2, 3, 5, 12, 13, 14, 40]))) for i in range(30)] + [(90, None), (91, "..."), (92, make(20)), (92, make(20)), (7, make(30))]
    docs = [(0, None), (1, ""), (2, "the"), (3, "?!")]
    for i in range(10, 90):
        parts = [make(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            body = (rng.choice(items)[1] or "").split(" ")
            low = rng.randint(0, 5)
            parts += [", ".join(body[low:]).upper(), make(rng.randint(0, 200))]
        docs.append((i, "\n".join(parts)))
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n_words int")
    found = {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated)
             for r in decontaminate.contamination(frame.union(frame.limit(9)), spark.createDataFrame(items, "item_id long, text string")).collect()}
    assert found == {i: plain(t, items) for i, t in docs}


def test_contaminated_texts_go_with_and_without_an_id(spark):
    item = " ".join(f"w{i}" for i in range(15))
    rows = [(i, text) for i in (1, None) for text in (f"see {item}", "nothing of it", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = decontaminate.drop_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([r for r in rows if r[1] != f"see {item}"], key=str)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    row = decontaminate.contamination(docs, none).first()
    assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == (3, 0, [], False)
    assert decontaminate.contamination(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
