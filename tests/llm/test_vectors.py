"""Links of embeddings against all cosines, with copies, large groups and unusable vectors."""

from __future__ import annotations

import numpy as np

from tessera.llm import vectors


def plain(rows) -> dict:
    ok = [(i, l, np.array(v, float)) for i, v, l in rows if l is not None and v and all(c is not None for c in v) and np.isfinite(v).all() and any(v)]
    links = {i: set() for i, *_ in rows}
    for a, la, x in ok:
        for b, lb, y in ok:
            if a != b and la == lb and len(x) == len(y) and x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.93:
                links[a].add(b)
    root = {i: i for i in links}
    for _ in links:
        new = {i: min([root[i], *(root[j] for j in links[i])]) for i in links}
        if new == root:
            break
        root = new
    return {i: (len(links[i]), root[i]) for i in links}


def test_recall_and_components(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK", 40)  # long lists are cut
    rng = np.random.default_rng(3)
    rows, n = [(0, None, 1), (1, [0.0] * 32, 1), (2, [float("nan")] * 32, 1), (3, [None] * 32, 1), (4, [1.0, 2.0], 1), (5, [1.0, 2.0], 1)], 10
    for size in (150, 30, 5, 5, 3, *[2] * 40, *[1] * 150):
        base, label = rng.normal(size=32), int(rng.integers(3))
        for _ in range(size):
            rows.append((n, (base + rng.normal(size=32) * 0.1).astype(np.float32).tolist(), label if n % 50 else None))
            n += 1
    rows += [(n + k, rows[20][1], rows[20][2]) for k in range(70)]
    found = {r.vec_id: r for r in vectors.near_duplicates(spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, label int, copies int")).collect()}
    expected = plain(rows)
    assert found.keys() == expected.keys()
    assert all(found[i].n_links <= expected[i][0] for i in expected)
    assert sum(r.n_links for r in found.values()) >= 0.95 * sum(n for n, _ in expected.values())
    assert np.mean([found[i].component_id == expected[i][1] for i in expected]) >= 0.98
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_an_empty_table(spark):
    assert vectors.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).count() == 0
