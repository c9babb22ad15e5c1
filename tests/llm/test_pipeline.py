"""The stages on real tables: each keeps the columns, takes out what it should and leaves the rest."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    before, counts = docs, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        after = corpus_pipeline.stored(stage(spark, before, tables), "stage")
        counts.append(after.count())
        assert after.select("doc_id").distinct().count() == counts[-1]
        if name != corpus_pipeline.STAGES[-1][0]:
            assert after.columns == docs.columns
        before = after
    assert counts == sorted(counts, reverse=True) and counts[-1] > 0.5 * counts[0]
    assert before.where("not exact").count() == 0


def test_an_empty_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
        assert docs.count() == 0
