"""Held-out documents get the right language; odd texts get a defined one."""

from __future__ import annotations

from tessera.llm.language import LanguageModel
from tessera.llm.samples import remainder


def test_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = LanguageModel.fit(docs.where(remainder("doc_id", 3) != 1).select("doc_id", "text", "lang"))
    held = docs.where(remainder("doc_id", 3) == 1)
    rows = model.predict(held.withColumnRenamed("lang", "truth")).select("truth", "lang_pred", "score").collect()
    assert len(rows) > 250 and all(0 <= r.score <= 1 for r in rows)
    assert sum(r.truth == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_odd_texts(spark):
    rows = [(i, "the one and the other " * 5, "en") for i in range(20)] + [(i, "über schöne größe " * 5, "de") for i in range(20, 40)]
    rows += [(90, None, "en"), (91, "", None), (None, "x", "de")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ½ !? _"), (4, "漢"), (5, "the other " * 20000), (6, "schöne"), (7, "größe über")], "doc_id long, text string").selectExpr("*", "1 as score")
    found = {r.doc_id: r for r in LanguageModel.fit(docs).predict(odd).collect()}
    assert [found[i].lang_pred for i in (1, 2, 3)] == ["und"] * 3 and found[1].score == 0
    assert found[4].lang_pred in ("en", "de") and (found[5].lang_pred, found[7].lang_pred) == ("en", "de")


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "abc", None)], "doc_id long, text string, lang string")
    model = LanguageModel.fit(docs)
    assert model.predict(docs).first().lang_pred == "und"
    assert model.predict(docs.limit(0)).count() == 0
