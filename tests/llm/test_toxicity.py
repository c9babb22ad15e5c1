"""Disguised words are restored, and held-out labelled documents are told apart."""

from __future__ import annotations

import pytest

from tessera.llm import toxicity
from tessera.llm.samples import remainder


@pytest.fixture(scope="module")
def letters(spark, sf001):
    # insults written openly and disguised are made up for the test
    text = "the idiot was a stupid clown and such trash is worthless. you are a loser, moron! good books all the same. "
    return toxicity.character_model(spark.createDataFrame([(text * 50,), (None,)], "text string")).tolist()


@pytest.mark.parametrize("written, plain", [("1d10t", "idiot"), ("i d i o t", "idiot"), ("i.d.i.o.t", "idiot"), ("stuuuupid", "stupid"), ("$tup1d!", "stupid"),
                                            ("m0r0n", "moron"), ("tr@sh", "trash"), ("Idiot,", "idiot"), ("books", "books"), ("same", "same"), ("l0000ser", "loser"), ("2023", "2023"),
                                            ("@$$", "ass"), ("@$$!", "ass"), ("m é c h a n t", "méchant"), ("$100", "$100"), ("1 2 3", "1 2 3"), ("+1(555)123-45", "+1(555)123-45"), ("|", "|"), ("$$$", "$$$")])
def test_restores_words(letters, written, plain):
    assert toxicity.plain_word(written, letters) == plain


def test_held_out_documents_are_told_apart(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    model = toxicity.ToxicityModel.fit(docs, labels.where(remainder("doc_id", 4) != 2))
    rows = model.score(docs.drop("lang", "source")).join(labels, "doc_id").where(remainder("doc_id", 4) == 2).select("score", "toxic").collect()
    toxic, other = ([r.score for r in rows if r.toxic == t] for t in (1, 0))
    ranked = sum((a > b) + (a == b) / 2 for a in toxic for b in other) / (len(toxic) * len(other))
    assert len(toxic) > 5 and ranked > 0.9
    assert sum(s >= 0.3 for s in other) <= 0.05 * len(other)


def test_disguised_toxic_text_and_odd_rows(spark):
    # the texts are made up for the test
    good = "it was a good day and all of them read the same old books again "
    rows = [(i, good * 3 + ("what an idiot and moron" if i % 3 == 0 else "see you soon"), int(i % 3 == 0)) for i in range(90)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows], "doc_id long, text string")
    model = toxicity.ToxicityModel.fit(docs, spark.createDataFrame([(i, y) for i, _, y in rows] + [(1000, 1), (None, 1), (1, None)], "doc_id long, toxic int"))
    odd = spark.createDataFrame([(0, good + "you 1d10t and m0r0n"), (1, good + "i d i o t and moooooron"), (2, good), (3, None), (4, ""), (5, " \n"), (6, "x" * 50000)],
                                "doc_id long, text string").selectExpr("*", "'x' as score")
    score = {r.doc_id: r.score for r in model.score(odd).collect()}
    assert min(score[0], score[1]) > 0.5 > max(score[i] for i in range(2, 7))


def test_disguises_with_accents_and_without_letters(spark):
    # the texts are made up for the test
    good = "il a lu les mêmes vieux livres et elle était là à côté "
    for insult, disguised in (("méchant", "m é c h a n t"), ("ass", "@$$")):
        rows = [(i, good * 3 + (f"quel {insult} encore" if i % 3 == 0 else "à bientôt encore"), int(i % 3 == 0)) for i in range(90)]
        model = toxicity.ToxicityModel.fit(spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string"), spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))
        score = {r.doc_id: r.score for r in model.score(spark.createDataFrame([(0, good + disguised), (1, good + insult), (2, good)], "doc_id long, text string")).collect()}
        assert score[0] == score[1] > score[2], disguised


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    model = toxicity.ToxicityModel.fit(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert model.score(docs).first().score < 0.01
    assert model.score(docs.limit(0)).count() == 0
