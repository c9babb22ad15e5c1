"""Encoding equals the public library's on odd texts and on documents, and decoding gives the text back."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
import tiktoken

from tessera.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def public():
    with open(VOCABULARY, "rb") as f:
        return tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(f.read()), special_tokens={})


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    parts = ["'s", "'", "'re", "'ll", "'l", "'ve", " ", "  ", "\n", "\r\n", "\t", "　", "\xa0", "a", "I", "é", "漢", "12", "½", "!", "...",
             "🙂", "é", "word", "'d'd", "''s", " 's", "\n's", "<|endoftext|>", "\0"]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(3000)]
    return [None, "", " ", "\n", "'", "'s", "x'", "x'r", "a" * 5000, "ab" * 3000 + "!", " " * 3000, " " * 700 + "x", *made]


def test_encodes_as_the_library_and_decodes_to_the_text(spark, public):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, token_ids int")
    rows = byte_bpe.decode(byte_bpe.encode(docs, VOCABULARY), VOCABULARY).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = np.frombuffer(row.token_ids, "<u4").tolist()
        assert ids == public.encode_ordinary(text), repr(text[:80])
        assert bytes(row.decoded) == text.encode()
        offsets = np.frombuffer(row.token_offsets, "<u4").tolist()
        assert offsets == np.cumsum([0, *(len(public.decode_single_token_bytes(i)) for i in ids)])[:-1].tolist()
        assert row.lang == "kept"


def test_documents_round_trip(spark, public, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for row in byte_bpe.encode(docs, VOCABULARY).collect():
        assert np.frombuffer(row.token_ids, "<u4").tolist() == public.encode_ordinary(row.text)


def test_encoding_with_a_check_gives_the_same_ids(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(odd_texts()[:300])], "doc_id long, text string, exact string")
    found = byte_bpe.encode_and_check(docs, VOCABULARY)
    assert found.columns == ["doc_id", "token_ids", "exact"] and found.where("not exact").count() == 0
    assert {r.doc_id: r.token_ids for r in found.collect()} == {r.doc_id: r.token_ids for r in byte_bpe.encode(docs, VOCABULARY).collect()}


def test_an_empty_table_gives_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert byte_bpe.decode(byte_bpe.encode(docs, VOCABULARY), VOCABULARY).columns == ["doc_id", "text", "token_ids", "token_offsets", "decoded"]
    assert byte_bpe.encode(docs, VOCABULARY).count() == 0
