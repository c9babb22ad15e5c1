"""Records hold the library's ids in document order, survive shuffled reads and reveal damage."""

from __future__ import annotations

import io
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import token_records

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_records_equal_the_library_in_document_order(spark, scratch, sf0001):
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").limit(150).collect()
    rows = [(r.doc_id * 7 % 1009, r.text, "x") for r in texts] + [(2000, None, "x"), (2001, "", "x"), (2001, "it's <|endoftext|>\n\n x", "x"), (None, "no id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(5)
    folder = f"file://{scratch}/records"
    index = token_records.write_records(docs, TOKENIZER, folder, end_id=2, shards=4)
    found = token_records.read_records(index.orderBy(F.rand(3)), folder, TOKENIZER).collect()
    library = Tokenizer.from_file(TOKENIZER)
    library.encode_special_tokens = True
    expected = sorted((-1 if i is None else i, [*library.encode(t or "", add_special_tokens=False).ids, 2]) for i, t, _ in rows)
    got = sorted(found, key=lambda r: r.start)
    ids = [-1 if r.doc_id is None else r.doc_id for r in got]
    assert ids == sorted(ids)
    assert sorted((i, np.frombuffer(r.token_ids, "<u4").tolist()) for i, r in zip(ids, got)) == expected
    assert [r.start for r in got] == (np.cumsum([r.n_tokens for r in got]) - [r.n_tokens for r in got]).tolist()


def test_an_empty_table(spark, scratch):
    folder = f"file://{scratch}/none"
    index = token_records.write_records(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER, folder, end_id=2)
    assert token_records.read_records(index, folder, TOKENIZER).count() == 0


def test_a_changed_byte_is_found():
    record = token_records.frame(b"abcdef")
    assert token_records.read_frame(io.BytesIO(record)) == b"abcdef"
    for i in range(len(record)):
        changed = bytearray(record)
        changed[i] ^= 1
        with pytest.raises(ValueError):
            token_records.read_frame(io.BytesIO(bytes(changed)))
