"""Each operator as a job over a folder of tables: ``(spark, data_dir)`` to a table of results per document, page or vector.

Texts, ids and files stay with the operators; the jobs return their digests,
which are small and can be compared between runs. Tokenizer files are taken from
the folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import byte_bpe, decontaminate, line_dedup, passages, simhash, token_records, url_filter, vectors
from tessera.llm.exact_dedup import equal_texts
from tessera.llm.language import LanguageModel
from tessera.llm.samples import remainder
from tessera.llm.toxicity import ToxicityModel
from tessera.session import new_run_dir

END_OF_DOCUMENT = 2
TOXIC_FROM = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sha(column: str) -> Column:
    return F.sha2(F.col(column), 256)


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and from which items."""
    found = decontaminate.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")


def run_passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many bytes of every document copy an earlier one, and a digest of the rest."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return passages.drop_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", sha("kept").alias("kept_sha256"))


def run_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def run_url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return url_filter.judge(table(spark, data_dir, "pages"))


def run_token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, read the files back and describe each document from them."""
    tokenizer, folder = tokenizer_file("byte_bpe_50k.json"), new_run_dir(spark, "token-records")
    index = token_records.write_records(table(spark, data_dir, "documents"), tokenizer, folder, END_OF_DOCUMENT)
    found = token_records.read_records(index.select("doc_id", "start", "file", "position"), folder, tokenizer)
    return found.select("doc_id", "start", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.crc32("token_ids").alias("ids_crc32"))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every document repeat earlier ones, and a digest of the text that stays."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labels; the other quarter is held out."""
    docs, held_out = table(spark, data_dir, "documents").select("doc_id", "text"), remainder("doc_id", 4) == 2
    model = ToxicityModel.fit(docs, table(spark, data_dir, "labels").where(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def run_byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    found = byte_bpe.decode(byte_bpe.encode(table(spark, data_dir, "documents").select("doc_id", "text"), ranks), ranks)
    return found.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), sha("token_ids").alias("ids_sha256"), sha("decoded").alias("decoded_sha256"))


def run_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the other third is held out."""
    docs, held_out = table(spark, data_dir, "documents"), remainder("doc_id", 3) == 1
    model = LanguageModel.fit(docs.where(~held_out).select("doc_id", "text", "lang"))
    return model.predict(docs.select("doc_id", "text")).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def run_vector_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return vectors.near_duplicates(table(spark, data_dir, "embeddings"))


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of the documents with an equal text stays."""
    return equal_texts(table(spark, data_dir, "documents"))
