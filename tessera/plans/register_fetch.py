"""Fetching the death register from its open-data API, and refreshing the yearly summary from it.

The first page tells how many records exist; the other page offsets are
generated from it by Spark. Pages without a good reply are requested again in
further rounds, each one a Spark job over the failures only. Every attempt is
landed as a row of the pages table before it is looked at: a failure followed by
its successful retry.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.register import RECORD_ID
from tessera.plans.deaths import flatten_records, page_reason, parsed_pages, yearly_summary
from tessera.session import new_run_dir
from tessera.sources.http import Caller, Transport, fetch
from tessera.sources.sinks import write_version

PAGE_COLUMNS = ["page_id", "resource_id", "page_offset", "page_limit", "fetched_at", "status", "body", "error"]
PAGES, SUMMARY = "death_register_pages", "death_yearly_summary"


def page_url(base_url: str) -> F.Column:
    """``<base_url>?resource_id=<id>&limit=<n>&offset=<k>``; the base may hold any text."""
    return F.concat(F.lit(f"{base_url}?resource_id="), F.url_encode("resource_id"), F.lit("&limit="), F.col("page_limit").cast("string"),
                    F.lit("&offset="), F.col("page_offset").cast("string"))


def register_caller(base_url: str, transport: Transport, partitions: int = 8, headers: dict | None = None) -> Caller:
    """Requests pages over the web, at most ``partitions`` at a time."""
    return lambda pages: fetch(pages.withColumn("url", page_url(base_url)), transport, headers=headers, partitions=partitions)


@dataclass
class Fetched:
    """What one refresh landed: all ``pages``, and the ``expected`` offsets of each resource with its ``register_total``."""

    pages: DataFrame
    expected: DataFrame


def fetch_pages(resources: DataFrame, call: Caller, folder: str, page_limit: int = 1000, max_rounds: int | None = 5) -> Fetched:
    """Request every page of every ``resource_id``, each until its reply is good, and land all replies under ``folder``.

    A page is given up after ``max_rounds`` requests (None: never), or when ``call``
    leaves its request without any answer. ``call`` gets the ``attempt`` of a request, from 1.
    """
    spark = resources.sparkSession
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    path, rounds = f"{folder}/{PAGES}/refresh={stamp}-{uuid.uuid4().hex[:8]}", 0

    def complete(todo: DataFrame) -> None:
        nonlocal rounds
        attempt = 1
        while not todo.isEmpty() and (max_rounds is None or attempt <= max_rounds):
            replies = call(todo.withColumn("attempt", F.lit(attempt)))
            # the round in the upper bits keeps ids apart; the write makes the calls, once
            numbered = replies.withColumn("page_id", F.monotonically_increasing_id() + F.lit(rounds << 50))
            numbered.select(*PAGE_COLUMNS).write.mode("errorifexists").parquet(f"{path}/round={rounds}")
            landed = spark.read.parquet(f"{path}/round={rounds}")
            bad = parsed_pages(landed).where(page_reason().isNotNull()).select("page_id")
            todo = landed.join(bad, "page_id", "left_semi").select("resource_id", "page_offset", "page_limit")
            attempt, rounds = attempt + 1, rounds + 1

    first = resources.select("resource_id").distinct().select("resource_id", F.lit(0).cast("long").alias("page_offset"), F.lit(page_limit).alias("page_limit"))
    complete(first)
    if not rounds:
        raise ValueError("no resource to fetch")
    good = parsed_pages(spark.read.parquet(path), "resource_id", "page_offset").where((F.col("page_offset") == 0) & page_reason().isNull())
    totals = first.join(good.groupBy("resource_id").agg(F.max("page.result.total").alias("register_total")), "resource_id", "left").select("resource_id", "register_total")
    last = F.greatest(F.coalesce("register_total", F.lit(0)) - 1, F.lit(0))
    expected = totals.withColumn("page_offset", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(page_limit).cast("long")))).checkpoint(eager=True)
    complete(expected.where("page_offset > 0").select("resource_id", "page_offset", F.lit(page_limit).alias("page_limit")))
    return Fetched(spark.read.parquet(path).drop("round"), expected)


def completeness(fetched: Fetched) -> DataFrame:
    """Per resource: ``register_total``, ``pages_expected``, ``missing_offsets``, distinct ``records`` and whether it is ``complete``.

    A resource is complete if every expected page has a good reply and they hold as
    many records as the register says it has. Without a good first page the total is null.
    """
    good = parsed_pages(fetched.pages, "resource_id", "page_offset").where(page_reason().isNull())
    found = good.select("resource_id", "page_offset", F.lit(True).alias("found")).distinct()
    pages = fetched.expected.join(found, ["resource_id", "page_offset"], "left").groupBy("resource_id", "register_total").agg(
        F.count("*").alias("pages_expected"), F.sort_array(F.collect_list(F.when(F.col("found").isNull(), F.col("page_offset")))).alias("missing_offsets"))
    records = good.select("resource_id", F.explode(f"page.result.records.{RECORD_ID}").alias("id")).groupBy("resource_id").agg(F.count_distinct("id").alias("records"))
    out = pages.join(records, "resource_id", "left").withColumn("records", F.coalesce("records", F.lit(0)))
    whole = (F.size("missing_offsets") == 0) & F.coalesce(F.col("records") == F.col("register_total"), F.lit(False))
    return out.select("resource_id", "register_total", "pages_expected", "missing_offsets", "records", whole.alias("complete"))


def refresh_register(resources: DataFrame, call: Caller, folder: str, page_limit: int = 1000, max_rounds: int | None = 5) -> DataFrame:
    """Fetch and land all pages, prove that nothing is missing, and only then replace the yearly summary. Returns the proof.

    ``folder`` holds the pages of all refreshes and the versions of the summary; if
    any resource is incomplete, the newest version stays the one before.
    """
    fetched = fetch_pages(resources, call, folder, page_limit, max_rounds)
    proof = completeness(fetched).checkpoint(eager=True)
    if proof.where(~F.col("complete")).isEmpty():
        write_version(yearly_summary(flatten_records(fetched.pages)), f"{folder}/{SUMMARY}")
    return proof


def fetch_register(spark: SparkSession, base_url: str, resource_id: str, transport: Transport,
                   page_limit: int = 1000, max_rounds: int = 5, partitions: int = 8,
                   headers: dict | None = None) -> DataFrame:
    """All pages of one register resource, with every attempt as a row; fails, naming the offsets, if a page has no good reply."""
    resource = spark.createDataFrame([(resource_id,)], "resource_id string")
    fetched = fetch_pages(resource, register_caller(base_url, transport, partitions, headers), new_run_dir(spark, "register-fetch"), page_limit, max_rounds)
    missing = completeness(fetched).first().missing_offsets
    if missing:
        raise RuntimeError(f"resource {resource_id}: {len(missing)} pages without a good reply, first offsets {', '.join(map(str, missing[:20]))}")
    return fetched.pages


def land_pages(pages: DataFrame, table_path: str) -> None:
    """Append fetched pages to the pages table."""
    pages.write.mode("append").parquet(table_path)
