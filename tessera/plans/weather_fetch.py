"""Polling the weather API for every location and endpoint, landing raw replies.

Each location row fans out to one request per endpoint with a generator
(no join), requests run on the executors through a transport, and every
reply lands with the location's columns, the run clock and the landing
time. Parsing happens later, in the load jobs, so a bad reply never
stops a run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.http import Caller, Transport, fetch, settle

ENDPOINTS = ("current", "forecast", "history")
RESPONSE_COLUMNS = ["response_id", "postal_code", "city", "province", "latitude", "longitude", "endpoint",
                    "requested_at", "status", "body", "error", "landed_at"]


def requests_for(locations: DataFrame, url_templates: dict[str, str]) -> DataFrame:
    """One request per location and endpoint; templates take ``{lat}`` and ``{lon}`` and may hold any other text."""
    endpoints = F.array(*[F.lit(e) for e in url_templates])
    rows = locations.select("postal_code", "city", "province", "latitude", "longitude",
                            F.explode(endpoints).alias("endpoint"))
    url = F.lit(None).cast("string")
    for endpoint, template in url_templates.items():
        filled = F.lit(template)
        for name, column in (("{lat}", "latitude"), ("{lon}", "longitude")):
            filled = F.replace(filled, F.lit(name), F.url_encode(F.col(column).cast("string")))
        url = F.when(F.col("endpoint") == F.lit(endpoint), filled).otherwise(url)
    return rows.withColumn("url", url)


def api_caller(transport: Transport, partitions: int = 8, headers: dict | None = None) -> Caller:
    """Performs requests with a ``url`` over the web, at most ``partitions`` at a time."""
    return lambda requests: fetch(requests, transport, headers=headers, partitions=partitions)


def fetch_responses(locations: DataFrame, transport: Transport, url_templates: dict[str, str],
                    run_ts: dt.datetime, partitions: int = 8) -> DataFrame:
    """Raw replies for every location and endpoint, stamped with one run clock.

    Ids are hashes of the run clock and the request, so replies of different runs keep apart.
    """
    requests = requests_for(locations, url_templates)
    got = settle(fetch(requests, transport, partitions=partitions))
    clock = F.lit(run_ts).cast("timestamp")
    ids = F.xxhash64(clock, "endpoint", "postal_code", "latitude", "longitude", F.monotonically_increasing_id())
    return got.select(ids.alias("response_id"), "postal_code", "city", "province", "latitude", "longitude",
                      "endpoint", clock.alias("requested_at"), "status", "body", "error",
                      F.col("fetched_at").alias("landed_at")).select(*RESPONSE_COLUMNS)


def land_responses(responses: DataFrame, table_path: str) -> None:
    """Append raw replies to the table that the load jobs and the stream read."""
    responses.write.mode("append").parquet(table_path)
