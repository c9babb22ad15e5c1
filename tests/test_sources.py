"""Sources and sinks: web fetches with a stand-in transport, versioned tables, views and JDBC."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans.register_fetch import fetch_register, land_pages
from tessera.plans.weather_fetch import fetch_responses, land_responses
from tessera.sources import sinks
from tessera.sources.http import UrlTransport, fetch


def flaky_register(marker_dir: str):
    """A stand-in register API: 2,500 made-up records in pages; offset 1000 fails on its first call.

    Built as a closure so that it is shipped to the Python workers by value.
    """
    def call(url, headers):
        offset = int(url.split("offset=")[1])
        marker = os.path.join(marker_dir, f"called-{offset}")
        if offset == 1000 and not os.path.exists(marker):
            open(marker, "w").close()
            return 503, None, "upstream unavailable"
        records = [{"_id": i + 1, "Year/Année": "2000", "Month/Mois": "May/mai", "Location/Lieu": "X",
                    "Totals / Totaux": 1} for i in range(offset, min(offset + 1000, 2500))]
        return 200, json.dumps({"success": True, "result": {"records": records, "total": 2500}}), None
    return call


def test_register_fetch_pages_and_retries(spark, scratch):
    pages = fetch_register(spark, "https://register.invalid/api", "res", flaky_register(scratch), page_limit=1000)
    rows = sorted((r.page_offset, r.status) for r in pages.collect())
    assert rows == [(0, 200), (1000, 200), (1000, 503), (2000, 200)]
    from tessera.plans import deaths
    assert deaths.flatten_records(pages).count() == 2500


def register(total: int, bad: dict, folder: str):
    """A stand-in register of made-up records; ``bad`` says how often each offset fails before it answers."""
    def call(url, headers):
        offset = int(url.split("offset=")[1])
        for attempt in range(bad.get(offset, 0)):
            marker = os.path.join(folder, f"failed-{offset}-{attempt}")
            if not os.path.exists(marker):
                open(marker, "w").close()
                return 503, None, "upstream unavailable"
        records = [{"_id": i + 1} for i in range(offset, min(offset + 1000, total))]
        return 200, json.dumps({"success": True, "result": {"records": records, "total": total}}), None
    return call


@pytest.mark.parametrize("total, bad, good", [(2500, {0: 2, 2000: 1}, [0, 1000, 2000]), (500, {}, [0]), (0, {}, [0]), (1000, {0: 1}, [0]), (1001, {}, [0, 1000])])
def test_register_fetch_is_whole(spark, scratch, total, bad, good):
    pages = fetch_register(spark, "https://register.invalid/a%20b", "res", register(total, bad, scratch))
    land_pages(pages, os.path.join(scratch, "pages"))
    rows = spark.read.parquet(os.path.join(scratch, "pages")).collect()
    assert sorted(r.page_offset for r in rows if r.status == 200) == good
    assert len({r.page_id for r in rows}) == len(rows) == len(good) + sum(bad.values())


def test_register_fetch_names_pages_that_never_come(spark, scratch):
    with pytest.raises(RuntimeError, match="1 pages .* 1000"):
        fetch_register(spark, "https://register.invalid/api", "res", register(2500, {1000: 99}, scratch), max_rounds=2)


def test_two_polls_land_all_replies(spark, scratch):
    import datetime as dt

    from tessera.plans import weather

    locations = spark.createDataFrame([(f"A1A1A{i}", "Town", "ON", 45.5 + i, -75.25) for i in range(5)],
                                      "postal_code string, city string, province string, latitude double, longitude double")
    reply = json.dumps({"dt": 1704067200, "main": {"temp": 280.0}})
    for hour in (1, 2):
        got = fetch_responses(locations, lambda url, headers: (200 if "a%20b" in url else 404, reply, None), {"current": "https://w.invalid/a%20b?lat={lat}"}, dt.datetime(2024, 1, 1, hour))
        land_responses(got, os.path.join(scratch, "replies"))
    landed = spark.read.parquet(os.path.join(scratch, "replies"))
    assert landed.count() == 10 and weather.current_load(landed).count() == 10


def test_weather_fetch_fans_out_per_endpoint(spark):
    locs = spark.createDataFrame([("A1A1A1", "Town", "ON", 45.5, -75.25)],
                                 "postal_code string, city string, province string, latitude double, longitude double")
    seen = []

    def transport(url, headers):
        return 200, json.dumps({"url": url}), None

    templates = {"current": "https://w.invalid/c?lat={lat}&lon={lon}", "history": "https://w.invalid/h?lat={lat}&lon={lon}"}
    import datetime as dt
    out = fetch_responses(locs, transport, templates, dt.datetime(2024, 1, 1)).collect()
    assert sorted(r.endpoint for r in out) == ["current", "history"]
    assert json.loads(out[0].body)["url"].endswith("lat=45.5&lon=-75.25")


def test_url_transport_keeps_the_secret_out_of_rows(spark):
    # The key is made up for the test; the host does not resolve, so the call fails without a network.
    t = UrlTransport(timeout=0.5, retries=0, backoff=0.0, secret_params={"appid": "made-up-key"})
    df = spark.createDataFrame([("http://host.invalid/x",)], "url string")
    row = fetch(df, t).first()
    assert row.status is None and row.error
    assert "made-up-key" not in json.dumps(row.asDict(), default=str)


def test_versioned_table_keeps_old_versions_and_reads_the_newest(spark, scratch):
    table = os.path.join(scratch, "t")
    assert sinks.read_latest(spark, table) is None
    v1 = sinks.write_version(spark.range(3), table)
    v2 = sinks.write_version(spark.range(5), table)
    assert v2 > v1
    assert sinks.read_latest(spark, table).count() == 5
    assert sinks.read_latest(spark, table, v1).count() == 3
    sinks.write_version(spark.range(0), table)
    assert sinks.read_latest(spark, table).count() == 0


def test_publish_view_replaces_the_definition(spark, scratch):
    table = os.path.join(scratch, "v")
    v1 = sinks.write_version(spark.range(2), table)
    sinks.publish_view(spark, "tessera_test", "numbers", table, v1)
    assert spark.table("tessera_test.numbers").count() == 2
    v2 = sinks.write_version(spark.range(7), table)
    sinks.publish_view(spark, "tessera_test", "numbers", table, v2)
    assert spark.table("tessera_test.numbers").count() == 7


def test_jdbc_round_trip_with_embedded_derby(spark, scratch):
    url = f"jdbc:derby:{os.path.join(scratch, 'db')};create=true"
    df = spark.range(1, 101).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    sinks.write_jdbc(df, url, "NUMBERS", mode="overwrite", properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    sinks.write_jdbc(df.limit(10), url, "NUMBERS", mode="append",
                     properties={"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"})
    back = sinks.read_jdbc(spark, url, "NUMBERS", {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"},
                           partition_column="K", lower_bound=1, upper_bound=100, num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert back.count() == 110 and back.agg(F.sum("V")).first()[0] == 2 * 5050 + 2 * 55


def test_typed_append_enforces_declared_types(spark, scratch):
    from pyspark.sql.types import DecimalType, StringType, StructField, StructType
    schema = StructType([StructField("code", StringType()), StructField("t", DecimalType(10, 2))])
    df = spark.createDataFrame([("A1A1A1", 20.004), ("B2B2B2", -3.0)], "code string, t double")
    sinks.append_typed(df, os.path.join(scratch, "w"), schema)
    sinks.append_typed(df, os.path.join(scratch, "w"), schema)
    back = spark.read.parquet(os.path.join(scratch, "w"))
    assert back.schema["t"].dataType == DecimalType(10, 2) and back.count() == 4
