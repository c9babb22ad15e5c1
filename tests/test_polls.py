"""Weather polls and register refreshes over several runs (every reply below is made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tessera.plans import register_fetch, weather, weather_poll
from tessera.sources.sinks import read_latest, latest_version

REQUESTS = "postal_code string, city string, province string, latitude decimal(10,7), longitude decimal(10,7), endpoint string, requested_at timestamp"


def answers(requests):
    """A current reading, a list of two readings for a forecast, and an error for a history."""
    reading = {"dt": 1719791700, "main": {"temp": 290.0}, "weather": []}
    bodies = {"current": json.dumps(reading), "forecast": json.dumps({"list": [reading, reading]}), "history": "<html>bad gateway</html>"}
    body = F.create_map(*[F.lit(x) for pair in bodies.items() for x in pair])[F.col("endpoint")]
    return requests.withColumns({"status": F.when(F.col("endpoint") == "history", 502).otherwise(200), "body": body,
                                 "error": F.lit(None).cast("string"), "fetched_at": F.col("requested_at") + F.expr("INTERVAL 1 MINUTE")})


def requests(spark, hour, places=4):
    at = dt.datetime(2024, 7, 1, hour, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(f"A1A1A{i}", "Town", "ON", None, None, e, at) for i in range(places) for e in weather.TABLES], REQUESTS).repartition(3)


def counts(spark, folder):
    return {(r.run, r.endpoint): (r.landed, r.loaded, r.rejected, r.rows_loaded) for r in weather_poll.poll_report(spark, folder).collect()}


def test_runs_share_tables_and_load_only_what_is_new(spark, scratch):
    assert weather_poll.poll(requests(spark, 1), answers, scratch) == 1
    first = {("current"): (4, 4, 0, 4), ("forecast"): (4, 4, 0, 8), ("history"): (4, 0, 4, 0)}
    assert counts(spark, scratch) == {(1, e): c for e, c in first.items()}
    assert weather_poll.poll(requests(spark, 2), answers, scratch) == 2
    assert counts(spark, scratch) == {(run, e): c for run in (1, 2) for e, c in first.items()}
    assert weather_poll.load_landed(spark, scratch) == []
    ids = [r.response_id for r in weather_poll.landed_replies(spark, scratch).collect()]
    assert len(ids) == len(set(ids)) == 24
    assert set(weather_poll.loaded_table(spark, scratch, "weather_current").columns) == {"run", *weather.CURRENT_TABLE.fieldNames()}


def test_a_run_that_was_only_landed_is_loaded_by_the_next(spark, scratch, monkeypatch):
    weather_poll.land_replies(requests(spark, 1), answers, scratch)
    whole = weather_poll.write_epoch

    def stops_halfway(rows, path, run):
        if path.endswith(weather.LOADED_REPLIES):
            raise RuntimeError("stopped")
        whole(rows, path, run)

    monkeypatch.setattr(weather_poll, "write_epoch", stops_halfway)
    with pytest.raises(RuntimeError, match="stopped"):
        weather_poll.load_landed(spark, scratch)
    monkeypatch.setattr(weather_poll, "write_epoch", whole)
    weather_poll.poll(requests(spark, 2), answers, scratch)
    assert {run: rows for (run, e), (_, _, _, rows) in counts(spark, scratch).items() if e == "forecast"} == {1: 8, 2: 8}


def register(spark, pages):
    """Answers from a list of (resource, offset, total, ids) where ids None is a failure; each request takes the next reply of its page."""
    rows, seen = [], {}
    for resource, offset, total, ids in pages:
        seen[resource, offset] = attempt = seen.get((resource, offset), 0) + 1
        records = [{"_id": i, "Year/Année": str(1950 + i % 9), "Month/Mois": "May/mai", "Location/Lieu": "X", "Totals / Totaux": 1} for i in ids or []]
        body = json.dumps({"success": True, "result": {"records": records, "total": total}}) if ids is not None else None
        rows.append((resource, offset, attempt, 503 if ids is None else 200, body, None, dt.datetime(2024, 1, 1, 0, attempt)))
    replies = spark.createDataFrame(rows, "resource_id string, page_offset long, attempt int, status int, body string, error string, fetched_at timestamp")
    return lambda todo: todo.join(replies, ["resource_id", "page_offset", "attempt"])


def test_a_refresh_publishes_only_whole_registers(spark, scratch):
    resources = spark.createDataFrame([("a",), ("b",), ("a",)], "resource_id string")
    good = [("a", 0, 5, None), ("a", 0, 5, [1, 2]), ("a", 2, 5, [3, 4]), ("a", 4, 5, None), ("a", 4, 5, None), ("a", 4, 5, [5]), ("b", 0, 1, [9])]
    refresh = lambda pages: {r.resource_id: tuple(r)[1:] for r in register_fetch.refresh_register(resources, register(spark, pages), scratch, page_limit=2, max_rounds=None).collect()}
    assert refresh(good) == {"a": (5, 3, [], 5, True), "b": (1, 1, [], 1, True)}
    summary = f"{scratch}/{register_fetch.SUMMARY}"
    version = latest_version(spark, summary)
    assert read_latest(spark, summary).agg(F.sum("total")).first()[0] == 6

    assert refresh(good[:3] + good[6:]) == {"a": (5, 3, [4], 4, False), "b": (1, 1, [], 1, True)}
    assert refresh(good[:6] + [("b", 0, 1, None)]) == {"a": (5, 3, [], 5, True), "b": (None, 1, [0], 0, False)}
    assert refresh(good[:6] + [("b", 0, 2, [9])]) == {"a": (5, 3, [], 5, True), "b": (2, 1, [], 1, False)}
    assert latest_version(spark, summary) == version
    assert refresh(good[:6] + [("b", 0, 0, [])])["b"] == (0, 1, [], 0, True)
    assert latest_version(spark, summary) > version


def test_pages_are_given_up_after_the_last_round(spark, scratch):
    pages = [("a", 0, 1, None)] * 3 + [("a", 0, 1, [1])]
    found = register_fetch.fetch_pages(spark.createDataFrame([("a",)], "resource_id string"), register(spark, pages), scratch, max_rounds=3)
    assert found.pages.count() == 3 and register_fetch.completeness(found).first().missing_offsets == [0]
