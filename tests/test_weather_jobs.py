"""Weather jobs on hand-built API replies (every reply below is made up for the tests)."""

import datetime as dt
import json
import os
from decimal import Decimal

import pytest

from tessera.plans import locations, weather
from tessera.streaming import weather_stream

SCHEMA = ("response_id bigint, postal_code string, city string, province string, latitude decimal(10,7), "
          "longitude decimal(10,7), endpoint string, requested_at timestamp, status int, body string, "
          "error string, landed_at timestamp")

RUN = dt.datetime(2024, 7, 1, 0, 0, tzinfo=dt.timezone.utc)


def reading(dt_epoch, temp=293.15, weather_list=None, rain=None, snow=None, gust=None, visibility=None):
    r = {"dt": dt_epoch, "main": {"temp": temp, "feels_like": temp, "temp_min": temp, "temp_max": temp,
                                  "pressure": 1000, "humidity": 50},
         "weather": weather_list if weather_list is not None else [{"id": 800, "main": "Clear",
                                                                     "description": "clear sky", "icon": "01d"}],
         "clouds": {"all": 5}, "wind": {"speed": 1.5, "deg": 90}}
    if gust is not None:
        r["wind"]["gust"] = gust
    if visibility is not None:
        r["visibility"] = visibility
    if rain is not None:
        r["rain"] = rain
    if snow is not None:
        r["snow"] = snow
    return r


def response(rid, endpoint, body, status=200, code="A1A1A1", landed_minutes=1, requested=RUN):
    text = body if isinstance(body, str) or body is None else json.dumps(body)
    return (rid, code, "Town", "ON", Decimal("45.0000000"), Decimal("-75.0000000"), endpoint,
            requested, status, text, None, requested + dt.timedelta(minutes=landed_minutes))


def frame(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_current_reading_flattening(spark):
    two = [{"id": 1, "main": "Rain", "description": "light rain", "icon": "x"},
           {"id": 2, "main": "Mist", "description": "mist", "icon": "y"}]
    rows = [response(1, "current", reading(1719791700, weather_list=two, rain={"1h": 0.4})),
            response(2, "current", reading(1719791700, weather_list=[], visibility=9000, gust=3.0))]
    got = {r.response_id: r for r in weather.current_load(frame(spark, rows)).collect()}
    a, b = got[1], got[2]
    assert a.temperature == Decimal("20.00") and (a.weather, a.description) == ("Rain", "light rain")
    assert a.rain_1h == 0.4 and a.rain_3h is None and a.snow_1h is None and a.wind_gust is None
    assert a.visibility is None
    assert (a.date, a.time, a.time_queried) == (dt.date(2024, 7, 1), "23:55:00", "00:00:00")
    assert b.weather is None and b.visibility == 9000 and b.wind_gust == 3.0


def test_forecast_horizon_and_empty_lists(spark):
    body = {"cnt": 3, "list": [reading(1719788400), reading(1719878400), reading(1719882000)]}
    rows = [response(1, "forecast", body), response(2, "forecast", {"cnt": 0, "list": []})]
    got = weather.forecast_load(frame(spark, rows)).collect()
    assert sorted((r.date, r.time) for r in got) == [(dt.date(2024, 6, 30), "23:00:00"),
                                                     (dt.date(2024, 7, 2), "00:00:00")]
    assert weather.rejects(frame(spark, rows)).count() == 0


def test_reject_reasons_in_order(spark):
    rows = [response(1, "history", None, status=None), response(2, "history", '{"cod": 401}', status=401),
            response(3, "current", None), response(4, "current", '{"dt": 1, "main": {"te'),
            response(5, "current", '{"cod": 401, "message": "no key"}'), response(6, "history", '{"cnt": 0}'),
            response(7, "forecast", "<html>bad gateway</html>", status=502),
            response(8, "history", {"cnt": 1, "list": [reading(1719788400)]})]
    got = {r.response_id: r.reason for r in weather.rejects(frame(spark, rows)).collect()}
    assert got == {1: "no_response", 2: "http_status", 3: "no_body", 4: "bad_json", 5: "no_readings",
                   6: "no_readings", 7: "http_status"}


def test_over_long_text_is_set_aside(spark, scratch):
    rows = [response(1, "current", reading(1719791700), code="A1A 1A1"), response(2, "current", reading(1719791700))]
    out = weather.load_endpoint(frame(spark, rows), "current", scratch)
    assert [r.response_id for r in out.collect()] == [2]
    assert [r.response_id for r in spark.read.parquet(f"{scratch}/weather_current_overlong").collect()] == [1]
    assert spark.read.parquet(f"{scratch}/weather_current").count() == 1


def test_history_merge_latest_poll_wins_and_is_idempotent(spark, scratch):
    early = response(1, "history", {"list": [reading(1719788400, temp=280.0)]}, requested=RUN)
    late = response(2, "history", {"list": [reading(1719788400, temp=290.0)]}, requested=RUN + dt.timedelta(hours=1))
    table = f"{scratch}/merged"
    weather.upsert_history(frame(spark, [late, late]), table)
    rows = weather.upsert_history(frame(spark, [early]), table).collect()
    assert len(rows) == 1 and rows[0].response_id == 2 and rows[0].temperature == Decimal("16.85")


def test_episodes_missing_hours_and_rolling_mean(spark):
    hours = [0, 1, 2, 4, 5]
    wet = {0: {"1h": 1.0}, 1: {"1h": 0.5}, 4: {"1h": 2.0}, 5: {"1h": 0.25}}
    base = 1719788400
    body = {"list": [reading(base + 3600 * h, rain=wet.get(h)) for h in hours]}
    merged = weather.merged_history(frame(spark, [response(1, "history", body)]))
    episodes = sorted((r.hours, r.precipitation) for r in weather.precipitation_episodes(merged).collect())
    assert episodes == [(2, 1.5), (2, 2.25)]
    missing = [r.missing_at for r in weather.missing_hours(merged).collect()]
    assert len(missing) == 1
    rolled = weather.rolling_temperature(merged, rows=3).orderBy("reading_at").collect()
    assert [r.rolling_mean_3 is None for r in rolled] == [True, True, False, False, False]


def test_validate_locations(spark):
    rows = [("A1A1A1", "Town", "ON", Decimal("1"), Decimal("2")), ("A1A1A1", None, "ON", Decimal("1"), Decimal("3")),
            ("a1a 1a1", "X" * 31, "QC", Decimal("1"), Decimal("2")), ("B2B2B2", "Fine", "QC", Decimal("1"), Decimal("2"))]
    df = spark.createDataFrame(rows, "postal_code string, city string, province string, latitude decimal(10,7), "
                                     "longitude decimal(10,7)")
    got = sorted((r.postal_code, r.problem) for r in locations.validate(df).collect())
    assert got == [("A1A1A1", "city_missing"), ("A1A1A1", "repeated_postal_code"), ("A1A1A1", "repeated_postal_code"),
                   ("a1a 1a1", "bad_postal_code"), ("a1a 1a1", "city_too_long")]


def test_stream_ingest_resumes_without_duplicates(spark, scratch):
    landing = os.path.join(scratch, "landing")
    out = os.path.join(scratch, "out")
    first = [response(1, "current", reading(1719791700)), response(2, "forecast", {"list": [reading(1719788400)]}),
             response(3, "history", None, status=None)]
    second = [response(4, "history", {"list": [reading(1719788400), reading(1719784800)]}),
              response(1, "current", reading(1719791700))]
    schema = frame(spark, first).schema
    frame(spark, first).coalesce(1).write.parquet(os.path.join(landing, "batch=1"))
    weather_stream.start_ingest(spark, landing + "/*", out, schema)
    frame(spark, second).coalesce(1).write.parquet(os.path.join(landing, "batch=2"))
    weather_stream.start_ingest(spark, landing + "/*", out, schema)
    weather_stream.start_ingest(spark, landing + "/*", out, schema)
    got = {r.endpoint: (r.responses_loaded, r.rows_loaded, r.responses_rejected)
           for r in weather_stream.ingest_summary(spark, out).collect()}
    assert got == {"current": (1, 1, 0), "forecast": (1, 1, 0), "history": (1, 2, 1)}


def test_hourly_windows_stream_equals_batch(spark, scratch):
    rows = [response(i, "current", reading(1719791700 + 600 * i, temp=280.0 + i)) for i in range(1, 8)]
    rows.append(rows[0])
    landing = os.path.join(scratch, "landing")
    frame(spark, rows).write.parquet(landing)
    out = os.path.join(scratch, "out")
    weather_stream.start_hourly_windows(spark, landing, out, frame(spark, rows).schema)
    streamed = sorted(map(tuple, weather_stream.hourly_windows_result(spark, out).collect()))
    batch = sorted(map(tuple, weather_stream.hourly_windows(
        weather_stream.current_observations(frame(spark, rows)), streaming=False).collect()))
    assert streamed == batch and sum(r[2] for r in streamed) == 7


def test_nan_is_not_json(spark):
    # NaN is not a JSON number, so such a reply is quarantined rather than loaded with NaN values.
    body = '{"dt": 1719791700, "main": {"temp": NaN, "humidity": 5}, "wind": {"speed": NaN}, "weather": []}'
    df = frame(spark, [response(1, "current", body)])
    assert weather.current_load(df).count() == 0
    assert [r.reason for r in weather.rejects(df).collect()] == ["bad_json"]


def test_replayed_micro_batch_is_counted_once(spark, scratch):
    batch = frame(spark, [response(1, "current", reading(1719791700)), response(2, "history", None, status=None)])
    out = os.path.join(scratch, "out")
    weather_stream.ingest_batch(batch, 0, out)
    weather_stream.ingest_batch(batch, 0, out)
    weather_stream.ingest_batch(batch, 1, out)
    got = {r.endpoint: (r.responses_loaded, r.rows_loaded, r.responses_rejected)
           for r in weather_stream.ingest_summary(spark, out).collect()}
    assert got == {"current": (1, 1, 0), "history": (0, 0, 1)}


def test_lead_hours_round_down_at_microsecond_precision(spark):
    requested = dt.datetime(2024, 7, 1, 0, 0, 0, 500000, tzinfo=dt.timezone.utc)
    forecast = response(1, "forecast", {"list": [reading(1719795600)]}, requested=requested)
    history = response(2, "history", {"list": [reading(1719795600, temp=290.0)]},
                       requested=requested + dt.timedelta(hours=2))
    df = frame(spark, [forecast, history])
    got = [(r.lead_hours, r.pairs) for r in weather.forecast_accuracy(df, weather.merged_history(df)).collect()]
    assert got == [(0, 1)]
