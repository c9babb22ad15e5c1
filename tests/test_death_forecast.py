"""The last five known years, each predicted from the months before it."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import death_forecast, deaths


def test_beats_last_year_and_the_range_holds(spark, tables):
    monthly = death_forecast.monthly_deaths(deaths.records(spark, tables)).checkpoint()
    last = monthly.agg(F.max("at")).first()[0]
    true = {(r.location, r["at"]): r.deaths for r in monthly.collect()}
    model, naive, inside = [], [], []
    for cut in range(last - 60, last, 12):
        for r in death_forecast.forecast(monthly.where(F.col("at") <= cut)).collect():
            at = r.year * 12 + r.month - 1
            assert cut < at <= cut + 12 and 0 <= r.low <= r.predicted <= r.high
            now, before = true.get((r.location, at)), true.get((r.location, at - 12))
            if now is not None and before is not None:
                model.append(abs(r.predicted - now)), naive.append(abs(before - now)), inside.append(r.low <= now <= r.high)
    assert len(model) > 200 and sum(model) <= 0.85 * sum(naive) and 0.8 <= sum(inside) / len(inside) <= 0.97


def test_every_location_and_month(spark, sf001):
    found = death_forecast.run_location_forecast(spark, sf001)
    places = death_forecast.monthly_deaths(deaths.records(spark, sf001)).select("location").distinct().count()
    assert found.count() == 12 * places == found.dropna().select("location", "year", "month").distinct().count()


def test_short_and_empty_histories(spark):
    rows = spark.createDataFrame([("a", 24000, 5.0), ("b", 23000, 0.0)], "location string, at int, deaths double")
    found = death_forecast.forecast(rows).collect()
    assert len(found) == 24 and {r.location for r in found} == {"a", "b"} and all(0 <= r.low <= r.predicted <= r.high for r in found)
    assert death_forecast.forecast(rows.limit(0)).count() == 0
