"""Weather jobs against their reference SQL on the sf0.01 tables and the odd-rows copy."""

import pytest

from oracle import assert_same_rows
from tessera.plans import locations, weather
from tessera.plans import weather_sql as sql
from tessera.streaming import weather_stream

CASES = [
    (weather.run_current_load, sql.CURRENT_LOAD),
    (weather.run_forecast_load, sql.FORECAST_LOAD),
    (weather.run_history_load, sql.HISTORY_LOAD),
    (weather.run_response_rejects, sql.RESPONSE_REJECTS),
    (weather.run_history_merge, sql.HISTORY_MERGE),
    (weather.run_latest_current, sql.LATEST_CURRENT),
    (weather.run_daily_summary, sql.DAILY_SUMMARY),
    (weather.run_condition_frequency, sql.CONDITION_FREQUENCY),
    (weather.run_forecast_accuracy, sql.FORECAST_ACCURACY),
    (weather.run_forecast_latest_per_hour, sql.FORECAST_LATEST_PER_HOUR),
    (weather.run_province_daily_extremes, sql.PROVINCE_DAILY_EXTREMES),
    (weather.run_rolling_temperature, sql.ROLLING_TEMPERATURE),
    (weather.run_missing_hours, sql.MISSING_HOURS),
    (weather.run_precipitation_episodes, sql.PRECIPITATION_EPISODES),
    (weather.run_api_health, sql.API_HEALTH),
    (weather_stream.run_hourly_stream_windows, sql.HOURLY_STREAM_WINDOWS),
    (weather_stream.run_stream_ingest, sql.STREAM_INGEST),
    (locations.run_validate, sql.POSTAL_LOCATIONS_VALIDATE),
    (weather.run_observation_lag, sql.OBSERVATION_LAG),
    (weather.run_nearest_observation, sql.NEAREST_OBSERVATION),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, tables, job, statement):
    assert_same_rows(job(spark, tables), tables, statement)
