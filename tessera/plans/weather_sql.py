"""Reference SQL for the weather jobs, in DuckDB's dialect (time zone UTC)."""

_PARSED = """
WITH r AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY response_id) AS _k FROM weather_responses)
           WHERE _k = 1),
p AS (SELECT r.* EXCLUDE (_k),
             CASE WHEN body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT' THEN body::JSON END AS doc
      FROM r),
parsed AS (
  SELECT p.*,
    CASE WHEN status IS NULL THEN 'no_response'
         WHEN status <> 200 THEN 'http_status'
         WHEN body IS NULL THEN 'no_body'
         WHEN doc IS NULL THEN 'bad_json'
         WHEN endpoint = 'current' AND json_extract_string(doc, '$.dt') IS NULL THEN 'no_readings'
         WHEN endpoint <> 'current' AND COALESCE(json_type(json_extract(doc, '$.list')), '') <> 'ARRAY'
           THEN 'no_readings'
    END AS reason
  FROM p)
"""

_READINGS = _PARSED + """,
readings AS (
  SELECT response_id, endpoint, requested_at, landed_at, postal_code, city, province, latitude, longitude,
         doc AS reading
  FROM parsed WHERE reason IS NULL AND endpoint = 'current'
  UNION ALL
  SELECT response_id, endpoint, requested_at, landed_at, postal_code, city, province, latitude, longitude,
         unnest(from_json(json_extract(doc, '$.list'), '["JSON"]')) AS reading
  FROM parsed WHERE reason IS NULL AND endpoint <> 'current'),
flat AS (
  SELECT readings.*, to_timestamp(CAST(json_extract_string(reading, '$.dt') AS BIGINT)) AS reading_at,
    json_extract_string(reading, '$.weather[0].main') AS weather,
    json_extract_string(reading, '$.weather[0].description') AS description,
    CAST(round(CAST(json_extract_string(reading, '$.main.temp') AS DOUBLE) - 273.15, 2) AS DECIMAL(10,2)) AS temperature,
    CAST(round(CAST(json_extract_string(reading, '$.main.feels_like') AS DOUBLE) - 273.15, 2) AS DECIMAL(10,2)) AS feels_like,
    CAST(round(CAST(json_extract_string(reading, '$.main.temp_min') AS DOUBLE) - 273.15, 2) AS DECIMAL(10,2)) AS temperature_min,
    CAST(round(CAST(json_extract_string(reading, '$.main.temp_max') AS DOUBLE) - 273.15, 2) AS DECIMAL(10,2)) AS temperature_max,
    CAST(json_extract_string(reading, '$.main.humidity') AS INT) AS humidity,
    CAST(json_extract_string(reading, '$.visibility') AS INT) AS visibility,
    CAST(json_extract_string(reading, '$.wind.speed') AS DOUBLE) AS wind_speed,
    CAST(json_extract_string(reading, '$.wind.gust') AS DOUBLE) AS wind_gust,
    CAST(json_extract_string(reading, '$.clouds.all') AS INT) AS clouds,
    CAST(json_extract_string(reading, '$.rain."1h"') AS DOUBLE) AS rain_1h,
    CAST(json_extract_string(reading, '$.rain."3h"') AS DOUBLE) AS rain_3h,
    CAST(json_extract_string(reading, '$.snow."1h"') AS DOUBLE) AS snow_1h,
    CAST(json_extract_string(reading, '$.snow."3h"') AS DOUBLE) AS snow_3h
  FROM readings),
fits AS (
  SELECT * FROM flat
  WHERE COALESCE(length(postal_code) <= 6, true) AND COALESCE(length(city) <= 30, true)
    AND COALESCE(length(province) <= 30, true) AND COALESCE(length(weather) <= 50, true)
    AND COALESCE(length(description) <= 255, true)),
merged AS (
  SELECT * FROM (
    SELECT postal_code, reading_at, temperature, humidity, weather, rain_1h, snow_1h, response_id, province,
           ROW_NUMBER() OVER (PARTITION BY postal_code, reading_at ORDER BY requested_at DESC, response_id DESC) AS _w
    FROM flat WHERE endpoint = 'history') t WHERE _w = 1)
"""

_MEASURES = """weather, description, temperature, feels_like, temperature_min, temperature_max, humidity, visibility,
       wind_speed, wind_gust, clouds"""

CURRENT_LOAD = _READINGS + f"""
SELECT response_id, CAST(requested_at AS DATE) AS date, strftime(reading_at, '%H:%M:%S') AS time,
       strftime(requested_at, '%H:%M:%S') AS time_queried, longitude, latitude, postal_code, city, province,
       {_MEASURES}, rain_1h, rain_3h, snow_1h, snow_3h
FROM fits WHERE endpoint = 'current'
"""

FORECAST_LOAD = _READINGS + f"""
SELECT response_id, CAST(reading_at AS DATE) AS date, strftime(reading_at, '%H:%M:%S') AS time,
       CAST(requested_at AS DATE) AS date_queried, strftime(requested_at, '%H:%M:%S') AS time_queried,
       longitude, latitude, postal_code, city, province, {_MEASURES}, rain_1h, snow_1h
FROM fits WHERE endpoint = 'forecast' AND reading_at < requested_at + INTERVAL 25 HOUR
"""

HISTORY_LOAD = _READINGS + f"""
SELECT response_id, CAST(reading_at AS DATE) AS date, strftime(reading_at, '%H:%M:%S') AS time,
       CAST(requested_at AS DATE) AS date_queried, strftime(requested_at, '%H:%M:%S') AS time_queried,
       longitude, latitude, postal_code, city, province, {_MEASURES}, rain_1h, rain_3h, snow_1h, snow_3h
FROM fits WHERE endpoint = 'history'
"""

RESPONSE_REJECTS = _PARSED + """
SELECT response_id, endpoint, postal_code, requested_at, status, reason FROM parsed WHERE reason IS NOT NULL
"""

HISTORY_MERGE = _READINGS + """
SELECT postal_code, reading_at, temperature, humidity, weather, rain_1h, snow_1h, response_id FROM merged
"""

LATEST_CURRENT = _READINGS + """
SELECT postal_code, reading_at AS observed_at, temperature, weather, description, humidity, response_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY postal_code ORDER BY reading_at DESC, requested_at DESC,
                                                               response_id DESC) AS _w
  FROM flat WHERE endpoint = 'current') t WHERE _w = 1
"""

_DAILY = """
SELECT postal_code, CAST(reading_at AS DATE) AS reading_date, COUNT(*) AS readings,
       MIN(temperature) AS min_temperature, MAX(temperature) AS max_temperature,
       AVG(CAST(temperature AS DOUBLE)) AS mean_temperature,
       COALESCE(SUM(rain_1h), 0) AS rain_total, COALESCE(SUM(snow_1h), 0) AS snow_total
FROM merged GROUP BY ALL
"""

DAILY_SUMMARY = _READINGS + _DAILY

CONDITION_FREQUENCY = _READINGS + """,
c AS (SELECT province, CAST(date_trunc('month', reading_at) AS DATE) AS month, weather, COUNT(*) AS readings
      FROM merged GROUP BY ALL)
SELECT *, readings / SUM(readings) OVER (PARTITION BY province, month) AS share FROM c
"""

FORECAST_ACCURACY = _READINGS + """
SELECT CAST(floor((epoch(f.reading_at) - epoch(f.requested_at)) / 3600) AS INT) AS lead_hours, COUNT(*) AS pairs,
       AVG(CAST(f.temperature - m.temperature AS DOUBLE)) AS mean_error,
       AVG(abs(CAST(f.temperature - m.temperature AS DOUBLE))) AS mean_abs_error
FROM flat f JOIN merged m ON f.postal_code = m.postal_code AND f.reading_at = m.reading_at
WHERE f.endpoint = 'forecast' AND f.temperature IS NOT NULL AND m.temperature IS NOT NULL
GROUP BY 1
"""

FORECAST_LATEST_PER_HOUR = _READINGS + """
SELECT postal_code, reading_at AS target_at, requested_at AS issued_at, temperature, weather, response_id FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY postal_code, reading_at ORDER BY requested_at DESC, response_id DESC) AS _w
  FROM flat WHERE endpoint = 'forecast' AND requested_at <= reading_at) t WHERE _w = 1
"""

PROVINCE_DAILY_EXTREMES = _READINGS + """,
daily AS (""" + _DAILY + """),
prov AS (SELECT postal_code, province FROM (
  SELECT postal_code, province, ROW_NUMBER() OVER (PARTITION BY postal_code ORDER BY requested_at DESC,
                                                                                 response_id DESC) AS _w
  FROM weather_responses) t WHERE _w = 1),
d AS (SELECT daily.*, prov.province,
             MAX(max_temperature) OVER (PARTITION BY province, reading_date) AS hi,
             MIN(min_temperature) OVER (PARTITION BY province, reading_date) AS lo
      FROM daily JOIN prov USING (postal_code))
SELECT province, reading_date, 'warmest' AS kind, postal_code, max_temperature AS temperature FROM d
WHERE max_temperature = hi
UNION ALL
SELECT province, reading_date, 'coldest', postal_code, min_temperature FROM d WHERE min_temperature = lo
"""

ROLLING_TEMPERATURE = _READINGS + """
SELECT postal_code, reading_at, temperature,
       CASE WHEN COUNT(*) OVER w = 24 THEN AVG(CAST(temperature AS DOUBLE)) OVER w END AS rolling_mean_24
FROM merged WINDOW w AS (PARTITION BY postal_code ORDER BY reading_at ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
"""

MISSING_HOURS = _READINGS + """,
b AS (SELECT postal_code, MIN(reading_at) AS lo, MAX(reading_at) AS hi FROM merged GROUP BY 1),
h AS (SELECT postal_code, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS missing_at FROM b)
SELECT h.postal_code, h.missing_at FROM h
WHERE NOT EXISTS (SELECT 1 FROM merged m WHERE m.postal_code = h.postal_code AND m.reading_at = h.missing_at)
"""

PRECIPITATION_EPISODES = _READINGS + """,
m AS (SELECT *, (COALESCE(rain_1h, 0) > 0 OR COALESCE(snow_1h, 0) > 0) AS wet,
             LAG(reading_at) OVER (PARTITION BY postal_code ORDER BY reading_at) AS prev_at,
             LAG(COALESCE(rain_1h, 0) > 0 OR COALESCE(snow_1h, 0) > 0)
               OVER (PARTITION BY postal_code ORDER BY reading_at) AS prev_wet
      FROM merged),
s AS (SELECT *, SUM(CASE WHEN wet AND NOT (COALESCE(prev_wet, false)
                                          AND epoch(reading_at) - epoch(prev_at) = 3600) THEN 1 ELSE 0 END)
               OVER (PARTITION BY postal_code ORDER BY reading_at ROWS UNBOUNDED PRECEDING) AS episode
      FROM m)
SELECT postal_code, MIN(reading_at) AS started_at, MAX(reading_at) AS ended_at, CAST(COUNT(*) AS INT) AS hours,
       SUM(COALESCE(rain_1h, 0) + COALESCE(snow_1h, 0)) AS precipitation
FROM s WHERE wet GROUP BY postal_code, episode
"""

API_HEALTH = _PARSED + """
SELECT endpoint, CAST(requested_at AS DATE) AS request_date, COUNT(*) AS calls,
       COUNT(*) FILTER (WHERE reason IS NULL) AS ok,
       COUNT(*) FILTER (WHERE reason = 'no_response') AS no_response,
       COUNT(*) FILTER (WHERE reason = 'http_status') AS http_status,
       COUNT(*) FILTER (WHERE reason = 'no_body') AS no_body,
       COUNT(*) FILTER (WHERE reason = 'bad_json') AS bad_json,
       COUNT(*) FILTER (WHERE reason = 'no_readings') AS no_readings,
       COUNT(*) FILTER (WHERE landed_at > requested_at + INTERVAL 1 HOUR) AS late_landings,
       (COUNT(*) - COUNT(*) FILTER (WHERE reason IS NULL)) / COUNT(*) AS failure_rate
FROM parsed GROUP BY ALL
"""

HOURLY_STREAM_WINDOWS = _READINGS + """
SELECT postal_code, time_bucket(INTERVAL 1 HOUR, reading_at) AS window_start, COUNT(*) AS readings,
       AVG(CAST(temperature AS DOUBLE)) AS mean_temperature, MAX(temperature) AS max_temperature
FROM flat WHERE endpoint = 'current' GROUP BY ALL
"""

STREAM_INGEST = _READINGS + """,
loaded AS (SELECT endpoint, COUNT(*) FILTER (WHERE reason IS NULL) AS responses_loaded,
                  COUNT(*) FILTER (WHERE reason IS NOT NULL) AS responses_rejected FROM parsed GROUP BY 1),
rows_ AS (SELECT endpoint, COUNT(*) AS rows_loaded FROM fits
          WHERE endpoint <> 'forecast' OR reading_at < requested_at + INTERVAL 25 HOUR GROUP BY 1)
SELECT loaded.endpoint, responses_loaded, COALESCE(rows_loaded, 0) AS rows_loaded, responses_rejected
FROM loaded LEFT JOIN rows_ USING (endpoint)
"""

POSTAL_LOCATIONS_VALIDATE = """
WITH rep AS (SELECT postal_code FROM postal_locations GROUP BY 1 HAVING COUNT(*) > 1)
SELECT postal_code, city, province, latitude, longitude, 'bad_postal_code' AS problem FROM postal_locations
WHERE NOT COALESCE(regexp_full_match(postal_code, '[A-Z][0-9][A-Z][0-9][A-Z][0-9]'), false)
UNION ALL SELECT postal_code, city, province, latitude, longitude, 'city_missing' FROM postal_locations
WHERE city IS NULL
UNION ALL SELECT postal_code, city, province, latitude, longitude, 'city_too_long' FROM postal_locations
WHERE length(city) > 30
UNION ALL SELECT postal_code, city, province, latitude, longitude, 'repeated_postal_code' FROM postal_locations
WHERE postal_code IN (SELECT postal_code FROM rep)
"""

OBSERVATION_LAG = _READINGS + """
SELECT CAST(requested_at AS DATE) AS request_date, COUNT(*) AS responses,
       AVG(CAST(floor(epoch(requested_at)) - epoch(reading_at) AS DOUBLE)) AS mean_lag_seconds,
       MAX(CAST(floor(epoch(requested_at)) - epoch(reading_at) AS BIGINT)) AS max_lag_seconds,
       COUNT(*) FILTER (WHERE floor(epoch(requested_at)) - epoch(reading_at) > 3600) AS stale
FROM flat WHERE endpoint = 'current' GROUP BY 1
"""

# Compares every location with every source of a day.
NEAREST_OBSERVATION = _READINGS + ", daily AS (" + _DAILY + """),
places AS (SELECT postal_code, arg_max(struct_pack(latitude, longitude), struct_pack(requested_at, response_id)) AS at
           FROM weather_responses GROUP BY postal_code),
locations AS (SELECT DISTINCT postal_code, latitude, longitude FROM postal_locations),
met AS (
  SELECT l.postal_code, l.latitude, l.longitude, d.reading_date, d.postal_code AS source_postal_code,
    2 * 6371.0 * asin(sqrt(least(1.0, pow(sin((radians(l.latitude::DOUBLE) - radians(p.at.latitude::DOUBLE)) / 2), 2)
      + cos(radians(l.latitude::DOUBLE)) * cos(radians(p.at.latitude::DOUBLE))
      * pow(sin((radians(l.longitude::DOUBLE) - radians(p.at.longitude::DOUBLE)) / 2), 2)))) AS distance_km,
    d.min_temperature, d.max_temperature, d.mean_temperature, d.rain_total, d.snow_total
  FROM locations l CROSS JOIN daily d JOIN places p ON p.postal_code = d.postal_code)
SELECT * FROM met
QUALIFY row_number() OVER (PARTITION BY postal_code, latitude, longitude, reading_date
                           ORDER BY distance_km, source_postal_code <> postal_code, source_postal_code) = 1
"""
