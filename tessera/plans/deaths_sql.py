"""Reference SQL for the death-register jobs, in DuckDB's dialect."""

_RECORDS = """
WITH pages AS (
  SELECT page_id, fetched_at, status, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS doc
  FROM death_register_pages),
good AS (
  SELECT page_id, fetched_at, doc FROM pages
  WHERE status = 200 AND doc IS NOT NULL
    AND json_extract(doc, '$.success')::VARCHAR = 'true'
    AND json_type(json_extract(doc, '$.result.records')) = 'ARRAY'),
rec AS (
  SELECT page_id, fetched_at, unnest(from_json(json_extract(doc, '$.result.records'), '["JSON"]')) AS r FROM good),
typed AS (
  SELECT CAST(json_extract(r, '$._id') AS BIGINT) AS record_id,
         CAST(json_extract_string(r, '$."Year/Année"') AS INT) AS year,
         split_part(json_extract_string(r, '$."Month/Mois"'), '/', 1) AS month_label,
         json_extract_string(r, '$."Month/Mois"') AS month_name,
         json_extract_string(r, '$."Location/Lieu"') AS location,
         CAST(json_extract_string(r, '$."Totals / Totaux"') AS BIGINT) AS total,
         fetched_at, page_id
  FROM rec),
records AS (
  SELECT record_id, year, month_label, month_name, location, total FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY record_id ORDER BY fetched_at DESC, page_id DESC) AS rn FROM typed) t
  WHERE rn = 1)
"""

RECORDS_FLATTEN = _RECORDS + "SELECT * FROM records"

_MONTH = """CAST(list_position(['january','february','march','april','may','june','july','august','september',
  'october','november','december'], lower(trim(month_label))) AS INT)"""

YEARLY_SUMMARY = _RECORDS + """,
y AS (SELECT year, CAST(SUM(COALESCE(total, 0)) AS BIGINT) AS total FROM records GROUP BY year),
m AS (SELECT year, month_label, SUM(COALESCE(total, 0)) AS t FROM records GROUP BY ALL),
peak AS (SELECT year, arg_min(month_label, (-t, month_label)) AS month_label, MAX(t) AS t FROM m GROUP BY year),
roll AS (
  SELECT year, CASE WHEN COUNT(*) OVER w = 5 THEN AVG(CAST(total AS DOUBLE)) OVER w END AS mean5
  FROM y WHERE year > 1944
  WINDOW w AS (ORDER BY year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW))
SELECT y.year, y.total, CAST(round_even(roll.mean5, 2) AS DECIMAL(10,2)) AS five_year_rolling_average,
       CAST(SUM(y.total) OVER (ORDER BY y.year) AS BIGINT) AS total_deaths_since_1940,
       peak.month_label AS month_with_most_deaths, CAST(peak.t AS BIGINT) AS number_of_deaths_in_month
FROM y LEFT JOIN roll USING (year) LEFT JOIN peak USING (year)
"""

MONTHLY_TOTALS = _RECORDS + f"""
SELECT year, {_MONTH} AS month, CAST(SUM(COALESCE(total, 0)) AS BIGINT) AS total, COUNT(*) AS records,
       COUNT(DISTINCT location) AS locations
FROM records GROUP BY ALL
"""

LOCATION_YEARLY_SHARE = _RECORDS + """,
per AS (SELECT location, year, CAST(SUM(COALESCE(total, 0)) AS BIGINT) AS total FROM records GROUP BY ALL)
SELECT location, year, total, CAST(SUM(total) OVER (PARTITION BY year) AS BIGINT) AS year_total,
       CASE WHEN SUM(total) OVER (PARTITION BY year) <> 0 THEN total / SUM(total) OVER (PARTITION BY year) END AS share
FROM per
"""

MISSING_PERIODS = _RECORDS + f""",
locs AS (SELECT DISTINCT location FROM records),
grid AS (SELECT location, CAST(y AS INT) AS year, CAST(m AS INT) AS month
         FROM locs, range(1940, 2026) t(y), range(1, 13) u(m)),
present AS (SELECT DISTINCT location, year, {_MONTH} AS month FROM records)
SELECT g.location, g.year, g.month FROM grid g
WHERE NOT EXISTS (SELECT 1 FROM present p WHERE p.location IS NOT DISTINCT FROM g.location
                  AND p.year = g.year AND p.month = g.month)
"""

MONTH_SEASONALITY = _RECORDS + f""",
per AS (SELECT year, {_MONTH} AS month, SUM(COALESCE(total, 0)) AS t FROM records
        WHERE {_MONTH} IS NOT NULL GROUP BY ALL),
months AS (SELECT month, COUNT(*) AS years, AVG(CAST(t AS DOUBLE)) AS mean_total FROM per GROUP BY month)
SELECT *, CAST(RANK() OVER (ORDER BY mean_total DESC) AS INT) AS month_rank FROM months
"""

YEAR_OVER_YEAR = _RECORDS + """,
y AS (SELECT year, CAST(SUM(COALESCE(total, 0)) AS BIGINT) AS total FROM records GROUP BY year),
l AS (SELECT year, total, LAG(year) OVER (ORDER BY year) AS previous_year,
             LAG(total) OVER (ORDER BY year) AS previous_total FROM y)
SELECT year, total, CAST(previous_year AS INT) AS previous_year, previous_total,
       total - previous_total AS change,
       CASE WHEN previous_total <> 0 THEN 100.0 * (total - previous_total) / previous_total END AS change_pct
FROM l
"""
