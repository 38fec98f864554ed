"""Reference SQL (DuckDB) for the snapshot history and the monthly questions.

Each constant states what the matching DataFrame job returns, over views
named like the input tables. The tests run both and compare.
"""

# Stored snapshot lines typed and cleaned; the base of every question below.
CLEAN_SNAPSHOT_ROWS_SQL = r"""
SELECT file_path, line_no,
  TRY_CAST(regexp_extract(file_path, '(?:^|/)Flights/([^/]+)/([^/]+)/([^/]+)/([^/]+)/[^/]+$', 2) AS INTEGER) AS year,
  NULLIF(regexp_extract(file_path, '(?:^|/)Flights/([^/]+)/([^/]+)/([^/]+)/([^/]+)/[^/]+$', 3), '') AS month_name,
  TRY_CAST(regexp_extract(file_path, '(?:^|/)Flights/([^/]+)/([^/]+)/([^/]+)/([^/]+)/[^/]+$', 4) AS INTEGER) AS day,
  "ZoneName" AS zone_name,
  flightid AS flight_id,
  CASE WHEN regexp_full_match(on_ground, '[+-]?[0-9]+') THEN TRY_CAST(on_ground AS INTEGER) END AS on_ground,
  CASE WHEN regexp_full_match("time", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN TRY_STRPTIME("time", '%Y-%m-%d %H:%M:%S') END AS observed_at,
  CASE WHEN airlines NOT IN ('', 'nan', 'NaN', 'None', 'N/A', 'NA', 'NULL', 'null') THEN airlines END AS airline,
  CASE WHEN model NOT IN ('', 'nan', 'NaN', 'None', 'N/A', 'NA', 'NULL', 'null') THEN model END AS model,
  CASE WHEN model NOT IN ('', 'nan', 'NaN', 'None', 'N/A', 'NA', 'NULL', 'null')
       THEN CASE WHEN strpos(model, ' ') > 0 THEN substr(model, 1, strpos(model, ' ') - 1) ELSE model END END AS manufacturer,
  CASE WHEN TRY_CAST(distance AS DOUBLE) IS NULL
         OR CAST(TRY_CAST(distance AS DOUBLE) AS VARCHAR) IN ('nan', '-nan') THEN 0.0
       ELSE TRY_CAST(distance AS DOUBLE) END AS distance_km,
  CASE WHEN regexp_full_match(depart, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN TRY_STRPTIME(depart, '%Y-%m-%d %H:%M:%S') END AS departed_at,
  CASE WHEN regexp_full_match(arrival, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN TRY_STRPTIME(arrival, '%Y-%m-%d %H:%M:%S') END AS arrived_at,
  CASE WHEN origin_continent IN ('North America', 'South America') THEN 'America'
       WHEN origin_continent NOT IN ('', 'nan', 'NaN', 'None', 'N/A', 'NA', 'NULL', 'null') THEN origin_continent END
    AS origin_continent,
  CASE WHEN destination_continent IN ('North America', 'South America') THEN 'America'
       WHEN destination_continent NOT IN ('', 'nan', 'NaN', 'None', 'N/A', 'NA', 'NULL', 'null') THEN destination_continent END
    AS destination_continent
FROM snapshot_rows
"""

_WITH_CLEAN = f"WITH clean AS ({CLEAN_SNAPSHOT_ROWS_SQL})\n"

AIRBORNE_BY_AIRLINE_SQL = _WITH_CLEAN + """
SELECT airline, COUNT(*) AS n FROM clean
WHERE on_ground = 0 AND airline IS NOT NULL GROUP BY airline
"""

TOP_AIRLINE_SQL = _WITH_CLEAN + """
SELECT airline, COUNT(*) AS n FROM clean
WHERE on_ground = 0 AND airline IS NOT NULL GROUP BY airline
ORDER BY n DESC, airline ASC LIMIT 1
"""

AIRBORNE_BY_AIRLINE_LATEST_SQL = _WITH_CLEAN + """
, ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY flight_id
      ORDER BY observed_at DESC, file_path DESC, line_no DESC) AS r
  FROM clean WHERE observed_at IS NOT NULL)
SELECT airline, COUNT(*) AS n FROM ranked
WHERE r = 1 AND on_ground = 0 AND airline IS NOT NULL GROUP BY airline
"""

REGIONAL_BY_AIRLINE_SQL = _WITH_CLEAN + """
SELECT origin_continent AS continent, airline, COUNT(airline) AS n FROM clean
WHERE origin_continent IS NOT NULL AND origin_continent = destination_continent
GROUP BY origin_continent, airline
"""

TOP_REGIONAL_AIRLINE_SQL = _WITH_CLEAN + """
, counts AS (
  SELECT origin_continent AS continent, airline, COUNT(airline) AS n FROM clean
  WHERE origin_continent IS NOT NULL AND origin_continent = destination_continent
  GROUP BY origin_continent, airline)
SELECT continent, airline, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, RANK() OVER (PARTITION BY continent ORDER BY n DESC) AS rank FROM counts)
WHERE rank = 1
"""

TOP_REGIONAL_AIRLINE_AIRBORNE_SQL = _WITH_CLEAN + """
, counts AS (
  SELECT origin_continent AS continent, airline, COUNT(airline) AS n FROM clean
  WHERE on_ground = 0 AND origin_continent IS NOT NULL AND origin_continent = destination_continent
  GROUP BY origin_continent, airline)
SELECT continent, airline, n, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, RANK() OVER (PARTITION BY continent ORDER BY n DESC) AS rank FROM counts)
WHERE rank = 1
"""

TIME_GAP_COUNTS_SQL = _WITH_CLEAN + """
SELECT CAST(epoch(departed_at) - epoch(arrived_at) AS BIGINT) AS gap_s, COUNT(*) AS n
FROM clean WHERE on_ground = 0 GROUP BY 1
"""

LONGEST_FLIGHT_SQL = _WITH_CLEAN + """
SELECT flight_id, CAST(epoch(arrived_at) - epoch(departed_at) AS BIGINT) AS duration_s FROM clean
WHERE on_ground = 0 AND departed_at IS NOT NULL AND arrived_at IS NOT NULL
ORDER BY duration_s DESC, flight_id ASC LIMIT 1
"""

LONGEST_FLIGHT_BY_DISTANCE_SQL = _WITH_CLEAN + """
SELECT flight_id, distance_km FROM clean
WHERE on_ground = 0 AND distance_km > 0
ORDER BY distance_km DESC, flight_id ASC LIMIT 1
"""

MEAN_DISTANCE_BY_ORIGIN_SQL = _WITH_CLEAN + """
SELECT origin_continent AS continent, AVG(distance_km) AS mean_km, COUNT(*) AS n
FROM clean WHERE distance_km <> 0 GROUP BY 1
"""

MEAN_DISTANCE_BY_DESTINATION_SQL = _WITH_CLEAN + """
SELECT destination_continent AS continent, AVG(distance_km) AS mean_km, COUNT(*) AS n
FROM clean WHERE distance_km <> 0 GROUP BY 1
"""

FLIGHTS_BY_MANUFACTURER_SQL = _WITH_CLEAN + """
SELECT manufacturer, COUNT(*) AS n FROM clean WHERE manufacturer IS NOT NULL GROUP BY 1
"""

TOP_MANUFACTURER_SQL = _WITH_CLEAN + """
SELECT manufacturer, COUNT(*) AS n FROM clean WHERE manufacturer IS NOT NULL
GROUP BY 1 ORDER BY n DESC, manufacturer ASC LIMIT 1
"""

TOP_MANUFACTURER_AIRBORNE_SQL = _WITH_CLEAN + """
SELECT manufacturer, COUNT(*) AS n FROM clean WHERE manufacturer IS NOT NULL AND on_ground = 0
GROUP BY 1 ORDER BY n DESC, manufacturer ASC LIMIT 1
"""

COLUMN_MAXIMA_SQL = _WITH_CLEAN + """
, a AS (SELECT airline, COUNT(*) AS n FROM clean WHERE on_ground = 0 AND airline IS NOT NULL GROUP BY 1),
  m AS (SELECT manufacturer, COUNT(*) AS n FROM clean WHERE manufacturer IS NOT NULL GROUP BY 1)
SELECT 'airline' AS source, MAX(airline) AS max_name, MAX(n) AS max_n FROM a
UNION ALL
SELECT 'manufacturer', MAX(manufacturer), MAX(n) FROM m
"""

CONTINENT_FLOW_MATRIX_SQL = _WITH_CLEAN + """
SELECT origin_continent, destination_continent, COUNT(*) AS n,
  COUNT(*) FILTER (WHERE on_ground = 0) AS n_airborne,
  COALESCE(origin_continent IS NOT NULL AND origin_continent = destination_continent, FALSE) AS regional
FROM clean GROUP BY 1, 2
"""

MONTHLY_TOP_AIRLINE_TREND_SQL = _WITH_CLEAN + """
, months AS (
  SELECT year, month_name, COUNT(*) FILTER (WHERE on_ground = 0 AND airline IS NOT NULL) AS n_airborne
  FROM clean GROUP BY 1, 2),
  counts AS (
  SELECT year, month_name, airline, COUNT(*) AS n FROM clean
  WHERE on_ground = 0 AND airline IS NOT NULL GROUP BY 1, 2, 3),
  best AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year, month_name ORDER BY n DESC, airline ASC) AS r FROM counts)
SELECT m.year, m.month_name, b.airline, b.n, m.n_airborne
FROM months m LEFT JOIN best b
  ON b.r = 1 AND b.year IS NOT DISTINCT FROM m.year AND b.month_name IS NOT DISTINCT FROM m.month_name
"""

# The six kinds of monthly answer for every month of the history.
# Every month's answers over the rows of a view named clean.
MONTHLY_ANSWERS_SQL = """
, airline AS (
  SELECT year, month_name, airline, COUNT(*) AS n FROM clean
  WHERE on_ground = 0 AND airline IS NOT NULL GROUP BY ALL),
  regional AS (
  SELECT year, month_name, origin_continent AS continent, airline, COUNT(airline) AS n FROM clean
  WHERE origin_continent IS NOT NULL AND origin_continent = destination_continent GROUP BY ALL),
  journeys AS (
  SELECT year, month_name, flight_id, epoch(arrived_at) - epoch(departed_at) AS duration_s FROM clean
  WHERE on_ground = 0 AND departed_at IS NOT NULL AND arrived_at IS NOT NULL),
  maker AS (
  SELECT year, month_name, manufacturer, COUNT(*) AS n FROM clean
  WHERE manufacturer IS NOT NULL GROUP BY ALL)
SELECT year, month_name, 'top_airline' AS question, NULL AS group_key, airline AS name, CAST(n AS DOUBLE) AS value
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY year, month_name ORDER BY n DESC, airline) AS r FROM airline) WHERE r = 1
UNION ALL
SELECT year, month_name, 'top_regional_airline', continent, airline, CAST(n AS DOUBLE)
FROM (SELECT *, RANK() OVER (PARTITION BY year, month_name, continent ORDER BY n DESC) AS r FROM regional) WHERE r = 1
UNION ALL
SELECT year, month_name, 'longest_flight', NULL, flight_id, CAST(duration_s AS DOUBLE)
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY year, month_name ORDER BY duration_s DESC, flight_id) AS r FROM journeys)
WHERE r = 1
UNION ALL
SELECT year, month_name, 'mean_distance_origin', origin_continent, NULL, AVG(distance_km)
FROM clean WHERE distance_km <> 0 GROUP BY year, month_name, origin_continent
UNION ALL
SELECT year, month_name, 'mean_distance_destination', destination_continent, NULL, AVG(distance_km)
FROM clean WHERE distance_km <> 0 GROUP BY year, month_name, destination_continent
UNION ALL
SELECT year, month_name, 'top_manufacturer', NULL, manufacturer, CAST(n AS DOUBLE)
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY year, month_name ORDER BY n DESC, manufacturer) AS r FROM maker)
WHERE r = 1
"""

BACKFILL_REPORTS_SQL = _WITH_CLEAN + MONTHLY_ANSWERS_SQL

_LATEST_MONTH = """
, latest AS (
  SELECT year, month_name FROM clean
  WHERE year IS NOT NULL AND TRY_STRPTIME(month_name, '%B') IS NOT NULL
  ORDER BY year DESC, month(TRY_STRPTIME(month_name, '%B')) DESC LIMIT 1)"""

# The most recent month named by the snapshot folders.
SCAN_MONTH_SQL = _WITH_CLEAN + _LATEST_MONTH + """
SELECT c.* FROM clean c JOIN latest l USING (year, month_name)
"""

MONTHLY_REPORT_SQL = f"""
WITH answers AS ({BACKFILL_REPORTS_SQL}),
clean AS ({CLEAN_SNAPSHOT_ROWS_SQL}){_LATEST_MONTH}
SELECT question, group_key, name, value FROM answers a JOIN latest l USING (year, month_name)
"""

FILTER_AIRBORNE_SQL = _WITH_CLEAN + "\nSELECT * FROM clean WHERE on_ground = 0"

FILTER_KNOWN_SQL = _WITH_CLEAN + "\nSELECT * FROM clean WHERE airline IS NOT NULL"

FILTER_REGIONAL_SQL = _WITH_CLEAN + """
SELECT * FROM clean WHERE origin_continent IS NOT NULL AND origin_continent = destination_continent
"""

FILTER_MEASURED_SQL = _WITH_CLEAN + "\nSELECT * FROM clean WHERE distance_km <> 0"

TIME_GAP_SQL = _WITH_CLEAN + """
SELECT file_path, line_no, flight_id, CAST(epoch(departed_at) - epoch(arrived_at) AS BIGINT) AS gap_s FROM clean
"""

MANUFACTURER_FROM_MODEL_SQL = _WITH_CLEAN + "\nSELECT file_path, line_no, model, manufacturer FROM clean"

MERGE_AMERICAS_SQL = _WITH_CLEAN + "\nSELECT file_path, line_no, origin_continent, destination_continent FROM clean"

FILL_NUMERIC_SQL = _WITH_CLEAN + "\nSELECT file_path, line_no, distance_km FROM clean"

PARSE_TIMESTAMPS_SQL = _WITH_CLEAN + "\nSELECT file_path, line_no, observed_at, departed_at, arrived_at FROM clean"
