"""Reference SQL (DuckDB) for the jobs over landed position records and dimensions.

The shared definitions mirror the library's operators one to one: valid
records, latest detail document, airline directory, airport lookup and the
enriched observations. Timestamps are naive UTC.
"""

from contrail.operators.history_sql import CLEAN_SNAPSHOT_ROWS_SQL, MONTHLY_ANSWERS_SQL

VALID_SQL = """
valid AS (
  SELECT * FROM positions
  WHERE id <> '' AND "time" IS NOT NULL AND on_ground IN (0, 1)
    AND latitude BETWEEN -90 AND 90 AND CAST(latitude AS VARCHAR) NOT IN ('nan', '-nan')
    AND longitude BETWEEN -180 AND 180 AND CAST(longitude AS VARCHAR) NOT IN ('nan', '-nan')),
scanned AS (
  SELECT DISTINCT seq, run_id, id AS flight_id, make_timestamp("time" * 1000000) AS observed_at, on_ground,
    airline_icao, origin_airport_iata, destination_airport_iata, latitude, longitude,
    landed_at AT TIME ZONE 'UTC' AS landed_at
  FROM valid)"""

DETAILS_SQL = """
docs AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, flight_id
        ORDER BY fetched_at DESC, payload DESC NULLS LAST) AS r
    FROM flight_details) WHERE r = 1),
parsed_docs AS (
  SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM docs),
details AS (
  SELECT run_id, flight_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
    COALESCE(json_type(doc) = 'OBJECT', FALSE) AS payload_ok,
    CASE WHEN json_type(doc, '$.time.real.departure') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(doc, '$.time.real.departure') AS BIGINT) END AS departure_epoch,
    CASE WHEN json_type(doc, '$.time.real.arrival') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(doc, '$.time.real.arrival') AS BIGINT) END AS arrival_epoch,
    CASE WHEN json_type(doc, '$.time.scheduled.departure') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(doc, '$.time.scheduled.departure') AS BIGINT) END AS sched_departure_epoch,
    CASE WHEN json_type(doc, '$.time.scheduled.arrival') IN ('BIGINT', 'UBIGINT')
         THEN CAST(json_extract(doc, '$.time.scheduled.arrival') AS BIGINT) END AS sched_arrival_epoch,
    CASE WHEN json_type(doc, '$.aircraft.model.text') = 'VARCHAR'
         THEN json_extract_string(doc, '$.aircraft.model.text') END AS model_text,
    CASE WHEN json_type(doc, '$.aircraft.model.code') = 'VARCHAR'
         THEN json_extract_string(doc, '$.aircraft.model.code') END AS model_code,
    CASE WHEN json_type(doc, '$.aircraft.registration') = 'VARCHAR'
         THEN json_extract_string(doc, '$.aircraft.registration') END AS registration
  FROM parsed_docs)"""

DIRECTORY_SQL = """
directory AS (
  SELECT seq, "Name", "Code", "ICAO" FROM airlines
  UNION ALL SELECT (SELECT COALESCE(MAX(seq), -1) FROM airlines) + 1, 'N/A', 'N/A', 'N/A'
  UNION ALL SELECT (SELECT COALESCE(MAX(seq), -1) FROM airlines) + 2, 'N/A', 'N/A', '[]'),
names AS (
  SELECT "ICAO" AS icao, arg_min("Name", seq) AS name, MIN(seq) AS seq FROM directory
  WHERE "ICAO" <> '' GROUP BY 1)"""

AIRPORTS_SQL = """
flat_airports AS (
  SELECT iata, name, latitude, longitude,
    airport.pluginData.details."position".country."name" AS country_name,
    airport.pluginData.details."position".country.code AS country_code,
    airport.pluginData.details.timezone."offset" AS tz_offset_s
  FROM airports),
airport_continents AS (
  SELECT a.iata, a.country_name, c.alpha2, c.continent_code, k.continent_name
  FROM flat_airports a
  LEFT JOIN countries c ON c.country_name = a.country_name
  LEFT JOIN continents k ON k.continent_code = c.continent_code),
lookup AS (
  SELECT a.iata, k.continent_name, a.latitude, a.longitude
  FROM flat_airports a JOIN airport_continents k USING (iata) WHERE a.iata <> '')"""

POLLED_ZONES_SQL = """
polled AS (
  SELECT zone_name, south, north, west, east FROM zones
  WHERE zone_name IN ('northamerica', 'europe', 'southamerica', 'oceania', 'asia', 'africa',
                      'atlantic', 'maldives', 'northatlantic'))"""


def _km(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    return (
        f"CASE WHEN {lat1} IS NOT NULL AND {lon1} IS NOT NULL AND {lat2} IS NOT NULL AND {lon2} IS NOT NULL "
        f"THEN 2 * 6371.0 * asin(sqrt(least(pow(sin(radians({lat2} - {lat1}) / 2), 2) + "
        f"cos(radians({lat1})) * cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2), 1.0))) END"
    )


ROUTES_SQL = f"""
routed AS (
  SELECT s.*, o.continent_name AS origin_continent, d.continent_name AS destination_continent,
    o.latitude AS origin_latitude, o.longitude AS origin_longitude,
    d.latitude AS destination_latitude, d.longitude AS destination_longitude,
    {_km('s.latitude', 's.longitude', 'o.latitude', 'o.longitude')} AS km_to_origin,
    {_km('s.latitude', 's.longitude', 'd.latitude', 'd.longitude')} AS km_to_destination
  FROM scanned s
  LEFT JOIN lookup o ON o.iata = s.origin_airport_iata
  LEFT JOIN lookup d ON d.iata = s.destination_airport_iata)"""

OBSERVATIONS_SQL = f"""
first_records AS (
  SELECT * EXCLUDE (r) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, flight_id ORDER BY seq) AS r FROM scanned) WHERE r = 1),
enriched AS (
  SELECT f.*, n.name AS airline,
    make_timestamp(d.departure_epoch * 1000000) AS departed_at,
    make_timestamp(d.arrival_epoch * 1000000) AS arrived_at,
    NULLIF(d.model_text, '') AS model,
    o.continent_name AS origin_continent, t.continent_name AS destination_continent,
    {_km('f.latitude', 'f.longitude', 'o.latitude', 'o.longitude')}
      + {_km('f.latitude', 'f.longitude', 't.latitude', 't.longitude')} AS distance_km
  FROM first_records f
  LEFT JOIN details d ON d.run_id = f.run_id AND d.flight_id = f.flight_id
  LEFT JOIN names n ON n.icao = f.airline_icao
  LEFT JOIN lookup o ON o.iata = f.origin_airport_iata
  LEFT JOIN lookup t ON t.iata = f.destination_airport_iata),
located AS (
  SELECT e.*, z.zone_name FROM enriched e
  JOIN polled z ON e.latitude BETWEEN z.south AND z.north AND e.longitude BETWEEN z.west AND z.east),
observations AS (
  SELECT run_id, seq, zone_name, flight_id, on_ground, observed_at, airline, model, distance_km,
    departed_at, arrived_at, origin_continent, destination_continent,
    arg_min(observed_at, seq) OVER (PARTITION BY run_id, zone_name) AS snapshot_at
  FROM located)"""

LANDED_CTES = "WITH " + ",".join(
    [VALID_SQL, DETAILS_SQL, DIRECTORY_SQL, AIRPORTS_SQL, POLLED_ZONES_SQL, ROUTES_SQL, OBSERVATIONS_SQL]
)

ZONE_CATALOG_SQL = LANDED_CTES + "\nSELECT * FROM polled"

SCAN_POSITIONS_SQL = LANDED_CTES + "\nSELECT * FROM scanned"

SCAN_DETAILS_SQL = LANDED_CTES + "\nSELECT * FROM details"

SCAN_AIRLINES_SQL = LANDED_CTES + """
SELECT "ICAO" AS icao, arg_min("Name", seq) AS name, MIN(seq) AS seq FROM airlines WHERE "ICAO" <> '' GROUP BY 1
"""

AIRLINE_PLACEHOLDERS_SQL = LANDED_CTES + "\nSELECT * FROM directory"

SCAN_AIRPORTS_SQL = LANDED_CTES + "\nSELECT * FROM flat_airports"

COUNTRY_CONTINENT_SQL = LANDED_CTES + "\nSELECT * FROM airport_continents"

ASSIGN_ZONES_SQL = LANDED_CTES + """
SELECT s.seq, z.zone_name, s.run_id, s.flight_id, s.latitude, s.longitude FROM scanned s
JOIN polled z ON s.latitude BETWEEN z.south AND z.north AND s.longitude BETWEEN z.west AND z.east
"""

JOIN_DETAILS_SQL = LANDED_CTES + """
SELECT s.seq, s.run_id, s.flight_id, d.run_id IS NOT NULL AS has_details,
  make_timestamp(d.departure_epoch * 1000000) AS departed_at,
  make_timestamp(d.arrival_epoch * 1000000) AS arrived_at,
  NULLIF(d.model_text, '') AS model
FROM scanned s LEFT JOIN details d ON d.run_id = s.run_id AND d.flight_id = s.flight_id
"""

JOIN_AIRLINE_SQL = LANDED_CTES + """
SELECT s.seq, s.airline_icao, n.name AS airline FROM scanned s LEFT JOIN names n ON n.icao = s.airline_icao
"""

JOIN_ROUTE_CONTINENTS_SQL = LANDED_CTES + """
SELECT seq, origin_airport_iata, destination_airport_iata, origin_continent, destination_continent FROM routed
"""

JOIN_ROUTE_LOCATIONS_SQL = LANDED_CTES + """
SELECT seq, origin_latitude, origin_longitude, destination_latitude, destination_longitude FROM routed
"""

ROUTE_DISTANCE_SQL = LANDED_CTES + """
SELECT seq, km_to_origin, km_to_destination, km_to_origin + km_to_destination AS distance_km FROM routed
"""

BUILD_OBSERVATIONS_SQL = LANDED_CTES + "\nSELECT * FROM observations"

SNAPSHOT_TIME_SQL = LANDED_CTES + """
, snaps AS (
  SELECT run_id, zone_name, arg_min(observed_at, seq) AS snapshot_at, COUNT(*) AS n_rows
  FROM observations GROUP BY 1, 2)
SELECT run_id, zone_name, snapshot_at, n_rows,
  CAST(year(snapshot_at) AS INTEGER) AS year, monthname(snapshot_at) AS month_name,
  CAST(day(snapshot_at) AS INTEGER) AS day,
  strftime(snapshot_at, '%Y%m%d') AS ymd, strftime(snapshot_at, '%Y%m%d%H%M') AS stamp,
  'flights' || strftime(snapshot_at, '%Y%m%d') || CAST(hour(snapshot_at) AS VARCHAR)
    || CAST(minute(snapshot_at) AS VARCHAR) || '.csv' AS legacy_file
FROM snaps
"""

CAP_PER_ZONE_SQL = LANDED_CTES + """
SELECT seq, zone_name, run_id, flight_id, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY run_id, zone_name ORDER BY seq) AS rank FROM observations)
WHERE rank <= 10
"""

ZONE_OVERLAP_FLIGHTS_SQL = LANDED_CTES + """
SELECT a.zone_name AS zone_a, b.zone_name AS zone_b, COUNT(DISTINCT a.seq) AS n_records,
  COUNT(DISTINCT a.flight_id) AS n_flights
FROM observations a JOIN observations b ON a.seq = b.seq AND a.zone_name < b.zone_name
GROUP BY 1, 2
"""

ZONE_RUN_STATUS_SQL = LANDED_CTES + """
, runs AS (SELECT run_id FROM positions UNION SELECT run_id FROM fetch_errors),
  grid AS (SELECT r.run_id, z.zone_name FROM runs r, polled z),
  stored AS (SELECT run_id, zone_name, COUNT(*) AS n FROM observations GROUP BY 1, 2),
  failed AS (SELECT run_id, zone_name, COUNT(*) AS n FROM fetch_errors GROUP BY 1, 2)
SELECT g.run_id, g.zone_name,
  CASE WHEN COALESCE(f.n, 0) > 0 THEN 'failed' WHEN COALESCE(s.n, 0) > 0 THEN 'ok' ELSE 'empty' END AS status,
  COALESCE(s.n, 0) AS n_records, COALESCE(f.n, 0) AS n_errors
FROM grid g
LEFT JOIN stored s ON s.run_id = g.run_id AND s.zone_name = g.zone_name
LEFT JOIN failed f ON f.run_id = g.run_id AND f.zone_name = g.zone_name
"""

ZONE_DAILY_STATUS_SUMMARY_SQL = f"""
WITH status AS ({ZONE_RUN_STATUS_SQL})
SELECT zone_name, CAST(strptime(regexp_extract(run_id, '_(\\d{{8}})T', 1), '%Y%m%d') AS DATE) AS day,
  COUNT(*) AS n_runs, COUNT(*) FILTER (WHERE status = 'ok') AS n_ok,
  COUNT(*) FILTER (WHERE status = 'empty') AS n_empty, COUNT(*) FILTER (WHERE status = 'failed') AS n_failed
FROM status GROUP BY 1, 2
"""

LATEST_FLIGHT_STATE_SQL = LANDED_CTES + """
SELECT flight_id, seq, run_id, observed_at, zone_name, on_ground, airline, model, departed_at, arrived_at,
  distance_km, n_records FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY flight_id ORDER BY observed_at DESC, seq DESC, zone_name ASC) AS r,
    COUNT(DISTINCT seq) OVER (PARTITION BY flight_id) AS n_records
  FROM observations) WHERE r = 1
"""

ZONE_HOURLY_TRAFFIC_SQL = LANDED_CTES + """
SELECT zone_name, date_trunc('hour', observed_at) AS hour_start, COUNT(*) AS n_records,
  COUNT(DISTINCT flight_id) AS n_flights, COUNT(*) FILTER (WHERE on_ground = 0) AS n_airborne
FROM observations GROUP BY 1, 2
"""

AIRLINE_DAILY_ACTIVITY_SQL = LANDED_CTES + """
SELECT airline, CAST(observed_at AS DATE) AS day, COUNT(DISTINCT flight_id) AS n_flights,
  COUNT(DISTINCT seq) AS n_records
FROM observations WHERE airline IS NOT NULL GROUP BY 1, 2
"""

QUARANTINE_SUMMARY_SQL = """
WITH r AS (
  SELECT seq, CASE
    WHEN id IS NULL OR id = '' THEN 'blank_id'
    WHEN "time" IS NULL THEN 'missing_time'
    WHEN on_ground IS NULL OR on_ground NOT IN (0, 1) THEN 'bad_on_ground'
    WHEN latitude IS NULL OR CAST(latitude AS VARCHAR) IN ('nan', '-nan') OR latitude < -90 OR latitude > 90 THEN 'bad_latitude'
    WHEN longitude IS NULL OR CAST(longitude AS VARCHAR) IN ('nan', '-nan') OR longitude < -180 OR longitude > 180 THEN 'bad_longitude'
  END AS reason FROM positions)
SELECT reason, COUNT(DISTINCT seq) AS n_records, COUNT(*) AS n_rows FROM r WHERE reason IS NOT NULL GROUP BY 1
"""

LATE_LANDING_REPORT_SQL = """
WITH recs AS (SELECT DISTINCT seq, run_id, "time", landed_at AT TIME ZONE 'UTC' AS landed FROM positions)
SELECT run_id, COUNT(*) AS n_records, COUNT("time") AS n_timed,
  COUNT(*) FILTER (WHERE "time" IS NOT NULL AND epoch(landed) - "time" > 3600) AS n_late,
  COUNT(*) FILTER (WHERE "time" IS NOT NULL
    AND date_trunc('month', make_timestamp("time" * 1000000)) <> date_trunc('month', landed)) AS n_other_month,
  MAX(CAST(epoch(landed) AS BIGINT) - "time") AS max_delay_s
FROM recs GROUP BY 1
"""

FETCH_ERROR_SUMMARY_SQL = """
SELECT zone_name, CAST(occurred_at AT TIME ZONE 'UTC' AS DATE) AS day, COUNT(*) AS n_errors,
  COUNT(DISTINCT run_id) AS n_runs, MIN(occurred_at AT TIME ZONE 'UTC') AS first_at,
  MAX(occurred_at AT TIME ZONE 'UTC') AS last_at
FROM fetch_errors GROUP BY 1, 2
"""

UNMATCHED_CODES_SQL = LANDED_CTES + """
, codes AS (
  SELECT 'airline' AS kind, airline_icao AS code, seq, id FROM valid
  WHERE airline_icao <> '' AND airline_icao NOT IN (SELECT "ICAO" FROM directory WHERE "ICAO" IS NOT NULL)
  UNION ALL
  SELECT 'airport', origin_airport_iata, seq, id FROM valid
  WHERE origin_airport_iata <> '' AND origin_airport_iata NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL)
  UNION ALL
  SELECT 'airport', destination_airport_iata, seq, id FROM valid
  WHERE destination_airport_iata <> ''
    AND destination_airport_iata NOT IN (SELECT iata FROM airports WHERE iata IS NOT NULL))
SELECT kind, code, COUNT(DISTINCT seq) AS n_records, COUNT(DISTINCT id) AS n_flights FROM codes GROUP BY 1, 2
"""

ROUTE_TRAFFIC_SQL = LANDED_CTES + """
SELECT origin_airport_iata AS origin, destination_airport_iata AS destination,
  COUNT(DISTINCT seq) AS n_records, COUNT(DISTINCT flight_id) AS n_flights
FROM scanned WHERE origin_airport_iata <> '' AND destination_airport_iata <> '' GROUP BY 1, 2
"""

TOP_ROUTES_SQL = f"""
WITH routes AS ({ROUTE_TRAFFIC_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_flights DESC, n_records DESC, origin, destination) AS INTEGER) AS rank,
  origin, destination, n_flights, n_records
FROM routes ORDER BY rank LIMIT 20
"""

BUSIEST_AIRPORTS_SQL = LANDED_CTES + """
, touches AS (
  SELECT flight_id, origin_airport_iata AS iata FROM scanned
  UNION ALL SELECT flight_id, destination_airport_iata FROM scanned),
  counts AS (
  SELECT iata, COUNT(DISTINCT flight_id) AS n_flights FROM touches
  WHERE iata IN (SELECT iata FROM airports) GROUP BY 1)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_flights DESC, iata) AS INTEGER) AS rank, iata, n_flights
FROM counts ORDER BY rank LIMIT 10
"""

_FIRST_PER_FLIGHT = """
, first_flight AS (
  SELECT flight_id, arg_min(origin_airport_iata, seq) AS origin, arg_min(destination_airport_iata, seq) AS destination,
    arg_min(airline_icao, seq) AS airline_icao
  FROM scanned GROUP BY 1)"""

AIRPORT_DAILY_DEPARTURES_SQL = LANDED_CTES + _FIRST_PER_FLIGHT + """
, dep AS (
  SELECT flight_id, arg_max(departure_epoch, (fetched_at, run_id)) AS departure_epoch
  FROM details WHERE departure_epoch IS NOT NULL GROUP BY 1)
SELECT f.origin, CAST(make_timestamp(d.departure_epoch * 1000000) AS DATE) AS day, COUNT(*) AS n_flights
FROM dep d JOIN first_flight f USING (flight_id) WHERE f.origin <> '' GROUP BY 1, 2
"""

ROUTE_DURATION_STATS_SQL = LANDED_CTES + _FIRST_PER_FLIGHT + """
, dur AS (
  SELECT flight_id, arg_max(arrival_epoch - departure_epoch, (fetched_at, run_id)) AS duration_s
  FROM details WHERE departure_epoch IS NOT NULL AND arrival_epoch IS NOT NULL GROUP BY 1)
SELECT f.origin, f.destination, COUNT(*) AS n_flights, AVG(duration_s) AS mean_duration_s,
  MIN(duration_s) AS min_duration_s, MAX(duration_s) AS max_duration_s
FROM dur JOIN first_flight f USING (flight_id) WHERE f.origin <> '' AND f.destination <> '' GROUP BY 1, 2
"""

DELAY_BY_AIRLINE_SQL = LANDED_CTES + _FIRST_PER_FLIGHT + """
, delays AS (
  SELECT flight_id, arg_max(departure_epoch - sched_departure_epoch, (fetched_at, run_id)) AS delay_s
  FROM details WHERE departure_epoch IS NOT NULL AND sched_departure_epoch IS NOT NULL GROUP BY 1)
SELECT n.name AS airline, COUNT(*) AS n_flights, AVG(delay_s) AS mean_delay_s, MAX(delay_s) AS max_delay_s
FROM delays d LEFT JOIN first_flight f USING (flight_id) LEFT JOIN names n ON n.icao = f.airline_icao
GROUP BY 1
"""

FLIGHT_TRACKS_SQL = """
WITH recs AS (
  SELECT DISTINCT seq, id, run_id, "time", on_ground, altitude FROM positions
  WHERE id <> '' AND "time" IS NOT NULL AND on_ground IN (0, 1)
    AND latitude BETWEEN -90 AND 90 AND CAST(latitude AS VARCHAR) NOT IN ('nan', '-nan')
    AND longitude BETWEEN -180 AND 180 AND CAST(longitude AS VARCHAR) NOT IN ('nan', '-nan'))
SELECT id AS flight_id, make_timestamp(MIN("time") * 1000000) AS first_seen,
  make_timestamp(MAX("time") * 1000000) AS last_seen, COUNT(*) AS n_records, COUNT(DISTINCT run_id) AS n_runs,
  COUNT(*) FILTER (WHERE on_ground = 0) AS n_airborne, MAX(altitude) AS max_altitude_ft
FROM recs GROUP BY 1
"""

SPEED_ANOMALIES_SQL = LANDED_CTES + f"""
, pairs AS (
  SELECT flight_id, seq AS seq_from, LEAD(seq) OVER w AS seq_to,
    LEAD(epoch(observed_at)) OVER w - epoch(observed_at) AS seconds,
    latitude AS lat1, longitude AS lon1, LEAD(latitude) OVER w AS lat2, LEAD(longitude) OVER w AS lon2
  FROM scanned WINDOW w AS (PARTITION BY flight_id ORDER BY observed_at, seq)),
  measured AS (
  SELECT flight_id, seq_from, seq_to, CAST(seconds AS BIGINT) AS seconds,
    {_km('lat1', 'lon1', 'lat2', 'lon2')} AS km FROM pairs WHERE seconds > 0)
SELECT *, km / (seconds / 3600.0) AS speed_kmh FROM measured WHERE km / (seconds / 3600.0) > 1500
"""

ROUTE_DISTANCE_CHECK_SQL = LANDED_CTES + f"""
, direct AS (
  SELECT seq, origin_airport_iata, destination_airport_iata, km_to_origin + km_to_destination AS distance_km,
    {_km('origin_latitude', 'origin_longitude', 'destination_latitude', 'destination_longitude')} AS direct_km
  FROM routed)
SELECT *, distance_km - direct_km AS detour_km FROM direct WHERE distance_km IS NOT NULL
"""

AIRLINE_ZONE_SHARE_SQL = LANDED_CTES + """
, counts AS (
  SELECT CAST(year(snapshot_at) AS INTEGER) AS year, CAST(month(snapshot_at) AS INTEGER) AS month, zone_name,
    airline, COUNT(*) AS n
  FROM observations GROUP BY ALL)
SELECT *, n / SUM(n) OVER (PARTITION BY year, month, zone_name) AS share FROM counts
"""


def _history_sql() -> str:
    tokens = "('', 'nan', 'NaN', 'None', 'N/A', 'NA', 'NULL', 'null')"
    return LANDED_CTES + f"""
, clean AS ({CLEAN_SNAPSHOT_ROWS_SQL}),
history AS (
  SELECT 'legacy' AS source, file_path, line_no, NULL::VARCHAR AS run_id, NULL::BIGINT AS seq, year, month_name,
    day, zone_name, flight_id, on_ground, observed_at, NULL::TIMESTAMP AS snapshot_at, airline, model,
    manufacturer, distance_km, departed_at, arrived_at, origin_continent, destination_continent
  FROM clean
  UNION ALL
  SELECT 'feed', NULL, NULL, run_id, seq, CAST(year(snapshot_at) AS INTEGER), monthname(snapshot_at),
    CAST(day(snapshot_at) AS INTEGER), zone_name, flight_id, on_ground, observed_at, snapshot_at,
    CASE WHEN airline NOT IN {tokens} THEN airline END,
    CASE WHEN model NOT IN {tokens} THEN model END,
    CASE WHEN model NOT IN {tokens}
         THEN CASE WHEN strpos(model, ' ') > 0 THEN substr(model, 1, strpos(model, ' ') - 1) ELSE model END END,
    COALESCE(distance_km, 0.0), departed_at, arrived_at,
    CASE WHEN origin_continent IN ('North America', 'South America') THEN 'America'
         WHEN origin_continent NOT IN {tokens} THEN origin_continent END,
    CASE WHEN destination_continent IN ('North America', 'South America') THEN 'America'
         WHEN destination_continent NOT IN {tokens} THEN destination_continent END
  FROM observations)"""


UNION_SNAPSHOTS_SQL = _history_sql() + "\nSELECT * FROM history"

HISTORY_RECONCILIATION_SQL = _history_sql() + """
SELECT zone_name, year, month_name, day,
  COUNT(*) FILTER (WHERE source = 'legacy') AS n_legacy, COUNT(*) FILTER (WHERE source = 'feed') AS n_feed,
  COUNT(DISTINCT flight_id) FILTER (WHERE source = 'legacy') AS flights_legacy,
  COUNT(DISTINCT flight_id) FILTER (WHERE source = 'feed') AS flights_feed
FROM history GROUP BY 1, 2, 3, 4
"""

EXTRACT_AND_REPORT_SQL = f"WITH clean AS ({UNION_SNAPSHOTS_SQL})" + MONTHLY_ANSWERS_SQL

PEAK_FLIGHTS_IN_PROGRESS_SQL = LANDED_CTES + """
, seen AS (
  SELECT flight_id, arg_min(airline_icao, seq) AS icao, MIN(epoch(observed_at)) FILTER (WHERE on_ground = 0) AS first_seen,
    MAX(epoch(observed_at)) FILTER (WHERE on_ground = 0) AS last_seen FROM scanned GROUP BY 1),
  departures AS (
  SELECT flight_id, arg_max(departure_epoch, (fetched_at, run_id)) AS moment FROM details WHERE departure_epoch IS NOT NULL GROUP BY 1),
  arrivals AS (
  SELECT flight_id, arg_max(arrival_epoch, (fetched_at, run_id)) AS moment FROM details WHERE arrival_epoch IS NOT NULL GROUP BY 1),
  flights AS (
  SELECT n.name AS airline, CAST(COALESCE(d.moment, s.first_seen) AS BIGINT) AS departure, CAST(COALESCE(a.moment, s.last_seen) AS BIGINT) AS arrival
  FROM seen s LEFT JOIN departures d USING (flight_id) LEFT JOIN arrivals a USING (flight_id) LEFT JOIN names n ON n.icao = s.icao),
  flown AS (SELECT * FROM flights WHERE departure <= arrival),
  steps AS (
  SELECT airline, moment, SUM(change) AS change FROM (
    SELECT airline, departure AS moment, 1 AS change FROM flown UNION ALL SELECT airline, arrival + 1, -1 FROM flown) GROUP BY 1, 2),
  totals AS (SELECT airline, moment, SUM(change) OVER (PARTITION BY airline ORDER BY moment) AS n FROM steps)
SELECT airline, CAST(MAX(n) AS BIGINT) AS n_flights, make_timestamp(arg_max(moment, (n, -moment)) * 1000000) AS peak_at FROM totals GROUP BY 1
"""

COMPLETE_ROUTES_SQL = LANDED_CTES + f"""
, codes AS (
  SELECT flight_id, run_id, fetched_at, unnest(['origin', 'destination']) AS side,
    unnest([CASE WHEN json_type(doc, '$.airport.origin.code.iata') = 'VARCHAR' THEN json_extract_string(doc, '$.airport.origin.code.iata') END,
            CASE WHEN json_type(doc, '$.airport.destination.code.iata') = 'VARCHAR' THEN json_extract_string(doc, '$.airport.destination.code.iata') END]) AS iata
  FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM flight_details)),
  best AS (
  SELECT flight_id, arg_max(iata, (fetched_at, run_id)) FILTER (WHERE side = 'origin') AS origin,
    arg_max(iata, (fetched_at, run_id)) FILTER (WHERE side = 'destination') AS destination
  FROM codes WHERE iata IN (SELECT iata FROM airports) GROUP BY 1),
  completed AS (
  SELECT s.seq, s.flight_id, s.latitude, s.longitude, COALESCE(o.iata, b.origin) AS origin, COALESCE(d.iata, b.destination) AS destination,
    o.iata IS NULL AND b.origin IS NOT NULL AS origin_filled, d.iata IS NULL AND b.destination IS NOT NULL AS destination_filled
  FROM scanned s LEFT JOIN best b USING (flight_id) LEFT JOIN airports o ON o.iata = s.origin_airport_iata
  LEFT JOIN airports d ON d.iata = s.destination_airport_iata)
SELECT c.seq, c.flight_id, c.origin, c.destination, c.origin_filled, c.destination_filled, o.continent_name, d.continent_name,
  {_km('c.latitude', 'c.longitude', 'o.latitude', 'o.longitude')} + {_km('c.latitude', 'c.longitude', 'd.latitude', 'd.longitude')}
FROM completed c LEFT JOIN lookup o ON o.iata = c.origin LEFT JOIN lookup d ON d.iata = c.destination
"""

_newest = lambda column: (
    f"(SELECT arg_max({column}, (fetched_at, run_id)) FROM details d WHERE d.flight_id = s.flight_id "
    f"AND {column} IS NOT NULL AND CAST({column} AS VARCHAR) <> '')"
)
_stamp = lambda column: f"make_timestamp({_newest(column)} * 1000000)"
FLIGHT_JOURNAL_SQL = f"""
WITH routes AS ({COMPLETE_ROUTES_SQL}),
named AS ({JOIN_AIRLINE_SQL}), {LANDED_CTES.removeprefix("WITH ")},
first_codes AS (
  SELECT flight_id, arg_min(origin, seq) FILTER (WHERE origin IS NOT NULL) AS origin,
    arg_min(destination, seq) FILTER (WHERE destination IS NOT NULL) AS destination FROM routes GROUP BY 1),
flown AS (
  SELECT s.flight_id, arg_min(n.airline, s.seq) FILTER (WHERE n.airline <> 'N/A') AS airline,
    MIN(s.observed_at) AS first_seen, MAX(s.observed_at) AS last_seen
  FROM scanned s JOIN named n USING (seq) GROUP BY 1)
SELECT s.flight_id, s.airline, {_newest('registration')} AS registration, {_newest('model_text')} AS model, c.origin, c.destination,
  {_stamp('sched_departure_epoch')} AS sched_departure_at, {_stamp('sched_arrival_epoch')} AS sched_arrival_at,
  {_stamp('departure_epoch')} AS departed_at, {_stamp('arrival_epoch')} AS arrived_at, s.first_seen, s.last_seen
FROM flown s JOIN first_codes c USING (flight_id)
"""

AIRCRAFT_ROTATIONS_SQL = f"""
WITH journal AS ({FLIGHT_JOURNAL_SQL}),
pairs AS (
  SELECT *, lead(flight_id) OVER w AS next_id, lead(departed_at) OVER w AS next_departed, lead(sched_departure_at) OVER w AS next_sched,
    lead(origin) OVER w AS next_origin
  FROM journal WHERE registration IS NOT NULL AND departed_at IS NOT NULL
  WINDOW w AS (PARTITION BY registration ORDER BY departed_at, flight_id))
SELECT registration, flight_id, next_id, CAST(epoch(next_departed) - epoch(arrived_at) AS BIGINT),
  CAST(epoch(arrived_at) - epoch(sched_arrival_at) AS BIGINT), CAST(epoch(next_departed) - epoch(next_sched) AS BIGINT), destination = next_origin
FROM pairs WHERE next_id IS NOT NULL
"""

LANDING_AIRPORTS_SQL = f"""
WITH journal AS ({FLIGHT_JOURNAL_SQL}), {LANDED_CTES.removeprefix("WITH ")},
usable AS (
  SELECT iata, latitude, longitude FROM airports WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND CAST(latitude AS VARCHAR) NOT IN ('nan', '-nan') AND CAST(longitude AS VARCHAR) NOT IN ('nan', '-nan')),
newest AS (
  SELECT flight_id, arg_max(on_ground, (observed_at, seq)) AS grounded, arg_max(latitude, (observed_at, seq)) AS latitude,
    arg_max(longitude, (observed_at, seq)) AS longitude FROM scanned GROUP BY 1 HAVING MIN(on_ground) = 0),
near AS (
  SELECT n.flight_id, a.iata, {_km('n.latitude', 'n.longitude', 'a.latitude', 'a.longitude')} AS km
  FROM newest n, usable a WHERE n.grounded = 1),
best AS (SELECT flight_id, arg_min(iata, (km, iata)) AS iata, MIN(km) AS km FROM near GROUP BY 1)
SELECT b.flight_id, b.iata, b.km, j.destination, CASE WHEN u.iata IS NOT NULL THEN b.iata <> j.destination END
FROM best b JOIN journal j USING (flight_id) LEFT JOIN usable u ON u.iata = j.destination
"""

ZONE_OUTAGES_SQL = f"""
WITH status AS ({ZONE_RUN_STATUS_SQL}),
timed AS (
  SELECT *, epoch(TRY_STRPTIME(regexp_extract(run_id, '^(sched|manual)_(\\d{{8}}T\\d{{4}})$', 2), '%Y%m%dT%H%M')) AS t FROM status),
edges AS (SELECT MIN(t) AS a, MAX(t) AS b FROM timed WHERE run_id LIKE 'sched\\_%' ESCAPE '\\'),
slots AS (SELECT a, unnest(range(0, CAST(floor((b - a) / 7200) AS BIGINT) + 1)) AS slot FROM edges),
ran AS (
  SELECT zone_name, CAST(floor((t - a) / 7200) AS BIGINT) AS slot, COUNT(*) FILTER (WHERE status <> 'failed') AS good
  FROM timed, edges WHERE t IS NOT NULL GROUP BY 1, 2),
missed AS (
  SELECT z.zone_name, s.a, s.slot, r.good, s.slot - ROW_NUMBER() OVER (PARTITION BY z.zone_name ORDER BY s.slot) AS chain
  FROM slots s CROSS JOIN (SELECT DISTINCT zone_name FROM status) z LEFT JOIN ran r ON r.zone_name = z.zone_name AND r.slot = s.slot
  WHERE COALESCE(r.good, 0) = 0)
SELECT zone_name, make_timestamp(CAST(a + 7200 * MIN(slot) AS BIGINT) * 1000000), make_timestamp(CAST(a + 7200 * MAX(slot) AS BIGINT) * 1000000),
  COUNT(good), COUNT(*) - COUNT(good) FROM missed GROUP BY zone_name, a, chain
"""

PROJECT_POSITIONS_SQL = LANDED_CTES + """
SELECT seq, flight_id, on_ground, airline_icao, origin_airport_iata, destination_airport_iata, observed_at,
  latitude, longitude FROM scanned
"""

EXTRACT_ACTUAL_TIMES_SQL = LANDED_CTES + "\nSELECT run_id, flight_id, departure_epoch, arrival_epoch FROM details"

EXTRACT_MODEL_SQL = LANDED_CTES + "\nSELECT run_id, flight_id, model_text FROM details"

EXTRACT_AIRPORT_COUNTRY_SQL = LANDED_CTES + "\nSELECT iata, country_name FROM flat_airports"

GREAT_CIRCLE_KM_SQL = LANDED_CTES + "\nSELECT seq, km_to_origin, km_to_destination FROM routed"

EPOCH_TO_TIMESTAMP_SQL = LANDED_CTES + """
SELECT s.seq, s.observed_at, make_timestamp(d.departure_epoch * 1000000) AS departed_at,
  make_timestamp(d.arrival_epoch * 1000000) AS arrived_at
FROM scanned s LEFT JOIN details d ON d.run_id = s.run_id AND d.flight_id = s.flight_id
"""
