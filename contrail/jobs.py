"""Named jobs over a folder of landed tables.

Every function takes a SparkSession and the folder holding the tables
(``positions.parquet``, ``flight_details.parquet``, ...) and returns a
DataFrame. Jobs that only compute return it lazily; jobs that store (history,
exports, reports, streams) run their writes under ``spark.checkpoint.dir``
and return what they stored. Only one-row aggregates, such as the most
recent month used as a default, ever reach the driver.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions.calendar import month_number
from contrail.landed import Landed
from contrail.operators import (
    dimensions, enrich, history, journal, models, network, observations, positions, questions, traffic,
)
from contrail.operators import changes as over_time
from contrail.operators.changes import CHANGE_SCHEMA
from contrail.operators.details import route_codes
from contrail.operators.details import scan_details as _scan_details
from contrail.plans import build, reports, snapshots
from contrail.plans.buckets import joined_in_buckets, store_bucketed
from contrail.schemas import OBSERVATION_COLUMNS
from contrail.session import enable_checkpoints, fresh_dir, use_utc
from contrail.streaming import ingest, refresh, state


# --- scans and dimensions ---------------------------------------------------

def zone_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The nine polled zones and their inclusive bounding boxes."""
    return Landed(spark, root).zones()


def scan_positions(spark: SparkSession, root: str) -> DataFrame:
    """Valid position records, one row per seq, with the contact time as a UTC timestamp."""
    return positions.scan_positions(Landed(spark, root).tables.positions)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Invalid position records per first broken rule: distinct records and rows."""
    return positions.quarantine_summary(Landed(spark, root).tables.positions)


def scan_details(spark: SparkSession, root: str) -> DataFrame:
    """One parsed row per (run, flight) from its latest detail document."""
    return _scan_details(Landed(spark, root).tables.flight_details)


def scan_airlines(spark: SparkSession, root: str) -> DataFrame:
    """One airline name per non-empty ICAO code, the earliest directory entry winning."""
    return dimensions.airline_names(Landed(spark, root).tables.airlines)


def airline_placeholders(spark: SparkSession, root: str) -> DataFrame:
    """The airline directory with the 'N/A' and '[]' placeholder entries appended."""
    return Landed(spark, root).directory()


def scan_airports(spark: SparkSession, root: str) -> DataFrame:
    """Airports with their nested country and timezone fields flattened."""
    return dimensions.scan_airports(Landed(spark, root).tables.airports)


def country_continent(spark: SparkSession, root: str) -> DataFrame:
    """Each airport's country resolved to alpha-2 code, continent code and continent name."""
    t = Landed(spark, root).tables
    return dimensions.country_continent(t.airports, t.countries, t.continents)


# --- per-record lookups -----------------------------------------------------

def assign_zones(spark: SparkSession, root: str) -> DataFrame:
    """Every valid record placed in each polled zone whose box contains it."""
    d = Landed(spark, root)
    records = positions.scan_positions(d.tables.positions)
    return enrich.assign_zones(records, d.zones()).select(
        "seq", "zone_name", "run_id", "flight_id", "latitude", "longitude"
    )


def join_details(spark: SparkSession, root: str) -> DataFrame:
    """Every valid record with actual times and model from its run's detail document."""
    d = Landed(spark, root)
    records = positions.scan_positions(d.tables.positions)
    return enrich.join_details(records, d.details()).select(
        "seq", "run_id", "flight_id", "has_details", "departed_at", "arrived_at", "model"
    )


def join_details_in_buckets(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """``join_details`` over records and parsed documents that are stored in the same buckets first.

    Worth it where several jobs join them: each of those joins then moves no data.
    ``buckets`` defaults to the session's number of shuffle partitions.
    """
    d = Landed(spark, root)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = fresh_dir(spark, "buckets")
    records = store_bucketed(positions.scan_positions(d.tables.positions), f"{out}/records", buckets)
    details = store_bucketed(d.details(), f"{out}/details", buckets)
    return joined_in_buckets(records, details).select(
        "seq", "run_id", "flight_id", "has_details", "departed_at", "arrived_at", "model"
    )


def join_airline(spark: SparkSession, root: str) -> DataFrame:
    """Every valid record with its operating airline's name."""
    d = Landed(spark, root)
    records = positions.scan_positions(d.tables.positions)
    return enrich.join_airline(records, d.airline_names()).select("seq", "airline_icao", "airline")


def join_route_continents(spark: SparkSession, root: str) -> DataFrame:
    """Every valid record with the continents of its origin and destination airports."""
    d = Landed(spark, root)
    records = positions.scan_positions(d.tables.positions)
    return enrich.join_route_airports(records, d.airports()).select(
        "seq", "origin_airport_iata", "destination_airport_iata", "origin_continent", "destination_continent"
    )


def join_route_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every valid record with the coordinates of its origin and destination airports."""
    d = Landed(spark, root)
    records = positions.scan_positions(d.tables.positions)
    return enrich.join_route_airports(records, d.airports()).select(
        "seq", "origin_latitude", "origin_longitude", "destination_latitude", "destination_longitude"
    )


def route_distance(spark: SparkSession, root: str) -> DataFrame:
    """Every valid record's two great-circle legs through its position and their sum."""
    d = Landed(spark, root)
    records = positions.scan_positions(d.tables.positions)
    return enrich.with_route_distance(enrich.join_route_airports(records, d.airports())).select(
        "seq", "km_to_origin", "km_to_destination", "distance_km"
    )


# --- observations -----------------------------------------------------------

def build_observations(spark: SparkSession, root: str) -> DataFrame:
    """Enriched flight observations: one per run's first sighting of a flight and polled zone.

    The whole scheduled build runs: quarantined records, the history and the
    status of each run and zone are stored, and the stored rows are returned.
    ``Landed(spark, root).observations()`` gives the same rows without storing.
    """
    return build.build_and_store(spark, root, fresh_dir(spark, "build"))


def snapshot_time(spark: SparkSession, root: str) -> DataFrame:
    """Each (run, zone) snapshot dated by its first record, with storage and file-name keys."""
    return observations.snapshot_time(Landed(spark, root).located())


def cap_per_zone(spark: SparkSession, root: str, limit: int | None = 10) -> DataFrame:
    """At most ``limit`` observations per (run, zone), earliest in feed order, ranked."""
    return observations.cap_per_zone(Landed(spark, root).located(), limit)


def zone_overlap_flights(spark: SparkSession, root: str) -> DataFrame:
    """Observations falling in two polled zones at once, per zone pair."""
    d = Landed(spark, root)
    return observations.zone_overlap_flights(positions.first_record_per_run(d.tables.positions), d.zones())


def zone_run_status(spark: SparkSession, root: str) -> DataFrame:
    """For every run and polled zone: stored, empty or failed, with the counts."""
    d = Landed(spark, root)
    t = d.tables
    return observations.zone_run_status(d.located(), t.positions, t.fetch_errors, d.zones())


def zone_daily_status_summary(spark: SparkSession, root: str) -> DataFrame:
    """Runs per zone and run date that stored rows, came back empty or failed."""
    return observations.zone_daily_status_summary(zone_run_status(spark, root))


def latest_flight_state(spark: SparkSession, root: str) -> DataFrame:
    """One row per flight from its newest observation, with its record count, kept as a table.

    Only the newest record of each flight goes through the lookups. The same
    table is kept current by ``flight_state_stream``.
    """
    d = Landed(spark, root)
    newest = observations.newest_sightings(d.located())
    known = observations.enrich_located(newest, d.details(), d.airline_names(), d.airports())
    out = fresh_dir(spark, "latest-flight-state")
    known.select("flight_id", *observations.LATEST_STATE_COLUMNS, "n_records").write.parquet(out)
    return spark.read.parquet(out)


def zone_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Observations, distinct flights and airborne rows per zone and UTC hour."""
    return observations.zone_hourly_traffic(Landed(spark, root).located())


def airline_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Distinct flights and records per named airline and UTC day."""
    d = Landed(spark, root)
    return observations.airline_daily_activity(enrich.join_airline(d.located(), d.airline_names()))


def distinct_flights_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct flights per zone and UTC day (HyperLogLog)."""
    return observations.distinct_flights_approx(Landed(spark, root).located())


# --- snapshot history and the monthly questions -----------------------------

def clean_snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    """Every stored legacy snapshot line typed and cleaned into the analysis shape."""
    return Landed(spark, root).history_lines()


def union_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Legacy lines and feed observations together in the analysis shape."""
    d = Landed(spark, root)
    return history.union_snapshots(d.history_lines(), d.observations())


def history_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Rows and distinct flights per source, zone and snapshot date, to check the migration."""
    d = Landed(spark, root)
    return history.history_reconciliation(history.history_keys(d.history_lines(), d.placed()))


def airborne_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Airborne observations per named airline (question 1 input)."""
    return questions.airborne_by_airline(Landed(spark, root).history_lines())


def airborne_by_airline_latest(spark: SparkSession, root: str) -> DataFrame:
    """Airborne flights per airline, each flight by its newest timed row."""
    return questions.airborne_by_airline_latest(Landed(spark, root).history_lines())


def top_airline(spark: SparkSession, root: str) -> DataFrame:
    """Question 1: the airline with the most airborne observations."""
    return questions.top_airline(Landed(spark, root).history_lines())


def regional_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Regional observations per continent and airline (question 2 input)."""
    return questions.regional_by_airline(Landed(spark, root).history_lines())


def top_regional_airline_airborne(spark: SparkSession, root: str) -> DataFrame:
    """Question 2 over airborne observations only."""
    return questions.top_regional_airline(Landed(spark, root).history_lines(), airborne_only=True)


def top_regional_airline(spark: SparkSession, root: str) -> DataFrame:
    """Question 2: per continent, the airline or airlines with the most regional observations."""
    return questions.top_regional_airline(Landed(spark, root).history_lines())


def time_gap_counts(spark: SparkSession, root: str) -> DataFrame:
    """Airborne observations per value of departure minus arrival."""
    return questions.time_gap_counts(Landed(spark, root).history_lines())


def longest_flight(spark: SparkSession, root: str) -> DataFrame:
    """Question 3: the airborne flight with the longest actual journey time."""
    return questions.longest_flight(Landed(spark, root).history_lines())


def longest_flight_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """Question 3 by distance: the airborne observation with the longest journey."""
    return questions.longest_flight_by_distance(Landed(spark, root).history_lines())


def mean_distance_by_origin(spark: SparkSession, root: str) -> DataFrame:
    """Question 4: mean measured journey distance per origin continent."""
    return questions.mean_distance_by(Landed(spark, root).history_lines(), "origin_continent")


def mean_distance_by_destination(spark: SparkSession, root: str) -> DataFrame:
    """Question 4: mean measured journey distance per destination continent."""
    return questions.mean_distance_by(Landed(spark, root).history_lines(), "destination_continent")


def flights_by_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    """Observations per aircraft manufacturer (question 5 input)."""
    return questions.flights_by_manufacturer(Landed(spark, root).history_lines())


def top_manufacturer(spark: SparkSession, root: str) -> DataFrame:
    """Question 5: the manufacturer with the most observations."""
    return questions.top_manufacturer(Landed(spark, root).history_lines())


def top_manufacturer_airborne(spark: SparkSession, root: str) -> DataFrame:
    """Question 5 over airborne observations only."""
    return questions.top_manufacturer(Landed(spark, root).history_lines(), airborne_only=True)


def column_maxima(spark: SparkSession, root: str) -> DataFrame:
    """Each count column's maximum taken separately, the earlier tool's literal headlines."""
    return questions.column_maxima(Landed(spark, root).history_lines())


def continent_flow_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Observations per origin and destination continent pair."""
    return questions.continent_flow_matrix(Landed(spark, root).history_lines())


def distance_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile distance per origin continent."""
    return questions.distance_percentiles_approx(Landed(spark, root).history_lines())


def monthly_top_airline_trend(spark: SparkSession, root: str) -> DataFrame:
    """Question 1 for every month of the history."""
    return questions.monthly_top_airline_trend(Landed(spark, root).history_lines())


# --- quality and traffic over the landed feed -------------------------------

def unmatched_codes(spark: SparkSession, root: str) -> DataFrame:
    """Airline and airport codes the dimensions cannot resolve, with their reach."""
    d = Landed(spark, root)
    return traffic.unmatched_codes(d.tables.positions, d.directory(), d.tables.airports)


def late_landing_report(spark: SparkSession, root: str) -> DataFrame:
    """Per run, how late records reached the landing area after their contact time."""
    return positions.late_landing_report(Landed(spark, root).tables.positions)


def fetch_error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed zone fetches per zone and UTC day; retries apart from failed runs."""
    return traffic.fetch_error_summary(Landed(spark, root).tables.fetch_errors)


def route_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct flights per origin and destination code pair."""
    return traffic.route_traffic(Landed(spark, root).tables.positions)


def top_routes(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest routes by distinct flights."""
    return traffic.top_routes(route_traffic(spark, root), k)


def busiest_airports(spark: SparkSession, root: str) -> DataFrame:
    """The ten airports touched by the most distinct flights."""
    t = Landed(spark, root).tables
    return traffic.busiest_airports(t.positions, t.airports)


def airport_daily_departures(spark: SparkSession, root: str) -> DataFrame:
    """Flights actually departing each origin airport per UTC day."""
    d = Landed(spark, root)
    return traffic.airport_daily_departures(d.tables.positions, d.details())


def route_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Actual block time statistics per route, one value per flight."""
    d = Landed(spark, root)
    return traffic.route_duration_stats(d.tables.positions, d.details())


def delay_by_airline(spark: SparkSession, root: str) -> DataFrame:
    """Actual departure delay against schedule per airline, each flight once."""
    d = Landed(spark, root)
    return traffic.delay_by_airline(d.tables.positions, d.details(), d.airline_names())


def peak_flights_in_progress(spark: SparkSession, root: str) -> DataFrame:
    """The most flights each airline had in progress at the same moment, and when."""
    d = Landed(spark, root)
    flights = traffic.flight_times(d.tables.positions, d.details())
    return traffic.peak_flights_in_progress(enrich.join_airline(flights, d.airline_names()))


def _completed_records(d: Landed) -> DataFrame:
    """Every valid record with its route codes completed from its flight's detail documents."""
    t = d.tables
    return enrich.with_completed_routes(positions.scan_positions(t.positions), route_codes(t.flight_details, t.airports), t.airports)


def complete_routes(spark: SparkSession, root: str) -> DataFrame:
    """Every valid record with blank or unknown airport codes filled from its flight's detail documents."""
    d = Landed(spark, root)
    return enrich.with_route_distance(enrich.join_route_airports(_completed_records(d), d.airports())).select(
        "seq", "flight_id", "origin_airport_iata", "destination_airport_iata", "origin_filled", "destination_filled",
        "origin_continent", "destination_continent", "distance_km",
    )


def flight_journal(spark: SparkSession, root: str) -> DataFrame:
    """One settled record per flight from all its polls and detail documents, stored as a table."""
    d = Landed(spark, root)
    out = fresh_dir(spark, "flight-journal")
    journal.flight_journal(enrich.join_airline(_completed_records(d), d.airline_names()), d.details()).write.parquet(out)
    return spark.read.parquet(out)


def aircraft_rotations(spark: SparkSession, root: str) -> DataFrame:
    """Each flight with the same aircraft's next one: turnaround time, and delays before and after it."""
    return journal.aircraft_rotations(flight_journal(spark, root))


def landing_airports(spark: SparkSession, root: str) -> DataFrame:
    """The airport where each landed flight came down, and whether another one was planned."""
    t = Landed(spark, root).tables
    return journal.landing_airports(positions.scan_positions(t.positions), flight_journal(spark, root), t.airports)


def fill_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Each flight's position at every full ten minutes between its sightings."""
    return journal.fill_tracks(positions.scan_positions(Landed(spark, root).tables.positions))


def zone_outages(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of two-hour slots in which a zone's polls failed or never ran."""
    d = Landed(spark, root)
    t = d.tables
    return journal.zone_outages(t.positions.select("run_id").union(t.fetch_errors.select("run_id")), t.fetch_errors, d.zones())


def flight_tracks(spark: SparkSession, root: str) -> DataFrame:
    """First and last sighting, counts and top altitude per flight."""
    return traffic.flight_tracks(Landed(spark, root).tables.positions)


def speed_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Consecutive sightings of a flight implying an impossible ground speed."""
    return traffic.speed_anomalies(Landed(spark, root).tables.positions)




# --- stored history, exports and reports ------------------------------------
# These jobs write under a fresh folder in the shared folder named by
# spark.checkpoint.dir and return what they stored, read back.

def write_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Store the observations as the partitioned history; return it read back."""
    out = fresh_dir(spark, "snapshots")
    landed = Landed(spark, root)
    snapshots.write_snapshots(landed.observations(), out, landed.tables.positions.select("run_id"))
    return snapshots.read_snapshots(spark, out)


def compact_history(spark: SparkSession, root: str) -> DataFrame:
    """Store the history, then merge its many small files; return each zone's months with their file counts."""
    out = fresh_dir(spark, "compacted")
    landed = Landed(spark, root)
    snapshots.write_snapshots(landed.observations(), out, landed.tables.positions.select("run_id"))
    return snapshots.compact_history(spark, out)


def export_legacy_csv(spark: SparkSession, root: str) -> DataFrame:
    """Write one headed CSV per (run, zone) snapshot in the earlier layout; return the lines."""
    out = fresh_dir(spark, "legacy-csv")
    return snapshots.export_legacy_csv(spark, Landed(spark, root).observations(), out).select(
        "run_id", "file_path", "line_no", *snapshots.LEGACY_FIELDS
    )


def import_history(
    spark: SparkSession, root: str, year: int | None = None, month: int | None = None, out: str | None = None
) -> DataFrame:
    """Clean the earlier version's CSV files under ``root``/Flights and store them by month; return them.

    ``out`` names the store, by default a new one. Importing files again
    replaces their months. An empty flight or zone name is NULL.
    """
    use_utc(spark)
    out = out or fresh_dir(spark, "history")
    cleaned = history.clean_snapshot_rows(snapshots.read_snapshot_files(spark, root, year, month))
    for name in ("flight_id", "zone_name"):
        cleaned = cleaned.withColumn(name, F.nullif(name, F.lit("")))
    snapshots.store_history(cleaned, out)
    return snapshots.read_history(spark, out)


def latest_month(history: DataFrame) -> tuple[int, int]:
    """The most recent (year, month) named by the history's folders."""
    keyed = history.select("year", month_number(F.col("month_name")).alias("month")).where(
        F.col("year").isNotNull() & F.col("month").isNotNull()
    )
    best = keyed.agg(F.max(F.struct("year", "month")).alias("m")).first()["m"]
    if best is None:
        raise reports.EmptyMonthError("the snapshot history is empty")
    return best["year"], best["month"]


def scan_month(spark: SparkSession, root: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """One month of cleaned history (default: the most recent month); fails when empty.

    The history is stored by month first, and only the month's folder is read.
    """
    out = fresh_dir(spark, "history")
    snapshots.store_history(Landed(spark, root).history_lines(), out)
    history_rows = snapshots.read_history(spark, out)
    if year is None or month is None:
        year, month = latest_month(history_rows)
    return reports.scan_month(history_rows, year, month)


def monthly_report(spark: SparkSession, root: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """The five answers for one month (default: the most recent), stored with a text report."""
    history_rows = Landed(spark, root).history_lines()
    if year is None or month is None:
        year, month = latest_month(history_rows)
    return reports.monthly_report(
        spark, history_rows, year, month, fresh_dir(spark, "monthly-report"), datetime.now(timezone.utc)
    )


def write_report(spark: SparkSession, root: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """The report lines for one month (default: the most recent), after storing the report."""
    history_rows = Landed(spark, root).history_lines()
    if year is None or month is None:
        year, month = latest_month(history_rows)
    out = fresh_dir(spark, "report")
    stored = reports.monthly_report(spark, history_rows, year, month, out, datetime.now(timezone.utc))
    return reports.report_lines(stored).select("section", "line_no", "line")


def backfill_reports(spark: SparkSession, root: str) -> DataFrame:
    """The answers of every month in the history, one stored report per month."""
    return reports.backfill_reports(spark, Landed(spark, root).history_lines(), fresh_dir(spark, "backfill"))


def extract_and_report(spark: SparkSession, root: str) -> DataFrame:
    """Build and store the observations, then answer the five questions for every month over old and new history."""
    return build.extract_and_report(spark, root, fresh_dir(spark, "scheduled"))


# --- incremental jobs ---------------------------------------------------------
# Each runs its stream to the end of the available input, then returns the
# table it maintains. Progress lives in a checkpoint folder beside the output.

def _run(query) -> None:
    query.awaitTermination()


def _ingested(spark: SparkSession, root: str) -> ingest.IncrementalIngest:
    """The landed positions streamed into a fresh history, to the end."""
    d = Landed(spark, root)
    t = d.tables
    out = fresh_dir(spark, "ingest")
    handler = ingest.IncrementalIngest(
        t.flight_details, d.zones(), d.airline_names(), d.airports(), t.fetch_errors, out
    )
    landing = ingest.landing_stream(spark, t.root, file_glob="positions.parquet")
    _run(ingest.start_ingest(spark, landing, handler, f"{out}/checkpoint"))
    return handler


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed positions into the observation history; return the history."""
    return snapshots.read_snapshots(spark, _ingested(spark, root).history_path).select(*OBSERVATION_COLUMNS)


def zone_run_status_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed positions into the history; return the status of each run and zone that it stored."""
    return ingest.read_status(spark, _ingested(spark, root).status_path)


def _change_log(spark: SparkSession, root: str) -> str:
    """Store the changes of the observations by landing date in a fresh folder, and return it."""
    out = fresh_dir(spark, "observation-changes")
    over_time.observation_changes(Landed(spark, root).observations_over_time()).hint("rebalance", "batch_date").write.partitionBy("batch_date").parquet(out)
    return out


def observation_changes(spark: SparkSession, root: str) -> DataFrame:
    """What each landing date added to the observations and took back, stored as a log that streams can follow."""
    return spark.read.schema(CHANGE_SCHEMA).parquet(_change_log(spark, root))


def answers_as_of_day(spark: SparkSession, root: str) -> DataFrame:
    """Every month's answers as they stood after each day on which records landed."""
    d = Landed(spark, root)
    return over_time.answers_as_of_day(d.observations_over_time(), d.tables.positions)


def month_to_date_refresh(spark: SparkSession, root: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """Keep one month's answers current from the stream of changes; return them."""
    if year is None or month is None:
        latest = Landed(spark, root).placed().agg(F.max("snapshot_at").alias("at")).select(F.year("at"), F.month("at")).first()
        year, month = latest[0] or 1970, latest[1] or 1
    out = fresh_dir(spark, "month-to-date")
    _run(refresh.start(refresh.change_stream(spark, _change_log(spark, root)), refresh.month_answers(year, month), out))
    return refresh.read_month_answers(spark, out)


def zone_traffic_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep hourly zone traffic current from the stream of changes; return it."""
    out = fresh_dir(spark, "zone-traffic")
    _run(refresh.start(refresh.change_stream(spark, _change_log(spark, root)), state.update_zone_traffic, out))
    return state.read_zone_traffic(spark, f"{out}/table")


def flight_state_stream(spark: SparkSession, root: str) -> DataFrame:
    """Keep every flight's current state from the stream of changes; return it."""
    out = fresh_dir(spark, "flight-state")
    _run(refresh.start(refresh.change_stream(spark, _change_log(spark, root)), state.update_flight_state, out))
    return state.read_flight_state(spark, f"{out}/table")


# --- the route network ------------------------------------------------------

def _route_edges(spark: SparkSession, root: str) -> DataFrame:
    enable_checkpoints(spark)
    t = Landed(spark, root).tables
    return network.route_edges(traffic.route_traffic(t.positions), t.airports).checkpoint()


def route_network_components(spark: SparkSession, root: str) -> DataFrame:
    """Airports grouped into networks connected by observed routes."""
    return network.connected_components(_route_edges(spark, root))


def airport_rank(spark: SparkSession, root: str) -> DataFrame:
    """Weighted PageRank of airports over observed routes."""
    return network.pagerank(_route_edges(spark, root))


def hops_from_airport(spark: SparkSession, root: str, source: str | None = None) -> DataFrame:
    """Fewest route hops from a source airport (default: the busiest) to every reachable airport."""
    edges = _route_edges(spark, root)
    if source is None:
        start = busiest_airports(spark, root).where(F.col("rank") == 1).select("iata")
    else:
        start = spark.createDataFrame([(source,)], "iata string")
    return network.hops_from(edges, start)


# --- learned estimates ------------------------------------------------------

def flight_duration_model(spark: SparkSession, root: str) -> DataFrame:
    """Journey-time predictions of a model trained on completed flights, with the split."""
    d = Landed(spark, root)
    flights = models.completed_flights(d.tables.positions, d.details(), d.airline_names(), d.airports())
    return models.flight_duration_model(flights)


def zone_traffic_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Forecast observations per zone for each hour of the coming day."""
    return models.zone_traffic_forecast(models.hourly_counts(Landed(spark, root).located()))


# --- checks and shares added for operators of the feed ----------------------

def route_distance_check(spark: SparkSession, root: str) -> DataFrame:
    """Two-leg and direct route distance per record, and the detour between them."""
    d = Landed(spark, root)
    records = positions.scan_positions(d.tables.positions)
    routed = enrich.with_route_distance(enrich.join_route_airports(records, d.airports()))
    return enrich.with_direct_distance(routed).where(F.col("distance_km").isNotNull()).select(
        "seq", "origin_airport_iata", "destination_airport_iata", "distance_km", "direct_km", "detour_km"
    )


def airline_zone_share(spark: SparkSession, root: str) -> DataFrame:
    """Each airline's share of a zone's observations per snapshot month."""
    return observations.airline_zone_share(Landed(spark, root).observations())


__all__ = [
    name for name, value in list(globals().items())
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
    and name != "latest_month"
]
