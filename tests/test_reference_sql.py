"""Every job with a reference SQL statement returns the same rows as DuckDB."""

import pytest

from contrail import jobs, steps
from contrail.operators import history_sql, landed_sql
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "zone_catalog": landed_sql.ZONE_CATALOG_SQL,
    "scan_positions": landed_sql.SCAN_POSITIONS_SQL,
    "scan_details": landed_sql.SCAN_DETAILS_SQL,
    "scan_airlines": landed_sql.SCAN_AIRLINES_SQL,
    "airline_placeholders": landed_sql.AIRLINE_PLACEHOLDERS_SQL,
    "scan_airports": landed_sql.SCAN_AIRPORTS_SQL,
    "country_continent": landed_sql.COUNTRY_CONTINENT_SQL,
    "assign_zones": landed_sql.ASSIGN_ZONES_SQL,
    "join_details": landed_sql.JOIN_DETAILS_SQL,
    "join_details_in_buckets": landed_sql.JOIN_DETAILS_SQL,
    "join_airline": landed_sql.JOIN_AIRLINE_SQL,
    "join_route_continents": landed_sql.JOIN_ROUTE_CONTINENTS_SQL,
    "join_route_locations": landed_sql.JOIN_ROUTE_LOCATIONS_SQL,
    "route_distance": landed_sql.ROUTE_DISTANCE_SQL,
    "build_observations": landed_sql.BUILD_OBSERVATIONS_SQL,
    "snapshot_time": landed_sql.SNAPSHOT_TIME_SQL,
    "cap_per_zone": landed_sql.CAP_PER_ZONE_SQL,
    "zone_overlap_flights": landed_sql.ZONE_OVERLAP_FLIGHTS_SQL,
    "zone_run_status": landed_sql.ZONE_RUN_STATUS_SQL,
    "zone_daily_status_summary": landed_sql.ZONE_DAILY_STATUS_SUMMARY_SQL,
    "latest_flight_state": landed_sql.LATEST_FLIGHT_STATE_SQL,
    "zone_hourly_traffic": landed_sql.ZONE_HOURLY_TRAFFIC_SQL,
    "airline_daily_activity": landed_sql.AIRLINE_DAILY_ACTIVITY_SQL,
    "quarantine_summary": landed_sql.QUARANTINE_SUMMARY_SQL,
    "late_landing_report": landed_sql.LATE_LANDING_REPORT_SQL,
    "fetch_error_summary": landed_sql.FETCH_ERROR_SUMMARY_SQL,
    "unmatched_codes": landed_sql.UNMATCHED_CODES_SQL,
    "route_traffic": landed_sql.ROUTE_TRAFFIC_SQL,
    "top_routes": landed_sql.TOP_ROUTES_SQL,
    "busiest_airports": landed_sql.BUSIEST_AIRPORTS_SQL,
    "airport_daily_departures": landed_sql.AIRPORT_DAILY_DEPARTURES_SQL,
    "route_duration_stats": landed_sql.ROUTE_DURATION_STATS_SQL,
    "delay_by_airline": landed_sql.DELAY_BY_AIRLINE_SQL,
    "peak_flights_in_progress": landed_sql.PEAK_FLIGHTS_IN_PROGRESS_SQL,
    "complete_routes": landed_sql.COMPLETE_ROUTES_SQL,
    "extract_and_report": landed_sql.EXTRACT_AND_REPORT_SQL,
    "top_regional_airline_airborne": history_sql.TOP_REGIONAL_AIRLINE_AIRBORNE_SQL,
    "flight_journal": landed_sql.FLIGHT_JOURNAL_SQL,
    "aircraft_rotations": landed_sql.AIRCRAFT_ROTATIONS_SQL,
    "landing_airports": landed_sql.LANDING_AIRPORTS_SQL,
    "zone_outages": landed_sql.ZONE_OUTAGES_SQL,
    "flight_tracks": landed_sql.FLIGHT_TRACKS_SQL,
    "speed_anomalies": landed_sql.SPEED_ANOMALIES_SQL,
    "clean_snapshot_rows": history_sql.CLEAN_SNAPSHOT_ROWS_SQL,
    "airborne_by_airline": history_sql.AIRBORNE_BY_AIRLINE_SQL,
    "airborne_by_airline_latest": history_sql.AIRBORNE_BY_AIRLINE_LATEST_SQL,
    "top_airline": history_sql.TOP_AIRLINE_SQL,
    "regional_by_airline": history_sql.REGIONAL_BY_AIRLINE_SQL,
    "top_regional_airline": history_sql.TOP_REGIONAL_AIRLINE_SQL,
    "time_gap_counts": history_sql.TIME_GAP_COUNTS_SQL,
    "longest_flight": history_sql.LONGEST_FLIGHT_SQL,
    "longest_flight_by_distance": history_sql.LONGEST_FLIGHT_BY_DISTANCE_SQL,
    "mean_distance_by_origin": history_sql.MEAN_DISTANCE_BY_ORIGIN_SQL,
    "mean_distance_by_destination": history_sql.MEAN_DISTANCE_BY_DESTINATION_SQL,
    "flights_by_manufacturer": history_sql.FLIGHTS_BY_MANUFACTURER_SQL,
    "top_manufacturer": history_sql.TOP_MANUFACTURER_SQL,
    "top_manufacturer_airborne": history_sql.TOP_MANUFACTURER_AIRBORNE_SQL,
    "column_maxima": history_sql.COLUMN_MAXIMA_SQL,
    "continent_flow_matrix": history_sql.CONTINENT_FLOW_MATRIX_SQL,
    "monthly_top_airline_trend": history_sql.MONTHLY_TOP_AIRLINE_TREND_SQL,
    "route_distance_check": landed_sql.ROUTE_DISTANCE_CHECK_SQL,
    "union_snapshots": landed_sql.UNION_SNAPSHOTS_SQL,
    "history_reconciliation": landed_sql.HISTORY_RECONCILIATION_SQL,
    "scan_month": history_sql.SCAN_MONTH_SQL,
    "monthly_report": history_sql.MONTHLY_REPORT_SQL,
    "airline_zone_share": landed_sql.AIRLINE_ZONE_SHARE_SQL,
    "project_positions": landed_sql.PROJECT_POSITIONS_SQL,
    "extract_actual_times": landed_sql.EXTRACT_ACTUAL_TIMES_SQL,
    "extract_model": landed_sql.EXTRACT_MODEL_SQL,
    "extract_airport_country": landed_sql.EXTRACT_AIRPORT_COUNTRY_SQL,
    "great_circle_km": landed_sql.GREAT_CIRCLE_KM_SQL,
    "epoch_to_timestamp": landed_sql.EPOCH_TO_TIMESTAMP_SQL,
    "filter_airborne": history_sql.FILTER_AIRBORNE_SQL,
    "filter_known": history_sql.FILTER_KNOWN_SQL,
    "filter_regional": history_sql.FILTER_REGIONAL_SQL,
    "filter_measured": history_sql.FILTER_MEASURED_SQL,
    "time_gap": history_sql.TIME_GAP_SQL,
    "manufacturer_from_model": history_sql.MANUFACTURER_FROM_MODEL_SQL,
    "merge_americas": history_sql.MERGE_AMERICAS_SQL,
    "fill_numeric": history_sql.FILL_NUMERIC_SQL,
    "parse_timestamps": history_sql.PARSE_TIMESTAMPS_SQL,
}

SCALES = ["sf0.001", "odd"]

# Step jobs registered under another name.
STEP_NAMES = {"merge_americas": "merge_continents"}


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, data_dir, name, scale):
    root = f"{data_dir}/{scale}"
    job = getattr(jobs, name, None) or getattr(steps, STEP_NAMES.get(name, name))
    actual = job(spark, root).collect()
    expected = duckdb_rows(root, CASES[name])
    assert_same_rows(actual, expected)


def test_backfill_matches_reference_sql(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    actual = jobs.backfill_reports(spark, root).collect()
    assert_same_rows(actual, duckdb_rows(root, history_sql.BACKFILL_REPORTS_SQL))


def test_monthly_report_equals_single_questions(spark, data_dir):
    """The one-pass answers agree with each question computed on its own."""
    from contrail.operators import questions
    from contrail.landed import Landed
    from contrail.operators.history import month_filter

    root = f"{data_dir}/sf0.01"
    report = jobs.monthly_report(spark, root, 2025, 12).collect()
    rows = Landed(spark, root).history_lines().where(month_filter(2025, 12))
    expected = []
    for r in questions.top_airline(rows).collect():
        expected.append(("top_airline", None, r.airline, float(r.n)))
    for r in questions.top_regional_airline(rows).collect():
        expected.append(("top_regional_airline", r.continent, r.airline, float(r.n)))
    for r in questions.longest_flight(rows).collect():
        expected.append(("longest_flight", None, r.flight_id, float(r.duration_s)))
    for r in questions.mean_distance_by(rows, "origin_continent").collect():
        expected.append(("mean_distance_origin", r.continent, None, r.mean_km))
    for r in questions.mean_distance_by(rows, "destination_continent").collect():
        expected.append(("mean_distance_destination", r.continent, None, r.mean_km))
    for r in questions.top_manufacturer(rows).collect():
        expected.append(("top_manufacturer", None, r.manufacturer, float(r.n)))
    assert_same_rows(report, expected)


def test_empty_month_fails_clearly(spark, data_dir):
    from contrail.plans.reports import EmptyMonthError

    with pytest.raises(EmptyMonthError):
        jobs.monthly_report(spark, f"{data_dir}/sf0.001", 2019, 3)


def test_two_leg_distance_is_never_shorter_than_direct(spark, data_dir):
    worst = jobs.route_distance_check(spark, f"{data_dir}/sf0.01").agg({"detour_km": "min"}).first()[0]
    assert worst >= -1e-6
