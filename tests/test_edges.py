"""Edge cases of zone placement, lookups, distances and cleaning, on rows the tests build."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from contrail import schemas
from contrail.functions.geo import great_circle_km
from contrail.operators import dimensions, enrich, positions
from contrail.operators.history import clean_snapshot_rows
from contrail.operators.observations import snapshot_time


def _zones(spark):
    rows = [("atlantic", None, 30.0, 50.0, -60.0, -20.0), ("northatlantic", None, 50.0, 70.0, -60.0, -20.0),
            ("europe", None, 36.0, 71.0, -10.0, 40.0), ("europe_north", "europe", 55.0, 71.0, -10.0, 40.0)]
    return dimensions.zone_catalog(spark.createDataFrame(rows, schemas.ZONES))


def test_shared_edge_gives_two_rows_and_outside_gives_none(spark):
    records = spark.createDataFrame([(1, 50.0, -40.0), (2, 80.0, 0.0)], "seq long, latitude double, longitude double")
    placed = {(r.seq, r.zone_name) for r in enrich.assign_zones(records, _zones(spark)).collect()}
    assert placed == {(1, "atlantic"), (1, "northatlantic")}


def test_sub_zones_are_not_polled(spark):
    assert {r.zone_name for r in _zones(spark).collect()} == {"atlantic", "northatlantic", "europe"}


def test_distances(spark):
    df = spark.createDataFrame(
        [(0.0, 1.0, 0.0, 0.0, 0.0, 2.0), (0.0, 180.0, 0.0, 0.0, 0.0, 0.0), (0.0, 1.0, None, None, 0.0, 2.0)],
        "lat double, lon double, olat double, olon double, dlat double, dlon double",
    )
    legs = great_circle_km(F.col("lat"), F.col("lon"), F.col("olat"), F.col("olon")) + great_circle_km(
        F.col("lat"), F.col("lon"), F.col("dlat"), F.col("dlon"))
    got = [r[0] for r in df.select(legs).collect()]
    assert got[0] == pytest.approx(222.39, abs=0.01)
    assert got[1] == pytest.approx(40030.17, abs=0.01)
    assert got[2] is None


def test_first_directory_entry_wins_and_placeholders_come_last(spark):
    # Made-up airline directory rows.
    airlines = spark.createDataFrame(
        [(0, "Alder Air", "AA", "ALD"), (1, "Shadow Air", "SA", "ALD"), (2, "Blank", "", "")], schemas.AIRLINES)
    names = {r.icao: r.name for r in dimensions.airline_names(dimensions.airline_placeholders(airlines)).collect()}
    assert names == {"ALD": "Alder Air", "N/A": "N/A", "[]": "N/A"}


def test_invalid_records_take_their_first_broken_rule(spark):
    nan = float("nan")
    rows = [("r", 1, "", None, 2, "X", "A", "B", nan, 0.0), ("r", 2, "f", None, 2, "X", "A", "B", 0.0, 0.0),
            ("r", 3, "f", 5, 2, "X", "A", "B", 0.0, 0.0), ("r", 4, "f", 5, 0, "X", "A", "B", nan, 0.0),
            ("r", 5, "f", 5, 0, "X", "A", "B", 0.0, 181.0), ("r", 6, "f", 5, 1, "X", "A", "B", 90.0, -180.0)]
    cols = "run_id string, seq long, id string, time long, on_ground int, airline_icao string, " \
           "origin_airport_iata string, destination_airport_iata string, latitude double, longitude double"
    df = spark.createDataFrame(rows, cols)
    reasons = {r.seq: r.reason for r in positions.quarantined(df).collect()}
    assert reasons == {1: "blank_id", 2: "missing_time", 3: "bad_on_ground", 4: "bad_latitude", 5: "bad_longitude"}
    assert [r.seq for r in positions.valid_records(df).collect()] == [6]


def test_snapshot_dated_by_first_record_across_midnight(spark):
    rows = [("run", 1, "europe", "a", 0, dt.datetime(2025, 12, 31, 23, 59), None, None, None, None, None, None,
             None, None),
            ("run", 2, "europe", "b", 0, dt.datetime(2026, 1, 1, 0, 2), None, None, None, None, None, None,
             None, None)]
    snap = snapshot_time(spark.createDataFrame(rows, schemas.OBSERVATIONS)).collect()[0]
    assert (snap.year, snap.month_name, snap.day, snap.legacy_file) == (2025, "December", 31, "flights202512312359.csv")


def test_cleaning_tokens_and_numbers(spark):
    # Made-up snapshot lines with every kind of missing value.
    rows = [("Flights/asia/2025/March/5/f.csv", 1, "1.0", "x", "nan", "N/A", " lower model", "nan", "NaT",
             "2025-03-05T10:00:00", "North America", "None", "asia"),
            ("Flights/asia/2025/March/5/f.csv", 2, "0", "y", "2025-03-05 10:00:00", "NA", "Boeing 737", "abc", "",
             "2025-03-05 11:00:00", "South America", "NA", "asia")]
    got = clean_snapshot_rows(spark.createDataFrame(rows, schemas.SNAPSHOT_ROWS)).orderBy("line_no").collect()
    a, b = got
    assert (a.on_ground, a.observed_at, a.airline, a.manufacturer, a.distance_km, a.arrived_at) == (
        None, None, None, "", 0.0, None)
    assert (a.origin_continent, a.destination_continent) == ("America", None)
    assert (b.on_ground, b.airline, b.manufacturer, b.distance_km) == (0, None, "Boeing", 0.0)
    assert (b.origin_continent, b.destination_continent, b.month_name, b.year, b.day) == (
        "America", None, "March", 2025, 5)
