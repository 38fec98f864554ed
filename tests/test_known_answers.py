"""Answers worked out by hand for a few made-up flights."""

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from contrail import jobs, schemas, steps
from contrail.operators import questions
from contrail.operators.history import clean_snapshot_rows

# Made-up snapshot lines.
LINES = """\
on_ground,flightid,time,airlines,model,distance,depart,arrival,origin_continent,destination_continent,ZoneName
0,a1,2024-03-05 10:00:00,Alder Air,Airbus A320,1000.0,2024-03-05 09:00:00,,Europe,Europe,europe
0,a1,2024-03-05 10:02:00,Alder Air,Airbus A320,1000.0,2024-03-05 09:00:00,,Europe,Europe,europe
0,a2,2024-03-05 10:00:00,Alder Air,Airbus A350,7000.0,2024-03-05 04:00:00,2024-03-05 11:00:00,Europe,North America,atlantic
0,z1,2024-03-05 10:00:00,Zelkova Jet,Boeing 737,4000.0,2024-03-05 08:00:00,2024-03-05 12:00:00,North America,South America,northamerica
1,m1,2024-03-05 10:00:00,Maple Wings,Boeing 787,9000.0,2024-03-04 22:00:00,2024-03-05 09:30:00,South America,North America,northamerica
0,n1,2024-03-05 10:00:00,N/A,De Havilland Dash 8,500.0,,,Asia,Asia,asia
0,u1,2024-03-05 10:00:00,,,,,,None,None,africa
0,m2,2024-03-05 10:00:00,Maple Wings,Boeing 777,0.0,2024-03-05 09:50:00,,Oceania,Asia,oceania
1,m3,2024-03-05 10:00:00,Maple Wings,Boeing 777,3000.0,,,None,Europe,europe
"""
FIELDS = [f.name for f in schemas.LEGACY_CSV.fields]


def _rows():
    return list(csv.DictReader(io.StringIO(LINES)))


def _path(row):
    return f"Flights/{row['ZoneName']}/2024/March/5/flights20240305100.csv"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """A folder whose snapshot_rows table holds the lines."""
    root = str(tmp_path_factory.mktemp("lines"))
    rows = [(_path(r), i, *(r[f] for f in FIELDS)) for i, r in enumerate(_rows(), 1)]
    spark.createDataFrame(rows, schemas.SNAPSHOT_ROWS).write.parquet(f"{root}/snapshot_rows.parquet")
    return root


@pytest.fixture(scope="module")
def history(spark, folder):
    return clean_snapshot_rows(spark.read.parquet(f"{folder}/snapshot_rows.parquet"))


def _found(df, digits=2):
    return {tuple(round(v, digits) if isinstance(v, float) else v for v in row) for row in df.collect()}


def test_airlines(history):
    assert _found(questions.airborne_by_airline(history)) == {("Alder Air", 3), ("Maple Wings", 1), ("Zelkova Jet", 1)}
    assert _found(questions.airborne_by_airline_latest(history)) == {("Alder Air", 2), ("Maple Wings", 1), ("Zelkova Jet", 1)}
    assert _found(questions.top_airline(history)) == {("Alder Air", 3)}
    leaders = questions.top_regional_airline(history).select("continent", "airline", "n")
    assert _found(leaders) == {
        ("America", "Maple Wings", 1), ("America", "Zelkova Jet", 1), ("Asia", None, 0), ("Europe", "Alder Air", 2)
    }


def test_journeys(history):
    assert _found(questions.time_gap_counts(history)) == {(-25200, 1), (-14400, 1), (None, 5)}
    longest = questions.longest_flight(history).first()
    assert longest["flight_id"] == "a2" and 25200 in tuple(longest)
    assert _found(questions.longest_flight_by_distance(history)) == {("a2", 7000.0)}


def test_distances_by_continent(history):
    means = lambda side: {tuple(r)[0]: round(r["mean_km"], 2) for r in questions.mean_distance_by(history, side).collect()}
    assert means("origin_continent") == {"America": 6500, "Asia": 500, "Europe": 3000, None: 3000}
    assert means("destination_continent") == {"America": 6666.67, "Asia": 500, "Europe": 1666.67}


def test_manufacturers(history):
    assert _found(questions.flights_by_manufacturer(history)) == {("Airbus", 3), ("Boeing", 4), ("De", 1)}
    assert _found(questions.top_manufacturer(history)) == {("Boeing", 4)}
    assert _found(questions.top_manufacturer(history, airborne_only=True)) == {("Airbus", 3)}


def test_cleaning_steps(spark, folder):
    by_line = lambda df: {r["line_no"]: r for r in df.collect()}
    blank = by_line(steps.blank_to_null(spark, folder))
    assert [blank[7][c] for c in FIELDS] == ["0", "u1", "2024-03-05 10:00:00", *[None] * 5, "None", "None", "africa"]
    tokens = by_line(steps.tokens_to_null(spark, folder))
    assert (tokens[6]["airlines"], tokens[6]["model"], tokens[6]["depart"]) == (None, "De Havilland Dash 8", "")
    assert (tokens[9]["origin_continent"], tokens[9]["destination_continent"]) == (None, "Europe")
    distance = by_line(steps.cast_distance(spark, folder))
    assert [distance[i]["distance_km"] for i in (1, 7, 8)] == [1000.0, None, 0.0]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """Made-up landed tables with one flight over Europe."""
    root = str(tmp_path_factory.mktemp("landed"))
    payload = '{"aircraft": {"model": {"text": "Airbus A320"}}, "time": {"real": {"departure": 1709629200, "arrival": null}}}'
    when = dt.datetime(2024, 3, 5, 10, 1)
    tables = {
        "positions": [("sched_20240305T0955", 1, "a1", 1709632805, 0, "ALD", "AAA", "BBB", 50.0, 10.0, *[None] * 7, when)],
        "flight_details": [("sched_20240305T0955", "a1", when, payload)],
        "zones": [("europe", None, 36.0, 71.0, -10.0, 40.0)],
        "airlines": [(1, "Alder Air", "", "ALD")],
        "airports": [], "countries": [], "continents": [], "fetch_errors": [], "snapshot_rows": [],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_snapshot_line_and_calendar_keys(spark, landed):
    line = steps.assemble_snapshot(spark, landed).first()
    assert tuple(line) == ("sched_20240305T0955", "0", "a1", "2024-03-05 10:00:05", "Alder Air", "Airbus A320", "",
                           "2024-03-05 09:00:00", "", "None", "None", "europe")
    keys = steps.calendar_keys(spark, landed).first()
    assert (keys.year, keys.month_name, keys.day, keys.ymd, keys.stamp, keys.legacy_file) == (
        2024, "March", 5, "20240305", "202403051000", "flights20240305100.csv"
    )


def test_build_stores_its_parts(spark, landed):
    built = jobs.build_observations(spark, landed).collect()
    assert [(r.seq, r.zone_name, r.airline, r.model) for r in built] == [(1, "europe", "Alder Air", "Airbus A320")]
