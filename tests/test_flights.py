"""Flights in progress, completed routes and detail documents, against brute force on made-up rows."""

import datetime as dt
import random
from collections import Counter

from contrail.operators.details import route_codes, scan_details
from contrail.operators.enrich import with_completed_routes
from contrail.operators.ranking import running_totals
from contrail.operators.traffic import peak_flights_in_progress


def test_peak_equals_a_count_of_every_second(spark):
    rng = random.Random(1)
    flights = []
    for _ in range(3000):  # one airline holds most of the flights
        start = rng.randint(0, 2000)
        flights.append((rng.choice(["big"] * 8 + ["small", None]), start, start + rng.randint(-5, 60)))
    flights += [("none", None, 5), ("none", 5, None), ("none", 5, 4), ("short", 7, 7)]
    found = peak_flights_in_progress(spark.createDataFrame(flights, "airline string, departure long, arrival long")).collect()
    per_second = {}
    for airline, start, end in flights:
        if start is not None and end is not None:
            for second in range(start, end + 1):
                per_second.setdefault(airline, Counter())[second] += 1
    expected = {a: (max(c.values()), min(s for s in c if c[s] == max(c.values()))) for a, c in per_second.items()}
    assert {r.airline: (r.n_flights, int(r.peak_at.timestamp())) for r in found} == expected


def test_running_totals_across_slices(spark):
    rows = [(group, i, i % 7 - 3) for group in ("a", None) for i in range(500)] + [("b", 3, 9)]
    table = spark.createDataFrame(rows, "g string, i int, v int").repartition(5)
    found = running_totals(table, ["g"], "i", "v", "total").collect()
    assert {(r.g, r.i): r.total for r in found} == {
        (g, i): sum(v for h, j, v in rows if h == g and j <= i) for g, i, _ in rows
    }


def _documents(spark, payloads):
    rows = [(f"r{i}", flight, dt.datetime(2025, 1, 1 + i), payload) for i, (flight, payload) in enumerate(payloads)]
    return spark.createDataFrame(rows, "run_id string, flight_id string, fetched_at timestamp, payload string")


def test_only_a_whole_object_counts_as_parsed(spark):
    payloads = ['{"a":1}', ' {"a":{"b":[]}} ', '{"a":1}]x', '{"a":1}x', '{"a":1},{"b":2}', '{"a":', '{"a":"', "[]", "1", "null", "", None, "{}"]
    parsed = scan_details(_documents(spark, [(str(i), p) for i, p in enumerate(payloads)])).collect()
    assert {int(r.flight_id) for r in parsed if r.payload_ok} == {0, 1, 12}


def test_blank_and_unknown_codes_are_filled(spark):
    code = lambda origin, destination: f'{{"airport":{{"origin":{{"code":{{"iata":{origin}}}}},"destination":{{"code":{{"iata":{destination}}}}}}}}}'
    documents = _documents(spark, [
        ("f", code('"AAA"', '"BBB"')), ("f", code('"CCC"', '"ZZZ"')), ("f", code("null", "7")), ("f", code('"AAA"', '"AAA"') + "]x"),
        ("f", None), ("g", code('"ZZZ"', '"BBB"')),
    ])
    airports = spark.createDataFrame([("AAA",), ("BBB",), ("CCC",)], "iata string")
    records = spark.createDataFrame(
        [(1, "f", "", "ZZZ"), (2, "f", "AAA", None), (3, "g", "zzz", ""), (4, "h", "", "BBB")],
        "seq long, flight_id string, origin_airport_iata string, destination_airport_iata string",
    )
    found = with_completed_routes(records, route_codes(documents, airports), airports).select(
        "seq", "origin_airport_iata", "destination_airport_iata", "origin_filled", "destination_filled"
    )
    assert {tuple(r) for r in found.collect()} == {
        (1, "CCC", "BBB", True, True), (2, "AAA", "BBB", False, True), (3, None, "BBB", False, True), (4, None, "BBB", False, False),
    }
