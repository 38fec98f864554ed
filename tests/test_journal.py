"""Flight and aircraft reports against brute force, on made-up records."""

import datetime as dt
import math
import random

from contrail.operators.journal import aircraft_rotations, fill_tracks, nearest_airports, zone_outages

RECORDS = "flight_id string, seq long, observed_at timestamp, latitude double, longitude double"


def km(a, b):
    (la, lo), (mb, mo) = (map(math.radians, p) for p in (a, b))
    hav = math.sin((mb - la) / 2) ** 2 + math.cos(la) * math.cos(mb) * math.sin((mo - lo) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, hav)))


def place(rng):
    return rng.choice((90.0, -90.0, rng.uniform(-90, 90))), rng.choice((180.0, -180.0, 179.999, rng.uniform(-180, 180), rng.uniform(170, 180)))


def test_nearest_airports_anywhere(spark):
    rng = random.Random(1)
    airports = [(f"A{i:02}", *place(rng)) for i in range(40)] + [("ZZZ", 10.0, 10.0), ("AAA", 10.0, 10.0)]
    points = [(i, *place(rng)) for i in range(300)] + [(300 + i, lat + 0.01, lon) for i, (_, lat, lon) in enumerate(airports) if lat < 89]
    found = nearest_airports(
        spark.createDataFrame(points, "id int, latitude double, longitude double"),
        spark.createDataFrame(airports, "iata string, latitude double, longitude double"), "id",
    ).collect()
    assert {r.id for r in found} == {p[0] for p in points} and len(found) == len(points)
    codes = {a[0]: a[1:] for a in airports}
    for r in found:
        own = next(p[1:] for p in points if p[0] == r.id)
        assert abs(r.km - min(km(own, a) for a in codes.values())) < 1e-4 and abs(r.km - km(own, codes[r.iata])) < 1e-4
        assert r.iata != "ZZZ"
    none = nearest_airports(
        spark.createDataFrame(points[:2], "id int, latitude double, longitude double"),
        spark.createDataFrame([], "iata string, latitude double, longitude double"), "id",
    )
    assert [(r.iata, r.km) for r in none.collect()] == [(None, None)] * 2


def test_filled_positions_divide_the_arc(spark):
    rng, start = random.Random(2), dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc).timestamp()
    rows, flights = [], {}
    for f in range(60):
        t, seen = start + rng.randint(0, 3000), {}
        for i in range(rng.randint(1, 6)):
            seen[t] = place(rng) if f % 3 else (50 + i / 100, 10.0)
            rows.append((f"f{f}", 10 * i + 5, dt.datetime.fromtimestamp(t), *seen[t]))
            rows.append((f"f{f}", 10 * i + 1, dt.datetime.fromtimestamp(t), 0.0, 0.0))  # a lower seq in the same second
            t += rng.choice((600, 7200, 7200 + rng.randint(-3000, 3000), 86400, 86401))
        flights[f"f{f}"] = seen
    opposite = [("o", 1, dt.datetime.fromtimestamp(start), 0.0, 0.0), ("o", 2, dt.datetime.fromtimestamp(start + 1800), 0.0, 180.0)]
    found = {(r.flight_id, r.position_at.timestamp()): (r.latitude, r.longitude) for r in fill_tracks(spark.createDataFrame(rows + opposite, RECORDS)).collect()}

    expected = {}
    for flight, seen in flights.items():
        times = sorted(seen)
        for a, b in zip(times, times[1:]):
            if b - a <= 86400:
                for t in range(math.ceil(a / 600) * 600, int(b) + 1, 600):
                    expected[flight, t] = (seen[a], seen[b], (t - a) / (b - a))
    assert {k for k in found if k[0] != "o"} == set(expected)
    for key, (a, b, part) in expected.items():
        whole, point = km(a, b), found[key]
        assert -180 <= point[1] <= 180
        assert abs(km(a, point) - part * whole) < 0.01 and abs(km(point, b) - (1 - part) * whole) < 0.01
    half = found["o", start + 600]
    assert len([k for k in found if k[0] == "o"]) == 4 and abs(km((0, 0), half) - math.pi * 6371 / 3) < 0.01


def test_rotations(spark):
    at = lambda hour: None if hour is None else dt.datetime(2025, 3, 5, hour)
    row = lambda flight, aircraft, dep, arr, sdep, sarr, origin, to: (flight, aircraft, at(dep), at(arr), at(sdep), at(sarr), origin, to)
    journal = spark.createDataFrame([
        row("c", "X", 9, 11, 8, 10, "BBB", "CCC"), row("a", "X", 5, 8, 5, 7, "AAA", "BBB"), row("b", "X", 12, None, None, None, None, None),
        row("d", "x", 6, 7, 6, 7, "AAA", "BBB"), row("e", None, 6, 7, 6, 7, "AAA", "BBB"), row("f", "X", None, 9, 8, 9, "AAA", "BBB"),
    ], "flight_id string, registration string, departed_at timestamp, arrived_at timestamp, sched_departure_at timestamp, "
       "sched_arrival_at timestamp, origin_airport_iata string, destination_airport_iata string")
    assert {tuple(r) for r in aircraft_rotations(journal).collect()} == {
        ("X", "a", "c", 3600, 3600, 3600, True), ("X", "c", "b", 3600, 3600, None, None),
    }


def test_outages(spark):
    runs = ["sched_20250305T0055", "manual_20250305T0300", "sched_20250305T0455", "sched_20250305T1455", "sched_20259999T0000", "odd", "manual_20250304T0000"]
    errors = [("manual_20250305T0300", "asia"), ("sched_20250305T0455", "asia"), ("sched_20250305T1455", "asia"), ("sched_20250305T1455", "europe"), ("odd", "europe")]
    found = zone_outages(
        spark.createDataFrame([(r,) for r in runs], "run_id string"), spark.createDataFrame(errors + errors, "run_id string, zone_name string"),
        spark.createDataFrame([("asia",), ("europe",)], "zone_name string"),
    )
    at = lambda hour: dt.datetime(2025, 3, 5, hour, 55)
    # slots begin at 0:55, 2:55, 4:55, ..., 14:55; the manual run falls into the second
    assert {tuple(r) for r in found.collect()} == {("asia", at(2), at(14), 3, 4), ("europe", at(6), at(14), 1, 4)}
    assert zone_outages(*(spark.createDataFrame([], s) for s in ("run_id string", "run_id string, zone_name string", "zone_name string"))).count() == 0
