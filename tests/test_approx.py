"""Approximate jobs stay inside their stated error bounds against exact answers."""

import collections
import math

from contrail import jobs
from contrail.landed import Landed


def test_distance_percentiles_are_within_one_percent_of_rank(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    rows = Landed(spark, root).history_lines().where("distance_km <> 0").select(
        "origin_continent", "distance_km").collect()
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r.origin_continent].append(r.distance_km)
    result = {r.continent: r for r in jobs.distance_percentiles_approx(spark, root).collect()}
    assert set(result) == set(groups)
    for continent, values in groups.items():
        values.sort()
        n = len(values)
        got = result[continent]
        assert got.n == n
        assert got.p50_km <= got.p90_km <= got.p99_km
        for q, value in ((0.5, got.p50_km), (0.9, got.p90_km), (0.99, got.p99_km)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, f"{value} is not a distance of {continent}"
            assert min(abs(rank - target) for rank in ranks) <= 0.01 * n + 1


def test_distinct_flights_are_within_five_percent(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    exact = collections.defaultdict(set)
    for r in Landed(spark, root).observations().selectExpr("zone_name", "to_date(observed_at) AS day",
                                                            "flight_id").collect():
        exact[(r.zone_name, r.day)].add(r.flight_id)
    approx = {(r.zone_name, r.day): r.approx_flights for r in jobs.distinct_flights_approx(spark, root).collect()}
    assert set(approx) == set(exact)
    for key, flights in exact.items():
        assert abs(approx[key] - len(flights)) <= 0.05 * len(flights)
