"""Network jobs against plain-Python versions of the same algorithms on small data."""

import collections

import pytest

from contrail import jobs
from contrail.landed import Landed
from contrail.operators import network, traffic
from contrail.session import enable_checkpoints


@pytest.fixture(scope="module")
def edges(spark, data_dir):
    enable_checkpoints(spark)
    t = Landed(spark, f"{data_dir}/sf0.001").tables
    frame = network.route_edges(traffic.route_traffic(t.positions), t.airports)
    return frame, [(r.src, r.dst, r.w) for r in frame.collect()]


def test_components_match_union_find(edges):
    frame, rows = edges
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for s, d, _ in rows:
        a, b = find(s), find(d)
        if a != b:
            parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for node in list(parent):
        members[find(node)].append(node)
    expected = {n: (min(m), len(m)) for m in members.values() for n in m}
    actual = {r.iata: (r.component_id, r.component_size) for r in network.connected_components(frame).collect()}
    assert actual == expected


def test_pagerank_matches_power_iteration(edges):
    frame, rows = edges
    nodes = sorted({s for s, _, _ in rows} | {d for _, d, _ in rows})
    n = len(nodes)
    out_w = collections.Counter()
    for s, _, w in rows:
        out_w[s] += w
    score = {v: 1.0 / n for v in nodes}
    for _ in range(500):
        dangling = sum(score[v] for v in nodes if out_w[v] == 0)
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for s, d, w in rows:
            new[d] += 0.85 * score[s] * w / out_w[s]
        score = new
    actual = {r.iata: r.score for r in network.pagerank(frame).collect()}
    assert set(actual) == set(score)
    assert abs(sum(actual.values()) - 1.0) < 1e-9
    for v in nodes:
        assert actual[v] == pytest.approx(score[v], rel=1e-6, abs=1e-12)


def test_hops_match_breadth_first_search(spark, edges, data_dir):
    frame, rows = edges
    adjacency = collections.defaultdict(set)
    for s, d, _ in rows:
        adjacency[s].add(d)
    source = jobs.busiest_airports(spark, f"{data_dir}/sf0.001").where("rank = 1").first().iata
    expected, frontier = {source: 0}, [source]
    while frontier:
        nxt = []
        for v in frontier:
            for u in adjacency[v]:
                if u not in expected:
                    expected[u] = expected[v] + 1
                    nxt.append(u)
        frontier = nxt
    actual = {r.iata: r.hops for r in jobs.hops_from_airport(spark, f"{data_dir}/sf0.001").collect()}
    assert actual == expected
