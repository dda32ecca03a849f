"""Graph and sketch queries against brute-force answers computed in the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from skylag.operators import network, sketches
from skylag.plans import jobs
from skylag.schema import FLIGHT_SCHEMA
from tests.compare import assert_same, duck


def _flights(spark, pairs):
    """Flights with only the route columns set (made up for the test)."""
    rows = []
    for o, d in pairs:
        row = [None] * len(FLIGHT_SCHEMA.fields)
        row[0], row[1], row[2] = 2020, 1, 1
        row[5], row[7] = o, d
        rows.append(row)
    return spark.createDataFrame(rows, FLIGHT_SCHEMA)


def _pagerank(pairs):
    nodes = sorted({x for p in pairs for x in p if x is not None})
    idx = {a: i for i, a in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for o, d in pairs:
        if o is not None and d is not None:
            w[idx[o], idx[d]] += 1
    out = w.sum(1)
    p = np.where(out[:, None] > 0, w / np.where(out[:, None] > 0, out[:, None], 1), 1.0 / n)
    x = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    return {a: x[i] / x.sum() for a, i in idx.items()}


def _components(pairs):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            a = parent[a]
        return a

    for o, d in pairs:
        for x in (o, d):
            if x is not None:
                find(x)
        if o is not None and d is not None:
            ra, rb = find(o), find(d)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for a in parent:
        groups.setdefault(find(a), []).append(a)
    return {a: (min(g), len(g)) for g in groups.values() for a in g}


# Odd rows: a self-loop, a repeated route, NULL codes, a dest-only airport
# (dangling) and an isolated pair.
PAIRS = [
    ("AAA", "BBB"), ("BBB", "AAA"), ("AAA", "BBB"), ("BBB", "CCC"), ("CCC", "DDD"),
    ("EEE", "FFF"), ("GGG", "GGG"), (None, "AAA"), ("HHH", None), ("AAA", "CCC"),
]


def test_hub_rank_matches_linear_solve(spark):
    got = {r.airport: (r.score, r.hub_rank) for r in network.airport_hub_rank(_flights(spark, PAIRS)).collect()}
    want = _pagerank(PAIRS)
    assert set(got) == set(want)
    for a, s in want.items():
        assert math.isclose(got[a][0], s, rel_tol=1e-9)
    order = sorted(want, key=lambda a: (-want[a], a))
    assert [got[a][1] for a in order] == list(range(1, len(order) + 1))


def test_components_match_union_find(spark):
    got = {r.airport: (r.component_id, r.component_size)
           for r in network.route_graph_components(_flights(spark, PAIRS)).collect()}
    assert got == _components(PAIRS)


def test_graph_queries_on_tables(spark, sf001):
    pairs = [(r.origin, r.dest) for r in jobs.flights_of(spark, sf001).select("origin", "dest").collect()]
    got = {r.airport: r.score for r in jobs.airport_hub_rank_job(spark, sf001).collect()}
    want = _pagerank(pairs)
    assert max(abs(got[a] - s) / s for a, s in want.items()) < 1e-9
    comp = {r.airport: (r.component_id, r.component_size) for r in jobs.route_graph_components_job(spark, sf001).collect()}
    assert comp == _components(pairs)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_two_leg_connections(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    assert_same(jobs.two_leg_connections_job(spark, base), duck(base), network.TWO_LEG_CONNECTIONS_SQL)


def test_two_leg_small(spark):
    rows = network.two_leg_connections(_flights(spark, PAIRS)).collect()
    assert [(r.origin, r.dest, r.via_airports) for r in rows] == [
        ("AAA", "DDD", 1), ("BBB", "DDD", 1),
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_sketches_within_bounds(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    con = duck(base)
    r = jobs.approx_distinct_routes_job(spark, base).first()
    routes, origins, dests = con.execute(
        "SELECT count(DISTINCT (origin, dest)) FILTER (WHERE origin IS NOT NULL AND dest IS NOT NULL),"
        " count(DISTINCT origin), count(DISTINCT dest) FROM flights").fetchall()[0]
    for est, exact in [(r.routes_estimate, routes), (r.origins_estimate, origins), (r.dests_estimate, dests)]:
        assert abs(est - exact) <= 0.02 * exact
    per_origin = {x.origin: (x.flights, x.dests_estimate) for x in jobs.approx_destinations_per_origin_job(spark, base).collect()}
    exact = {o: (n, d) for o, n, d in con.execute(
        "SELECT origin, count(*), count(DISTINCT dest) FROM flights WHERE origin IS NOT NULL GROUP BY origin").fetchall()}
    assert set(per_origin) == set(exact)
    for o, (n, d) in exact.items():
        assert per_origin[o][0] == n and abs(per_origin[o][1] - d) <= 0.05 * d


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_percentiles_rank_bound(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    values = {}
    for carrier, v in duck(base).execute(
            "SELECT carrier, dep_delay FROM flights WHERE dep_delay IS NOT NULL").fetchall():
        values.setdefault(carrier, []).append(v)
    got = {r.carrier: r for r in jobs.approx_dep_delay_percentiles_by_carrier_job(spark, base).collect()}
    assert set(got) == set(values)
    for c, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[c]["values"] == n
        for p, v in [(0.5, got[c].median_dep_delay), (0.9, got[c].p90_dep_delay)]:
            target = math.ceil(p * n)
            slack = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, x in enumerate(vs) if x == v]
            assert ranks and any(abs(k - target) <= slack for k in ranks)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_routes_heavy_hitters(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    con = duck(base)
    counts = dict(((o, d), c) for o, d, c in con.execute(
        "SELECT origin, dest, count(*) FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL"
        " GROUP BY 1, 2").fetchall())
    n = sum(counts.values())
    got = {(r.origin, r.dest): r.est_flights for r in jobs.approx_top_routes_job(spark, base).collect()}
    for route, c in counts.items():
        if c >= 0.01 * n:
            assert route in got
    for route, est in got.items():
        assert counts[route] >= 0.009 * n
        assert abs(est - counts[route]) <= 0.001 * n


def test_top_routes_share_parameter(spark):
    pairs = [("AAA", "BBB")] * 50 + [("BBB", "CCC")] * 30 + [("CCC", "DDD")] * 20
    got = [(r.origin, r.dest, r.est_flights) for r in sketches.approx_top_routes(_flights(spark, pairs), 0.25).collect()]
    assert got == [("AAA", "BBB", 50.0), ("BBB", "CCC", 30.0)]


def test_a_long_chain_of_airports_is_one_component(spark):
    codes = [f"A{k:03d}" for k in range(150)]
    got = network.route_graph_components(_flights(spark, list(zip(codes, codes[1:])) + [("ZZ1", "ZZ2")])).collect()
    assert {(r.component_id, r.component_size) for r in got} == {("A000", 150), ("ZZ1", 2)}


def test_a_route_exactly_at_the_share_is_reported(spark):
    pairs = [("AAA", "BBB")] * 7 + [("AAA", f"C{k:02d}") for k in range(93)]
    got = sketches.approx_top_routes(_flights(spark, pairs), 0.07).collect()
    assert [(r.origin, r.dest, r.est_flights) for r in got] == [("AAA", "BBB", 7.0)]
