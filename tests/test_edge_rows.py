"""Hand-written flights with known answers: thresholds, NULLs, rounding and risk bands.

All rows are made up for the test.
"""

from __future__ import annotations

import math

import pytest
from skylag.operators import airports, carriers, quality, routes, seasonality
from skylag.schema import FLIGHT_NAMES, FLIGHT_SCHEMA, SOURCE_NAMES
from skylag.sources.flights import MissingColumnsError, conform_flights, flight_count

# carrier, origin, dest, dep_delay, arr_delay, taxi_out, taxi_in, cancelled, diverted
EDGE = [
    ("X", "AAA", "BBB", 15.0, 15.0, 10.0, 5.0, False, False),
    ("X", "AAA", "BBB", 14.0, 20.0, 10.0, 5.0, False, False),
    ("X", "AAA", "BBB", 0.0, -5.0, 10.0, 5.0, False, False),
    ("X", "AAA", "BBB", -3.0, 14.0, 10.0, 5.0, False, False),
    ("X", "AAA", "BBB", None, None, None, None, True, False),
    ("X", "AAA", "BBB", 40.0, None, None, None, True, False),
    ("Y", "BBB", "AAA", 30.0, None, 20.0, None, False, True),
    ("Y", "BBB", "AAA", 20.0, -2.0, 8.0, 4.0, False, False),
    ("Y", "BBB", "AAA", 10.0, None, 12.0, 4.0, False, False),
    ("Y", "CCC", "AAA", -1.0, -1.0, 30.0, 4.0, False, False),
    ("Y", "BBB", "DDD", 60.0, 50.0, 9.0, 9.0, None, False),
    ("Z", None, "AAA", 5.0, None, 7.0, 4.0, False, False),
]


def _clip(x):
    return None if x is None else max(x, 0.0)


def _flight(carrier, origin, dest, dep, arr, tout, tin, canc, div, year=2020, month=1):
    return (
        year, month, 1, carrier, carrier, origin,
        None if origin is None else f"{origin} City, ST", dest, "0600-0659",
        tout, tin, dep, _clip(dep), arr, _clip(arr), canc, div,
    )


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame([_flight(*r) for r in EDGE], FLIGHT_SCHEMA)


def test_monthly_and_yearly(edge):
    (m,) = seasonality.monthly_seasonality(edge).collect()
    assert m.flights == 12
    assert math.isclose(m.dep_late_rate, 5 / 12)
    assert math.isclose(m.avg_dep_delay_minutes, 194 / 11)
    assert math.isclose(m.cancel_rate, 2 / 11)
    (y,) = seasonality.yearly_disruptions(edge).collect()
    assert (y.cancelled_flights, y.diverted_flights) == (2, 1)


def test_recovery_and_severity(edge):
    rec = [(r.carrier, r.delayed_flights, r.avg_minutes_recovered) for r in carriers.carrier_recovery(edge).collect()]
    assert rec == [("Y", 2, 22.0), ("X", 2, -3.0), ("Z", 1, None)]
    sev = [(r.carrier, r.avg_dep_delay_minutes, r.avg_arr_delay_minutes) for r in carriers.carrier_severity(edge).collect()]
    assert sev == [("Y", 30.0, 25.0), ("X", 23.0, 17.5), ("Z", 5.0, None)]
    long = carriers.carrier_severity_long(edge).collect()
    assert len(long) == 6 and sum(r.minutes is None for r in long) == 1


def test_taxi_threshold_is_strict(edge):
    rows = airports.taxi_out_ranking(edge, min_flights=1).collect()
    assert [(r.origin, r.avg_taxi_out) for r in rows] == [("AAA", 10.0), ("BBB", 10.0)]


def test_delay_balance_and_bounds(edge):
    rows = airports.airport_delay_balance(edge, min_departures=0).collect()
    assert [tuple(r)[:5] + (r.delay_role,) for r in rows] == [
        ("BBB", 2, 0.5, 4, 0.5, "balanced"),
        ("AAA", 4, 0.25, 4, 0.0, "generator"),
    ]
    (b,) = airports.airport_rate_bounds(edge, min_departures=0).collect()
    assert (b.lower_pct, b.upper_pct) == (-2.0, 52.0)
    (empty,) = airports.airport_rate_bounds(edge, min_departures=10**9).collect()
    assert (empty.lower_pct, empty.upper_pct) == (None, None)


def test_directory_and_search(edge):
    d = airports.airport_directory(edge).collect()
    assert [r.airport for r in d] == ["AAA", "BBB", "CCC"]
    assert (d[0].label, d[0].city_name) == ("AAA - AAA City, ST", "AAA City")
    assert [r.airport for r in airports.airport_search(edge, "bbb c").collect()] == ["BBB"]
    assert airports.airport_search(edge, "%").collect() == []
    assert [r.match_rank for r in airports.airport_search(edge, "").collect()] == [1, 2, 3]


def test_route_stats(edge):
    (r,) = routes.route_stats(edge, " aaa\t", "bbb").collect()
    assert (r.flights, r.dep_late_pct, r.arr_late_pct, r.avg_positive_dep_delay, r.cancel_pct, r.risk_band) == (
        6, 33.3, 33.3, 23.0, 33.3, "high",
    )
    (c,) = routes.route_stats(edge, "CCC", "AAA").collect()
    assert (c.flights, c.dep_late_pct, c.arr_late_pct, c.avg_positive_dep_delay, c.cancel_pct, c.risk_band) == (
        1, 0.0, 0.0, 0.0, 0.0, "low",
    )
    (d,) = routes.route_stats(edge, "BBB", "DDD").collect()
    assert d.cancel_pct == 0.0
    assert routes.route_stats(edge, "AAA", "CCC").collect() == []
    with pytest.raises(ValueError):
        routes.route_stats(edge, "  ", "AAA")
    table = {(t.origin, t.dest): tuple(t) for t in routes.route_risk_table(edge).collect()}
    assert table[("AAA", "BBB")] == tuple(r)
    assert sum(t[2] for t in table.values()) == 12


@pytest.mark.parametrize(
    "late,total,pct,band",
    [(1, 16, 6.2, "low"), (3, 2000, 0.1, "low"), (3, 20, 15.0, "moderate"), (1, 4, 25.0, "high"),
     (624, 2500, 25.0, "high")],
)
def test_rounding_and_bands(spark, late, total, pct, band):
    rows = [_flight("X", "AAA", "BBB", 20.0 if i < late else 0.0, 0.0, 5.0, 5.0, False, False) for i in range(total)]
    (r,) = routes.route_stats(spark.createDataFrame(rows, FLIGHT_SCHEMA), "AAA", "BBB").collect()
    assert (r.dep_late_pct, r.risk_band) == (pct, band)


def test_risk_band_summary_has_three_rows(edge):
    rows = [tuple(r) for r in routes.risk_band_summary(edge).collect()]
    assert [r[0] for r in rows] == ["high", "moderate", "low"]
    assert sum(r[2] for r in rows) == 12


def test_consistency_and_duplicates(spark, edge):
    (c,) = quality.delay_consistency_check(edge).collect()
    assert (c.rows, c.dep_minutes_mismatch, c.both_flags, c.null_flags) == (12, 0, 0, 1)
    assert c.cancelled_with_departure == 1
    doubled = edge.unionByName(edge.limit(2)).unionByName(edge.limit(1))
    (d,) = quality.duplicate_flight_rows(doubled).collect()
    assert tuple(d) == (15, 12, 3, 2, 3)
    (e,) = quality.duplicate_flight_rows(edge.limit(0)).collect()
    assert tuple(e) == (0, 0, 0, 0, 0)


def test_flight_count_and_load(spark, edge):
    assert flight_count(edge).first().flights == 12
    assert flight_count(edge.limit(0)).first().flights == 0
    renamed = edge.toDF(*SOURCE_NAMES)
    assert [tuple(r) for r in conform_flights(renamed).collect()] == [tuple(r) for r in edge.collect()]
    without_operating = renamed.drop("CompanhiaOperacional")
    loaded = conform_flights(without_operating)
    assert loaded.columns == FLIGHT_NAMES and loaded.where("operating_carrier IS NOT NULL").count() == 0
    with pytest.raises(MissingColumnsError) as err:
        conform_flights(edge.drop("dest", "taxi_in"))
    assert "dest" in str(err.value) and "taxi_in" in str(err.value)


def test_percentiles_nearest_rank(spark):
    rows = [_flight("X", "AAA", "BBB", float(v), 0.0, 1.0, 1.0, False, False) for v in range(1, 13)]
    rows.append(_flight("X", "AAA", "BBB", None, 0.0, 1.0, 1.0, False, False))
    (p,) = carriers.dep_delay_percentiles_by_carrier(spark.createDataFrame(rows, FLIGHT_SCHEMA)).collect()
    assert (p["values"], p.median_dep_delay, p.p90_dep_delay) == (12, 6.0, 11.0)


def test_carrier_rank_by_year_previous(spark):
    rows = [
        _flight("A", "X", "Y", 20.0, 0.0, 1.0, 1.0, False, False, year=2019),
        _flight("B", "X", "Y", 0.0, 0.0, 1.0, 1.0, False, False, year=2019),
        _flight("A", "X", "Y", 0.0, 0.0, 1.0, 1.0, False, False, year=2020),
        _flight("B", "X", "Y", 30.0, 0.0, 1.0, 1.0, False, False, year=2020),
        _flight("C", "X", "Y", 30.0, 0.0, 1.0, 1.0, False, False, year=2021),
    ]
    got = [(r.flight_year, r.carrier, r.year_rank, r.previous_rank)
           for r in carriers.carrier_rank_by_year(spark.createDataFrame(rows, FLIGHT_SCHEMA)).collect()]
    assert got == [(2019, "A", 1, None), (2019, "B", 2, None), (2020, "B", 1, 2), (2020, "A", 2, 1),
                   (2021, "C", 1, None)]


def test_severity_histogram_shares(edge):
    rows = carriers.delay_severity_histogram(edge).collect()
    by_carrier = {}
    for r in rows:
        by_carrier.setdefault(r.carrier, 0.0)
        by_carrier[r.carrier] += r.share
    assert all(math.isclose(v, 1.0) for v in by_carrier.values())
    assert [(r.carrier, r.bucket, r.flights) for r in rows if r.carrier == "X"] == [
        ("X", "01-14", 1), ("X", "15-59", 2),
    ]


def test_worst_origins_limit_ties_and_cut(spark):
    rows = [(o, 20.0 if late else 0.0) for o, lates in [("BBB", (1, 1, 0)), ("AAA", (1, 1, 0)), ("CCC", (1, 1)), (None, (1, 1, 1)), ("DDD", (0, 0, 0))] for late in lates]
    flights = spark.createDataFrame([_flight("X", o, "ZZZ", d, d, 5.0, 5.0, False, False) for o, d in rows], FLIGHT_SCHEMA)
    got = [(r.origin, r.flights, round(r.dep_late_pct, 3)) for r in airports.worst_origin_airports(flights, min_flights=2, k=3).collect()]
    assert got == [(None, 3, 100.0), ("AAA", 3, 66.667), ("BBB", 3, 66.667)]


def test_taxi_in_limit_ties_and_cut(spark):
    rows = [(d, t) for d, times in [("BBB", (8.0, 10.0, 9.0)), ("AAA", (9.0, None, 9.0)), ("CCC", (50.0, 50.0)), (None, (12.0,) * 3), ("DDD", (1.0,) * 3)] for t in times]
    flights = [_flight("X", "ZZZ", d, 0.0, 0.0, 5.0, t, False, False) for d, t in rows]
    flights += [_flight("X", "ZZZ", "CCC", 0.0, 0.0, 5.0, 90.0, True, False), _flight("X", "ZZZ", "CCC", 0.0, 0.0, 5.0, 90.0, None, False)]
    got = airports.taxi_in_ranking(spark.createDataFrame(flights, FLIGHT_SCHEMA), min_flights=2, k=3).collect()
    assert [(r.dest, r.flights, r.avg_taxi_in) for r in got] == [(None, 3, 12.0), ("AAA", 3, 9.0), ("BBB", 3, 9.0)]


def test_codeshare_pairs_limit_and_order(spark):
    operating = FLIGHT_NAMES.index("operating_carrier")
    flights = []
    for carrier, by, delays in [("X", "X1", (0.0, 0.0)), ("X", "X3", (15.0, 0.0)), ("X", "X2", (15.0, None)), ("X", "X4", (90.0,)), (None, None, (14.0, 16.0)), ("A", "A1", (0.0, 0.0))]:
        for delay in delays:
            row = list(_flight(carrier, "AAA", "BBB", delay, delay, 5.0, 5.0, False, False))
            row[operating] = by
            flights.append(tuple(row))
    got = carriers.codeshare_delays(spark.createDataFrame(flights, FLIGHT_SCHEMA), min_flights=1).collect()
    assert [(r.carrier, r.operating_carrier, r.dep_late_pct) for r in got] == [(None, None, 50.0), ("A", "A1", 0.0), ("X", "X2", 50.0), ("X", "X3", 50.0), ("X", "X1", 0.0)]
