"""Change points against trying every cut, delay percentiles against sorted delays, and stored months."""

import itertools
import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from skylag.operators import disruptions, shifts
from skylag.schema import FLIGHT_NAMES, FLIGHT_SCHEMA
from skylag.sources import delay_summaries
from skylag.sources.deliveries import Commits
from skylag.sources.flights import load_flights, table_path


def made_flights(spark, rows):
    """A flight table of made-up rows that have only some columns."""
    return spark.createDataFrame([tuple(r.get(c) for c in FLIGHT_NAMES) for r in rows], FLIGHT_SCHEMA)


def cost(values, weights, starts, penalty):
    total = penalty * len(starts)
    for start, end in zip(starts, [*starts[1:], len(values)]):
        v, w = values[start:end], weights[start:end]
        total += (w * (v - (v * w).sum() / w.sum()) ** 2).sum()
    return total


def test_cuts_cost_no_more_than_any_others():
    rng = np.random.default_rng(5)
    for penalty in (0.0, 0.0005, 0.01, 1.0):
        values, weights = rng.normal(0, 0.1, 9) + np.repeat([0, 0.2, 0.1], 3), rng.random(9)
        weights /= weights.sum()
        ways = ([0, *cuts] for size in range(9) for cuts in itertools.combinations(range(1, 9), size))
        least = min(cost(values, weights, way, penalty) for way in ways)
        assert math.isclose(cost(values, weights, shifts.best_cuts(values, weights, penalty), penalty), least, abs_tol=1e-12)


def test_a_lasting_change_is_found_and_a_common_one_is_not(spark):
    rows = []
    for number in range(12):
        year, month = 2020 + (number + 6) // 12, (number + 6) % 12 + 1
        for origin, late in (("AAA", 2 if number < 5 else 8), ("BBB", 3), ("CCC", 3), (None, 3)):
            # Everyone is late more often in one month.
            late += 2 * (number == 8)
            rows += [{"flight_year": year, "flight_month": month, "origin": origin, "dep_delay": 15.0 if k < late else (None, 14.0)[k % 2]} for k in range(10)]
    rows += [{"flight_year": 2020, "flight_month": 7, "origin": "DDD"}] * 10
    found = shifts.late_rate_change_points(made_flights(spark, rows), min_flights=100, penalty=0.01).orderBy("origin", "segment").collect()
    assert [tuple(r)[:5] for r in found if r["origin"] == "AAA"] == [("AAA", 1, "2020-07", "2020-11", 50), ("AAA", 2, "2020-12", "2021-06", 70)]
    assert {r["origin"] for r in found} == {"AAA", "BBB", "CCC"}
    assert math.isclose(found[0]["dep_late_rate"], 0.2) and math.isclose(found[1]["dep_late_rate"], 58 / 70)
    assert shifts.late_rate_change_points(made_flights(spark, [])).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_percentiles_are_close_in_rank(spark, data_root, scratch_dir, scale):
    flights = load_flights(spark, table_path(f"{data_root}/{scale}", "flights"))
    delay_summaries.store_monthly_delays(flights, scratch_dir)
    delays = defaultdict(list)
    for r in flights.where("origin IS NOT NULL AND dep_delay IS NOT NULL").select("origin", "flight_year", "flight_month", "dep_delay").collect():
        delays[r[0], r[1] * 12 + r[2]].append(r[3])
    found = delay_summaries.delay_percentiles_by_period(spark, scratch_dir).collect()
    assert {(r["origin"], r["flight_year"] * 12 + r["flight_month"]) for r in found} == set(delays) and len(found) == len(delays)
    for r in found:
        until = r["flight_year"] * 12 + r["flight_month"]
        values = np.sort(np.concatenate([delays.get((r["origin"], m), []) for m in range(until - 11, until + 1)]))
        assert r["values"] == len(values)
        for p, delay in ((0.5, r["median_dep_delay"]), (0.9, r["p90_dep_delay"])):
            wanted, allowed = math.ceil(p * len(values)), max(1, len(values) / 100)
            first, last = np.searchsorted(values, delay, "left") + 1, np.searchsorted(values, delay, "right")
            assert first <= last and first - allowed <= wanted <= last + allowed


def test_only_new_and_changed_months_are_stored(spark, scratch_dir):
    def month(number, *delays):
        return [{"flight_year": 2021, "flight_month": number, "origin": "AAA", "dep_delay": d} for d in delays]

    store = delay_summaries.store_monthly_delays
    first = 2021 * 12
    assert store(made_flights(spark, month(1, 1.0, 2.0) + month(2, 5.0)), scratch_dir) == [first, first + 1]
    folders = Commits(spark, scratch_dir).latest()[1]["parts"]
    assert store(made_flights(spark, month(1, 2.0, 1.0) + month(2, 5.0)), scratch_dir) == []
    assert store(made_flights(spark, month(2, 5.0, 5.0) + month(3, 9.0, None)), scratch_dir) == [first + 1, first + 2]
    assert Commits(spark, scratch_dir).latest()[1]["parts"][str(first)] == folders[str(first)]
    found = delay_summaries.delay_percentiles_by_period(spark, scratch_dir, months=2).orderBy("flight_month").collect()
    assert [tuple(r)[2:5] for r in found] == [(1, 2, 1.0), (2, 4, 2.0), (3, 3, 5.0)]


def test_without_rows(spark, scratch_dir):
    none = made_flights(spark, [])
    assert delay_summaries.store_monthly_delays(none, scratch_dir) == []
    assert delay_summaries.delay_percentiles_by_period(spark, scratch_dir).count() == 0
    assert disruptions.disruption_patterns(none).count() == 0
    assert disruptions.disruption_patterns(made_flights(spark, [{"cancelled": False}, {"cancelled": None}])).count() == 0


def test_patterns_of_made_up_cancellations(spark):
    rows = [{"carrier": "X", "origin": "AAA", "cancelled": True}] * 3 + [{"carrier": "X", "origin": None, "cancelled": False}]
    rows += [{"carrier": "Y", "origin": "AAA", "cancelled": False}] * 5 + [{"carrier": "Y", "origin": "BBB", "cancelled": True}]
    found = disruptions.disruption_patterns(made_flights(spark, rows), min_share=0.75)
    assert {tuple(r)[4:9] for r in found.where(F.col("flight_year").isNull()).collect()} == {("X", None, None, 4, 3), ("X", "AAA", None, 3, 3)}
