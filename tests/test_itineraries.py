"""The most reliable itineraries: their chances by brute force, and that the named stops lead to them."""

import math

import pytest

from skylag.operators import network
from skylag.schema import FLIGHT_NAMES, FLIGHT_SCHEMA
from skylag.sources.flights import load_flights, table_path
from tests.compare import assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_chances_equal_trying_every_path(spark, data_root, scale):
    base = f"{data_root}/{scale}"
    flights = load_flights(spark, table_path(base, "flights"))
    found = network.most_reliable_itineraries(flights).checkpoint()
    assert_same(found.select("origin", "dest", "chance", "direct_chance"), duck(base), network.ITINERARY_CHANCES_SQL, ordered=False)
    chance = {(r["origin"], r["dest"]): r["chance"] for r in network.route_chances(flights).collect()}
    for r in found.collect():
        stops = [r["origin"], *(v for v in (r["first_via"], r["second_via"]) if v is not None), r["dest"]]
        assert len(stops) == r["legs"] + 1
        assert math.isclose(math.prod(chance[leg] for leg in zip(stops, stops[1:])), r["chance"])


def test_a_detour_can_beat_a_poor_direct_route(spark):
    made = [("A", "B", 0.0)] * 8 + [("B", "C", 0.0)] * 8 + [("A", "C", 99.0)] * 8 + [("C", "D", None), ("E", "E", 0.0), (None, "A", 0.0)]
    rows = [tuple({"origin": o, "dest": d, "arr_delay": late}.get(c) for c in FLIGHT_NAMES) for o, d, late in made]
    found = {(r["origin"], r["dest"]): r for r in network.most_reliable_itineraries(spark.createDataFrame(rows, FLIGHT_SCHEMA)).collect()}
    assert set(found) == {("A", "B"), ("B", "C"), ("A", "C"), ("C", "D"), ("B", "D"), ("A", "D")}
    best = found["A", "C"]
    assert (best["legs"], best["first_via"], best["second_via"]) == (2, "B", None)
    assert math.isclose(best["chance"], 0.81) and math.isclose(best["direct_chance"], 0.1)
    assert (found["A", "D"]["first_via"], found["A", "D"]["second_via"], found["A", "D"]["direct_chance"]) == ("B", "C", None)
    assert network.most_reliable_itineraries(spark.createDataFrame([], FLIGHT_SCHEMA)).count() == 0
