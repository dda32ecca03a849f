"""Stored cubes and routes against the plain flight table, and search suggestions against brute force."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skylag.operators import airports, cube, seasonality, suggestions
from skylag.schema import AIRPORT_SEARCH_SCHEMA, FLIGHT_SCHEMA
from skylag.sources import route_store
from skylag.sources.flights import load_airport_searches, load_flights, table_path


@pytest.fixture(scope="module")
def flights(spark, sf0001):
    return load_flights(spark, table_path(sf0001, "flights"))


def counted(df):
    return Counter(map(str, df.collect()))


def test_filters_are_answered_from_the_cube(spark, flights, scratch_dir):
    path = os.path.join(scratch_dir, "cube")
    flights = flights.withColumn("origin", F.when(F.col("flight_month") != 2, F.col("origin")))
    cube.stored_cube(flights, path)
    monthly = {r["flight_month"]: r["flights"] for r in seasonality.monthly_seasonality(flights).collect()}
    found = cube.filtered_summary(spark, path, by=["flight_month"])
    assert {r["flight_month"]: r["flights"] for r in found.collect()} == monthly
    assert "PartitionFilters: [isnotnull(level" in found._jdf.queryExecution().toString()
    carrier = flights.where("carrier IS NOT NULL").first()["carrier"]
    (one,) = cube.filtered_summary(spark, path, flight_year=2020, carrier=carrier).collect()
    assert one["flights"] == flights.where((F.col("flight_year") == 2020) & (F.col("carrier") == carrier)).count()
    unknown = cube.filtered_summary(spark, path, origin=None).collect()
    assert [r["flights"] for r in unknown] == [flights.where("origin IS NULL").count()]
    with pytest.raises(ValueError):
        cube.filtered_summary(spark, path, dest="ABC")


def test_routes_are_read_from_their_part(flights, scratch_dir):
    path = os.path.join(scratch_dir, "routes")
    stored = route_store.flights_by_route(flights, path, parts=5)
    assert counted(stored.select(*flights.columns)) == counted(flights)
    top = flights.where("origin IS NOT NULL AND dest IS NOT NULL").groupBy("origin", "dest").count().orderBy(F.desc("count")).first()
    found = route_store.flights_of_route(stored, f" {top['origin'].lower()}\t", top["dest"], parts=5)
    assert counted(found) == counted(flights.where((F.col("origin") == top["origin"]) & (F.col("dest") == top["dest"])))
    assert "PartitionFilters: [isnotnull(part" in found._jdf.queryExecution().toString()
    assert route_store.flights_of_route(stored, "???", "???", parts=5).count() == 0
    with pytest.raises(ValueError):
        route_store.flights_of_route(stored, " ", "ABC", parts=5)


def edits(term, label):
    """Fewest edits between a term and any part of a label, cell by cell."""
    above = [0] * (len(label) + 1)
    for i, a in enumerate(term, 1):
        row = [i]
        for j, b in enumerate(label, 1):
            row.append(min(above[j] + 1, row[j - 1] + 1, above[j - 1] + (a != b)))
        above = row
    return min(above)


def plain_suggestions(searches, flights):
    departures = Counter(r["origin"] for r in flights.select("origin").collect())
    entries = [(r["airport"], r["origin_city"], r["label"]) for r in airports.airport_directory(flights).collect()]
    terms, result = Counter(r["term"].lower() for r in searches.where("term IS NOT NULL").collect()), {}
    for term, n in terms.items():
        if any(term in label.lower() for _, _, label in entries):
            continue
        best = None
        for airport, city, label in entries:
            named = bool(city and city.strip()) and city.lower() in term
            if not named and len(term) - len(label) > len(term) / 3:
                continue
            distance = 0 if named else edits(term, label.lower())
            if distance * 3 <= len(term):
                key = (distance, -departures[airport], airport, city is not None, city or "", label)
                best = min(best or key, key)
        result[term] = (n, best[0], best[2], best[5]) if best else (n, None, None, None)
    return result


def test_suggestions_equal_comparing_everything(spark, sf0001, flights):
    searches = load_airport_searches(spark, table_path(sf0001, "airport_searches"))
    some = flights.where("pmod(hash(origin), 4) = 0")
    label = airports.airport_directory(some).where("origin_city IS NOT NULL").first()["label"].lower()
    # Made-up terms: typing errors, pasted sentences, odd characters.
    made = [label[1:].replace("a", "e"), label[:3] + "x" + label[4:], "to " + label[6:] + " please", "%", "_", "", "zz", "é" * 9, "ünknown", "x" * 2000, "x" * 500 + label[6:]]
    row = searches.first().asDict()
    extra = spark.createDataFrame([tuple((row | {"search_id": 10**9 + i, "term": t}).values()) for i, t in enumerate(made * 2)], AIRPORT_SEARCH_SCHEMA)
    searches = searches.unionByName(extra)
    found = suggestions.misspelled_airport_searches(searches, some).collect()
    want = plain_suggestions(searches, some)
    assert {r["term"]: tuple(r)[1:] for r in found} == want and len(found) == len(want)
    assert sum(v[1] is not None for v in want.values()) > 3


def test_without_rows(spark, scratch_dir):
    none = spark.createDataFrame([], FLIGHT_SCHEMA)
    searches = spark.createDataFrame([], AIRPORT_SEARCH_SCHEMA)
    assert cube.summary_cube(none).count() == 0 and airports.airport_dimension(none).count() == 0
    assert suggestions.misspelled_airport_searches(searches, none).count() == 0
