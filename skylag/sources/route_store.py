"""The flight table arranged by route, so that a lookup reads a small part of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.functions.measures import normalize_code
from skylag.schema import FLIGHT_NAMES
from skylag.sources.summaries import stored_table

#: Parts of the stored table; a lookup reads one of them.
PARTS = 64
#: Tasks that may share the writing of one part, so that a busy route has more than one.
TASKS_PER_PART = 16


def route_part(origin: Column, dest: Column, parts: int) -> Column:
    return F.pmod(F.xxhash64(origin, dest), F.lit(parts)).cast("int")


def flights_by_route(flights: DataFrame, path: str, parts: int = PARTS) -> DataFrame:
    """The table at `path` with all rows of `flights`, stored first if it isn't there yet.

    All flights of a route are in one part, sorted by route, so within it a lookup also skips the
    blocks of other routes. `parts` can grow with the table; a store keeps the number it began with.
    """

    def arranged() -> DataFrame:
        spread = F.pmod(F.xxhash64(*FLIGHT_NAMES), F.lit(TASKS_PER_PART))
        part = route_part(F.col("origin"), F.col("dest"), parts)
        return flights.select(*FLIGHT_NAMES, part.alias("part")).repartition("part", spread).sortWithinPartitions("part", "origin", "dest")

    return stored_table(flights.sparkSession, path, arranged, "part")


def flights_of_route(stored: DataFrame, origin: str, dest: str, parts: int = PARTS) -> DataFrame:
    """Every flight of one route, from a store with so many parts. Codes are stripped and upper-cased; a blank one is an error."""
    codes = [normalize_code(c) for c in (origin, dest)]
    # Known before the query is planned, the number of the part lets Spark open no other.
    part = stored.sparkSession.range(1).select(route_part(F.lit(codes[0]), F.lit(codes[1]), parts)).first()[0]
    here = (F.col("part") == part) & (F.col("origin") == codes[0]) & (F.col("dest") == codes[1])
    return stored.where(here).select(*FLIGHT_NAMES)
