"""Approximate summaries with bounded memory: distinct counts, quantiles, heavy hitters.

Each is one aggregation whose per-task state is a fixed-size sketch
(HyperLogLog, Greenwald-Khanna quantile summary, frequent-items sketch)
merged across tasks, so the cost stays one scan however large the table
or however skewed its keys. The HyperLogLog sketches count exactly while
they are small and switch to registers only for large cardinalities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# log2 of the HyperLogLog register count: 2^16 registers give about 0.4%
# relative standard error for the table-wide counts, 2^14 about 0.8% for
# the per-airport counts.
TABLE_LG_K = 16
GROUP_LG_K = 14
# Rank accuracy of percentile_approx: rank error at most values / accuracy.
QUANTILE_ACCURACY = 10_000
# The frequent-items sketch counts exactly while the distinct keys stay below about
# three quarters of its counters, and is otherwise off by at most about 3.5 x rows / counters.
LEAST_COUNTERS, MOST_COUNTERS = 10_000, 1_000_000
# Routes are reported from this part of the share on: the sketch is off by less than the rest.
REPORTED_FROM = 0.95


def _route_present() -> F.Column:
    return F.col("origin").isNotNull() & F.col("dest").isNotNull()


def _distinct_estimate(c: F.Column, lg_k: int) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)).cast("double")


def approx_distinct_routes(flights: DataFrame) -> DataFrame:
    """Estimated distinct directed routes, origins and destinations, in one pass.

    A route is keyed by the JSON text of its two codes, which keeps any two
    different pairs apart whatever characters the codes hold.
    """
    route = F.when(_route_present(), F.to_json(F.struct("origin", "dest")))
    return flights.agg(
        _distinct_estimate(route, TABLE_LG_K).alias("routes_estimate"),
        _distinct_estimate(F.col("origin"), TABLE_LG_K).alias("origins_estimate"),
        _distinct_estimate(F.col("dest"), TABLE_LG_K).alias("dests_estimate"),
    )


def approx_destinations_per_origin(flights: DataFrame) -> DataFrame:
    """Exact flights and estimated distinct destinations of every departure airport."""
    return (
        flights.where(F.col("origin").isNotNull())
        .groupBy("origin")
        .agg(
            F.count(F.lit(1)).alias("flights"),
            _distinct_estimate(F.col("dest"), GROUP_LG_K).alias("dests_estimate"),
        )
        .orderBy("origin")
    )


def approx_dep_delay_percentiles_by_carrier(flights: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of departure delay per airline.

    Each returned value is a delay of that airline whose rank is within
    values / QUANTILE_ACCURACY of the exact rank.
    """
    q = F.percentile_approx("dep_delay", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        flights.where(F.col("dep_delay").isNotNull())
        .groupBy("carrier")
        .agg(F.count(F.lit(1)).alias("values"), q.alias("_q"))
        .select(
            "carrier",
            "values",
            F.col("_q")[0].alias("median_dep_delay"),
            F.col("_q")[1].alias("p90_dep_delay"),
        )
        .orderBy("carrier")
    )


_ROUTE_KEY = T.StructType([T.StructField("origin", T.StringType()), T.StructField("dest", T.StringType())])


def approx_top_routes(flights: DataFrame, share: float = 0.01) -> DataFrame:
    """Routes carrying at least `share` of all flights, from a frequent-items sketch.

    No route that reaches the share is missed; a route just below it (from 95 % of it on) may
    be reported too. The sketch has as many counters as the share needs and is built in the
    same single aggregation that counts the rows. A share below 0.01 % needs an exact count.
    """
    counters = max(LEAST_COUNTERS, int(100 / share))
    if counters > MOST_COUNTERS:
        raise ValueError("share is too small for a sketch of bounded size; count the routes exactly")
    k = int(1 / (REPORTED_FROM * share)) + 1
    key = F.to_json(F.struct("origin", "dest"))
    summary = flights.where(_route_present()).select(key.alias("_key")).agg(
        F.expr(f"approx_top_k(_key, {k}, {counters})").alias("_top"),
        F.count(F.lit(1)).alias("_n"),
    )
    items = summary.select("_n", F.explode("_top").alias("_t"))
    route = F.from_json(F.col("_t.item"), _ROUTE_KEY)
    return (
        items.where(F.col("_t.count") >= F.lit(REPORTED_FROM * share) * F.col("_n"))
        .select(
            route["origin"].alias("origin"),
            route["dest"].alias("dest"),
            F.col("_t.count").cast("double").alias("est_flights"),
        )
        .orderBy(F.desc("est_flights"), "origin", "dest")
    )
