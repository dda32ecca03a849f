"""The route network: connected parts, hub importance and one-stop connections.

The flight table is first reduced to its distinct directed routes (one
partial/final aggregate), so every graph step below works on at most
airports x airports rows however many flights there are. Iterative
algorithms run as repeated DataFrame joins and aggregations; lineage is cut
with reliable checkpoints in the session's checkpoint folder, so a lost
executor never forces a recomputation from the first iteration.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions.measures import arr_late

# PageRank damping: the chance that the random surfer follows a route.
DAMPING = 0.85
# Stop PageRank once a round moves the scores (L1) by less than this over N;
# the remaining error is then below about 4e-8 of the smallest score.
RANK_TOLERANCE = 1e-9
# Rounds between convergence checks.
CHECK_EVERY = 4


def _require_checkpoint_dir(df: DataFrame) -> None:
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError("set spark.checkpoint.dir (a shared folder) before running graph jobs")


def route_weights(flights: DataFrame) -> DataFrame:
    """Directed routes with both codes known and their flight counts (src, dst, w)."""
    return (
        flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
        .groupBy(F.col("origin").alias("src"), F.col("dest").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w"))
    )


def airports_of(flights: DataFrame) -> DataFrame:
    """Every non-NULL origin or destination code, once."""
    return (
        flights.select(F.explode(F.array("origin", "dest")).alias("airport"))
        .where(F.col("airport").isNotNull())
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for each node in the undirected `edges` (src, dst); component is its smallest node.

    Alternates two steps until no edge changes. First each node hands its larger neighbours
    its smallest neighbour, then each node points its smaller neighbours at the smallest of
    them. Both keep the components and shorten paths, so that long chains need few rounds.
    Loops count as nodes without neighbours. What a round holds is at most one row for each edge.
    """
    _require_checkpoint_dir(edges)
    high, low = F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")
    now = edges.select(high, low).distinct().checkpoint()
    loops = now.where(F.col("src") == F.col("dst"))
    now = now.where(F.col("src") != F.col("dst"))

    def digest(links: DataFrame):
        row_hash = F.xxhash64("src", "dst").cast("decimal(20,0)")
        return links.agg(F.count(F.lit(1)), F.sum(row_hash)).first()

    before, after = None, digest(now)
    while before != after:
        both = now.union(now.select("dst", "src"))
        least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("least"))
        wide = both.where(F.col("dst") > F.col("src")).join(least, "src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        # A node's own edge to its smallest neighbour stays, so that nothing comes apart.
        wide = wide.distinct()
        least = wide.groupBy("src").agg(F.min("dst").alias("least"))
        near = wide.join(least, "src")
        now = (
            near.where(F.col("dst") != F.col("least")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
            .union(least.select("src", F.col("least").alias("dst")))
            .distinct()
            .checkpoint()
        )
        before, after = after, digest(now)
    nodes = now.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    roots = now.select(F.col("dst").alias("node"), F.col("dst").alias("component")).union(loops.select("src", "dst"))
    return nodes.union(roots).groupBy("node").agg(F.min("component").alias("component"))


def route_graph_components(flights: DataFrame) -> DataFrame:
    """Each airport's connected component (routes taken in either direction).

    The component id is the component's smallest airport code. An airport without a route to
    another one is a component of its own.
    """
    routes = route_weights(flights).select("src", "dst")
    alone = airports_of(flights).select(F.col("airport").alias("src"), F.col("airport").alias("dst"))
    labels = connected_components(routes.union(alone)).checkpoint()
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias("airport"), F.col("component").alias("component_id"), "component_size"
    )


def airport_hub_rank(flights: DataFrame, damping: float = DAMPING) -> DataFrame:
    """PageRank of airports over the flight-weighted route graph, ranked.

    Power iteration on the Google matrix: each round joins the route
    transition probabilities (one row per route) with the current scores
    and sums the inflow per airport; airports without outgoing routes
    spread their score evenly, which enters every airport through one
    scalar subquery (the score of airports with outgoing routes). Each
    round is one checkpointed job; every few rounds the L1 change is
    measured, and iteration stops once a round moves the scores by less
    than RANK_TOLERANCE / N, far inside a relative error of 1e-6.
    """
    _require_checkpoint_dir(flights)
    weights = route_weights(flights)
    out_w = weights.groupBy("src").agg(F.sum("w").alias("out_w"))
    transitions = (
        weights.join(out_w, "src")
        .select("src", "dst", (F.col("w") / F.col("out_w")).alias("p"))
        .checkpoint()
    )
    nodes = (
        airports_of(flights)
        .join(out_w.select(F.col("src").alias("airport"), F.lit(True).alias("has_out")), "airport", "left")
        .select("airport", F.coalesce("has_out", F.lit(False)).alias("has_out"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(
            "airport", F.lit(None).cast("double").alias("score"), F.lit(None).cast("int").alias("hub_rank")
        )
    x = nodes.select("airport", "has_out", F.lit(1.0 / n).alias("x")).checkpoint()
    # Scores move by a factor `damping` less in each round, whatever the network looks like.
    rounds = CHECK_EVERY * (2 + int(math.log(RANK_TOLERANCE / (2 * n)) / math.log(max(damping, 1e-9))) // CHECK_EVERY)
    for done in range(1, rounds + 1):
        inflow = (
            transitions.join(x, transitions["src"] == x["airport"])
            .groupBy(transitions["dst"].alias("airport"))
            .agg(F.sum(F.col("p") * F.col("x")).alias("_in"))
        )
        # Score that leaves through routes this round: the score of airports
        # with outgoing routes, summed over the small checkpointed score table.
        # The rest (dangling airports and the random jump) is spread evenly.
        routed = x.where(F.col("has_out")).agg(F.sum("x")).scalar()
        spread = (F.lit(1.0) - F.lit(damping) * F.coalesce(routed, F.lit(0.0))) / F.lit(float(n))
        previous, x = x, (
            nodes.join(inflow, "airport", "left")
            .select(
                "airport",
                "has_out",
                (spread + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("x"),
            )
            .checkpoint()
        )
        if done % CHECK_EVERY == 0:
            moved = (
                x.join(previous.select("airport", F.col("x").alias("_prev")), "airport")
                .agg(F.sum(F.abs(F.col("x") - F.col("_prev"))))
                .first()[0]
            )
            if moved is None or moved < RANK_TOLERANCE / n:
                break
    else:
        raise RuntimeError(f"hub ranks still move after {rounds} rounds; a damping this close to 1 needs more")
    # One row per airport remains; the ranking window runs over those rows.
    rank = F.row_number().over(Window.orderBy(F.desc("x"), F.asc("airport")))
    return x.select("airport", F.col("x").alias("score"), rank.alias("hub_rank")).orderBy("hub_rank")


def two_leg_connections(flights: DataFrame) -> DataFrame:
    """Ordered airport pairs without a direct route but joined through one other airport.

    A join of the distinct routes with themselves on the connecting
    airport; its size is the sum over airports of inbound x outbound
    routes, bounded by the network, not by the flight volume. Airports are
    replaced by integer ids first (the id table is checkpointed, so every
    use sees the same ids), which keeps that intermediate narrow; pairs that
    already have a direct route are removed with an anti-join and the codes
    restored at the end.
    """
    _require_checkpoint_dir(flights)
    ids = airports_of(flights).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    src = ids.select(F.col("airport").alias("origin"), F.col("id").alias("o"))
    dst = ids.select(F.col("airport").alias("dest"), F.col("id").alias("d"))
    routes = (
        flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
        .select("origin", "dest")
        .distinct()
        .join(src, "origin")
        .join(dst, "dest")
        .select("o", "d")
        # A route back to its own airport never serves as a leg or as a pair.
        .where(F.col("o") != F.col("d"))
    )
    first = routes.select("o", F.col("d").alias("via"))
    second = routes.select(F.col("o").alias("via"), "d")
    counted = (
        first.join(second, "via")
        .where(F.col("o") != F.col("d"))
        .groupBy("o", "d")
        .agg(F.count(F.lit(1)).alias("via_airports"))
    )
    return (
        counted.join(routes, ["o", "d"], "left_anti")
        .join(src, "o")
        .join(dst, "d")
        .select("origin", "dest", "via_airports")
        .orderBy("origin", "dest")
    )


TWO_LEG_CONNECTIONS_SQL = """
WITH r AS (SELECT DISTINCT origin, dest FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL)
SELECT a.origin, b.dest, count(*) AS via_airports
FROM r a JOIN r b ON a.dest = b.origin
WHERE a.origin <> b.dest AND a.dest <> a.origin AND a.dest <> b.dest
  AND NOT EXISTS (SELECT 1 FROM r d WHERE d.origin = a.origin AND d.dest = b.dest)
GROUP BY a.origin, b.dest
ORDER BY a.origin, b.dest
"""


def route_chances(flights: DataFrame) -> DataFrame:
    """How probably a flight of each route runs neither late, cancelled nor diverted.

    One good and one bad flight are added to each route's history, so a thin one proves little.
    """
    bad = F.coalesce(F.col("cancelled"), F.lit(False)) | F.coalesce(F.col("diverted"), F.lit(False)) | (arr_late() == 1)
    return (
        flights.where("origin IS NOT NULL AND dest IS NOT NULL").groupBy("origin", "dest")
        .agg(((F.count_if(~bad) + 1) / (F.count(F.lit(1)) + 2)).alias("chance"))
    )


def most_reliable_itineraries(flights: DataFrame) -> DataFrame:
    """For each pair of airports, the itinerary of up to three flights that most probably runs well.

    An itinerary's chance is the product of its routes' chances; timetables are not considered. The
    best way to a place goes on from the best way to the stop before it, so each further leg joins the
    best itineraries so far with the routes: pairs of airports, never flights or whole paths.
    """
    named = route_chances(flights).where("origin <> dest").checkpoint()
    # Numbers of airports in place of codes: sums of numbers are kept in hash tables, texts would be sorted.
    codes = named.select(F.explode(F.array("origin", "dest")).alias("code")).distinct()
    codes = codes.withColumn("id", F.row_number().over(Window.orderBy("code")).cast("long")).checkpoint()

    def numbered(df: DataFrame, column: str) -> DataFrame:
        return df.join(codes.withColumnRenamed("code", column), column).drop(column).withColumnRenamed("id", column)

    routes = numbered(numbered(named, "origin"), "dest").checkpoint()
    last = routes.select(F.col("origin").alias("via"), F.col("dest").alias("to"), F.col("chance").alias("last"))

    def with_leg(found: DataFrame) -> DataFrame:
        """The best itineraries with a leg more; `vias` holds the stops, the last one in its lower half."""
        longer = found.join(last, found["dest"] == last["via"]).where(F.col("origin") != F.col("to"))
        longer = longer.select("origin", F.col("to").alias("dest"), (F.col("chance") * F.col("last")).alias("chance"), (F.shiftleft("vias", 32) + F.col("via")).alias("vias"))
        return longer.groupBy("origin", "dest").agg(F.max("chance").alias("chance"), F.max_by("vias", "chance").alias("vias"))

    one = routes.withColumn("vias", F.lit(0).cast("long"))
    two = with_leg(one).checkpoint()
    every = one.withColumn("direct", F.col("chance"))
    for found in (two, with_leg(two)):
        every = every.unionByName(found.withColumn("direct", F.lit(None).cast("double")))
    best = every.groupBy("origin", "dest").agg(F.max("chance").alias("chance"), F.max_by("vias", "chance").alias("vias"), F.max("direct").alias("direct_chance"))

    upper, lower = F.shiftright("vias", 32), F.col("vias").bitwiseAND((1 << 32) - 1)
    best = best.withColumns({"first": F.when(upper > 0, upper).otherwise(lower), "second": F.when(upper > 0, lower).otherwise(0)})
    for column, number in (("origin_code", "origin"), ("dest_code", "dest"), ("first_via", "first"), ("second_via", "second")):
        best = best.join(codes.select(F.col("code").alias(column), F.col("id").alias(number)), number, "left")
    legs = F.lit(1) + (F.col("first") > 0).cast("int") + (F.col("second") > 0).cast("int")
    return best.select(F.col("origin_code").alias("origin"), F.col("dest_code").alias("dest"), "chance", legs.alias("legs"), "first_via", "second_via", "direct_chance")


#: The chances alone: among equally good itineraries, any may be named.
ITINERARY_CHANCES_SQL = """
WITH r AS (
  SELECT origin, dest, (count(*) FILTER (NOT (coalesce(cancelled, false) OR coalesce(diverted, false) OR coalesce(arr_delay >= 15, false))) + 1) / (count(*) + 2) AS chance
  FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT origin, dest, chance FROM r
  UNION ALL SELECT a.origin, b.dest, max(a.chance * b.chance) FROM r a JOIN r b ON a.dest = b.origin GROUP BY 1, 2
  UNION ALL SELECT a.origin, c.dest, max(a.chance * b.chance * c.chance) FROM r a JOIN r b ON a.dest = b.origin JOIN r c ON b.dest = c.origin GROUP BY 1, 2
)
SELECT w.origin, w.dest, max(w.chance) AS chance, any_value(r.chance) AS direct_chance
FROM w LEFT JOIN r ON r.origin = w.origin AND r.dest = w.dest
WHERE w.origin <> w.dest GROUP BY 1, 2
"""
