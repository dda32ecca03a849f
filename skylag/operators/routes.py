"""Route statistics and delay-risk bands.

One set of aggregate expressions serves the single-route lookup, the
all-routes table and the per-month table, so a lookup always equals its row
in the table. Aggregating every route in one pass replaces one filtered
scan per request; routes are bounded by the number of airport pairs, and
the hub-to-hub route is combined map-side like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions import measures as M

ROUTE_STAT_COLUMNS = [
    "flights",
    "dep_late_pct",
    "arr_late_pct",
    "avg_positive_dep_delay",
    "cancel_pct",
    "risk_band",
]


def route_aggregates() -> list[Column]:
    """Raw per-route counts and sums; finish with `route_measures`."""
    return [
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("dep_delay") >= M.LATE_MINUTES).alias("_dep_late"),
        F.count_if(F.col("arr_delay") >= M.LATE_MINUTES).alias("_arr_late"),
        F.avg(F.when(M.left_after_schedule(), F.col("dep_delay"))).alias("_pos_delay"),
        F.count_if(F.col("cancelled")).alias("_cancelled"),
    ]


def route_measures() -> list[Column]:
    """Rounded percentages, mean positive delay and risk band from `route_aggregates`."""
    dep_pct = M.round1(M.share_pct(F.col("_dep_late"), F.col("flights")))
    return [
        F.col("flights"),
        dep_pct.alias("dep_late_pct"),
        M.round1(M.share_pct(F.col("_arr_late"), F.col("flights"))).alias("arr_late_pct"),
        M.round1(F.coalesce(F.col("_pos_delay"), F.lit(0.0))).alias("avg_positive_dep_delay"),
        M.round1(M.share_pct(F.col("_cancelled"), F.col("flights"))).alias("cancel_pct"),
        M.risk_band(dep_pct).alias("risk_band"),
    ]


def route_risk_table(flights: DataFrame) -> DataFrame:
    """Statistics and risk band of every directed (origin, dest) pair, NULL codes included."""
    return (
        flights.groupBy("origin", "dest")
        .agg(*route_aggregates())
        .select("origin", "dest", *route_measures())
        .orderBy("origin", "dest")
    )


def route_stats(flights: DataFrame, origin: str, dest: str) -> DataFrame:
    """Statistics of one route; the codes are stripped and upper-cased, table values are not.

    Returns zero rows for a route without flights. A blank code raises
    ValueError. The equality filter reaches the Parquet scan.
    """
    o, d = M.normalize_code(origin), M.normalize_code(dest)
    return (
        flights.where((F.col("origin") == o) & (F.col("dest") == d))
        .groupBy("origin", "dest")
        .agg(*route_aggregates())
        .select("origin", "dest", *route_measures())
    )


def route_month_risk_table(flights: DataFrame) -> DataFrame:
    """Route statistics per route and calendar month, for lookups by travel month."""
    return (
        flights.groupBy("origin", "dest", "flight_month")
        .agg(*route_aggregates())
        .select("origin", "dest", "flight_month", *route_measures())
        .orderBy("origin", "dest", "flight_month")
    )


def _route_sql(keys: list[str], where: str = "") -> str:
    cols = ", ".join(keys)
    order = ", ".join(f"{k} NULLS FIRST" for k in keys)
    return f"""
WITH g AS (
  SELECT {cols}, count(*) AS flights,
         count(*) FILTER (WHERE dep_delay >= 15) AS dl,
         count(*) FILTER (WHERE arr_delay >= 15) AS al,
         avg(CASE WHEN dep_delay > 0 THEN dep_delay END) AS pd,
         count(*) FILTER (WHERE cancelled) AS cn
  FROM flights {where}
  GROUP BY {cols}
), r AS (
  SELECT {cols}, flights,
         CAST(printf('%.1f', dl / flights * 100) AS DOUBLE) AS dep_late_pct,
         CAST(printf('%.1f', al / flights * 100) AS DOUBLE) AS arr_late_pct,
         CAST(printf('%.1f', coalesce(pd, 0.0)) AS DOUBLE) AS avg_positive_dep_delay,
         CAST(printf('%.1f', cn / flights * 100) AS DOUBLE) AS cancel_pct
  FROM g
)
SELECT *, CASE WHEN dep_late_pct >= 25 THEN 'high'
               WHEN dep_late_pct >= 15 THEN 'moderate' ELSE 'low' END AS risk_band
FROM r
ORDER BY {order}
"""


ROUTE_RISK_TABLE_SQL = _route_sql(["origin", "dest"])
ROUTE_MONTH_RISK_TABLE_SQL = _route_sql(["origin", "dest", "flight_month"])


RISK_BANDS = ["high", "moderate", "low"]


def risk_band_summary(flights: DataFrame, min_flights: int = 0) -> DataFrame:
    """Routes and flights per risk band; always the three bands, high first."""
    routes = route_risk_table(flights).where(F.col("flights") > min_flights)
    counts = []
    for band in RISK_BANDS:
        in_band = F.col("risk_band") == band
        counts += [
            F.count_if(in_band).alias(f"r_{band}"),
            F.coalesce(F.sum(F.when(in_band, F.col("flights"))), F.lit(0)).cast("bigint").alias(f"f_{band}"),
        ]
    stack_args = ", ".join(f"'{b}', r_{b}, f_{b}" for b in RISK_BANDS)
    return routes.agg(*counts).selectExpr(
        f"stack({len(RISK_BANDS)}, {stack_args}) AS (risk_band, routes, flights)"
    )


RISK_BAND_SUMMARY_SQL = f"""
WITH t AS ({ROUTE_RISK_TABLE_SQL}), b AS (
  SELECT * FROM (VALUES ('high', 1), ('moderate', 2), ('low', 3)) AS v(risk_band, pos)
)
SELECT b.risk_band, CAST(count(t.flights) AS BIGINT) AS routes,
       CAST(coalesce(sum(t.flights), 0) AS BIGINT) AS flights
FROM b LEFT JOIN t ON t.risk_band = b.risk_band AND t.flights > 0
GROUP BY b.risk_band, b.pos
ORDER BY b.pos
"""


def busiest_routes(flights: DataFrame, k: int = 20) -> DataFrame:
    """The k directed routes with the most flights, numbered, with their late rate."""
    top = (
        flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull())
        .groupBy("origin", "dest")
        .agg(M.flights(), M.dep_late_rate())
        .orderBy(F.desc("flights"), "origin", "dest")
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.desc("flights"), "origin", "dest"))
    return top.select(
        rank.alias("route_rank"), "origin", "dest", "flights", "dep_late_rate"
    ).orderBy("route_rank")


def busiest_routes_sql(k: int = 20) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, origin, dest) AS INT) AS route_rank,
       origin, dest, count(*) AS flights,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep_late_rate
FROM flights
WHERE origin IS NOT NULL AND dest IS NOT NULL
GROUP BY origin, dest
ORDER BY route_rank
LIMIT {int(k)}
"""


def route_reliability_trend(flights: DataFrame) -> DataFrame:
    """Yearly late-departure and cancellation percentages per route, and the change
    in late-departure percentage from the route's previous year with flights.

    Aggregated per (route, year) map-side first; the change is a lag over
    the few yearly rows of each route. Percentages are not rounded.
    """
    yearly = (
        flights.where(F.col("origin").isNotNull() & F.col("dest").isNotNull() & F.col("flight_year").isNotNull())
        .groupBy("origin", "dest", "flight_year")
        .agg(
            M.flights(),
            (F.avg(M.dep_late()) * 100).alias("dep_late_pct"),
            (F.avg(M.flag01("cancelled")) * 100).alias("cancel_pct"),
        )
    )
    by_year = Window.partitionBy("origin", "dest").orderBy("flight_year")
    return yearly.withColumn(
        "dep_late_pct_change", F.col("dep_late_pct") - F.lag("dep_late_pct").over(by_year)
    ).orderBy("origin", "dest", "flight_year")


ROUTE_RELIABILITY_TREND_SQL = """
WITH y AS (
  SELECT origin, dest, flight_year, count(*) AS flights,
         avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) * 100 AS dep_late_pct,
         avg(CAST(cancelled AS INT)) * 100 AS cancel_pct
  FROM flights
  WHERE origin IS NOT NULL AND dest IS NOT NULL AND flight_year IS NOT NULL
  GROUP BY origin, dest, flight_year
)
SELECT *, dep_late_pct - lag(dep_late_pct) OVER (PARTITION BY origin, dest ORDER BY flight_year)
       AS dep_late_pct_change
FROM y ORDER BY origin, dest, flight_year
"""
