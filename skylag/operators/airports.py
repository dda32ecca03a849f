"""Airport-level summaries, the airport directory and its search.

Airports number in the hundreds even on the full history, so the grouped
results are small; the fact-table side always goes through a partial
aggregate before any exchange, which absorbs the hub airports that carry a
large share of all traffic. Top-k results use ``orderBy().limit(k)``, which
Spark plans as a per-partition top-k merged on one task (k rows each).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions import measures as M


def worst_origin_airports(flights: DataFrame, min_flights: int = 100000, k: int = 15) -> DataFrame:
    """Busy (origin, city) groups with the highest late-departure rate, worst first."""
    return (
        flights.groupBy("origin", "origin_city")
        .agg(M.flights(), M.dep_late_rate())
        .where(F.col("flights") > min_flights)
        .withColumn("dep_late_pct", M.pct("dep_late_rate"))
        .orderBy(F.desc("dep_late_rate"), F.asc("origin"), F.asc("origin_city"))
        .limit(k)
    )


def worst_origin_airports_sql(min_flights: int = 100000, k: int = 15) -> str:
    return f"""
SELECT origin, origin_city, count(*) AS flights,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep_late_rate,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) * 100 AS dep_late_pct
FROM flights
GROUP BY origin, origin_city
HAVING count(*) > {int(min_flights)}
ORDER BY dep_late_rate DESC, origin NULLS FIRST, origin_city NULLS FIRST
LIMIT {int(k)}
"""


def _taxi_ranking(flights: DataFrame, key: str, value: str, min_flights: int, k: int) -> DataFrame:
    alias = f"avg_{value}"
    return (
        flights.where(M.completed())
        .groupBy(key)
        .agg(M.flights(), F.avg(value).alias(alias))
        .where(F.col("flights") > min_flights)
        .orderBy(F.desc_nulls_last(alias), F.asc(key))
        .limit(k)
    )


def taxi_out_ranking(flights: DataFrame, min_flights: int = 100000, k: int = 10) -> DataFrame:
    """Busy departure airports whose completed flights taxi longest to take-off."""
    return _taxi_ranking(flights, "origin", "taxi_out", min_flights, k)


def taxi_in_ranking(flights: DataFrame, min_flights: int = 100000, k: int = 10) -> DataFrame:
    """Busy arrival airports whose completed flights taxi longest to the gate."""
    return _taxi_ranking(flights, "dest", "taxi_in", min_flights, k)


def taxi_ranking_sql(key: str, value: str, min_flights: int = 100000, k: int = 10) -> str:
    return f"""
SELECT {key}, count(*) AS flights, avg({value}) AS avg_{value}
FROM flights
WHERE NOT cancelled AND NOT diverted
GROUP BY {key}
HAVING count(*) > {int(min_flights)}
ORDER BY avg_{value} DESC NULLS LAST, {key} NULLS FIRST
LIMIT {int(k)}
"""


def airport_delay_balance(flights: DataFrame, min_departures: int = 100000) -> DataFrame:
    """Each busy airport's late-departure rate against its late-arrival rate.

    Outbound and inbound rates are aggregated separately from completed
    flights and then joined one-to-one on the airport code, so the join
    sees one row per airport per side. Roles compare the two rates as exact
    fractions (cross-multiplied in decimal), not as rounded doubles.
    """
    done = flights.where(M.completed())
    outbound = (
        done.where(F.col("origin").isNotNull())
        .groupBy(F.col("origin").alias("airport"))
        .agg(
            F.count(F.lit(1)).alias("departures"),
            F.sum(M.dep_late()).alias("dep_late"),
        )
        .where(F.col("departures") > min_departures)
    )
    inbound = (
        done.where(F.col("dest").isNotNull())
        .groupBy(F.col("dest").alias("airport"))
        .agg(
            F.count(F.lit(1)).alias("arrivals"),
            F.sum(M.arr_late()).alias("arr_late"),
        )
    )
    dec = "decimal(38,0)"
    dep_side = F.col("dep_late").cast(dec) * F.col("arrivals").cast(dec)
    arr_side = F.col("arr_late").cast(dec) * F.col("departures").cast(dec)
    return (
        outbound.join(inbound, "airport", "inner")
        .select(
            "airport",
            "departures",
            (F.col("dep_late") / F.col("departures")).alias("dep_late_rate"),
            "arrivals",
            (F.col("arr_late") / F.col("arrivals")).alias("arr_late_rate"),
            (F.col("dep_late") / F.col("departures") * 100).alias("dep_late_pct"),
            (F.col("arr_late") / F.col("arrivals") * 100).alias("arr_late_pct"),
            M.delay_role(dep_side, arr_side).alias("delay_role"),
        )
        .orderBy(F.desc("dep_late_rate"), F.asc("airport"))
    )


def airport_delay_balance_sql(min_departures: int = 100000) -> str:
    return f"""
WITH o AS (
  SELECT origin AS airport, count(*) AS departures,
         sum(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dl
  FROM flights WHERE NOT cancelled AND NOT diverted AND origin IS NOT NULL GROUP BY origin
), i AS (
  SELECT dest AS airport, count(*) AS arrivals,
         sum(CASE WHEN arr_delay >= 15 THEN 1 ELSE 0 END) AS al
  FROM flights WHERE NOT cancelled AND NOT diverted AND dest IS NOT NULL GROUP BY dest
)
SELECT o.airport, departures, dl / departures AS dep_late_rate,
       arrivals, al / arrivals AS arr_late_rate,
       dl / departures * 100 AS dep_late_pct, al / arrivals * 100 AS arr_late_pct,
       CASE WHEN dl * arrivals > al * departures THEN 'generator'
            WHEN dl * arrivals < al * departures THEN 'receiver'
            ELSE 'balanced' END AS delay_role
FROM o JOIN i ON o.airport = i.airport
WHERE departures > {int(min_departures)}
ORDER BY dep_late_rate DESC, o.airport
"""


def airport_rate_bounds(flights: DataFrame, min_departures: int = 100000, pad: float = 2) -> DataFrame:
    """One row: the padded range covering every delay-balance percentage, not clamped."""
    return bounds_of_balance(airport_delay_balance(flights, min_departures), pad)


def bounds_of_balance(balance: DataFrame, pad: float = 2) -> DataFrame:
    """The padded range of an airport_delay_balance table's two percentages."""
    return balance.agg(
        (F.least(F.min("dep_late_pct"), F.min("arr_late_pct")) - F.lit(pad)).cast("double").alias("lower_pct"),
        (F.greatest(F.max("dep_late_pct"), F.max("arr_late_pct")) + F.lit(pad)).cast("double").alias("upper_pct"),
    )


def airport_rate_bounds_sql(min_departures: int = 100000, pad: float = 2) -> str:
    return f"""
WITH b AS ({airport_delay_balance_sql(min_departures)})
SELECT CAST(least(min(dep_late_pct), min(arr_late_pct)) - {float(pad)} AS DOUBLE) AS lower_pct,
       CAST(greatest(max(dep_late_pct), max(arr_late_pct)) + {float(pad)} AS DOUBLE) AS upper_pct
FROM b
"""


def airport_label(code: F.Column, city: F.Column) -> F.Column:
    """'CODE - City, ST', or the code alone when the city is unknown."""
    return F.concat_ws(" - ", code, city)


def city_name(label: F.Column) -> F.Column:
    """Text after the first ' - ' up to the next ' - ' or comma; '' without a ' - '."""
    return F.substring_index(F.split_part(label, F.lit(" - "), F.lit(2)), ",", 1)


def airport_directory(flights: DataFrame) -> DataFrame:
    """Distinct departure (airport, city) pairs with a display label and the city name."""
    pairs = (
        flights.where(F.col("origin").isNotNull())
        .select(F.col("origin").alias("airport"), "origin_city")
        .distinct()
    )
    labelled = pairs.withColumn("label", airport_label(F.col("airport"), F.col("origin_city")))
    return labelled.withColumn("city_name", city_name(F.col("label"))).orderBy(
        "airport", "origin_city"
    )


AIRPORT_DIRECTORY_SQL = """
WITH d AS (
  SELECT DISTINCT origin AS airport, origin_city FROM flights WHERE origin IS NOT NULL
), l AS (
  SELECT airport, origin_city,
         CASE WHEN origin_city IS NULL THEN airport ELSE airport || ' - ' || origin_city END AS label
  FROM d
)
SELECT airport, origin_city, label,
       CASE WHEN strpos(label, ' - ') = 0 THEN ''
            ELSE split_part(split_part(label, ' - ', 2), ',', 1) END AS city_name
FROM l
ORDER BY airport, origin_city NULLS FIRST
"""


def airport_search(flights: DataFrame, term: str, k: int = 10) -> DataFrame:
    """First `k` directory entries whose label contains `term`, case ignored.

    The term is matched literally (``%`` and ``_`` are ordinary characters)
    and is not trimmed; an empty term matches every entry.
    """
    directory = airport_directory(flights)
    top = (
        directory.where(M.contains_ci(F.col("label"), F.lit(term)))
        .orderBy("airport", "origin_city")
        .limit(k)
    )
    # At most k rows remain, so a global window to number them is cheap.
    rank = F.row_number().over(Window.orderBy("airport", "origin_city"))
    return top.select(
        rank.alias("match_rank"), "airport", "origin_city", "label", "city_name"
    ).orderBy("match_rank")


def airport_search_sql(term: str, k: int = 10) -> str:
    t = term.replace("'", "''")
    return f"""
WITH d AS ({AIRPORT_DIRECTORY_SQL.replace("ORDER BY airport, origin_city NULLS FIRST", "")}),
m AS (SELECT * FROM d WHERE contains(lower(label), lower('{t}'))
      ORDER BY airport, origin_city NULLS FIRST LIMIT {int(k)})
SELECT CAST(row_number() OVER (ORDER BY airport, origin_city NULLS FIRST) AS INT) AS match_rank,
       airport, origin_city, label, city_name
FROM m ORDER BY match_rank
"""


def airport_traffic(flights: DataFrame) -> DataFrame:
    """Departures and arrivals of every airport code, including one-sided airports."""
    departures = (
        flights.where(F.col("origin").isNotNull())
        .groupBy(F.col("origin").alias("airport"))
        .agg(F.count(F.lit(1)).alias("departures"))
    )
    arrivals = (
        flights.where(F.col("dest").isNotNull())
        .groupBy(F.col("dest").alias("airport"))
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    joined = departures.join(arrivals, "airport", "full_outer")
    return joined.select(
        "airport",
        F.coalesce("departures", F.lit(0)).alias("departures"),
        F.coalesce("arrivals", F.lit(0)).alias("arrivals"),
        F.when(F.col("departures").isNull(), "dest_only")
        .when(F.col("arrivals").isNull(), "origin_only")
        .otherwise("both")
        .alias("side"),
    ).orderBy("airport")


AIRPORT_TRAFFIC_SQL = """
WITH o AS (SELECT origin AS airport, count(*) AS departures FROM flights
           WHERE origin IS NOT NULL GROUP BY origin),
     i AS (SELECT dest AS airport, count(*) AS arrivals FROM flights
           WHERE dest IS NOT NULL GROUP BY dest)
SELECT coalesce(o.airport, i.airport) AS airport,
       coalesce(departures, 0) AS departures, coalesce(arrivals, 0) AS arrivals,
       CASE WHEN departures IS NULL THEN 'dest_only'
            WHEN arrivals IS NULL THEN 'origin_only' ELSE 'both' END AS side
FROM o FULL OUTER JOIN i ON o.airport = i.airport
ORDER BY airport
"""


def city_spelling_conflicts(flights: DataFrame) -> DataFrame:
    """Departure airports recorded under two or more city texts.

    Counted first per (origin, city) and then per origin, so no origin's
    rows are gathered in one place; the spellings list holds only the
    distinct city texts of that origin.
    """
    per_city = (
        flights.where(F.col("origin").isNotNull() & F.col("origin_city").isNotNull())
        .groupBy("origin", "origin_city")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_city.groupBy("origin")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sort_array(F.collect_list("origin_city")).alias("cities"),
            F.sum("n").alias("flights"),
        )
        .where(F.col("spellings") >= 2)
        .orderBy("origin")
    )


CITY_SPELLING_CONFLICTS_SQL = """
SELECT origin, count(DISTINCT origin_city) AS spellings,
       list_sort(list(DISTINCT origin_city)) AS cities,
       count(*) AS flights
FROM flights
WHERE origin IS NOT NULL AND origin_city IS NOT NULL
GROUP BY origin
HAVING count(DISTINCT origin_city) >= 2
ORDER BY origin
"""


def airport_hour_congestion(flights: DataFrame) -> DataFrame:
    """Departure slots of each airport that are busier and later than the airport's own average.

    A slot (hour block) is congested when it has more departures than the airport's mean block
    and a higher late rate than the airport as a whole. Both are compared as whole-number products,
    so equal shares are never told apart by rounding.
    """
    slots = (
        flights.where(M.completed() & F.col("origin").isNotNull() & F.col("dep_block").isNotNull())
        .groupBy("origin", "dep_block")
        .agg(F.count(F.lit(1)).alias("departures"), F.sum(M.dep_late()).alias("late"))
    )
    airport = Window.partitionBy("origin")
    whole = slots.select(
        "*",
        F.sum("departures").over(airport).alias("all_departures"),
        F.sum("late").over(airport).alias("all_late"),
        F.count(F.lit(1)).over(airport).alias("blocks"),
    )
    busier = F.col("departures") * F.col("blocks") > F.col("all_departures")
    later = F.col("late") * F.col("all_departures") > F.col("all_late") * F.col("departures")
    return whole.select(
        "origin",
        "dep_block",
        "departures",
        (F.col("late") / F.col("departures")).alias("dep_late_rate"),
        (F.col("all_departures") / F.col("blocks")).alias("avg_block_departures"),
        (F.col("all_late") / F.col("all_departures")).alias("airport_late_rate"),
        (busier & later).alias("congested"),
    )


AIRPORT_HOUR_CONGESTION_SQL = """
WITH slot AS (
  SELECT origin, dep_block, count(*) AS n, count(*) FILTER (WHERE dep_delay >= 15) AS late
  FROM flights WHERE NOT cancelled AND NOT diverted AND origin IS NOT NULL AND dep_block IS NOT NULL
  GROUP BY origin, dep_block
), airport AS (SELECT origin, sum(n) AS n, sum(late) AS late, count(*) AS blocks FROM slot GROUP BY origin)
SELECT s.origin, dep_block, s.n AS departures, s.late / s.n AS dep_late_rate, a.n / a.blocks AS avg_block_departures,
       a.late / a.n AS airport_late_rate, s.n * a.blocks > a.n AND s.late * a.n > a.late * s.n AS congested
FROM slot s JOIN airport a USING (origin)
ORDER BY s.origin, dep_block
"""


def airport_dimension(flights: DataFrame) -> DataFrame:
    """One entry for each airport code, with its present city name.

    The city is the text on most departures of the latest year that has any, the smallest of equally
    frequent ones. Renamed and differently typed cities so fall together under one entry.
    """
    texts = (
        flights.select(F.explode(F.array(
            F.struct(F.col("origin").alias("airport"), F.col("origin_city").alias("text"), "flight_year"),
            F.struct(F.col("dest").alias("airport"), F.lit(None).alias("text"), "flight_year"),
        )).alias("end"))
        .select("end.*")
        .where("airport IS NOT NULL")
        .groupBy("airport", "text", "flight_year").agg(F.count(F.lit(1)).alias("n"))
    )
    # Latest year first, then most flights, then the smallest text.
    order = F.when(F.col("text").isNotNull(), F.struct((-F.col("flight_year")).alias("year"), (-F.col("n")).alias("n"), "text"))
    return (
        texts.groupBy("airport")
        .agg(
            F.min(order)["text"].alias("city"),
            F.count_distinct("text").alias("city_texts"),
            F.min("flight_year").alias("first_year"),
            F.max("flight_year").alias("last_year"),
        )
        .select("airport", "city", airport_label(F.col("airport"), F.col("city")).alias("label"), "city_texts", "first_year", "last_year")
    )


AIRPORT_DIMENSION_SQL = """
WITH e AS (SELECT origin AS airport, origin_city AS text, flight_year FROM flights
           UNION ALL SELECT dest, NULL, flight_year FROM flights),
c AS (SELECT airport, text, row_number() OVER (PARTITION BY airport ORDER BY flight_year DESC, count(*) DESC, text) AS place
      FROM e WHERE text IS NOT NULL GROUP BY airport, text, flight_year)
SELECT e.airport, any_value(c.text) AS city,
       CASE WHEN any_value(c.text) IS NULL THEN e.airport ELSE e.airport || ' - ' || any_value(c.text) END AS label,
       count(DISTINCT e.text) AS city_texts, min(e.flight_year) AS first_year, max(e.flight_year) AS last_year
FROM e LEFT JOIN c ON c.airport = e.airport AND c.place = 1
WHERE e.airport IS NOT NULL GROUP BY e.airport
"""
