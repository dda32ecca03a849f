"""Punctuality over the calendar: month, weekday, year and scheduled hour block.

Every function takes the flight DataFrame (declared schema) and returns a
lazy DataFrame. Each is one column-pruned scan feeding a partial/final hash
aggregate on a low-cardinality key, so map-side combining absorbs any skew
and only a handful of rows per task cross the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions import measures as M


def monthly_seasonality(flights: DataFrame) -> DataFrame:
    """Departure punctuality and cancellations by calendar month, years pooled."""
    return (
        flights.groupBy("flight_month")
        .agg(
            M.flights(),
            M.dep_late_rate(),
            M.avg_of("dep_delay_minutes"),
            M.cancel_rate(),
        )
        .withColumn("dep_late_pct", M.pct("dep_late_rate"))
        .orderBy("flight_month")
    )


MONTHLY_SEASONALITY_SQL = """
SELECT flight_month,
       count(*) AS flights,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep_late_rate,
       avg(dep_delay_minutes) AS avg_dep_delay_minutes,
       avg(CAST(cancelled AS INT)) AS cancel_rate,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) * 100 AS dep_late_pct
FROM flights
GROUP BY flight_month
ORDER BY flight_month NULLS FIRST
"""


def weekday_seasonality(flights: DataFrame) -> DataFrame:
    """Departure punctuality by day of the week (the number passes through unnamed)."""
    return (
        flights.groupBy("day_of_week")
        .agg(M.flights(), M.dep_late_rate(), M.avg_of("dep_delay_minutes"))
        .withColumn("dep_late_pct", M.pct("dep_late_rate"))
        .orderBy("day_of_week")
    )


WEEKDAY_SEASONALITY_SQL = """
SELECT day_of_week,
       count(*) AS flights,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep_late_rate,
       avg(dep_delay_minutes) AS avg_dep_delay_minutes,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) * 100 AS dep_late_pct
FROM flights
GROUP BY day_of_week
ORDER BY day_of_week NULLS FIRST
"""


def yearly_disruptions(flights: DataFrame) -> DataFrame:
    """Cancelled and diverted flights per year; a count is NULL when all its flags are."""
    return (
        flights.groupBy("flight_year")
        .agg(
            M.count_true("cancelled", "cancelled_flights"),
            M.count_true("diverted", "diverted_flights"),
        )
        .orderBy("flight_year")
    )


YEARLY_DISRUPTIONS_SQL = """
SELECT flight_year,
       CAST(sum(CAST(cancelled AS INT)) AS BIGINT) AS cancelled_flights,
       CAST(sum(CAST(diverted AS INT)) AS BIGINT) AS diverted_flights
FROM flights
GROUP BY flight_year
ORDER BY flight_year NULLS FIRST
"""


def departure_block_delays(flights: DataFrame) -> DataFrame:
    """Late-departure rate of completed flights by scheduled hour block, blocks sorted as text."""
    return (
        flights.where(M.completed())
        .groupBy("dep_block")
        .agg(M.flights(), M.dep_late_rate(), M.avg_of("dep_delay_minutes"))
        .withColumn("dep_late_pct", M.pct("dep_late_rate"))
        .orderBy("dep_block")
    )


DEPARTURE_BLOCK_DELAYS_SQL = """
SELECT dep_block,
       count(*) AS flights,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep_late_rate,
       avg(dep_delay_minutes) AS avg_dep_delay_minutes,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) * 100 AS dep_late_pct
FROM flights
WHERE NOT cancelled AND NOT diverted
GROUP BY dep_block
ORDER BY dep_block NULLS FIRST
"""


def monthly_seasonality_by_year(flights: DataFrame) -> DataFrame:
    """Monthly punctuality, cancellations and diversions for each year separately."""
    return (
        flights.groupBy("flight_year", "flight_month")
        .agg(
            M.flights(),
            M.dep_late_rate(),
            M.avg_of("dep_delay_minutes"),
            M.cancel_rate(),
            M.count_true_or_zero("cancelled", "cancelled_flights"),
            M.count_true_or_zero("diverted", "diverted_flights"),
        )
        .orderBy("flight_year", "flight_month")
    )


MONTHLY_SEASONALITY_BY_YEAR_SQL = """
SELECT flight_year, flight_month,
       count(*) AS flights,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep_late_rate,
       avg(dep_delay_minutes) AS avg_dep_delay_minutes,
       avg(CAST(cancelled AS INT)) AS cancel_rate,
       CAST(count(*) FILTER (WHERE cancelled) AS BIGINT) AS cancelled_flights,
       CAST(count(*) FILTER (WHERE diverted) AS BIGINT) AS diverted_flights
FROM flights
GROUP BY flight_year, flight_month
ORDER BY flight_year NULLS FIRST, flight_month NULLS FIRST
"""


def weekday_block_late_rates(flights: DataFrame) -> DataFrame:
    """Heatmap cells: late-departure rate of completed flights by weekday and hour block."""
    return (
        flights.where(M.completed())
        .groupBy("day_of_week", "dep_block")
        .agg(M.flights(), M.dep_late_rate())
        .withColumn("dep_late_pct", M.pct("dep_late_rate"))
        .orderBy("day_of_week", "dep_block")
    )


WEEKDAY_BLOCK_LATE_RATES_SQL = """
SELECT day_of_week, dep_block,
       count(*) AS flights,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep_late_rate,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) * 100 AS dep_late_pct
FROM flights
WHERE NOT cancelled AND NOT diverted
GROUP BY day_of_week, dep_block
ORDER BY day_of_week NULLS FIRST, dep_block NULLS FIRST
"""


def origin_block_late_rates(flights: DataFrame) -> DataFrame:
    """Late-departure rate of completed flights per departure airport and hour block."""
    return (
        flights.where(M.completed())
        .groupBy("origin", "dep_block")
        .agg(M.flights(), M.dep_late_rate(), M.avg_of("dep_delay_minutes"))
        .orderBy("origin", "dep_block")
    )


ORIGIN_BLOCK_LATE_RATES_SQL = """
SELECT origin, dep_block,
       count(*) AS flights,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep_late_rate,
       avg(dep_delay_minutes) AS avg_dep_delay_minutes
FROM flights
WHERE NOT cancelled AND NOT diverted
GROUP BY origin, dep_block
ORDER BY origin NULLS FIRST, dep_block NULLS FIRST
"""
