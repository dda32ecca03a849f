"""Punctuality for every combination of the dashboard's filters, computed once and then looked up."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.functions.measures import dep_late
from skylag.sources.summaries import stored_table

#: The filters, in the order in which `grouped_by` names them.
FILTERS = ["flight_year", "flight_month", "day_of_week", "carrier", "origin"]
#: Columns whose sums over small groups give those over large ones.
SUMS = ["flights", "late", "minutes", "with_minutes", "with_flag", "cancelled_flights", "diverted_flights"]


def summary_cube(flights: DataFrame) -> DataFrame:
    """One row for each value of each subset of `FILTERS`; columns outside the subset are NULL.

    Flights are first added up by all filters together. The larger groups are sums over those few
    rows, so the flight table is read and shuffled once. `level` numbers the subsets.
    """
    finest = flights.groupBy(*FILTERS).agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.coalesce(dep_late(), F.lit(0)) == 1).alias("late"),
        F.sum("dep_delay_minutes").alias("minutes"),
        F.count("dep_delay_minutes").alias("with_minutes"),
        F.count("cancelled").alias("with_flag"),
        F.count_if("cancelled").alias("cancelled_flights"),
        F.count_if("diverted").alias("diverted_flights"),
    )
    grouped = finest.cube(*FILTERS).agg(F.grouping_id().alias("id"), *(F.sum(c).alias(c) for c in SUMS))
    # A set bit of the id means that the column is left out; the last column has the lowest bit.
    names = [F.when(F.col("id").bitwiseAND(1 << len(FILTERS) - 1 - k) == 0, F.lit(c)) for k, c in enumerate(FILTERS)]
    return grouped.where("flights > 0").select(
        F.concat_ws(",", *names).alias("grouped_by"),
        *FILTERS,
        "flights",
        (F.col("late") / F.col("flights")).alias("dep_late_rate"),
        F.try_divide("minutes", "with_minutes").alias("avg_dep_delay_minutes"),
        F.try_divide("cancelled_flights", "with_flag").alias("cancel_rate"),
        "cancelled_flights",
        "diverted_flights",
        F.col("id").cast("int").alias("level"),
    )


def stored_cube(flights: DataFrame, path: str) -> DataFrame:
    """The cube at `path`, computed from `flights` only if it isn't stored yet. Each subset has its own part."""
    return stored_table(flights.sparkSession, path, lambda: summary_cube(flights), "level").drop("level")


def filtered_summary(spark: SparkSession, path: str, by: list[str] | None = None, **values: object) -> DataFrame:
    """Answer a dashboard filter from a stored cube, reading only the part of its subset.

    `values` fixes filters (``carrier="Azul"``), `by` names those to show a row for each value of,
    e.g. ``filtered_summary(spark, path, by=["flight_month"], flight_year=2021)``.
    """
    used = {*values, *(by or [])}
    if used - set(FILTERS):
        raise ValueError(f"unknown filters {sorted(used - set(FILTERS))}; expected some of {FILTERS}")
    level = sum(1 << len(FILTERS) - 1 - k for k, c in enumerate(FILTERS) if c not in used)
    rows = spark.read.parquet(path).where(F.col("level") == level)
    for column, value in values.items():
        rows = rows.where(F.col(column).eqNullSafe(F.lit(value)))
    return rows.drop("level")


SUMMARY_CUBE_SQL = " UNION ALL ".join(
    f"""SELECT '{",".join(by)}' AS grouped_by, {", ".join(c if c in by else f"NULL AS {c}" for c in FILTERS)},
       count(*) AS flights, avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep_late_rate,
       avg(dep_delay_minutes) AS avg_dep_delay_minutes, avg(CAST(cancelled AS INT)) AS cancel_rate,
       count(*) FILTER (cancelled) AS cancelled_flights, count(*) FILTER (diverted) AS diverted_flights
FROM flights {"GROUP BY " + ", ".join(by) if by else "HAVING count(*) > 0"}"""
    for size in range(len(FILTERS) + 1)
    for by in combinations(FILTERS, size)
)
