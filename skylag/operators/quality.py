"""Data-quality views of the flight table: column profile, dictionary search,
repeated rows and internal consistency of delays and status flags."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions import measures as M
from skylag.schema import FLIGHT_NAMES


def column_profile(flights: DataFrame, dictionary: DataFrame, term: str = "") -> DataFrame:
    """Each flight column with its dictionary entry, row count and NULL count.

    All NULL counts come from one aggregation pass over the table, which is
    then turned into one row per column. Columns without a dictionary entry
    keep NULL type, statistical type and description. `term`, when given,
    keeps columns whose name, description or type contains it (case ignored).
    """
    names = flights.columns
    counts = flights.agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(names)],
    )
    stack_args = ", ".join(f"{i}, '{c}', n{i}" for i, c in enumerate(names))
    per_column = counts.selectExpr(
        "row_count",
        f"stack({len(names)}, {stack_args}) AS (position, column_name, null_count)",
    )
    # The dictionary has one row per documented column: a fixed, tiny table.
    described = F.broadcast(
        dictionary.select("column_name", "data_type", "stat_type", "description")
    )
    profile = per_column.join(described, "column_name", "left")
    if term:
        t = F.lit(term)
        profile = profile.where(
            M.contains_ci(F.col("column_name"), t)
            | M.contains_ci(F.col("description"), t)
            | M.contains_ci(F.col("data_type"), t)
        )
    return profile.orderBy("position").select(
        "column_name", "data_type", "stat_type", "description", "row_count", "null_count"
    )


COLUMN_PROFILE_SQL = (
    "WITH c AS (SELECT count(*) AS row_count, "
    + ", ".join(
        f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS n{i}"
        for i, c in enumerate(FLIGHT_NAMES)
    )
    + " FROM flights), p AS ("
    + " UNION ALL ".join(
        f"SELECT {i} AS position, '{c}' AS column_name, row_count, n{i} AS null_count FROM c"
        for i, c in enumerate(FLIGHT_NAMES)
    )
    + ") SELECT p.column_name, d.data_type, d.stat_type, d.description, row_count, null_count"
    " FROM p LEFT JOIN column_dictionary d ON d.column_name = p.column_name ORDER BY position"
)


def dictionary_search(dictionary: DataFrame, term: str) -> DataFrame:
    """Dictionary rows whose source name, column name, description or type contain `term`.

    Matching ignores case and is literal; the statistical type is not
    searched, and rows keep their table order.
    """
    t = F.lit(term)
    return dictionary.where(
        M.contains_ci(F.col("source_name"), t)
        | M.contains_ci(F.col("column_name"), t)
        | M.contains_ci(F.col("description"), t)
        | M.contains_ci(F.col("data_type"), t)
    ).select("source_name", "column_name", "data_type", "stat_type", "description")


def dictionary_search_sql(term: str) -> str:
    t = term.replace("'", "''")
    cond = " OR ".join(
        f"contains(lower({c}), lower('{t}'))"
        for c in ("source_name", "column_name", "description", "data_type")
    )
    return (
        "SELECT source_name, column_name, data_type, stat_type, description "
        f"FROM column_dictionary WHERE {cond}"
    )


def duplicate_flight_rows(flights: DataFrame) -> DataFrame:
    """How many rows repeat another row exactly (NULL equal to NULL).

    Copies are counted per distinct row with a grouping on all columns;
    map-side combining collapses copies before the shuffle, so a row
    repeated very many times costs no more than any other.
    """
    copies = flights.groupBy(*flights.columns).agg(F.count(F.lit(1)).alias("n"))
    summary = copies.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("n") > 1).alias("groups_with_repeats"),
        F.coalesce(F.max("n"), F.lit(0)).cast("bigint").alias("max_copies"),
    )
    return summary.select(
        "total_rows",
        "distinct_rows",
        (F.col("total_rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "groups_with_repeats",
        "max_copies",
    )


DUPLICATE_FLIGHT_ROWS_SQL = (
    "WITH g AS (SELECT count(*) AS n FROM flights GROUP BY ALL_COLUMNS) "
    "SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS total_rows, count(*) AS distinct_rows, "
    "CAST(coalesce(sum(n), 0) - count(*) AS BIGINT) AS repeated_rows, "
    "CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS groups_with_repeats, "
    "CAST(coalesce(max(n), 0) AS BIGINT) AS max_copies FROM g"
).replace("ALL_COLUMNS", ", ".join(FLIGHT_NAMES))


def _clipped(signed: str) -> F.Column:
    s = F.col(signed)
    return F.when(s < 0, F.lit(0.0)).otherwise(s)


def delay_consistency_check(flights: DataFrame) -> DataFrame:
    """Counts of rows whose clipped delays or status flags disagree with the rest of the row."""
    c, d = F.col("cancelled"), F.col("diverted")
    return flights.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~F.col("dep_delay_minutes").eqNullSafe(_clipped("dep_delay"))).alias(
            "dep_minutes_mismatch"
        ),
        F.count_if(~F.col("arr_delay_minutes").eqNullSafe(_clipped("arr_delay"))).alias(
            "arr_minutes_mismatch"
        ),
        F.count_if(c & d).alias("both_flags"),
        F.count_if(~c & ~d & F.col("arr_delay").isNull()).alias("completed_without_arrival"),
        F.count_if(c & F.col("dep_delay").isNotNull()).alias("cancelled_with_departure"),
        F.count_if(c.isNull() | d.isNull()).alias("null_flags"),
    )


DELAY_CONSISTENCY_CHECK_SQL = """
SELECT count(*) AS rows,
  CAST(count(*) FILTER (WHERE dep_delay_minutes IS DISTINCT FROM
       (CASE WHEN dep_delay < 0 THEN 0.0 ELSE dep_delay END)) AS BIGINT) AS dep_minutes_mismatch,
  CAST(count(*) FILTER (WHERE arr_delay_minutes IS DISTINCT FROM
       (CASE WHEN arr_delay < 0 THEN 0.0 ELSE arr_delay END)) AS BIGINT) AS arr_minutes_mismatch,
  CAST(count(*) FILTER (WHERE cancelled AND diverted) AS BIGINT) AS both_flags,
  CAST(count(*) FILTER (WHERE NOT cancelled AND NOT diverted AND arr_delay IS NULL) AS BIGINT)
       AS completed_without_arrival,
  CAST(count(*) FILTER (WHERE cancelled AND dep_delay IS NOT NULL) AS BIGINT) AS cancelled_with_departure,
  CAST(count(*) FILTER (WHERE cancelled IS NULL OR diverted IS NULL) AS BIGINT) AS null_flags
FROM flights
"""
