"""Delivered flight files: validation, parsing, quarantine and the current record set.

Lines arrive as text under the source column names. Parsing is a single
projection of built-in expressions (regular expressions, ``try_cast``), so
it runs inside whole-stage code generation and never calls Python per row.
Each line either parses into a typed flight row or is rejected with the
first failing source column; the two outputs together are the whole feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions.measures import LATE_MINUTES, strip_ws
from skylag.schema import FLIGHT_COLUMNS, FLIGHT_NAMES

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"
HOUR_BLOCK_PATTERN = r"^[0-9]{4}-[0-9]{4}$"
# Accepted spellings of the status flags, compared after lower-casing.
TRUE_SPELLINGS = ["1", "1.0", "1.00", "true"]
FALSE_SPELLINGS = ["0", "0.0", "0.00", "false"]
# Spellings of a missing value, compared after lower-casing.
MISSING_SPELLINGS = ["", "nan", "na"]

INTEGER_COLUMNS = ["Ano", "Mes", "DiaSemana"]
DECIMAL_COLUMNS = [
    "TempoTaxiOut",
    "TempoTaxiIn",
    "AtrasoPartida",
    "AtrasoPartidaMinutos",
    "AtrasoChegada",
    "AtrasoChegadaMinutos",
]
FLAG_COLUMNS = ["Cancelado", "Desviado"]
UPPER_CASE_COLUMNS = {"Origem", "Destino", "CompanhiaOperacional"}
# Order in which checks are reported: the first failing column names the rejection.
CHECK_ORDER = ["Ano", "Mes", "DiaSemana", "HorarioBloqueado", *DECIMAL_COLUMNS, *FLAG_COLUMNS]
# Allowed range of the checked calendar columns.
VALUE_RANGES = {"Mes": (1, 12), "DiaSemana": (1, 7)}

FEED_KEYS = ["record_id", "batch_id", "delivered_at"]


def clean_text(c: Column) -> Column:
    """Strip surrounding white space; empty text, NaN and NA (any case) become NULL."""
    s = strip_ws(c)
    # The length test keeps long values (city names can run to kilobytes) out of lower().
    missing = (F.length(s) <= max(len(m) for m in MISSING_SPELLINGS)) & F.lower(s).isin(MISSING_SPELLINGS)
    return F.when(missing, F.lit(None).cast("string")).otherwise(s)


def _parsed(source: str, dtype: str) -> tuple[Column, Column]:
    """(parsed value, failed check) of one cleaned source column."""
    v = F.col(f"_t_{source}")
    if source in INTEGER_COLUMNS:
        parsed = v.try_cast("bigint")
        ok = v.rlike(INTEGER_PATTERN) & parsed.isNotNull()
        if source in VALUE_RANGES:
            lo, hi = VALUE_RANGES[source]
            ok = ok & parsed.between(lo, hi)
        return parsed, v.isNotNull() & ~ok
    if source in DECIMAL_COLUMNS:
        parsed = v.try_cast("double")
        ok = v.rlike(DECIMAL_PATTERN) & parsed.isNotNull()
        return parsed, v.isNotNull() & ~ok
    if source in FLAG_COLUMNS:
        low = F.lower(v)
        parsed = F.when(low.isin(TRUE_SPELLINGS), True).when(low.isin(FALSE_SPELLINGS), False)
        return parsed, v.isNotNull() & parsed.isNull()
    if source == "HorarioBloqueado":
        return v, v.isNotNull() & ~v.rlike(HOUR_BLOCK_PATTERN)
    if source in UPPER_CASE_COLUMNS:
        return F.upper(v), F.lit(False)
    return v, F.lit(False)


def parse_feed(feed: DataFrame) -> DataFrame:
    """Every delivered line with its 17 parsed flight values and `reject_reason`.

    `reject_reason` is NULL for a valid line, else the source name of the
    first failing column in check order. A NULL value passes every check.
    """
    sources = [src for _, src, _ in FLIGHT_COLUMNS]
    cleaned = feed.select(
        *FEED_KEYS, "file_name", *[clean_text(F.col(s)).alias(f"_t_{s}") for s in sources]
    )
    values, failures = {}, {}
    for name, source, dtype in FLIGHT_COLUMNS:
        values[name], failures[source] = _parsed(source, dtype.simpleString())
    reason = F.lit(None).cast("string")
    for source in reversed(CHECK_ORDER):
        reason = F.when(failures[source], F.lit(source)).otherwise(reason)
    return cleaned.select(
        *FEED_KEYS,
        "file_name",
        *[values[name].cast(dtype).alias(name) for name, _, dtype in FLIGHT_COLUMNS],
        reason.alias("reject_reason"),
    )


def valid_lines(feed: DataFrame) -> DataFrame:
    """Typed flight rows of every line that passes validation, repeats kept.

    Valid rows are emitted by exploding a one-element array (empty for a
    rejected line) rather than by a filter: the optimizer would copy the
    validation expressions into a filter and evaluate them a second time,
    while this way each line is checked and parsed once.
    """
    parsed = parse_feed(feed)
    row = F.struct(*[F.col(c) for c in [*FEED_KEYS, *FLIGHT_NAMES]])
    kept = F.when(F.col("reject_reason").isNull(), F.array(row)).otherwise(F.array())
    return parsed.select(F.explode(kept).alias("_row")).select("_row.*")


def quarantined_lines(feed: DataFrame) -> DataFrame:
    """Lines failing validation with the first failing source column, repeats kept."""
    parsed = parse_feed(feed)
    return parsed.where(F.col("reject_reason").isNotNull()).select(
        *FEED_KEYS, "file_name", F.col("reject_reason").alias("reason")
    )


def load_delivered_files(feed: DataFrame, store: str) -> None:
    """Store the parsed lines of the delivered files: the valid ones and those in quarantine.

    Both are kept in one table with a part for each delivered file. Loading a file again
    replaces its part, so nothing is added twice, and a corrected file also clears the rejected
    lines of its earlier delivery. A large file is written by several tasks.
    """
    spread = F.pmod(F.xxhash64("record_id"), F.lit(4))
    (
        parse_feed(feed)
        .repartition("file_name", spread)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("file_name")
        .parquet(store)
    )


def loaded_flights(spark: SparkSession, store: str) -> DataFrame:
    """The typed flight table: all valid lines that were loaded into `store`."""
    return spark.read.parquet(store).where("reject_reason IS NULL").select(*FEED_KEYS, *FLIGHT_NAMES)


def loaded_quarantine(spark: SparkSession, store: str) -> DataFrame:
    """The quarantine table: rejected lines with the first column that failed."""
    rejected = spark.read.parquet(store).where("reject_reason IS NOT NULL")
    return rejected.select(*FEED_KEYS, F.col("file_name").cast("string"), F.col("reject_reason").alias("reason"))


def feed_quarantine_summary(feed: DataFrame) -> DataFrame:
    """Rejected lines per delivery day and failing column, with that day's line count.

    The day's total comes from the same aggregation (per day and reason,
    valid lines under a NULL reason) through a window over the handful of
    reasons of each day; only the rejected rows are returned.
    """
    per_reason = (
        parse_feed(feed)
        .groupBy(F.to_date("delivered_at").alias("day"), F.col("reject_reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    day_total = F.sum("lines").over(Window.partitionBy("day"))
    return (
        per_reason.withColumn("day_lines", day_total)
        .where(F.col("reason").isNotNull())
        .select("day", "reason", F.col("lines").alias("rejected_lines"), "day_lines",
                (F.col("lines") / F.col("day_lines")).alias("rejected_share"))
        .orderBy("day", "reason")
    )


def latest_versions(valid: DataFrame) -> DataFrame:
    """One row per record_id: its version with the latest delivered_at.

    A partial/final ``max_by`` aggregate: each task keeps one candidate per
    record before the shuffle, so the result is the same in any delivery
    order, and applying a delivery twice changes nothing. Lines equal in
    record_id and delivered_at are identical, so ties are harmless.
    """
    payload = F.struct(*[F.col(c) for c in ["delivered_at", *FLIGHT_NAMES]])
    return (
        valid.groupBy("record_id")
        .agg(F.max_by(payload, F.col("delivered_at")).alias("_v"))
        .select("record_id", *[F.col(f"_v.{c}").alias(c) for c in ["delivered_at", *FLIGHT_NAMES]])
    )


def flight_feed_upsert(feed: DataFrame) -> DataFrame:
    """The current version of every delivered record: its latest valid delivery."""
    return latest_versions(valid_lines(feed))


def feed_correction_audit(feed: DataFrame) -> DataFrame:
    """Records delivered in two or more versions, and whether the last differs from the first.

    Versions are first reduced to one row per (record_id, delivered_at),
    then each record's earliest and latest versions are compared field by
    field with NULL-safe equality.
    """
    versions = (
        valid_lines(feed)
        .groupBy("record_id", "delivered_at")
        .agg(F.any_value(F.struct(*FLIGHT_NAMES)).alias("v"))
    )
    per_record = (
        versions.groupBy("record_id")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
            F.min_by("v", "delivered_at").alias("_first"),
            F.max_by("v", "delivered_at").alias("_last"),
        )
        .where(F.col("versions") >= 2)
    )
    changed = F.lit(False)
    for c in FLIGHT_NAMES:
        changed = changed | ~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}"))
    return per_record.select(
        "record_id", "versions", "first_delivered_at", "last_delivered_at", changed.alias("changed")
    ).orderBy("record_id")


def month_number(year: Column, month: Column) -> Column:
    """Months since year 0; delivered years can be any whole number."""
    return year.cast("decimal(20, 0)") * 12 + month


def monthly_figure_revisions(feed: DataFrame) -> DataFrame:
    """Each flight month's punctuality as first published and as known today.

    A month is first published at the start of the second month after it, from the versions
    delivered by then. A version counts in its month's first figures if it came before that
    moment and its record's next version did not, so one pass over the ordered versions of each
    record gives both states. First rates are NULL if no record was known.
    """
    late = [(F.coalesce(F.col(c) >= LATE_MINUTES, F.lit(False))).alias(a) for c, a in (("dep_delay", "dep_late"), ("arr_delay", "arr_late"))]
    version = F.struct("flight_year", "flight_month", *late)
    versions = valid_lines(feed).groupBy("record_id", "delivered_at").agg(F.any_value(version).alias("v"))
    following = F.lead("delivered_at").over(Window.partitionBy("record_id").orderBy("delivered_at"))
    ordered = versions.select("delivered_at", following.alias("replaced_at"), "v.*")

    def published(moment: str) -> Column:
        """Whether the month was published by the given moment."""
        return month_number(F.year(moment), F.month(moment)) >= month_number(F.col("flight_year"), F.col("flight_month")) + 2

    current = F.col("replaced_at").isNull()
    first = ~published("delivered_at") & (current | published("replaced_at"))
    figures = ordered.where("flight_year IS NOT NULL AND flight_month IS NOT NULL").groupBy("flight_year", "flight_month").agg(
        *[F.count_if(state & c).alias(f"{name}{a}")
          for name, state in (("first_", first), ("", current))
          for a, c in (("flights", F.lit(True)), ("dep", F.col("dep_late")), ("arr", F.col("arr_late")))]
    )
    rates = [
        [F.col(f"{name}flights"), *[F.try_divide(f"{name}{a}", f"{name}flights").alias(f"{name}{a}_late_rate") for a in ("dep", "arr")]]
        for name in ("first_", "")
    ]
    return figures.where("flights > 0").select("flight_year", "flight_month", *rates[0], *rates[1])


def flight_record_history(feed: DataFrame) -> DataFrame:
    """Every state a record has had, and from when until when it held.

    Deliveries that change nothing open no new state; values that return after a change do.
    valid_to is NULL for the current state.
    """
    versions = valid_lines(feed).groupBy("record_id", "delivered_at").agg(F.any_value(F.struct(*FLIGHT_NAMES)).alias("v"))
    in_order = Window.partitionBy("record_id").orderBy("delivered_at")
    before = versions.withColumn("before", F.lag("v").over(in_order))
    states = before.where(~F.col("v").eqNullSafe(F.col("before")))
    return states.select(
        "record_id", F.col("delivered_at").alias("valid_from"), F.lead("delivered_at").over(in_order).alias("valid_to"), "v.*"
    )


def _sql_clean(source: str) -> str:
    s = f"regexp_replace({source}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN lower({s}) IN ('', 'nan', 'na') THEN NULL ELSE {s} END"


def _sql_value_and_failure(name: str, source: str, dtype: str) -> tuple[str, str]:
    v = f"t_{source}"
    if source in INTEGER_COLUMNS:
        ok = f"regexp_matches({v}, '{INTEGER_PATTERN}') AND TRY_CAST({v} AS BIGINT) IS NOT NULL"
        if source in VALUE_RANGES:
            lo, hi = VALUE_RANGES[source]
            ok += f" AND TRY_CAST({v} AS BIGINT) BETWEEN {lo} AND {hi}"
        return f"TRY_CAST({v} AS BIGINT)", f"{v} IS NOT NULL AND NOT ({ok})"
    if source in DECIMAL_COLUMNS:
        ok = f"regexp_matches({v}, '{DECIMAL_PATTERN}') AND TRY_CAST({v} AS DOUBLE) IS NOT NULL"
        return f"TRY_CAST({v} AS DOUBLE)", f"{v} IS NOT NULL AND NOT ({ok})"
    if source in FLAG_COLUMNS:
        t = ", ".join(f"'{x}'" for x in TRUE_SPELLINGS)
        f = ", ".join(f"'{x}'" for x in FALSE_SPELLINGS)
        val = f"CASE WHEN lower({v}) IN ({t}) THEN TRUE WHEN lower({v}) IN ({f}) THEN FALSE END"
        return val, f"{v} IS NOT NULL AND ({val}) IS NULL"
    if source == "HorarioBloqueado":
        return v, f"{v} IS NOT NULL AND NOT regexp_matches({v}, '{HOUR_BLOCK_PATTERN}')"
    if source in UPPER_CASE_COLUMNS:
        return f"upper({v})", "FALSE"
    return v, "FALSE"


def parsed_feed_sql() -> str:
    """DuckDB SQL computing `parse_feed` over a view named flight_feed."""
    cleaned = ", ".join(f"{_sql_clean(src)} AS t_{src}" for _, src, _ in FLIGHT_COLUMNS)
    vals, fails = [], {}
    for name, src, dtype in FLIGHT_COLUMNS:
        v, f = _sql_value_and_failure(name, src, dtype.simpleString())
        vals.append(f"{v} AS {name}")
        fails[src] = f
    reason = "CASE " + " ".join(f"WHEN {fails[s]} THEN '{s}'" for s in CHECK_ORDER) + " END"
    return (
        f"SELECT record_id, batch_id, delivered_at, file_name, {', '.join(vals)}, "
        f"{reason} AS reject_reason FROM (SELECT *, {cleaned} FROM flight_feed)"
    )


_COLS = ", ".join(FLIGHT_NAMES)

FLIGHT_FEED_LOAD_SQL = (
    f"SELECT record_id, batch_id, delivered_at, {_COLS} FROM ({parsed_feed_sql()}) "
    "WHERE reject_reason IS NULL"
)

FLIGHT_FEED_QUARANTINE_SQL = (
    "SELECT record_id, batch_id, delivered_at, file_name, reject_reason AS reason "
    f"FROM ({parsed_feed_sql()}) WHERE reject_reason IS NOT NULL"
)

FLIGHT_FEED_UPSERT_SQL = f"""
WITH v AS ({FLIGHT_FEED_LOAD_SQL}),
r AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY delivered_at DESC) AS rn FROM v)
SELECT record_id, delivered_at, {_COLS} FROM r WHERE rn = 1 ORDER BY record_id
"""

FEED_CORRECTION_AUDIT_SQL = f"""
WITH v AS (SELECT DISTINCT record_id, delivered_at, {_COLS} FROM ({FLIGHT_FEED_LOAD_SQL})),
r AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY delivered_at) AS a,
             row_number() OVER (PARTITION BY record_id ORDER BY delivered_at DESC) AS z,
             count(*) OVER (PARTITION BY record_id) AS n FROM v)
SELECT f.record_id, f.n AS versions, f.delivered_at AS first_delivered_at,
       l.delivered_at AS last_delivered_at,
       ({' OR '.join(f'f.{c} IS DISTINCT FROM l.{c}' for c in FLIGHT_NAMES)}) AS changed
FROM r f JOIN r l ON f.record_id = l.record_id AND f.a = 1 AND l.z = 1
WHERE f.n >= 2
ORDER BY f.record_id
"""

FEED_QUARANTINE_SUMMARY_SQL = f"""
WITH p AS ({parsed_feed_sql()}),
g AS (SELECT CAST(delivered_at AS DATE) AS day, reject_reason AS reason, count(*) AS lines FROM p GROUP BY 1, 2),
t AS (SELECT *, sum(lines) OVER (PARTITION BY day) AS day_lines FROM g)
SELECT day, reason, lines AS rejected_lines, CAST(day_lines AS BIGINT) AS day_lines, lines / day_lines AS rejected_share
FROM t WHERE reason IS NOT NULL ORDER BY day, reason
"""

MONTHLY_FIGURE_REVISIONS_SQL = f"""
WITH v AS (SELECT DISTINCT record_id, delivered_at, {_COLS} FROM ({FLIGHT_FEED_LOAD_SQL})),
months AS (SELECT DISTINCT flight_year, flight_month,
                  CAST(make_date(flight_year, flight_month, 1) + INTERVAL 2 MONTH AS TIMESTAMP) AS published
           FROM v WHERE flight_year IS NOT NULL AND flight_month IS NOT NULL),
known AS (SELECT m.flight_year, m.flight_month, arg_max(v, v.delivered_at) AS r
          FROM months m JOIN v ON v.delivered_at < m.published GROUP BY 1, 2, v.record_id),
old AS (SELECT flight_year, flight_month, count(*) AS n,
               avg(CASE WHEN r.dep_delay >= 15 THEN 1 ELSE 0 END) AS dep, avg(CASE WHEN r.arr_delay >= 15 THEN 1 ELSE 0 END) AS arr
        FROM known WHERE r.flight_year = flight_year AND r.flight_month = flight_month GROUP BY ALL),
now AS (SELECT flight_year, flight_month, count(*) AS n,
               avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep, avg(CASE WHEN arr_delay >= 15 THEN 1 ELSE 0 END) AS arr
        FROM ({FLIGHT_FEED_UPSERT_SQL}) WHERE flight_year IS NOT NULL AND flight_month IS NOT NULL GROUP BY ALL)
SELECT now.flight_year, now.flight_month, coalesce(old.n, 0) AS first_flights, old.dep AS first_dep_late_rate,
       old.arr AS first_arr_late_rate, now.n AS flights, now.dep AS dep_late_rate, now.arr AS arr_late_rate
FROM now LEFT JOIN old USING (flight_year, flight_month)
"""

FLIGHT_RECORD_HISTORY_SQL = f"""
WITH v AS (SELECT DISTINCT record_id, delivered_at, {_COLS} FROM ({FLIGHT_FEED_LOAD_SQL})),
o AS (SELECT *, row_number() OVER w AS n, lag(row({_COLS})) OVER w AS before FROM v
      WINDOW w AS (PARTITION BY record_id ORDER BY delivered_at))
SELECT record_id, delivered_at AS valid_from,
       lead(delivered_at) OVER (PARTITION BY record_id ORDER BY delivered_at) AS valid_to, {_COLS}
FROM o WHERE n = 1 OR row({_COLS}) IS DISTINCT FROM before
"""
