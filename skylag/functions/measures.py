"""Column expressions shared by every flight summary.

Each measure is defined once here so that all summaries agree on what
"late", "completed" or a rounded percentage means. All are built-in Spark
expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A departure or arrival this many minutes behind schedule counts as late.
LATE_MINUTES = 15
# Risk bands judged on the rounded late-departure percentage.
MODERATE_PCT = 15.0
HIGH_PCT = 25.0


def dep_late(minutes: float = LATE_MINUTES) -> Column:
    """1 when the departure is at least `minutes` late, else 0; a NULL delay is 0."""
    return F.when(F.col("dep_delay") >= minutes, 1).otherwise(0)


def arr_late(minutes: float = LATE_MINUTES) -> Column:
    """1 when the arrival is at least `minutes` late, else 0; a NULL delay is 0."""
    return F.when(F.col("arr_delay") >= minutes, 1).otherwise(0)


def flag01(name: str) -> Column:
    """A boolean status flag as 1/0, NULL staying NULL."""
    return F.col(name).cast("int")


def completed() -> Column:
    """Neither cancelled nor diverted; a NULL in either flag drops the row."""
    return (~F.col("cancelled")) & (~F.col("diverted"))


def left_after_schedule() -> Column:
    """Any positive departure delay (not the 15-minute threshold)."""
    return F.col("dep_delay") > 0


def flights() -> Column:
    """Row count of a group, whatever is NULL in the rows."""
    return F.count(F.lit(1)).alias("flights")


def dep_late_rate() -> Column:
    """Share of rows leaving 15 or more minutes late; NULL delays stay in the denominator."""
    return F.avg(dep_late()).alias("dep_late_rate")


def arr_late_rate() -> Column:
    return F.avg(arr_late()).alias("arr_late_rate")


def cancel_rate() -> Column:
    """Mean of the cancelled flag over rows whose flag is known."""
    return F.avg(flag01("cancelled")).alias("cancel_rate")


def avg_of(name: str, alias: str | None = None) -> Column:
    return F.avg(F.col(name)).alias(alias or f"avg_{name}")


def count_true(name: str, alias: str) -> Column:
    """Rows whose flag is true; NULL when every flag of the group is NULL."""
    return F.sum(flag01(name)).alias(alias)


def count_true_or_zero(name: str, alias: str) -> Column:
    """Rows whose flag is true; 0 when there are none, NULL flags never counting."""
    return F.count_if(F.col(name)).alias(alias)


def pct(rate_col: str) -> Column:
    """A rate as a percentage, not rounded."""
    return F.col(rate_col) * 100


def round1(x: Column) -> Column:
    """Round a double to one decimal by its exact binary value, ties to even.

    This is what Python's ``round(x, 1)`` does; Spark's ``round`` and
    ``bround`` work on the decimal text instead and differ on values such as
    0.15 (stored just below 0.15, so it rounds down). ``format_number``
    formats the exact binary value with half-even rounding; grouping
    commas are removed before casting back.
    """
    return F.translate(F.format_number(x, 1), ",", "").cast("double")


def share_pct(part: Column, whole: Column) -> Column:
    """100 x part / whole, dividing first; NULL when whole is 0."""
    return F.try_divide(part, whole) * 100


def risk_band(pct_col: Column, moderate: float = MODERATE_PCT, high: float = HIGH_PCT) -> Column:
    """'high', 'moderate' or 'low' from a (rounded) late-departure percentage."""
    return (
        F.when(pct_col >= high, "high").when(pct_col >= moderate, "moderate").otherwise("low")
    )


def delay_role(dep_rate: Column, arr_rate: Column) -> Column:
    """'generator' when more departures than arrivals are late, 'receiver' when fewer."""
    return (
        F.when(dep_rate > arr_rate, "generator")
        .when(dep_rate < arr_rate, "receiver")
        .otherwise("balanced")
    )


# Characters removed from both ends of typed or delivered text.
WHITE_SPACE = " \t\n\r\f\v"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks), like Python's strip.

    A built-in trim with an explicit character set: a regular expression
    anchored at the end would rescan long white-space runs inside
    multi-kilobyte values.
    """
    return F.trim(c, F.lit(WHITE_SPACE))


def normalize_code_col(c: Column) -> Column:
    """A typed airport code: surrounding white space removed, upper-cased."""
    return F.upper(strip_ws(c))


def normalize_code(code: str | None) -> str:
    """Clean one user-typed airport code; a blank code is an error."""
    cleaned = (code or "").strip().upper()
    if not cleaned:
        raise ValueError("airport code must not be blank")
    return cleaned


def contains_ci(text: Column, term: Column) -> Column:
    """Literal substring match after lower-casing both sides; '' matches everything."""
    return F.lower(text).contains(F.lower(term))
