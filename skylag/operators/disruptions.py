"""Combinations of flight attributes that go with cancellations."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from itertools import accumulate
from math import ceil
from operator import add

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The attributes that a pattern may fix.
ATTRIBUTES = ["flight_year", "flight_month", "day_of_week", "dep_block", "carrier", "origin", "dest"]
#: Up to so many patterns are sent to every task that counts flights; more are joined by a shuffle.
MOST_BROADCAST = 200_000


def _known() -> Column:
    """The attributes that a row has, as a number with a bit for each."""
    return reduce(add, (F.when(F.col(c).isNull(), 0).otherwise(1 << k) for k, c in enumerate(ATTRIBUTES)))


def disruption_patterns(flights: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Patterns that cover `min_share` of all cancelled flights or more, and are cancelled more often than usual.

    A pattern fixes one or more `ATTRIBUTES`; those left open are NULL. Frequent-pattern trees over the
    cancelled flights find the patterns. A cancelled flight has at most 127 of them, so there are at most
    127 / `min_share`, however many flights there are. All flights are then counted by the values that
    occur in patterns, and each of the few groups left adds to the patterns that it has. `lift` compares
    the cancellation rate with that of all flights whose flag is known. Patterns with most cancelled
    flights come first.
    """
    known = flights.where("cancelled IS NOT NULL")
    total, cancelled = known.agg(F.count(F.lit(1)), F.count_if("cancelled")).first()
    least = max(1, ceil(Fraction(str(min_share)) * cancelled))
    # Half a row less than the least count, so that rounding can't move the limit.
    items = [F.concat(F.lit(str(k)), F.col(c).cast("string")) for k, c in enumerate(ATTRIBUTES)]
    trees = FPGrowth(itemsCol="items", minSupport=min(1.0, (least - 0.5) / max(cancelled, 1)))
    frequent = trees.fit(known.where("cancelled").select(F.array_compact(F.array(*items)).alias("items"))).freqItemsets

    def value(k: int) -> Column:
        found = F.get(F.filter("items", lambda item: item.startswith(str(k))), F.lit(0))
        return F.substring(found, 2, 2**31 - 1).cast(flights.schema[ATTRIBUTES[k]].dataType)

    fixed = [value(k).alias(c) for k, c in enumerate(ATTRIBUTES)]
    patterns = frequent.select(*fixed, F.col("freq").alias("cancelled_flights")).withColumn("fixes", _known()).checkpoint()

    # Values that occur in patterns are numbered in each column, and the numbers packed into one.
    single = patterns.where(F.bit_count("fixes") == 1).select(*ATTRIBUTES).collect()
    values = {c: [r[c] for r in single if r[c] is not None] for c in ATTRIBUTES}
    ends = [0, *accumulate(len(v).bit_length() for v in values.values())]
    if ends[-1] > 63:
        raise ValueError("min_share is too small: too many values are frequent enough")
    numbers = (F.array_position(F.lit(v), F.col(c)) if v else F.lit(0) for c, v in values.items())
    packed = reduce(add, (F.coalesce(n, F.lit(0)) * (1 << start) for n, start in zip(numbers, ends))).cast("bigint").alias("key")

    kept = [F.when(F.col(c).isin(v), F.col(c)).alias(c) for c, v in values.items()]
    groups = known.groupBy(*kept).agg(F.count(F.lit(1)).alias("flights")).select(packed, _known().alias("known"), "flights")
    choices = [r[0] for r in patterns.select("fixes").distinct().collect()]
    masks = [sum((1 << ends[k + 1]) - (1 << ends[k]) for k in range(len(ATTRIBUTES)) if n >> k & 1) for n in choices]
    chosen = F.inline(F.arrays_zip(F.lit(choices).cast("array<int>").alias("fixes"), F.lit(masks).cast("array<bigint>").alias("mask")))
    parts = groups.select("*", chosen).where(F.col("known").bitwiseAND(F.col("fixes")) == F.col("fixes"))
    parts = parts.select(F.col("key").bitwiseAND(F.col("mask")).alias("key"), "flights")
    small = patterns.count() <= MOST_BROADCAST
    patterns = patterns.select("*", packed)
    counted = parts.join(F.broadcast(patterns) if small else patterns, "key").groupBy(*ATTRIBUTES, "cancelled_flights")

    rate = F.col("cancelled_flights") / F.col("flights")
    usual = F.lit(cancelled / total if total else None).cast("double")
    # Exact products; they may pass 64 bits.
    part, whole = (F.col(c).cast("decimal(19,0)") for c in ("cancelled_flights", "flights"))
    more_often = part * F.lit(total).cast("decimal(19,0)") > whole * F.lit(cancelled).cast("decimal(19,0)")
    return counted.agg(F.sum("flights").alias("flights")).where(more_often).select(
        *ATTRIBUTES, "flights", "cancelled_flights", rate.alias("cancel_rate"), (rate / usual).alias("lift"),
    ).orderBy(F.desc("cancelled_flights"), *[F.asc_nulls_first(c) for c in ATTRIBUTES])


_FIXED = " AND ".join(f"(grouping({c}) = 1 OR {c} IS NOT NULL)" for c in ATTRIBUTES)
DISRUPTION_PATTERNS_SQL = f"""
WITH a AS (SELECT count(*) AS n, count(*) FILTER (cancelled) AS c FROM flights WHERE cancelled IS NOT NULL),
p AS (SELECT {", ".join(ATTRIBUTES)}, count(*) AS flights, count(*) FILTER (cancelled) AS cancelled_flights
      FROM flights WHERE cancelled IS NOT NULL GROUP BY CUBE ({", ".join(ATTRIBUTES)})
      HAVING {_FIXED} AND {" + ".join(f"grouping({c})" for c in ATTRIBUTES)} < {len(ATTRIBUTES)})
SELECT p.*, cancelled_flights / flights AS cancel_rate, (cancelled_flights / flights) / (c / n) AS lift
FROM p, a WHERE cancelled_flights > 0 AND 100 * cancelled_flights >= c AND cancelled_flights * n > flights * c
ORDER BY cancelled_flights DESC, {", ".join(f"{c} NULLS FIRST" for c in ATTRIBUTES)}
"""
