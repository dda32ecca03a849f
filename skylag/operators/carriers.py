"""Airline-level summaries: size, lateness, severity, recovery, code-share.

Carriers number in the tens, so every grouping here is a partial/final hash
aggregate whose shuffle carries a few rows per task; a carrier holding a
third of all flights costs nothing extra because rows are combined before
the exchange. Rankings use row_number over the already-aggregated rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skylag.functions import measures as M


def carrier_ranking(flights: DataFrame, by: str = "flights") -> DataFrame:
    """Flights, late-departure and cancellation rates per marketing airline, largest first.

    `by="dep_late_rate"` orders worst-first instead, as the carrier chart does.
    """
    return (
        flights.groupBy("carrier")
        .agg(M.flights(), M.dep_late_rate(), M.cancel_rate())
        .withColumn("dep_late_pct", M.pct("dep_late_rate"))
        .orderBy(F.desc(by), F.asc("carrier"))
    )


CARRIER_RANKING_SQL = """
SELECT carrier,
       count(*) AS flights,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep_late_rate,
       avg(CAST(cancelled AS INT)) AS cancel_rate,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) * 100 AS dep_late_pct
FROM flights
GROUP BY carrier
ORDER BY flights DESC, carrier NULLS FIRST
"""


def carrier_late_ranking(flights: DataFrame) -> DataFrame:
    """Airlines numbered by late-departure rate, worst first; ties by name, NULL name last."""
    ranked = Window.orderBy(F.desc("dep_late_rate"), F.asc_nulls_last("carrier"))
    return (
        flights.groupBy("carrier")
        .agg(M.flights(), M.dep_late_rate())
        .withColumn("dep_late_pct", M.pct("dep_late_rate"))
        # The window runs over one row per carrier, after aggregation.
        .withColumn("late_rank", F.row_number().over(ranked))
        .orderBy("late_rank")
    )


CARRIER_LATE_RANKING_SQL = """
WITH g AS (
  SELECT carrier, count(*) AS flights,
         avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep_late_rate
  FROM flights GROUP BY carrier
)
SELECT carrier, flights, dep_late_rate, dep_late_rate * 100 AS dep_late_pct,
       CAST(row_number() OVER (ORDER BY dep_late_rate DESC, carrier ASC NULLS LAST) AS INT) AS late_rank
FROM g
ORDER BY late_rank
"""


def carrier_recovery(flights: DataFrame) -> DataFrame:
    """Minutes made up in the air by completed flights that left after schedule.

    delayed_flights counts every such flight; the mean of the signed
    difference dep_delay - arr_delay skips flights without an arrival delay.
    """
    return (
        flights.where(M.completed() & M.left_after_schedule())
        .groupBy("carrier")
        .agg(
            F.count(F.lit(1)).alias("delayed_flights"),
            F.avg(F.col("dep_delay") - F.col("arr_delay")).alias("avg_minutes_recovered"),
        )
        .orderBy(F.desc_nulls_last("avg_minutes_recovered"), F.asc("carrier"))
    )


CARRIER_RECOVERY_SQL = """
SELECT carrier,
       count(*) AS delayed_flights,
       avg(dep_delay - arr_delay) AS avg_minutes_recovered
FROM flights
WHERE NOT cancelled AND NOT diverted AND dep_delay > 0
GROUP BY carrier
ORDER BY avg_minutes_recovered DESC NULLS LAST, carrier NULLS FIRST
"""


def carrier_delay_recovery_by_block(flights: DataFrame) -> DataFrame:
    """Minutes made up in the air by airline and departure hour block, beside the airline's own mean.

    Shows whether late evening departures recover less. The airline's mean comes from the
    blocks' sums, so flights are scanned and shuffled once.
    """
    made_up = F.col("dep_delay") - F.col("arr_delay")
    blocks = (
        flights.where(M.completed() & M.left_after_schedule())
        .groupBy("carrier", "dep_block")
        .agg(F.count(F.lit(1)).alias("delayed_flights"), F.sum(made_up).alias("_sum"), F.count(made_up).alias("_n"))
    )
    carrier = Window.partitionBy("carrier")
    return blocks.select(
        "carrier",
        "dep_block",
        "delayed_flights",
        F.try_divide("_sum", "_n").alias("avg_minutes_recovered"),
        F.try_divide(F.sum("_sum").over(carrier), F.sum("_n").over(carrier)).alias("carrier_avg_minutes_recovered"),
    )


CARRIER_DELAY_RECOVERY_BY_BLOCK_SQL = """
WITH late AS (
  SELECT *, dep_delay - arr_delay AS made_up FROM flights
  WHERE NOT cancelled AND NOT diverted AND dep_delay > 0
), own AS (SELECT carrier, avg(made_up) AS mean FROM late GROUP BY carrier)
SELECT l.carrier, dep_block, count(*) AS delayed_flights, avg(made_up) AS avg_minutes_recovered,
       any_value(own.mean) AS carrier_avg_minutes_recovered
FROM late l JOIN own ON l.carrier IS NOT DISTINCT FROM own.carrier
GROUP BY l.carrier, dep_block
ORDER BY l.carrier NULLS FIRST, dep_block NULLS FIRST
"""


def carrier_severity(flights: DataFrame) -> DataFrame:
    """Mean departure and arrival delay of flights that left after schedule, any status."""
    return (
        flights.where(M.left_after_schedule())
        .groupBy("carrier")
        .agg(M.avg_of("dep_delay_minutes"), M.avg_of("arr_delay_minutes"))
        .orderBy(F.desc_nulls_last("avg_dep_delay_minutes"), F.asc("carrier"))
    )


CARRIER_SEVERITY_SQL = """
SELECT carrier,
       avg(dep_delay_minutes) AS avg_dep_delay_minutes,
       avg(arr_delay_minutes) AS avg_arr_delay_minutes
FROM flights
WHERE dep_delay > 0
GROUP BY carrier
ORDER BY avg_dep_delay_minutes DESC NULLS LAST, carrier NULLS FIRST
"""


def carrier_severity_long(flights: DataFrame) -> DataFrame:
    """carrier_severity as two rows per airline (phase, minutes), NULL minutes kept."""
    return severity_to_long(carrier_severity(flights))


def severity_to_long(wide: DataFrame) -> DataFrame:
    """Reshape a carrier_severity table to one row per airline and phase."""
    return wide.unpivot(
        "carrier",
        ["avg_dep_delay_minutes", "avg_arr_delay_minutes"],
        "phase",
        "minutes",
    ).orderBy("carrier", "phase")


CARRIER_SEVERITY_LONG_SQL = """
WITH s AS (
  SELECT carrier,
         avg(dep_delay_minutes) AS avg_dep_delay_minutes,
         avg(arr_delay_minutes) AS avg_arr_delay_minutes
  FROM flights WHERE dep_delay > 0 GROUP BY carrier
)
SELECT carrier, 'avg_dep_delay_minutes' AS phase, avg_dep_delay_minutes AS minutes FROM s
UNION ALL
SELECT carrier, 'avg_arr_delay_minutes' AS phase, avg_arr_delay_minutes AS minutes FROM s
ORDER BY carrier NULLS FIRST, phase
"""


def codeshare_delays(flights: DataFrame, min_flights: int = 10000) -> DataFrame:
    """Late-departure rate of completed flights per (selling, operating) airline pair."""
    return (
        flights.where(M.completed())
        .groupBy("carrier", "operating_carrier")
        .agg(M.flights(), M.dep_late_rate())
        .where(F.col("flights") > min_flights)
        .withColumn("dep_late_pct", M.pct("dep_late_rate"))
        .orderBy(F.asc("carrier"), F.desc("dep_late_rate"), F.asc("operating_carrier"))
    )


def codeshare_delays_sql(min_flights: int = 10000) -> str:
    return f"""
SELECT carrier, operating_carrier,
       count(*) AS flights,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep_late_rate,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) * 100 AS dep_late_pct
FROM flights
WHERE NOT cancelled AND NOT diverted
GROUP BY carrier, operating_carrier
HAVING count(*) > {int(min_flights)}
ORDER BY carrier NULLS FIRST, dep_late_rate DESC, operating_carrier NULLS FIRST
"""


def carrier_codeshare_share(flights: DataFrame) -> DataFrame:
    """Share of each marketing airline's completed flights flown by each operating airline.

    Counted per (carrier, operating carrier) with map-side combining; the
    share divides by the carrier's total with a window over the few
    operating airlines of each carrier.
    """
    pairs = (
        flights.where(M.completed())
        .groupBy("carrier", "operating_carrier")
        .agg(M.flights(), M.dep_late_rate())
    )
    total = F.sum("flights").over(Window.partitionBy("carrier"))
    return pairs.withColumn("share", F.col("flights") / total).orderBy(
        F.asc("carrier"), F.desc("share"), F.asc("operating_carrier")
    )


CARRIER_CODESHARE_SHARE_SQL = """
WITH p AS (
  SELECT carrier, operating_carrier, count(*) AS flights,
         avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep_late_rate
  FROM flights WHERE NOT cancelled AND NOT diverted
  GROUP BY carrier, operating_carrier
)
SELECT *, flights / sum(flights) OVER (PARTITION BY carrier) AS share
FROM p ORDER BY carrier NULLS FIRST, share DESC, operating_carrier NULLS FIRST
"""


def carrier_monthly_late_rates(flights: DataFrame) -> DataFrame:
    """Late-departure rate of each airline in each calendar month, years pooled."""
    return (
        flights.groupBy("carrier", "flight_month")
        .agg(M.flights(), M.dep_late_rate())
        .withColumn("dep_late_pct", M.pct("dep_late_rate"))
        .orderBy("carrier", "flight_month")
    )


CARRIER_MONTHLY_LATE_RATES_SQL = """
SELECT carrier, flight_month,
       count(*) AS flights,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep_late_rate,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) * 100 AS dep_late_pct
FROM flights
GROUP BY carrier, flight_month
ORDER BY carrier NULLS FIRST, flight_month NULLS FIRST
"""


def carrier_origin_late_rates(flights: DataFrame) -> DataFrame:
    """Late-departure and cancellation rates of each airline at each departure airport."""
    return (
        flights.groupBy("carrier", "origin")
        .agg(M.flights(), M.dep_late_rate(), M.cancel_rate())
        .orderBy("carrier", "origin")
    )


CARRIER_ORIGIN_LATE_RATES_SQL = """
SELECT carrier, origin,
       count(*) AS flights,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep_late_rate,
       avg(CAST(cancelled AS INT)) AS cancel_rate
FROM flights
GROUP BY carrier, origin
ORDER BY carrier NULLS FIRST, origin NULLS FIRST
"""


def carrier_yearly_disruptions(flights: DataFrame) -> DataFrame:
    """Cancellations and diversions of each airline in each year."""
    return (
        flights.groupBy("carrier", "flight_year")
        .agg(
            M.flights(),
            M.count_true_or_zero("cancelled", "cancelled_flights"),
            M.count_true_or_zero("diverted", "diverted_flights"),
            M.cancel_rate(),
        )
        .orderBy("carrier", "flight_year")
    )


CARRIER_YEARLY_DISRUPTIONS_SQL = """
SELECT carrier, flight_year,
       count(*) AS flights,
       CAST(count(*) FILTER (WHERE cancelled) AS BIGINT) AS cancelled_flights,
       CAST(count(*) FILTER (WHERE diverted) AS BIGINT) AS diverted_flights,
       avg(CAST(cancelled AS INT)) AS cancel_rate
FROM flights
GROUP BY carrier, flight_year
ORDER BY carrier NULLS FIRST, flight_year NULLS FIRST
"""


def carrier_rank_by_year(flights: DataFrame) -> DataFrame:
    """Each airline's late-departure rank within its year and its rank the year before.

    The previous rank is the airline's rank in its last year with flights, kept only if that
    is the year just before; flights are scanned once.
    """
    per_year = (
        flights.where(F.col("flight_year").isNotNull() & F.col("carrier").isNotNull())
        .groupBy("flight_year", "carrier")
        .agg(M.flights(), M.dep_late_rate())
    )
    # Ranking partitions by year over aggregated rows (carriers per year).
    by_year = Window.partitionBy("flight_year").orderBy(
        F.desc("dep_late_rate"), F.asc("carrier")
    )
    ranked = per_year.withColumn("year_rank", F.row_number().over(by_year))
    by_carrier = Window.partitionBy("carrier").orderBy("flight_year")
    follows = F.lag("flight_year").over(by_carrier) == F.col("flight_year") - 1
    return (
        ranked.withColumn("previous_rank", F.when(follows, F.lag("year_rank").over(by_carrier)))
        .select("flight_year", "carrier", "flights", "dep_late_rate", "year_rank", "previous_rank")
        .orderBy("flight_year", "year_rank")
    )


CARRIER_RANK_BY_YEAR_SQL = """
WITH g AS (
  SELECT flight_year, carrier, count(*) AS flights,
         avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep_late_rate
  FROM flights
  WHERE flight_year IS NOT NULL AND carrier IS NOT NULL
  GROUP BY flight_year, carrier
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY flight_year
                 ORDER BY dep_late_rate DESC, carrier) AS INT) AS year_rank
  FROM g
)
SELECT r.flight_year, r.carrier, r.flights, r.dep_late_rate, r.year_rank,
       p.year_rank AS previous_rank
FROM r LEFT JOIN r AS p ON p.flight_year = r.flight_year - 1 AND p.carrier = r.carrier
ORDER BY r.flight_year, r.year_rank
"""

# Delay buckets of late-leaving flights: (label, lower bound inclusive).
SEVERITY_BUCKETS = [("01-14", 0), ("15-59", 15), ("060-179", 60), ("180+", 180)]


def _severity_bucket() -> F.Column:
    d = F.col("dep_delay")
    return (
        F.when(d >= 180, "180+")
        .when(d >= 60, "060-179")
        .when(d >= 15, "15-59")
        .otherwise("01-14")
    )


def delay_severity_histogram(flights: DataFrame) -> DataFrame:
    """How each airline's positive departure delays split into four length buckets.

    The share divides a bucket's count by its carrier's total, taken with a
    window over the (at most four) bucket rows of each carrier.
    """
    per_bucket = (
        flights.where(M.left_after_schedule())
        .groupBy("carrier", _severity_bucket().alias("bucket"))
        .agg(M.flights())
    )
    carrier_total = F.sum("flights").over(Window.partitionBy("carrier"))
    return per_bucket.withColumn("share", F.col("flights") / carrier_total).orderBy(
        "carrier", "bucket"
    )


DELAY_SEVERITY_HISTOGRAM_SQL = """
WITH b AS (
  SELECT carrier,
         CASE WHEN dep_delay >= 180 THEN '180+'
              WHEN dep_delay >= 60 THEN '060-179'
              WHEN dep_delay >= 15 THEN '15-59'
              ELSE '01-14' END AS bucket
  FROM flights WHERE dep_delay > 0
), g AS (SELECT carrier, bucket, count(*) AS flights FROM b GROUP BY carrier, bucket)
SELECT carrier, bucket, flights,
       flights / sum(flights) OVER (PARTITION BY carrier) AS share
FROM g
ORDER BY carrier NULLS FIRST, bucket
"""


def dep_delay_percentiles_by_carrier(
    flights: DataFrame, fractions: tuple[float, float] = (0.5, 0.9)
) -> DataFrame:
    """Exact nearest-rank median and 90th percentile of signed departure delay per airline.

    No group is ever held in one task: rows are first counted per
    (carrier, delay value) with map-side combining, and the running count
    is taken over that histogram, whose size is the number of distinct
    delay values (whole minutes), not the number of flights. The nearest
    rank percentile is the smallest value whose running count reaches
    p x values, compared in exact decimal arithmetic.
    """
    hist = (
        flights.where(F.col("dep_delay").isNotNull())
        .groupBy("carrier", "dep_delay")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_value = Window.partitionBy("carrier").orderBy("dep_delay")
    whole = Window.partitionBy("carrier")
    cum = hist.withColumn("cum", F.sum("n").over(by_value)).withColumn(
        "values", F.sum("n").over(whole)
    )
    p_med, p_90 = fractions

    def reaches(p: float) -> F.Column:
        need = F.lit(Decimal(str(p))).cast("decimal(20,10)") * F.col("values").cast("decimal(20,0)")
        return F.col("cum").cast("decimal(30,10)") >= need

    return (
        cum.groupBy("carrier")
        .agg(
            F.first("values").alias("values"),
            F.min(F.when(reaches(p_med), F.col("dep_delay"))).alias("median_dep_delay"),
            F.min(F.when(reaches(p_90), F.col("dep_delay"))).alias("p90_dep_delay"),
        )
        .orderBy("carrier")
    )


DEP_DELAY_PERCENTILES_BY_CARRIER_SQL = """
WITH v AS (
  SELECT carrier, dep_delay,
         row_number() OVER (PARTITION BY carrier ORDER BY dep_delay) AS rn,
         count(*) OVER (PARTITION BY carrier) AS n
  FROM flights WHERE dep_delay IS NOT NULL
)
SELECT carrier, n AS "values",
       min(dep_delay) FILTER (WHERE rn * 10 >= 5 * n) AS median_dep_delay,
       min(dep_delay) FILTER (WHERE rn * 10 >= 9 * n) AS p90_dep_delay
FROM v
GROUP BY carrier, n
ORDER BY carrier NULLS FIRST
"""


def carrier_adjusted_late_rates(flights: DataFrame) -> DataFrame:
    """Each airline's late-departure rate against the rate usual where and when it flies.

    The usual rate of an airport, month and hour block is that of all airlines there; an
    airline's expected rate is its mean over the airline's flights. late_ratio above 1 means
    later than usual. Only counts per airline and slot are shuffled.
    """
    slot = ["origin", "flight_month", "dep_block"]
    counts = flights.groupBy("carrier", *slot).agg(M.flights(), F.count_if(F.col("dep_delay") >= M.LATE_MINUTES).alias("late"))
    all_airlines = Window.partitionBy(*slot)
    usual = F.sum("late").over(all_airlines) / F.sum("flights").over(all_airlines)
    return (
        counts.withColumn("expected", F.col("flights") * usual)
        .groupBy("carrier")
        .agg(F.sum("flights").alias("flights"), F.sum("late").alias("late"), F.sum("expected").alias("expected"))
        .select(
            "carrier",
            "flights",
            (F.col("late") / F.col("flights")).alias("dep_late_rate"),
            (F.col("expected") / F.col("flights")).alias("expected_late_rate"),
            F.try_divide("late", "expected").alias("late_ratio"),
        )
    )


CARRIER_ADJUSTED_LATE_RATES_SQL = """
WITH f AS (SELECT *, CASE WHEN dep_delay >= 15 THEN 1.0::DOUBLE ELSE 0 END AS late FROM flights),
s AS (SELECT carrier, late, avg(late) OVER (PARTITION BY origin, flight_month, dep_block) AS usual FROM f)
SELECT carrier, count(*) AS flights, avg(late) AS dep_late_rate, avg(usual) AS expected_late_rate,
       CASE WHEN avg(usual) > 0 THEN avg(late) / avg(usual) END AS late_ratio
FROM s GROUP BY carrier
"""
