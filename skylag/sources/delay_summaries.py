"""Stored monthly summaries of departure delays, from which the delays of any period are answered.

A summary is a quantile sketch (KLL) of one airport's delays in one month. Sketches merge, so the
median of a year comes from twelve small values instead of all its flights. Each run stores the months
that are new or changed in a fresh folder and then commits the list of all months' folders.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skylag.sources.deliveries import Commits, stored_lines

#: Size of a sketch. At 1,000, ranks are off by about 0.3 % of the values, and a sketch takes up to about 25 kB.
SKETCH_SIZE = 1000
SUMMARY = "origin string, values bigint, sketch binary, part int"


def _month() -> Column:
    """Months counted through from year 0."""
    return (F.col("flight_year") * 12 + F.col("flight_month") - 1).cast("int")


def store_monthly_delays(flights: DataFrame, store: str) -> list[int]:
    """Summarise the months of `flights` that `store` lacks or has from other rows; returns their numbers.

    Months are compared by a sum over their rows' hashes. Summaries of other months stay as they are, also
    those of months that `flights` doesn't hold, so it may be the latest months alone. A month that it
    does hold has to be whole. Rows without an airport or a delay are left out.
    """
    spark = flights.sparkSession
    rows = flights.where("origin IS NOT NULL AND dep_delay IS NOT NULL").select(_month().alias("part"), "origin", "dep_delay")
    digest = F.sum(F.xxhash64("origin", "dep_delay").cast("decimal(20,0)")).cast("string")
    found = {r["part"]: f"{r['n']} {r['digest']}" for r in rows.groupBy("part").agg(F.count(F.lit(1)).alias("n"), digest.alias("digest")).collect()}
    commits = Commits(spark, store)
    number, content = commits.latest()
    known = content.get("digests", {})
    new = sorted(m for m, d in found.items() if known.get(str(m)) != d)
    if new:
        folder = f"{store}/data/{number + 1:012d}-{uuid.uuid4().hex}"
        sketches = rows.where(F.col("part").isin(new)).groupBy("part", "origin").agg(
            F.count(F.lit(1)).alias("values"), F.kll_sketch_agg_double("dep_delay", SKETCH_SIZE).alias("sketch")
        )
        sketches.repartition("part").write.partitionBy("part").parquet(folder)
        commits.add(number + 1, {
            "digests": {**known, **{str(m): found[m] for m in new}},
            "parts": {**content.get("parts", {}), **{str(m): folder for m in new}},
        })
    return new


def monthly_delays(spark: SparkSession, store: str) -> DataFrame:
    """The stored summaries: one row for each airport and month (`part`)."""
    stored = stored_lines(spark, Commits(spark, store).latest()[1].get("parts", {}))
    return spark.createDataFrame([], SUMMARY) if stored is None else stored


def delay_percentiles_by_period(spark: SparkSession, store: str, months: int = 12) -> DataFrame:
    """Median and 90th percentile of each airport's departure delays over the `months` up to each month.

    Reads stored summaries only. There is a row for each month in which the airport has delays; `values`
    counts the delays of the whole period.
    """
    # A month's summary goes to every period that it is part of.
    periods = monthly_delays(spark, store).withColumn("until", F.explode(F.sequence("part", F.col("part") + months - 1)))
    merged = periods.groupBy("origin", "until").agg(
        F.sum("values").alias("values"),
        F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"),
        F.max("part").alias("last"),
    )

    def percentile(p: float) -> Column:
        return F.kll_sketch_get_quantile_double("sketch", F.lit(p))

    return merged.where("last = until").select(
        "origin",
        F.floor(F.col("until") / 12).cast("bigint").alias("flight_year"),
        (F.col("until") % 12 + 1).cast("bigint").alias("flight_month"),
        "values",
        percentile(0.5).alias("median_dep_delay"),
        percentile(0.9).alias("p90_dep_delay"),
    )
