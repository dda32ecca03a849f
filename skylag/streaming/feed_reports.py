"""Running reports over delivered flight files: daily intake, late records and
the monthly punctuality summary of the current records.

The intake and late-record reports store small per-batch partial results
(counts, and the keys needed for exact distinct counts), merged when the
report is read; a line arriving after later days were reported still
lands in its own day. The monthly summary is maintained incrementally: a
narrow table keeps what each record's versions add to their month, and
after each batch the totals lose what its records added before and gain
what their newer versions add.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.functions import measures as M
from skylag.session import Files
from skylag.sources import feed as feed_parsing
from skylag.streaming.common import (
    BATCH,
    committed_batches,
    feed_stream,
    outputs_before,
    read_batches,
    run_until_caught_up,
    write_batch,
)


def _checkpoint(store_dir: str) -> str:
    return f"{store_dir}/_checkpoint"


# Daily intake.

_INTAKE_COUNTS = T.StructType(
    [
        T.StructField("day", T.DateType()),
        T.StructField("lines", T.LongType()),
        T.StructField("rejected_lines", T.LongType()),
    ]
)
_DAY_RECORDS = T.StructType([T.StructField("day", T.DateType()), T.StructField("record_id", T.LongType())])
_DAY_FILES = T.StructType([T.StructField("day", T.DateType()), T.StructField("batch_id", T.LongType())])


def _intake_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("day").agg(F.sum("lines").alias("lines"), F.sum("rejected_lines").alias("rejected_lines"))


def daily_intake_stream(
    spark: SparkSession, source: str, store_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Lines, distinct records, files and rejected lines per delivery day."""

    def store(batch: DataFrame, batch_id: int) -> None:
        parsed = feed_parsing.parse_feed(batch).withColumn("day", F.to_date("delivered_at")).persist()
        try:
            write_batch(
                parsed.groupBy("day").agg(
                    F.count(F.lit(1)).alias("lines"),
                    F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_lines"),
                ),
                store_dir, "counts", batch_id, _intake_totals,
            )
            write_batch(parsed.select("day", "record_id").distinct(), store_dir, "records", batch_id, DataFrame.distinct)
            write_batch(parsed.select("day", "batch_id").distinct(), store_dir, "files", batch_id, DataFrame.distinct)
        finally:
            parsed.unpersist()

    run_until_caught_up(
        feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(store),
        _checkpoint(store_dir),
    )
    return daily_intake_report(spark, store_dir)


def daily_intake_report(spark: SparkSession, store_dir: str) -> DataFrame:
    ck = _checkpoint(store_dir)
    counts = _intake_totals(read_batches(spark, store_dir, "counts", _INTAKE_COUNTS, ck))
    records = (
        read_batches(spark, store_dir, "records", _DAY_RECORDS, ck)
        .select("day", "record_id")
        .distinct()
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    files = (
        read_batches(spark, store_dir, "files", _DAY_FILES, ck)
        .select("day", "batch_id")
        .distinct()
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("files"))
    )
    return (
        counts.join(records, "day", "left")
        .join(files, "day", "left")
        .select(
            "day",
            F.col("lines").cast("bigint").alias("lines"),
            F.coalesce("records", F.lit(0)).alias("records"),
            F.coalesce("files", F.lit(0)).alias("files"),
            F.col("rejected_lines").cast("bigint").alias("rejected_lines"),
        )
        .orderBy("day")
    )


# Late records per flight month.

_FIRST_SEEN = T.StructType(
    [
        T.StructField("flight_year", T.LongType()),
        T.StructField("flight_month", T.LongType()),
        T.StructField("record_id", T.LongType()),
        T.StructField("first_delivery", T.TimestampNTZType()),
    ]
)


def _first_deliveries(seen: DataFrame) -> DataFrame:
    return seen.groupBy("flight_year", "flight_month", "record_id").agg(F.min("first_delivery").alias("first_delivery"))


def late_records_stream(
    spark: SparkSession, source: str, store_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Per flight month: records, records first delivered late, and the latest first delivery."""

    def store(batch: DataFrame, batch_id: int) -> None:
        firsts = (
            feed_parsing.valid_lines(batch)
            .where(F.col("flight_year").isNotNull() & F.col("flight_month").isNotNull())
            .withColumnRenamed("delivered_at", "first_delivery")
        )
        write_batch(_first_deliveries(firsts), store_dir, "first_seen", batch_id, _first_deliveries)

    run_until_caught_up(
        feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(store),
        _checkpoint(store_dir),
    )
    return late_records_report(spark, store_dir)


def late_records_report(spark: SparkSession, store_dir: str) -> DataFrame:
    firsts = _first_deliveries(read_batches(spark, store_dir, "first_seen", _FIRST_SEEN, _checkpoint(store_dir)))
    months_after = feed_parsing.month_number(F.year("first_delivery"), F.month("first_delivery")) - feed_parsing.month_number(
        F.col("flight_year"), F.col("flight_month")
    )
    return (
        firsts.groupBy("flight_year", "flight_month")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(months_after >= 2).alias("late_records"),
            F.max("first_delivery").alias("last_delivery"),
        )
        .orderBy("flight_year", "flight_month")
    )


# Monthly punctuality of the current records, maintained incrementally.

_CONTRIBUTIONS = T.StructType(
    [
        T.StructField("record_id", T.LongType()),
        T.StructField("delivered_at", T.TimestampNTZType()),
        T.StructField("flight_month", T.LongType()),
        T.StructField("late", T.LongType()),
        T.StructField("dm_sum", T.DoubleType()),
        T.StructField("dm_cnt", T.LongType()),
        T.StructField("c_sum", T.LongType()),
        T.StructField("c_cnt", T.LongType()),
    ]
)
_TOTALS = T.StructType(
    [
        T.StructField("flight_month", T.LongType()),
        T.StructField("flights", T.LongType()),
        T.StructField("late", T.LongType()),
        T.StructField("dm_sum", T.DoubleType()),
        T.StructField("dm_cnt", T.LongType()),
        T.StructField("c_sum", T.LongType()),
        T.StructField("c_cnt", T.LongType()),
    ]
)
_SUMMED = ["late", "dm_sum", "dm_cnt", "c_sum", "c_cnt"]


def _contributions(valid: DataFrame) -> DataFrame:
    """What one record version adds to its month's totals."""
    return valid.select(
        "record_id",
        "delivered_at",
        "flight_month",
        M.dep_late().cast("bigint").alias("late"),
        F.coalesce("dep_delay_minutes", F.lit(0.0)).alias("dm_sum"),
        F.col("dep_delay_minutes").isNotNull().cast("bigint").alias("dm_cnt"),
        F.coalesce(M.flag01("cancelled"), F.lit(0)).cast("bigint").alias("c_sum"),
        F.col("cancelled").isNotNull().cast("bigint").alias("c_cnt"),
    )


def _newest(contributions: DataFrame) -> DataFrame:
    """What the latest version of each record adds."""
    payload = F.struct(*_CONTRIBUTIONS.fieldNames()[1:])
    return contributions.groupBy("record_id").agg(F.max_by(payload, "delivered_at").alias("v")).select("record_id", "v.*")


def _monthly_change(newest: DataFrame, known: DataFrame) -> DataFrame:
    """How the monthly totals change when the versions in `newest` join the `known` ones."""
    ids = newest.select(F.col("record_id").alias("id"))
    before = _newest(known.join(ids, known["record_id"].eqNullSafe(ids["id"]), "left_semi"))
    version = F.struct(*_CONTRIBUTIONS.fieldNames()[1:])
    both = newest.withColumn("is_new", F.lit(True)).unionByName(before.withColumn("is_new", F.lit(False)))
    replaced = (
        both.groupBy("record_id")
        .agg(
            F.any_value(F.when(F.col("is_new"), version), True).alias("new"),
            F.any_value(F.when(~F.col("is_new"), version), True).alias("old"),
        )
        .where("old IS NULL OR new.delivered_at > old.delivered_at")
    )
    signed = F.array(*[F.struct(F.lit(sign).alias("sign"), F.col(v).alias("v")) for sign, v in ((1, "new"), (-1, "old"))])
    rows = replaced.select(F.inline(signed)).where("v IS NOT NULL").select("sign", "v.*")
    return rows.groupBy("flight_month").agg(
        F.sum("sign").alias("flights"), *[F.sum(F.col("sign") * F.col(c)).alias(c) for c in _SUMMED]
    )


def _latest_totals_before(spark: SparkSession, store_dir: str, batch_id: int) -> DataFrame:
    files = Files(spark)
    paths = (f"{store_dir}/totals/{BATCH}={n}" for n in range(batch_id - 1, -1, -1))
    last = next((p for p in paths if files.exists(p)), None)
    return spark.read.schema(_TOTALS).parquet(last) if last else spark.createDataFrame([], _TOTALS)


def monthly_seasonality_stream(
    spark: SparkSession, source: str, store_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keep the monthly punctuality summary of the current records up to date."""

    def store(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = _newest(_contributions(feed_parsing.valid_lines(batch))).persist()
        try:
            known = outputs_before(spark, store_dir, "contributions", _CONTRIBUTIONS, batch_id)
            totals = (
                _latest_totals_before(spark, store_dir, batch_id)
                .unionByName(_monthly_change(newest, known))
                .groupBy("flight_month")
                .agg(*[F.sum(c).alias(c) for c in ["flights", *_SUMMED]])
            )
            write_batch(totals.where("flights != 0"), store_dir, "totals", batch_id)
            write_batch(newest, store_dir, "contributions", batch_id, _newest)
        finally:
            newest.unpersist()

    run_until_caught_up(
        feed_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(store), _checkpoint(store_dir)
    )
    return monthly_seasonality_report(spark, store_dir)


def monthly_seasonality_report(spark: SparkSession, store_dir: str) -> DataFrame:
    last = committed_batches(spark, _checkpoint(store_dir))
    totals = (
        _latest_totals_before(spark, store_dir, last + 1)
        if last is not None
        else spark.createDataFrame([], _TOTALS)
    )
    rate = F.col("late") / F.col("flights")
    return totals.select(
        "flight_month",
        "flights",
        rate.alias("dep_late_rate"),
        F.try_divide(F.col("dm_sum"), F.col("dm_cnt")).alias("avg_dep_delay_minutes"),
        F.try_divide(F.col("c_sum"), F.col("c_cnt")).cast("double").alias("cancel_rate"),
        (rate * 100).alias("dep_late_pct"),
    ).orderBy("flight_month")


def _parsed_sql() -> str:
    return feed_parsing.parsed_feed_sql()


FEED_DAILY_INTAKE_SQL = f"""
WITH p AS ({_parsed_sql()})
SELECT CAST(delivered_at AS DATE) AS day, count(*) AS lines, count(DISTINCT record_id) AS records,
       count(DISTINCT batch_id) AS files,
       CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS BIGINT) AS rejected_lines
FROM p GROUP BY 1 ORDER BY 1
"""

FEED_LATE_RECORDS_SQL = f"""
WITH f AS (
  SELECT flight_year, flight_month, record_id, min(delivered_at) AS first_delivery
  FROM ({feed_parsing.FLIGHT_FEED_LOAD_SQL})
  WHERE flight_year IS NOT NULL AND flight_month IS NOT NULL
  GROUP BY 1, 2, 3
)
SELECT flight_year, flight_month, count(*) AS records,
       CAST(count(*) FILTER (WHERE first_delivery >=
            CAST(make_date(CAST(flight_year AS INT), CAST(flight_month AS INT), 1) + INTERVAL 2 MONTH AS TIMESTAMP))
            AS BIGINT) AS late_records,
       max(first_delivery) AS last_delivery
FROM f GROUP BY 1, 2 ORDER BY 1, 2
"""

FEED_MONTHLY_SEASONALITY_SQL = f"""
WITH flights AS ({feed_parsing.FLIGHT_FEED_UPSERT_SQL})
SELECT flight_month, count(*) AS flights,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) AS dep_late_rate,
       avg(dep_delay_minutes) AS avg_dep_delay_minutes,
       avg(CAST(cancelled AS INT)) AS cancel_rate,
       avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) * 100 AS dep_late_pct
FROM flights GROUP BY flight_month ORDER BY flight_month NULLS FIRST
"""
