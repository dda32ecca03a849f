"""Streaming answers and load views over the dashboard's request and search logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.functions import measures as M
from skylag.operators import requests as Q
from skylag.session import Files
from skylag.sources.summaries import is_stored, write_summary
from skylag.streaming.common import (
    read_batches,
    requests_stream,
    run_until_caught_up,
    searches_stream,
    write_batch,
)


def _checkpoint(store_dir: str) -> str:
    return f"{store_dir}/_checkpoint"


def route_request_stream_answers(
    spark: SparkSession,
    source: str,
    flights: DataFrame,
    store_dir: str,
    snapshot: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Answer route requests as they arrive from route statistics computed once.

    `snapshot` names the state of `flights`: the statistics are stored once
    for each (atomically) and read back as the static side of a stream-static
    join, so each micro-batch only joins its own requests. Answers go to a Parquet file sink whose
    commit log makes every request appear exactly once, across restarts.
    """
    name = f"route_stats-{snapshot}"
    if not is_stored(spark, store_dir, name):
        write_summary(Q.route_answer_stats(flights), store_dir, name)
    stats = spark.read.parquet(f"{store_dir}/{name}").drop("_position")
    answers = Q.answer_route_requests(requests_stream(spark, source, max_files_per_trigger), stats)
    out = f"{store_dir}/answers"
    run_until_caught_up(
        answers.writeStream.format("parquet").option("path", out).outputMode("append"),
        _checkpoint(store_dir),
    )
    return stored_answers(spark, store_dir, answers.schema)


def stored_answers(spark: SparkSession, store_dir: str, schema: T.StructType) -> DataFrame:
    out = f"{store_dir}/answers"
    if not Files(spark).exists(out):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(out).orderBy("request_id")


_WINDOW_COUNTS = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("searches", T.LongType()),
        T.StructField("empty_terms", T.LongType()),
    ]
)
_WINDOW_SESSIONS = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("session_id", T.LongType()),
    ]
)


def _window_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("field", "window_start").agg(
        F.sum("searches").alias("searches"), F.sum("empty_terms").alias("empty_terms")
    )


def search_activity_windows(
    spark: SparkSession, source: str, store_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Searches, distinct sessions and empty terms per search box and hour.

    Every search counts in the hour that contains it, however late it
    arrives: each batch stores its counts and its (window, session) keys,
    and the view sums the counts and counts distinct sessions over all
    committed batches.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        hourly = batch.select(
            "field",
            F.window("searched_at", "1 hour").start.alias("window_start"),
            "session_id",
            (F.col("term").isNull() | (M.strip_ws(F.col("term")) == "")).alias("empty"),
        ).persist()
        try:
            write_batch(
                hourly.groupBy("field", "window_start").agg(
                    F.count(F.lit(1)).alias("searches"), F.count_if("empty").alias("empty_terms")
                ),
                store_dir, "counts", batch_id, _window_totals,
            )
            write_batch(
                hourly.select("field", "window_start", "session_id").distinct(),
                store_dir, "sessions", batch_id, DataFrame.distinct,
            )
        finally:
            hourly.unpersist()

    run_until_caught_up(
        searches_stream(spark, source, max_files_per_trigger).writeStream.foreachBatch(store),
        _checkpoint(store_dir),
    )
    return search_activity_report(spark, store_dir)


def search_activity_report(spark: SparkSession, store_dir: str) -> DataFrame:
    ck = _checkpoint(store_dir)
    counts = _window_totals(read_batches(spark, store_dir, "counts", _WINDOW_COUNTS, ck))
    sessions = (
        read_batches(spark, store_dir, "sessions", _WINDOW_SESSIONS, ck)
        .select("field", "window_start", "session_id")
        .distinct()
        .groupBy("field", "window_start")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
    return (
        counts.join(sessions, ["field", "window_start"], "left")
        .select(
            "field",
            "window_start",
            F.col("searches").cast("bigint").alias("searches"),
            F.coalesce("sessions", F.lit(0)).alias("sessions"),
            F.col("empty_terms").cast("bigint").alias("empty_terms"),
        )
        .orderBy("window_start", "field")
    )


SEARCH_ACTIVITY_WINDOWS_SQL = """
SELECT field, date_trunc('hour', searched_at) AS window_start, count(*) AS searches,
       count(DISTINCT session_id) AS sessions,
       CAST(count(*) FILTER (WHERE term IS NULL OR regexp_replace(term, '^\\s+|\\s+$', '', 'g') = '') AS BIGINT)
         AS empty_terms
FROM airport_searches GROUP BY 1, 2 ORDER BY 2, 1
"""
