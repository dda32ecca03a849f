"""Which airport searches led to a route request in the same session, kept up to date as both arrive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.streaming.common import (
    BATCH,
    outputs_before,
    read_batches,
    requests_stream,
    run_until_caught_up,
    searches_stream,
    write_batch,
)

_REQUEST = "struct<at: timestamp_ntz, request_id: bigint>"
_FOUND = f"search_id bigint, session_id bigint, field string, searched_at timestamp_ntz, request {_REQUEST}"


def _first_requests(events: DataFrame, days: int, max_gap_hours: float) -> DataFrame:
    """Searches with the earliest request of their session at or after them, if it is soon enough.

    Sessions are cut into stretches of `days` days, no shorter than the longest gap. Requests also take
    part in the stretch before their own, so even a session that never ends is handled in small groups.
    """
    stretch = F.floor(F.col("day") / days)
    earlier = events.where("request_id IS NOT NULL").withColumn("stretch", stretch - 1)
    backwards = Window.partitionBy("session_id", "stretch").orderBy(F.desc("at"))
    request = F.when(F.col("request_id").isNotNull(), F.struct("at", "request_id", "new"))
    near = F.col("request.at") <= F.col("at") + F.make_dt_interval(secs=F.lit(max_gap_hours * 3600))
    return (
        events.withColumn("stretch", stretch).unionByName(earlier)
        .where("session_id IS NOT NULL AND at IS NOT NULL")
        .withColumn("request", F.min(request).over(backwards))
        .where(F.col("search_id").isNotNull() & near)
    )


def _merged(found: DataFrame) -> DataFrame:
    """One row for each search, with the earliest request found for it so far."""
    values = [F.any_value(c).alias(c) for c in ("session_id", "field", "searched_at")]
    return found.groupBy("search_id").agg(*values, F.min("request").alias("request"))


def _seconds(gap: Column) -> Column:
    parts = (F.extract(F.lit(unit), gap) * size for unit, size in (("DAY", 86400), ("HOUR", 3600), ("MINUTE", 60), ("SECOND", 1)))
    return F.floor(sum(parts, F.lit(0))).cast("bigint")


def search_to_request_conversion(
    spark: SparkSession,
    searches: str,
    requests: str,
    store_dir: str,
    max_gap_hours: float = 24,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Every search with the first route request of its session within `max_gap_hours`, and how soon it came.

    Either log may run ahead of the other, and rows may come late by any time: each micro-batch is
    compared with the stored events of the days around its own. It stores its searches and the requests
    found; a reader takes the earliest one found for a search, so no order of arrival changes the result.
    `store_dir` belongs to one `max_gap_hours`.
    """
    days = max(1, math.ceil(max_gap_hours / 24))

    def day(at: str) -> Column:
        return F.unix_date(F.col(at).cast("date")).alias("day")

    def none(name: str, kind: str) -> Column:
        return F.lit(None).cast(kind).alias(name)

    typed = searches_stream(spark, searches, max_files_per_trigger).select(
        day("searched_at"), "session_id", F.col("searched_at").alias("at"), "search_id", "field", none("request_id", "bigint")
    )
    asked = requests_stream(spark, requests, max_files_per_trigger).select(
        day("requested_at"), "session_id", F.col("requested_at").alias("at"), none("search_id", "bigint"), none("field", "string"), "request_id"
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        # Sorted by day, so that later batches skip the files and row groups of other days.
        write_batch(batch.repartitionByRange("day").sortWithinPartitions("day"), store_dir, "events", batch_id, lambda df: df.sort("day"))
        new = spark.read.schema(batch.schema).parquet(f"{store_dir}/events/{BATCH}={batch_id}")
        touched = [r[0] for r in new.where("day IS NOT NULL").select("day").distinct().collect()]
        around = sorted({d + k for d in touched for k in range(-days, days + 1)})
        before = outputs_before(spark, store_dir, "events", batch.schema, batch_id).where(F.col("day").isin(around))
        events = new.withColumn("new", F.lit(True)).unionByName(before.withColumn("new", F.lit(False)))
        found = _first_requests(events, days, max_gap_hours).where("new OR request.new")
        row = ["search_id", "session_id", "field", F.col("at").alias("searched_at")]
        alone = new.where("search_id IS NOT NULL").select(*row, F.lit(None).cast(_REQUEST).alias("request"))
        matched = found.select(*row, F.struct("request.at", "request.request_id").alias("request"))
        write_batch(_merged(alone.unionByName(matched)), store_dir, "found", batch_id, _merged)

    checkpoint = f"{store_dir}/_checkpoint"
    run_until_caught_up(typed.unionByName(asked).writeStream.foreachBatch(store), checkpoint)
    schema = spark.createDataFrame([], _FOUND).schema
    return _merged(read_batches(spark, store_dir, "found", schema, checkpoint)).select(
        "search_id", "session_id", "field", "searched_at", "request.request_id",
        _seconds(F.col("request.at") - F.col("searched_at")).alias("seconds_to_request"),
    ).orderBy("search_id")


SEARCH_TO_REQUEST_CONVERSION_SQL = """
SELECT s.search_id, s.session_id, s.field, s.searched_at, r.request_id,
       CAST(floor(date_diff('microsecond', s.searched_at, r.requested_at) / 1000000) AS BIGINT) AS seconds_to_request
FROM airport_searches s LEFT JOIN route_requests r
  ON r.session_id = s.session_id AND r.requested_at >= s.searched_at AND r.requested_at <= s.searched_at + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY s.search_id ORDER BY r.requested_at, r.request_id) = 1
ORDER BY s.search_id
"""
