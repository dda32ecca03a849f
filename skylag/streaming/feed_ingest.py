"""Continuous ingestion of delivered flight files into the current flight table.

Each micro-batch is validated and parsed with the batch parser. The latest
version of each of its records goes to the current flight table and
rejected lines go to a quarantine, both per batch id (a replayed batch
replaces its own earlier attempt). The table is a merged base and the
batches since, of which a reader takes each record's latest version. So it
does not depend on batch sizes, on where the stream was stopped and
restarted, or on a file being delivered twice, and no stored file is ever
changed under a reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylag.schema import FEED_SCHEMA
from skylag.sources import feed as feed_parsing
from skylag.streaming.common import (
    feed_stream,
    read_batches,
    run_until_caught_up,
    write_batch,
)

VERSIONS = "versions"
QUARANTINE = "quarantine"


def _checkpoint(store_dir: str) -> str:
    return f"{store_dir}/_checkpoint"


def ingest_feed_stream(
    spark: SparkSession, source: str, store_dir: str, max_files_per_trigger: int | None = None
) -> None:
    """Ingest every delivered file now available under `source`; resumes where it stopped."""

    def store(batch: DataFrame, batch_id: int) -> None:
        parsed = feed_parsing.parse_feed(batch).persist()
        try:
            write_batch(
                feed_parsing.latest_versions(parsed.where("reject_reason IS NULL")),
                store_dir, VERSIONS, batch_id, feed_parsing.latest_versions,
            )
            write_batch(
                parsed.where("reject_reason IS NOT NULL").select(
                    *feed_parsing.FEED_KEYS, "file_name", parsed["reject_reason"].alias("reason")
                ),
                store_dir, QUARANTINE, batch_id, lambda lines: lines,
            )
        finally:
            parsed.unpersist()

    stream = feed_stream(spark, source, max_files_per_trigger)
    run_until_caught_up(stream.writeStream.foreachBatch(store), _checkpoint(store_dir))


def _versions_schema(spark: SparkSession):
    empty = spark.createDataFrame([], FEED_SCHEMA)
    return feed_parsing.flight_feed_upsert(empty).schema


def current_flights(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current flight table: the latest ingested version of every record."""
    log = read_batches(spark, store_dir, VERSIONS, _versions_schema(spark), _checkpoint(store_dir))
    return feed_parsing.latest_versions(log)


def quarantine(spark: SparkSession, store_dir: str) -> DataFrame:
    """Rejected lines of every ingested batch, with the first failing column."""
    schema = feed_parsing.quarantined_lines(spark.createDataFrame([], FEED_SCHEMA)).schema
    return read_batches(spark, store_dir, QUARANTINE, schema, _checkpoint(store_dir))


def flight_feed_stream_ingest(
    spark: SparkSession, source: str, store_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Ingest what is available, then return the current flight table."""
    ingest_feed_stream(spark, source, store_dir, max_files_per_trigger)
    return current_flights(spark, store_dir)
