"""Shared pieces of the streaming jobs: sources, per-batch outputs, running to completion.

Every streaming job here keeps its progress in a checkpoint folder and
writes its output per micro-batch under `batch=<id>`, overwriting that
batch's folder. A batch replayed after a failure therefore replaces its
own earlier attempt instead of adding to it, which makes the output
exactly-once together with the checkpoint. Readers take only batches the
checkpoint has committed. From time to time the outputs so far are merged
into one, so that a stream that runs for years is still read from few files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from skylag.schema import AIRPORT_SEARCH_SCHEMA, FEED_SCHEMA, ROUTE_REQUEST_SCHEMA
from skylag.session import Files

BATCH = "batch"
# Files that one micro-batch takes unless told otherwise; a stop repeats the work on so many at most.
FILES_PER_BATCH = 1000
# Micro-batches after which the outputs so far are merged into one.
MERGE_EVERY = 50


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Files under `path` (one file or a folder of delivered files) as a stream."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    return reader.option("maxFilesPerTrigger", str(max_files_per_trigger or FILES_PER_BATCH)).parquet(path)


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, FEED_SCHEMA, max_files_per_trigger)


def requests_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, ROUTE_REQUEST_SCHEMA, max_files_per_trigger)


def searches_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_stream(spark, path, AIRPORT_SEARCH_SCHEMA, max_files_per_trigger)


def run_until_caught_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the source allows."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def write_batch(df: DataFrame, root: str, name: str, batch_id: int, merge: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Store one micro-batch's output, replacing an earlier attempt of the same batch.

    `merge` reduces the outputs of several batches to what a reader needs of them. Without it, they
    are not merged: each replaces the one before.
    """
    df.write.mode("overwrite").parquet(f"{root}/{name}/{BATCH}={batch_id}")
    merged = f"{root}/{name}_merged/{BATCH}={batch_id}"
    if merge and batch_id and batch_id % MERGE_EVERY == 0 and not Files(df.sparkSession).exists(f"{merged}/_SUCCESS"):
        merge(outputs_before(df.sparkSession, root, name, df.schema, batch_id)).write.mode("overwrite").parquet(merged)


def outputs_before(spark: SparkSession, root: str, name: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """The outputs of all micro-batches before `batch_id`: the last merged one and those since."""
    files = Files(spark)
    merged = f"{root}/{name}_merged"
    ends = [int(n.split("=")[1]) for n in files.list_names(merged)] if files.exists(merged) else []
    whole = (n for n in sorted(ends, reverse=True) if n <= batch_id and files.exists(f"{merged}/{BATCH}={n}/_SUCCESS"))
    start = next(whole, 0)
    since = [f"{root}/{name}/{BATCH}={n}" for n in range(start, batch_id)]
    paths = [p for p in [f"{merged}/{BATCH}={start}", *since] if files.exists(p)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def committed_batches(spark: SparkSession, checkpoint: str) -> int | None:
    """Highest micro-batch id the checkpoint has committed, or None."""
    files = Files(spark)
    commits = f"{checkpoint}/commits"
    if not files.exists(commits):
        return None
    ids = [int(n) for n in files.list_names(commits) if n.isdigit()]
    return max(ids) if ids else None


def read_batches(
    spark: SparkSession, root: str, name: str, schema: T.StructType, checkpoint: str
) -> DataFrame:
    """All committed micro-batch outputs of `name`."""
    last = committed_batches(spark, checkpoint)
    return outputs_before(spark, root, name, schema, 0 if last is None else last + 1)
