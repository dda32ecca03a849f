"""Stored summaries: each one a Parquet dataset that appears whole or not at all.

A summary is written to a fresh staging folder and renamed into place
only after Spark has committed every file, so a reader (or a restarted
refresh) never sees a half-written summary; a summary counts as stored
when its folder holds Spark's `_SUCCESS` marker. Row order is kept in a
position column taken after the summary's own sort.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.session import Files

POSITION = "_position"


def summary_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def is_stored(spark: SparkSession, root: str, name: str) -> bool:
    return Files(spark).exists(f"{summary_path(root, name)}/_SUCCESS")


def write_summary(df: DataFrame, root: str, name: str, fmt: str = "parquet") -> None:
    """Store `df` (already in its final order) under `root/name`, atomically."""
    spark = df.sparkSession
    files = Files(spark)
    staging = f"{root.rstrip('/')}/_staging/{name}-{uuid.uuid4().hex}"
    positioned = df.withColumn(POSITION, F.monotonically_increasing_id())
    try:
        positioned.write.format(fmt).mode("errorifexists").save(staging)
        if not files.rename(staging, summary_path(root, name)):
            raise RuntimeError(f"could not move summary {name} into place")
    finally:
        if files.exists(staging):
            files.delete(staging)


def read_summary(
    spark: SparkSession, root: str, name: str, schema: T.StructType, fmt: str = "parquet"
) -> DataFrame:
    """A stored summary with its declared schema and its stored row order."""
    if not is_stored(spark, root, name):
        raise FileNotFoundError(f"summary {name} is not stored under {root}")
    stored_schema = T.StructType(list(schema.fields) + [T.StructField(POSITION, T.LongType(), False)])
    df = spark.read.format(fmt).schema(stored_schema).load(summary_path(root, name))
    return df.orderBy(POSITION).select(*schema.fieldNames())


def stored_table(spark: SparkSession, path: str, build: Callable[[], DataFrame], partition_by: str) -> DataFrame:
    """The table at `path`, built and stored first if it isn't there; it appears whole or not at all."""
    files = Files(spark)
    if not files.exists(f"{path}/_SUCCESS"):
        staging = f"{path}-{uuid.uuid4().hex}.tmp"
        build().write.partitionBy(partition_by).parquet(staging)
        if not files.rename(staging, path):
            raise RuntimeError(f"could not move {path} into place")
    return spark.read.parquet(path)
