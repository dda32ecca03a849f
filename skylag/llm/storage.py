"""Intermediate tables in the folder that executors and driver share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from skylag.session import shared_dir


def new_path(spark: SparkSession, name: str) -> str:
    """A path below the shared folder that no other run uses."""
    return f"{shared_dir(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write `df` as a Parquet table in the shared folder and read it back.

    Later steps then neither repeat the work nor depend on an executor that may be lost.
    """
    path = new_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
