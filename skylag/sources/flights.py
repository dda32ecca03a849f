"""Reading the flight table and the other Parquet inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.schema import (
    AIRPORT_SEARCH_SCHEMA,
    COLUMN_DICTIONARY_SCHEMA,
    FEED_SCHEMA,
    FLIGHT_COLUMNS,
    OPTIONAL_COLUMNS,
    ROUTE_REQUEST_SCHEMA,
)


class MissingColumnsError(ValueError):
    """A flight dataset lacks required columns; every missing name is listed."""

    def __init__(self, missing: list[str]):
        self.missing = missing
        super().__init__("flight dataset is missing required columns: " + ", ".join(missing))


def table_path(base_dir: str, name: str) -> str:
    """Location of table `name` stored as `<base_dir>/<name>.parquet`."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def conform_flights(df: DataFrame) -> DataFrame:
    """Project a flight dataset onto the declared 17-column schema.

    Columns may use either the English names or the source names. Values
    are cast to the declared types and otherwise unchanged; rows are neither
    dropped nor added. The operating-carrier column may be absent and then
    loads as NULL; any other missing column raises MissingColumnsError
    naming all of them, before any data is read.
    """
    present = set(df.columns)
    exprs, missing = [], []
    for name, source, dtype in FLIGHT_COLUMNS:
        if name in present:
            exprs.append(F.col(name).cast(dtype).alias(name))
        elif source in present:
            exprs.append(F.col(source).cast(dtype).alias(name))
        elif name in OPTIONAL_COLUMNS:
            exprs.append(F.lit(None).cast(dtype).alias(name))
        else:
            missing.append(name)
    if missing:
        raise MissingColumnsError(missing)
    return df.select(*exprs)


def load_flights(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet flight dataset and check it against the declared schema."""
    return conform_flights(spark.read.parquet(path))


def flight_count(flights: DataFrame) -> DataFrame:
    """Number of flight rows as one row; 0 for an empty table."""
    return flights.agg(F.count(F.lit(1)).alias("flights"))


def _read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def load_route_requests(spark: SparkSession, path: str) -> DataFrame:
    """Route lookups logged from the dashboard, with codes exactly as typed."""
    return _read_declared(spark, path, ROUTE_REQUEST_SCHEMA)


def load_airport_searches(spark: SparkSession, path: str) -> DataFrame:
    """Text typed into the airport search boxes."""
    return _read_declared(spark, path, AIRPORT_SEARCH_SCHEMA)


def load_column_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """Descriptions of the flight columns."""
    return _read_declared(spark, path, COLUMN_DICTIONARY_SCHEMA)


def load_feed(spark: SparkSession, path: str) -> DataFrame:
    """Delivered flight lines: bookkeeping columns and the 17 values as text."""
    return _read_declared(spark, path, FEED_SCHEMA)
