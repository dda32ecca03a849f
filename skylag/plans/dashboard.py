"""Dashboard refresh: compute every dashboard summary once and store it.

The dashboard then answers from the stored copies without touching the
fact table. Summaries are grouped by the dashboard card that shows them;
the refresh can be limited to one category. Summaries already stored
for the same flights and parameters are kept, so a refresh stopped part-way resumes
with the missing ones only. The summaries that need the flight table are
independent column-pruned scans, submitted as concurrent Spark jobs; the
two that only reshape another summary (the long severity table and the
axis range of the delay balance) are computed from the stored copy, so a
full refresh scans the fact table twelve times for fourteen summaries.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.operators import airports, carriers, seasonality
from skylag.schema import FLIGHT_NAMES, FLIGHT_SCHEMA
from skylag.sources import deliveries
from skylag.sources.summaries import is_stored, read_summary, write_summary

# name -> (category, summary of the flight table); in dashboard order.
SUMMARIES: dict[str, tuple[str, Callable[..., DataFrame]]] = {
    "monthly_seasonality": ("seasonality", seasonality.monthly_seasonality),
    "weekday_seasonality": ("seasonality", seasonality.weekday_seasonality),
    "departure_block_delays": ("seasonality", seasonality.departure_block_delays),
    "carrier_ranking": ("carriers", carriers.carrier_ranking),
    "carrier_recovery": ("carriers", carriers.carrier_recovery),
    "carrier_severity": ("carriers", carriers.carrier_severity),
    "carrier_severity_long": ("carriers", carriers.carrier_severity_long),
    "codeshare_delays": ("carriers", carriers.codeshare_delays),
    "worst_origin_airports": ("airports", airports.worst_origin_airports),
    "taxi_out_ranking": ("airports", airports.taxi_out_ranking),
    "taxi_in_ranking": ("airports", airports.taxi_in_ranking),
    "airport_delay_balance": ("airports", airports.airport_delay_balance),
    "airport_rate_bounds": ("airports", airports.airport_rate_bounds),
    "yearly_disruptions": ("disruptions", seasonality.yearly_disruptions),
}
CATEGORIES = ("seasonality", "carriers", "airports", "disruptions")
# Summaries computed from another stored summary instead of the flight table:
# name -> (source summary, parameters shared with it, transformation).
DERIVED: dict[str, tuple[str, tuple[str, ...], Callable[..., DataFrame]]] = {
    "carrier_severity_long": ("carrier_severity", (), carriers.severity_to_long),
    "airport_rate_bounds": ("airport_delay_balance", ("min_departures",), airports.bounds_of_balance),
}
# Summaries computed at the same time.
CONCURRENT_SUMMARIES = 4

REFRESH_SCHEMA = T.StructType(
    [
        T.StructField("summary_name", T.StringType(), False),
        T.StructField("category", T.StringType(), False),
        T.StructField("row_count", T.LongType(), False),
    ]
)


def summary_schema(spark: SparkSession, name: str, params: dict | None = None) -> T.StructType:
    """Output schema of a summary, derived from its plan over an empty flight table."""
    _, build = SUMMARIES[name]
    empty = spark.createDataFrame([], FLIGHT_SCHEMA)
    return build(empty, **(params or {})).schema


def stored_name(name: str, params: dict | None = None) -> str:
    """Name of a summary's stored copy; parameters other than the defaults are part of it."""
    return "-".join([name, *[f"{k}-{v}" for k, v in sorted((params or {}).items())]])


def selected(category: str = "all") -> list[str]:
    if category != "all" and category not in CATEGORIES:
        raise ValueError(f"unknown category {category!r}; expected 'all' or one of {CATEGORIES}")
    return [n for n, (c, _) in SUMMARIES.items() if category in ("all", c)]


def dashboard_refresh(
    flights: DataFrame,
    store_dir: str,
    snapshot: str,
    category: str = "all",
    params: dict[str, dict] | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Store each selected summary under `store_dir/<snapshot>/<name>`; one row per stored summary.

    `snapshot` names the state of `flights`, e.g. a load date or `session.input_fingerprint`;
    under a new name, everything is computed anew.
    `params` passes threshold overrides to single summaries, e.g.
    ``{"codeshare_delays": {"min_flights": 500}}``. `fmt` is the file
    format of the stored copies (any Spark file source, e.g. parquet or
    json). Stored summaries are not recomputed.
    """
    spark = flights.sparkSession
    params = params or {}
    names = selected(category)
    root = f"{store_dir}/{snapshot}"

    def derivable(name: str) -> bool:
        if name not in DERIVED or DERIVED[name][0] not in names:
            return False
        source, shared, _ = DERIVED[name]
        own, theirs = params.get(name, {}), params.get(source, {})
        return all(own.get(p) == theirs.get(p) for p in shared)

    def store(name: str) -> None:
        own = dict(params.get(name, {}))
        target = stored_name(name, own)
        if is_stored(spark, root, target):
            return
        if derivable(name):
            source, shared, transform = DERIVED[name]
            stored = stored_summary_read(spark, store_dir, snapshot, source, params.get(source), fmt)
            extra = {k: v for k, v in own.items() if k not in shared}
            write_summary(transform(stored, **extra), root, target, fmt)
        else:
            _, build = SUMMARIES[name]
            write_summary(build(flights, **own), root, target, fmt)

    # First the summaries that scan the flight table, concurrently; then the
    # ones reshaped from a stored summary, which never touch the fact table.
    first = [n for n in names if not derivable(n)]
    second = [n for n in names if derivable(n)]
    with ThreadPoolExecutor(max_workers=CONCURRENT_SUMMARIES) as pool:
        list(pool.map(store, first))
        list(pool.map(store, second))

    rows = []
    for name in names:
        count = stored_summary_read(spark, store_dir, snapshot, name, params.get(name), fmt).count()
        rows.append((name, SUMMARIES[name][0], count))
    return spark.createDataFrame(rows, REFRESH_SCHEMA)


def stored_summary_read(
    spark: SparkSession,
    store_dir: str,
    snapshot: str,
    name: str = "monthly_seasonality",
    params: dict | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """A stored dashboard summary, with its own columns, types and order."""
    if name not in SUMMARIES:
        raise KeyError(f"unknown summary {name!r}")
    return read_summary(spark, f"{store_dir}/{snapshot}", stored_name(name, params), summary_schema(spark, name, params), fmt)


def publish_deliveries(feed: DataFrame, store: str) -> DataFrame:
    """Take new delivered files into the flight table at `store`, and publish its summaries together.

    Returns one row for each published summary, with the latest delivery that it covers. Readers
    (`published_summary`) see the summaries of one state of the table: the new ones once all are
    stored, and until then the last published ones. Without new files nothing changes.
    """
    spark = feed.sparkSession
    table = deliveries.take_in_deliveries(feed, store)
    published = deliveries.Commits(spark, f"{store}/published")
    number, content = published.latest()
    if content.get("table") != table:
        flights = deliveries.current_flights(spark, store).select(*FLIGHT_NAMES)
        rows = dashboard_refresh(flights, f"{store}/summaries", str(table)).collect()
        until = deliveries.delivered_lines(spark, store).where("reject_reason IS NULL").agg(F.max("delivered_at")).first()[0]
        content = {"table": table, "data_until": until and until.isoformat(), "summaries": [list(r) for r in rows]}
        published.add(number + 1, content)
    until = F.lit(content["data_until"]).cast(feed.schema["delivered_at"].dataType)
    return spark.createDataFrame([tuple(r) for r in content["summaries"]], REFRESH_SCHEMA).withColumn("data_until", until)


def published_summary(spark: SparkSession, store: str, name: str) -> DataFrame:
    """A summary as last published by `publish_deliveries`."""
    _, content = deliveries.Commits(spark, f"{store}/published").latest()
    return stored_summary_read(spark, f"{store}/summaries", str(content["table"]), name)
