"""A stored flight table that takes in delivered files and remembers every version of each record.

The table is dealt into parts by record. Taking in new files writes the parts that their records fall
in anew, to a fresh folder, and then commits: one small file lists the folder of every part and the
files taken in so far. Readers follow the latest commit, so they see a delivery whole or not at all,
and a run that stops before its commit leaves nothing behind that counts.

Within a record, lines are compared in order of delivery, whatever the order in which they came in.
So a file that comes late finds its place between versions already stored. Folders of earlier commits
stay readable; when to remove them is up to whoever runs the jobs.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skylag.schema import FEED_SCHEMA, FLIGHT_NAMES
from skylag.session import Files
from skylag.sources.feed import FEED_KEYS, parse_feed, parsed_feed_sql

#: Parts of a new table; a table keeps the number it began with.
PARTS = 64
#: Tasks that may share the writing of one part; small ones are joined at run time.
TASKS_PER_PART = 4
#: What a version is to its record: its first, one with other values than the version before, one
#: with the same values, or a further line of a version. A rejected line is none of these.
NEW, CORRECTED, UNCHANGED, REPEATED = "new", "corrected", "unchanged", "repeated"


class Commits:
    """The numbered commits of a table, each a small JSON file."""

    def __init__(self, spark: SparkSession, store: str):
        self._spark, self._files, self._folder = spark, Files(spark), f"{store}/commits"

    def latest(self) -> tuple[int, dict]:
        """(number, content) of the last commit; (0, {}) before the first."""
        names = self._files.list_names(self._folder) if self._files.exists(self._folder) else []
        number = max((int(n) for n in names if n.isdigit()), default=0)
        return number, json.loads(self._spark.read.text(self._path(number), wholetext=True).first()[0]) if number else {}

    def add(self, number: int, content: dict) -> None:
        """Commit; an error if another run has used the number meanwhile."""
        self._files.write_text(self._path(number), json.dumps(content))

    def _path(self, number: int) -> str:
        return f"{self._folder}/{number:012d}"


def counted_lines(feed: DataFrame) -> DataFrame:
    """Parsed lines with `lines`, the number of equal ones in the same file."""
    keys = [*FEED_KEYS, "file_name", "reject_reason"]
    values = F.any_value(F.struct(*FLIGHT_NAMES)).alias("flight")
    return parse_feed(feed).groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), values)


def compared_versions(lines: DataFrame) -> DataFrame:
    """All lines of some records with what each is to its record.

    Adds `change`; `current`, true for the latest version; and `valid_to`, when the state that the
    version opened was replaced by another.
    """
    valid = F.col("reject_reason").isNull()
    # Rejected lines are no versions; apart from the valid ones, they don't come between them.
    record = Window.partitionBy("record_id", "reject_reason")
    in_order = record.orderBy("delivered_at", "batch_id", "file_name")
    before = F.lag(F.struct("delivered_at", "flight")).over(in_order)
    change = (
        F.when(~valid, None)
        .when(F.col("before").isNull(), NEW)
        .when(F.col("before.delivered_at") == F.col("delivered_at"), REPEATED)
        .when(F.col("before.flight").eqNullSafe(F.col("flight")), UNCHANGED)
        .otherwise(CORRECTED)
    )
    backwards = record.orderBy(F.desc("delivered_at"), F.desc("batch_id"), F.desc("file_name"))
    opened = F.when(F.col("change").isin(NEW, CORRECTED), F.col("delivered_at"))
    later = F.last(opened, ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, -1))
    latest = F.col("delivered_at") == F.max("delivered_at").over(record)
    return (
        lines.withColumn("before", before).withColumn("change", change).drop("before")
        .withColumn("current", valid & (F.col("change") != REPEATED) & latest)
        .withColumn("valid_to", F.when(opened.isNotNull(), later))
    )


def take_in_deliveries(feed: DataFrame, store: str, parts: int = PARTS) -> int:
    """Take the files of `feed` that are new into the table at `store`; returns its commit's number.

    A file is known by its name. Files may come in any order and any number at a time, and a run
    that was stopped can be repeated; the table ends up the same. One run at a time may commit, and
    a second one fails without changing anything.
    """
    spark = feed.sparkSession
    commits = Commits(spark, store)
    number, content = commits.latest()
    known = spark.read.parquet(content["files"]) if content else spark.createDataFrame([], "file_name string")
    new = feed.join(known, feed["file_name"].eqNullSafe(known["file_name"]), "left_anti")
    names = new.select("file_name").distinct()
    if names.isEmpty():
        return number
    root = f"{store}/data/{number + 1:012d}-{uuid.uuid4().hex}"
    known.unionByName(names).write.parquet(f"{root}/files")

    parts = content.get("parts_in_all", parts)
    part = F.pmod(F.xxhash64("record_id"), F.lit(parts)).cast("int")
    counted_lines(new).withColumn("part", part).write.parquet(f"{root}/new")
    lines = spark.read.parquet(f"{root}/new")
    touched = {str(r["part"]) for r in lines.select("part").distinct().collect()}
    earlier = stored_lines(spark, {k: v for k, v in content.get("parts", {}).items() if k in touched})
    if earlier is not None:
        lines = lines.unionByName(earlier.select(*lines.columns))
    spread = F.pmod(F.xxhash64("record_id", F.lit("spread")), F.lit(TASKS_PER_PART))
    compared_versions(lines).repartition("part", spread).write.partitionBy("part").parquet(f"{root}/lines")
    commits.add(number + 1, {
        "parts_in_all": parts,
        "parts": {**content.get("parts", {}), **{k: f"{root}/lines" for k in touched}},
        "files": f"{root}/files",
    })
    return number + 1


def stored_lines(spark: SparkSession, parts: dict[str, str]) -> DataFrame | None:
    """The lines in the given parts (number -> folder that holds it); None if there are no parts."""
    folders: dict[str, list[str]] = {}
    for part, folder in parts.items():
        folders.setdefault(folder, []).append(f"{folder}/part={part}")
    tables = [spark.read.option("basePath", folder).parquet(*paths) for folder, paths in folders.items()]
    result = tables[0] if tables else None
    for table in tables[1:]:
        result = result.unionByName(table)
    return result


def delivered_lines(spark: SparkSession, store: str) -> DataFrame:
    """Every line of the table's latest commit, with what it is to its record."""
    lines = stored_lines(spark, Commits(spark, store).latest()[1].get("parts", {}))
    if lines is None:
        lines = compared_versions(counted_lines(spark.createDataFrame([], FEED_SCHEMA)))
    return lines


def current_flights(spark: SparkSession, store: str) -> DataFrame:
    """The latest valid version of every delivered record."""
    return delivered_lines(spark, store).where("current").select("record_id", "delivered_at", "flight.*")


def record_history(spark: SparkSession, store: str) -> DataFrame:
    """Every state a record has had, and from when until when it held; valid_to is NULL for the present one.

    Versions that change nothing open no new state; values that return after a change do.
    """
    states = delivered_lines(spark, store).where(F.col("change").isin(NEW, CORRECTED))
    return states.select("record_id", F.col("delivered_at").alias("valid_from"), "valid_to", "flight.*")


def quarantine(spark: SparkSession, store: str) -> DataFrame:
    """Rejected lines with the first column that failed, and how many equal ones their file holds."""
    rejected = delivered_lines(spark, store).where("reject_reason IS NOT NULL")
    return rejected.select(*FEED_KEYS, "file_name", F.col("reject_reason").alias("reason"), "lines")


def delivery_counts(spark: SparkSession, store: str) -> DataFrame:
    """What each delivery brought: one row for each batch_id.

    A version is counted once, as a new record, a correction or unchanged; further lines of it are
    repeated. All five counts after `lines` add up to it.
    """

    def versions(change: str) -> Column:
        return F.count_if(F.coalesce(F.col("change") == change, F.lit(False)))

    def lines(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col("lines"))), F.lit(0))

    valid = F.col("reject_reason").isNull()
    return delivered_lines(spark, store).groupBy("batch_id").agg(
        F.sum("lines").alias("lines"),
        lines(~valid).alias("rejected_lines"),
        (lines(valid) - F.count_if(valid & (F.col("change") != REPEATED))).alias("repeated_lines"),
        versions(NEW).alias("new_records"),
        versions(CORRECTED).alias("corrections"),
        versions(UNCHANGED).alias("unchanged_versions"),
    )


DELIVERY_COUNTS_SQL = f"""
WITH p AS ({parsed_feed_sql()}),
n AS (SELECT *, row_number() OVER (PARTITION BY record_id, delivered_at ORDER BY batch_id) AS copy FROM p WHERE reject_reason IS NULL),
v AS (SELECT *, row({", ".join(FLIGHT_NAMES)}) AS flight FROM n WHERE copy = 1),
c AS (SELECT batch_id, flight, lag(flight) OVER w AS before, row_number() OVER w AS version FROM v
      WINDOW w AS (PARTITION BY record_id ORDER BY delivered_at)),
k AS (SELECT batch_id, count(*) FILTER (version = 1) AS new_records,
             count(*) FILTER (version > 1 AND flight IS DISTINCT FROM before) AS corrections,
             count(*) FILTER (version > 1 AND flight IS NOT DISTINCT FROM before) AS unchanged_versions FROM c GROUP BY 1),
l AS (SELECT batch_id, count(*) AS lines, count(reject_reason) AS rejected_lines FROM p GROUP BY 1)
SELECT batch_id, lines, rejected_lines,
       lines - rejected_lines - coalesce(new_records + corrections + unchanged_versions, 0) AS repeated_lines,
       coalesce(new_records, 0) AS new_records, coalesce(corrections, 0) AS corrections, coalesce(unchanged_versions, 0) AS unchanged_versions
FROM l LEFT JOIN k USING (batch_id)
"""
