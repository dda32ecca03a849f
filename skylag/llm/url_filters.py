"""Decide for each capture of a URL whether a dated list had it when it was fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Tasks that the captures under one frequent entry are dealt to; the list is copied for each.
SPREAD = 32
ADDRESS = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)(?::\d*)?([^?#\s]*)"


def validity_intervals(changes: DataFrame) -> DataFrame:
    """(entry, intervals): when each list entry was active, from dated changes.

    changes: entry, listed (true: put on the list, false: taken off) and changed_at. An interval
    runs from a change to the next; the last has no end. Of changes at the same time, a listing
    wins. Rows without an entry or a time say nothing, and a null `listed` counts as false.
    Entries are hosts, with all hosts below them, or hosts with a path, with all paths below it.
    """
    entry = F.regexp_replace(F.lower(F.trim("entry")), "/+$", "")
    known = changes.select(entry.alias("entry"), F.coalesce("listed", F.lit(False)).alias("listed"), "changed_at")
    known = known.where("entry <> '' AND changed_at IS NOT NULL").groupBy("entry", "changed_at").agg(F.max("listed").alias("listed"))
    until = F.lead("changed_at").over(Window.partitionBy("entry").orderBy("changed_at"))
    active = known.withColumn("until", until).where("listed")
    return active.groupBy("entry").agg(F.collect_list(F.struct(F.col("changed_at").alias("since"), "until")).alias("intervals"))


def filter_captures(captures: DataFrame, changes: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """Add blocked and entries (those active at fetch time that cover the URL) to every capture.

    A URL is looked up under its host and all domains above it, each with no path and with the
    beginnings of its path, as long as entries are. Upper and lower case count as the same. A
    capture without a time, or whose URL names no host, matches nothing. Columns of `captures`
    with the two names are replaced.
    """
    captures = captures.drop("blocked", "entries")
    intervals = validity_intervals(changes)
    # The longest entries bound the look-ups of a URL, however long it is.
    labels, steps = intervals.agg(
        F.max(F.size(F.split(F.split_part("entry", F.lit("/"), F.lit(1)), "[.]"))), F.max(F.size(F.split("entry", "/")) - 1)
    ).first()
    fetched = captures.select(F.col(url_col).alias("_url"), F.col(time_col).alias("_time")).where("_url IS NOT NULL AND _time IS NOT NULL").distinct()
    host = F.split(F.lower(F.regexp_extract("_url", ADDRESS, 1)), "[.]")
    path = F.split(F.lower(F.regexp_extract("_url", ADDRESS, 2)), "/")
    keys = F.expr(f"""
        flatten(transform(sequence(1, least(size(host), {labels or 1})), n ->
            transform(sequence(1, least(size(path), {(steps or 0) + 1})), m ->
                array_join(concat(array(array_join(slice(host, size(host) - n + 1, n), '.')), slice(path, 2, m - 1)), '/'))))
    """)
    asked = fetched.select("_url", "_time", host.alias("host"), path.alias("path")).select("_url", "_time", F.explode(F.array_distinct(keys)).alias("entry"))
    then = F.exists("intervals", lambda i: (i["since"] <= F.col("_time")) & (i["until"].isNull() | (F.col("_time") < i["until"])))
    # Very many URLs share a domain such as "com", so each entry's look-ups are dealt to several tasks.
    asked = asked.withColumn("_share", F.pmod(F.xxhash64("_url", "_time"), F.lit(SPREAD)).cast("int"))
    shared = intervals.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    found = asked.join(shared, ["entry", "_share"]).where(then).groupBy("_url", "_time").agg(F.array_sort(F.collect_set("entry")).alias("entries"))
    same = (captures[url_col] == found["_url"]) & (captures[time_col] == found["_time"])
    entries = F.coalesce("entries", F.array().cast("array<string>"))
    return captures.join(found, same, "left").select(*(captures[c] for c in captures.columns), F.col("entries").isNotNull().alias("blocked"), entries.alias("entries"))
