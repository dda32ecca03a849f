"""Remove passages that repeat across a corpus, found as windows of three consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skylag.llm.storage import stored

#: A line ends with its line breaks, or with a sentence: crawled text often has no other breaks.
LINE_END = r"(?<=\n|[.!?] )(?!\n)"
#: Stands at line ends while a text is split; splitting at one character is far cheaper.
MARK = "\x1e"
#: Characters that a repeated passage has at least, so that a few short words in a row don't count.
MIN_CHARS = 50
#: Windows that hold more than one in so many places of the corpus; there are fewer of them than that.
MOST_COMMON = 10_000


def lines_of(text: Column) -> Column:
    """The lines of a text, with their ends, as `LINE_END` parts them."""
    marked = text
    for end in (". ", "! ", "? ", "\n"):
        marked = F.replace(marked, F.lit(end), F.lit(end + MARK))
    marked = F.replace(marked, F.lit(MARK + "\n"), F.lit("\n"))
    return F.when(F.contains(text, F.lit(MARK)), F.split(text, LINE_END)).otherwise(F.split(marked, MARK))


def windows_of(docs: DataFrame) -> DataFrame:
    """(window, doc_id, text_hash, at): a hash for each three consecutive lines, and where they start."""
    read = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), lines_of(F.col("text")).alias("lines")).where(F.size("lines") >= 3)
    hashes = F.transform("lines", lambda x: F.xxhash64(F.trim(x))).alias("hashes")
    placed = read.select("doc_id", "text_hash", hashes).select("doc_id", "text_hash", "hashes", F.explode(F.expr("sequence(0, size(hashes) - 3)")).alias("at"))
    return placed.select(F.expr("xxhash64(hashes[at], hashes[at + 1], hashes[at + 2])").alias("window"), "doc_id", "text_hash", "at")


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """(doc_id, text_hash, ranges): the line ranges (from, to) of each document that stood earlier.

    Only hashes are counted over the whole corpus; places are gathered for those that repeat.
    """
    windows = stored(windows_of(docs), "line_windows")
    repeated = stored(windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "repeated_windows")
    # So few windows can be this common that every task can know them; their places need not meet.
    common = F.broadcast(repeated.where(F.col("n") > windows.count() / MOST_COMMON).select("window"))
    others = windows.join(common, "window", "left_anti").join(repeated, "window", "left_semi")
    places = stored(windows.join(common, "window", "left_semi").unionByName(others), "window_places")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_hash", "at")
    first = places.groupBy("window").agg(F.min(place).alias("first")).select("window", "first.*").drop("none")
    same = [places[c].eqNullSafe(first[c]) for c in places.columns]
    later = places.join(first, same, "left_anti")
    merged = F.expr("""
        aggregate(array_sort(places), CAST(array() AS array<struct<from: int, to: int>>), (done, at) ->
            IF(size(done) > 0 AND element_at(done, -1).to >= at,
               concat(slice(done, 1, size(done) - 1), array(struct(element_at(done, -1).from AS from, at + 3 AS to))),
               concat(done, array(struct(at AS from, at + 3 AS to)))))
    """)
    return later.groupBy("doc_id", "text_hash").agg(F.collect_set("at").alias("places")).select("doc_id", "text_hash", merged.alias("ranges"))


def without_ranges(text: Column) -> Column:
    """`text` without the lines in the column `ranges`; `lines` holds all of them."""
    kept = F.expr("""
        array_join(flatten(transform(sequence(0, size(ranges)), i ->
            slice(lines, IF(i = 0, 0, ranges[i - 1].to) + 1,
                  IF(i = size(ranges), size(lines), ranges[i].from) - IF(i = 0, 0, ranges[i - 1].to)))), '')
    """)
    return F.when(F.col("ranges").isNull(), text).otherwise(kept)


def remove_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` with later occurrences of repeated passages cut from the text.

    A passage is made of repeated three-line windows that overlap or follow each other, and has
    at least `min_chars` characters as a whole. Adds removed_lines, in place of a column of that
    name. The first occurrence, in order of id (null ids last), text hash and place, stays. A line
    that repeats in a row keeps its first copy. Rows with the same id and text are one document
    delivered twice and come out alike. Null texts, and texts of fewer than three lines, stay as
    they are.
    """
    docs = docs.drop("removed_lines")
    found = repeated_ranges(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")))
    # The document's own columns stay apart, so their names don't matter.
    whole = docs.select(F.struct(*docs.columns).alias("doc"))
    text = F.col("doc")[text_col]
    same = F.col("doc")[id_col].eqNullSafe(found["doc_id"]) & (F.xxhash64(text) == found["text_hash"])
    joined = whole.join(found, same, "left").select("doc", "ranges", F.when(F.col("ranges").isNotNull(), lines_of(text)).alias("lines"))
    long_enough = F.expr(f"filter(ranges, r -> length(array_join(slice(lines, r.from + 1, r.to - r.from), '')) >= {int(min_chars)})")
    joined = joined.withColumn("ranges", F.when(F.size(long_enough) > 0, long_enough))
    removed = F.coalesce(F.expr("aggregate(ranges, 0, (n, r) -> n + r.to - r.from)"), F.lit(0))
    columns = [(without_ranges(text) if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns]
    # Exploding one row keeps a later filter from taking these expressions into itself, where they
    # would split each text again and again.
    return joined.select(F.explode(F.array(F.struct(*columns, removed.alias("removed_lines")))).alias("doc")).select("doc.*")
