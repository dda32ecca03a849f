"""The likeliest airport for searches that find nothing."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.operators.airports import airport_directory
from skylag.operators.requests import GRAM, label_grams

#: A term may differ from an entry in one of so many characters.
CHARACTERS_PER_EDIT = 3


def edits_to_label() -> Callable[[str, str], Column]:
    """A function of a term and a label: the fewest edits that turn the term into some part of the label.

    An edit inserts, deletes or replaces a character. All pairs of a batch advance together, one cell
    of the usual table at a time. The function is defined here so that Spark sends all of it to the
    workers, which then need no copy of this package.
    """

    def edits(terms: pd.Series, labels: pd.Series) -> pd.Series:
        size = terms.str.len().to_numpy(np.int64)
        if not len(size):
            return pd.Series(size, dtype="int32")
        term, label = (np.array(x.tolist(), dtype=str) for x in (terms, labels))  # padded with zeros
        term, label = (x.view(np.uint32).reshape(len(x), -1).T for x in (term, label))
        above = np.zeros((len(label) + 1, len(size)), np.int32)  # a match may start anywhere
        result = np.zeros(len(size), np.int32)
        for i, char in enumerate(term, 1):
            row = np.empty_like(above)
            row[0] = i
            replaced = above[:-1] + (label != char)
            np.minimum(replaced, above[1:] + 1, out=replaced)
            for j in range(len(label)):
                np.minimum(replaced[j], row[j] + 1, out=row[j + 1])
            done = size == i
            result[done] = row[:, done].min(axis=0)
            above = row
        return pd.Series(result)

    return F.pandas_udf(edits, T.IntegerType())


def segments(term: Column) -> Column:
    """The term cut into one part more than it may have edits, so that one part at least has none.

    Parts are as equal as can be, and so have at most `GRAM` characters.
    """
    size, parts = F.length(term), F.floor(F.length(term) / CHARACTERS_PER_EDIT) + 1
    cut = lambda i: F.floor(i * size / parts).cast("int")
    return F.transform(F.sequence(F.lit(0).cast("long"), parts - 1), lambda i: F.substring(term, cut(i) + 1, cut(i + 1) - cut(i)))


def misspelled_airport_searches(searches: DataFrame, flights: DataFrame) -> DataFrame:
    """Every distinct lower-cased term that no directory label contains, with the nearest entry.

    An entry is at distance 0 if the term names its whole city, as pasted sentences do; otherwise the
    distance is the fewest edits between the term and a part of the label. The nearest entry is
    suggested if at most a third of the term's characters are edited; of equally near ones, the
    airport with the most departures.

    Terms and entries meet only where they share some characters that any near pair must share:
    both are looked up in an index of the labels' short substrings.
    """
    terms = searches.where("term IS NOT NULL").groupBy(F.lower("term").alias("term")).agg(F.count(F.lit(1)).alias("searches"))
    index = label_grams(airport_directory(flights)).withColumnRenamed("_lower_label", "lower_label")
    start = terms.select("term", F.least(F.length("term"), F.lit(GRAM)).alias("_n"), F.substring("term", 1, GRAM).alias("_gram"))
    found = start.join(index, ["_n", "_gram"]).where(F.col("lower_label").contains(F.col("term"))).select("term").distinct()
    # Used three times below: as the result's rows and for both ways of being near.
    missed = terms.join(found, "term", "left_anti").checkpoint()

    entry = ["airport", "origin_city", "label"]
    pieces = missed.select("term", F.explode(F.array_distinct(segments(F.col("term")))).alias("_gram"))
    # A term much longer than a label needs more edits than it may have.
    may_fit = F.length("term") - F.length("lower_label") <= F.length("term") / CHARACTERS_PER_EDIT
    near = pieces.withColumn("_n", F.length("_gram")).join(index, ["_n", "_gram"]).where(may_fit).select("term", "lower_label", *entry).distinct()
    near = near.select("term", edits_to_label()("term", "lower_label").alias("edits"), *entry)

    # A city inside a term is found by its first characters.
    cities = index.select(*entry, F.lower("origin_city").alias("city")).where(F.trim("city") != "").distinct()
    cities = cities.withColumn("_gram", F.substring("city", 1, GRAM))
    places = F.explode(F.sequence(F.lit(1), F.greatest(F.length("term"), F.lit(1)))).alias("at")
    sizes = F.explode(F.array(*map(F.lit, range(1, GRAM + 1)))).alias("size")
    grams = missed.select("term", places).select("term", "at", sizes).select("term", F.substring("term", F.col("at"), F.col("size")).alias("_gram")).distinct()
    named = grams.join(cities, "_gram").where(F.col("term").contains(F.col("city"))).select("term", F.lit(0).alias("edits"), *entry)

    departures = flights.groupBy(F.col("origin").alias("airport")).agg(F.count(F.lit(1)).alias("departures"))
    order = F.struct("edits", (-F.col("departures")).alias("busy"), *entry)
    allowed = F.col("edits") * CHARACTERS_PER_EDIT <= F.length("term")
    best = near.unionByName(named).where(allowed).join(departures, "airport").groupBy("term").agg(F.min(order).alias("best"))
    return missed.join(best, "term", "left").select("term", "searches", "best.edits", "best.airport", "best.label")
