"""When an airport's punctuality changed for good."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skylag.functions.measures import dep_late

SEGMENTS = """origin string, segment int, first_month string, last_month string, flights bigint,
dep_late_rate double, excess_late_rate double"""


def best_cuts(values: np.ndarray, weights: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series so that squared distance from segment means, plus `penalty` a segment, is least.

    `weights` add up to 1. Returns the first position of each segment.
    """
    sums = [np.concatenate([[0.0], np.cumsum(weights * values**power)]) for power in range(3)]
    least, last_start = np.zeros(len(values) + 1), np.zeros(len(values) + 1, dtype=int)
    for end in range(1, len(values) + 1):
        weight, first, second = (s[end] - s[:end] for s in sums)
        cost = least[:end] + second - first**2 / weight + penalty
        last_start[end] = cost.argmin()
        least[end] = cost[last_start[end]]
    starts, end = [], len(values)
    while end:
        end = int(last_start[end])
        starts.append(end)
    return starts[::-1]


def late_rate_change_points(flights: DataFrame, min_flights: int = 100_000, penalty: float = 0.0001) -> DataFrame:
    """Stretches of months in which a busy airport was about equally punctual, compared with all flights.

    An airport's excess in a month is its late-departure rate minus that of all flights, which takes out
    seasons and shocks that hit everyone. Its months are cut where that fits the excess best, each flight
    counting once; every further segment has to gain `penalty`. Covers airports with more than
    `min_flights` departures. Only monthly counts are grouped by airport.
    """
    month = ["flight_year", "flight_month"]
    counts = flights.groupBy("origin", *month).agg(F.count(F.lit(1)).alias("flights"), F.sum(dep_late()).alias("late"))
    counts = counts.checkpoint()
    everyone = counts.groupBy(*month).agg((F.sum("late") / F.sum("flights")).alias("usual_rate"))
    busy = counts.where("origin IS NOT NULL").groupBy("origin").agg(F.sum("flights").alias("n")).where(F.col("n") > min_flights)
    months = counts.join(busy.select("origin"), "origin").join(everyone, month)

    def segments(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values(month)
        n, late = series["flights"].to_numpy(float), series["late"].to_numpy(float)
        excess = late / n - series["usual_rate"].to_numpy()
        names = [f"{y:04d}-{m:02d}" for y, m in zip(series["flight_year"], series["flight_month"])]
        starts = best_cuts(excess, n / n.sum(), penalty)
        rows = []
        for number, (start, end) in enumerate(zip(starts, [*starts[1:], len(n)]), 1):
            part = slice(start, end)
            size = n[part].sum()
            rate, mean = late[part].sum() / size, (n * excess)[part].sum() / size
            rows.append((series["origin"].iloc[0], number, names[start], names[end - 1], int(size), rate, mean))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in SEGMENTS.split(",")])

    return months.groupBy("origin").applyInPandas(segments, SEGMENTS)
