"""The stored table of delivered flights: any order of files, stopped runs, late files."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from skylag.plans import dashboard
from skylag.schema import FEED_SCHEMA, SOURCE_NAMES
from skylag.sources import deliveries, feed
from skylag.sources.flights import load_feed, table_path


def rows(df):
    return sorted(map(str, df.collect()))


def lines(spark, given):
    """Made-up lines from (record_id, day, arrival delay) or (record_id, day, arrival delay, file)."""
    result = []
    for record_id, day, delay, *file in given:
        values = dict.fromkeys(SOURCE_NAMES, None) | {"Ano": "2020", "Mes": "5", "DiaSemana": "1", "Companhia": "Aero", "AtrasoChegada": delay}
        result.append((record_id, day, dt.datetime(2020, 6, day), file[0] if file else f"{day:04d}", *(values[c] for c in SOURCE_NAMES)))
    return spark.createDataFrame(result, FEED_SCHEMA)


def counts(spark, store):
    return {r["batch_id"]: tuple(r)[1:] for r in deliveries.delivery_counts(spark, store).collect()}


GIVEN = [
    (1, 1, "5"), (1, 1, "5"), (1, 3, "5.0"), (1, 4, "9"), (1, 6, "5"),
    (2, 3, "oops"), (2, 4, "7"), (3, 3, None), (3, 6, "n/a"), (3, 6, "n/a"), (3, 7, " 1 "),
]
#: lines, rejected, repeated, new, corrected, unchanged
COUNTS = {1: (2, 0, 1, 1, 0, 0), 3: (3, 1, 0, 1, 0, 1), 4: (2, 0, 0, 1, 1, 0), 6: (3, 2, 0, 0, 1, 0), 7: (1, 0, 0, 0, 1, 0)}


@pytest.mark.parametrize("order", [[[1, 3, 4, 6, 7]], [[7], [3, 1], [6], [4]], [[4, 6], [4], [1, 3, 4, 7]]])
def test_files_in_any_order(spark, scratch_dir, order):
    store, given = os.path.join(scratch_dir, "table"), lines(spark, GIVEN)
    for days in order:
        deliveries.take_in_deliveries(given.where(F.col("batch_id").isin(days)), store, parts=2)
    assert counts(spark, store) == COUNTS
    day = lambda n: n and dt.datetime(2020, 6, n)
    states = [(r["record_id"], r["valid_from"], r["valid_to"], r["arr_delay"]) for r in deliveries.record_history(spark, store).collect()]
    assert sorted(states, key=str) == sorted(
        ((i, day(a), day(b), v) for i, a, b, v in [(1, 1, 4, 5.0), (1, 4, 6, 9.0), (1, 6, None, 5.0), (2, 4, None, 7.0), (3, 3, 7, None), (3, 7, None, 1.0)]), key=str)
    assert sorted((r["record_id"], r["delivered_at"].day, r["arr_delay"]) for r in deliveries.current_flights(spark, store).collect()) == [(1, 6, 5.0), (2, 4, 7.0), (3, 7, 1.0)]
    assert sorted((r["file_name"], r["reason"], r["lines"]) for r in deliveries.quarantine(spark, store).collect()) == [("0003", "AtrasoChegada", 1), ("0006", "AtrasoChegada", 2)]


def test_stopped_runs_leave_no_trace(spark, scratch_dir, monkeypatch):
    store, given = os.path.join(scratch_dir, "table"), lines(spark, GIVEN)

    def stopped(*_):
        raise InterruptedError

    for days in ([1, 3], [1, 3, 4, 6, 7]):
        before = rows(deliveries.delivered_lines(spark, store))
        for place in ("compared_versions", "stored_lines", "Commits.add"):  # before, during and after writing
            with monkeypatch.context() as m:
                m.setattr(f"skylag.sources.deliveries.{place}", stopped)
                with pytest.raises(InterruptedError):
                    deliveries.take_in_deliveries(given.where(F.col("batch_id").isin(days)), store)
            assert rows(deliveries.delivered_lines(spark, store)) == before
        number = deliveries.take_in_deliveries(given.where(F.col("batch_id").isin(days)), store)
        assert deliveries.take_in_deliveries(given.where(F.col("batch_id").isin(days)), store) == number
    assert counts(spark, store) == COUNTS
    with pytest.raises(FileExistsError):
        deliveries.Commits(spark, store).add(number, {})


def test_a_version_sent_under_two_names_counts_once(spark, scratch_dir):
    store = os.path.join(scratch_dir, "table")
    for name in ("b", "a"):
        deliveries.take_in_deliveries(lines(spark, [(1, 2, "5", name), (1, 2, "5", name)]), store)
    assert counts(spark, store) == {2: (4, 0, 3, 1, 0, 0)}
    assert deliveries.current_flights(spark, store).count() == 1


def test_table_equals_whole_feed(spark, sf0001, scratch_dir):
    raw, store = load_feed(spark, table_path(sf0001, "flight_feed")), os.path.join(scratch_dir, "table")
    for part in (raw.where("batch_id % 3 = 1"), raw.where("batch_id % 3 != 2"), raw):
        deliveries.take_in_deliveries(part, store, parts=3)
    assert rows(deliveries.current_flights(spark, store)) == rows(feed.flight_feed_upsert(raw))
    assert rows(deliveries.record_history(spark, store)) == rows(feed.flight_record_history(raw))


def test_summaries_are_published_together(spark, scratch_dir, monkeypatch):
    store, given = os.path.join(scratch_dir, "table"), lines(spark, GIVEN)
    first = dashboard.publish_deliveries(given.where("batch_id < 4"), store)
    assert first.count() == 14 and {r["data_until"] for r in first.collect()} == {dt.datetime(2020, 6, 3)}
    flights = lambda: [r["flights"] for r in dashboard.published_summary(spark, store, "monthly_seasonality").collect()]
    assert flights() == [2]

    def stopped(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(dashboard, "dashboard_refresh", stopped)
        with pytest.raises(InterruptedError):
            dashboard.publish_deliveries(given, store)
    assert flights() == [2]
    second = rows(dashboard.publish_deliveries(given, store))
    assert flights() == [3] and "2020, 6, 7" in second[0]
    assert rows(dashboard.publish_deliveries(given, store)) == second
