"""Streaming jobs: same answers as the batch jobs, whatever the batching and restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from skylag.operators import requests as Q
from skylag.operators import seasonality
from skylag.plans import jobs
from skylag.sources import feed
from skylag.sources.flights import load_feed, table_path
from skylag.streaming import common, conversions, dashboard_logs, feed_ingest, feed_reports
from tests.compare import assert_same, duck


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture()
def landing(spark, sf001):
    """The delivered feed and its delivery batch ids in delivery order."""
    raw = load_feed(spark, table_path(sf001, "flight_feed"))
    batches = [r.batch_id for r in raw.select("batch_id").distinct().orderBy("batch_id").collect()]
    return raw, batches


def _deliver(raw, inbox, batch_ids):
    """Write the given deliveries as one file each under `inbox`.

    The rows are the table's own; only their arrangement into files is made for the test.
    """
    (
        raw.where(raw.batch_id.isin(batch_ids))
        .withColumn("delivery", raw.batch_id)
        .repartition("delivery")
        .write.mode("append")
        .partitionBy("delivery")
        .parquet(inbox)
    )


def test_ingest_survives_restart_and_redelivery(spark, landing, scratch_dir, monkeypatch):
    monkeypatch.setattr(common, "MERGE_EVERY", 2)
    raw, batches = landing
    inbox = os.path.join(scratch_dir, "inbox")
    store = os.path.join(scratch_dir, "store")
    half = len(batches) // 2
    first = batches[:half]
    rest = batches[half:]
    _deliver(raw, inbox, first)
    feed_ingest.ingest_feed_stream(spark, inbox, store, max_files_per_trigger=len(first) // 3 + 1)
    _deliver(raw, inbox, rest)
    # The same deliveries again, under new file names.
    _deliver(raw, os.path.join(inbox, "again"), first[:3])
    got = feed_ingest.flight_feed_stream_ingest(spark, inbox, store, max_files_per_trigger=len(rest) // 2 + 1)
    delivered = raw.where(raw.batch_id.isin(first + rest))
    assert sorted(_rows(got)) == sorted(_rows(feed.flight_feed_upsert(delivered)))
    assert sorted(_rows(feed_ingest.quarantine(spark, store))) == sorted(
        _rows(feed.quarantined_lines(delivered.unionByName(raw.where(raw.batch_id.isin(first[:3])))))
    )


def test_monthly_stream_incremental_matches_batch(spark, landing, scratch_dir, monkeypatch):
    monkeypatch.setattr(common, "MERGE_EVERY", 2)
    raw, batches = landing
    inbox = os.path.join(scratch_dir, "inbox")
    store = os.path.join(scratch_dir, "store")
    chosen = batches
    half = len(chosen) // 2
    _deliver(raw, inbox, chosen[:half])
    feed_reports.monthly_seasonality_stream(spark, inbox, store, max_files_per_trigger=half // 2 + 1)
    _deliver(raw, inbox, chosen[half:])
    got = feed_reports.monthly_seasonality_stream(spark, inbox, store, max_files_per_trigger=half // 2 + 1)
    current = feed.flight_feed_upsert(raw.where(raw.batch_id.isin(chosen)))
    want = seasonality.monthly_seasonality(current.drop("record_id", "delivered_at"))
    got_rows, want_rows = _rows(got), _rows(want.drop("cancelled_flights"))
    assert len(got_rows) == len(want_rows)
    for g, w in zip(got_rows, want_rows):
        assert g[:2] == w[:2]
        for x, y in zip(g[2:], w[2:]):
            assert (x is None and y is None) or abs(x - y) < 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_jobs_match_batch_answers(spark, data_root, scale):
    sf001 = os.path.join(data_root, scale)
    con = duck(sf001)
    assert sorted(_rows(jobs.flight_feed_stream_ingest_job(spark, sf001))) == sorted(_rows(jobs.flight_feed_upsert_job(spark, sf001)))
    assert_same(jobs.feed_daily_intake_stream_job(spark, sf001), con, feed_reports.FEED_DAILY_INTAKE_SQL)
    assert_same(jobs.feed_late_records_stream_job(spark, sf001), con, feed_reports.FEED_LATE_RECORDS_SQL)
    assert_same(jobs.feed_monthly_seasonality_stream_job(spark, sf001), con, feed_reports.FEED_MONTHLY_SEASONALITY_SQL)
    assert_same(jobs.route_request_stream_answers_job(spark, sf001), con, Q.ROUTE_REQUEST_ANSWERS_SQL)
    assert_same(jobs.search_activity_windows_job(spark, sf001), con, dashboard_logs.SEARCH_ACTIVITY_WINDOWS_SQL)
    # A second run over the same input resumes from its checkpoint and changes nothing.
    assert_same(jobs.route_request_stream_answers_job(spark, sf001), con, Q.ROUTE_REQUEST_ANSWERS_SQL)
    assert_same(jobs.feed_daily_intake_stream_job(spark, sf001), con, feed_reports.FEED_DAILY_INTAKE_SQL)


def test_batch_load_replaces_whole_files(spark, sf0001, scratch_dir):
    raw = load_feed(spark, table_path(sf0001, "flight_feed"))
    store = os.path.join(scratch_dir, "loaded")
    names = [r.file_name for r in feed.quarantined_lines(raw).select("file_name").distinct().orderBy("file_name").limit(6).collect()]
    raw = raw.where(raw.file_name.isin(names))
    early = raw.where(raw.file_name.isin(names[:3]))
    for delivery in (early, raw, early):
        feed.load_delivered_files(delivery, store)
    assert sorted(_rows(feed.loaded_flights(spark, store))) == sorted(_rows(feed.valid_lines(raw)))
    assert sorted(_rows(feed.loaded_quarantine(spark, store))) == sorted(_rows(feed.quarantined_lines(raw)))
    # The first file comes again with a good line in place of its bad ones.
    good = load_feed(spark, table_path(sf0001, "flight_feed")).where("Ano = '2019' AND Mes = '5'")
    good = good.join(feed.valid_lines(good).select("record_id", "delivered_at"), ["record_id", "delivered_at"], "left_semi").limit(1)
    feed.load_delivered_files(good.withColumn("file_name", F.lit(names[0])).select(raw.columns), store)
    assert names[0] not in {r.file_name for r in feed.loaded_quarantine(spark, store).collect()}
    assert feed.loaded_quarantine(spark, store).count()


def test_late_records_take_any_year(spark, sf0001, scratch_dir):
    raw = load_feed(spark, table_path(sf0001, "flight_feed"))
    # A made-up line: valid, but with a year that no date can hold.
    line = raw.join(feed.valid_lines(raw).select("record_id", "delivered_at"), ["record_id", "delivered_at"], "left_semi").limit(1)
    line.withColumn("Ano", F.lit("99999999999")).withColumn("Mes", F.lit("5")).select(raw.columns).write.parquet(f"{scratch_dir}/inbox")
    (r,) = feed_reports.late_records_stream(spark, f"{scratch_dir}/inbox", f"{scratch_dir}/store").collect()
    assert (r.flight_year, r.records, r.late_records) == (99999999999, 1, 0)


def test_conversions_do_not_depend_on_the_order_of_arrival(spark, sf001, scratch_dir, monkeypatch):
    monkeypatch.setattr(common, "MERGE_EVERY", 2)
    searches, requests, store = (os.path.join(scratch_dir, name) for name in ("searches", "requests", "store"))
    for at_once in ((2, 0), (0, 1), (1, 2)):
        # Hours of one log arrive before or long after the same hours of the other; a restart follows.
        for (table, at, inbox), part in zip((("airport_searches", "searched_at", searches), ("route_requests", "requested_at", requests)), at_once):
            rows = spark.read.parquet(table_path(sf001, table))
            rows.where(F.pmod(F.hour(at), F.lit(3)) == part).repartition(2).write.mode("append").parquet(inbox)
        found = conversions.search_to_request_conversion(spark, searches, requests, store, max_files_per_trigger=1)
    assert_same(found, duck(sf001), conversions.SEARCH_TO_REQUEST_CONVERSION_SQL, ordered=False)
    assert 0 < found.where("request_id IS NULL").count() < found.count()
