"""Dashboard refresh and stored summaries: completeness, reruns, resume, failures."""

from __future__ import annotations

import os

import pytest

from skylag.plans import dashboard, jobs
from skylag.sources.summaries import is_stored


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_refresh_stores_every_summary_as_computed(spark, sf001, scratch_dir):
    flights = jobs.flights_of(spark, sf001)
    params = {name: {} for name in dashboard.SUMMARIES}
    # Lower thresholds so the airport and code-share summaries hold rows at this scale.
    for name in ("worst_origin_airports", "taxi_out_ranking", "taxi_in_ranking"):
        params[name] = {"min_flights": 1000}
    params["codeshare_delays"] = {"min_flights": 600}
    params["airport_delay_balance"] = params["airport_rate_bounds"] = {"min_departures": 1000}
    out = dashboard.dashboard_refresh(flights, scratch_dir, "v1", params=params)
    got = {r.summary_name: (r.category, r.row_count) for r in out.collect()}
    assert len(got) == 14
    for name, (category, build) in dashboard.SUMMARIES.items():
        want = _rows(build(flights, **params[name]))
        stored = dashboard.stored_summary_read(spark, scratch_dir, "v1", name, params[name])
        # File sources read every column as nullable; names and types must match.
        assert [(f.name, f.dataType) for f in stored.schema] == [
            (f.name, f.dataType) for f in build(flights, **params[name]).schema
        ]
        assert _rows(stored) == want
        assert got[name] == (category, len(want))
    again = dashboard.dashboard_refresh(flights, scratch_dir, "v1", params=params)
    assert _rows(again) == _rows(out)


def test_refresh_resumes_and_limits_category(spark, sf0001, scratch_dir):
    flights = jobs.flights_of(spark, sf0001)
    first = dashboard.dashboard_refresh(flights, scratch_dir, "v1", category="seasonality")
    assert [r.summary_name for r in first.collect()] == [
        "monthly_seasonality", "weekday_seasonality", "departure_block_delays",
    ]
    marker = os.path.join(scratch_dir, "v1", "monthly_seasonality", "_SUCCESS")
    before = os.stat(marker).st_mtime_ns
    dashboard.dashboard_refresh(flights, scratch_dir, "v1")
    assert os.stat(marker).st_mtime_ns == before
    assert all(is_stored(spark, f"{scratch_dir}/v1", n) for n in dashboard.SUMMARIES)


def test_failed_summary_leaves_nothing(spark, sf0001, scratch_dir):
    flights = jobs.flights_of(spark, sf0001)
    with pytest.raises(Exception):
        dashboard.dashboard_refresh(
            flights, scratch_dir, "v1", category="carriers",
            params={"codeshare_delays": {"min_flights": "not a number"}},
        )
    assert not [n for n in os.listdir(os.path.join(scratch_dir, "v1")) if n.startswith("codeshare_delays")]
    staging = os.path.join(scratch_dir, "v1", "_staging")
    assert not os.path.exists(staging) or os.listdir(staging) == []


def test_stored_read_needs_no_fact_table(spark, sf0001, scratch_dir):
    flights = jobs.flights_of(spark, sf0001)
    dashboard.dashboard_refresh(flights, scratch_dir, "v1", category="seasonality")
    stored = dashboard.stored_summary_read(spark, scratch_dir, "v1")
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "flights.parquet" not in plan
    assert _rows(stored) == _rows(jobs.monthly_seasonality_job(spark, sf0001))
    with pytest.raises(KeyError):
        dashboard.stored_summary_read(spark, scratch_dir, "v1", "no_such_summary")
    with pytest.raises(ValueError):
        dashboard.selected("no_such_category")


def test_refresh_in_json(spark, sf0001, scratch_dir):
    flights = jobs.flights_of(spark, sf0001)
    out = dashboard.dashboard_refresh(flights, scratch_dir, "v1", category="carriers", fmt="json")
    assert {r.summary_name for r in out.collect()} == {
        "carrier_ranking", "carrier_recovery", "carrier_severity", "carrier_severity_long", "codeshare_delays",
    }
    for name in ("carrier_ranking", "carrier_severity_long"):
        stored = dashboard.stored_summary_read(spark, scratch_dir, "v1", name, fmt="json")
        want = dashboard.SUMMARIES[name][1](flights)
        got_rows, want_rows = _rows(stored), _rows(want)
        assert len(got_rows) == len(want_rows)
        for g, w in zip(got_rows, want_rows):
            assert g[0] == w[0]
            for x, y in zip(g[1:], w[1:]):
                assert x == y or (isinstance(x, float) and abs(x - y) < 1e-12)


def test_store_follows_input_snapshot(spark, sf0001, scratch_dir):
    from skylag.session import job_dir

    table = os.path.join(scratch_dir, "flights")
    jobs.flights_of(spark, sf0001).write.parquet(table)
    before = job_dir(spark, "dashboard", scratch_dir, snapshot_of=table)
    assert job_dir(spark, "dashboard", scratch_dir, snapshot_of=table) == before
    jobs.flights_of(spark, sf0001).limit(5).write.mode("append").parquet(table)
    assert job_dir(spark, "dashboard", scratch_dir, snapshot_of=table) != before


def test_refresh_follows_parameters_and_flights(spark, sf0001, scratch_dir):
    flights = jobs.flights_of(spark, sf0001)

    def rows(flights, snapshot, params=None):
        out = dashboard.dashboard_refresh(flights, scratch_dir, snapshot, "carriers", params).collect()
        return {r.summary_name: r.row_count for r in out}

    assert rows(flights, "v1")["codeshare_delays"] == 0
    low = {"codeshare_delays": {"min_flights": 100}}
    assert rows(flights, "v1", low)["codeshare_delays"] > 0
    assert rows(flights, "v1")["codeshare_delays"] == 0
    assert rows(flights.limit(1), "v2")["carrier_ranking"] == 1 < rows(flights, "v1")["carrier_ranking"]
