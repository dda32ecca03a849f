"""Physical plans: pruned scans, pushed filters, top-k, partial aggregation, no Python UDFs."""

from __future__ import annotations

import pytest

from skylag.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _optimized_physical(df) -> str:
    df.collect()
    return _plan(df)


def test_taxi_ranking_reads_four_columns_and_pushes_status(spark, sf001):
    plan = _plan(jobs.taxi_out_ranking_job(spark, sf001))
    assert "ReadSchema: struct<origin:string,taxi_out:double,cancelled:boolean,diverted:boolean>" in plan
    assert "IsNotNull(cancelled)" in plan and "IsNotNull(diverted)" in plan
    assert "TakeOrderedAndProject" in plan


def test_route_lookup_filter_reaches_scan(spark, sf001):
    plan = _plan(jobs.route_stats_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(origin), IsNotNull(dest), EqualTo(origin," in plan


def test_monthly_aggregates_map_side(spark, sf001):
    plan = _plan(jobs.monthly_seasonality_job(spark, sf001))
    assert "partial_count" in plan and "partial_avg" in plan
    assert "ReadSchema: struct<flight_month:bigint,dep_delay:double,dep_delay_minutes:double,cancelled:boolean>" in plan


def test_balance_joins_aggregates_not_flights(spark, sf001):
    plan = _optimized_physical(jobs.airport_delay_balance_job(spark, sf001))
    join_at = plan.find("Join")
    assert join_at >= 0
    below_join = plan[join_at:]
    assert below_join.count("HashAggregate") >= 2


@pytest.mark.parametrize(
    "job",
    [
        jobs.monthly_seasonality_job, jobs.carrier_recovery_job, jobs.codeshare_delays_job,
        jobs.airport_delay_balance_job, jobs.route_risk_table_job, jobs.route_request_answers_job,
        jobs.airport_search_answers_job, jobs.flight_feed_upsert_job, jobs.feed_correction_audit_job,
        jobs.dep_delay_percentiles_by_carrier_job, jobs.approx_top_routes_job,
        jobs.city_spelling_conflicts_job, jobs.duplicate_flight_rows_job,
    ],
    ids=lambda j: j.__name__,
)
def test_no_python_in_plan(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_search_answers_limit_before_shuffle(spark, sf001):
    plan = _optimized_physical(jobs.search_term_popularity_job(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
