"""Each summary against an independent DuckDB query over the same Parquet tables."""

from __future__ import annotations

import pytest

from skylag.operators import airports, carriers, cube, disruptions, quality, requests, routes, seasonality
from skylag.plans import jobs
from skylag.sources import deliveries, feed
from skylag.streaming import conversions
from tests.compare import assert_same, duck

CASES = [
    (jobs.monthly_seasonality_job, seasonality.MONTHLY_SEASONALITY_SQL),
    (jobs.weekday_seasonality_job, seasonality.WEEKDAY_SEASONALITY_SQL),
    (jobs.yearly_disruptions_job, seasonality.YEARLY_DISRUPTIONS_SQL),
    (jobs.departure_block_delays_job, seasonality.DEPARTURE_BLOCK_DELAYS_SQL),
    (jobs.monthly_seasonality_by_year_job, seasonality.MONTHLY_SEASONALITY_BY_YEAR_SQL),
    (jobs.weekday_block_late_rates_job, seasonality.WEEKDAY_BLOCK_LATE_RATES_SQL),
    (jobs.origin_block_late_rates_job, seasonality.ORIGIN_BLOCK_LATE_RATES_SQL),
    (jobs.carrier_ranking_job, carriers.CARRIER_RANKING_SQL),
    (jobs.carrier_late_ranking_job, carriers.CARRIER_LATE_RANKING_SQL),
    (jobs.carrier_recovery_job, carriers.CARRIER_RECOVERY_SQL),
    (jobs.carrier_delay_recovery_by_block_job, carriers.CARRIER_DELAY_RECOVERY_BY_BLOCK_SQL),
    (jobs.airport_hour_congestion_job, airports.AIRPORT_HOUR_CONGESTION_SQL),
    (jobs.carrier_severity_job, carriers.CARRIER_SEVERITY_SQL),
    (jobs.carrier_severity_long_job, carriers.CARRIER_SEVERITY_LONG_SQL),
    (jobs.codeshare_delays_job, carriers.codeshare_delays_sql()),
    (jobs.carrier_monthly_late_rates_job, carriers.CARRIER_MONTHLY_LATE_RATES_SQL),
    (jobs.carrier_origin_late_rates_job, carriers.CARRIER_ORIGIN_LATE_RATES_SQL),
    (jobs.carrier_yearly_disruptions_job, carriers.CARRIER_YEARLY_DISRUPTIONS_SQL),
    (jobs.carrier_rank_by_year_job, carriers.CARRIER_RANK_BY_YEAR_SQL),
    (jobs.delay_severity_histogram_job, carriers.DELAY_SEVERITY_HISTOGRAM_SQL),
    (jobs.dep_delay_percentiles_by_carrier_job, carriers.DEP_DELAY_PERCENTILES_BY_CARRIER_SQL),
    (jobs.worst_origin_airports_job, airports.worst_origin_airports_sql()),
    (jobs.taxi_out_ranking_job, airports.taxi_ranking_sql("origin", "taxi_out")),
    (jobs.taxi_in_ranking_job, airports.taxi_ranking_sql("dest", "taxi_in")),
    (jobs.airport_delay_balance_job, airports.airport_delay_balance_sql()),
    (jobs.airport_rate_bounds_job, airports.airport_rate_bounds_sql()),
    (jobs.airport_directory_job, airports.AIRPORT_DIRECTORY_SQL),
    (jobs.airport_traffic_job, airports.AIRPORT_TRAFFIC_SQL),
    (jobs.city_spelling_conflicts_job, airports.CITY_SPELLING_CONFLICTS_SQL),
    (jobs.route_risk_table_job, routes.ROUTE_RISK_TABLE_SQL),
    (jobs.route_month_risk_table_job, routes.ROUTE_MONTH_RISK_TABLE_SQL),
    (jobs.risk_band_summary_job, routes.RISK_BAND_SUMMARY_SQL),
    (jobs.busiest_routes_job, routes.busiest_routes_sql()),
    (jobs.route_reliability_trend_job, routes.ROUTE_RELIABILITY_TREND_SQL),
    (jobs.column_profile_job, quality.COLUMN_PROFILE_SQL),
    (jobs.dictionary_search_job, quality.dictionary_search_sql(jobs.EXAMPLE_DICTIONARY_TERM)),
    (jobs.duplicate_flight_rows_job, quality.DUPLICATE_FLIGHT_ROWS_SQL),
    (jobs.delay_consistency_check_job, quality.DELAY_CONSISTENCY_CHECK_SQL),
    (jobs.airport_search_job, airports.airport_search_sql(jobs.EXAMPLE_SEARCH_TERM)),
    (jobs.route_request_answers_job, requests.ROUTE_REQUEST_ANSWERS_SQL),
    (jobs.request_outcomes_daily_job, requests.REQUEST_OUTCOMES_DAILY_SQL),
    (jobs.route_month_request_answers_job, requests.ROUTE_MONTH_REQUEST_ANSWERS_SQL),
    (jobs.carrier_codeshare_share_job, carriers.CARRIER_CODESHARE_SHARE_SQL),
    (jobs.feed_quarantine_summary_job, feed.FEED_QUARANTINE_SUMMARY_SQL),
    (jobs.popular_requested_routes_job, requests.popular_requested_routes_sql()),
    (jobs.airport_search_answers_job, requests.AIRPORT_SEARCH_ANSWERS_SQL),
    (jobs.session_activity_job, requests.SESSION_ACTIVITY_SQL),
    (jobs.search_term_popularity_job, requests.search_term_popularity_sql()),
    (jobs.flight_feed_load_job, feed.FLIGHT_FEED_LOAD_SQL),
    (jobs.flight_feed_quarantine_job, feed.FLIGHT_FEED_QUARANTINE_SQL),
    (jobs.flight_feed_upsert_job, feed.FLIGHT_FEED_UPSERT_SQL),
    (jobs.summary_cube_job, cube.SUMMARY_CUBE_SQL),
    (jobs.disruption_patterns_job, disruptions.DISRUPTION_PATTERNS_SQL),
    (jobs.search_to_request_conversion_job, conversions.SEARCH_TO_REQUEST_CONVERSION_SQL),
    (jobs.airport_dimension_job, airports.AIRPORT_DIMENSION_SQL),
    (jobs.feed_delivery_merge_job, deliveries.DELIVERY_COUNTS_SQL),
    (jobs.feed_correction_audit_job, feed.FEED_CORRECTION_AUDIT_SQL),
    (jobs.carrier_adjusted_late_rates_job, carriers.CARRIER_ADJUSTED_LATE_RATES_SQL),
    (jobs.unanswered_request_connections_job, requests.UNANSWERED_REQUEST_CONNECTIONS_SQL),
    (jobs.monthly_figure_revisions_job, feed.MONTHLY_FIGURE_REVISIONS_SQL),
    (jobs.flight_record_history_job, feed.FLIGHT_RECORD_HISTORY_SQL),
]
# Results without an order of their own.
UNORDERED = {
    jobs.carrier_delay_recovery_by_block_job, jobs.airport_hour_congestion_job,
    jobs.flight_feed_load_job, jobs.flight_feed_upsert_job, jobs.feed_delivery_merge_job, jobs.carrier_adjusted_late_rates_job,
    jobs.unanswered_request_connections_job, jobs.monthly_figure_revisions_job, jobs.flight_record_history_job,
    jobs.summary_cube_job, jobs.airport_dimension_job, jobs.disruption_patterns_job, jobs.search_to_request_conversion_job,
}


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb(spark, data_root, job, sql, scale):
    base = f"{data_root}/{scale}"
    assert_same(job(spark, base), duck(base), sql, ordered=job not in UNORDERED)
