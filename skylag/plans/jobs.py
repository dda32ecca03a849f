"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (`<base_dir>/<table>.parquet`) and returns the result DataFrame.

These are the entry points a scheduler or notebook calls; they load the
inputs with their declared schemas and apply one operator with its default
parameters. Jobs that store something (summaries, models, stream output)
keep it under the session's checkpoint folder, see `skylag.session`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skylag.operators import (
    airports,
    carriers,
    cube,
    disruptions,
    models,
    network,
    quality,
    requests,
    routes,
    seasonality,
    shifts,
    sketches,
    suggestions,
)
from skylag.plans import dashboard
from skylag.session import input_fingerprint, job_dir, stored_result
from skylag.sources import delay_summaries, deliveries, feed, route_store
from skylag.streaming import conversions, dashboard_logs, feed_ingest, feed_reports
from skylag.sources.flights import (
    flight_count,
    load_airport_searches,
    load_column_dictionary,
    load_feed,
    load_flights,
    load_route_requests,
    table_path,
)


def flights_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_flights(spark, table_path(base_dir, "flights"))


def dictionary_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_column_dictionary(spark, table_path(base_dir, "column_dictionary"))


def requests_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_route_requests(spark, table_path(base_dir, "route_requests"))


def searches_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_airport_searches(spark, table_path(base_dir, "airport_searches"))


# Dashboard summaries over the flight table.


def flights_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return flights_of(spark, base_dir)


def flight_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return flight_count(flights_of(spark, base_dir))


def monthly_seasonality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.monthly_seasonality(flights_of(spark, base_dir))


def weekday_seasonality_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.weekday_seasonality(flights_of(spark, base_dir))


def yearly_disruptions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.yearly_disruptions(flights_of(spark, base_dir))


def departure_block_delays_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.departure_block_delays(flights_of(spark, base_dir))


def monthly_seasonality_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.monthly_seasonality_by_year(flights_of(spark, base_dir))


def weekday_block_late_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.weekday_block_late_rates(flights_of(spark, base_dir))


def origin_block_late_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return seasonality.origin_block_late_rates(flights_of(spark, base_dir))


def carrier_ranking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return carriers.carrier_ranking(flights_of(spark, base_dir))


def carrier_late_ranking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return carriers.carrier_late_ranking(flights_of(spark, base_dir))


def carrier_recovery_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return carriers.carrier_recovery(flights_of(spark, base_dir))


def carrier_severity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return carriers.carrier_severity(flights_of(spark, base_dir))


def carrier_severity_long_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return carriers.carrier_severity_long(flights_of(spark, base_dir))


def codeshare_delays_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return carriers.codeshare_delays(flights_of(spark, base_dir))


def carrier_codeshare_share_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return carriers.carrier_codeshare_share(flights_of(spark, base_dir))


def carrier_monthly_late_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return carriers.carrier_monthly_late_rates(flights_of(spark, base_dir))


def carrier_origin_late_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return carriers.carrier_origin_late_rates(flights_of(spark, base_dir))


def carrier_yearly_disruptions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return carriers.carrier_yearly_disruptions(flights_of(spark, base_dir))


def carrier_rank_by_year_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return carriers.carrier_rank_by_year(flights_of(spark, base_dir))


def carrier_adjusted_late_rates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return carriers.carrier_adjusted_late_rates(flights_of(spark, base_dir))


def delay_severity_histogram_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return carriers.delay_severity_histogram(flights_of(spark, base_dir))


def dep_delay_percentiles_by_carrier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return carriers.dep_delay_percentiles_by_carrier(flights_of(spark, base_dir))


def worst_origin_airports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return airports.worst_origin_airports(flights_of(spark, base_dir))


def taxi_out_ranking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return airports.taxi_out_ranking(flights_of(spark, base_dir))


def taxi_in_ranking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return airports.taxi_in_ranking(flights_of(spark, base_dir))


def airport_delay_balance_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return airports.airport_delay_balance(flights_of(spark, base_dir))


def airport_rate_bounds_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return airports.airport_rate_bounds(flights_of(spark, base_dir))


def airport_directory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return airports.airport_directory(flights_of(spark, base_dir))


# Search term of the airport-search example job: a fragment of a city name.
EXAMPLE_SEARCH_TERM = "port"


def airport_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return airports.airport_search(flights_of(spark, base_dir), EXAMPLE_SEARCH_TERM)


def airport_traffic_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return airports.airport_traffic(flights_of(spark, base_dir))


def city_spelling_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return airports.city_spelling_conflicts(flights_of(spark, base_dir))


def route_risk_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.route_risk_table(flights_of(spark, base_dir))


def route_month_risk_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.route_month_risk_table(flights_of(spark, base_dir))


def risk_band_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.risk_band_summary(flights_of(spark, base_dir))


def route_reliability_trend_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.route_reliability_trend(flights_of(spark, base_dir))


def busiest_routes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.busiest_routes(flights_of(spark, base_dir))


def carrier_delay_recovery_by_block_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return carriers.carrier_delay_recovery_by_block(flights_of(spark, base_dir))


def airport_hour_congestion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return airports.airport_hour_congestion(flights_of(spark, base_dir))


def disruption_patterns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return disruptions.disruption_patterns(flights_of(spark, base_dir))


def late_rate_change_points_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return shifts.late_rate_change_points(flights_of(spark, base_dir))


def delay_percentiles_by_period_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bring the stored monthly delay summaries up to date, and answer all twelve-month periods from them."""
    store = job_dir(spark, "monthly_delays", base_dir)
    delay_summaries.store_monthly_delays(flights_of(spark, base_dir), store)
    return delay_summaries.delay_percentiles_by_period(spark, store)


# Route of the route-statistics example job.
EXAMPLE_ROUTE = ("CQA", "GYF")


def route_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return routes.route_stats(flights_of(spark, base_dir), *EXAMPLE_ROUTE)


def flights_by_route_store_job(spark: SparkSession, base_dir: str, origin: str | None = None, dest: str | None = None) -> DataFrame:
    """All flights of one route, the busiest by default, from the flight table stored by route."""
    flights = flights_of(spark, base_dir)
    path = f"{job_dir(spark, 'flights_by_route', base_dir, snapshot_of=table_path(base_dir, 'flights'))}/flights"
    stored = route_store.flights_by_route(flights, path)
    if origin is None or dest is None:
        top = routes.busiest_routes(stored, k=1).first()
        origin, dest = (top["origin"], top["dest"]) if top else ("-", "-")
    return route_store.flights_of_route(stored, origin, dest)


def summary_cube_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = job_dir(spark, "summary_cube", base_dir, snapshot_of=table_path(base_dir, "flights"))
    return cube.stored_cube(flights_of(spark, base_dir), f"{store}/cube")


def airport_dimension_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The airport table, stored for other jobs to join."""
    return stored_result(airports.airport_dimension(flights_of(spark, base_dir)), job_dir(spark, "airport_dimension", base_dir))


def column_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.column_profile(flights_of(spark, base_dir), dictionary_of(spark, base_dir))


# Term of the dictionary-search example job.
EXAMPLE_DICTIONARY_TERM = "delay"


def dictionary_search_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dictionary_search(dictionary_of(spark, base_dir), EXAMPLE_DICTIONARY_TERM)


def duplicate_flight_rows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_flight_rows(flights_of(spark, base_dir))


def delay_consistency_check_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.delay_consistency_check(flights_of(spark, base_dir))


# Answers to, and views of, the dashboard's request and search logs.


def route_request_answers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.route_request_answers(requests_of(spark, base_dir), flights_of(spark, base_dir))


def route_month_request_answers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.route_month_request_answers(requests_of(spark, base_dir), flights_of(spark, base_dir))


def unanswered_request_connections_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.unanswered_request_connections(requests_of(spark, base_dir), flights_of(spark, base_dir))


def request_outcomes_daily_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.request_outcomes_daily(requests_of(spark, base_dir), flights_of(spark, base_dir))


def popular_requested_routes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.popular_requested_routes(requests_of(spark, base_dir), flights_of(spark, base_dir))


def airport_search_answers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.airport_search_answers(searches_of(spark, base_dir), flights_of(spark, base_dir))


def misspelled_airport_searches_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return suggestions.misspelled_airport_searches(searches_of(spark, base_dir), flights_of(spark, base_dir))


def session_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.session_activity(searches_of(spark, base_dir), requests_of(spark, base_dir))


def search_term_popularity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return requests.search_term_popularity(searches_of(spark, base_dir))


# Delivered flight files.


def feed_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_feed(spark, table_path(base_dir, "flight_feed"))


def delivered_store(spark: SparkSession, base_dir: str) -> str:
    """The stored table of delivered flights, after taking in the files that it does not have yet."""
    store = job_dir(spark, "delivered_flights", base_dir)
    deliveries.take_in_deliveries(feed_of(spark, base_dir), store)
    return store


def flight_feed_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load all delivered files into the stored tables and return the typed one."""
    store = job_dir(spark, "flight_feed_load", base_dir)
    feed.load_delivered_files(feed_of(spark, base_dir), store)
    return feed.loaded_flights(spark, store)


def flight_feed_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.quarantined_lines(feed_of(spark, base_dir))


def feed_quarantine_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.feed_quarantine_summary(feed_of(spark, base_dir))


def flight_feed_upsert_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take new delivered files into the stored flight table and return the current version of each record."""
    return deliveries.current_flights(spark, delivered_store(spark, base_dir))


def feed_delivery_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take new delivered files into the stored flight table and return what each delivery brought."""
    return deliveries.delivery_counts(spark, delivered_store(spark, base_dir))


def delivery_to_dashboard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take new delivered files into their stored flight table and publish the dashboard's summaries of it."""
    return dashboard.publish_deliveries(feed_of(spark, base_dir), job_dir(spark, "delivered_flights", base_dir))


def feed_correction_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.feed_correction_audit(feed_of(spark, base_dir))


def monthly_figure_revisions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed.monthly_figure_revisions(feed_of(spark, base_dir))


def flight_record_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Take new delivered files into the stored flight table and return every state of its records."""
    return deliveries.record_history(spark, delivered_store(spark, base_dir))


# Approximate summaries and the route network.


def approx_distinct_routes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_routes(flights_of(spark, base_dir))


def approx_destinations_per_origin_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_destinations_per_origin(flights_of(spark, base_dir))


def approx_dep_delay_percentiles_by_carrier_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_dep_delay_percentiles_by_carrier(flights_of(spark, base_dir))


def approx_top_routes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_top_routes(flights_of(spark, base_dir))


def route_graph_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.route_graph_components(flights_of(spark, base_dir))


def airport_hub_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.airport_hub_rank(flights_of(spark, base_dir))


def two_leg_connections_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.two_leg_connections(flights_of(spark, base_dir))


def most_reliable_itineraries_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.most_reliable_itineraries(flights_of(spark, base_dir))


# Stored dashboard summaries.


def dashboard_refresh_job(spark: SparkSession, base_dir: str) -> DataFrame:
    snapshot = input_fingerprint(spark, table_path(base_dir, "flights"))
    return dashboard.dashboard_refresh(flights_of(spark, base_dir), job_dir(spark, "dashboard", base_dir), snapshot)


def stored_summary_read_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serve the monthly summary from the store; the refresh computes only what is missing there."""
    store, snapshot = job_dir(spark, "dashboard", base_dir), input_fingerprint(spark, table_path(base_dir, "flights"))
    dashboard.dashboard_refresh(flights_of(spark, base_dir), store, snapshot, category="seasonality")
    return dashboard.stored_summary_read(spark, store, snapshot)


# Learned models. Fitted pipelines are kept under the session's checkpoint folder.


def departure_delay_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = job_dir(spark, "departure_delay_model", base_dir, snapshot_of=table_path(base_dir, "flights"))
    return models.departure_delay_model(flights_of(spark, base_dir), f"{store}/model")


def cancellation_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = job_dir(spark, "cancellation_model", base_dir, snapshot_of=table_path(base_dir, "flights"))
    return models.cancellation_model(flights_of(spark, base_dir), f"{store}/model")


def arrival_delay_regression_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = job_dir(spark, "arrival_delay_regression", base_dir, snapshot_of=table_path(base_dir, "flights"))
    return models.arrival_delay_regression(flights_of(spark, base_dir), f"{store}/model")


def route_delay_risk_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    flights = flights_of(spark, base_dir)
    store = job_dir(spark, "route_delay_risk", base_dir, snapshot_of=table_path(base_dir, "flights"))
    model = models.stored_model(spark, f"{store}/model", lambda: models.train_request_risk_model(flights))
    return models.route_delay_risk_scores(requests_of(spark, base_dir), flights, model)


def delivered_flight_late_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the current delivered flights with the stored late-departure model, and store the scores."""
    flights = flights_of(spark, base_dir)
    store = job_dir(spark, "departure_delay_model", base_dir, snapshot_of=table_path(base_dir, "flights"))
    model = models.stored_model(spark, f"{store}/model", lambda: models.train_departure_delay_model(flights))
    scores = models.delivered_flight_late_scores(flight_feed_upsert_job(spark, base_dir), model)
    return stored_result(scores, job_dir(spark, "delivered_flight_late_scores", base_dir))


def airport_delay_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.airport_delay_clusters(flights_of(spark, base_dir))


# Streaming jobs: each processes everything available at its source, keeps
# its progress under the session's checkpoint folder, and returns its result.


def flight_feed_stream_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = job_dir(spark, "flight_feed_stream_ingest", base_dir)
    return feed_ingest.flight_feed_stream_ingest(spark, table_path(base_dir, "flight_feed"), store)


def feed_daily_intake_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = job_dir(spark, "feed_daily_intake_stream", base_dir)
    return feed_reports.daily_intake_stream(spark, table_path(base_dir, "flight_feed"), store)


def feed_late_records_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = job_dir(spark, "feed_late_records_stream", base_dir)
    return feed_reports.late_records_stream(spark, table_path(base_dir, "flight_feed"), store)


def feed_monthly_seasonality_stream_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = job_dir(spark, "feed_monthly_seasonality_stream", base_dir)
    return feed_reports.monthly_seasonality_stream(spark, table_path(base_dir, "flight_feed"), store)


def route_request_stream_answers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = job_dir(spark, "route_request_stream_answers", base_dir)
    return dashboard_logs.route_request_stream_answers(
        spark, table_path(base_dir, "route_requests"), flights_of(spark, base_dir), store,
        input_fingerprint(spark, table_path(base_dir, "flights")),
    )


def search_activity_windows_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = job_dir(spark, "search_activity_windows", base_dir)
    return dashboard_logs.search_activity_windows(spark, table_path(base_dir, "airport_searches"), store)


def search_to_request_conversion_job(spark: SparkSession, base_dir: str) -> DataFrame:
    store = job_dir(spark, "search_to_request_conversion", base_dir)
    return conversions.search_to_request_conversion(
        spark, table_path(base_dir, "airport_searches"), table_path(base_dir, "route_requests"), store
    )
