"""Learned models judged on held-out 2022 flights, and the clustering against a brute-force check."""

from __future__ import annotations

import bisect
import math
import os

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from skylag.operators import models
from skylag.plans import jobs
from tests.compare import duck


def test_departure_model_beats_chance(spark, sf001, scratch_dir):
    model_dir = os.path.join(scratch_dir, "model")
    (r,) = models.departure_delay_model(jobs.flights_of(spark, sf001), model_dir).collect()
    train, test, rate = duck(sf001).execute(
        "SELECT count(*) FILTER (WHERE flight_year <= 2021), count(*) FILTER (WHERE flight_year = 2022),"
        " avg(CASE WHEN dep_delay >= 15 THEN 1 ELSE 0 END) FILTER (WHERE flight_year = 2022)"
        " FROM flights WHERE NOT cancelled AND NOT diverted").fetchall()[0]
    assert (r.train_rows, r.test_rows) == (train, test)
    assert math.isclose(r.test_late_rate, rate)
    assert r.auc >= 0.565
    assert os.path.isdir(os.path.join(model_dir, "stages"))


def test_cancellation_model_beats_chance(spark, sf001):
    (r,) = models.cancellation_model(jobs.flights_of(spark, sf001)).collect()
    train, test = duck(sf001).execute(
        "SELECT count(*) FILTER (WHERE flight_year <= 2021), count(*) FILTER (WHERE flight_year = 2022)"
        " FROM flights WHERE cancelled IS NOT NULL").fetchall()[0]
    assert (r.train_rows, r.test_rows) == (train, test)
    assert r.auc >= 0.54


@pytest.mark.parametrize("train", [
    models.departure_delay_model, models.cancellation_model, models.train_departure_delay_model,
    models.train_request_risk_model, models.arrival_delay_regression,
])
def test_training_rows_are_dealt_in_even_shares(spark, sf001, monkeypatch, train):
    class Dealt(Exception):
        pass

    def fit(_, rows):
        raise Dealt([r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()])

    monkeypatch.setattr(models, "ROWS_PER_SHARE", 5_000, raising=False)
    monkeypatch.setattr(Pipeline, "fit", fit)
    with pytest.raises(Dealt) as dealt:
        train(jobs.flights_of(spark, sf001))
    (shares,) = dealt.value.args
    assert sum(shares) > 40_000 and max(shares) <= 5_000 + len(shares)


def test_arrival_regression_halves_baseline(spark, sf001):
    (r,) = models.arrival_delay_regression(jobs.flights_of(spark, sf001)).collect()
    assert r.rmse <= 11.0 and r.rmse <= r.baseline_rmse / 2


def test_request_scores_cover_every_request(spark, sf001):
    scores = jobs.route_delay_risk_scores_job(spark, sf001).collect()
    answers = {r.request_id: r.status for r in jobs.route_request_answers_job(spark, sf001).collect()}
    assert {r.request_id: r.status for r in scores} == answers
    for r in scores:
        if r.status == "invalid":
            assert r.late_probability is None and r.risk_band is None
        else:
            assert 0.0 < r.late_probability < 1.0
            assert r.risk_band == ("high" if r.late_probability >= 0.25 else
                                   "moderate" if r.late_probability >= 0.15 else "low")


def test_clusters_assign_nearest_centre(spark, sf001):
    rows = jobs.airport_delay_clusters_job(spark, sf001).collect()
    assert rows
    centres = {r.cluster: (r.cluster_dep_late_pct, r.cluster_arr_late_pct, r.cluster_size) for r in rows}
    assert sum(c[2] for c in centres.values()) == len(rows) == len({r.airport for r in rows})
    for r in rows:
        d = {k: (r.dep_late_pct - c[0]) ** 2 + (r.arr_late_pct - c[1]) ** 2 for k, c in centres.items()}
        assert d[r.cluster] <= min(d.values()) + 1e-9
    # Busy means more than 100 departures, whatever other airports have.
    assert all(r.departures > 100 for r in rows)


@pytest.mark.parametrize("text,expected", [("2023-01-19", "2023-01-19"), ("19/01/2023", "2023-01-19"),
                                           (" 2023-01-19\t", "2023-01-19"), ("", None), ("31/02/2023", None)])
def test_travel_date(spark, text, expected):
    (r,) = spark.range(1).select(models.travel_date(F.lit(text)).cast("string").alias("d")).collect()
    assert r.d == expected


def test_delivered_flights_are_scored_with_the_stored_model(spark, data_root, monkeypatch):
    base = os.path.join(data_root, "sf0.1")
    jobs.delivered_flight_late_scores_job(spark, base)

    def trained_again(*_):
        raise AssertionError("a stored model was trained again")

    monkeypatch.setattr(models, "train_departure_delay_model", trained_again)
    scores = jobs.delivered_flight_late_scores_job(spark, base)
    known = [(r.late_chance, r.left_late) for r in scores.collect() if r.left_late is not None]
    assert scores.count() == jobs.flight_feed_upsert_job(spark, base).where("flight_year = 2022").count()
    assert abs(sum(c for c, _ in known) - sum(late for _, late in known)) / len(known) < 0.05
    late, on_time = [c for c, late in known if late], sorted(c for c, late in known if not late)
    below = sum(bisect.bisect_left(on_time, c) + bisect.bisect_right(on_time, c) for c in late) / 2
    assert below / len(late) / len(on_time) >= (0.6 if len(known) >= 10_000 else 0.56)
