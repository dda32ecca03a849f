"""Learned models of delay and cancellation, trained and evaluated with Spark ML.

Categorical features (airline, airports, hour block, calendar numbers) are
indexed and one-hot encoded; a NULL value is a category of its own and a
category unseen in training gets the shared "unknown" slot. Training runs
on flights up to 2021 and evaluation on 2022, both distributed: the
indexers count categories with aggregations, the optimisers sum gradients
with tree aggregation, and the ROC area comes from Spark's evaluator over
all distinct scores (no down-sampling of the curve). A stored model is
loaded instead of trained again.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skylag.functions import measures as M
from skylag.operators import airports as A
from skylag.operators import requests as Q
from skylag.session import Files

# Text standing for a NULL category value.
NULL_CATEGORY = "<null>"
LAST_TRAINING_YEAR = 2021
# Optimiser iterations; each is one distributed pass over the training rows.
MAX_ITERATIONS = 30
# Training rows that one task holds, and reads again in each iteration.
ROWS_PER_SHARE = 250_000
# L2 penalty of the logistic models; hundreds of one-hot airport columns overfit without it.
CLASSIFIER_REG = 0.01
TEST_YEAR = 2022

DEPARTURE_FEATURES = ["flight_month", "day_of_week", "dep_block", "carrier", "origin", "dest"]
CANCELLATION_FEATURES = ["flight_month", "day_of_week", "dep_block", "carrier", "origin", "dest"]
ARRIVAL_CATEGORIES = ["carrier", "origin", "dest", "dep_block"]
ARRIVAL_NUMBERS = ["dep_delay", "taxi_out"]
# What a route request tells about the flight: its route and travel date.
REQUEST_FEATURES = ["flight_month", "day_of_week", "origin", "dest"]
DATE_FORMATS = Q.TRAVEL_DATE_FORMATS


def _category(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(NULL_CATEGORY)).alias(f"_c_{name}")


def _encoder_stages(categories: list[str], numbers: list[str] | None = None) -> list:
    idx = [f"_i_{c}" for c in categories]
    vec = [f"_v_{c}" for c in categories]
    return [
        StringIndexer(inputCols=[f"_c_{c}" for c in categories], outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        VectorAssembler(inputCols=vec + (numbers or []), outputCol="features"),
    ]


def _with_categories(df: DataFrame, categories: list[str], extra: list[Column]) -> DataFrame:
    return df.select(*extra, *[_category(c) for c in categories])


def _split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        df.where(F.col("flight_year") <= LAST_TRAINING_YEAR),
        df.where(F.col("flight_year") == TEST_YEAR),
    )


def stored_model(spark: SparkSession, path: str | None, train: Callable[[], PipelineModel]) -> PipelineModel:
    """The model stored under `path`; if there is none, it is trained and stored there, whole or not at all."""
    if path is None:
        return train()
    files = Files(spark)
    if not files.exists(path):
        unfinished = f"{path}-{uuid.uuid4().hex}"
        train().write().save(unfinished)
        files.rename(unfinished, path)
    return PipelineModel.load(path)


def _fitted(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """The pipeline fitted to all rows of `train`, dealt to tasks in even shares.

    Tasks that trained on the rows as stored would hold whole splits of the files, many times
    larger once they are decoded.
    """
    shares = max(1, math.ceil(train.count() / ROWS_PER_SHARE))
    dealt = train.repartition(shares).persist()
    try:
        return pipeline.fit(dealt)
    finally:
        dealt.unpersist()


def _auc(scored: DataFrame) -> float:
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="rawPrediction", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    return float(evaluator.evaluate(scored))


def _classifier(features: list[str]) -> Pipeline:
    fit = LogisticRegression(featuresCol="features", labelCol="label", maxIter=MAX_ITERATIONS, regParam=CLASSIFIER_REG)
    return Pipeline(stages=[*_encoder_stages(features), fit])


def _classifier_report(
    rows: DataFrame, features: list[str], rate_name: str, model_dir: str | None
) -> DataFrame:
    """Fit a logistic model on the training years, report counts, base rate and test AUC."""
    data = _with_categories(rows, features, [F.col("flight_year"), F.col("label")])
    train, test = _split(data)
    model = stored_model(rows.sparkSession, model_dir, lambda: _fitted(_classifier(features), train))
    scored = model.transform(test)
    counts = train.count()
    test_stats = test.agg(F.count(F.lit(1)), F.avg("label")).first()
    auc = _auc(scored) if test_stats[0] else None
    spark = rows.sparkSession
    schema = T.StructType(
        [
            T.StructField("train_rows", T.LongType()),
            T.StructField("test_rows", T.LongType()),
            T.StructField(rate_name, T.DoubleType()),
            T.StructField("auc", T.DoubleType()),
        ]
    )
    return spark.createDataFrame([(counts, test_stats[0], test_stats[1], auc)], schema)


def _departure_rows(flights: DataFrame) -> DataFrame:
    return flights.where(M.completed()).select(
        "flight_year", *DEPARTURE_FEATURES, M.dep_late().cast("double").alias("label")
    )


def train_departure_delay_model(flights: DataFrame) -> PipelineModel:
    """Late-departure model over the flights of the training years."""
    data = _with_categories(_departure_rows(flights), DEPARTURE_FEATURES, [F.col("flight_year"), F.col("label")])
    return _fitted(_classifier(DEPARTURE_FEATURES), _split(data)[0])


def departure_delay_model(flights: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Chance that a completed flight leaves 15+ minutes late; one row of evaluation figures.

    The fitted pipeline is kept in `model_dir` when given, and loaded from there if it is stored already.
    """
    return _classifier_report(_departure_rows(flights), DEPARTURE_FEATURES, "test_late_rate", model_dir)


def cancellation_model(flights: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Chance that a scheduled flight is cancelled; one row of evaluation figures."""
    rows = flights.where(F.col("cancelled").isNotNull()).select(
        "flight_year", *CANCELLATION_FEATURES, F.col("cancelled").cast("double").alias("label")
    )
    return _classifier_report(rows, CANCELLATION_FEATURES, "test_cancel_rate", model_dir)


def arrival_delay_regression(flights: DataFrame, model_dir: str | None = None) -> DataFrame:
    """Linear model of a completed flight's arrival delay; one row with test RMSE and baseline."""
    usable = flights.where(
        M.completed()
        & F.col("dep_delay").isNotNull()
        & F.col("arr_delay").isNotNull()
        & F.col("taxi_out").isNotNull()
    )
    data = _with_categories(
        usable,
        ARRIVAL_CATEGORIES,
        [F.col("flight_year"), F.col("arr_delay").alias("label"), *[F.col(c) for c in ARRIVAL_NUMBERS]],
    )
    train, test = _split(data)
    pipeline = Pipeline(
        stages=_encoder_stages(ARRIVAL_CATEGORIES, ARRIVAL_NUMBERS)
        + [LinearRegression(featuresCol="features", labelCol="label", regParam=1e-4, maxIter=MAX_ITERATIONS)]
    )
    model = stored_model(flights.sparkSession, model_dir, lambda: _fitted(pipeline, train))
    train_stats = train.agg(F.count(F.lit(1)), F.avg("label")).first()
    mean = train_stats[1]
    scored = model.transform(test)
    test_stats = scored.agg(
        F.count(F.lit(1)),
        F.sqrt(F.avg(F.pow(F.col("label") - F.lit(mean), 2))),
        F.sqrt(F.avg(F.pow(F.col("label") - F.col("prediction"), 2))),
    ).first()
    schema = T.StructType(
        [
            T.StructField("train_rows", T.LongType()),
            T.StructField("test_rows", T.LongType()),
            T.StructField("baseline_rmse", T.DoubleType()),
            T.StructField("rmse", T.DoubleType()),
        ]
    )
    return flights.sparkSession.createDataFrame(
        [(train_stats[0], test_stats[0], test_stats[1], test_stats[2])], schema
    )


def train_request_risk_model(flights: DataFrame) -> PipelineModel:
    """Late-departure model over what a route request knows: route, month and weekday."""
    rows = flights.where(M.completed()).select(
        *REQUEST_FEATURES, M.dep_late().cast("double").alias("label")
    )
    data = _with_categories(rows, REQUEST_FEATURES, [F.col("label")])
    return _fitted(_classifier(REQUEST_FEATURES), data)


def travel_date(text: Column) -> Column:
    """The typed travel date in any accepted format; NULL when it cannot be read."""
    cleaned = M.strip_ws(text)
    return F.coalesce(*[F.try_to_date(cleaned, fmt) for fmt in DATE_FORMATS])


def route_delay_risk_scores(
    requests: DataFrame,
    flights: DataFrame,
    model: PipelineModel | None = None,
    moderate: float = 0.15,
    high: float = 0.25,
) -> DataFrame:
    """Each route request scored with the modelled chance of a late departure.

    The request's travel month and weekday come from its typed date, so a
    lookup for a December trip uses December's pattern rather than the
    route's all-year history. Requests with a blank code are not scored;
    the status says whether the route has flight history at all.
    """
    model = model or train_request_risk_model(flights)
    req = Q.normalized_requests(requests).select(
        "request_id", "origin", "dest", "valid", travel_date(F.col("data")).alias("travel_date")
    )
    known = Q.known_routes(flights)
    req = req.join(known, ["origin", "dest"], "left").withColumn(
        "status",
        F.when(~F.col("valid"), "invalid")
        .when(F.col("has_history").isNull(), "no_flights")
        .otherwise("ok"),
    )
    features = req.select(
        "*",
        F.month("travel_date").cast("bigint").alias("flight_month"),
        F.dayofweek("travel_date").cast("bigint").alias("day_of_week"),
    )
    chance = F.when(F.col("valid"), vector_to_array("probability")[1])
    scored = model.transform(_with_categories(features, REQUEST_FEATURES, [F.col(c) for c in req.columns]))
    band = (
        F.when(F.col("late_probability") >= high, "high")
        .when(F.col("late_probability") >= moderate, "moderate")
        .otherwise("low")
    )
    return (
        scored.withColumn("late_probability", chance)
        .select(
            "request_id",
            "origin",
            "dest",
            "travel_date",
            "status",
            F.round(F.col("late_probability"), 6).alias("late_probability"),
            F.when(F.col("late_probability").isNotNull(), band).alias("risk_band"),
        )
        .orderBy("request_id")
    )


def delivered_flight_late_scores(current: DataFrame, model: PipelineModel) -> DataFrame:
    """Delivered flights of the test year: their chance to leave late, beside whether they did.

    `current` holds one row per record, `model` is the late-departure pipeline. left_late is NULL
    for flights that were cancelled or diverted, or whose status is unknown.
    """
    flew = ~F.col("cancelled") & ~F.col("diverted")
    left_late = F.when(flew, F.coalesce(F.col("dep_delay") >= M.LATE_MINUTES, F.lit(False)))
    rows = _with_categories(
        current.where(F.col("flight_year") == TEST_YEAR), DEPARTURE_FEATURES, [F.col("record_id"), left_late.alias("left_late")]
    )
    return model.transform(rows).select("record_id", vector_to_array("probability")[1].alias("late_chance"), "left_late")


def airport_delay_clusters(
    flights: DataFrame, k: int = 4, min_departures: int = 100, seed: int = 7
) -> DataFrame:
    """Busy airports grouped into k delay profiles by departure and arrival late rates.

    An airport is busy when it has more than `min_departures` completed departures, whatever
    the others have: fewer say little about its rates. The airports' two late percentages are clustered with k-means; each row
    carries its cluster's centre and size, clusters numbered by the centre's
    departure late percentage (0 = most punctual).
    """
    balance = A.airport_delay_balance(flights, min_departures=min_departures)
    points = VectorAssembler(inputCols=["dep_late_pct", "arr_late_pct"], outputCol="features").transform(
        balance
    )
    n = points.count()
    if n == 0:
        return balance.select(
            "airport", "departures", "dep_late_pct", "arr_late_pct", "delay_role",
            F.lit(None).cast("int").alias("cluster"),
            F.lit(None).cast("double").alias("cluster_dep_late_pct"),
            F.lit(None).cast("double").alias("cluster_arr_late_pct"),
            F.lit(None).cast("bigint").alias("cluster_size"),
        )
    model = KMeans(k=min(k, n), seed=seed, maxIter=200, tol=0.0, featuresCol="features", predictionCol="_raw").fit(points)
    assigned = model.transform(points)
    centres = (
        assigned.groupBy("_raw")
        .agg(
            F.avg("dep_late_pct").alias("cluster_dep_late_pct"),
            F.avg("arr_late_pct").alias("cluster_arr_late_pct"),
            F.count(F.lit(1)).alias("cluster_size"),
        )
    )
    # At most k rows: numbering clusters by their centre is a tiny window.
    numbered = centres.withColumn(
        "cluster",
        (F.row_number().over(Window.orderBy("cluster_dep_late_pct", "cluster_arr_late_pct")) - 1).cast("int"),
    )
    return (
        assigned.join(F.broadcast(numbered), "_raw")
        .select(
            "airport", "departures", "dep_late_pct", "arr_late_pct", "delay_role",
            "cluster", "cluster_dep_late_pct", "cluster_arr_late_pct", "cluster_size",
        )
        .orderBy("cluster", "airport")
    )
