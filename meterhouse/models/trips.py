"""Linear models for trip fare, duration and tip probability.

Fare and duration are modelled on a log scale. This keeps predictions positive, makes rush hour and rate code
effects multiplicative, and reduces the influence of outliers such as inflated fares and meters left running.
"""

from collections.abc import Mapping
from datetime import date
from urllib.parse import unquote

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    Interaction,
    OneHotEncoder,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.wallclock import date_literal
from meterhouse.operators.star import (
    CARD_PAYMENT,
    DROPOFF_MINUTE,
    DROPOFF_ZONE,
    PAYMENT,
    PICKUP_MINUTE,
    PICKUP_ZONE,
    Star,
    duration_minutes,
    is_plausible_distance,
    is_plausible_duration,
)
from meterhouse.session import materialize

# L2 regularization strength, in equivalent trips. Shrinks coefficients toward 0 to avoid overfitting rare categories.
PRIOR_TRIPS = 0.5

# Bin width for the numeric features (all log-scaled), used to aggregate similar trips for training.
NUMERIC_BIN_WIDTH = 0.25

_ZONES = (PICKUP_ZONE, DROPOFF_ZONE)


def estimate_fares(star: Star, cutoff: date) -> DataFrame:
    """Predict fares for trips on or after ``cutoff`` from distance, rate code, boroughs and pickup time."""
    trips = star.trips(PICKUP_MINUTE, optional=_ZONES).filter(
        (F.col("fare_amount") > 0) & is_plausible_distance()
    )
    scored = _fit_and_score(
        trips,
        cutoff,
        LinearRegression(),
        actual=F.col("fare_amount"),
        label=F.log("fare_amount"),
        categories={"rate": F.col("rate_code_id"), **_location_time_features()},
        numbers=_distance_features(),
        own_slopes="rate",
    )
    return scored.select(
        "trip_id",
        F.col("actual").alias("fare_amount"),
        F.exp("margin").alias("predicted_fare"),
    )


def estimate_durations(star: Star, cutoff: date) -> DataFrame:
    """Predict durations for trips on or after ``cutoff`` from distance, boroughs and pickup time."""
    trips = star.trips(PICKUP_MINUTE, DROPOFF_MINUTE, optional=_ZONES)
    scored = _fit_and_score(
        trips.filter(is_plausible_duration() & is_plausible_distance()),
        cutoff,
        LinearRegression(),
        actual=duration_minutes(),
        label=F.log(duration_minutes()),
        categories=_location_time_features(),
        numbers=_distance_features(),
    )
    return scored.select(
        "trip_id",
        F.col("actual").alias("actual_minutes"),
        F.exp("margin").alias("predicted_minutes"),
    )


def estimate_tipping(star: Star, cutoff: date) -> DataFrame:
    """Predict tip probability for card-paid trips on or after ``cutoff``, without using tip or total as features."""
    trips = star.trips(PICKUP_MINUTE, PAYMENT, optional=_ZONES).filter(
        (F.col("payment_type") == CARD_PAYMENT) & F.col("tip_amount").isNotNull()
    )
    tipped = F.col("tip_amount") > 0
    scored = _fit_and_score(
        trips,
        cutoff,
        LogisticRegression(family="binomial", maxIter=30, tol=1e-4),
        actual=tipped,
        label=tipped.cast("double"),
        categories={
            "vendor": F.col("vendor_id"),
            "rate": F.col("rate_code_id"),
            "origin": F.col("pickup_borough"),
            "service": F.col("pickup_service"),
            "time_of_day": F.floor(F.col("cal_hour") / 3),
        },
        numbers={
            "log_fare": _clipped_log1p("fare_amount"),
            "log_miles": _clipped_log1p("trip_distance"),
        },
    )
    probability = 1 / (1 + F.exp(-F.col("margin")))
    return scored.select(
        "trip_id", F.col("actual").alias("tipped"), probability.alias("tip_probability")
    )


def _clipped_log1p(column: str) -> Column:
    return F.log1p(F.greatest(column, F.lit(0)))


def _distance_features() -> dict[str, Column]:
    return {
        "log_miles": _clipped_log1p("trip_distance"),
        "log_miles_squared": _clipped_log1p("trip_distance") ** 2,
    }


def _location_time_features() -> dict[str, Column]:
    return {
        "origin": F.col("pickup_borough"),
        "destination": F.col("dropoff_borough"),
        "traffic_hour": F.col("cal_hour") + F.col("is_weekend").cast("int") * 24,
    }


def _fit_and_score(
    trips: DataFrame,
    cutoff: date,
    estimator: Estimator,
    actual: Column,
    label: Column,
    categories: Mapping[str, Column],
    numbers: Mapping[str, Column],
    own_slopes: str | None = None,
) -> DataFrame:
    """Train on trips before ``cutoff`` and return the rest with ``actual`` and the model's linear ``margin``.

    ``own_slopes`` names a categorical feature to interact with the numeric features, giving each of its levels
    separate coefficients. Null and unseen categories are treated as ordinary levels. If the training set is
    empty, the margin is 0.
    """
    examples = trips.select(
        "trip_id",
        (F.col("cal_date") < date_literal(cutoff)).alias("is_earlier"),
        actual.alias("actual"),
        label.alias("label"),
        *[
            F.concat_ws("=", F.lit(name), value.cast("string")).alias(name)
            for name, value in categories.items()
        ],
        *[value.alias(name) for name, value in numbers.items()],
    )
    is_classifier = isinstance(estimator, LogisticRegression)
    test_data = examples.filter("NOT is_earlier")
    train_data = materialize(
        _aggregate_training_examples(
            examples.filter("is_earlier"),
            list(categories),
            list(numbers),
            is_classifier,
        )
    )
    total_weight = train_data.agg(F.sum("weight")).first()[0]
    if not total_weight:
        return test_data.withColumn("margin", F.lit(0.0))

    index_cols, one_hot_cols = (
        [f"{name}_{suffix}" for name in categories] for suffix in ("index", "flags")
    )
    stages = [
        StringIndexer(
            inputCols=list(categories), outputCols=index_cols, handleInvalid="keep"
        ),
        OneHotEncoder(inputCols=index_cols, outputCols=one_hot_cols),
        VectorAssembler(inputCols=list(numbers), outputCol="numbers"),
    ]
    feature_cols = [*one_hot_cols, "numbers"]
    if own_slopes:
        stages.append(
            Interaction(
                inputCols=[f"{own_slopes}_flags", "numbers"], outputCol="slopes"
            )
        )
        feature_cols.append("slopes")
    stages += [
        VectorAssembler(inputCols=feature_cols, outputCol="features"),
        estimator.setWeightCol("weight")
        .setRegParam(PRIOR_TRIPS / total_weight)
        .setStandardization(False),
    ]
    # Fit in a new session: a model's session is sent to the executors, and one with observed metrics isn't serializable.
    isolated_train_data = (
        train_data.sparkSession.newSession()
        .read.schema(train_data.schema)
        .parquet(*map(unquote, train_data.inputFiles()))
    )
    scored = Pipeline(stages=stages).fit(isolated_train_data).transform(test_data)
    return scored.withColumn(
        "margin",
        vector_to_array("rawPrediction")[1] if is_classifier else F.col("prediction"),
    )


def _aggregate_training_examples(
    examples: DataFrame, categories: list[str], numbers: list[str], group_by_label: bool
) -> DataFrame:
    """Aggregate trips with the same categorical values and numeric bins into one weighted example.

    The fact table is then scanned only once, and training cost no longer grows with its size.
    """
    bins = [F.floor(F.col(name) / NUMERIC_BIN_WIDTH) for name in numbers]
    label_keys = [F.col("label").alias("outcome")] if group_by_label else []
    means = [F.avg(name).alias(name) for name in (*numbers, "label")]
    aggregated = examples.groupBy(*categories, *bins, *label_keys).agg(
        *means, F.count("*").alias("weight")
    )
    return aggregated.select(*categories, *numbers, "label", "weight")
