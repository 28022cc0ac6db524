"""Build rows for the minute dimension, which holds only the minutes referenced by trips, not a full calendar."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.wallclock import (
    calendar_attributes,
    epoch_minute,
    from_epoch_minute,
    minute_from_key,
)
from meterhouse.operators.joins import broadcast_if_small


def extract_distinct_minutes(clean_trips: DataFrame) -> DataFrame:
    """Return the distinct pickup and dropoff minutes with their calendar attributes."""
    return (
        clean_trips.select(_explode_trip_minutes())
        .distinct()
        .select(*_minute_calendar_columns())
    )


def filter_new_minutes(candidates: DataFrame, stored_minutes: DataFrame) -> DataFrame:
    """Return candidates whose ``datetime_id`` is not in the dimension."""
    # Avoid an anti join: Spark would push it below the candidates' aggregation and compute an id for every trip.
    ids = broadcast_if_small(stored_minutes.selectExpr("datetime_id AS stored_id"))
    return (
        candidates.join(ids, F.expr("datetime_id = stored_id"), "left")
        .filter("stored_id IS NULL")
        .drop("stored_id")
    )


def find_missing_minutes(facts: DataFrame, stored_minutes: DataFrame) -> DataFrame:
    """Return valid minutes referenced by facts but missing from the dimension, with their ``reference_count``."""
    reference_counts = (
        facts.select(
            F.explode(F.array("pickup_datetime_id", "dropoff_datetime_id")).alias(
                "datetime_id"
            )
        )
        .groupBy("datetime_id")
        .agg(F.count("*").alias("reference_count"))
    )
    return (
        filter_new_minutes(reference_counts, stored_minutes)
        .withColumn("minute", minute_from_key(F.col("datetime_id")))
        .filter(F.col("minute").isNotNull())
        .select(*calendar_attributes(F.col("minute")), "reference_count")
    )


@cache
def _explode_trip_minutes() -> Column:
    epoch_minutes = [
        epoch_minute(F.col(name)) for name in ("pickup_datetime", "dropoff_datetime")
    ]
    return F.explode(F.array(*epoch_minutes)).alias("minute")


@cache
def _minute_calendar_columns() -> list[Column]:
    return calendar_attributes(from_epoch_minute(F.col("minute")))
