"""The dashboard summary: trip counts and totals by pickup month, borough pair and payment type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.measures import decimal_sum
from meterhouse.operators.star import (
    DROPOFF_ZONE,
    PAYMENT,
    PICKUP_MINUTE,
    PICKUP_ZONE,
    Star,
)
from meterhouse.schemas import SUMMARY_TOTAL

SUMMARY_ROLES = (PICKUP_MINUTE, PICKUP_ZONE, DROPOFF_ZONE, PAYMENT)
SUMMARY_GROUP_COLUMNS = [
    "year",
    "quarter",
    "month",
    "pickup_borough",
    "dropoff_borough",
    "payment_type",
]

_SUM_SOURCE_COLUMNS = {
    "total_revenue": "total_amount",
    "total_tip": "tip_amount",
    "total_distance": "trip_distance",
}


def summarize_trips(star: Star, facts: DataFrame | None = None) -> DataFrame:
    """Aggregate the given facts (all by default), excluding any with an unknown pickup minute, zone or payment type."""
    trips = star.label(star.facts if facts is None else facts, *SUMMARY_ROLES)
    sums = [
        decimal_sum(measure).alias(name)
        for name, measure in _SUM_SOURCE_COLUMNS.items()
    ]
    return trips.groupBy(*SUMMARY_GROUP_COLUMNS).agg(
        F.count("*").alias("total_trips"), *sums
    )


def summary_aggregates() -> list[Column]:
    """Return the aggregate expressions that roll summary rows up to a coarser grain."""
    return [
        F.sum("total_trips").alias("total_trips"),
        *[decimal_sum(name).alias(name) for name in _SUM_SOURCE_COLUMNS],
    ]


def merge_summaries(stored_summary: DataFrame, increment: DataFrame) -> DataFrame:
    """Add an increment to the stored summary. ``merge_action`` marks each group as inserted, updated or unchanged."""
    action = (
        F.when(F.bool_and("is_new"), "inserted")
        .when(F.bool_or("is_new"), "updated")
        .otherwise("unchanged")
    )
    return (
        stored_summary.withColumn("is_new", F.lit(False))
        .unionByName(increment.withColumn("is_new", F.lit(True)))
        .groupBy(*SUMMARY_GROUP_COLUMNS)
        .agg(*summary_aggregates(), action.alias("merge_action"))
        .withColumns(
            {name: F.col(name).cast(SUMMARY_TOTAL) for name in _SUM_SOURCE_COLUMNS}
        )
    )
