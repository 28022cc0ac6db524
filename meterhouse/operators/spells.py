"""Sessionize pickups by zone, starting a new session after an inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.measures import decimal_sum
from meterhouse.functions.wallclock import epoch_minute, month_key

_ZONE_COLUMN = "pickup_location_id"


def _session_aggregates() -> list[Column]:
    return [
        F.min("first_pickup").alias("first_pickup"),
        F.max("last_pickup").alias("last_pickup"),
        F.sum("trips").alias("trips"),
        decimal_sum("revenue").alias("revenue"),
    ]


def update_monthly_sessions(
    sessions: DataFrame, pickups: DataFrame, gap_minutes: int
) -> DataFrame:
    """Merge pickups, however late, into sessions split at month boundaries so that months update independently.

    Pickups in the same ``gap_minutes`` time bucket always share a session, so they are pre-aggregated. The
    per-zone window then processes one row per time bucket, regardless of the zone's trip count.
    """
    month = month_key(F.col("first_pickup")).alias("month")
    time_bucket = F.floor(epoch_minute(F.col("first_pickup")) / gap_minutes)
    partial_sessions = (
        pickups.selectExpr(
            _ZONE_COLUMN,
            "pickup_datetime AS first_pickup",
            "pickup_datetime AS last_pickup",
            "1 AS trips",
            "total_amount AS revenue",
        )
        .groupBy(_ZONE_COLUMN, month, time_bucket.alias("slot"))
        .agg(*_session_aggregates())
        .drop("slot")
    )
    return merge_sessions(
        sessions.select("*", month).unionByName(partial_sessions), gap_minutes, "month"
    )


def merge_sessions(
    sessions: DataFrame, gap_minutes: int, *group_cols: str
) -> DataFrame:
    """Merge sessions that overlap or are at most ``gap_minutes`` apart, per zone and optional ``group_cols``."""
    window = Window.partitionBy(_ZONE_COLUMN, *group_cols).orderBy("first_pickup")
    previous_end = F.max("last_pickup").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.col("first_pickup") > previous_end + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    return (
        sessions.withColumn("after_gap", is_new_session)
        .withColumn("spell", F.count_if("after_gap").over(window))
        .groupBy(_ZONE_COLUMN, *group_cols, "spell")
        .agg(*_session_aggregates())
        .drop("spell", *group_cols)
    )
