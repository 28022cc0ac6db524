"""Volume, duration, speed and fare reports for routes. A route is an ordered pair of pickup and dropoff zones."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.measures import previous_month_value, safe_divide, decimal_sum
from meterhouse.operators.joins import join_group_aggregates
from meterhouse.operators.ordered import exact_percentiles
from meterhouse.operators.star import (
    DROPOFF_MINUTE,
    DROPOFF_ZONE,
    PICKUP_MINUTE,
    PICKUP_ZONE,
    ROUTE_COLUMNS,
    Star,
    duration_minutes,
    is_plausible_distance,
    is_plausible_duration,
)

MIN_TRIPS_FOR_OUTLIERS = 5
OUTLIER_IQR_MULTIPLIER = 3


def top_routes_per_month(star: Star, top_n: int = 20) -> DataFrame:
    """Return each month's top routes by trip count, with their rank among all routes in the previous month."""
    window = Window.partitionBy("year", "month").orderBy(
        F.desc("trips"), *ROUTE_COLUMNS
    )
    return (
        star.trips(PICKUP_MINUTE, PICKUP_ZONE, DROPOFF_ZONE)
        .groupBy("year", "month", *ROUTE_COLUMNS)
        .agg(F.count("*").alias("trips"), decimal_sum("total_amount").alias("revenue"))
        .select(
            "year",
            "month",
            F.row_number().over(window).alias("route_rank"),
            *ROUTE_COLUMNS,
            "trips",
            "revenue"
        )
        .withColumn("previous_rank", previous_month_value("route_rank", *ROUTE_COLUMNS))
        .filter(F.col("route_rank") <= top_n)
    )


def route_duration_percentiles(star: Star) -> DataFrame:
    """Return the exact p50, p90, p99 and maximum trip duration per route, excluding negative durations."""
    trips = (
        star.trips(PICKUP_MINUTE, DROPOFF_MINUTE)
        .dropna(subset=ROUTE_COLUMNS)
        .withColumn("minutes", duration_minutes())
        .filter(F.col("minutes") >= 0)
    )
    percentiles = {
        "p50_minutes": 50,
        "p90_minutes": 90,
        "p99_minutes": 99,
        "max_minutes": 100,
    }
    return exact_percentiles(
        trips, ROUTE_COLUMNS, "minutes", percentiles
    ).withColumnRenamed("size", "trips")


def hourly_traffic_speed(star: Star) -> DataFrame:
    """Return average speed per pickup borough, weekend flag and hour, and its ratio to the borough's maximum."""
    max_speed = F.max("miles_per_hour").over(Window.partitionBy("pickup_borough"))
    return (
        star.trips(PICKUP_ZONE, PICKUP_MINUTE, DROPOFF_MINUTE)
        .filter(is_plausible_duration() & is_plausible_distance())
        .groupBy("pickup_borough", "is_weekend", "cal_hour")
        .agg(
            F.count("*").alias("trips"),
            safe_divide(
                decimal_sum("trip_distance") * 60, F.sum(duration_minutes())
            ).alias("miles_per_hour"),
        )
        .withColumn("relative_speed", safe_divide("miles_per_hour", max_speed))
    )


def route_fare_outliers(facts: DataFrame) -> DataFrame:
    """Return trips whose fare is more than 3 * IQR below Q1 or above Q3 for their route and rate code."""
    group_keys = [*ROUTE_COLUMNS, "rate_code_id"]
    fares = facts.select("trip_id", *group_keys, "fare_amount").dropna()
    quartiles = (
        exact_percentiles(
            fares, group_keys, "fare_amount", {"q1_fare": 25, "q3_fare": 75}
        )
        .filter(F.col("size") >= MIN_TRIPS_FOR_OUTLIERS)
        .withColumnRenamed("size", "group_trips")
    )
    fare = F.col("fare_amount")
    q1 = F.col("q1_fare")
    q3 = F.col("q3_fare")
    iqr_margin = (q3 - q1) * OUTLIER_IQR_MULTIPLIER
    outlier_side = F.when(fare > q3 + iqr_margin, "high").when(
        fare < q1 - iqr_margin, "low"
    )
    return (
        join_group_aggregates(fares, quartiles, group_keys, size="group_trips")
        .select(*fares.columns, "group_trips", q1, q3, outlier_side.alias("side"))
        .filter(F.col("side").isNotNull())
    )
