"""Dashboard metrics, all computed from the summary table without scanning the facts."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.measures import (
    TOTAL_TYPE,
    first_matching_label,
    previous_month_value,
    safe_divide,
    explode_records,
    share_of_group,
    decimal_sum,
    decimal_sum_or_zero,
)
from meterhouse.operators.summary import summary_aggregates

_TIME_LEVELS = ["year", "quarter", "month"]


def borough_activity(summary: DataFrame) -> DataFrame:
    """Return each borough's trip count and share of all trips, separately for pickups and dropoffs."""
    roles = [
        {"trip_role": F.lit(role), "borough": F.col(f"{role}_borough")}
        for role in ("pickup", "dropoff")
    ]
    return (
        summary.select(explode_records(*roles), "total_trips")
        .groupBy("trip_role", "borough")
        .agg(F.sum("total_trips").alias("trips"))
        .withColumn("trip_share", share_of_group("trips", "trip_role"))
    )


def payment_mix(summary: DataFrame) -> DataFrame:
    """Return the trip count, share of trips and revenue per payment type."""
    total_trips = summary.agg(F.sum("total_trips")).scalar()
    return (
        summary.groupBy("payment_type")
        .agg(
            F.sum("total_trips").alias("trips"),
            decimal_sum("total_revenue").alias("revenue"),
        )
        .select(
            "payment_type",
            "trips",
            safe_divide("trips", total_trips).alias("trip_share"),
            "revenue",
        )
    )


def borough_distance_and_tips(summary: DataFrame) -> DataFrame:
    """Compute distance per trip, tip per trip and tip share of revenue for each pickup borough, as ratios of sums."""
    return (
        summary.groupBy("pickup_borough")
        .agg(*summary_aggregates())
        .select(
            "pickup_borough",
            F.col("total_trips").alias("trips"),
            safe_divide("total_distance", "total_trips").alias("distance_per_trip"),
            safe_divide("total_tip", "total_trips").alias("tip_per_trip"),
            safe_divide("total_tip", "total_revenue").alias("tip_share"),
        )
    )


def drilldown_totals(summary: DataFrame) -> DataFrame:
    """Compute all-time, yearly, quarterly and monthly subtotals, each with and without borough and payment type.

    ``time_level``, ``by_borough`` and ``by_payment`` distinguish subtotal rows from rows with a null label.
    """
    grouping_sets = [
        [*_TIME_LEVELS[:depth], *borough, *payment]
        for depth, borough, payment in product(
            range(4), ([], ["pickup_borough"]), ([], ["payment_type"])
        )
    ]
    group_cols = [*_TIME_LEVELS, "pickup_borough", "payment_type"]
    flags = {
        "time_level": first_matching_label(
            {level: F.grouping(level) == 0 for level in reversed(_TIME_LEVELS)}, "all"
        ),
        "by_borough": F.grouping("pickup_borough") == 0,
        "by_payment": F.grouping("payment_type") == 0,
    }
    totals = summary.groupingSets(grouping_sets, *group_cols).agg(
        *summary_aggregates(), *[flag.alias(name) for name, flag in flags.items()]
    )
    return totals.select(
        *flags, *[name for name in totals.columns if name not in flags]
    )


def monthly_borough_trend(summary: DataFrame) -> DataFrame:
    """Return each pickup borough's monthly revenue, month-over-month growth and year-to-date revenue."""
    previous_revenue = previous_month_value("revenue", "pickup_borough")
    ytd_window = Window.partitionBy("pickup_borough", "year").orderBy("month")
    return (
        summary.groupBy("pickup_borough", "year", "month")
        .agg(
            F.sum("total_trips").alias("trips"),
            decimal_sum_or_zero("total_revenue").alias("revenue"),
        )
        .withColumn(
            "revenue_growth",
            safe_divide(F.col("revenue") - previous_revenue, previous_revenue),
        )
        .withColumn("revenue_ytd", F.sum("revenue").over(ytd_window).cast(TOTAL_TYPE))
    )


def borough_flow_matrix(summary: DataFrame) -> DataFrame:
    """Return trip counts per origin-destination borough pair, compared with the opposite direction."""
    origin = F.col("pickup_borough")
    destination = F.col("dropoff_borough")
    trips = F.col("trips")
    pair_total = F.sum(trips).over(
        Window.partitionBy(F.sort_array(F.array(origin, destination)))
    )
    return (
        summary.groupBy(origin, destination)
        .agg(F.sum("total_trips").alias("trips"))
        .withColumn("origin_share", share_of_group("trips", "pickup_borough"))
        .withColumn(
            "return_trips",
            F.when(origin.eqNullSafe(destination), trips).otherwise(pair_total - trips),
        )
        .withColumn("net_trips", trips - F.col("return_trips"))
    )
