"""Revenue reports by zone, charge, tip rate, vendor, rate code and airport."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.measures import (
    safe_divide,
    explode_records,
    share_of_group,
    decimal_sum,
    decimal_sum_or_zero,
)
from meterhouse.operators.star import (
    AIRPORT_SERVICE,
    CARD_PAYMENT,
    DROPOFF_MINUTE,
    DROPOFF_ZONE,
    PAYMENT,
    PICKUP_MINUTE,
    PICKUP_ZONE,
    Star,
)
from meterhouse.schemas import CHARGE_COLUMNS, RATE_CODES

TIP_BAND_WIDTH = 5
TOP_TIP_BAND = 50


def top_zones_per_borough(star: Star, top_n: int = 5) -> DataFrame:
    """Return the top pickup zones by revenue in each borough, with their share of the borough's revenue."""
    zone_totals = star.facts.groupBy("pickup_location_id").agg(
        F.count("*").alias("trips"),
        decimal_sum_or_zero("total_amount").alias("revenue"),
    )
    rank_window = Window.partitionBy("pickup_borough").orderBy(
        F.desc("revenue"), "pickup_location_id"
    )
    return (
        star.label(zone_totals, PICKUP_ZONE)
        .select(
            F.col("pickup_borough").alias("borough"),
            F.row_number().over(rank_window).alias("zone_rank"),
            F.col("pickup_location_id").alias("location_id"),
            F.col("pickup_zone").alias("zone_name"),
            "trips",
            "revenue",
            share_of_group("revenue", "pickup_borough").alias("revenue_share"),
        )
        .filter(F.col("zone_rank") <= top_n)
    )


def tip_rate_distribution(star: Star) -> DataFrame:
    """Count card trips per pickup borough and tip band (percent of fare). Cash tips are not recorded."""
    # Integer division of decimals is exact, so a tip of exactly 20 percent is never rounded down into band 15.
    band = (
        F.expr(f"(tip_amount * 100) div (fare_amount * {TIP_BAND_WIDTH})")
        * TIP_BAND_WIDTH
    )
    return (
        star.trips(PICKUP_ZONE, PAYMENT)
        .filter(
            (F.col("payment_type") == CARD_PAYMENT)
            & (F.col("fare_amount") > 0)
            & (F.col("tip_amount") >= 0)
        )
        .groupBy(
            "pickup_borough",
            F.least(band, F.lit(TOP_TIP_BAND)).cast("int").alias("tip_band"),
        )
        .agg(
            F.count("*").alias("trips"),
            F.count_if(F.col("tip_amount") == 0).alias("untipped_trips"),
        )
        .withColumn("borough_share", share_of_group("trips", "pickup_borough"))
    )


def revenue_components(star: Star) -> DataFrame:
    """Return each charge's monthly total and share of revenue. Charges are unpivoted after aggregation."""
    components = [
        F.struct(
            F.lit(charge).alias("component"),
            decimal_sum(charge).alias("amount"),
            F.count_if(F.col(charge) > 0).alias("charged_trips"),
            F.count_if(F.isnull(charge)).alias("missing_trips"),
        )
        for charge in CHARGE_COLUMNS
    ]
    return (
        star.trips(PICKUP_MINUTE)
        .groupBy("year", "month")
        .agg(
            F.array(*components).alias("components"),
            decimal_sum("total_amount").alias("revenue"),
        )
        .select("year", "month", F.inline("components"), "revenue")
        .withColumn("revenue_share", safe_divide("amount", "revenue"))
        .drop("revenue")
    )


def vendor_scorecard(star: Star) -> DataFrame:
    """Return each vendor's monthly market share, revenue and counts of trips with no distance, passengers or fare."""
    completeness_checks = {
        "no_distance_trips": "trip_distance",
        "no_passenger_trips": "passenger_count",
        "no_fare_trips": "fare_amount",
    }
    return (
        star.trips(PICKUP_MINUTE)
        .groupBy("year", "month", "vendor_id")
        .agg(
            F.count("*").alias("trips"),
            decimal_sum("total_amount").alias("revenue"),
            *[
                F.count_if(F.coalesce(col, F.lit(0)) <= 0).alias(name)
                for name, col in completeness_checks.items()
            ],
        )
        .withColumn("market_share", share_of_group("trips", "year", "month"))
        .select(
            "year",
            "month",
            "vendor_id",
            "trips",
            "market_share",
            "revenue",
            *completeness_checks,
        )
    )


def rate_code_weekend_profile(star: Star) -> DataFrame:
    """Return weekday and weekend usage, occupancy and fare per mile for each rate code, including unused codes."""

    def sum_over_priced_trips(measure: str) -> Column:
        return decimal_sum(
            F.when(
                (F.col("fare_amount") > 0) & (F.col("trip_distance") > 0),
                F.col(measure),
            )
        )

    usage = (
        star.trips(PICKUP_MINUTE)
        .groupBy("rate_code_id", "is_weekend")
        .agg(
            F.count("*").alias("trips"),
            F.avg("passenger_count").alias("mean_passengers"),
            safe_divide(
                sum_over_priced_trips("fare_amount"),
                sum_over_priced_trips("trip_distance"),
            ).alias("fare_per_mile"),
        )
    )
    return (
        star.read(RATE_CODES)
        .withColumn("is_weekend", F.explode(F.lit([False, True])))
        .join(usage, ["rate_code_id", "is_weekend"], "left")
        .fillna(0, ["trips"])
        .select(
            *RATE_CODES.columns,
            "is_weekend",
            "trips",
            "mean_passengers",
            "fare_per_mile",
        )
    )


def airport_daily_traffic(star: Star) -> DataFrame:
    """Return daily trips, passengers, revenue and fees by airport and direction. Inter-airport trips count at both."""
    endpoints = [
        {
            "location_id": F.col(zone),
            "service": F.col(service),
            "day": F.col(day),
            "direction": F.lit(direction),
        }
        for zone, service, day, direction in (
            ("pickup_location_id", "pickup_service", "cal_date", "from_airport"),
            ("dropoff_location_id", "dropoff_service", "dropoff_date", "to_airport"),
        )
    ]
    airport_trips = star.trips(optional=(PICKUP_ZONE, DROPOFF_ZONE)).filter(
        (F.col("pickup_service") == AIRPORT_SERVICE)
        | (F.col("dropoff_service") == AIRPORT_SERVICE)
    )
    return (
        star.label(airport_trips, optional=(PICKUP_MINUTE, DROPOFF_MINUTE))
        .select(
            explode_records(*endpoints),
            "passenger_count",
            "total_amount",
            "airport_fee",
        )
        .filter((F.col("service") == AIRPORT_SERVICE) & F.col("day").isNotNull())
        .groupBy("location_id", F.col("day").alias("cal_date"), "direction")
        .agg(
            F.count("*").alias("trips"),
            F.sum("passenger_count").alias("passengers"),
            decimal_sum("total_amount").alias("revenue"),
            decimal_sum("airport_fee").alias("airport_fees"),
        )
    )
