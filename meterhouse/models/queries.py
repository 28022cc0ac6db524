"""Entry points that fit and apply each model to the tables in a snapshot folder or warehouse root."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterhouse.models import DEFAULT_CUTOFF, anomalies, trips, zones
from meterhouse.operators.star import Star
from meterhouse.sources.warehouse import open_tables


def fare_estimate_model(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a fare model on features known at pickup, and predict fares for trips on or after ``cutoff``."""
    return trips.estimate_fares(Star(open_tables(spark, folder)), cutoff)


def trip_duration_model(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a duration model on features known at pickup, and predict durations for trips on or after ``cutoff``."""
    return trips.estimate_durations(Star(open_tables(spark, folder)), cutoff)


def card_tip_model(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train a classifier for whether a card-paid trip is tipped, and score card-paid trips on or after ``cutoff``."""
    return trips.estimate_tipping(Star(open_tables(spark, folder)), cutoff)


def zone_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster zones by hourly pickup profile, such as residential, office and nightlife patterns."""
    return zones.cluster_zones_by_demand(Star(open_tables(spark, folder)))


def zone_demand_forecast(
    spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF, days: int = 31
) -> DataFrame:
    """Forecast each zone's daily pickups for ``days`` days starting at ``cutoff``."""
    return zones.forecast_demand(Star(open_tables(spark, folder)), cutoff, days)


def suspicious_trip_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each trip's deviation from its peer group to flag possible meter fraud and faults for review."""
    return anomalies.score_trips(Star(open_tables(spark, folder)))
