"""Zone demand models, fitted on hourly or daily counts per zone rather than on individual trips."""

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.measures import row_sum
from meterhouse.functions.wallclock import date_literal
from meterhouse.operators.star import PICKUP_MINUTE, PICKUP_ZONE, Star
from meterhouse.reports.demand import daily_pickups
from meterhouse.session import checkpoint

HOURS = range(24)
MIN_TRIPS_TO_CLUSTER = 20
KMEANS_RESTARTS = 3

# Pseudo-counts that shrink the zone weekday factor and the citywide trend factor toward 1 when trip counts are low.
WEEKDAY_PRIOR_TRIPS = 10
TREND_PRIOR_TRIPS = 200
TREND_HALF_LIFE_DAYS = 14


def cluster_zones_by_demand(star: Star, n_clusters: int = 4) -> DataFrame:
    """Cluster zones with enough trips by their distribution of pickups across the hours of the day.

    Runs k-means with several seeds and keeps the lowest-cost model, since one run can reach a poor local optimum.
    """
    hourly_counts = F.col("hourly")
    profiles = checkpoint(
        star.trips(PICKUP_MINUTE, PICKUP_ZONE)
        .groupBy(F.col("pickup_location_id").alias("location_id"))
        .agg(
            F.count("*").alias("trips"),
            F.array(*[F.count_if(F.col("cal_hour") == hour) for hour in HOURS]).alias(
                "hourly"
            ),
        )
        .filter(F.col("trips") >= MIN_TRIPS_TO_CLUSTER)
        .withColumn(
            "profile", F.transform(hourly_counts, lambda count: count / F.col("trips"))
        )
        .withColumn("features", array_to_vector("profile"))
        .sortWithinPartitions("location_id")
    )
    if profiles.isEmpty():
        clustered = profiles.withColumn("prediction", F.lit(0))
    else:
        models = [
            KMeans(k=n_clusters, seed=seed).fit(profiles)
            for seed in range(KMEANS_RESTARTS)
        ]
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            profiles
        )

    cluster_window = Window.partitionBy("prediction")
    shares = [F.col("profile")[hour] for hour in HOURS]
    return clustered.select(
        "location_id",
        "trips",
        (F.array_position(hourly_counts, F.array_max(hourly_counts)) - 1)
        .cast("int")
        .alias("peak_hour"),
        F.min("location_id").over(cluster_window).alias("cluster_id"),
        F.sqrt(
            row_sum(
                (share - F.avg(share).over(cluster_window)) ** 2 for share in shares
            )
        ).alias("centre_distance"),
    )


def forecast_demand(star: Star, cutoff: date, days: int) -> DataFrame:
    """Return forecast and actual daily pickups per zone for ``days`` days starting at ``cutoff``.

    The forecast is the zone's share of mean citywide demand for that weekday, scaled by the zone's weekday
    seasonality and the recent citywide trend. Both factors shrink toward 1 when based on few trips.
    """
    daily_counts = daily_pickups(star.trips(PICKUP_MINUTE, PICKUP_ZONE))
    history = daily_counts.filter(F.col("cal_date") < date_literal(cutoff)).withColumn(
        "weekday", F.dayofweek("cal_date")
    )
    city_daily = checkpoint(_aggregate_daily_city_demand(history, cutoff))

    decay_weight = F.pow(
        F.lit(0.5), F.date_diff(date_literal(cutoff), "cal_date") / TREND_HALF_LIFE_DAYS
    )
    weighted_actual = F.sum(decay_weight * F.col("trips"))
    weighted_expected = F.sum(decay_weight * F.col("usual_trips"))
    trend_factor = city_daily.agg(
        (weighted_actual + TREND_PRIOR_TRIPS) / (weighted_expected + TREND_PRIOR_TRIPS)
    ).scalar()
    city_weekday_stats = city_daily.groupBy("weekday").agg(
        F.sum("trips").alias("city_trips"), F.avg("trips").alias("city_mean")
    )
    # With less than a week of history, some weekdays are missing; fall back to the overall daily mean.
    city_mean = F.coalesce("city_mean", city_daily.agg(F.avg("trips")).scalar())

    zone_totals = history.groupBy("location_id").agg(F.sum("trips").alias("zone_trips"))
    zone_weekday_totals = history.groupBy("location_id", "weekday").agg(
        F.sum("trips").alias("observed")
    )
    zone_share = F.col("zone_trips") / city_daily.agg(F.sum("trips")).scalar()
    weekday_factor = (F.col("observed") + WEEKDAY_PRIOR_TRIPS) / (
        zone_share * F.col("city_trips") + WEEKDAY_PRIOR_TRIPS
    )
    return (
        zone_totals.withColumn(
            "cal_date",
            F.explode(
                F.array(*[date_literal(cutoff + timedelta(n)) for n in range(days)])
            ),
        )
        .withColumn("weekday", F.dayofweek("cal_date"))
        .join(city_weekday_stats, "weekday", "left")
        .join(zone_weekday_totals, ["location_id", "weekday"], "left")
        .join(daily_counts, ["location_id", "cal_date"], "left")
        .fillna(0, ["city_trips", "observed", "trips"])
        .select(
            "location_id",
            "cal_date",
            F.col("trips").alias("actual_trips"),
            (zone_share * city_mean * weekday_factor * trend_factor).alias(
                "forecast_trips"
            ),
        )
    )


def _aggregate_daily_city_demand(history: DataFrame, cutoff: date) -> DataFrame:
    """Return citywide daily trip counts, with missing days filled with zero, and the mean for each day's weekday."""
    date_spine = (
        history.agg(F.date_diff(date_literal(cutoff), F.min("cal_date")).alias("span"))
        .select(F.explode(F.sequence(F.lit(1), "span")).alias("age"))
        .select(
            F.date_sub(date_literal(cutoff), "age").alias("cal_date"),
            F.lit(0).alias("trips"),
        )
    )
    return (
        date_spine.unionByName(history.select("cal_date", "trips"))
        .groupBy("cal_date", F.dayofweek("cal_date").alias("weekday"))
        .agg(F.sum("trips").alias("trips"))
        .withColumn("usual_trips", F.avg("trips").over(Window.partitionBy("weekday")))
    )
