"""Taxi demand by time and location. Window functions run over daily or hourly aggregates, never individual trips."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.measures import (
    TOTAL_TYPE,
    safe_divide,
    explode_records,
    share_of_group,
    decimal_sum_or_zero,
)
from meterhouse.functions.wallclock import MINUTES_PER_DAY, from_epoch_minute
from meterhouse.operators.star import (
    DROPOFF_MINUTE,
    DROPOFF_ZONE,
    PICKUP_MINUTE,
    PICKUP_ZONE,
    Star,
)
from meterhouse.schemas import ZONES
from meterhouse.session import checkpoint

SPIKE_HISTORY_DAYS = 28
SPIKE_FACTOR = 3
SPIKE_MIN_TRIPS = 3


def daily_pickups(trips: DataFrame) -> DataFrame:
    """Aggregate trips and revenue per pickup ``location_id`` and day, checkpointed because callers reuse the result."""
    daily_totals = trips.groupBy(
        F.col("pickup_location_id").alias("location_id"), "cal_date"
    ).agg(
        F.count("*").alias("trips"),
        decimal_sum_or_zero("total_amount").alias("revenue"),
    )
    return checkpoint(daily_totals)


def hour_of_week_demand(star: Star) -> DataFrame:
    """Count pickups per borough, weekday and hour, with the average per observed day of that weekday and borough share."""
    weekday_window = Window.partitionBy("day_of_week")
    return (
        star.trips(PICKUP_MINUTE, PICKUP_ZONE)
        .groupBy("pickup_borough", "day_of_week", "cal_hour", "cal_date")
        .count()
        .withColumn("nth_day", F.dense_rank().over(weekday_window.orderBy("cal_date")))
        .withColumn("days", F.max("nth_day").over(weekday_window))
        .groupBy("pickup_borough", "day_of_week", "cal_hour")
        .agg(
            F.sum("count").alias("trips"),
            safe_divide(F.sum("count"), F.max("days")).alias("trips_per_day"),
        )
        .withColumn("borough_share", share_of_group("trips", "pickup_borough"))
    )


def zone_rolling_revenue(star: Star) -> DataFrame:
    """Return trips, revenue and rolling 7-day totals for every zone and day from the first pickup to the last."""
    daily_totals = daily_pickups(star.trips(PICKUP_MINUTE, PICKUP_ZONE))
    days = daily_totals.agg(
        F.sequence(F.min(F.unix_date("cal_date")), F.max(F.unix_date("cal_date")))
    ).scalar()
    window_7d = Window.partitionBy("location_id").orderBy("cal_date").rowsBetween(-6, 0)
    return (
        star.read(ZONES)
        .select("location_id", days.alias("days"))
        .select("location_id", F.explode("days").alias("day"))
        .select("location_id", F.date_from_unix_date("day").alias("cal_date"))
        .join(daily_totals, ["location_id", "cal_date"], "left")
        .fillna(0, ["trips", "revenue"])
        .withColumns(
            {
                "trips_7d": F.sum("trips").over(window_7d),
                "revenue_7d": F.sum("revenue").over(window_7d).cast(TOTAL_TYPE),
            }
        )
    )


def zone_demand_spikes(star: Star) -> DataFrame:
    """Find the days on which a zone's pickups exceeded three times its daily average over the previous four weeks."""
    daily_totals = daily_pickups(
        star.trips(PICKUP_MINUTE).filter(F.col("pickup_location_id").isNotNull())
    )
    first_eligible_date = daily_totals.agg(
        F.date_add(F.min("cal_date"), SPIKE_HISTORY_DAYS)
    ).scalar()
    lookback_window = (
        Window.partitionBy("location_id")
        .orderBy(F.unix_date("cal_date"))
        .rangeBetween(-SPIKE_HISTORY_DAYS, -1)
    )
    scaled_trips = F.col("trips") * SPIKE_HISTORY_DAYS
    return (
        daily_totals.withColumn(
            "prior_trips", F.coalesce(F.sum("trips").over(lookback_window), F.lit(0))
        )
        .filter(F.col("cal_date") >= first_eligible_date)
        .filter(
            (F.col("trips") >= SPIKE_MIN_TRIPS)
            & (scaled_trips > F.col("prior_trips") * SPIKE_FACTOR)
        )
        .select(
            F.col("location_id").alias("pickup_location_id"),
            "cal_date",
            "trips",
            "prior_trips",
            safe_divide(scaled_trips, "prior_trips").alias("lift"),
        )
    )


def zone_net_flow(star: Star) -> DataFrame:
    """Compute net inflow (dropoffs minus pickups) per zone and hour of day, with its running total."""
    endpoints = [
        {
            "location_id": F.col("pickup_location_id"),
            "hour": F.col("cal_hour"),
            "arrives": F.lit(False),
        },
        {
            "location_id": F.col("dropoff_location_id"),
            "hour": F.col("dropoff_hour"),
            "arrives": F.lit(True),
        },
    ]
    return (
        star.trips(PICKUP_MINUTE, DROPOFF_MINUTE, PICKUP_ZONE, DROPOFF_ZONE)
        .select(explode_records(*endpoints))
        .groupBy("location_id", F.col("hour").alias("cal_hour"))
        .agg(
            F.count_if(~F.col("arrives")).alias("pickups"),
            F.count_if("arrives").alias("dropoffs"),
        )
        .withColumn("net_inflow", F.col("dropoffs") - F.col("pickups"))
        .withColumn(
            "running_inflow",
            F.sum("net_inflow").over(
                Window.partitionBy("location_id").orderBy("cal_hour")
            ),
        )
    )


def peak_concurrent_trips(star: Star) -> DataFrame:
    """Return each day's peak number of concurrent trips, the minute it was first reached, and total trip minutes.

    Uses a sweep line: a trip adds +1 at pickup, -1 at dropoff and +1 at every midnight it crosses. Each day's
    running sum therefore starts at zero and can be computed in its own window partition.
    """
    start = F.col("pickup_minute")
    end = F.col("dropoff_minute")
    next_midnight = start - F.pmod(start, F.lit(MINUTES_PER_DAY)) + MINUTES_PER_DAY
    # Each delta applies at ``first`` and repeats daily through ``last``.
    deltas = explode_records(
        {"first": start, "last": start, "change": F.lit(1)},
        {"first": end, "last": end, "change": F.lit(-1)},
        {
            "first": next_midnight,
            "last": end - F.pmod(end, F.lit(MINUTES_PER_DAY)),
            "change": F.lit(1),
        },
    )
    minute_deltas = (
        star.trips(PICKUP_MINUTE, DROPOFF_MINUTE)
        .filter(start < end)
        .select(deltas)
        .filter(F.col("first") <= F.col("last"))
        .groupBy("first", "last")
        .agg(F.sum("change").alias("change"))
        .select(
            F.explode(F.sequence("first", "last", F.lit(MINUTES_PER_DAY))).alias(
                "minute"
            ),
            "change",
        )
        .groupBy("minute")
        .agg(F.sum("change").alias("change"))
        .withColumn("day", F.floor(F.col("minute") / MINUTES_PER_DAY))
    )
    day_window = Window.partitionBy("day").orderBy("minute")
    next_change_minute = F.coalesce(
        F.lead("minute").over(day_window), (F.col("day") + 1) * MINUTES_PER_DAY
    )
    return (
        minute_deltas.withColumns(
            {"under_way": F.sum("change").over(day_window), "until": next_change_minute}
        )
        .filter(F.col("under_way") > 0)
        .groupBy("day")
        .agg(
            F.date_from_unix_date(F.col("day").cast("int")).alias("cal_date"),
            F.max("under_way").alias("peak_trips"),
            from_epoch_minute(
                F.min_by("minute", F.struct(-F.col("under_way"), "minute"))
            ).alias("peak_minute"),
            F.sum(F.col("under_way") * (F.col("until") - F.col("minute"))).alias(
                "trip_minutes"
            ),
        )
        .drop("day")
    )
