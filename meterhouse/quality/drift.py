"""Detect distribution drift and volume anomalies in trips, such as a change of units or a truncated delivery."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.measures import safe_divide, explode_records
from meterhouse.operators.star import PICKUP_MINUTE, Star
from meterhouse.session import checkpoint

# Half a year of one weekday, so a missing month or two with only a few late-arriving trips cannot set the baseline.
BASELINE_DAYS = 26


def _log2_bucket(col_name: str) -> Column:
    """Return the signed bit length of the value's integer part: 1 for 1, 2 for 2 to 3, 3 for 4 to 7."""
    magnitude = F.floor(F.abs(col_name)).cast("bigint")
    return F.when(magnitude == 0, 0).otherwise(
        F.length(F.bin(magnitude)) * F.signum(col_name).cast("int")
    )


def compute_file_drift(cleaned_trips: DataFrame) -> DataFrame:
    """Compute the total variation distance between each file and the previous one, per bucketed feature.

    This is the share of rows that would have to change bucket: 0 for identical distributions and 1 for disjoint
    ones. Files are ordered by name, and the first file is omitted from the result.
    """
    buckets = {
        **{
            name: _log2_bucket(name)
            for name in ("trip_distance", "fare_amount", "tip_amount")
        },
        **{
            name: F.col(name)
            for name in ("vendor_id", "passenger_count", "payment_type", "rate_code_id")
        },
        "pickup_hour": F.hour("pickup_datetime"),
    }
    observations = explode_records(
        *[
            {"feature": F.lit(name), "bucket": bucket}
            for name, bucket in buckets.items()
        ]
    )
    file_window = Window.partitionBy("feature", "source_file")
    feature_window = Window.partitionBy("feature").orderBy("source_file")
    bucket_window = Window.partitionBy("feature", "bucket").orderBy("source_file")

    in_previous_file = (
        F.lag("file_number").over(bucket_window) == F.col("file_number") - 1
    )
    overlap = F.when(
        in_previous_file, F.least("share", F.lag("share").over(bucket_window))
    ).otherwise(0.0)
    return (
        cleaned_trips.select("source_file", observations)
        .groupBy("source_file", "feature", "bucket")
        .count()
        .withColumn("file_number", F.dense_rank().over(feature_window))
        .withColumn("share", safe_divide("count", F.sum("count").over(file_window)))
        .withColumn("overlap", overlap)
        .groupBy("source_file", "feature")
        .agg(
            F.sum("count").alias("clean_rows"),
            F.greatest(1 - F.sum("overlap"), F.lit(0.0)).alias("drift"),
        )
        .withColumn("previous_file", F.lag("source_file").over(feature_window))
        .filter(F.col("previous_file").isNotNull())
        .select("source_file", "previous_file", "feature", "clean_rows", "drift")
    )


def find_low_volume_days(star: Star, threshold: float = 0.5) -> DataFrame:
    """Return the days with fewer trips than ``threshold`` times ``usual_trips``, including days with none.

    The baseline is the median of the nearest other days of the same weekday that have trips, with ties going to the
    earlier day, so an outage of any length is compared with the days around it. Windows process one row per day.
    """
    daily_counts = checkpoint(
        star.trips(PICKUP_MINUTE).groupBy(F.unix_date("cal_date").alias("day")).count()
    )
    calendar = daily_counts.agg(
        F.sequence(F.min("day"), F.max("day")).alias("days")
    ).select(F.explode("days").alias("day"))
    day = F.col("day")
    active_day = F.when(F.col("count") > 0, F.struct("day", "count"))
    candidate_days = F.transform(
        F.filter("served_days", lambda other: other["day"] != day),
        lambda other: F.struct(
            F.abs(other["day"] - day), other["day"], other["count"].alias("trips")
        ),
    )
    nearest_counts = F.sort_array(
        F.slice(F.sort_array(candidate_days), 1, BASELINE_DAYS)["trips"]
    )
    median = F.expr(
        "(get(nearest, (size(nearest) - 1) >> 1) + get(nearest, size(nearest) >> 1)) / 2"
    )
    return (
        calendar.join(daily_counts, "day", "left")
        .withColumn(
            "served_days",
            F.collect_list(active_day).over(Window.partitionBy(F.pmod(day, F.lit(7)))),
        )
        .withColumn("nearest", nearest_counts)
        .select(
            F.date_from_unix_date(day).alias("cal_date"),
            F.coalesce("count", F.lit(0)).alias("trips"),
            median.alias("usual_trips"),
        )
        .withColumn("share_of_usual", safe_divide("trips", "usual_trips"))
        .filter(F.col("share_of_usual") < threshold)
    )
