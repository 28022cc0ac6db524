"""Reconcile stored facts with their own charges and keys, the summary, an incoming feed and a new zone edition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.keys import pickup_month
from meterhouse.functions.measures import (
    TOTAL_TYPE,
    first_matching_label,
    row_sum,
    explode_records,
    share_of_group,
    sum_of_charges,
    decimal_sum,
)
from meterhouse.operators.dedup import HASHED_KEY, dedup_trips
from meterhouse.operators.facts import (
    differs_from_stored,
    project_facts,
    get_stored_versions,
    with_parsed_key_values,
)
from meterhouse.operators.star import ROUTE_COLUMNS, Star
from meterhouse.operators.summary import SUMMARY_ROLES
from meterhouse.schemas import CHARGE_COLUMNS

_COMPARED_COLUMNS = (
    "passenger_count",
    "payment_type_id",
    "rate_code_id",
    "trip_distance",
    "total_amount",
    *CHARGE_COLUMNS,
)


def find_total_mismatches(facts: DataFrame) -> DataFrame:
    """Return the facts whose total differs from the sum of their nine charges, treating null charges as 0."""
    component_sum = sum_of_charges().cast(TOTAL_TYPE)
    return facts.select(
        "trip_id",
        "vendor_id",
        "total_amount",
        component_sum.alias("component_sum"),
        (F.col("total_amount") - component_sum).cast(TOTAL_TYPE).alias("difference"),
        row_sum(F.isnull(charge).cast("int") for charge in CHARGE_COLUMNS).alias(
            "null_charges"
        ),
    ).filter(F.col("difference") != 0)


def find_key_mismatches(facts: DataFrame) -> DataFrame:
    """Return one row per fact and column whose stored value differs from the value encoded in the trip key."""
    parsed_facts = with_parsed_key_values(facts)
    comparisons = [
        {
            "column_name": F.lit(name),
            "stored_value": F.col(name).cast("string"),
            "key_value": F.col(f"in_key.{name}").cast("string"),
        }
        for name in parsed_facts.schema["in_key"].dataType.names
    ]
    return parsed_facts.select("trip_id", explode_records(*comparisons)).filter(
        "stored_value IS DISTINCT FROM key_value"
    )


def summary_coverage(star: Star) -> DataFrame:
    """Count, per pickup month, the facts the summary includes and those it excludes, by first unmatched foreign key."""
    outcome = first_matching_label(
        {f"unknown {role.column}": ~role.found for role in SUMMARY_ROLES}, "counted"
    )
    return (
        star.probe(star.facts, *SUMMARY_ROLES)
        .groupBy(pickup_month().alias("pickup_month"), outcome.alias("outcome"))
        .agg(F.count("*").alias("trips"), decimal_sum("total_amount").alias("revenue"))
        .withColumn("trip_share", share_of_group("trips", "pickup_month"))
    )


def compare_feed_with_facts(cleaned_trips: DataFrame, facts: DataFrame) -> DataFrame:
    """Count the feed-only, stored-only, changed and unchanged trip keys per pickup month."""
    outcomes = {
        "feed_only": F.col("stored").isNull(),
        "stored_only": F.col("pickup_datetime_id").isNull(),
        "changed": differs_from_stored(_COMPARED_COLUMNS),
        "unchanged": F.lit(True),
    }
    return (
        project_facts(dedup_trips(cleaned_trips))
        .join(get_stored_versions(facts), HASHED_KEY, "full")
        .withColumn("outcome", first_matching_label(outcomes))
        .groupBy(
            F.coalesce(pickup_month(), "stored.pickup_month").alias("pickup_month")
        )
        .agg(*[F.count_if(F.col("outcome") == name).alias(name) for name in outcomes])
    )


def detect_zone_changes(
    new_zones: DataFrame, stored_zones: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return added, removed, moved and relabelled zones, with the count and revenue of trips starting or ending there."""
    labels = F.struct("borough", "zone_name", "service_zone")
    old, new = F.col("old"), F.col("new")
    change_kind = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(~old["borough"].eqNullSafe(new["borough"]), "moved")
        .otherwise("relabelled")
    )
    zone_totals = (
        facts.groupBy(*ROUTE_COLUMNS)
        .agg(F.count("*").alias("trips"), decimal_sum("total_amount").alias("revenue"))
        .select(
            F.explode(F.array_distinct(F.array(*ROUTE_COLUMNS))).alias("location_id"),
            "trips",
            "revenue",
        )
        .groupBy("location_id")
        .agg(F.sum("trips").alias("trips"), decimal_sum("revenue").alias("revenue"))
    )
    return (
        stored_zones.select("location_id", labels.alias("old"))
        .join(
            new_zones.select("location_id", labels.alias("new")), "location_id", "full"
        )
        .filter(~old.eqNullSafe(new))
        .join(zone_totals, "location_id", "left")
        .select(
            "location_id",
            change_kind.alias("change_kind"),
            old["borough"].alias("old_borough"),
            new["borough"].alias("new_borough"),
            F.coalesce("trips", F.lit(0)).alias("affected_trips"),
            F.col("revenue").alias("affected_revenue"),
        )
    )
