"""Validate the warehouse tables against their declared constraints."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.keys import trip_key
from meterhouse.operators.cleaning import clean_trips
from meterhouse.operators.constraints import check_domain, check_unique, check_widths
from meterhouse.operators.load_log import has_status
from meterhouse.operators.star import TableSource
from meterhouse.schemas import (
    FACTS,
    LOAD_LOG,
    LOAD_STATUSES,
    LOOKUP_TABLES,
    RUNNING,
    STAGE,
    STAR_TABLES,
)
from meterhouse.sources.trip_files import FIELD_WIDTH
from meterhouse.sources.zone_file import LABEL_WIDTH

KEY_WIDTH = 200

# The declared width of each text column, in characters.
TEXT_WIDTHS = {
    STAGE: {**dict.fromkeys(STAGE.columns, FIELD_WIDTH), "trip_key": KEY_WIDTH},
    FACTS: {"trip_key": KEY_WIDTH},
    LOAD_LOG: {"load_status": 50, "source_file_name": 200},
    **{
        spec: {name: LABEL_WIDTH for name in spec.columns if name != spec.key}
        for spec in LOOKUP_TABLES
    },
}


def find_duplicate_keys(tables: TableSource, year: int) -> DataFrame:
    """Return duplicate key values, treating the cleaned staged rows as if appended to the facts as is."""
    staged_keys = clean_trips(tables.read(STAGE), year).select("trip_key")
    dfs_by_key = {
        "trip_key": tables.read(FACTS).select("trip_key").union(staged_keys),
        # A load attempt logs several events, but only one RUNNING event.
        LOAD_LOG.key: tables.read(LOAD_LOG).filter(has_status(RUNNING)),
        **{spec.key: tables.read(spec) for spec in STAR_TABLES},
    }
    violations = [
        check_unique(df, key).selectExpr(
            f"'{key}' AS key_name", f"string({key}) AS key_value", "copies"
        )
        for key, df in dfs_by_key.items()
    ]
    return reduce(DataFrame.union, violations)


def profile_text_widths(tables: TableSource) -> DataFrame:
    """Report each width-limited column's maximum length and rows over the limit, in one pass per table."""
    profiles = []
    for spec, limits in TEXT_WIDTHS.items():
        df = tables.read(spec)
        if spec is STAGE:
            df = df.withColumn("trip_key", trip_key())
        profiles.append(
            check_widths(df, limits).select(
                F.lit(spec.snapshot_name).alias("table_name"), "*"
            )
        )
    return reduce(DataFrame.union, profiles)


def find_invalid_statuses(events: DataFrame) -> DataFrame:
    """Return the invalid statuses of each load attempt, with their event count and when they were last logged."""
    return (
        check_domain(events, "load_status", LOAD_STATUSES)
        .groupBy("load_id", "load_status")
        .agg(F.count("*").alias("event_count"), F.max("load_date").alias("last_seen"))
    )
