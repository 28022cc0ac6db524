"""Entry points that run each warehouse job on a copy of a snapshot folder. The snapshot is never modified."""

import logging
from datetime import date
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.errors import RefusedFileError
from meterhouse.functions.measures import decimal_sum
from meterhouse.operators import cleaning, dedup
from meterhouse.operators.star import Star
from meterhouse.plans import gold, loading, maintenance, setup, undo, zone_history
from meterhouse.schemas import (
    DEFAULT_YEAR,
    FACTS,
    LOAD_LOG,
    LOOKUP_TABLES,
    MINUTES,
    PAYMENT_TYPES,
    RATE_CODES,
    SILVER,
    STAGE,
    STAR_TABLES,
    SUMMARY,
    TRIP_FILE_LINES,
    ZONE_EDITION_LINES,
    ZONE_FILE_LINES,
    ZONES,
)
from meterhouse.session import materialize, scratch_folder, run_concurrently
from meterhouse.sources.landing import move_to_inbox, land_file, land_files
from meterhouse.sources.snapshot import Snapshot
from meterhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MARCH = 3
JANUARY_TO_NOVEMBER = range(1, 12)


def setup_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize and seed an empty warehouse twice to exercise idempotency, then describe its nine tables."""
    snapshot = Snapshot(spark, folder)
    warehouse = _new_warehouse(snapshot)
    setup.initialize_warehouse(
        warehouse, snapshot.read(PAYMENT_TYPES), snapshot.read(RATE_CODES)
    )
    return setup.describe_tables(warehouse)


def stage_trip_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the source trip files into the stage table, tolerating a few malformed lines per file."""
    snapshot = Snapshot(spark, folder)
    files = land_files(
        snapshot.read(TRIP_FILE_LINES), scratch_folder(spark, "delivery")
    )
    return loading.stage_files(Warehouse.copy_of(snapshot), files)


def load_zone_file(spark: SparkSession, folder: str) -> DataFrame:
    """Load the source zone file into an empty zone dimension, which stays empty if the file is rejected."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.copy_of(snapshot)
    try:
        return setup.load_zones(warehouse, _land_zone_file(snapshot))
    except RefusedFileError as error:
        logger.warning("no zones were loaded: %s", error)
        return warehouse.read(ZONES)


def clean_trips(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Cast the staged rows, add trip keys, and write the valid trips for ``year`` to the silver table."""
    snapshot = Snapshot(spark, folder)
    return loading.write_silver(
        Warehouse.copy_of(snapshot), snapshot.read(STAGE), year
    ).select(*SILVER.columns)


def dedup_trips(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Deduplicate clean trips by trip key, with each key's original row count in ``copies``."""
    clean = cleaning.clean_trips(Snapshot(spark, folder).read(STAGE), year)
    return dedup.dedup_trips(clean).select(*SILVER.columns, "copies")


def extend_datetime_dimension(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Append new minutes from the staged trips to the minute dimension and return them."""
    snapshot = Snapshot(spark, folder)
    clean = cleaning.clean_trips(snapshot.read(STAGE), year)
    return gold.append_minutes(Warehouse.copy_of(snapshot, [MINUTES]), clean)


def extend_fact_table(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Load all staged rows as one batch and return the appended facts."""
    warehouse, clean = _prepare_warehouse_and_clean_trips(spark, folder, year)
    return loading.load_clean(warehouse, clean).facts


def load_files_to_summary(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Load the source trip and zone files end to end into an empty warehouse and return the summary."""
    snapshot = Snapshot(spark, folder)
    warehouse, trip_files, zone_file = run_concurrently(
        spark,
        lambda: _new_warehouse(snapshot),
        lambda: land_files(
            snapshot.read(TRIP_FILE_LINES), scratch_folder(spark, "delivery")
        ),
        lambda: _land_zone_file(snapshot),
    )
    try:
        return loading.load_files(warehouse, trip_files, zone_file, year)
    except RefusedFileError as error:
        logger.warning("nothing was loaded: %s", error)
        return warehouse.read(SUMMARY)


def load_year_audited(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Backfill an empty fact table from the January to November files and report each month's load."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.copy_of(snapshot, LOOKUP_TABLES)
    landing_folder = scratch_folder(spark, "delivery")
    move_to_inbox(
        spark,
        land_files(snapshot.read(TRIP_FILE_LINES), landing_folder),
        landing_folder,
    )
    results = loading.load_year(warehouse, landing_folder, year, JANUARY_TO_NOVEMBER)
    return loading.report_loads(warehouse, results).drop("minutes_added")


def apply_trip_corrections(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Upsert the staged trips so that the latest file's version replaces the stored one."""
    warehouse, clean = _prepare_warehouse_and_clean_trips(spark, folder, year)
    return maintenance.apply_corrections(warehouse, clean)


def repair_trip_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Normalize the two stored trip key formats and remove the resulting duplicates."""
    return maintenance.repair_keys(Warehouse.copy_of(Snapshot(spark, folder), [FACTS]))


def repair_minute_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Recompute null or invalid minute ids from the timestamps in each fact's trip key."""
    return maintenance.repair_minute_ids(
        Warehouse.copy_of(Snapshot(spark, folder), [FACTS, MINUTES])
    )


def restate_fact_months(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Overwrite the facts' pickup month partitions from the staged rows and return monthly before and after totals."""
    warehouse, clean = _prepare_warehouse_and_clean_trips(spark, folder, year)
    return maintenance.restate_months(warehouse, clean)


def compact_facts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the facts into evenly sized files per pickup month and return control totals for reconciliation."""
    return maintenance.compact_facts(
        Warehouse.copy_of(Snapshot(spark, folder), [FACTS])
    )


def backfill_missing_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill minutes that are referenced by stored facts but missing from the minute dimension."""
    return maintenance.backfill_minutes(
        Warehouse.copy_of(Snapshot(spark, folder), [FACTS, MINUTES])
    )


def recover_unknown_zone_trips(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Upsert the incoming zone edition and load the staged trips excluded only because its new zones were missing."""
    warehouse, clean = _prepare_warehouse_and_clean_trips(spark, folder, year)
    return maintenance.recover_zone_trips(
        warehouse, load_zone_file(spark, folder), clean
    )


def zone_label_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 history of zone labels and count the trips in each version's validity period."""
    snapshot = Snapshot(spark, folder)
    lines = snapshot.read(ZONE_EDITION_LINES).withColumn(
        "source_file", F.col("edition_date").cast("string")
    )
    files = land_files(lines, scratch_folder(spark, "delivery"))
    editions = {
        date.fromisoformat(edition_date): path for edition_date, path in files.items()
    }
    history = zone_history.apply_zone_editions(Warehouse.copy_of(snapshot), editions)
    return zone_history.count_trips_per_version(Star(snapshot), history)


def _monthly_totals(df: DataFrame, table_name: str, read_by: str) -> DataFrame:
    if table_name != SUMMARY.name:
        period_exprs = [
            "year(pickup_datetime) AS year",
            "month(pickup_datetime) AS month",
        ]
        df = df.selectExpr(
            *period_exprs, "1 AS total_trips", "total_amount AS total_revenue"
        )
    grouped = df.groupBy(
        F.lit(table_name).alias("table_name"),
        F.lit(read_by).alias("read_by"),
        "year",
        "month",
    )
    return grouped.agg(
        F.sum("total_trips").alias("trips"),
        decimal_sum("total_revenue").alias("revenue"),
    )


def _new_warehouse(snapshot: Snapshot) -> Warehouse:
    warehouse = Warehouse.copy_of(snapshot)
    setup.initialize_warehouse(
        warehouse, snapshot.read(PAYMENT_TYPES), snapshot.read(RATE_CODES)
    )
    return warehouse


def _prepare_warehouse_and_clean_trips(
    spark: SparkSession, folder: str, year: int
) -> tuple[Warehouse, DataFrame]:
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.copy_of(snapshot, STAR_TABLES)
    return warehouse, loading.write_silver(warehouse, snapshot.read(STAGE), year)


def _land_zone_file(snapshot: Snapshot) -> str:
    return land_file(
        snapshot.read(ZONE_FILE_LINES),
        f"{scratch_folder(snapshot.spark, 'delivery')}/zones.csv",
    )
