"""Queries that replay a full snapshot table through each streaming job, with a restart halfway through."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterhouse.functions.wallclock import month_key
from meterhouse.operators.dedup import first_per_key
from meterhouse.operators.load_log import get_latest_load_events
from meterhouse.schemas import (
    DEFAULT_YEAR,
    FACTS,
    LOAD_LOG,
    LOOKUP_TABLES,
    STAGE,
    STAR_TABLES,
    SUMMARY,
    TRIP_FILE_LINES,
)
from meterhouse.sources.snapshot import Snapshot
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.demand import (
    HOURLY_DEMAND,
    read_busy_sessions,
    start_busy_sessions,
    start_hourly_demand,
)
from meterhouse.streaming.facts import start_fact_load, start_file_load
from meterhouse.streaming.monitoring import (
    LOAD_DURATIONS,
    REJECT_RATES,
    start_load_durations,
    start_reject_monitor,
)
from meterhouse.streaming.replay import replay, replay_files


def stream_fact_load(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Stream the staged files into a copy of the stored warehouse, and return the appended facts."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.copy_of(snapshot, STAR_TABLES)
    fact_table = warehouse.table(FACTS)
    bookmark = fact_table.bookmark()
    replay(
        snapshot.read(STAGE),
        F.col("source_file"),
        lambda inbox: start_fact_load(warehouse, inbox, year),
    )
    return fact_table.appended_since(bookmark).drop(*FACTS.bookkeeping)


def stream_trip_summary(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Stream the staged files into an empty fact table, updating the summary after each batch."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.copy_of(snapshot, LOOKUP_TABLES)
    replay(
        snapshot.read(STAGE),
        F.col("source_file"),
        lambda inbox: start_fact_load(warehouse, inbox, year, keep_summary=True),
    )
    return warehouse.read(SUMMARY)


def stream_hourly_zone_demand(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Aggregate deduplicated pickups and revenue per zone and hour from the stream of staged files."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.copy_of(snapshot)
    replay(
        snapshot.read(STAGE),
        F.col("source_file"),
        lambda inbox: start_hourly_demand(warehouse, inbox, year),
    )
    return warehouse.read(HOURLY_DEMAND)


def stream_zone_busy_spells(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Sessionize each zone's pickups from the stream of staged files."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.copy_of(snapshot)
    replay(
        snapshot.read(STAGE),
        F.col("source_file"),
        lambda inbox: start_busy_sessions(warehouse, inbox, year),
    )
    return read_busy_sessions(warehouse)


def stream_reject_monitor(
    spark: SparkSession, folder: str, year: int = DEFAULT_YEAR
) -> DataFrame:
    """Route streamed rows to accepted and rejected tables, and return the reject rate per file and vendor."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.copy_of(snapshot)
    replay(
        snapshot.read(STAGE),
        F.col("source_file"),
        lambda inbox: start_reject_monitor(warehouse, inbox, year),
    )
    return warehouse.read(REJECT_RATES)


def stream_load_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Pair start and end events from the streamed audit log, and return each attempt's outcome and duration."""
    snapshot = Snapshot(spark, folder)
    warehouse = Warehouse.copy_of(snapshot)
    replay(
        snapshot.read(LOAD_LOG),
        month_key(F.col("load_date")),
        lambda inbox: start_load_durations(warehouse, inbox),
    )
    return warehouse.read(LOAD_DURATIONS)
