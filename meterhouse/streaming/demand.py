"""Streaming demand aggregates per pickup zone, deduplicated by trip key no matter how late a duplicate arrives.

Deduplication state is stored in a table partitioned by month rather than in Spark's state store. The keys
must be retained indefinitely, and a streaming ``dropDuplicates`` would suffer from skew by shuffling all
duplicates from a stuck meter to a single task.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterhouse.functions.keys import KEY_FIELDS, key_month, trip_key
from meterhouse.functions.measures import TOTAL_TYPE, decimal_sum
from meterhouse.functions.wallclock import truncate_to_hour, month_key
from meterhouse.operators.cleaning import clean_trips
from meterhouse.operators.dedup import HASHED_KEY, with_key_hash
from meterhouse.operators.facts import filter_new_trips
from meterhouse.operators.spells import update_monthly_sessions, merge_sessions
from meterhouse.plans.gold import collect_distinct_months, prefilter_stored_rows
from meterhouse.schemas import BIGINT, INT, MONEY, STAGE, TEXT, TIMESTAMP_NTZ, TableSpec
from meterhouse.sources.table import StoredTable
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.runner import (
    batch_metadata,
    is_batch_committed,
    read_inbox_stream,
    start_stream,
)

SESSION_GAP_MINUTES = 30

# The trip columns needed by the demand aggregates. All three are determined by the trip key.
_PICKUP_COLUMNS = {
    "pickup_location_id": INT,
    "pickup_datetime": TIMESTAMP_NTZ,
    "total_amount": MONEY,
}

HOURLY_DEMAND = TableSpec(
    "gold",
    "hourly_zone_demand",
    {
        "pickup_location_id": INT,
        "window_start": TIMESTAMP_NTZ,
        "window_end": TIMESTAMP_NTZ,
        "trips": BIGINT,
        "revenue": TOTAL_TYPE,
    },
    partitions={"pickup_month": lambda: month_key(F.col("window_start"))},
)

# A session that crosses a month boundary is stored as one row per month; ``read_busy_sessions`` merges them.
BUSY_SESSIONS = TableSpec(
    "gold",
    "zone_busy_spells",
    {
        "pickup_location_id": INT,
        "first_pickup": TIMESTAMP_NTZ,
        "last_pickup": TIMESTAMP_NTZ,
        "trips": BIGINT,
        "revenue": TOTAL_TYPE,
    },
    partitions={"pickup_month": lambda: month_key(F.col("first_pickup"))},
)

# One state table per aggregate, recording the trips it has already counted.
DEDUP_STATE_TABLES = {
    spec: TableSpec(
        "silver",
        f"{spec.name}_trips",
        {"trip_key": TEXT, **_PICKUP_COLUMNS},
        partitions={"key_month": key_month},
    )
    for spec in (HOURLY_DEMAND, BUSY_SESSIONS)
}


def start_hourly_demand(
    warehouse: Warehouse, inbox: str, year: int, every: str | None = None
) -> StreamingQuery:
    """Start aggregating pickups and revenue per zone and hour. Each batch rewrites only months with new trips."""
    return _start_deduplicated_pickup_stream(
        warehouse, inbox, year, every, HOURLY_DEMAND, _update_hourly_demand
    )


def start_busy_sessions(
    warehouse: Warehouse, inbox: str, year: int, every: str | None = None
) -> StreamingQuery:
    """Start sessionizing pickups per zone with a 30-minute maximum gap, rewriting only months with new trips."""
    return _start_deduplicated_pickup_stream(
        warehouse, inbox, year, every, BUSY_SESSIONS, _update_busy_sessions
    )


def read_busy_sessions(warehouse: Warehouse) -> DataFrame:
    """Read each zone's busy sessions, merged across month boundaries."""
    return merge_sessions(warehouse.read(BUSY_SESSIONS), SESSION_GAP_MINUTES)


def _update_hourly_demand(table: StoredTable, pickups: DataFrame, notes: dict) -> None:
    pickup_hour = truncate_to_hour(F.col("pickup_datetime"))
    new_demand_df = pickups.select(
        "pickup_location_id",
        pickup_hour.alias("window_start"),
        F.lit(1).alias("trips"),
        F.col("total_amount").alias("revenue"),
    )
    months = collect_distinct_months(pickups, month_key(F.col("pickup_datetime")))
    hourly_df = (
        new_demand_df.unionByName(table.read_partitions(months).drop("window_end"))
        .groupBy("pickup_location_id", "window_start")
        .agg(F.sum("trips").alias("trips"), decimal_sum("revenue").alias("revenue"))
        .withColumn("window_end", F.expr("window_start + INTERVAL 1 HOUR"))
    )
    table.replace_partitions(months, table.gathered(hourly_df), notes=notes)


def _update_busy_sessions(table: StoredTable, pickups: DataFrame, notes: dict) -> None:
    months = collect_distinct_months(pickups, month_key(F.col("pickup_datetime")))
    sessions_df = update_monthly_sessions(
        table.read_partitions(months), pickups, SESSION_GAP_MINUTES
    )
    table.replace_partitions(months, table.gathered(sessions_df), notes=notes)


def _start_deduplicated_pickup_stream(
    warehouse: Warehouse,
    inbox: str,
    year: int,
    every: str | None,
    spec: TableSpec,
    update_aggregate: Callable[[StoredTable, DataFrame, dict], None],
) -> StreamingQuery:
    aggregate_table = warehouse.table(spec)
    state_table = warehouse.table(DEDUP_STATE_TABLES[spec])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_committed(state_table, batch_id):
            return
        pickups = (
            with_key_hash(clean_trips(batch_df, year))
            .filter(F.col("pickup_location_id").isNotNull())
            .groupBy(*HASHED_KEY)
            .agg(*[F.min(name).alias(name) for name in _PICKUP_COLUMNS])
        )
        processed_df = prefilter_stored_rows(
            state_table, batch_df.select(trip_key().alias("trip_key"))
        )
        pending_trips = state_table.draft(
            state_table.gathered(filter_new_trips(pickups, processed_df))
        )
        # Commit the keys last, so a replayed batch finds the same new trips and completes any missing writes.
        if not is_batch_committed(aggregate_table, batch_id):
            update_aggregate(
                aggregate_table, pending_trips.rows, batch_metadata(batch_id)
            )
        state_table.append(pending_trips, batch_metadata(batch_id))

    # Select columns on the stream itself: Spark does not push column pruning down from within foreachBatch.
    stream_df = read_inbox_stream(warehouse.spark, inbox, STAGE).select(*KEY_FIELDS)
    return start_stream(warehouse, spec.name, stream_df, process_batch, every)
