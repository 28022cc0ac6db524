"""Streaming jobs that monitor reject rates and load durations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DoubleType

from meterhouse.functions.measures import safe_divide
from meterhouse.operators.cleaning import clean_trips, get_rejected_trips, typed
from meterhouse.operators.load_log import compute_load_durations
from meterhouse.quality.rejects import QUARANTINE
from meterhouse.schemas import (
    BIGINT,
    INT,
    LOAD_LOG,
    RUNNING,
    SILVER,
    STAGE,
    TEXT,
    TIMESTAMP_NTZ,
    TableSpec,
)
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.runner import (
    batch_metadata,
    is_batch_committed,
    read_inbox_stream,
    start_stream,
)

ACCEPTED_ARRIVALS = TableSpec(
    "silver", "accepted_arrivals", SILVER.columns, SILVER.bookkeeping
)
REJECTED_ARRIVALS = TableSpec("stage", "rejected_arrivals", QUARANTINE.columns)

REJECT_RATES = TableSpec(
    "control",
    "reject_rates",
    {
        "source_file": TEXT,
        "vendor_id": INT,
        "staged_rows": BIGINT,
        "rejected_rows": BIGINT,
        "reject_share": DoubleType(),
    },
)

ATTEMPTS_PER_RANGE = 2**16


def _id_range() -> Column:
    return F.expr(f"load_id div {ATTEMPTS_PER_RANGE}")


LOAD_DURATIONS = TableSpec(
    "control",
    "load_durations",
    {
        "load_id": BIGINT,
        "started_at": TIMESTAMP_NTZ,
        "ended_at": TIMESTAMP_NTZ,
        "outcome": TEXT,
        "duration_seconds": BIGINT,
    },
    partitions={"id_range": _id_range},
)


def start_reject_monitor(
    warehouse: Warehouse, inbox: str, year: int, every: str | None = None
) -> StreamingQuery:
    """Route incoming rows to accepted and rejected tables, and track the reject rate per file and vendor."""
    accepted_table, rejected_table, rates_table = map(
        warehouse.table, (ACCEPTED_ARRIVALS, REJECTED_ARRIVALS, REJECT_RATES)
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        accepted = accepted_table.draft(clean_trips(batch_df, year))
        rejected = rejected_table.draft(get_rejected_trips(batch_df, year))
        for table, pending in ((accepted_table, accepted), (rejected_table, rejected)):
            if not is_batch_committed(table, batch_id):
                table.append(pending, batch_metadata(batch_id))
        if not is_batch_committed(rates_table, batch_id):
            rates_table.replace(
                _update_reject_rates(rates_table.read(), accepted.rows, rejected.rows),
                batch_metadata(batch_id),
            )

    return start_stream(
        warehouse,
        "reject_monitor",
        read_inbox_stream(warehouse.spark, inbox, STAGE),
        process_batch,
        every,
    )


def start_load_durations(
    warehouse: Warehouse, inbox: str, every: str | None = None
) -> StreamingQuery:
    """Upsert one row per load attempt from incoming audit events. Each batch rewrites only the affected ID ranges.

    The table is the stream's only state. Each stored row represents a start and an end event, and duplicate events
    have no effect, so replaying a batch is idempotent and events may arrive arbitrarily late.
    """
    table = warehouse.table(LOAD_DURATIONS)

    def upsert(events_df: DataFrame, batch_id: int) -> None:
        id_ranges = [
            value for (value,) in events_df.select(_id_range()).distinct().collect()
        ]
        unpivot_expr = f"stack(2, '{RUNNING}', started_at, outcome, ended_at)"
        stored_events_df = table.read_partitions(id_ranges).selectExpr(
            "load_id", unpivot_expr
        )
        table.replace_partitions(
            id_ranges,
            table.gathered(compute_load_durations(events_df.union(stored_events_df))),
        )

    stream_df = read_inbox_stream(warehouse.spark, inbox, LOAD_LOG).select(
        "load_id", "load_status", "load_date"
    )
    return start_stream(warehouse, "load_durations", stream_df, upsert, every)


def _update_reject_rates(
    rates_df: DataFrame, accepted_df: DataFrame, rejected_df: DataFrame
) -> DataFrame:
    return (
        rates_df.drop("reject_share")
        .union(accepted_df.select("source_file", "vendor_id", F.lit(1), F.lit(0)))
        .union(rejected_df.select("source_file", typed("vendorid"), F.lit(1), F.lit(1)))
        .groupBy("source_file", "vendor_id")
        .agg(
            F.sum("staged_rows").alias("staged_rows"),
            F.sum("rejected_rows").alias("rejected_rows"),
        )
        .withColumn("reject_share", safe_divide("rejected_rows", "staged_rows"))
    )
