"""Helpers for starting streaming queries and applying their micro-batches exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterhouse.schemas import TableSpec
from meterhouse.sources.table import StoredTable
from meterhouse.sources.warehouse import Warehouse


def read_inbox_stream(spark: SparkSession, inbox: str, spec: TableSpec) -> DataFrame:
    """Read the Parquet files that arrive under ``inbox`` as a stream.

    Each batch includes all available files, so a delivery moved in as one directory is never split across batches.
    """
    return (
        spark.readStream.schema(spec.schema)
        .option("recursiveFileLookup", True)
        .parquet(inbox)
    )


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream, or resume it from its checkpoint in the warehouse.

    If ``every`` sets a trigger interval, such as ``"5 minutes"``, the stream keeps running. Otherwise it
    processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", stream_folder(warehouse, name))
        .trigger(**trigger)
        .start()
    )


def stream_folder(warehouse: Warehouse, name: str) -> str:
    return f"{warehouse.root}/control/streams/{name}"


def batch_metadata(batch_id: int) -> dict:
    """Return the metadata to commit with a batch's rows, which :func:`is_batch_committed` uses to detect replays."""
    return {"batch_id": batch_id}


def is_batch_committed(table: StoredTable, batch_id: int) -> bool:
    """Return whether this batch is already committed to the table.

    Checking the latest commit is enough, because Spark replays only the in-flight batch after a crash.
    """
    return table.notes == batch_metadata(batch_id)
