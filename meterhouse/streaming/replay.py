"""Replay stored rows through a streaming job, for backfills or testing."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterhouse.session import (
    NO_STATISTICS_OPTIONS,
    small_scan_partitions,
    scratch_folder,
)
from meterhouse.sources.landing import move_to_inbox, land_files


def replay(
    df: DataFrame,
    delivery_key: Column,
    start_query: Callable[[str], StreamingQuery],
    num_runs: int = 2,
) -> None:
    """Replay all rows through the stream that ``start_query`` starts on an inbox directory.

    ``delivery_key``, such as a file name or a month, determines which rows arrive together and in what order;
    it must not be null. Deliveries are split across ``num_runs`` runs, with a stream restart between runs.
    """
    inbox = scratch_folder(df.sparkSession, "inbox")
    deliveries = sorted(key for (key,) in df.select(delivery_key).distinct().collect())
    for run, run_deliveries in enumerate(_split_into_runs(deliveries, num_runs)):
        with small_scan_partitions(df.sparkSession):
            df.filter(delivery_key.isin(run_deliveries)).write.options(
                **NO_STATISTICS_OPTIONS
            ).parquet(f"{inbox}/{run}")
        start_query(inbox).awaitTermination()


def replay_files(
    lines_df: DataFrame, start_query: Callable[[str], StreamingQuery], num_runs: int = 2
) -> None:
    """Like :func:`replay`, but deliver captured lines as complete CSV files in name order."""
    spark = lines_df.sparkSession
    inbox = scratch_folder(spark, "inbox")
    landed_paths = land_files(lines_df, scratch_folder(spark, "delivery"))
    for file_names in _split_into_runs(sorted(landed_paths), num_runs):
        move_to_inbox(spark, {name: landed_paths[name] for name in file_names}, inbox)
        start_query(inbox).awaitTermination()


def _split_into_runs(deliveries: list, num_runs: int) -> list[list]:
    return [
        deliveries[
            len(deliveries) * run // num_runs : len(deliveries) * (run + 1) // num_runs
        ]
        for run in range(num_runs)
    ]
