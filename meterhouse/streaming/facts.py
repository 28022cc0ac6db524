"""Streaming jobs that load the star schema and update the summary as trip files arrive.

Each file is a separate audited load, logged under the year and month in its name. Files within a batch are
loaded in name order. A failure stops the stream before Spark commits the batch, so a restart resumes with
that batch's unfinished files.
"""

from collections.abc import Sequence
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterhouse.errors import RefusedFileError
from meterhouse.operators.load_log import has_status
from meterhouse.plans.audit import last_load_id
from meterhouse.plans.backfill import load_without_gaps, split_arrivals
from meterhouse.plans.loading import Delivery, prepare_file
from meterhouse.plans.summary import update_summary
from meterhouse.schemas import LOAD_LOG, STAGE, SUCCESS
from meterhouse.sources.filesystem import FileSystem
from meterhouse.sources.warehouse import Warehouse
from meterhouse.streaming.runner import read_inbox_stream, start_stream, stream_folder


def start_fact_load(
    warehouse: Warehouse,
    inbox: str,
    year: int,
    keep_summary: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Load staged Parquet rows as they arrive, merging them into the summary if ``keep_summary`` is set.

    The fact table serves as the deduplication state: a redelivered file adds no rows, as its keys already exist.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        deliveries = split_arrivals(warehouse, batch_df, year)
        pending_files = _get_pending_files(
            warehouse, "fact_load", batch_id, list(deliveries)
        )
        load_without_gaps(warehouse, [deliveries[name] for name in pending_files])
        if keep_summary:
            update_summary(warehouse)

    return start_stream(
        warehouse,
        "fact_load",
        read_inbox_stream(warehouse.spark, inbox, STAGE),
        process_batch,
        every,
    )


def start_file_load(
    warehouse: Warehouse,
    inbox: str,
    year: int,
    keep_summary: bool = False,
    every: str | None = None,
) -> StreamingQuery:
    """Load raw CSV files, or directories of CSV part files, as they are moved into the inbox.

    A rejected file does not stop the stream. File names are percent-decoded for the audit log.
    """
    inbox = FileSystem(warehouse.spark, inbox).absolute(inbox)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        top_level_entry = F.split("path", "/+")[
            len([segment for segment in inbox.split("/") if segment])
        ]
        paths = {
            unquote(entry): f"{inbox}/{entry}"
            for (entry,) in batch_df.select(top_level_entry).distinct().collect()
        }
        deliveries = [
            Delivery.named(
                name, partial(prepare_file, warehouse, paths[name], name, year)
            )
            for name in _get_pending_files(
                warehouse, "file_load", batch_id, sorted(paths)
            )
        ]
        load_without_gaps(warehouse, deliveries)
        if keep_summary:
            update_summary(warehouse)

    schema = "path string, modificationTime timestamp, length bigint, content binary"
    stream_df = warehouse.spark.readStream.load(
        inbox, "binaryFile", schema, recursiveFileLookup=True
    )
    return start_stream(
        warehouse, "file_load", stream_df.select("path"), process_batch, every
    )


def _get_pending_files(
    warehouse: Warehouse, stream_name: str, batch_id: int, file_names: Sequence[str]
) -> list[str]:
    """Return the files in a batch that no earlier attempt at the batch has loaded or rejected.

    The first attempt records the latest load ID as a high-water mark, so a replay can distinguish this batch's
    loads from older ones in the audit log.
    """
    fs = FileSystem(warehouse.spark, warehouse.root)
    marker_dir = f"{stream_folder(warehouse, stream_name)}/loads/{batch_id}"
    high_water_mark = fs.last_name(marker_dir)
    if high_water_mark is None:
        fs.make_folder(f"{marker_dir}/{last_load_id(warehouse)}")
        return list(file_names)
    is_terminal = has_status(SUCCESS) | F.col("error_message").startswith(
        RefusedFileError.__name__
    )
    terminal_events_df = warehouse.read(LOAD_LOG).filter(
        (F.col("load_id") > int(high_water_mark)) & is_terminal
    )
    processed_files = {
        name
        for (name,) in terminal_events_df.select("source_file_name")
        .distinct()
        .collect()
    }
    return [name for name in file_names if name not in processed_files]
