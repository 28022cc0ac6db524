"""Load trips from CSV files through the stage and silver layers into the star schema.

A load has two phases. The prepare phase parses and cleans a batch into pending writes without modifying any table,
so later files can be prepared while an earlier one is being published. The publish phase runs strictly in order.
"""

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.errors import RefusedFileError
from meterhouse.operators.cleaning import clean_trips
from meterhouse.operators.facts import build_candidate_facts
from meterhouse.operators.load_log import get_latest_load_events
from meterhouse.plans.audit import begin_load, complete_load, fail_load
from meterhouse.plans.gold import (
    AppendResult,
    append_to_star,
    get_fact_totals,
    is_large_batch,
)
from meterhouse.plans.setup import load_zones, require_lookups, build_star_for_loading
from meterhouse.plans.summary import refresh_summary
from meterhouse.schemas import (
    FACTS,
    FAILED,
    LOAD_LOG,
    SILVER,
    STAGE,
    SUCCESS,
    TableSpec,
)
from meterhouse.session import in_background, run_concurrently
from meterhouse.sources.csv_files import MAX_MALFORMED_LINES
from meterhouse.sources.table import PendingWrite
from meterhouse.sources.trip_files import (
    period_of_file,
    read_trip_files,
    read_trips_csv,
    trip_file_name,
)
from meterhouse.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MAX_CONCURRENT_PREPARES = 3


@dataclass(frozen=True)
class PreparedBatch:
    """A batch ready to publish: clean trips, candidate facts, and pending full-table overwrites."""

    clean: DataFrame
    candidates: DataFrame
    drafts: Mapping[TableSpec, PendingWrite] = field(default_factory=dict)
    known_empty: bool = False


@dataclass(frozen=True)
class Delivery:
    """Input to one audited load attempt: its audit log fields and a callable that prepares the batch."""

    year: int | None
    month: int | None
    file_name: str
    prepare: Callable[[], PreparedBatch]

    @classmethod
    def named(cls, file_name: str, prepare: Callable[[], PreparedBatch]) -> "Delivery":
        """Create a delivery with the year and month parsed from its file name."""
        return cls(*period_of_file(file_name), file_name, prepare)


@dataclass(frozen=True)
class LoadResult:
    """Outcome of an audited load. ``refused`` means the file itself was rejected, so the failure is not retryable."""

    load_id: int
    status: str
    facts_added: int = 0
    minutes_added: int = 0
    error: str | None = None
    refused: bool = False


def stage_files(
    warehouse: Warehouse,
    paths_by_name: Mapping[str, str],
    max_errors: int = MAX_MALFORMED_LINES,
) -> DataFrame:
    """Overwrite the stage table with the given trip files, skipping rejected files."""
    return warehouse.table(STAGE).replace(
        read_trip_files(warehouse.spark, paths_by_name, max_errors, skip_refused=True)
    )


def write_silver(warehouse: Warehouse, staged: DataFrame, year: int) -> DataFrame:
    """Overwrite the silver table with the valid staged trips for ``year`` and return it, read back from storage."""
    return warehouse.table(SILVER).replace(clean_trips(staged, year))


def prepare_clean(warehouse: Warehouse, clean: DataFrame) -> PreparedBatch:
    """Prepare clean trips as a single batch, deduplicating across all its source files."""
    require_lookups(warehouse)
    return PreparedBatch(
        clean,
        build_candidate_facts(
            clean, build_star_for_loading(warehouse), sift=is_large_batch(clean)
        ),
    )


def prepare_staged(warehouse: Warehouse, staged: DataFrame, year: int) -> PreparedBatch:
    """Prepare staged rows with a pending silver write, so that publishing requires no text parsing."""
    silver_write = warehouse.table(SILVER).draft(
        clean_trips(staged, year), totals=[F.expr("count(*) AS rows")]
    )
    batch = prepare_clean(warehouse, silver_write.rows)
    return replace(
        batch,
        drafts={SILVER: silver_write},
        known_empty=not silver_write.totals["rows"],
    )


def prepare_file(
    warehouse: Warehouse, path: str, name: str, year: int
) -> PreparedBatch:
    """Prepare a trip file with pending stage and silver writes. Raise if it is missing or rejected as malformed."""
    stage_write = warehouse.table(STAGE).draft(
        read_trips_csv(warehouse.spark, path, name)
    )
    batch = prepare_staged(warehouse, stage_write.rows, year)
    return replace(batch, drafts={STAGE: stage_write, **batch.drafts})


def publish_batch(
    warehouse: Warehouse, batch: PreparedBatch, load_id: int | None = None
) -> AppendResult:
    """Commit a batch's pending writes, then append its new minutes and facts to the star schema."""
    for spec, pending in batch.drafts.items():
        warehouse.table(spec).replace(pending)
    if batch.known_empty:
        return AppendResult(
            warehouse.read(FACTS).select(*FACTS.columns).limit(0),
            facts_added=0,
            minutes_added=0,
        )
    return append_to_star(warehouse, batch.clean, batch.candidates, load_id)


def load_clean(warehouse: Warehouse, clean: DataFrame) -> AppendResult:
    """Append clean trips to the star schema as a single batch, without an audit trail."""
    return publish_batch(warehouse, prepare_clean(warehouse, clean))


def load_audited(warehouse: Warehouse, delivery: Delivery) -> LoadResult:
    """Load a delivery as one audited attempt. Failures are logged and returned rather than raised."""
    attempt = begin_load(warehouse, delivery.year, delivery.month, delivery.file_name)
    try:
        result = publish_batch(warehouse, delivery.prepare(), attempt.load_id)
    except Exception as error:
        message = f"{type(error).__name__}: {error}"
        logger.warning(
            "load %d of %s failed: %s", attempt.load_id, delivery.file_name, message
        )
        fail_load(warehouse, attempt, message)
        return LoadResult(
            attempt.load_id,
            FAILED,
            error=message,
            refused=isinstance(error, RefusedFileError),
        )
    complete_load(warehouse, attempt, get_fact_totals(warehouse).rows)
    return LoadResult(
        attempt.load_id, SUCCESS, result.facts_added, result.minutes_added
    )


def load_in_order(
    warehouse: Warehouse, deliveries: Sequence[Delivery], continue_on_error: bool = True
) -> list[LoadResult]:
    """Load deliveries in order while preparing later ones in the background. Duplicate trips keep the earliest version.

    If ``continue_on_error`` is false, stop at the first failure other than a rejected file.
    """
    results = []
    prepare_tasks = [delivery.prepare for delivery in deliveries]
    with in_background(
        warehouse.spark, prepare_tasks, MAX_CONCURRENT_PREPARES
    ) as futures:
        for delivery, future in zip(deliveries, futures):
            results.append(
                load_audited(warehouse, replace(delivery, prepare=future.result))
            )
            if results[-1].error and not (continue_on_error or results[-1].refused):
                break
    return results


def load_month(
    warehouse: Warehouse, year: int, month: int, file_path: str, file_name: str
) -> LoadResult:
    """Load one trip file with an audit trail, without updating zones or the summary.

    ``month`` is only used in the audit log: late-arriving trips from any month of ``year`` are also loaded.
    """
    return load_audited(
        warehouse, _file_delivery(warehouse, year, month, file_path, file_name)
    )


def load_year(
    warehouse: Warehouse, folder: str, year: int, months: Iterable[int] = range(1, 13)
) -> list[LoadResult]:
    """Load a folder's monthly files in order, each as an audited attempt, continuing after failures."""
    monthly_files = [(month, trip_file_name(year, month)) for month in months]
    deliveries = [
        _file_delivery(warehouse, year, month, f"{folder}/{name}", name)
        for month, name in monthly_files
    ]
    return load_in_order(warehouse, deliveries)


def load_files(
    warehouse: Warehouse, trip_files: Mapping[str, str], zone_file: str, year: int
) -> DataFrame:
    """Load zones and trip files as one unaudited batch, then rebuild and return the summary.

    Trip files with too many malformed lines are skipped. A missing trip file or a rejected zone file raises.
    """
    _, clean = run_concurrently(
        warehouse.spark,
        lambda: load_zones(warehouse, zone_file),
        lambda: write_silver(warehouse, stage_files(warehouse, trip_files), year),
    )
    load_clean(warehouse, clean)
    return refresh_summary(warehouse)


def report_loads(warehouse: Warehouse, results: Sequence[LoadResult]) -> DataFrame:
    """Return the latest audit log row for each given load, with its ``facts_added`` and ``minutes_added`` counts."""
    load_ids = [result.load_id for result in results]
    report = get_latest_load_events(
        warehouse.read(LOAD_LOG).filter(F.col("load_id").isin(load_ids))
    )
    for metric in ("facts_added", "minutes_added"):
        counts_by_load_id = F.map_from_arrays(
            F.lit(load_ids), F.lit([getattr(result, metric) for result in results])
        )
        report = report.withColumn(
            metric, counts_by_load_id.cast("map<bigint, bigint>")[F.col("load_id")]
        )
    return report


def _file_delivery(
    warehouse: Warehouse, year: int, month: int, path: str, name: str
) -> Delivery:
    return Delivery(
        year, month, name, partial(prepare_file, warehouse, path, name, year)
    )
