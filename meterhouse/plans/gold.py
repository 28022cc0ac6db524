"""Load a batch into the star schema: the minute dimension first, then the fact table."""

from dataclasses import asdict, dataclass
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.keys import key_month, trip_key
from meterhouse.operators.constraints import (
    find_fact_violations,
    may_have_violations,
    require_no_violations,
)
from meterhouse.operators.facts import (
    assign_trip_ids,
    filter_new_trips,
    estimate_pickup_bounds,
)
from meterhouse.operators.joins import (
    get_broadcast_limit,
    measure,
    materialize_join_side,
    get_source_size_bytes,
)
from meterhouse.operators.minutes import filter_new_minutes, extract_distinct_minutes
from meterhouse.plans.setup import build_star_for_loading
from meterhouse.schemas import FACTS, MINUTES
from meterhouse.session import (
    limit_codegen_method_size,
    run_concurrently,
    unsorted_writes,
)
from meterhouse.sources.table import PendingWrite, StoredTable
from meterhouse.sources.warehouse import Warehouse

_BYTES_PER_BROADCAST_HASH = 16

# Input bytes per fact write task. The larger size is the target, unless it would leave cores idle.
_MIN_BYTES_PER_TASK = 2**20
_BYTES_PER_TASK = 2**27

# Minimum size ratios at which extra batch scans and a broadcast are cheaper than shuffling the table's keys.
_TABLE_TO_BATCH_RATIO = 4
_TABLE_TO_BROADCAST_RATIO = 100

# At or above this size, extra scans of a batch's keys are cheaper than sorting and shuffling all its rows.
_LARGE_BATCH_BYTES = 2**24
# A broadcast also avoids shuffling a large batch's own keys, which pays off from this size ratio upward.
_BATCH_TO_BROADCAST_RATIO = 16


@dataclass(frozen=True)
class FactTotals:
    rows: int
    last_trip_id: int


@dataclass(frozen=True)
class AppendResult:
    """Result of appending a batch to the star schema. ``facts`` holds the new facts, read back from storage."""

    facts: DataFrame
    facts_added: int
    minutes_added: int


def get_fact_totals(warehouse: Warehouse) -> FactTotals:
    """Return the fact row count and max trip id. Appends save both as table metadata, so a scan is rarely needed."""
    table = warehouse.table(FACTS)
    metadata = table.notes
    return FactTotals(
        **(metadata or table.read().agg(*_fact_total_aggregates()).first().asDict())
    )


def collect_distinct_months(df: DataFrame, month: Column) -> list[int | None]:
    """Collect the distinct values of ``month``, for selecting partitions."""
    return [value for (value,) in df.select(month).distinct().collect()]


def is_large_batch(batch: DataFrame) -> bool:
    """Return whether a batch is large enough to find duplicate and existing keys first and avoid a full shuffle."""
    return get_source_size_bytes(batch) >= _LARGE_BATCH_BYTES


def prefilter_stored_rows(table: StoredTable, batch: DataFrame) -> DataFrame:
    """Return the stored rows that may match the batch's trip keys.

    Pruning costs two extra scans of the batch, so it is skipped unless the table is much larger than the batch.
    """
    stored = table.read()
    broadcast_limit = get_broadcast_limit(batch.sparkSession)
    if get_source_size_bytes(stored) <= max(
        broadcast_limit, get_source_size_bytes(batch) * _TABLE_TO_BATCH_RATIO
    ):
        return stored
    return prune_by_batch_keys(table, batch, _max_broadcast_hashes(stored))


def prune_by_batch_keys(
    table: StoredTable, batch: DataFrame, max_hashes: int
) -> DataFrame:
    """Prune stored rows that cannot match the batch's trip keys, to avoid shuffling the full table on each load.

    Key month partitions absent from the batch are skipped. Most others have only a few late-arriving trips in the
    batch, so their key hashes (at most ``max_hashes`` in total) are broadcast to filter stored rows during the scan.
    """
    full_months, filtered_months, hashes = _build_key_filter(batch, max_hashes)
    month = F.col("key_month")
    return _apply_key_filter(
        table.read_filed(month.isin(full_months + filtered_months)),
        month.isin(full_months),
        hashes,
    ).drop(*table.spec.partitions)


def find_matching_staged_rows(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the untyped staged rows whose trip key appears in ``facts``.

    Rows are pruned during the scan, as in :func:`prune_by_batch_keys`, so only the months with the most facts
    are shuffled in full.
    """
    full_months, _, hashes = _build_key_filter(facts, _max_broadcast_hashes(staged))
    pruned = _apply_key_filter(
        staged.withColumn("trip_key", trip_key()), key_month().isin(full_months), hashes
    )
    return pruned.join(facts.select("trip_key").distinct(), "trip_key").select(
        staged.columns
    )


def append_minutes(warehouse: Warehouse, clean: DataFrame) -> DataFrame:
    """Append missing pickup and dropoff minutes to the minute dimension and return the new rows."""
    return _append_minutes(warehouse, clean).rows


def estimate_write_tasks(batch: DataFrame) -> int:
    """Estimate the number of fact write tasks from the batch's file size, capped at the shuffle partition count."""
    spark = batch.sparkSession
    size_bytes = get_source_size_bytes(batch)
    usable_cores = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    return min(
        max(ceil(size_bytes / _BYTES_PER_TASK), usable_cores, 1),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def validate_facts(warehouse: Warehouse, facts: DataFrame) -> None:
    """Raise if the facts violate a key or foreign key constraint. Large batches get a hash-based precheck."""
    star = build_star_for_loading(warehouse)
    if not is_large_batch(facts) or may_have_violations(facts, star):
        require_no_violations(find_fact_violations(facts, star), "the facts")


def append_to_star(
    warehouse: Warehouse,
    clean: DataFrame,
    candidates: DataFrame,
    load_id: int | None = None,
) -> AppendResult:
    """Append a clean batch's new minutes, then the candidate facts whose trip key is not yet stored.

    The fact files are written concurrently with the minutes, but validated and committed only afterwards. A crash
    leaves at worst some unreferenced minutes, and retrying the batch completes the load.
    """
    table = warehouse.table(FACTS)
    totals_before = get_fact_totals(warehouse)

    def write_pending_facts() -> PendingWrite:
        num_tasks = estimate_write_tasks(clean)
        stored_keys, pickup_bounds = run_concurrently(
            warehouse.spark,
            lambda: _read_stored_keys(table, clean),
            lambda: (
                estimate_pickup_bounds(clean, num_tasks)
                if is_large_batch(clean)
                else ()
            ),
        )
        new_facts = assign_trip_ids(
            filter_new_trips(candidates, stored_keys),
            totals_before.last_trip_id,
            num_tasks,
            pickup_bounds,
        )
        with limit_codegen_method_size(new_facts.sparkSession), unsorted_writes(
            new_facts.sparkSession
        ):
            return table.draft(
                new_facts.withColumn("load_id", F.lit(load_id)),
                totals=_fact_total_aggregates(),
            )

    minutes_write, facts_write = run_concurrently(
        warehouse.spark, lambda: _append_minutes(warehouse, clean), write_pending_facts
    )
    added = FactTotals(**facts_write.totals)
    if added.rows:
        validate_facts(warehouse, facts_write.rows)
        totals_after = FactTotals(
            totals_before.rows + added.rows,
            max(totals_before.last_trip_id, added.last_trip_id),
        )
        table.append(facts_write, notes=asdict(totals_after))
    return AppendResult(
        facts_write.rows.drop(*FACTS.bookkeeping),
        added.rows,
        minutes_write.totals["rows"],
    )


def _max_broadcast_hashes(df: DataFrame, batch_bytes: int = 0) -> int:
    """Return the maximum number of key hashes worth broadcasting to filter ``df``."""
    budget_bytes = max(
        get_source_size_bytes(df) // _TABLE_TO_BROADCAST_RATIO,
        batch_bytes // _BATCH_TO_BROADCAST_RATIO,
    )
    return (
        min(get_broadcast_limit(df.sparkSession), budget_bytes)
        // _BYTES_PER_BROADCAST_HASH
    )


def _build_key_filter(
    batch: DataFrame, max_hashes: int
) -> tuple[list[int], list[int], DataFrame]:
    """Return the key months to read in full, those to filter by hash, and the ``wanted`` hashes for the latter."""
    month_counts = sorted(
        batch.groupBy(key_month()).count().collect(), key=lambda row: row["count"]
    )
    split_index = sum(
        running_total <= max_hashes
        for running_total in accumulate(row["count"] for row in month_counts)
    )
    months = [month for month, _ in month_counts]
    filtered_months = months[:split_index]
    full_months = months[split_index:]
    return (
        full_months,
        filtered_months,
        batch.filter(key_month().isin(filtered_months)).select(
            F.xxhash64("trip_key").alias("wanted")
        ),
    )


def _apply_key_filter(
    df: DataFrame, in_full_month: Column, hashes: DataFrame
) -> DataFrame:
    """Keep rows that satisfy ``in_full_month`` or match a ``wanted`` hash, using a single scan."""
    joined = df.join(
        F.broadcast(hashes.distinct()), F.expr("xxhash64(trip_key) = wanted"), "left"
    )
    return joined.filter(F.col("wanted").isNotNull() | in_full_month).drop("wanted")


def _read_stored_keys(table: StoredTable, batch: DataFrame) -> DataFrame:
    """Read the stored keys to deduplicate a batch against. For a large batch, prune them to allow a broadcast.

    A new month overlaps few stored keys beyond those of its late-arriving trips. The batch's hashes are shuffled
    only when many stored keys remain.
    """
    if not is_large_batch(batch):
        return prefilter_stored_rows(table, batch).select("trip_key")
    stored = table.read()
    if is_large_batch(stored):
        stored = prune_by_batch_keys(
            table, batch, _max_broadcast_hashes(stored, get_source_size_bytes(batch))
        )
    keys = measure(stored.select("trip_key"))
    if keys.is_small:
        return keys.side()
    # Spark underestimates the size of a single column and would broadcast millions of hashes without the hint.
    hashes = (
        batch.select(F.xxhash64("trip_key").alias("offered")).distinct().hint("merge")
    )
    # Use an inner join: a semi join would be pushed below the pruning step and shuffle all stored keys.
    return materialize_join_side(
        keys.rows.join(hashes, F.expr("xxhash64(trip_key) = offered")).select(
            "trip_key"
        )
    )


def _append_minutes(warehouse: Warehouse, clean: DataFrame) -> PendingWrite:
    table = warehouse.table(MINUTES)
    new_minutes = filter_new_minutes(extract_distinct_minutes(clean), table.read())
    pending = table.draft(
        new_minutes, order=[MINUTES.key], totals=[F.expr("count(*) AS rows")]
    )
    if pending.totals["rows"]:
        table.append(pending)
    return pending


def _fact_total_aggregates() -> list[Column]:
    return [
        F.expr("count(*) AS rows"),
        F.expr("coalesce(max(trip_id), 0) AS last_trip_id"),
    ]
