"""Fact table maintenance jobs. Each rewrites only the affected pickup month partitions and commits atomically."""

from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.errors import ConstraintError
from meterhouse.functions.keys import key_month, pickup_month
from meterhouse.functions.measures import decimal_sum
from meterhouse.operators.constraints import find_key_violations, require_no_violations
from meterhouse.operators.facts import (
    MINUTE_ID_COLUMNS,
    VALUE_COLUMNS,
    assign_trip_ids,
    build_candidate_facts,
    build_candidate_facts_by_file,
    detect_fact_changes,
    plan_key_repairs,
    plan_minute_id_repairs,
)
from meterhouse.operators.joins import (
    broadcast_if_small,
    measure,
    materialize_join_side,
)
from meterhouse.operators.minutes import find_missing_minutes
from meterhouse.plans.gold import (
    append_minutes,
    collect_distinct_months,
    get_fact_totals,
    validate_facts,
    prefilter_stored_rows,
    estimate_write_tasks,
)
from meterhouse.plans.loading import load_clean
from meterhouse.plans.setup import require_lookups, build_star_for_loading
from meterhouse.schemas import BIGINT, FACTS, MINUTES, ZONES, TableSpec
from meterhouse.session import checkpoint, materialize
from meterhouse.sources.table import StoredTable, in_months
from meterhouse.sources.warehouse import Warehouse

# At roughly 50 bytes per row, this produces files of about 200 MB.
FACTS_PER_FILE = 4_000_000
# Lower bound on the target rows per file when full-size files would leave cores idle.
_LEAST_FACTS_PER_FILE = 1_000_000
# Each task sorts its file in memory, where a row takes about six times its size on disk.
SORT_BYTES_PER_TASK = 2**28
# Sort memory per row, excluding the trip key string: one 8-byte word per column, plus six for the header and pointers.
_SORT_BYTES_PER_FACT = 8 * (len(FACTS.schema) + len(FACTS.partitions) + 6)

ZONES_PENDING_RECOVERY = TableSpec(
    "control", "zones_awaiting_trips", {ZONES.key: BIGINT}
)


def apply_corrections(warehouse: Warehouse, clean: DataFrame) -> DataFrame:
    """Upsert redelivered trips using the version from the latest file, and return the inserted and updated rows.

    Updated facts keep their trip ids. No rows are deleted.
    """
    require_lookups(warehouse)
    table = warehouse.table(FACTS)
    last_trip_id = get_fact_totals(warehouse).last_trip_id
    append_minutes(warehouse, clean)

    stored = prefilter_stored_rows(table, clean)
    latest = build_candidate_facts_by_file(
        clean, build_star_for_loading(warehouse), latest_wins=True
    )
    changes = assign_trip_ids(
        detect_fact_changes(latest, stored), last_trip_id, estimate_write_tasks(clean)
    )
    pending = table.draft(
        changes.withColumn("trip_id", F.coalesce("stored_trip_id", "trip_id"))
    )
    validate_facts(warehouse, pending.rows)

    is_update = F.col("trip_id") <= last_trip_id
    updated_ids = materialize_join_side(
        pending.rows.filter(is_update).select("trip_id")
    )
    months = collect_distinct_months(
        stored.join(updated_ids, "trip_id", "left_semi"), pickup_month()
    )
    unchanged = table.read_partitions(months).join(updated_ids, "trip_id", "left_anti")
    table.replace_partitions(months, unchanged, pending)
    return pending.rows.select(
        F.when(is_update, "updated").otherwise("inserted").alias("merge_action"),
        F.when(is_update, F.col("trip_id")).alias("stored_trip_id"),
        "trip_key",
        *VALUE_COLUMNS,
    )


def repair_keys(warehouse: Warehouse) -> DataFrame:
    """Normalize the two trip key formats, delete the resulting duplicates, and return the repairs applied."""
    table = warehouse.table(FACTS)
    repairs = materialize(plan_key_repairs(table.read()))
    months = collect_distinct_months(repairs, F.col("pickup_month"))
    actions = broadcast_if_small(
        repairs.select("trip_id", "repaired_key", "repair_action")
    )
    pending = table.draft(
        table.read_partitions(months)
        .join(actions, "trip_id", "left")
        .filter(~F.col("repair_action").eqNullSafe("deleted"))
        .withColumn("trip_key", F.coalesce("repaired_key", "trip_key"))
    )
    facts_after_repair = table.read(~in_months(months)).unionByName(pending.rows)
    require_no_violations(
        find_key_violations(facts_after_repair, "trip_key"), "the repaired facts"
    )
    table.replace_partitions(months, pending)
    return repairs.drop("pickup_month")


def repair_minute_ids(warehouse: Warehouse) -> DataFrame:
    """Recompute null or invalid minute ids from the timestamps in the trip key, and return the old and new ids.

    Missing minutes are added to the dimension first. Repaired facts move to the correct pickup month partition.
    """
    fact_table = warehouse.table(FACTS)
    minute_table = warehouse.table(MINUTES)
    repairs = plan_minute_id_repairs(fact_table.read())
    minute_table.append(find_missing_minutes(repairs, minute_table.read()))
    months = collect_distinct_months(
        repairs.selectExpr("old_pickup_datetime_id AS pickup_datetime_id"),
        pickup_month(),
    )
    new_ids = broadcast_if_small(
        repairs.select("trip_id", F.struct(*MINUTE_ID_COLUMNS).alias("new"))
    )
    facts = fact_table.read_partitions(months).join(new_ids, "trip_id", "left")
    fact_table.replace_partitions(
        months,
        facts.withColumns(
            {name: F.coalesce(f"new.{name}", name) for name in MINUTE_ID_COLUMNS}
        ),
    )
    return repairs


def restate_months(warehouse: Warehouse, clean: DataFrame) -> DataFrame:
    """Overwrite each pickup month with facts in a reissued delivery; return before and after totals for all months.

    Facts are partitioned by the month of their pickup minute id. If a rebuilt trip is stored in another month because
    that id is wrong, the old row is deleted to avoid a duplicate key.
    """
    require_lookups(warehouse)
    table = warehouse.table(FACTS)
    facts_before = table.read()
    append_minutes(warehouse, clean)
    rebuilt = build_candidate_facts(clean, build_star_for_loading(warehouse))
    pending = table.draft(
        assign_trip_ids(
            rebuilt,
            get_fact_totals(warehouse).last_trip_id,
            estimate_write_tasks(clean),
        )
    )
    validate_facts(warehouse, pending.rows)
    months = collect_distinct_months(pending.rows, pickup_month())

    other_month_facts = table.read(
        ~in_months(months)
        & F.col("key_month").isin(collect_distinct_months(pending.rows, key_month()))
    )
    misplaced = measure(
        other_month_facts.join(pending.rows, "trip_key", "left_semi").select(
            "trip_id", "pickup_datetime_id"
        )
    )
    cleanup_months = collect_distinct_months(misplaced.rows, pickup_month())
    remaining = table.read_partitions(cleanup_months).join(
        misplaced.side("trip_id"), "trip_id", "left_anti"
    )
    table.replace_partitions([*months, *cleanup_months], pending, remaining)

    is_after = F.col("after")
    amount = F.col("total_amount")
    return (
        facts_before.withColumn("after", F.lit(False))
        .unionByName(table.read().withColumn("after", F.lit(True)))
        .withColumn("pickup_month", pickup_month())
        .groupBy("pickup_month", in_months(months).alias("replaced"))
        .agg(
            F.count_if(~is_after).alias("rows_before"),
            F.count_if(is_after).alias("rows_after"),
            decimal_sum(F.when(~is_after, amount)).alias("revenue_before"),
            decimal_sum(F.when(is_after, amount)).alias("revenue_after"),
        )
    )


def compact_facts(
    warehouse: Warehouse,
    facts_per_file: int = FACTS_PER_FILE,
    sort_bytes: int = SORT_BYTES_PER_TASK,
) -> DataFrame:
    """Compact the facts into evenly sized files sorted by pickup time, and return control totals per month.

    Large months are split into multiple files, each sorted and written by one task. A task is limited to roughly
    ``facts_per_file`` rows and ``sort_bytes`` of memory, and gets fewer rows if cores would otherwise be idle. The new
    files are committed only if every control total matches the source, including a checksum of all values.
    """
    table = warehouse.table(FACTS)
    facts = table.read()
    expected = checkpoint(_control_totals(facts).drop("file_count"))
    month_stats = expected.select("pickup_month", "trips", "sort_bytes").collect()
    rows_per_core = ceil(
        sum(row.trips for row in month_stats)
        / warehouse.spark.sparkContext.defaultParallelism
    )
    target_rows = min(facts_per_file, max(rows_per_core, _LEAST_FACTS_PER_FILE))
    files_per_month = {
        month: ceil(max(trips / target_rows, size_bytes / sort_bytes))
        for month, trips, size_bytes in month_stats
    }
    pending = table.draft(
        _one_task_per_file(facts, files_per_month), order=["pickup_datetime_id"]
    )
    actual = checkpoint(_control_totals(pending.rows))
    mismatches = (
        actual.drop("file_count")
        .union(expected)
        .groupBy(*expected.columns)
        .count()
        .filter("count = 1")
    )
    if not mismatches.isEmpty():
        raise ConstraintError(
            "the compacted facts do not match their source, which stays in use"
        )
    table.replace(pending)
    return actual.drop("checksum", "sort_bytes")


def compact_small_files(table: StoredTable) -> None:
    """Compact a table that gains small files with each load or micro-batch, such as the minute dimension or audit log."""
    if table.was_written:
        table.replace(
            table.draft(table.gathered(table.read()), order=[table.spec.key]),
            table.notes,
        )


def backfill_minutes(warehouse: Warehouse) -> DataFrame:
    """Append and return the missing minutes referenced by stored facts. Refresh the summary to include those facts."""
    table = warehouse.table(MINUTES)
    missing = checkpoint(find_missing_minutes(warehouse.read(FACTS), table.read()))
    table.append(missing)
    return missing


def recover_zone_trips(
    warehouse: Warehouse, zone_updates: DataFrame, clean: DataFrame
) -> DataFrame:
    """Upsert a new zone edition, then load and return the trips that depend on its new zones.

    Incoming labels overwrite stored ones, and zones absent from the edition are retained. New zone ids are saved in
    a control table until their trips are loaded, so a rerun after a crash can still identify them.
    """
    zone_table = warehouse.table(ZONES)
    recovery_table = warehouse.table(ZONES_PENDING_RECOVERY)
    stored = zone_table.read()
    merged = stored.join(zone_updates, ZONES.key, "left_anti").unionByName(zone_updates)
    require_no_violations(find_key_violations(merged, ZONES.key), "the merged zones")
    added_ids = zone_updates.join(stored, ZONES.key, "left_anti").select(ZONES.key)
    recovery_ids = recovery_table.replace(
        recovery_table.read().union(added_ids).distinct()
    )
    zone_table.replace(merged)

    # Both zone ids are part of the trip key, so filtering first does not change the deduplication result.
    joined = clean
    for prefix in ("pickup", "dropoff"):
        zone_lookup = broadcast_if_small(recovery_ids.toDF(f"new_{prefix}"))
        joined = joined.join(
            zone_lookup, F.expr(f"{prefix}_location_id = new_{prefix}"), "left"
        )
    new_zone_trips = joined.filter(
        "coalesce(new_pickup, new_dropoff) IS NOT NULL"
    ).select(clean.columns)
    recovered = load_clean(warehouse, materialize(new_zone_trips)).facts
    recovery_table.create(reset=True)
    return recovered


def _one_task_per_file(
    facts: DataFrame, files_per_month: dict[int | None, int]
) -> DataFrame:
    """Assign each month a contiguous range of partitions, one per file, and distribute its facts by trip id hash."""
    file_counts = list(files_per_month.values())
    partition_offsets = [0, *accumulate(file_counts)][:-1]
    # Look up months as strings because map keys cannot be null.
    map_keys = F.lit([str(month) for month in files_per_month])
    lookup_key = F.coalesce(pickup_month().cast("string"), F.lit(str(None)))

    def lookup_by_month(values: list[int]) -> Column:
        return F.map_from_arrays(map_keys, F.lit(values)).cast("map<string, int>")[
            lookup_key
        ]

    return facts.repartitionById(
        sum(file_counts) or 1,
        lookup_by_month(partition_offsets)
        + F.pmod(F.hash("trip_id"), lookup_by_month(file_counts)),
    )


def _control_totals(facts: DataFrame) -> DataFrame:
    file_totals = (
        facts.withColumn("file", F.input_file_name())
        .groupBy(pickup_month().alias("pickup_month"), "file")
        .agg(
            F.count("*").alias("trips"),
            F.min("trip_id").alias("min_trip_id"),
            F.max("trip_id").alias("max_trip_id"),
            decimal_sum("total_amount").alias("total_revenue"),
            decimal_sum("trip_distance").alias("total_distance"),
            F.bit_xor(F.xxhash64(*FACTS.columns)).alias("checksum"),
            F.sum(
                F.ifnull(F.octet_length("trip_key"), F.lit(0)) + _SORT_BYTES_PER_FACT
            ).alias("sort_bytes"),
        )
    )
    return file_totals.groupBy("pickup_month").agg(
        F.sum("trips").alias("trips"),
        F.min("min_trip_id").alias("min_trip_id"),
        F.max("max_trip_id").alias("max_trip_id"),
        decimal_sum("total_revenue").alias("total_revenue"),
        decimal_sum("total_distance").alias("total_distance"),
        F.count("*").alias("file_count"),
        F.bit_xor("checksum").alias("checksum"),
        F.sum("sort_bytes").alias("sort_bytes"),
    )
