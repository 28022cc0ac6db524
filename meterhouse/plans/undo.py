"""Roll back a single audited load, using the load id recorded on every fact."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterhouse.errors import WarehouseError
from meterhouse.functions.keys import pickup_month
from meterhouse.operators.cleaning import clean_trips
from meterhouse.operators.facts import (
    VALUE_COLUMNS,
    assign_trip_ids,
    build_candidate_facts_by_file,
)
from meterhouse.operators.joins import measure
from meterhouse.operators.load_log import get_latest_load_events
from meterhouse.plans.audit import UNDONE, Attempt, fail_load, standing_loads
from meterhouse.plans.gold import (
    collect_distinct_months,
    get_fact_totals,
    validate_facts,
    find_matching_staged_rows,
    estimate_write_tasks,
)
from meterhouse.plans.setup import build_star_for_loading
from meterhouse.schemas import FACTS, LOAD_LOG
from meterhouse.session import materialize
from meterhouse.sources.warehouse import Warehouse


def roll_back_load(
    warehouse: Warehouse, load_id: int, staged: DataFrame, year: int
) -> DataFrame:
    """Rewrite the facts as if this load had never run, and return the action taken for each fact it wrote.

    ``staged`` holds the staged rows of subsequently loaded files. A trip that a later load would have inserted is
    ``replaced`` by the earliest such version, with a new trip id; all others are ``deleted``. Only the affected pickup
    month partitions are rewritten, atomically. The attempt is then marked as failed, so its month is due for a reload.
    """
    last_event = get_latest_load_events(
        warehouse.read(LOAD_LOG).filter(F.col("load_id") == load_id)
    ).first()
    if last_event is None:
        raise WarehouseError(f"the audit log has no load {load_id}")
    attempt = Attempt(
        load_id,
        last_event.load_year,
        last_event.load_month,
        last_event.source_file_name,
    )

    table = warehouse.table(FACTS)
    is_target_load = F.col("load_id").eqNullSafe(load_id)
    removed = measure(table.read().filter(is_target_load))
    subsequent_loads = measure(_find_subsequent_loads(warehouse, attempt))
    redelivered = clean_trips(
        find_matching_staged_rows(
            staged.join(subsequent_loads.side(), "source_file"), removed.rows
        ),
        year,
    )
    # Materialize first, or determining the range partition bounds for the write would recompute these rows.
    replacements = materialize(
        build_candidate_facts_by_file(
            redelivered, build_star_for_loading(warehouse), file="load_id"
        )
    )
    pending = table.draft(
        assign_trip_ids(
            replacements,
            get_fact_totals(warehouse).last_trip_id,
            estimate_write_tasks(removed.rows),
        )
    )
    validate_facts(warehouse, pending.rows)

    if months := collect_distinct_months(removed.rows, pickup_month()):
        table.replace_partitions(
            months, table.read_partitions(months).filter(~is_target_load), pending
        )
    if last_event.error_message != UNDONE:
        fail_load(warehouse, attempt, UNDONE)

    replaced = pending.rows.join(subsequent_loads.side(), "load_id").withColumn(
        "undo_action", F.lit("replaced")
    )
    deleted = removed.rows.join(pending.rows, "trip_key", "left_anti").withColumn(
        "undo_action", F.lit("deleted")
    )
    report = replaced.unionByName(deleted, allowMissingColumns=True)
    return report.selectExpr(
        "undo_action", "source_file AS replacement_file", "trip_key", *VALUE_COLUMNS
    )


def _find_subsequent_loads(warehouse: Warehouse, attempt: Attempt) -> DataFrame:
    """Return each ``source_file`` loaded after ``attempt``, except its own, with the earliest subsequent ``load_id``."""
    loads = standing_loads(warehouse).selectExpr(
        "source_file_name AS source_file", "load_id"
    )
    subsequent_loads = loads.filter(
        (F.col("load_id") > attempt.load_id)
        & ~F.col("source_file").eqNullSafe(attempt.file_name)
    )
    return subsequent_loads.groupBy("source_file").agg(
        F.min("load_id").alias("load_id")
    )
