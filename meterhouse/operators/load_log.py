"""Queries over the audit log, which records a start event and an end event for each load attempt."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.measures import explode_records
from meterhouse.functions.wallclock import seconds_between, wallclock_literal
from meterhouse.operators.dedup import first_per_key
from meterhouse.operators.joins import materialize_join_side
from meterhouse.operators.ordered import with_previous_row, with_running_total
from meterhouse.schemas import FAILED, LOAD_STATUSES, RUNNING, SUCCESS

ABANDONED_LOAD_TIMEOUT = timedelta(hours=24)

_TIE_BREAK_COLUMNS = (
    "load_status",
    "load_year",
    "load_month",
    "rows_loaded",
    "source_file_name",
    "error_message",
)

# (pattern, placeholder) pairs that mask the variable parts of error messages with the same cause.
_MESSAGE_MASKS = (
    (r'"[^"]*"?', "<text>"),
    (r"(?<!\S)\S+\.csv", "<file>"),
    (r"\d+", "<n>"),
)


def has_status(*statuses: str) -> Column:
    """Return whether an event's status exactly matches one of ``statuses``. A null status yields false."""
    return F.coalesce(F.col("load_status").isin(*statuses), F.lit(False))


def _status_timestamp(*statuses: str) -> Column:
    return F.when(has_status(*statuses), F.col("load_date"))


def get_latest_load_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each load attempt, giving precedence to terminal (success or failure) events."""
    order_by = [
        has_status(SUCCESS, FAILED).desc(),
        F.desc("load_date"),
        *map(F.asc_nulls_last, _TIE_BREAK_COLUMNS),
    ]
    return first_per_key(events, ["load_id"], order_by)


def compute_load_durations(events: DataFrame) -> DataFrame:
    """Compute each attempt's start time, end time, outcome and duration.

    Out-of-order and duplicate events do not affect the result, so this is safe for streaming.
    """
    timestamps = (
        events.filter(has_status(*LOAD_STATUSES))
        .groupBy("load_id")
        .agg(
            F.min(_status_timestamp(RUNNING)).alias("started_at"),
            F.max(_status_timestamp(SUCCESS, FAILED)).alias("ended_at"),
            F.max(_status_timestamp(FAILED)).alias("failed_at"),
        )
    )
    ended_at = F.col("ended_at")
    outcome = (
        F.when(ended_at.isNull(), RUNNING)
        .when(ended_at == F.col("failed_at"), FAILED)
        .otherwise(SUCCESS)
    )
    return timestamps.select(
        "load_id",
        "started_at",
        "ended_at",
        outcome.alias("outcome"),
        seconds_between(F.col("started_at"), ended_at).alias("duration_seconds"),
    )


def find_abandoned_loads(
    events: DataFrame, now: datetime | None, timeout: timedelta
) -> DataFrame:
    """Return attempts that started but never ended and whose last event is more than ``timeout`` before ``now``."""
    start_event = F.struct(
        F.col("load_date").alias("started_at"),
        "load_year",
        "load_month",
        "source_file_name",
    )
    attempts = events.groupBy("load_id").agg(
        F.min(F.when(has_status(RUNNING), start_event)).alias("start"),
        F.bool_or(has_status(SUCCESS, FAILED)).alias("ended"),
        F.max("load_date").alias("last_heard"),
    )
    is_timed_out = wallclock_literal(now) - F.col("last_heard") > F.lit(timeout)
    return attempts.filter(
        F.col("start").isNotNull() & ~F.col("ended") & is_timed_out
    ).select("load_id", "start.*")


def reliability_by_month(events: DataFrame) -> DataFrame:
    """Return attempt counts by outcome, the last success time and the latest status for each load month."""
    latest = F.max(F.struct("load_date", "load_id", "load_status"))
    return (
        get_latest_load_events(events)
        .groupBy("load_year", "load_month")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(has_status(SUCCESS)).alias("succeeded"),
            F.count_if(has_status(FAILED)).alias("failed"),
            F.count_if(~has_status(SUCCESS, FAILED)).alias("unresolved"),
            F.max(_status_timestamp(SUCCESS)).alias("last_success"),
            latest["load_id"].alias("latest_load_id"),
            latest["load_status"].alias("latest_status"),
        )
    )


def rows_added_per_load(events: DataFrame) -> DataFrame:
    """Compute the rows added by each successful load from the total fact table row counts recorded in the log."""
    successes = (
        get_latest_load_events(events)
        .filter(has_status(SUCCESS))
        .select("load_id", "load_date", "rows_loaded")
    )
    previous_row_count = F.when(F.col("previous").isNull(), 0).otherwise(
        F.col("previous.rows_loaded")
    )
    return with_previous_row(successes, ["load_date", "load_id"]).select(
        *successes.columns,
        F.col("previous.load_id").alias("previous_load_id"),
        (F.col("rows_loaded") - previous_row_count).alias("rows_added"),
    )


def find_overlapping_loads(
    events: DataFrame, timeout: timedelta = ABANDONED_LOAD_TIMEOUT
) -> DataFrame:
    """Return attempts that started while others were running, with the number already running.

    An attempt with no end event counts as running until ``timeout`` after its last event. A running total over
    starts and ends (a sweep line) avoids a self-join. At equal timestamps, ends sort before starts, and starts
    are ordered by load id.
    """
    last_event_times = events.groupBy("load_id").agg(
        F.max("load_date").alias("last_heard")
    )
    attempts = (
        compute_load_durations(events)
        .filter(F.col("started_at").isNotNull())
        .join(last_event_times, "load_id")
    )
    effective_end = F.coalesce("ended_at", F.col("last_heard") + F.lit(timeout))
    delta = (F.col("started_at") < effective_end).cast("int")
    changes = explode_records(
        {"moment": F.col("started_at"), "is_start": F.lit(True), "change": delta},
        {"moment": effective_end, "is_start": F.lit(False), "change": -delta},
    )
    return (
        with_running_total(
            attempts.select("*", changes), ["moment", "is_start", "load_id"], "change"
        )
        .filter("is_start AND running_total > change")
        .selectExpr(
            "load_id",
            "started_at",
            "ended_at",
            "outcome",
            "running_total - change AS already_running",
        )
    )


def summarize_failure_causes(events: DataFrame) -> DataFrame:
    """Group failed attempts by normalized error message.

    Normalization masks quoted text, file names and numbers, and removes duplicate lines.
    A failure is ``still_open`` if its month has not been loaded successfully since.
    """
    attempts = get_latest_load_events(events).withColumn(
        "month", F.struct("load_year", "load_month")
    )
    last_successes = (
        attempts.filter(has_status(SUCCESS))
        .groupBy("month")
        .agg(F.max("load_date").alias("last_success"))
    )
    cause = F.col("error_message")
    for pattern, placeholder in _MESSAGE_MASKS:
        cause = F.regexp_replace(cause, pattern, placeholder)
    distinct_lines = F.array_distinct(
        F.regexp_extract_all(cause, F.lit(r"\S[^\r\n]*"), 0)
    )
    return (
        attempts.filter(has_status(FAILED))
        .join(materialize_join_side(last_successes), "month", "left")
        .groupBy(F.array_join(distinct_lines, " ").alias("cause"))
        .agg(
            F.count("*").alias("failures"),
            (
                F.count("*") - F.count_if(F.col("last_success") > F.col("load_date"))
            ).alias("still_open"),
            F.min("load_date").alias("first_seen"),
            F.max("load_date").alias("last_seen"),
        )
    )
