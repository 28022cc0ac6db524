"""Test exactly-once recovery of each stream by injecting a failure right after it publishes to a table."""

from datetime import datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from meterhouse.operators.load_log import get_latest_load_events
from meterhouse.plans.maintenance import compact_small_files
from meterhouse.schemas import LOAD_LOG, STAGE
from meterhouse.sources.table import StoredTable
from meterhouse.streaming import monitoring
from tests.builders import column, write_table


@pytest.fixture
def inbox(tmp_path):
    return str(tmp_path / "inbox")


@pytest.fixture
def deliver(tmp_path):
    file_counter = count()
    return lambda *rows, spec=STAGE: write_table(
        tmp_path / "inbox" / f"{next(file_counter)}.parquet", spec, rows
    )


@pytest.fixture
def crash_and_resume(monkeypatch):
    def run(start_query, crash_table_name: str):
        original_publish = StoredTable._publish

        def publish_and_crash(table, *args, **kwargs):
            original_publish(table, *args, **kwargs)
            if table.spec.name == crash_table_name:
                raise RuntimeError("made-up failure")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="made-up failure"
        ):
            patch.setattr(StoredTable, "_publish", publish_and_crash)
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def get_load_attempts(warehouse) -> list[tuple]:
    latest_events_df = get_latest_load_events(warehouse.read(LOAD_LOG)).orderBy(
        "load_id"
    )
    return [(row.load_month, row.load_status) for row in latest_events_df.collect()]


def make_load_event(load_id: int, status: str, hour: int) -> tuple:
    return (load_id, 2025, 1, status, 0, datetime(2025, 3, 9, hour), "a.csv", None)


def test_load_durations_handle_out_of_order_events(
    warehouse, inbox, deliver, crash_and_resume
):
    deliver(
        make_load_event(1, "SUCCESS", 4),
        make_load_event(2, "RUNNING", 1),
        make_load_event(3, "success", 1),
        spec=LOAD_LOG,
    )
    monitoring.start_load_durations(warehouse, inbox).awaitTermination()
    deliver(
        make_load_event(1, "RUNNING", 1), make_load_event(1, "FAILED", 4), spec=LOAD_LOG
    )
    crash_and_resume(
        lambda: monitoring.start_load_durations(warehouse, inbox),
        monitoring.LOAD_DURATIONS.name,
    )

    rows = warehouse.read(monitoring.LOAD_DURATIONS).orderBy("load_id").collect()
    assert [(row.outcome, row.duration_seconds) for row in rows] == [
        ("FAILED", 3 * 3600),
        ("RUNNING", None),
    ]
