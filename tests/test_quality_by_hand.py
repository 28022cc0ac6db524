"""Test each data quality check against hand-computed results on small, deliberately invalid datasets."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from meterhouse.quality import queries
from meterhouse.schemas import LOAD_LOG
from tests.builders import write_snapshot
from tests.comparing import assert_same_rows
from tests.test_reports_by_hand import make_trip, write_trips_snapshot

PICKUP = datetime(2025, 1, 6, 8, 0, 10)
DROPOFF = datetime(2025, 1, 6, 8, 15, 50)
BASE_TRIP_KEY = "2025-01-06 08:00:10|2025-01-06 08:15:50|1|2|1|2.50|17.25"
BILL, MILES = Decimal("17.25"), Decimal("2.5")


def timestamp_at_hour(hour: float) -> datetime:
    return datetime(2025, 3, 1) + timedelta(hours=hour)


def make_load_event(
    load_id: int,
    status: str | None,
    hour: float,
    row_count: int = 0,
    month: int = 1,
    error: str | None = None,
):
    return (
        load_id,
        2025,
        month,
        status,
        row_count,
        timestamp_at_hour(hour),
        "a.csv",
        error,
    )


@pytest.mark.parametrize(
    "lost_months, stray_trips, low_days",
    [([1], 0, 31), ([1, 2], 0, 59), ([1, 2], 1, 59)],
)
def test_flags_every_day_of_missing_months_as_low_volume(
    spark, tmp_path, lost_months, stray_trips, low_days
):
    days = [datetime(2024, 11, 1, 8) + timedelta(days=offset) for offset in range(151)]
    trips = [
        make_trip(day, 5, (1, 2))
        for day in days
        for _ in range(stray_trips if day.month in lost_months else 4)
    ]
    actual = queries.low_volume_days(
        spark, write_trips_snapshot(spark, tmp_path, trips)
    ).collect()
    expected = [
        (date(2025, 1, 1) + timedelta(days=offset), stray_trips, 4.0, stray_trips / 4)
        for offset in range(low_days)
    ]
    assert_same_rows(actual, expected)


def test_running_loads_overlap_until_considered_abandoned(spark, tmp_path):
    start_hours = {1: 10, 2: 10.5, 3: 11, 4: 35, 5: 100, 6: 101}
    events = [
        make_load_event(load_id, "RUNNING", hour)
        for load_id, hour in start_hours.items()
    ]
    events += [
        make_load_event(1, "SUCCESS", 11),
        make_load_event(4, "SUCCESS", 36),
        make_load_event(6, "FAILED", 101),
    ]
    overlaps_df = queries.overlapping_loads(
        spark, write_snapshot(spark, tmp_path, {LOAD_LOG: events}).folder
    )
    expected = [
        (2, timestamp_at_hour(10.5), None, "RUNNING", 1),
        (3, timestamp_at_hour(11), None, "RUNNING", 1),
        (6, timestamp_at_hour(101), timestamp_at_hour(101), "FAILED", 1),
    ]
    assert_same_rows(overlaps_df.collect(), expected)
