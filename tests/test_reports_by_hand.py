"""Test each exact report against hand-computed results on a small synthetic fact table."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from meterhouse.reports import queries
from meterhouse.schemas import FACTS, MINUTES, PAYMENT_TYPES, RATE_CODES, ZONES
from tests.builders import make_fact, minute_id, minute_row, write_snapshot
from tests.comparing import assert_same_rows

LOOKUPS = {
    ZONES: [
        (1, "North", "Mill", "Central"),
        (2, "North", "Mill", "Central"),
        (3, None, "Airfield", "Airport"),
    ],
    PAYMENT_TYPES: [(1, "Credit card"), (2, "Other"), (3, "Other"), (4, None)],
    RATE_CODES: [(1, "Metered"), (2, "Unused")],
}
NEW_YEARS_EVE = datetime(2024, 12, 31, 23, 50)
SATURDAY = datetime(2025, 1, 4, 8)
MARCH = datetime(2025, 3, 4, 8)


def make_trip(
    pickup_time: datetime,
    duration_minutes: int,
    route: tuple,
    payment_type: int | None = 1,
    **measures
) -> dict:
    decimal_measures = {
        name: value if value is None else Decimal(value)
        for name, value in measures.items()
    }
    dropoff_time = pickup_time + timedelta(minutes=duration_minutes)
    dimension_keys = {
        "pickup_location_id": route[0],
        "dropoff_location_id": route[1],
        "payment_type_id": payment_type,
    }
    return (
        {
            "pickup_datetime_id": minute_id(pickup_time),
            "dropoff_datetime_id": minute_id(dropoff_time),
        }
        | dimension_keys
        | decimal_measures
    )


# By default, a trip is 2.5 miles with one passenger, a fare and total of 10, and no tip.
TRIPS = [
    make_trip(NEW_YEARS_EVE, 20, (1, 3), tip_amount=2, total_amount=20),
    make_trip(SATURDAY, 10, (1, 2), total_amount=10),
    make_trip(SATURDAY, 30, (2, 3), 2, total_amount=30) | {"passenger_count": 4},
    make_trip(
        SATURDAY + timedelta(minutes=10),
        0,
        (3, 1),
        3,
        total_amount=None,
        trip_distance=None,
    )
    | {"vendor_id": None},
    make_trip(MARCH, 15, (1, 2), 4, total_amount=0, fare_amount=-10)
    | {"passenger_count": None},
    make_trip(MARCH, -5, (99, 2), total_amount=40),
]


def write_trips_snapshot(spark, output_dir, trips: list[dict]) -> str:
    minute_ids = {
        trip[col_name]
        for trip in trips
        for col_name in ("pickup_datetime_id", "dropoff_datetime_id")
    }
    minute_rows = [
        minute_row(datetime.strptime(str(key), "%Y%m%d%H%M")) for key in minute_ids
    ]
    fact_rows = [make_fact(trip_id, **trip) for trip_id, trip in enumerate(trips)]
    return write_snapshot(
        spark, output_dir, {**LOOKUPS, MINUTES: minute_rows, FACTS: fact_rows}
    ).folder


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_trips_snapshot(spark, tmp_path_factory.mktemp("rides"), TRIPS)


def test_demand_spike_requires_three_trips_and_over_three_times_average(
    spark, tmp_path
):
    baseline_day = SATURDAY
    target_day = SATURDAY + timedelta(days=28)
    trip_counts = {
        (baseline_day, 1): 27,
        (target_day, 1): 3,
        (baseline_day, 2): 28,
        (target_day, 2): 3,
        (target_day, 3): 3,
        (target_day, 4): 2,
    }
    trips = [
        make_trip(day, 5, (zone, 1))
        for (day, zone), trip_count in trip_counts.items()
        for _ in range(trip_count)
    ]
    spikes_df = queries.zone_demand_spikes(
        spark, write_trips_snapshot(spark, tmp_path, trips)
    )
    assert_same_rows(
        spikes_df.collect(),
        [(1, target_day.date(), 3, 27, 84 / 27), (3, target_day.date(), 3, 0, None)],
    )


def test_fare_exactly_at_iqr_bound_is_not_an_outlier(spark, tmp_path):
    fares_by_zone = {
        2: ["3.99", 4, 10, 10, 11, 12, 12, 12, 18, "18.01"],
        3: [1, 1, 1, 900],
    }
    trips = [
        make_trip(SATURDAY, 5, (1, zone), fare_amount=fare)
        for zone in fares_by_zone
        for fare in fares_by_zone[zone]
    ]
    outliers_df = queries.route_fare_outliers(
        spark, write_trips_snapshot(spark, tmp_path, trips)
    )
    actual = outliers_df.select("trip_id", "q1_fare", "q3_fare", "side").collect()
    assert_same_rows(actual, [(0, 10, 12, "low"), (9, 10, 12, "high")])
