from datetime import date, datetime

from meterhouse import Star
from meterhouse.plans.zone_history import apply_zone_editions, count_trips_per_version
from meterhouse.schemas import FACTS, MINUTES
from tests.builders import make_fact, create_df, minute_id, minute_row, write_lines
from tests.comparing import assert_same_rows

ZONE_VERSIONS = {
    1: ["1,North,a,b", "2,,a,b"],
    2: ['1,"North",a,b', '2,"",a,b'],
    3: ["1,north,a,b"],
    4: ["1,Refused,a,b", "1,Twice,a,b"],
    5: [],
    6: ["1,North,a,b", "2,,a,b"],
}


def day(day_of_month: int | None) -> date | None:
    return day_of_month and date(2025, 1, day_of_month)


def test_zone_history_is_independent_of_arrival_order_and_batching(
    spark, warehouse, tmp_path
):
    files_by_date = {
        day(day_of_month): write_lines(
            tmp_path / f"{day_of_month}.csv", ["header", *lines]
        )
        for day_of_month, lines in ZONE_VERSIONS.items()
    }
    versions = [
        (1, 1, 3, "North"),
        (1, 3, 6, "north"),
        (1, 6, None, "North"),
        (2, 1, 3, None),
        (2, 6, None, None),
    ]
    expected = [
        (zone, day(valid_from), day(valid_to), borough, "a", "b")
        for zone, valid_from, valid_to, borough in versions
    ]
    for batch_days in ([6, 1], [4], [3, 5, 2]):
        history_df = apply_zone_editions(
            warehouse,
            {
                day(day_of_month): files_by_date[day(day_of_month)]
                for day_of_month in batch_days
            },
        )
    assert_same_rows(history_df.collect(), expected)
    assert_same_rows(apply_zone_editions(warehouse, files_by_date).collect(), expected)

    trip_timestamps = [datetime(2025, 1, 2, 23, 59), datetime(2025, 1, 3, 0, 0)]
    overnight_keys = dict(
        zip(
            ["pickup_datetime_id", "dropoff_datetime_id"],
            map(minute_id, trip_timestamps),
        )
    )
    fact_rows = [
        make_fact(1, **overnight_keys),
        make_fact(2, dropoff_location_id=1, **overnight_keys),
        make_fact(3),
    ]
    warehouse.table(MINUTES).append(
        create_df(spark, MINUTES, map(minute_row, trip_timestamps))
    )
    warehouse.table(FACTS).append(create_df(spark, FACTS, fact_rows))
    trip_counts_df = count_trips_per_version(Star(warehouse), history_df).orderBy(
        "location_id", "valid_from"
    )
    assert trip_counts_df.select("pickups", "dropoffs").collect() == [
        (2, 0),
        (0, 1),
        (0, 0),
        (0, 0),
        (0, 0),
    ]
