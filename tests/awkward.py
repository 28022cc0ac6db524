"""A small synthetic test snapshot full of edge cases: ties, nulls, duplicates and malformed values."""

from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from meterhouse.functions.keys import KEY_FIELDS
from meterhouse.schemas import (
    CHARGE_COLUMNS,
)
from tests.builders import make_fact, minute_id

# Timestamps near year boundaries, month boundaries and both daylight saving time transitions.
_START_TIMES = [
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 12, 31, 23, 30),
    datetime(2025, 1, 31, 23, 0),
    datetime(2025, 3, 1, 0, 0),
    datetime(2025, 3, 9, 1, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 0),
    datetime(2025, 12, 31, 23, 0),
]
_EDGE_CASE_NUMBERS = ["+2", "02", " 1", "1.0", "1.9", "-0.004", "0.005", "99999999999"]
_MALFORMED_VALUES = [
    None,
    "",
    " ",
    "n/a",
    "1f",
    "nan",
    "2|1",
    *_EDGE_CASE_NUMBERS,
    '"1"',
]
_MALFORMED_TIMESTAMPS = [
    None,
    "",
    "2025-03",
    "2025-02-30 10:15:00",
    "2025-01-01 24:00:00",
    "0000-00-00 00:00:00",
]


def _random_trip_times(rng: Random) -> tuple[datetime, datetime]:
    pickup = rng.choice(_START_TIMES) + timedelta(
        seconds=rng.choice([0, 0, 59, 1800, 1801, 3599, 5400])
    )
    return pickup, pickup + timedelta(
        minutes=rng.choice([-5, 0, 0.5, 10, 10, 30, 60, 180, 181, 3000])
    )


def _generate_facts(rng: Random, staged_rows: list[dict]) -> list[dict]:
    staged_keys = sorted(
        {
            "|".join(row[field] or "" for field in KEY_FIELDS)
            for row in staged_rows
            if row["total_amount"]
        }
    )
    fact_keys = rng.sample(staged_keys, 120)
    fact_keys += [f"{key}|" for key in rng.sample(staged_keys, 60)] + [
        f"old {index}" for index in range(500)
    ]
    amounts = [
        None,
        *map(Decimal, ["0", "0", "2", "2", "2.01", "10", "10", "10", "-10", "400"]),
    ]
    facts = []
    for trip_id, key in zip(rng.sample(range(-50, 2**40), len(fact_keys)), fact_keys):
        pickup_id, dropoff_id = map(minute_id, _random_trip_times(rng))
        facts.append(
            make_fact(
                trip_id,
                trip_key=key,
                pickup_datetime_id=rng.choice(
                    [pickup_id] * 30 + [None, 0, -5, 202502301015]
                ),
                dropoff_datetime_id=rng.choice([dropoff_id] * 30 + [None, 0]),
                pickup_location_id=rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, None]),
                dropoff_location_id=rng.choice([1, 1, 2, 2, 3, 4, 5, 8, None]),
                payment_type_id=rng.choice([1, 1, 1, 2, 3, 4, 9, None]),
                rate_code_id=rng.choice([1, 1, 1, 2, 99, None]),
                vendor_id=rng.choice([1, 2, 2**33, None]),
                passenger_count=rng.choice([0, 1, 2, -1, None]),
                **{
                    name: rng.choice(amounts)
                    for name in ("trip_distance", "total_amount", *CHARGE_COLUMNS)
                },
            )
        )
    return facts


def _generate_load_events(rng: Random) -> list[tuple]:
    events = []
    for _ in range(250):
        status = rng.choice(
            ["RUNNING"] * 6
            + ["SUCCESS", "SUCCESS", "FAILED", "success", "SUCCESS ", "", None]
        )
        month = rng.choice(
            [1, 2, 4, 6, 7, 8, 9, 10, None] + ([] if status == "SUCCESS" else [3, 5])
        )
        event_time = datetime(2025, 3, 10, 2, 30) - timedelta(
            seconds=rng.choice([0, 1.5, 86400, 86400.5, 90000, 5e6])
        )
        message = rng.choice(
            [
                None,
                "",
                'a.csv broke at 7\n  in "f1"\r\n  in "f2"',
                "b-2.csv broke at 12",
            ]
        )
        attributes = (
            rng.choice([2025, 2025, 2025, None]),
            month,
            status,
            rng.choice([0, 5, 9, None]),
        )
        event = (
            rng.randrange(90),
            *attributes,
            event_time,
            rng.choice(["a", "é", None]),
            message,
        )
        events += [event] * rng.randint(1, 2)
    return events


def _generate_zone_version_lines(rng: Random) -> list[tuple]:
    def make_zone_lines() -> list[str]:
        boroughs = ["North", '"North"', '"North"', "north", '""', ""]
        return [
            f"{zone_id},{rng.choice(boroughs)},Mill Lane,Outer"
            for zone_id in rng.sample(range(1, 7), 5)
        ]

    days = sorted(
        {
            start.date() + timedelta(days=offset)
            for start in _START_TIMES
            for offset in (0, 1)
        }
    )
    edge_cases = {
        2: [],
        4: [*make_zone_lines(), "1,a,b,c", "1,d,e,f"],
        6: [*make_zone_lines(), *["cut"] * 11],
        8: [*make_zone_lines(), *["cut"] * 10],
    }
    dated_lines = [
        (day, line)
        for index, day in enumerate(days)
        for line in ["header", *edge_cases.get(index, make_zone_lines())]
    ]
    return [(line_id, day, line) for line_id, (day, line) in enumerate(dated_lines)]
