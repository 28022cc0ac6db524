from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterhouse.functions import keys, parsing, wallclock
from tests.builders import create_df, minute_row


def evaluate_column_function(spark, function, data_type, cases: dict) -> dict:
    df = create_df(spark, f"trip_key {data_type}", [(value,) for value in cases])
    return dict(df.select("trip_key", function(F.col("trip_key"))).collect())


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "function, cases",
    [
        (
            parsing.safe_int,
            {
                " +07 ": 7,
                "-3": -3,
                "1.0": None,
                "2147483648": None,
                "": None,
                None: None,
                "2|1": None,
            },
        ),
        (
            parsing.safe_truncated_int,
            {
                "1.9": 1,
                " -1.9 ": -1,
                ".5": 0,
                "2": 2,
                "nan": None,
                "1f": None,
                "99999999999.0": None,
                " ": None,
            },
        ),
        (
            parsing.safe_truncated_int,
            {
                "2.9999999999999999": 2,
                " -0.99999999999999999999 ": 0,
                "2147483647.9999999999": 2147483647,
            },
        ),
        (
            parsing.safe_decimal,
            {
                "-0.004": Decimal(0),
                "0.005": Decimal("0.01"),
                " -2.675 ": Decimal("-2.68"),
                "99999999.994": Decimal("99999999.99"),
                "99999999.995": None,
                "$9.80": None,
            },
        ),
        (
            parsing.safe_timestamp,
            {
                " 2025-03-09T02:30:05.25 ": datetime(2025, 3, 9, 2, 30, 5, 250000),
                "2025-02-30 10:15:00": None,
                "2025-03": None,
                "2025-03-01           ": None,
            },
        ),
    ],
)
def test_safe_casts_return_parsed_value_or_null(spark, settings, ansi, function, cases):
    settings("spark.sql.ansi.enabled", ansi)
    assert evaluate_column_function(spark, function, "string", cases) == cases


def test_remove_suffix_strips_only_one_occurrence(spark):
    cases = {"a||": "a|", "a|\n": "a|\n", "|": "", "é😀|": "é😀"}
    assert (
        evaluate_column_function(
            spark, lambda col: parsing.remove_suffix(col, "|"), "string", cases
        )
        == cases
    )


def test_extracts_fields_from_trip_key(spark):
    def extract_fields(_):
        return F.array(
            *[
                keys.get_key_field(keys.split_trip_key(), field)
                for field in keys.KEY_FIELDS
            ]
        )

    cases = {
        "a|b|c|d|2|1|f|g|": ["a", "b", "c", "d", "2|1", "f", "g"],
        "a|b": [None] * 7,
    }
    assert evaluate_column_function(spark, extract_fields, "string", cases) == cases


def test_key_month_parses_prefix_or_defaults_to_zero(spark):
    cases = {
        "2025-01-06 08:00:10|x": 202501,
        "  2024-12-31T": 202412,
        "junk": 0,
        "": 0,
        "1234567": 0,
    }
    assert (
        evaluate_column_function(spark, lambda _: keys.key_month(), "string", cases)
        == cases
    )


def test_key_month_is_zero_outside_valid_range(spark):
    out_of_range = dict.fromkeys(
        ["1900-00", "2199-13", "2199-14", "0000-00", "9999999", "-1", None], 0
    )
    cases = {"1900-01": 190001, "2199-12": 219912, **out_of_range}
    assert (
        evaluate_column_function(spark, lambda _: keys.key_month(), "string", cases)
        == cases
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_calendar_attributes_ignore_session_time_zone(spark, settings, zone):
    settings("spark.sql.session.timeZone", zone)
    timestamps = [
        datetime(2025, 3, 9, 2, 30, 59, 999999),
        datetime(2025, 1, 4, 23, 59, 1),
        datetime(1969, 12, 31, 23, 59, 30),
    ]
    minute = wallclock.from_epoch_minute(wallclock.epoch_minute(F.col("moment")))
    df = create_df(spark, "moment timestamp_ntz", [(ts,) for ts in timestamps])
    actual = df.select(*wallclock.calendar_attributes(minute)).collect()
    assert list(map(tuple, actual)) == [
        minute_row(ts.replace(second=0, microsecond=0)) for ts in timestamps
    ]


def test_minute_from_key_parses_only_valid_timestamps(spark):
    invalid_cases = dict.fromkeys(
        [202502301015, 202501152460, 202501152400, 0, -202501010000, 2**63 - 1, None]
    )
    cases = {
        202503090230: datetime(2025, 3, 9, 2, 30),
        202402292359: datetime(2024, 2, 29, 23, 59),
        **invalid_cases,
    }
    assert (
        evaluate_column_function(spark, wallclock.minute_from_key, "bigint", cases)
        == cases
    )
