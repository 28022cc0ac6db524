"""Tests for the large-batch code path, which must produce the same facts as the small-batch path."""

import pytest

from meterhouse.errors import ConstraintError
from meterhouse.operators.cleaning import clean_trips
from meterhouse.operators.dedup import dedup_trips
from meterhouse.plans import gold
from meterhouse.schemas import FACTS
from tests.builders import column, make_fact, create_df


@pytest.mark.parametrize(
    "changes, message",
    [
        ({"trip_id": 1}, "repeated trip_id: 1"),
        ({"trip_id": None}, "repeated trip_id: null"),
        ({"trip_key": "key 1"}, "repeated trip_key: key 1"),
        ({"trip_key": None}, "repeated trip_key: null"),
        ({"rate_code_id": 9}, "unknown rate_code_id: 9"),
        ({"dropoff_datetime_id": 5}, "unknown dropoff_datetime_id: 5"),
    ],
)
def test_hash_based_validation_detects_constraint_violations(
    spark, warehouse, monkeypatch, changes, message
):
    monkeypatch.setattr(gold, "_LARGE_BATCH_BYTES", 0)
    first, second = (
        make_fact(trip_id, pickup_datetime_id=None, dropoff_datetime_id=None)
        for trip_id in (1, 2)
    )
    with pytest.raises(ConstraintError, match=f"1 times; .*{message}"):
        gold.validate_facts(
            warehouse, create_df(spark, FACTS, [first, second | changes])
        )
