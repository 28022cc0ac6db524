import pytest

from meterhouse.errors import WarehouseError
from meterhouse.operators.cleaning import clean_trips
from meterhouse.plans.undo import roll_back_load
from tests.builders import column, create_stage_df

# Each vendor has one trip. The tip amount on each copy of a trip is the month of its source file.
DELIVERIES_BY_TRIP = {"1": [1, 2], "2": [2], "3": [2, 3, 4], "4": [2, 4], "5": [3]}


def test_rollback_rejects_unknown_load(spark, warehouse):
    with pytest.raises(WarehouseError, match="no load 7"):
        roll_back_load(warehouse, 7, create_stage_df(spark), 2025)
