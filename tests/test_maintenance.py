from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterhouse.errors import ConstraintError
from meterhouse.operators.cleaning import clean_trips
from meterhouse.plans import maintenance
from meterhouse.quality.rejects import quarantine_rejects
from meterhouse.schemas import FACTS
from tests.builders import column, make_fact, create_df, create_stage_df
from tests.comparing import assert_same_rows

FEBRUARY_TRIP_TIMES = ("2025-02-03 12:00:00", "2025-02-03 12:20:00")
BASE_TRIP_KEY = "2025-01-06 08:00:10|2025-01-06 08:15:50|1|2|1|2.50|17.25"


@pytest.fixture
def clean(spark):
    return lambda *rows: clean_trips(create_stage_df(spark, *rows), 2025)


@pytest.fixture
def store(spark, warehouse):
    return lambda *facts: warehouse.table(FACTS).append(create_df(spark, FACTS, facts))


def test_repair_keys_keeps_oldest_fact_per_key(warehouse, store):
    rows = [
        make_fact(1, trip_key="a|", tip_amount=Decimal(5)),
        make_fact(2, trip_key="a", pickup_datetime_id=None),
        make_fact(3, trip_key="b", pickup_datetime_id=202411010000),
        make_fact(4, trip_key="b|"),
        make_fact(5, trip_key="b||"),
    ]
    store(*rows)
    maintenance.repair_keys(warehouse)
    expected = [rows[0] | {"trip_key": "a"}, rows[2], rows[4] | {"trip_key": "b|"}]
    assert [
        row.asDict() for row in warehouse.read(FACTS).orderBy("trip_id").collect()
    ] == expected


def test_compaction_splits_large_month_into_evenly_sized_files(warehouse, store):
    store(*[make_fact(trip_id) for trip_id in range(1200)])
    store(make_fact(-1, pickup_datetime_id=None), make_fact(-2, pickup_datetime_id=0))
    rows_before = warehouse.read(FACTS).collect()

    totals_df = maintenance.compact_facts(warehouse, facts_per_file=300)
    assert {row.pickup_month: row.file_count for row in totals_df.collect()} == {
        202501: 4,
        0: 1,
        None: 1,
    }
    assert_same_rows(warehouse.read(FACTS).collect(), rows_before)
    rows_per_file = Counter(
        warehouse.read(FACTS)
        .filter("trip_id >= 0")
        .select(F.input_file_name())
        .collect()
    )
    assert all(240 <= row_count <= 360 for row_count in rows_per_file.values())


def test_compaction_parallelizes_single_month_across_cores(
    spark, warehouse, store, monkeypatch
):
    monkeypatch.setattr(maintenance, "_LEAST_FACTS_PER_FILE", 300)
    store(*[make_fact(trip_id) for trip_id in range(1200)])
    totals = (
        maintenance.compact_facts(warehouse).select("trips", "file_count").collect()
    )
    assert totals == [(1200, min(4, spark.sparkContext.defaultParallelism))]


def test_compaction_splits_month_to_fit_sort_memory_limit(warehouse, store):
    long_key_facts = [
        make_fact(-n, trip_key=f"{n:0700}", pickup_datetime_id=202502010000)
        for n in range(1, 401)
    ]
    store(*[make_fact(trip_id) for trip_id in range(400)], *long_key_facts)
    rows_before = warehouse.read(FACTS).collect()
    totals_df = maintenance.compact_facts(warehouse, sort_bytes=100_000)
    assert {row.pickup_month: row.file_count for row in totals_df.collect()} == {
        202501: 1,
        202502: 4,
    }
    assert_same_rows(warehouse.read(FACTS).collect(), rows_before)


def test_compaction_is_not_published_if_data_changes(warehouse, store, monkeypatch):
    store(make_fact(1), make_fact(2))
    monkeypatch.setattr(
        maintenance,
        "_one_task_per_file",
        lambda facts_df, *_: facts_df.withColumn("vendor_id", F.lit(9)),
    )
    with pytest.raises(ConstraintError):
        maintenance.compact_facts(warehouse)
    assert column(warehouse.read(FACTS), "vendor_id") == [1, 1]
