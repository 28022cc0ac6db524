from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from meterhouse import Warehouse
from meterhouse.errors import ConstraintError, WarehouseError
from meterhouse.plans.setup import replace_dimension, initialize_warehouse
from meterhouse.schemas import (
    FACTS,
    PAYMENT_TYPES,
    RATE_CODES,
    TEXT,
    WAREHOUSE_TABLES,
    TableSpec,
)
from meterhouse.session import shared_folder
from tests.builders import LOOKUPS, column, make_fact, create_df, write_snapshot

JANUARY, FEBRUARY = 202501060800, 202502060800


@pytest.fixture
def facts(spark):
    """Return a factory that builds a fact DataFrame from a mapping of trip ID to pickup minute ID."""
    return lambda pickup_ids: create_df(
        spark,
        FACTS,
        [
            make_fact(trip_id, pickup_datetime_id=pickup_id)
            for trip_id, pickup_id in pickup_ids.items()
        ],
    )


def test_new_tables_are_empty_with_expected_schema(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.create_tables()
    for spec in WAREHOUSE_TABLES:
        assert warehouse.read(spec).schema == spec.schema
    warehouse.register_views()
    assert spark.sql("SELECT count(*) FROM gold_fact_trip").first()[0] == 0


def test_initialize_warehouse_drops_rows_only_on_reset(spark, warehouse, facts):
    lookup_dfs = [
        create_df(spark, spec, LOOKUPS[spec]) for spec in (PAYMENT_TYPES, RATE_CODES)
    ]
    warehouse.table(FACTS).append(facts({1: JANUARY}))
    initialize_warehouse(warehouse, *lookup_dfs)
    assert (warehouse.read(FACTS).count(), warehouse.read(RATE_CODES).count()) == (1, 6)
    initialize_warehouse(warehouse, *lookup_dfs, reset=True)
    assert (warehouse.read(FACTS).count(), warehouse.read(RATE_CODES).count()) == (0, 6)


def test_create_rejects_existing_table_with_different_columns(warehouse):
    with pytest.raises(WarehouseError, match="other columns"):
        warehouse.table(
            TableSpec(RATE_CODES.layer, RATE_CODES.name, {"name": TEXT})
        ).create()


@pytest.mark.parametrize("codes", [[(1, "a"), (1, "b")], [(None, "a")]])
def test_replace_dimension_rejects_duplicate_or_null_keys(spark, warehouse, codes):
    with pytest.raises(ConstraintError):
        replace_dimension(warehouse, RATE_CODES, create_df(spark, RATE_CODES, codes))
    assert warehouse.read(RATE_CODES).count() == 6


def test_uncommitted_and_failed_writes_are_not_visible(warehouse, facts):
    table = warehouse.table(FACTS)
    table.append(facts({1: JANUARY}), notes={"step": 1})
    draft = table.draft(facts({2: JANUARY}))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            draft.rows.withColumn("trip_key", F.raise_error("made-up failure"))
        )
    assert (column(table.read(), "trip_id"), table.notes) == ([1], {"step": 1})
    table.append(draft)
    assert (column(table.read(), "trip_id"), table.notes) == ([1, 2], {})


def test_replacing_partitions_in_copy_leaves_snapshot_unchanged(spark, tmp_path, facts):
    rows = [
        make_fact(1),
        make_fact(2, pickup_datetime_id=FEBRUARY),
        make_fact(3, pickup_datetime_id=None),
    ]
    snapshot = write_snapshot(spark, tmp_path / "snapshot", {FACTS: rows})
    table = Warehouse.copy_of(snapshot, [FACTS], str(tmp_path / "copy")).table(FACTS)
    table.append(facts({4: JANUARY, 5: FEBRUARY, 6: None}))
    before_df = table.read()

    table.replace_partitions([202501], facts({7: JANUARY}))
    assert column(table.read(), "trip_id") == [2, 3, 5, 6, 7]
    table.replace_partitions([None, 202501], facts({8: None}))
    assert column(table.read(), "trip_id") == [2, 5, 8]
    assert column(before_df, "trip_id") == [1, 2, 3, 4, 5, 6]
    assert column(snapshot.read(FACTS), "trip_id") == [1, 2, 3]


def test_bookmark_is_valid_until_rows_are_replaced(warehouse, facts):
    table = warehouse.table(FACTS)
    table.append(facts({1: JANUARY}))
    bookmark = table.bookmark()
    assert table.appended_since(bookmark).isEmpty()
    table.append(facts({2: JANUARY}))
    assert column(table.appended_since(bookmark), "trip_id") == [2]
    table.replace_partitions([202501], facts({3: JANUARY}))
    assert table.appended_since(bookmark) is None


def test_unused_folders_are_exactly_those_without_current_rows(spark, warehouse, facts):
    table = warehouse.table(FACTS)
    table.append(facts({1: JANUARY}))
    table.replace(facts({2: JANUARY, 3: FEBRUARY, 4: None}))
    table.replace_partitions([202501, None], facts({5: JANUARY}))
    table.draft(facts({6: JANUARY}))

    unused_prefixes = tuple(
        f"{folder.removeprefix('file:')}/" for folder in table.unused_folders()
    )
    parquet_paths = map(
        str, Path(table.folder.removeprefix("file:")).rglob("*.parquet")
    )
    retained_df = spark.read.parquet(
        *[path for path in parquet_paths if not path.startswith(unused_prefixes)]
    )
    assert column(retained_df, "trip_id") == column(table.read(), "trip_id") == [3, 5]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_folder(
            SimpleNamespace(
                sparkContext=cluster_context, conf={"spark.checkpoint.dir": "/shared/"}
            )
        )
        == "/shared"
    )
    with pytest.raises(WarehouseError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=cluster_context, conf={}))
