"""Tests for the physical plan properties that let the jobs scale to large, skewed tables."""

import re
from collections import Counter

import pytest

from meterhouse import Snapshot, Star
from meterhouse.models import queries as models
from meterhouse.operators import joins
from meterhouse.operators.cleaning import clean_trips
from meterhouse.operators.facts import build_candidate_facts, filter_new_trips
from meterhouse.operators.joins import BROADCAST_LIMIT_SETTING
from meterhouse.operators.summary import summarize_trips
from meterhouse.plans import gold
from meterhouse.quality import queries as quality
from meterhouse.reports import queries as reports
from meterhouse.schemas import FACTS, STAGE
from tests.builders import column, make_fact, create_df


@pytest.fixture
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture
def star(spark, folder, settings):
    """Return the test star schema with automatic broadcast joins disabled to simulate large tables."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.maxMetadataStringLength", "2000")
    return Star(Snapshot(spark, folder))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"\bExchange ", plan))


def test_cleaning_has_no_shuffles_or_python_udfs(star, plan_of):
    plan = plan_of(clean_trips(star.read(STAGE), 2025))
    assert count_shuffles(plan) == 0 and "Python" not in plan


def test_summary_prunes_columns_and_partially_aggregates_before_shuffle(star, plan_of):
    plan = plan_of(summarize_trips(star))
    assert count_shuffles(plan) == 1 and "partial_count" in plan
    assert re.search(r"fact_trip.*ReadSchema: struct<(.*)>", plan)[1].count(":") == 7


def test_batch_is_shuffled_once_for_deduplication_and_key_lookup(star, plan_of):
    plan = plan_of(
        filter_new_trips(
            build_candidate_facts(clean_trips(star.read(STAGE), 2025), star), star.facts
        )
    )
    assert count_shuffles(plan) == 2 and "partial_min" in plan
    assert (
        re.search(r"fact_trip.*ReadSchema: struct<(.*)>", plan)[1] == "trip_key:string"
    )


@pytest.mark.parametrize(
    "query",
    [
        models.suspicious_trip_scores,
        quality.rows_added_per_load,
        reports.zone_rolling_revenue,
    ],
)
def test_global_aggregates_avoid_cross_joins_and_single_partition_windows(
    spark, folder, plan_of, query
):
    plan = plan_of(query(spark, folder))
    assert not re.search(
        r"NestedLoop|Cartesian|Sort \[.*\n.*Exchange SinglePartition", plan
    )


def test_load_history_applies_window_group_limit_before_shuffle(spark, folder, plan_of):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        plan_of(quality.load_history(spark, folder)),
    )


def test_hot_key_is_salted_when_aggregates_are_too_large_to_broadcast(
    spark, star, settings, monkeypatch
):
    settings(BROADCAST_LIMIT_SETTING, "10000")
    settings("spark.sql.adaptive.enabled", "false")
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    df = spark.range(30_000, numPartitions=32).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )

    joined_df = joins.join_group_aggregates(
        df, df.groupBy("key").count(), ["key"], size="count"
    )
    rows = joined_df.selectExpr(
        "key", "count", "spark_partition_id() AS task"
    ).collect()
    assert Counter(row["count"] for row in rows) == {10_000: 10_000, 1: 20_000}
    assert max(Counter(row.task for row in rows if row.key == 0).values()) < 4_000


def test_pruning_reads_full_and_hash_filtered_months_in_one_scan(
    spark, warehouse, plan_of
):
    keys = ["2025-01|a", "2025-01|b", "2025-02|a", "2025-02|b", "2025-03|a"]
    table = warehouse.table(FACTS)
    table.append(
        create_df(
            spark,
            FACTS,
            [make_fact(trip_id, trip_key=key) for trip_id, key in enumerate(keys)],
        )
    )
    batch_df = create_df(spark, "trip_key string", [(keys[0],)] * 2 + [(keys[2],)] * 3)

    pruned_df = gold.prune_by_batch_keys(table, batch_df, max_hashes=2)
    assert plan_of(pruned_df).count("FileScan") == 1
    assert pruned_df.columns == table.read().columns and column(
        pruned_df, "trip_id"
    ) == [0, 2, 3]


def test_cleaning_parses_each_field_once(star, plan_of):
    assert (
        plan_of(clean_trips(star.read(STAGE), 2025)).count(
            "try_cast(tpep_pickup_datetime"
        )
        == 1
    )


def test_data_small_on_disk_but_large_in_memory_is_not_broadcast(spark, settings):
    settings(BROADCAST_LIMIT_SETTING, "100000")
    measured = joins.measure(
        spark.range(100, numPartitions=1).selectExpr(
            "id", "array_repeat(struct(0), 500) AS zeros"
        )
    )
    assert joins.get_source_size_bytes(measured.rows) < 10_000 and not measured.is_small
    assert joins.measure(measured.rows.select("id")).is_small
