from collections import Counter

import pytest

from meterhouse.operators import constraints
from meterhouse.operators.joins import get_source_size_bytes
from meterhouse.session import materialize


@pytest.fixture
def keys(spark, settings, monkeypatch):
    """Return a DataFrame with one hot key, a few nulls and 9,000 duplicate pairs, planned as if it needed 40 tasks."""
    key_expr = "CASE WHEN id < 18000 THEN string(id % 9000) WHEN id >= 18005 THEN 'flood' END AS key"
    df = materialize(spark.range(50_000, numPartitions=4).selectExpr(key_expr))
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(
        constraints, "_BYTES_PER_COUNTING_TASK", get_source_size_bytes(df) // 40
    )
    return df


def test_uniqueness_check_scales_task_count_with_table_size(keys):
    rows = (
        constraints.check_unique(keys, "key")
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    duplicate_counts = sorted((str(i), 2) for i in range(9000))
    assert Counter((row.key, row.copies) for row in rows) == Counter(
        [*duplicate_counts, ("flood", 31_995), (None, 5)]
    )
    assert max(Counter(row.task for row in rows).values()) < 400


def test_shuffle_partitions_are_not_coalesced_into_few_large_tasks(
    spark, keys, settings, monkeypatch
):
    settings("spark.sql.shuffle.partitions", "2000")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "true")
    num_tasks = 5 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        constraints,
        "_BYTES_PER_COUNTING_TASK",
        get_source_size_bytes(keys) // num_tasks,
    )
    rows = (
        constraints.check_unique(keys, "key")
        .selectExpr("spark_partition_id() AS task")
        .collect()
    )
    assert len(rows) == 9002 and max(Counter(rows).values()) < 2 * 9000 / num_tasks


def test_null_keys_in_large_table_count_as_one_violation(keys):
    values = [
        row.value for row in constraints.find_key_violations(keys, "key").collect()
    ]
    assert len(values) == 9002 and values.count(None) == 1
