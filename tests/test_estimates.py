"""Tests that compare sketches, samples and order statistics with exact counts and sorted reference results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import accumulate
from math import ceil, sqrt
from statistics import mean

import pytest
from pyspark.sql import functions as F

from meterhouse.expected_sql import load_expected_sql
from meterhouse.operators.ordered import with_previous_row, with_running_total
from meterhouse.operators.sampling import stratified_sample
from meterhouse.reports import estimates, queries
from tests.builders import create_df
from tests.comparing import assert_same_rows, connect_to_snapshot


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    with connect_to_snapshot(folder) as conn:
        exact = conn.sql(f"""
            SELECT source_file, count(*), count(DISTINCT trip_key),
                count(DISTINCT (coalesce(raw.pulocationid, ''), coalesce(raw.dolocationid, '')))
            FROM ({load_expected_sql("typed_rows")}) GROUP BY ROLLUP (source_file)
        """).fetchall()
    actual = {
        name: counts
        for name, *counts in queries.approx_distinct_trips(spark, folder).collect()
    }
    assert actual == {
        name: [row_count, *[pytest.approx(n, rel=0.05) for n in distinct_counts]]
        for name, row_count, *distinct_counts in exact
    }


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    with connect_to_snapshot(folder) as conn:
        groups = conn.sql("""
            SELECT (borough, measure), list(amount ORDER BY amount)
            FROM (fact_trip JOIN dim_location ON location_id = pickup_location_id)
            UNPIVOT (amount FOR measure IN (fare_amount, tip_amount, total_amount, trip_distance))
            GROUP BY ALL
        """).fetchall()
    actual = {
        (row.pickup_borough, row.measure): row
        for row in queries.approx_amount_quantiles(spark, folder).collect()
    }
    assert {key: row.value_count for key, row in actual.items()} == {
        key: len(values) for key, values in groups
    }
    for key, values in groups:
        tolerance = 0.002 * len(values) + 1
        for name, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(values, actual[key][name]) + 1
            max_rank = bisect_right(values, actual[key][name])
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("one_in", [1, 7, 100])
def test_stratified_sample_selects_lowest_hashes_per_stratum(spark, one_in):
    sizes = {None: 101, 1: 1, 2: 100, 3: 5000}
    strata = [stratum for stratum, size in sizes.items() for _ in range(size)]
    df = create_df(spark, "id long, stratum int", enumerate(strata))
    hashes_by_stratum = defaultdict(list)
    for row_id, stratum, row_hash in df.withColumn(
        "draw", F.xxhash64("id", F.lit(0))
    ).collect():
        hashes_by_stratum[stratum].append((row_hash % 2**64, row_id))
    expected = [
        (row_id, stratum, size, size / ceil(size / one_in))
        for stratum, size in sizes.items()
        for _, row_id in sorted(hashes_by_stratum[stratum])[: ceil(size / one_in)]
    ]
    assert_same_rows(
        stratified_sample(df.repartition(3), "stratum", "id", one_in).collect(),
        expected,
    )


def test_trip_sample_is_not_biased_toward_old_or_new_trips(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    with connect_to_snapshot(folder) as conn:
        positions = conn.sql("""
            SELECT trip_id, (row_number() OVER (stratum ORDER BY trip_id) - 0.5) / count(*) OVER stratum
            FROM fact_trip WINDOW stratum AS (PARTITION BY pickup_location_id)
        """).fetchall()
    position_by_trip = dict(positions)
    sample = queries.stratified_trip_sample(spark, folder).collect()
    assert sum(row.sample_weight for row in sample) == pytest.approx(len(positions))
    assert abs(
        mean(position_by_trip[row.trip_id] for row in sample) - 0.5
    ) <= 1.5 / sqrt(len(sample))


def test_previous_row_is_found_across_range_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = sorted((0 if i % 2 else i % 7, i) for i in range(200))
    lagged_df = with_previous_row(
        create_df(spark, "time int, id int", reversed(rows)), ["time", "id"]
    )
    assert sorted((row.time, row.id, row.previous) for row in lagged_df.collect()) == [
        (*row, previous) for row, previous in zip(rows, [None, *rows])
    ]


def test_running_total_accumulates_across_range_partitions(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    deltas = [i % 5 - 1 for i in range(200)]
    totals_df = with_running_total(
        create_df(spark, "id int, change int", enumerate(deltas)), ["id"], "change"
    )
    assert [row.running_total for row in totals_df.orderBy("id").collect()] == list(
        accumulate(deltas)
    )
