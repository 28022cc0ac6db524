from zlib import crc32

import pyarrow.parquet as pq
import pytest
from meterhouse.schemas import FACTS, LOAD_LOG
from meterhouse.session import small_scan_partitions, materialize
from meterhouse.streaming.facts import start_fact_load
from tests.builders import column, create_stage_df


def test_small_scan_partitions_increases_partition_count_only_inside_context(
    spark, settings
):
    settings("spark.sql.files.openCostInBytes", "1")
    df = materialize(spark.range(10_000, numPartitions=1))
    with small_scan_partitions(spark):
        partitions_in_context = df.filter("id > 0").rdd.getNumPartitions()
    assert partitions_in_context > 2 * df.filter("id > 1").rdd.getNumPartitions()


@pytest.mark.parametrize("rows, facts", [([], 0)])
def test_stream_reads_batch_once_and_logs_every_file(
    spark, warehouse, tmp_path, rows, facts
):
    input_dir = str(tmp_path / "inbox")
    create_stage_df(spark, *rows).write.parquet(input_dir)
    query = start_fact_load(warehouse, input_dir, 2025)
    assert query.awaitTermination(120)
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(rows)
    successful_loads_df = warehouse.read(LOAD_LOG).filter("load_status = 'SUCCESS'")
    assert column(successful_loads_df, "source_file_name") == [
        row["source_file"] for row in rows
    ]
    assert warehouse.read(FACTS).count() == facts
