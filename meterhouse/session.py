"""Spark session setup, shared storage for intermediate results, and concurrent execution of actions."""

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from meterhouse.errors import WarehouseError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_SCAN_TASKS_PER_CORE = 6
# Maximum open output files per task. A task that needs more falls back to buffering and sorting its remaining rows.
_MAX_CONCURRENT_WRITERS = 16
# The JVM does not JIT-compile methods whose bytecode exceeds this size in bytes.
_HUGE_METHOD_LIMIT = 8000

# Parquet options for files that are always scanned in full, where readers gain nothing from statistics.
NO_STATISTICS_OPTIONS = {
    "parquet.column.statistics.enabled": False,
    "parquet.size.statistics.enabled": False,
}

T = TypeVar("T")


def build_session(app_name: str = "meterhouse") -> SparkSession:
    """Build a session for the CLI. Master, memory and partition counts are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise WarehouseError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="meterhouse-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder, without creating it."""
    return f"{shared_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but as Parquet, which allows column pruning and gives the planner a size estimate."""
    path = scratch_folder(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Temporarily override a Spark config value. Other threads see it too, so it must not affect query results."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        (
            spark.conf.unset(name)
            if previous_value is None
            else spark.conf.set(name, previous_value)
        )


def small_scan_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Split scans into several tasks per core, to reduce skew when a filter drops large ranges of a table."""
    min_partitions = _SCAN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return setting(spark, "spark.sql.files.minPartitionNum", min_partitions)


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Let a task write to several partitions concurrently, instead of first sorting its rows by partition."""
    return setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", _MAX_CONCURRENT_WRITERS
    )


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Skip whole-stage codegen when wide rows produce a method too large for the JVM to JIT-compile."""
    return setting(spark, "spark.sql.codegen.hugeMethodLimit", _HUGE_METHOD_LIMIT)


@contextmanager
def in_background(
    spark: SparkSession, steps: Iterable[Callable[[], T]], at_once: int
) -> Iterator[list[Future[T]]]:
    """Submit independent Spark actions in order, running up to ``at_once`` concurrently to use idle cores.

    Exiting the context cancels pending steps and waits for running ones.
    """
    pool = ThreadPoolExecutor(at_once)
    try:
        yield [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    finally:
        pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    with in_background(spark, steps, len(steps)) as futures:
        return [future.result() for future in futures]
