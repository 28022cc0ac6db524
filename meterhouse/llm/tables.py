"""Shared DataFrame helpers for row keys, row indexes and joining operator results back to their input."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.operators.joins import materialize_join_side, get_source_size_bytes
from meterhouse.session import materialize

_MIN_BYTES_PER_TASK = 2**20
_MAX_BYTES_PER_TASK = 2**23

# Number of low bits that ``monotonically_increasing_id`` uses for the row number within a partition.
_ROW_BITS = 33


class KeyedTable:
    """A DataFrame wrapper that gives each row a unique, stable ``key`` that sorts in id order.

    The id is used as the key if it is a unique, non-null integer. Otherwise rows get a surrogate key in id order,
    nulls last, and are materialized once so that each row keeps its own identity. The original columns are packed
    into a struct to avoid name collisions with an operator's columns.
    """

    def __init__(self, df: DataFrame, id_column: str, value_column: str):
        self._columns = df.columns
        self._id_column = id_column
        rows = df.select(F.struct("*").alias("row"))
        row_id = F.col("row")[id_column]
        self._numbered = not _is_unique_key(df, id_column)
        if self._numbered:
            sorted_rows = rows.orderBy(
                row_id.asc_nulls_last(), F.xxhash64(F.col("row")[value_column])
            )
            self.rows = materialize(
                sorted_rows.withColumn("key", F.monotonically_increasing_id())
            )
        else:
            self.rows = rows.withColumn("key", row_id.cast("bigint"))

    def select(self, **columns: str) -> DataFrame:
        """Select the key and the given original columns, aliased to their keyword names."""
        return self.rows.select(
            "key",
            *[F.col("row")[source].alias(name) for name, source in columns.items()],
        )

    def attach(self, results: DataFrame) -> DataFrame:
        """Left join ``results`` to the rows on ``key``."""
        return self.rows.join(materialize_join_side(results), "key", "left")

    def unpack(self, joined: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
        """Restore the original columns and add ``new_columns``, replacing any with the same name (ignoring case)."""
        new_names = {name.lower(): name for name in new_columns}
        original_columns = {
            new_names.get(name.lower(), name): F.col("row")[name]
            for name in self._columns
        }
        return joined.select(
            *[
                value.alias(name)
                for name, value in (original_columns | dict(new_columns)).items()
            ]
        )

    def as_ids(self, results: DataFrame, column: str) -> DataFrame:
        """Map a column of keys back to the original row ids."""
        if not self._numbered:
            return results
        ids = self.select(id_of_key=self._id_column).withColumnRenamed("key", column)
        return (
            materialize(results)
            .join(ids, column)
            .drop(column)
            .withColumnRenamed("id_of_key", column)
        )


def _is_unique_key(df: DataFrame, column: str) -> bool:
    ids = df.select(F.col(column).alias("id"))
    if ids.dtypes[0][1] not in ("int", "bigint"):
        return False
    return (
        not ids.groupBy("id")
        .count()
        .filter(F.col("id").isNull() | (F.col("count") > 1))
        .count()
    )


def with_row_index(
    df: DataFrame, sort_keys: Sequence[Column | str], index_column: str
) -> DataFrame:
    """Materialize the rows and add a zero-based global index in sort order. Only partition sizes are collected."""
    sorted_rows = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    materialized = materialize(
        sorted_rows.withColumn(index_column, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_column, _ROW_BITS).cast("int")
    sizes = dict(materialized.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return materialized.withColumn(
        index_column, partition_offset + F.col(index_column) % 2**_ROW_BITS
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition an input whose few small files would leave most cores idle. Larger inputs are returned unchanged."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = get_source_size_bytes(df)
    n_partitions = min(n_cores, size_bytes // _MIN_BYTES_PER_TASK)
    if (
        size_bytes <= n_cores * _MAX_BYTES_PER_TASK
        and 0 < len(df.inputFiles()) < n_partitions
    ):
        return df.repartition(n_partitions)
    return df
