"""Join strategies. Every broadcast in the library is checked against the size limit defined here."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from meterhouse.session import materialize

BROADCAST_LIMIT_SETTING = "spark.meterhouse.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024
ROWS_PER_SALT = 500_000
# The sizeInBytes that Spark reports when it has no size estimate.
UNKNOWN_SIZE = 2**63 - 1

# Fixed broadcast overhead per value and per hash table entry, excluding variable-length data.
_BYTES_PER_VALUE = 8
_BYTES_PER_ENTRY = 32


@dataclass(frozen=True)
class Measured:
    """A materialized DataFrame and whether its in-memory size is within the broadcast limit."""

    rows: DataFrame
    is_small: bool

    def select(self, *expressions: str) -> "Measured":
        return Measured(self.rows.selectExpr(*expressions), self.is_small)

    def side(self, *expressions: str) -> DataFrame:
        """Select the given columns (all by default) for a join, with a broadcast hint if small enough."""
        df = self.select(*expressions).rows if expressions else self.rows
        return F.broadcast(df) if self.is_small else df


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast limit in bytes, applied to file size for tables and in-memory size for computed results."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def get_source_size_bytes(df: DataFrame) -> int:
    """Return the total size of the DataFrame's source files.

    Uses full file sizes because Spark's estimates after filters and column pruning can be far too low.
    """
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a DataFrame read from a stored table if that table is within the broadcast limit.

    Larger inputs and those of unknown size fall back to a shuffle join, where adaptive query execution (AQE)
    splits skewed keys across tasks.
    """
    return (
        F.broadcast(df)
        if get_source_size_bytes(df) <= get_broadcast_limit(df.sparkSession)
        else df
    )


def measure(df: DataFrame) -> Measured:
    """Materialize a DataFrame and estimate its in-memory size in the same pass. Its files may be much smaller."""
    observation = Observation()
    total_bytes = F.sum(
        _BYTES_PER_ENTRY + _estimate_memory_bytes(F.struct("*"), df.schema)
    )
    materialized = materialize(df.observe(observation, total_bytes.alias("bytes")))
    return Measured(
        materialized,
        (observation.get["bytes"] or 0) < get_broadcast_limit(df.sparkSession),
    )


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize an aggregate before a join so that its actual size determines whether it is broadcast.

    Otherwise Spark would shuffle the large side of the join before detecting that the other side is small.
    """
    return measure(df).side()


def join_group_aggregates(
    df: DataFrame,
    aggregates: DataFrame | Measured,
    keys: Sequence[str],
    size: str,
    salt_by: str | None = None,
) -> DataFrame:
    """Inner-join a DataFrame to its per-group aggregates, whose ``size`` column holds each group's row count.

    If the aggregates are too large to broadcast, hot keys are salted in proportion to their row count. AQE would
    miss skew caused by identical rows, because they compress to very few bytes.
    ``salt_by`` names a column that varies within a group. Without it, ``df`` must come directly from a scan.
    """
    measured = aggregates if isinstance(aggregates, Measured) else measure(aggregates)
    if measured.is_small:
        return df.join(measured.side(), list(keys))
    aggregates = measured.rows
    num_salts = F.ceil(F.col(size) / ROWS_PER_SALT)
    hot_keys = materialize_join_side(
        aggregates.filter(num_salts > 1).select(*keys, num_salts.alias("salts"))
    )
    # Identical rows can only be salted by position, which is deterministic when a scan is retried.
    salt = F.pmod(
        F.xxhash64(salt_by) if salt_by else F.monotonically_increasing_id(),
        F.coalesce("salts", F.lit(1)),
    )
    return (
        df.join(hot_keys, list(keys), "left")
        .withColumn("salt", salt)
        .join(
            aggregates.withColumn(
                "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
            ),
            [*keys, "salt"],
        )
        .drop("salt", "salts")
    )


def _estimate_memory_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        data_bytes = sum(
            (
                _estimate_memory_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            F.lit(0),
        )
    elif isinstance(kind, MapType):
        key_bytes = _estimate_memory_bytes(F.map_keys(value), ArrayType(kind.keyType))
        data_bytes = key_bytes + _estimate_memory_bytes(
            F.map_values(value), ArrayType(kind.valueType)
        )
    elif isinstance(kind, ArrayType):
        header_bytes = F.lit(2 * _BYTES_PER_VALUE).cast("bigint")
        data_bytes = F.aggregate(
            value,
            header_bytes,
            lambda acc, x: acc + _estimate_memory_bytes(x, kind.elementType),
        )
    elif isinstance(kind, StringType | BinaryType):
        data_bytes = F.octet_length(value)
    else:
        return F.lit(_BYTES_PER_VALUE)
    return F.ifnull(data_bytes, F.lit(0)) + _BYTES_PER_VALUE
