"""Data quality checks that find violations of constraints Parquet cannot enforce."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from functools import cache, reduce
from math import ceil
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from meterhouse.errors import ConstraintError
from meterhouse.functions.measures import explode_records
from meterhouse.operators.hashes import repeated_hashes
from meterhouse.operators.joins import UNKNOWN_SIZE, get_source_size_bytes
from meterhouse.operators.star import ALL_ROLES, Star

# Each key must be non-null and unique.
FACT_KEYS = ("trip_id", "trip_key")

# Source file bytes per key-counting task, equivalent to a few hundred thousand trips.
_BYTES_PER_COUNTING_TASK = 2**23


def check_unique(df: DataFrame, *keys: str) -> DataFrame:
    """Return duplicate key values with their row counts in ``copies``."""
    return _count_rows_per_key(df, keys).filter(F.col("copies") > 1)


def check_not_null(df: DataFrame, required: Collection[str]) -> DataFrame:
    """Return each column's null count and whether it passes the not-null check, in a single pass."""
    counts = df.agg(
        F.count("*").alias("total_rows"),
        *[F.count(name).alias(name) for name in df.columns],
    )
    records = [
        {
            "column_name": F.lit(name),
            "total_rows": F.col("total_rows"),
            "null_rows": F.col("total_rows") - F.col(name),
            "is_required": F.lit(name in required),
        }
        for name in df.columns
    ]
    return counts.select(explode_records(*records)).withColumn(
        "passed", ~F.col("is_required") | (F.col("null_rows") == 0)
    )


def check_foreign_keys(facts: DataFrame, star: Star) -> DataFrame:
    """Return one row per fact row and foreign key with no matching dimension row. Null foreign keys are allowed."""
    return (
        star.probe(facts, *ALL_ROLES)
        .select("trip_id", _orphan_foreign_keys())
        .filter("column_name IS NOT NULL")
    )


def check_domain(
    df: DataFrame, column: str, allowed_values: Collection[str]
) -> DataFrame:
    """Return rows where ``column`` is not in ``allowed_values``. Nulls are allowed."""
    return df.filter(~F.col(column).isin(*allowed_values))


def check_widths(df: DataFrame, length_limits: Mapping[str, int]) -> DataFrame:
    """Return each checked column's maximum string length and count of rows over its limit, in a single pass."""
    length_stats = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(limit).alias("width_limit"),
            F.count_if(F.length(name) > limit).alias("too_long_rows"),
            F.max(F.length(name)).alias("max_length"),
        )
        for name, limit in length_limits.items()
    ]
    return df.agg(F.array(*length_stats).alias("widths")).select(F.inline("widths"))


def find_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return null and duplicate values of a primary or unique key as ``rule`` and ``value``."""
    invalid_keys = _count_rows_per_key(df, [key]).filter(f"{key} IS NULL OR copies > 1")
    return invalid_keys.selectExpr(
        f"'null or repeated {key}' AS rule", f"string({key}) AS value"
    )


def find_fact_violations(facts: DataFrame, star: Star) -> DataFrame:
    """Return null or duplicate fact keys and orphaned foreign keys as ``rule`` and ``value``, in a single pass."""
    weights = (
        star.probe(facts, *ALL_ROLES).select(_constraint_weights()).filter("weight > 0")
    )
    total_weights = weights.groupBy("rule", "number", "text").agg(
        F.sum("weight").alias("weight")
    )
    return total_weights.filter("weight > 1").selectExpr(
        "rule", "coalesce(text, string(number)) AS value"
    )


def may_have_violations(facts: DataFrame, star: Star) -> bool:
    """Return False only if :func:`find_fact_violations` would be empty. Checks every row but shuffles only hashes."""
    null_checks = [F.isnull(key) for key in FACT_KEYS]
    orphan_checks = [F.col(role.column).isNotNull() & ~role.found for role in ALL_ROLES]
    # A row with a null key or orphaned foreign key emits its key hash twice, so the duplicate check catches it too.
    key_hash = F.xxhash64("trip_key")
    id_hash = F.when(reduce(or_, null_checks + orphan_checks), key_hash).otherwise(
        F.xxhash64("trip_id")
    )
    hashes = star.probe(facts, *ALL_ROLES).select(
        key_hash.alias("key_hash"), id_hash.alias("id_hash")
    )
    return repeated_hashes(hashes).count() > 0


def require_no_violations(violations: DataFrame, subject: str) -> None:
    """Raise ``ConstraintError`` with the violation count and an example if there are any violations."""
    observation = Observation()
    example = F.expr("min(rule || ': ' || ifnull(value, 'null')) AS example")
    violations.observe(observation, F.count("*").alias("count"), example).write.format(
        "noop"
    ).mode("append").save()
    if count := observation.get["count"]:
        raise ConstraintError(
            f"{subject} break their constraints {count} times; {observation.get['example']}"
        )


def _count_rows_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count rows per key as ``copies``, scaling the number of partitions with the table size.

    Keys are nearly all distinct, so a task holds about one counter per input row. Large tables are therefore
    pre-aggregated only within each Arrow batch before the shuffle, which is enough to limit skew from a hot key.
    """
    spark = df.sparkSession
    size_bytes = get_source_size_bytes(df)
    key_values = df.select(*keys)
    n_partitions = ceil(size_bytes / _BYTES_PER_COUNTING_TASK)
    # Adaptive query execution may coalesce shuffle partitions to one per core, however many are configured.
    min_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    if size_bytes >= UNKNOWN_SIZE or n_partitions <= min_partitions:
        return df.groupBy(*keys).agg(F.count("*").alias("copies"))

    def count_keys_per_batch(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = (
                pa.table(batch)
                .group_by(batch.column_names, use_threads=False)
                .aggregate([([], "count_all")])
            )
            yield from counts.rename_columns(
                [*batch.column_names, "copies"]
            ).to_batches()

    partial_counts = key_values.mapInArrow(
        count_keys_per_batch,
        key_values.selectExpr("*", "bigint(NULL) AS copies").schema,
    )
    return (
        partial_counts.repartition(n_partitions, *key_values.columns)
        .groupBy(*key_values.columns)
        .agg(F.sum("copies").alias("copies"))
    )


@cache
def _constraint_weights() -> Column:
    """Expand each fact row into a weight per rule and value, where a total above 1 indicates a violation.

    Each occurrence of a unique key has weight 1. A null key or orphaned foreign key has weight 2, so it always fails.
    """
    rule_exprs = [
        ("'null or repeated trip_id'", "trip_id", "NULL", "if(trip_id IS NULL, 2, 1)"),
        (
            "'null or repeated trip_key'",
            "NULL",
            "trip_key",
            "if(trip_key IS NULL, 2, 1)",
        ),
    ]
    for name in (role.column for role in ALL_ROLES):
        rule_exprs.append(
            (
                f"'unknown {name}'",
                name,
                "NULL",
                f"if({name} IS NOT NULL AND found_{name} IS NULL, 2, 0)",
            )
        )
    return F.expr(
        f"stack({len(rule_exprs)}, {', '.join(map(', '.join, rule_exprs))}) AS (rule, number, text, weight)"
    )


@cache
def _orphan_foreign_keys() -> Column:
    violations = [
        F.when(
            F.col(role.column).isNotNull() & ~role.found,
            F.struct(
                F.lit(role.column).alias("column_name"),
                F.col(role.column).alias("missing_id"),
            ),
        )
        for role in ALL_ROLES
    ]
    return F.inline(F.array(*violations))
