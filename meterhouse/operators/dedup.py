"""Deterministic deduplication of trips by trip key."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterhouse.functions.keys import KEY_FIELDS
from meterhouse.operators.hashes import repeated_hashes
from meterhouse.operators.joins import measure
from meterhouse.schemas import TRIP_FIELDS
from meterhouse.session import materialize

# Trip keys share a long date prefix, which makes them slow to sort. Grouping and joining on the hash first
# resolves nearly every comparison with a single long, while the full key guards against hash collisions.
HASHED_KEY = ["key_hash", "trip_key"]

# Duplicates have identical key columns but may differ in their non-key columns.
KEY_COLUMNS = [TRIP_FIELDS[field][0] for field in KEY_FIELDS]
NON_KEY_COLUMNS = [name for name, _ in TRIP_FIELDS.values() if name not in KEY_COLUMNS]


def with_key_hash(rows: DataFrame) -> DataFrame:
    """Add ``key_hash`` if it is missing. An existing column is reused to preserve partitioning and sort order."""
    return (
        rows
        if "key_hash" in rows.columns
        else rows.withColumn("key_hash", F.xxhash64("trip_key"))
    )


def dedup_trips(clean_trips: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return one row per trip key and ``within`` group, with the original row count in ``copies``.

    Keeps the row that sorts first by its columns in table order, nulls last, whether or not its codes are valid.
    Partial aggregation reduces heavily duplicated keys, e.g. from a stuck meter, to one row per task before the
    shuffle. Trailing non-key columns can be omitted without affecting the result for the remaining columns.
    """
    names = tuple(
        name for name, _ in TRIP_FIELDS.values() if name in clean_trips.columns
    )
    return (
        with_key_hash(clean_trips)
        .groupBy(*HASHED_KEY, *within)
        .agg(_select_survivor(names), F.count("*").alias("copies"))
        .selectExpr(
            *within, *[f"survivor.{name}" for name in names], *HASHED_KEY, "copies"
        )
    )


def dedup_with_hash_prefilter(clean_trips: DataFrame) -> DataFrame:
    """Deduplicate like :func:`dedup_trips`, optimized for large inputs that are cheap to rescan.

    A row with a unique key hash has no duplicates, so only rows with repeated hashes are sorted and shuffled.
    Falls back to deduplicating all rows if the repeated hashes exceed the broadcast limit.
    """
    hashed = with_key_hash(clean_trips)
    duplicate_hashes = measure(
        repeated_hashes(hashed.select("key_hash")).toDF("key_hash")
    )
    if not duplicate_hashes.is_small:
        return dedup_trips(clean_trips)
    deduped = materialize(
        dedup_trips(hashed.join(duplicate_hashes.side(), "key_hash", "left_semi"))
    )
    unique_trips = hashed.join(
        duplicate_hashes.side(), "key_hash", "left_anti"
    ).withColumn("copies", F.lit(1))
    return unique_trips.select(deduped.columns).union(deduped)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``.

    Spark applies the top-1 window limit before and after the shuffle, so a hot key shuffles one row per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("place", row_number).filter(F.col("place") == 1).drop("place")
    )


@cache
def _select_survivor(names: tuple[str, ...]) -> Column:
    nulls_last = [
        expr
        for name in names
        if name in NON_KEY_COLUMNS
        for expr in (F.isnull(name), name)
    ]
    return F.min(
        F.struct(*nulls_last, *[name for name in names if name in KEY_COLUMNS])
    ).alias("survivor")
