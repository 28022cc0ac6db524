"""Transform cleaned trips into fact table rows."""

from collections.abc import Sequence
from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.keys import (
    KEY_FIELDS,
    KEY_SEPARATOR,
    get_key_field,
    split_trip_key,
    pickup_month,
)
from meterhouse.functions.parsing import remove_suffix
from meterhouse.functions.wallclock import minute_from_key, minute_key
from meterhouse.operators.cleaning import parse_field
from meterhouse.operators.dedup import (
    HASHED_KEY,
    dedup_with_hash_prefilter,
    dedup_trips,
    first_per_key,
    with_key_hash,
)
from meterhouse.operators.joins import join_group_aggregates
from meterhouse.operators.star import CODE_ROLES, Star
from meterhouse.schemas import FACTS, TRIP_FIELDS
from meterhouse.session import materialize

# All fact columns except the surrogate key and the natural key.
VALUE_COLUMNS = [name for name in FACTS.columns if name not in ("trip_id", "trip_key")]
MINUTE_ID_COLUMNS = ("pickup_datetime_id", "dropoff_datetime_id")

# Range partitioning key in pickup order, salted with the hash so that a hot minute can span several tasks.
_RANGE_KEY_SQL = "pickup_datetime_id * 1024 + pmod(key_hash, 1024)"
_SAMPLE_FRACTION = 0.02


def project_facts(deduped_trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Project deduplicated trips to facts without ``trip_id``. Minute ids are computed to avoid two joins."""
    return deduped_trips.select(*keep, *HASHED_KEY, *_fact_value_columns())


def build_candidate_facts(
    clean_trips: DataFrame, star: Star, sift: bool = False
) -> DataFrame:
    """Deduplicate trips and return facts for those whose zones and codes exist in the dimensions.

    Deduplication runs first, so a trip is dropped if its retained row has an unknown code, even if a duplicate
    was valid. ``sift`` enables the hash prefilter, which affects performance but not the result.
    """
    return star.known(
        project_facts(
            dedup_with_hash_prefilter(clean_trips) if sift else dedup_trips(clean_trips)
        ),
        *CODE_ROLES,
    )


def build_candidate_facts_by_file(
    clean_trips: DataFrame,
    star: Star,
    latest_wins: bool = False,
    file: str = "source_file",
) -> DataFrame:
    """Deduplicate and validate per file, then take each trip from the first (or last) file with a valid fact for it.

    This is a single-pass equivalent of loading the files sequentially, ordered by the ``file`` column.
    """
    facts = project_facts(dedup_trips(clean_trips, within=[file]), keep=[file])
    return first_per_key(
        star.known(facts, *CODE_ROLES),
        HASHED_KEY,
        [F.desc(file) if latest_wins else F.asc(file)],
    )


def filter_new_trips(candidates: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Return candidates whose trip key is not stored yet. The anti join reuses the deduplication shuffle."""
    return with_key_hash(candidates).join(
        with_key_hash(stored_facts.select("trip_key")), HASHED_KEY, "left_anti"
    )


def estimate_pickup_bounds(clean_trips: DataFrame, num_partitions: int) -> list[int]:
    """Estimate balanced range partition bounds on pickup time from a two-column sample of a large input."""
    range_keys = project_facts(
        with_key_hash(clean_trips.sample(_SAMPLE_FRACTION, seed=0))
    ).selectExpr(f"{_RANGE_KEY_SQL} AS place")
    return [
        int(bound)
        for bound in range_keys.approxQuantile(
            "place",
            [n / num_partitions for n in range(num_partitions)],
            0.05 / num_partitions,
        )[1:]
    ]


def assign_trip_ids(
    facts: DataFrame, last_id: int, num_partitions: int, bounds: Sequence[int] = ()
) -> DataFrame:
    """Range-partition facts by pickup time and assign each a ``trip_id`` greater than ``last_id``.

    Each month spans adjacent partitions, so a write produces at most num_partitions + months files. Row r of
    partition p gets the id last_id + 1 + r * num_partitions + p, which needs no coordination and leaves few gaps.
    A retried task may reorder its rows, so write the result unchanged and read the ids back from storage.

    Without ``bounds`` from :func:`estimate_pickup_bounds`, Spark computes all facts an extra time to pick the ranges.
    """
    if num_partitions == 1:
        partitioned = facts.coalesce(1)
    elif bounds:
        partitioned = with_key_hash(facts).repartitionById(
            num_partitions, F.expr(_range_index_sql(bounds))
        )
    else:
        partitioned = with_key_hash(facts).repartitionByRange(
            num_partitions, "pickup_datetime_id", "key_hash"
        )
    row_index_sql = f"monotonically_increasing_id() % {2**33}"
    return partitioned.withColumn(
        "trip_id",
        F.expr(
            f"{row_index_sql} * {num_partitions} + spark_partition_id() + {last_id + 1}"
        ),
    )


def get_stored_versions(stored_facts: DataFrame) -> DataFrame:
    """Return each stored trip key with its fact in the ``stored`` struct, keeping the oldest of any duplicates."""
    versions = with_key_hash(stored_facts).select(
        *HASHED_KEY,
        F.struct("trip_id", pickup_month().alias("pickup_month"), *VALUE_COLUMNS).alias(
            "stored"
        ),
    )
    return first_per_key(versions, HASHED_KEY, ["stored.trip_id"])


def differs_from_stored(columns: Sequence[str]) -> Column:
    """Return whether any of the columns differs from its field in ``stored``, using null-safe equality."""
    return ~F.struct(*columns).eqNullSafe(
        F.struct(*[f"stored.{name}" for name in columns])
    )


def detect_fact_changes(candidates: DataFrame, stored_facts: DataFrame) -> DataFrame:
    """Return the candidates that an upsert would insert or update, with the ``stored_trip_id`` they replace."""
    return (
        candidates.join(get_stored_versions(stored_facts), HASHED_KEY, "left")
        .filter(F.col("stored").isNull() | differs_from_stored(VALUE_COLUMNS))
        .select(
            F.col("stored.trip_id").alias("stored_trip_id"), "trip_key", *VALUE_COLUMNS
        )
    )


def plan_key_repairs(facts: DataFrame) -> DataFrame:
    """Plan the changes needed to strip a trailing separator from trip keys and deduplicate the result.

    Among facts with the same repaired key, the oldest is kept and marked ``rekeyed`` if its key changes. The
    rest are marked ``deleted``.
    """
    keys = facts.select(
        "trip_id",
        F.col("trip_key").alias("old_key"),
        remove_suffix(F.col("trip_key"), KEY_SEPARATOR).alias("trip_key"),
        pickup_month().alias("pickup_month"),
    ).transform(with_key_hash)
    is_rekeyed = F.col("old_key") != F.col("trip_key")
    affected_keys = (
        keys.groupBy(*HASHED_KEY)
        .agg(
            F.min("trip_id").alias("kept_trip_id"),
            F.count("*").alias("holders"),
            F.bool_or(is_rekeyed).alias("any_rekeyed"),
        )
        .filter("holders > 1 OR any_rekeyed")
    )
    is_duplicate = F.col("trip_id") != F.col("kept_trip_id")
    return (
        join_group_aggregates(keys, affected_keys, HASHED_KEY, size="holders")
        .filter(is_duplicate | is_rekeyed)
        .select(
            "trip_id",
            "old_key",
            F.col("trip_key").alias("repaired_key"),
            "kept_trip_id",
            F.when(is_duplicate, "deleted").otherwise("rekeyed").alias("repair_action"),
            "pickup_month",
        )
    )


def with_parsed_key_values(
    facts: DataFrame, fields: Sequence[str] = KEY_FIELDS
) -> DataFrame:
    """Add ``in_key``, a struct of the fact columns parsed from the given fields of the trip key."""
    parsed_fields = {
        TRIP_FIELDS[field][0]: parse_field(field, get_key_field(F.col("in_key"), field))
        for field in fields
    }
    fact_columns = [
        (
            minute_key(F.col(f"in_key.{name}")).alias(f"{name}_id")
            if name.endswith("datetime")
            else f"in_key.{name}"
        )
        for name in parsed_fields
    ]
    return (
        facts.withColumn("in_key", split_trip_key())
        .withColumn(
            "in_key",
            F.struct(*[value.alias(name) for name, value in parsed_fields.items()]),
        )
        .withColumn("in_key", F.struct(*fact_columns))
    )


def plan_minute_id_repairs(facts: DataFrame) -> DataFrame:
    """Return old and new ids for facts with a null or invalid minute id that is recoverable from the trip key."""
    is_invalid = {
        name: minute_from_key(F.col(name)).isNull() for name in MINUTE_ID_COLUMNS
    }
    new_ids = [
        F.coalesce(F.when(is_invalid[name], F.col(f"in_key.{name}")), name).alias(name)
        for name in MINUTE_ID_COLUMNS
    ]
    old_ids = [f"old_{name}" for name in MINUTE_ID_COLUMNS]
    invalid_facts = facts.filter(reduce(or_, is_invalid.values()))
    repairs = with_parsed_key_values(
        invalid_facts, ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
    ).select(
        "trip_id",
        *[F.col(name).alias(old) for name, old in zip(MINUTE_ID_COLUMNS, old_ids)],
        *new_ids,
    )
    # Materialize first to prevent predicate pushdown, which would re-parse the key for each term of the filter.
    return materialize(repairs).filter(
        ~F.array(*old_ids).eqNullSafe(F.array(*MINUTE_ID_COLUMNS))
    )


def _range_index_sql(bounds: Sequence[int], offset: int = 0) -> str:
    """Build SQL that finds a fact's range partition index by binary search over the ascending bounds."""
    if not bounds:
        return str(offset)
    mid = len(bounds) // 2
    lower = _range_index_sql(bounds[:mid], offset)
    upper = _range_index_sql(bounds[mid + 1 :], offset + mid + 1)
    return f"CASE WHEN {_RANGE_KEY_SQL} <= {bounds[mid]} THEN {lower} ELSE {upper} END"


@cache
def _fact_value_columns() -> list[Column]:
    derived = {
        "pickup_datetime_id": minute_key(F.col("pickup_datetime")),
        "dropoff_datetime_id": minute_key(F.col("dropoff_datetime")),
        "payment_type_id": F.col("payment_type"),
    }
    return [
        derived.get(name, F.col(name)).cast(FACTS.columns[name]).alias(name)
        for name in VALUE_COLUMNS
    ]
