"""Parse and validate staged text rows into typed trips with trip keys."""

from collections.abc import Callable
from functools import cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterhouse.functions.keys import trip_key
from meterhouse.functions.measures import first_matching_label
from meterhouse.functions.parsing import (
    safe_decimal,
    safe_int,
    safe_timestamp,
    safe_truncated_int,
)
from meterhouse.schemas import INT, TEXT, TRIP_FIELDS, TIMESTAMP_NTZ

REJECT_REASONS = ("bad_time", "bad_distance", "bad_total", "bad_order", "wrong_year")

# Integer fields that the source formats as floats.
_FLOAT_FORMATTED_FIELDS = ("passenger_count", "ratecodeid")
_VALIDATED_FIELDS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "trip_distance",
    "total_amount",
)


def parse_field(field: str, text: Column) -> Column:
    """Parse text as the given staging field's data type. Blank, malformed or out-of-range values become null."""
    _, data_type = TRIP_FIELDS[field]
    if data_type == TEXT:
        return text
    if data_type == TIMESTAMP_NTZ:
        return safe_timestamp(text)
    if data_type == INT:
        return (
            safe_truncated_int(text)
            if field in _FLOAT_FORMATTED_FIELDS
            else safe_int(text)
        )
    return safe_decimal(text, data_type.precision)


@cache
def typed(field: str) -> Column:
    """Parse a staging column into its target data type."""
    return parse_field(field, F.col(field))


@cache
def reject_reason(year: int) -> Column:
    """Return the first validation rule a staged row fails, or null if it is a valid trip in ``year``.

    Values are rounded before validation, so a distance of -0.004 passes. Negative amounts other than the total,
    and unknown codes, do not cause rejection.
    """
    rules = _rules(typed, year)
    return first_matching_label(
        {reason: ~rules[reason].eqNullSafe(True) for reason in REJECT_REASONS}
    )


def parse_trips(staged_trips: DataFrame) -> DataFrame:
    """Parse the trip fields of every staged row and add its trip key. Other columns pass through unchanged.

    The trip key fields are required; all other fields are optional.
    """
    return staged_trips.select(*_typed_columns(tuple(staged_trips.columns), typed))


def clean_trips(staged_trips: DataFrame, year: int) -> DataFrame:
    """Return the valid trips in ``year`` with parsed fields and trip keys. Does not deduplicate or shuffle."""
    valid_trips = staged_trips.select("*", _parse_validated_fields()).filter(
        _is_valid(year)
    )
    return valid_trips.select(
        *_typed_columns(tuple(staged_trips.columns), _get_parsed_field)
    )


def get_rejected_trips(staged_trips: DataFrame, year: int) -> DataFrame:
    """Return the original staged rows that :func:`clean_trips` drops, with an added ``reject_reason``."""
    return staged_trips.withColumn("reject_reason", reject_reason(year)).filter(
        F.col("reject_reason").isNotNull()
    )


def _rules(value_of: Callable[[str], Column], year: int) -> dict[str, Column]:
    pickup = value_of("tpep_pickup_datetime")
    dropoff = value_of("tpep_dropoff_datetime")
    return {
        "bad_time": pickup.isNotNull() & dropoff.isNotNull(),
        "bad_distance": value_of("trip_distance") >= 0,
        "bad_total": value_of("total_amount") >= 0,
        "bad_order": pickup < dropoff,
        "wrong_year": F.year(pickup) == year,
    }


@cache
def _parse_validated_fields() -> Column:
    """Parse the fields used in validation. Spark cannot inline a generator, so ``explode`` avoids repeated parsing."""
    return F.explode(
        F.array(F.struct(*[typed(field).alias(field) for field in _VALIDATED_FIELDS]))
    ).alias("judged")


def _get_parsed_field(field: str) -> Column:
    return F.col(f"judged.{field}") if field in _VALIDATED_FIELDS else typed(field)


@cache
def _is_valid(year: int) -> Column:
    return reduce(and_, _rules(_get_parsed_field, year).values())


@cache
def _typed_columns(
    staged: tuple[str, ...], value_of: Callable[[str], Column]
) -> list[Column | str]:
    parsed_cols = [
        value_of(field).alias(name)
        for field, (name, _) in TRIP_FIELDS.items()
        if field in staged
    ]
    return [
        *[name for name in staged if name not in TRIP_FIELDS],
        *parsed_cols,
        trip_key().alias("trip_key"),
    ]
