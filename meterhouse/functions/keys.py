"""Expressions for the trip key and the month keys used to partition trips."""

import re
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterhouse.functions.parsing import remove_suffix

KEY_SEPARATOR = "|"

# Raw fields that make up a trip's natural key, in key order.
KEY_FIELDS = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "pulocationid",
    "dolocationid",
    "vendorid",
    "trip_distance",
    "total_amount",
)


def build_delimited_key(*columns: str) -> Column:
    """Concatenate string columns into a key. Nulls become empty strings because ``concat_ws`` would skip them."""
    return F.concat_ws(
        KEY_SEPARATOR, *[F.coalesce(column, F.lit("")) for column in columns]
    )


@cache
def trip_key() -> Column:
    """Build the natural key of a staged row. It uses raw strings, so ``2.5`` and ``2.50`` give different keys."""
    return build_delimited_key(*KEY_FIELDS)


def split_trip_key() -> Column:
    """Split a stored trip key, ignoring one trailing separator. Return null if it has too few parts."""
    parts = F.split(
        remove_suffix(F.col("trip_key"), KEY_SEPARATOR), re.escape(KEY_SEPARATOR)
    )
    return F.when(F.size(parts) >= len(KEY_FIELDS), parts)


def get_key_field(parts: Column, field: str) -> Column:
    """Extract a raw field from :func:`split_trip_key`. In a clean trip, only the vendor can contain a separator."""
    field_idx = KEY_FIELDS.index(field)
    vendor_idx = KEY_FIELDS.index("vendorid")
    if field_idx == vendor_idx:
        return F.array_join(
            F.slice(parts, vendor_idx + 1, F.array_size(parts) - len(KEY_FIELDS) + 1),
            KEY_SEPARATOR,
        )
    return F.element_at(
        parts, field_idx + 1 if field_idx < vendor_idx else field_idx - len(KEY_FIELDS)
    )


@cache
def pickup_month() -> Column:
    """Extract yyyyMM from ``pickup_datetime_id`` without checking that the id is a valid minute."""
    return F.expr("pickup_datetime_id div 1000000")


@cache
def key_month() -> Column:
    """Extract the leading month of a trip key as yyyyMM, or 0 if there is none.

    The result depends only on the key string, so key lookups can prune all other key months even when
    stored facts have an incorrect or missing pickup minute.
    """
    digits = F.replace(F.substring(F.ltrim("trip_key"), 1, len("yyyy-MM")), F.lit("-"))
    lower_bound, upper_bound = 190001, 219913
    # Reference ``digits`` only once, because a filter would re-parse the string for each reference. Values below
    # the range wrap around to high values; high or null values are clamped to ``upper_bound``, which maps to 0.
    wrapped = (
        F.pmod(digits.try_cast("bigint") - lower_bound, F.lit(10**8)) + lower_bound
    )
    return F.least(wrapped, F.lit(upper_bound)) % upper_bound
