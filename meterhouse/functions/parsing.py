"""Safe casts for raw strings: surrounding whitespace is ignored and unparseable values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

_FULL_TIMESTAMP_LENGTH = len("yyyy-MM-dd HH:mm:ss")
_DOUBLE_PRECISION_DIGITS = 15


def safe_int(text: Column) -> Column:
    """Parse an optionally signed integer. Decimal strings such as ``1.0`` become null."""
    return text.try_cast("int")


def safe_truncated_int(text: Column) -> Column:
    """Parse a number and truncate it toward zero, for counts and codes exported as ``1.0``."""
    # Casting to double alone would also accept Java literals such as ``1f``.
    is_number = safe_decimal(text, precision=18).isNotNull()
    # Casting to double would round a long run of nines up to the next integer.
    first_decimal_only = F.regexp_replace(text, r"(\.\d)\d+\s*$", "$1")
    normalized = F.when(
        F.octet_length(text) > _DOUBLE_PRECISION_DIGITS, first_decimal_only
    ).otherwise(text)
    return F.when(is_number, normalized.try_cast("double").try_cast("int"))


def safe_decimal(text: Column, precision: int = 10) -> Column:
    """Parse a decimal with scale 2, rounding half away from zero. Return null if it overflows ``precision``."""
    return text.try_cast(DecimalType(precision, 2))


def safe_timestamp(text: Column) -> Column:
    """Parse a ``timestamp_ntz``, requiring at least second precision.

    A plain cast would default a truncated value such as ``2025-03`` to midnight, producing a false trip time.
    """
    return F.when(
        F.octet_length(F.trim(text)) >= _FULL_TIMESTAMP_LENGTH,
        text.try_cast("timestamp_ntz"),
    )


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove one trailing ``suffix``, if present."""
    return F.when(
        text.endswith(suffix), F.left(text, F.length(text) - len(suffix))
    ).otherwise(text)
