"""Shared aggregation, ratio and reshaping expressions. Monetary amounts are summed as decimals, never as doubles."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from meterhouse.schemas import CHARGE_COLUMNS, MONEY

TOTAL_TYPE = DecimalType(20, 2)


def _column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def decimal_sum(amount: Column | str) -> Column:
    """Return the exact decimal sum, or null if there are no non-null values."""
    return F.sum(amount).cast(TOTAL_TYPE)


def decimal_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact decimal sum, or 0 if there are no non-null values."""
    return F.coalesce(decimal_sum(amount), F.lit(0).cast(TOTAL_TYPE))


def row_sum(columns: Iterable[Column]) -> Column:
    """Sum the given columns row-wise."""
    return reduce(add, columns)


def sum_of_charges() -> Column:
    """Sum the nine charge columns of a fact row, treating nulls as 0."""
    return row_sum(
        F.coalesce(charge, F.lit(0).cast(MONEY)) for charge in CHARGE_COLUMNS
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide without rounding, returning null if the denominator is 0."""
    return F.try_divide(
        _column(numerator).cast("double"), _column(denominator).cast("double")
    )


def share_of_group(value_column: str, *group_columns: str) -> Column:
    """Return each row's share of its group total. Uses a window function, so apply it to aggregated rows only."""
    return safe_divide(
        value_column, F.sum(value_column).over(Window.partitionBy(*group_columns))
    )


def month_index() -> Column:
    """Combine ``year`` and ``month`` into an index that is consecutive across year boundaries."""
    return F.col("year") * 12 + F.col("month")


def previous_month_value(value_column: str, *group_columns: str) -> Column:
    """Return the group's value for the previous calendar month, or null if that month has no row."""
    window = Window.partitionBy(*group_columns).orderBy("year", "month")
    is_consecutive = F.lag(month_index()).over(window) == month_index() - 1
    return F.when(is_consecutive, F.lag(value_column).over(window))


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none match."""
    return F.coalesce(
        *[F.when(condition, label) for label, condition in conditions.items()],
        F.lit(otherwise)
    )


def explode_records(*records: dict[str, Column]) -> Column:
    """Explode each input row into one row per record. All records must have the same field names."""
    structs = [
        F.struct(*[value.alias(name) for name, value in record.items()])
        for record in records
    ]
    return F.inline(F.array(*structs))
