"""Calendar arithmetic on ``timestamp_ntz`` values that does not depend on the session time zone.

``date_trunc``, ``date_format`` and ``timestampdiff`` are avoided because they convert through the session
time zone and shift timestamps that fall in a daylight-saving gap.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 24 * 60
SUNDAY, SATURDAY = 1, 7

_EPOCH = datetime(1970, 1, 1)


def wallclock_literal(timestamp: datetime | None) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal; ``lit`` alone would apply the system time zone."""
    return F.lit(timestamp and timestamp.isoformat()).cast("timestamp_ntz")


def date_literal(day: date) -> Column:
    """Create a date literal without any time zone conversion."""
    return F.lit(day.isoformat()).cast("date")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock seconds from ``start`` to ``end``, truncated toward zero."""
    return (end - start).cast("bigint")


def epoch_minute(timestamp: Column) -> Column:
    """Return the minutes since the Unix epoch, so durations can be computed by subtraction."""
    epoch_day = F.unix_date(timestamp.cast("date")).cast("bigint")
    return epoch_day * MINUTES_PER_DAY + F.hour(timestamp) * 60 + F.minute(timestamp)


def from_epoch_minute(minute: Column) -> Column:
    """Convert an :func:`epoch_minute` value to the timestamp at the start of that minute."""
    return wallclock_literal(_EPOCH) + minute * F.expr("INTERVAL 1 MINUTE")


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return from_epoch_minute(epoch_minute(timestamp) - F.minute(timestamp))


def month_key(timestamp: Column) -> Column:
    """Convert a timestamp to a yyyyMM integer key."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def minute_key(timestamp: Column) -> Column:
    """Convert a timestamp to the yyyyMMddHHmm integer key of the minute dimension."""
    date_key = month_key(timestamp).cast("bigint") * 100 + F.dayofmonth(timestamp)
    return (date_key * 100 + F.hour(timestamp)) * 100 + F.minute(timestamp)


def minute_from_key(key: Column) -> Column:
    """Convert a yyyyMMddHHmm key to a timestamp, or null if it is not a valid date and time."""
    year = F.floor(key / 10**8).try_cast("int")
    other_fields = [
        (F.floor(key / 10**exponent) % 100).cast("int") for exponent in (6, 4, 2, 0)
    ]
    return F.when(
        year.between(1000, 9999),
        F.try_make_timestamp_ntz(year, *other_fields, F.lit(0)),
    )


def calendar_attributes(timestamp: Column) -> list[Column]:
    """Build the eleven minute dimension columns from a timestamp already truncated to the minute."""
    day_of_week = F.dayofweek(timestamp)
    return [
        minute_key(timestamp).alias("datetime_id"),
        timestamp.alias("full_datetime"),
        timestamp.cast("date").alias("cal_date"),
        F.year(timestamp).alias("cal_year"),
        F.quarter(timestamp).alias("cal_quarter"),
        F.month(timestamp).alias("cal_month"),
        F.dayofmonth(timestamp).alias("cal_day"),
        F.hour(timestamp).alias("cal_hour"),
        F.minute(timestamp).alias("cal_minute"),
        day_of_week.alias("day_of_week"),
        day_of_week.isin(SUNDAY, SATURDAY).alias("is_weekend"),
    ]
