"""Date and time arithmetic on local timestamps (``timestamp_ntz``).

``timestampdiff``, ``date_trunc`` and ``timestamp_micros`` convert through the session time zone, which shifts
timestamps around daylight saving transitions. These expressions are independent of the session time zone.
They use ``unix_timestamp`` where second precision is enough, and slower interval arithmetic otherwise.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    explode,
    expr,
    floor,
    get,
    lit,
    sequence,
    trunc,
    unix_timestamp,
    weekday,
    when,
)

from farehouse.functions import ColumnOrName, as_column

MICROSECOND = timedelta(microseconds=1)
MILLISECOND = timedelta(milliseconds=1)
SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)

EPOCH = datetime(1970, 1, 1)
DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# Epoch values below these magnitudes are read as seconds and milliseconds respectively, larger ones as microseconds.
EPOCH_SECONDS_LIMIT = 10**11
EPOCH_MILLIS_LIMIT = 10**14


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def interval_literal(duration: timedelta) -> Column:
    """Build a day-time interval literal."""
    seconds, microseconds = divmod(duration // MICROSECOND, 1_000_000)
    return expr(f"INTERVAL {seconds} SECONDS {microseconds} MICROSECONDS")


def time_bucket_index(
    timestamp: ColumnOrName, unit: timedelta, origin: datetime = datetime.min
) -> Column:
    """Return the number of whole units between ``origin`` and a later timestamp."""
    return call_function(
        "div",
        as_column(timestamp) - timestamp_ntz_literal(origin),
        interval_literal(unit),
    )


def time_bucket_start(
    bucket_index: ColumnOrName, unit: timedelta, origin: datetime = datetime.min
) -> Column:
    """Return the timestamp ``bucket_index`` units after ``origin``."""
    return timestamp_ntz_literal(origin) + interval_literal(unit) * as_column(
        bucket_index
    )


def from_epoch(epoch_value: ColumnOrName, unit: timedelta = MICROSECOND) -> Column:
    """Convert a Unix epoch value in the given unit to a timestamp, or null if outside the years 1 to 9999."""
    epoch_value = as_column(epoch_value)
    in_range = epoch_value.between(
        (datetime.min - EPOCH) // unit, (datetime.max - EPOCH) // unit
    )
    return when(in_range, time_bucket_start(epoch_value, unit, EPOCH))


def infer_epoch_unit(epoch_value: ColumnOrName) -> Column:
    """Infer the unit of an epoch value from its magnitude, returning ``missing`` for null."""
    epoch_value = as_column(epoch_value)
    return (
        when(epoch_value.isNull(), "missing")
        .when(
            epoch_value.between(1 - EPOCH_SECONDS_LIMIT, EPOCH_SECONDS_LIMIT - 1),
            "seconds",
        )
        .when(
            epoch_value.between(1 - EPOCH_MILLIS_LIMIT, EPOCH_MILLIS_LIMIT - 1),
            "milliseconds",
        )
        .otherwise("microseconds")
    )


def from_epoch_inferred_unit(epoch_value: ColumnOrName) -> Column:
    """Apply :func:`from_epoch` with the unit given by :func:`infer_epoch_unit`."""
    unit = infer_epoch_unit(epoch_value)
    return (
        when(unit == "seconds", from_epoch(epoch_value, SECOND))
        .when(unit == "milliseconds", from_epoch(epoch_value, MILLISECOND))
        .otherwise(from_epoch(epoch_value, MICROSECOND))
    )


def seconds_between_sql(start: str, end: str) -> str:
    """Build SQL to subtract two timestamps (1970 or later), each truncated to seconds: 0.9 s to 2.1 s gives 2."""
    return f"(unix_timestamp({end}) - unix_timestamp({start}))"


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return the index of the hour containing the timestamp, counted from 1970-01-01."""
    return floor(unix_timestamp(timestamp) / 3600)


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the calendar month as a date."""
    return trunc(as_column(timestamp).cast("date"), "month")


def in_period(time_col: str, start: date, end: date) -> Column:
    """Check whether a timestamp is in ``[start, end)``, in a form that supports Parquet predicate pushdown."""
    return expr(
        f"{time_col} >= TIMESTAMP_NTZ '{start.isoformat()}' AND {time_col} < TIMESTAMP_NTZ '{end.isoformat()}'"
    )


def in_year(time_col: str, year: int) -> Column:
    """Check whether a timestamp falls in the given year."""
    return in_period(time_col, date(year, 1, 1), date(year + 1, 1, 1))


def in_month(time_col: str, day: date) -> Column:
    """Check whether a timestamp falls in the calendar month containing ``day``."""
    first_day = day.replace(day=1)
    return in_period(
        time_col, first_day, (first_day + timedelta(days=31)).replace(day=1)
    )


def day_name(day: ColumnOrName) -> Column:
    """Return the weekday name (Mon to Sun), like ``dayname`` but without a per-row locale lookup."""
    return get(lit(DAY_NAMES), weekday(day))


def is_weekend(day: ColumnOrName) -> Column:
    """Check whether a date is a Saturday or Sunday."""
    return weekday(day) >= 5


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per date from ``start_date`` to ``end_date``, inclusive."""
    return explode(sequence(lit(start_date), lit(end_date)))


def explode_year_dates(year: int) -> Column:
    """Generate one row per date in the given year."""
    return explode_date_range(date(year, 1, 1), date(year, 12, 31))


def days_in_year(year: int) -> int:
    """Return the number of days in the year: 365, or 366 in a leap year."""
    return (date(year + 1, 1, 1) - date(year, 1, 1)).days
