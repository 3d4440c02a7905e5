"""Date arithmetic on timestamps without a time zone (`timestamp_ntz`).

These helpers never format a timestamp or convert it to an instant, so the session time zone
and its daylight-saving gaps cannot shift a sale's timestamp.
"""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from starload.functions.columns import ColumnOrName, as_column


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Build a `timestamp_ntz` literal, treating a date as midnight on that day."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def timestamp_to_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def date_key(timestamp: ColumnOrName) -> Column:
    """Return the date dimension key as a YYYYMMDD integer."""
    day = timestamp_to_date(timestamp)
    return F.year(day).cast("bigint") * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a YYYYMMDD date dimension key to a date."""
    key_col = as_column(key)
    return F.make_date(
        F.floor(key_col / 10_000), F.floor(key_col / 100) % 100, key_col % 100
    )


def month_start(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp_to_date(timestamp), "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def offset_day_in_list(day: ColumnOrName, days: Sequence[date], offset: int) -> Column:
    """Return the date at a signed `offset` from `day` in `days`, or null if out of bounds. `day` must be in `days`."""
    days_array = F.lit(list(days)).cast("array<date>")
    return F.get(
        days_array,
        F.array_position(days_array, as_column(day)).cast("int") - 1 + offset,
    )


def weekday_number(day: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def is_weekend(day: ColumnOrName) -> Column:
    """Return true for Saturday and Sunday."""
    return weekday_number(day).isin(0, 6)


def minute_of_day(timestamp: ColumnOrName) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(timestamp) * 60 + F.minute(timestamp)


def second_of_day(timestamp: ColumnOrName) -> Column:
    """Return the number of whole seconds since midnight."""
    return minute_of_day(timestamp) * 60 + F.second(timestamp)


def in_date_range(timestamp: ColumnOrName, first_day: date, last_day: date) -> Column:
    """Test whether the timestamp's date is between `first_day` and `last_day`, inclusive. Null input yields null."""
    end = datetime.combine(last_day, datetime.max.time())
    return as_column(timestamp).between(
        timestamp_ntz_literal(first_day), timestamp_ntz_literal(end)
    )
