"""Parsing, formatting and arithmetic for wall-clock timestamps (``timestamp_ntz``).

Sensors report local time without a time zone. Spark's ``date_trunc``, ``date_format`` and ``timestampdiff``
convert these timestamps through the session time zone, which shifts any that fall in a daylight-saving gap.
These helpers return the same result in every session time zone.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    lit,
    lpad,
    substring,
    substring_index,
    timestamp_micros,
    trunc,
    weekday,
    when,
)

from passerby.functions.numbers import ColumnOrName, as_column, integer_divide

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
HALF_MINUTE = timedelta(seconds=30)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Patterns for yyyy-MM-dd (from year 0001) and HH:mm:ss. The subsequent cast rejects invalid calendar dates.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Time slots start at 0001-01-01 so that offsets are non-negative and integer division always rounds down.
_SLOT_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_UNIX_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


class DateRange(NamedTuple):
    """Inclusive date range from ``first`` to ``last``, unbounded by default."""

    first: date = date.min
    last: date = date.max

    def holds(self, timestamp: ColumnOrName) -> Column:
        """Check whether a timestamp, date or its string form is in range. Unbounded ends skip the comparison."""
        meets_lower_bound = (
            lit(True) if self.first == date.min else date_of(timestamp) >= self.first
        )
        return (
            meets_lower_bound
            if self.last == date.max
            else meets_lower_bound & (date_of(timestamp) <= self.last)
        )


def parse_date_strict(date_str: ColumnOrName) -> Column:
    """Parse a valid date in exactly yyyy-MM-dd format, returning null for anything else."""
    date_str = as_column(date_str)
    return when(date_str.rlike(rf"\A{_DATE_PATTERN}\z"), date_str.try_cast("date"))


def parse_timestamp_strict(date_str: ColumnOrName, time_str: ColumnOrName) -> Column:
    """Parse a valid date and time in exactly yyyy-MM-dd and HH:mm:ss format, returning null for anything else."""
    text = concat(date_str, lit(" "), time_str)
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def date_of(timestamp: ColumnOrName) -> Column:
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday that starts the timestamp's week."""
    return trunc(date_of(timestamp), "week")


def is_weekend(timestamp: ColumnOrName) -> Column:
    return weekday(date_of(timestamp)) >= 5


def format_date(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd."""
    return date_of(timestamp).cast("string")


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as HH:mm:ss."""
    return substring(
        substring_index(as_column(timestamp).cast("string"), " ", -1), 1, 8
    )


def pad_two_digits(number: ColumnOrName) -> Column:
    return lpad(as_column(number).cast("string"), 2, "0")


def elapsed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the interval from ``start`` to ``end``, which can be compared with ``timedelta`` values."""
    return as_column(end) - as_column(start)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole seconds from ``start`` to ``end``, truncated toward zero."""
    return integer_divide(elapsed(start, end), lit(SECOND))


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the whole minutes from ``start`` to ``end``, truncated toward zero."""
    return integer_divide(elapsed(start, end), lit(MINUTE))


def slot_number(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the clock-aligned time slot of the given width that contains ``timestamp``."""
    return integer_divide(elapsed(expr(_SLOT_ORIGIN), timestamp), lit(width))


def slot_start(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Round ``timestamp`` down to a clock-aligned multiple of ``width``."""
    return expr(_SLOT_ORIGIN) + lit(width) * slot_number(timestamp, width)


def epoch_micros(timestamp: ColumnOrName) -> Column:
    return integer_divide(elapsed(expr(_UNIX_EPOCH), timestamp), lit(MICROSECOND))


def as_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Interpret a wall-clock timestamp as UTC. Watermarks require timezone-aware timestamps."""
    return timestamp_micros(epoch_micros(timestamp))
