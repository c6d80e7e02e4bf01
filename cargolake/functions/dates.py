"""Date keys and durations.

Source timestamps are timezone-naive. These functions never convert them to instants, so the
results do not depend on the session time zone or on daylight saving time.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    dayofmonth,
    expr,
    format_string,
    greatest,
    lit,
    make_date,
    when,
    year,
)

from cargolake.functions.columns import ColumnOrName, as_column
from cargolake.policy import CALENDAR_END, CALENDAR_START


def to_calendar_date(timestamp: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def timestamp_ntz_literal(timestamp: datetime | str) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def is_loaded_since(watermark: datetime) -> Column:
    """Check whether a row was loaded at or after ``watermark``."""
    return col("_carregado_em") >= timestamp_ntz_literal(watermark)


def is_in_calendar(timestamp: ColumnOrName) -> Column:
    """Check whether a date or timestamp is within the business calendar; null for null input."""
    return to_calendar_date(timestamp).between(CALENDAR_START, CALENDAR_END)


def date_key(timestamp: ColumnOrName) -> Column:
    """Convert a date or timestamp column to an integer ``yyyyMMdd`` date dimension key."""
    timestamp = as_column(timestamp)
    return year(timestamp) * 10_000 + F.month(timestamp) * 100 + dayofmonth(timestamp)


def date_to_key(day: date) -> int:
    """Convert a Python date to a date key."""
    return day.year * 10_000 + day.month * 100 + day.day


def key_in_calendar(key: ColumnOrName) -> Column:
    """Check whether a date key is within the calendar range, without joining the date dimension."""
    return as_column(key).between(
        date_to_key(CALENDAR_START), date_to_key(CALENDAR_END)
    )


def key_in_closed_month(key: ColumnOrName, today: date) -> Column:
    """Check whether a date key is within the calendar range and before the month of ``today``."""
    return key_in_calendar(key) & (as_column(key) < date_to_key(today.replace(day=1)))


def year_from_key(key: ColumnOrName) -> Column:
    """Extract the year from a date key."""
    return (as_column(key) / 10_000).cast("int")


def month_from_key(key: ColumnOrName) -> Column:
    """Extract the month as an integer ``yyyyMM``, which is cheaper to group by than a string."""
    return (as_column(key) / 100).cast("int")


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a date key to a date."""
    return make_date(
        year_from_key(key), month_from_key(key) % 100, as_column(key) % 100
    )


def month_label(month: ColumnOrName) -> Column:
    """Format an integer ``yyyyMM`` as a ``yyyy-MM`` string."""
    month = as_column(month)
    label = format_string("%04d-%02d", (month / 100).cast("int"), month % 100)
    return when(month.isNotNull(), label)


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the calendar days from ``start`` to ``end``; negative if ``end`` is earlier."""
    return datediff(to_calendar_date(end), to_calendar_date(start))


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the fractional hours elapsed from ``start`` to ``end``."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return seconds.cast("double") / 3600


def minutes_late(due: ColumnOrName, arrival: ColumnOrName) -> Column:
    """Return the delay in minutes from ``due`` to ``arrival``; 0 if early or either is null.

    Timestamps are truncated to the minute because the gate clock shows no seconds, so 10:00:50 to
    10:01:10 counts as one minute late.
    """
    return greatest(_minute_number(arrival) - _minute_number(due), lit(0))


def _minute_number(timestamp: ColumnOrName) -> Column:
    elapsed = as_column(timestamp) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")
    return elapsed.cast("interval minute").cast("bigint")
