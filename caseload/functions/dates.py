"""Date and timestamp column expressions.

Tables store timestamps as ``timestamp_ntz`` in UTC. Nothing here depends on the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.functions import ColumnOrName, as_column

EPOCH = datetime(1970, 1, 1)


def utc_literal(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be UTC."""
    utc = dt.replace(tzinfo=None) - (dt.utcoffset() or timedelta())
    return F.lit(utc.isoformat()).cast("timestamp_ntz")


def utc_time(timestamp: ColumnOrName) -> Column:
    """Convert a time-zone-aware ``timestamp`` to ``timestamp_ntz`` in UTC."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), utc_literal(EPOCH))


def local_date(timestamp: ColumnOrName, time_zone: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the local date in ``time_zone``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), timestamp).cast("date")


def elapsed(start: ColumnOrName, end: ColumnOrName, unit: timedelta) -> Column:
    """Return the number of whole ``unit`` intervals from ``start`` to ``end``."""
    return F.call_function("div", as_column(end) - as_column(start), F.lit(unit))


def time_bucket(timestamp: ColumnOrName, width: timedelta) -> Column:
    """Return the index of the fixed-width time bucket containing ``timestamp``."""
    return elapsed(utc_literal(datetime.min), timestamp, width)


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(date_col, "month")


def month_label(date_col: ColumnOrName) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.date_format(month_start(date_col), "yyyy-MM")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def age_years(birth_date: ColumnOrName, as_of: date) -> Column:
    """Return age in completed years. Leap-day birthdays fall on March 1 in non-leap years."""
    birthday = F.month(birth_date) * 100 + F.dayofmonth(birth_date)
    is_before_birthday = birthday > as_of.month * 100 + as_of.day
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")
