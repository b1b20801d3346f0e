"""Wall-clock arithmetic on timestamps without a time zone (``TIMESTAMP_NTZ``).

Vehicle clocks record local time without a zone, including times skipped by a DST transition.
``timestampdiff``, ``unix_timestamp``, ``date_trunc`` and ``date_format`` would convert those using
the session time zone. The functions in this module are independent of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, make_dt_interval, substring_index

from ridelens.functions import ColumnOrName, as_column
from ridelens.functions.numeric import integer_divide

# Precedes every recorded timestamp, so truncating an offset always rounds down.
_EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"


def to_epoch_microseconds(timestamp: ColumnOrName) -> Column:
    """Return the microseconds since 0001-01-01, preserving full precision."""
    return (
        (as_column(timestamp) - expr(_EPOCH)).cast("decimal(20,6)") * 1_000_000
    ).cast("long")


def to_epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the whole seconds since 0001-01-01."""
    return (as_column(timestamp) - expr(_EPOCH)).cast("long")


def to_epoch_minutes(timestamp: ColumnOrName) -> Column:
    """Return the whole minutes since 0001-01-01."""
    return integer_divide(to_epoch_seconds(timestamp), 60)


def to_epoch_hours(timestamp: ColumnOrName) -> Column:
    """Return the whole hours since 0001-01-01."""
    return integer_divide(to_epoch_seconds(timestamp), 3600)


def from_epoch_hours(hours: ColumnOrName) -> Column:
    """Convert a :func:`to_epoch_hours` value to the timestamp at the start of that hour."""
    return expr(_EPOCH) + expr("INTERVAL 1 HOUR") * as_column(hours)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count second boundaries crossed from ``start`` to ``end``; negative if ``end`` is earlier."""
    return to_epoch_seconds(end) - to_epoch_seconds(start)


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count minute boundaries crossed; for example, 08:00:59 to 08:01:00 is one minute."""
    return to_epoch_minutes(end) - to_epoch_minutes(start)


def time_of_day(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``HH:mm:ss``, plus any fractional seconds without trailing zeros."""
    return substring_index(as_column(timestamp).cast("string"), " ", -1)


def month_label(timestamp: ColumnOrName) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return substring_index(as_column(timestamp).cast("date").cast("string"), "-", 2)


def operating_day(timestamp: ColumnOrName, day_start_hour: int) -> Column:
    """Return the operating date; times before ``day_start_hour`` belong to the previous day."""
    return (as_column(timestamp) - make_dt_interval(hours=lit(day_start_hour))).cast(
        "date"
    )
