"""Reporting labels for days, seasons and fare types."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_make_timestamp_ntz, when

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions import ColumnOrName, as_column

# Days that share a timetable. Holidays count as the day of the week they fall on.
SERVICE_DAYS = {
    "Weekday": ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday"),
    "Saturday": ("Saturday",),
    "Sunday": ("Sunday",),
}

# Months of each season. Entry order determines the season number.
SEASONS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Fall": (9, 10, 11),
}


def _classify(value: ColumnOrName, classes: Mapping[str | int, Sequence]) -> Column:
    """Return the label of the first class containing ``value``, or null if none matches."""
    value = as_column(value)
    return coalesce(
        *[when(value.isin(*members), label) for label, members in classes.items()]
    )


def service_day(day_of_week: ColumnOrName) -> Column:
    """Map a full English day name to Weekday, Saturday or Sunday; null for any other value."""
    return _classify(day_of_week, SERVICE_DAYS)


def month_start(year: ColumnOrName, month_number: ColumnOrName) -> Column:
    """Return the first day of the month, or null if the year or month is invalid."""
    day_and_time = (lit(1), lit(0), lit(0), lit(0))
    return try_make_timestamp_ntz(year, month_number, *day_and_time).cast("date")


def season_name(month_number: ColumnOrName) -> Column:
    """Map a month number to Winter, Spring, Summer or Fall."""
    return _classify(month_number, SEASONS)


def season_number(month_number: ColumnOrName) -> Column:
    """Return the season's sort key, from 1 for winter to 4 for fall."""
    return _classify(month_number, dict(enumerate(SEASONS.values(), start=1)))


def season_year(year: ColumnOrName, month_number: ColumnOrName) -> Column:
    """Return the season's year; December belongs to the following year's winter."""
    return as_column(year) + as_column(month_number).eqNullSafe(12).cast("int")


def fare_category(fare_type_key: ColumnOrName, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a fare type to its category, ``bicycle``, ``non_rider`` or ``other``; null stays null."""
    classes = {
        **rules.fare_categories,
        "bicycle": (rules.bicycle_fare_type,),
        "non_rider": rules.non_rider_fare_types,
    }
    fallback = when(as_column(fare_type_key).isNotNull(), "other")
    return coalesce(_classify(fare_type_key, classes), fallback)
