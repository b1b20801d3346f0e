"""Join fact rows to the date, route and direction dimensions.

Dates always come from the calendar table: ``date_key`` is an opaque surrogate key, and a timestamp
after midnight may belong to the previous service date.
"""

from __future__ import annotations

from functools import cache
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from ridelens.config import ALL_SERVICE, Scope
from ridelens.functions import is_one_of, labels
from ridelens.sizing import broadcast_if_small
from ridelens.sources.tables import Tables

# "inner" drops unmatched rows; "left" keeps them with null dimension columns.
JoinType = Literal["inner", "left"]


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join to ``lookup`` on ``join_key``, broadcasting it if small to avoid shuffling ``rows``."""
    return rows.join(broadcast_if_small(lookup), join_key, how)


def is_within_dates(scope: Scope) -> Column:
    """Return a predicate for ``service_date`` within ``scope``; always true if it has no dates."""
    service_date = col("service_date")
    on_or_after_start = (
        service_date >= str(scope.first_day) if scope.first_day else lit(True)
    )
    return (
        on_or_after_start & (service_date <= str(scope.last_day))
        if scope.last_day
        else on_or_after_start
    )


def is_listed_route(scope: Scope, route_col: str = "route_short_name") -> Column:
    """Return a predicate for an exact match in ``scope.routes``; always true if that is None."""
    return lit(True) if scope.routes is None else is_one_of(route_col, *scope.routes)


def with_date(
    rows: DataFrame, tables: Tables, scope: Scope = ALL_SERVICE, how: JoinType = "inner"
) -> DataFrame:
    """Add the calendar's columns by ``date_key``, with month start, service day and season."""
    dates = (
        tables["calendar"].filter(is_within_dates(scope)).withColumns(_date_labels())
    )
    return join_lookup(rows, dates, "date_key", how)


def with_route(
    rows: DataFrame, tables: Tables, scope: Scope = ALL_SERVICE, how: JoinType = "inner"
) -> DataFrame:
    """Add ``route_short_name`` and ``route_name`` by ``route_key``."""
    return join_lookup(
        rows, tables["routes"].filter(is_listed_route(scope)), "route_key", how
    )


def with_direction(
    rows: DataFrame, tables: Tables, how: JoinType = "inner"
) -> DataFrame:
    """Add the ``direction`` of the row's ``pattern_key``."""
    rows_with_pattern = join_lookup(rows, tables["patterns"], "pattern_key", how)
    return join_lookup(
        rows_with_pattern, tables["directions"], "direction_key", how
    ).drop("direction_key")


@cache
def _date_labels() -> dict[str, Column]:
    """Build derived calendar columns, so they are computed once per date, not per fact row."""
    return {
        "month_start": labels.month_start("year", "month_number"),
        "service_day": labels.service_day("day_of_week"),
        "season_year": labels.season_year("year", "month_number"),
        "season_number": labels.season_number("month_number"),
        "season": labels.season_name("month_number"),
    }
