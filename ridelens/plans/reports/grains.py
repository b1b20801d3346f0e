"""Grouping columns that define each report's grain."""

from __future__ import annotations

from collections.abc import Sequence

from ridelens.config import Scope

ROUTE_GRAIN = ("route_short_name", "route_name", "direction")
TRIP_GRAIN = (*ROUTE_GRAIN, "trip")
STOP_GRAIN = (*TRIP_GRAIN, "stop_code", "stop_name")
SEASON_GRAIN = ("season_year", "season_number", "season")

_DISPLAY_NAME_COLUMNS = ("month_name", "route_name", "stop_name")


def optional_year_columns(scope: Scope) -> list[str]:
    """Return ``["year"]`` if the scope groups by year, otherwise an empty list."""
    return ["year"] if scope.by_year else []


def monthly_grain(scope: Scope, *columns: str) -> list[str]:
    """Return the monthly grouping columns followed by ``columns``."""
    return [*optional_year_columns(scope), "month_number", "month_name", *columns]


def get_join_keys(grain: Sequence[str]) -> list[str]:
    """Return the join keys for APC and farebox aggregates: ``grain`` without display names."""
    return [column for column in grain if column not in _DISPLAY_NAME_COLUMNS]
