"""Join scheduled work items to their completion records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from ridelens.config import ALL_SERVICE, DEFAULT_RULES, Rules, Scope
from ridelens.functions.clock import minutes_between
from ridelens.functions.numeric import is_finite
from ridelens.operators.lookups import (
    join_lookup,
    with_date,
    with_direction,
    with_route,
)
from ridelens.operators.pruning import prune_by_keys
from ridelens.sources.tables import Tables


def get_revenue_items(
    tables: Tables, scope: Scope = ALL_SERVICE, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return revenue work items without lookup columns; ``scope`` is only used for file pruning."""
    revenue_types = tables["work_item_types"].filter(
        col("item_type_code") == rules.revenue_code
    )
    return join_lookup(
        tables.read("work_items", scope), revenue_types, "item_type_key", "left_semi"
    )


def scheduled_trips(
    tables: Tables, scope: Scope = ALL_SERVICE, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the revenue work items in ``scope`` with their scheduled date and route."""
    return with_route(
        with_date(get_revenue_items(tables, scope, rules), tables, scope), tables, scope
    )


def driven_miles() -> Column:
    """Return the odometer difference if it is finite and positive, otherwise null."""
    miles = col("odometer_end") - col("odometer_start")
    return when((miles > 0) & is_finite(miles), miles)


def with_completions(items: DataFrame, completed_work: DataFrame) -> DataFrame:
    """Join ``items`` to completion records, adding ``scheduled_min``, ``actual_min`` and ``miles``.

    Returns one row per completion record. The route and pattern that the operator signed in to are
    renamed to ``signed_route_key`` and ``signed_pattern_key``. Records are not validated here,
    because each report applies its own filter.
    """
    completed = completed_work.withColumnsRenamed(
        {"route_key": "signed_route_key", "pattern_key": "signed_pattern_key"}
    )
    return items.join(completed, "work_item_key").withColumns(
        {
            "scheduled_min": minutes_between("scheduled_start", "scheduled_end"),
            "actual_min": minutes_between("actual_start", "actual_end"),
            "miles": driven_miles(),
        }
    )


def get_revenue_trips(
    tables: Tables, scope: Scope = ALL_SERVICE, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the completion records of revenue trips with their scheduled date and route."""
    trips = scheduled_trips(tables, scope, rules)
    completed = tables["completed_work"]
    if scope.is_dated:
        completed = prune_by_keys(completed, "work_item_key", trips)
    return with_completions(trips, completed)


def with_scheduled_direction(trips: DataFrame, tables: Tables) -> DataFrame:
    """Add the scheduled ``direction``, or null if unknown."""
    return with_direction(trips, tables, "left")


def with_signed_direction(trips: DataFrame, tables: Tables) -> DataFrame:
    """Add the ``direction`` of the pattern the operator signed in to, or null if unknown."""
    signed_trips = trips.withColumn("pattern_key", col("signed_pattern_key"))
    return with_direction(signed_trips, tables, "left")


def is_plausible_runtime(rules: Rules = DEFAULT_RULES) -> Column:
    """Check that the runtime is long enough to rule out false starts and truncated trips.

    Missing times propagate as null. There is no upper limit.
    """
    actual_runtime = col("actual_min")
    min_runtime = col("scheduled_min") * rules.min_runtime_share
    return (actual_runtime > rules.min_runtime_min) & (actual_runtime > min_runtime)
