"""Enrich and aggregate farebox records.

A fare takes its date from its own ``date_key``, its route from its completed work record, and its
trip, stop and direction from its stop event. A fare and its event may have different dates, so
date filters are never applied to the event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ridelens.config import ALL_SERVICE, DEFAULT_RULES, Rules, Scope
from ridelens.functions import is_one_of
from ridelens.functions.numeric import zero_if_null, sum_if
from ridelens.operators.lookups import (
    JoinType,
    is_listed_route,
    is_within_dates,
    join_lookup,
    with_date,
    with_direction,
    with_route,
)
from ridelens.operators.pruning import prune_tables_by_keys
from ridelens.operators.skew import left_join_salting_nulls
from ridelens.sources.tables import Tables

# Composite key of a farebox counter: one per date, completed work record and fare type.
FARE_COUNTER = ("date_key", "completed_key", "fare_type_key")


def is_rider_fare(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate for fare types that represent riders. Null types are filtered out."""
    return ~is_one_of("fare_type_key", *rules.non_rider_fare_types)


def is_bicycle(rules: Rules = DEFAULT_RULES) -> Column:
    """Return a predicate for records that count bicycles."""
    return col("fare_type_key") == rules.bicycle_fare_type


def rider_fares(fares: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Filter to rider fares with a non-null ``fare_count``."""
    return fares.filter(is_rider_fare(rules) & col("fare_count").isNotNull())


def peak_fare_counts(fares: DataFrame) -> DataFrame:
    """Return the maximum ``fare_count`` per counter, treating its records as a running total."""
    return fares.groupBy(*FARE_COUNTER).agg(F.max("fare_count").alias("fare_count"))


def sum_fares_by(fares: DataFrame, *keys: str, name: str = "fare_count") -> DataFrame:
    """Sum ``fare_count`` by ``keys``. Pre-aggregating before a join avoids key skew."""
    return fares.groupBy(*keys).agg(F.sum("fare_count").alias(name))


def with_bicycles(
    events: DataFrame, fares: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the ``bicycles`` count for each stop event, defaulting to 0."""
    bicycle_counts = sum_fares_by(
        fares.filter(is_bicycle(rules)), "stop_event_key", name="bicycles"
    )
    joined = events.join(bicycle_counts, "stop_event_key", "left")
    return joined.withColumn("bicycles", zero_if_null("bicycles"))


def routed_fares(
    fares: DataFrame, tables: Tables, scope: Scope = ALL_SERVICE
) -> DataFrame:
    """Return ``fares`` in ``scope`` with their own date and the route of their completed work."""
    fares_with_work = _filter_by_date_range(fares, tables, scope).join(
        _work_routes(tables, scope), "completed_key"
    )
    return with_route(with_date(fares_with_work, tables, scope), tables, scope)


def joined_fares(
    tables: Tables, scope: Scope = ALL_SERVICE, how: JoinType = "inner"
) -> DataFrame:
    """Join fares in ``scope`` to their completed work and stop event, without dimension lookups.

    These are the library's largest shuffles, so each side is pruned first and lookups are deferred.
    Both joins are on a key unique to the right side, which lets adaptive execution split the fares
    of a hot key across tasks. If ``tables`` already has ``joined_fares``, that is returned instead.
    """
    if "joined_fares" in tables:
        return tables["joined_fares"]
    fares = _filter_by_date_range(tables.read("fare_events", scope), tables, scope)
    events = tables["stop_events"].select(
        "stop_event_key", "pattern_key", "trip", "stop_code", "stop_name", "lift_cycles"
    )
    completed_work = _work_routes(tables, scope)
    if scope.is_dated:
        completed_work, events = prune_tables_by_keys(
            fares, completed_key=completed_work, stop_event_key=events
        )
    if how == "inner":
        return fares.join(completed_work, "completed_key").join(
            events, "stop_event_key"
        )
    fares_with_work = left_join_salting_nulls(fares, completed_work, "completed_key")
    return left_join_salting_nulls(fares_with_work, events, "stop_event_key")


def located_fares(
    tables: Tables, scope: Scope = ALL_SERVICE, how: JoinType = "inner"
) -> DataFrame:
    """Return fares in ``scope`` with date, route, direction, trip, stop and event lift cycles."""
    dated_fares = with_date(joined_fares(tables, scope, how), tables, scope, how)
    return with_direction(with_route(dated_fares, tables, scope, how), tables, how)


def daily_riders(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Sum rider fares per date and completed work record, and add date and route columns."""
    fares = sum_fares_by(
        rider_fares(tables["fare_events"], rules), "date_key", "completed_key"
    )
    return routed_fares(fares, tables)


def fare_category_totals(rules: Rules = DEFAULT_RULES) -> list[Column]:
    """Build a sum aggregate per fare category, plus a ``total`` including uncategorised types."""
    category_aggs = [
        sum_if(is_one_of("fare_type_key", *keys), "fare_count").alias(name)
        for name, keys in rules.fare_categories.items()
    ]
    return [*category_aggs, F.sum("fare_count").alias("total")]


def join_fare_totals(
    df: DataFrame, fares: DataFrame, grain: Sequence[str], join_keys: Sequence[str]
) -> DataFrame:
    """Sum fares by ``grain`` and left join them to ``df`` on ``join_keys`` as ``total_fare_counts``.

    Each input row yields one row per matching total, or a single row with 0. Null keys never match.
    """
    totals = sum_fares_by(fares, *grain, name="total_fare_counts").select(
        *join_keys, "total_fare_counts"
    )
    joined = df.join(totals, list(join_keys), "left")
    return joined.select(
        *df.columns, zero_if_null("total_fare_counts").alias("total_fare_counts")
    )


def _filter_by_date_range(fares: DataFrame, tables: Tables, scope: Scope) -> DataFrame:
    if not scope.is_dated:
        return fares
    return join_lookup(
        fares,
        tables["calendar"].filter(is_within_dates(scope)),
        "date_key",
        "left_semi",
    )


def _work_routes(tables: Tables, scope: Scope) -> DataFrame:
    completed_work = tables["completed_work"].select("completed_key", "route_key")
    if scope.routes is None:
        return completed_work
    return join_lookup(
        completed_work,
        tables["routes"].filter(is_listed_route(scope)),
        "route_key",
        "left_semi",
    )
