"""Filter and enrich stop events for reporting.

An event has two sources for its route and direction: foreign keys into the schedule, and the values
reported by the vehicle. The two can disagree. Passenger counts use the schedule keys; on-time
performance uses the vehicle-reported values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col

from ridelens.config import ALL_SERVICE, Scope
from ridelens.functions.clock import seconds_between
from ridelens.functions.numeric import all_not_null
from ridelens.operators.lookups import (
    is_listed_route,
    join_lookup,
    with_date,
    with_direction,
    with_route,
)
from ridelens.sources.tables import Tables

ARRIVAL_TIMES = ("scheduled_arrive", "actual_arrive")
DEPARTURE_TIMES = ("scheduled_depart", "actual_depart")
PASSENGER_COUNTS = ("boards", "alights", "passenger_load")


def is_at_stop() -> Column:
    """Return a predicate for events recorded at a stop. Null flags are filtered out."""
    return col("in_between") != 1


def with_deltas(events: DataFrame) -> DataFrame:
    """Add ``arrive_delta_s`` and ``depart_delta_s``: actual minus scheduled, in whole seconds."""
    return events.withColumns(
        {
            "arrive_delta_s": seconds_between(*ARRIVAL_TIMES),
            "depart_delta_s": seconds_between(*DEPARTURE_TIMES),
        }
    )


def with_dwell(events: DataFrame) -> DataFrame:
    """Add ``dwell_s``, the whole seconds from actual arrival to actual departure."""
    return events.withColumn(
        "dwell_s", seconds_between("actual_arrive", "actual_depart")
    )


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the ``event_date`` partition column from the arrival time, falling back to other times.

    The fallback prevents events without an arrival time from accumulating in the null partition.
    """
    event_time = coalesce("actual_arrive", "scheduled_arrive", *DEPARTURE_TIMES)
    return events.withColumn("event_date", event_time.cast("date"))


def timed_arrivals(events: DataFrame) -> DataFrame:
    """Return at-stop events that have scheduled and actual arrival times, with their deltas."""
    return with_deltas(events.filter(is_at_stop() & all_not_null(*ARRIVAL_TIMES)))


def time_point_departures(tables: Tables) -> DataFrame:
    """Return time point events that have scheduled and actual departure times, with deltas."""
    departures = tables["stop_events"].filter(
        is_at_stop() & all_not_null(*DEPARTURE_TIMES)
    )
    time_points = tables["pattern_points"].filter(col("is_time_point") == 1)
    return with_deltas(
        join_lookup(departures, time_points, "pattern_point_key", "left_semi")
    )


def routed_events(tables: Tables, scope: Scope = ALL_SERVICE) -> DataFrame:
    """Return events in ``scope`` joined to the calendar and, on ``route_key``, to their route."""
    return with_route(
        with_date(tables.read("stop_events", scope), tables, scope), tables, scope
    )


def directed_events(tables: Tables, scope: Scope = ALL_SERVICE) -> DataFrame:
    """Return :func:`routed_events` with their pattern's direction, dropping unmatched events."""
    return with_direction(routed_events(tables, scope), tables)


def vehicle_directions(tables: Tables) -> DataFrame:
    """Return the directions table with its join key renamed to ``event_direction_key``."""
    return tables["directions"].withColumnRenamed(
        "direction_key", "event_direction_key"
    )


def adherence_events(tables: Tables, scope: Scope = ALL_SERVICE) -> DataFrame:
    """Return at-stop events in ``scope`` that have all arrival and departure times.

    Route and direction are those reported by the vehicle.
    """
    events = (
        timed_arrivals(tables.read("stop_events", scope))
        .filter(all_not_null(*DEPARTURE_TIMES))
        .withColumnRenamed("event_route_short_name", "route_short_name")
    )
    dated_events = with_date(events.filter(is_listed_route(scope)), tables, scope)
    return join_lookup(dated_events, vehicle_directions(tables), "event_direction_key")


def route_calls(tables: Tables) -> DataFrame:
    """Return at-stop events with their route, requiring a stop code and a route short name."""
    events = with_route(tables["stop_events"].filter(is_at_stop()), tables)
    return events.filter(all_not_null("stop_code", "route_short_name"))
