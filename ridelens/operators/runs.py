"""Group stop events into runs and scheduled trips into vehicle duties.

A *visit* is the latest upload of one scheduled call of a trip at a stop. A *run* is a trip's
visits on one operating day. A *duty* is the revenue trips of one block on one date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.clock import operating_day
from ridelens.functions.numeric import all_not_null
from ridelens.operators.events import is_at_stop
from ridelens.operators.fares import rider_fares
from ridelens.operators.ordered import OrderedGroups, running_last
from ridelens.operators.work import get_revenue_items
from ridelens.sources.tables import Tables

TRIP_KEYS = ("route_key", "trip")
RUN_KEYS = (*TRIP_KEYS, "operating_day")
VISIT_KEYS = (*RUN_KEYS, "scheduled_arrive")
VEHICLE_DAY_KEYS = ("date_key", "block_key")
DUTY_GROUPS = OrderedGroups(
    VEHICLE_DAY_KEYS, order=("scheduled_start", "work_item_key")
)


def get_run_events(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the events that can be assigned to a run, with their ``operating_day``."""
    valid_events = events.filter(all_not_null(*TRIP_KEYS, "scheduled_arrive"))
    day = operating_day("scheduled_arrive", rules.day_start_hour)
    return valid_events.withColumn("operating_day", day)


def latest_uploads(calls: DataFrame) -> DataFrame:
    """Deduplicate scheduled calls, keeping the row with the highest ``stop_event_key``."""
    value_cols = [name for name in calls.columns if name not in VISIT_KEYS]
    return calls.groupBy(*VISIT_KEYS).agg(
        *[max_by(c, "stop_event_key").alias(c) for c in value_cols]
    )


def get_visits(
    events: DataFrame, *columns: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per visit with ``VISIT_KEYS``, ``stop_event_key`` and ``columns``.

    After deduplication a run's size is bounded by its timetable, so windows over runs are safe.
    Duplicate uploads are collapsed before the shuffle, so they cannot cause skew.
    """
    calls = get_run_events(events.filter(is_at_stop()), rules)
    return latest_uploads(calls.select(*VISIT_KEYS, "stop_event_key", *columns))


def get_visits_with_fares(
    events: DataFrame, fares: DataFrame, *columns: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Like :func:`get_visits`, with rider ``fares`` summed over a visit's uploads (null if none).

    ``completed_key`` is the latest completed work record referenced by those fares.
    """
    max_completed_key = F.max("completed_key").alias("completed_key")
    fares_by_event = rider_fares(fares, rules).groupBy("stop_event_key")
    latest_values = [
        max_by(name, "stop_event_key").alias(name)
        for name in ("stop_event_key", *columns)
    ]
    return (
        get_run_events(events.filter(is_at_stop()), rules)
        .join(
            fares_by_event.agg(F.sum("fare_count").alias("fares"), max_completed_key),
            "stop_event_key",
            "left",
        )
        .groupBy(*VISIT_KEYS)
        .agg(*latest_values, F.sum("fares").alias("fares"), max_completed_key)
    )


def run_window() -> WindowSpec:
    """Return a window over each run's visits, ordered by scheduled arrival."""
    return Window.partitionBy(*RUN_KEYS).orderBy("scheduled_arrive")


def get_duty_items(tables: Tables, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return each duty's trips with their actual times and the prior trip as struct ``previous``.

    A trip with multiple completion records uses their earliest start and latest end.
    """
    actual_times = (
        tables["completed_work"]
        .groupBy("work_item_key")
        .agg(
            F.min("actual_start").alias("actual_start"),
            F.max("actual_end").alias("actual_end"),
        )
    )
    items = (
        get_revenue_items(tables, rules=rules)
        .filter(all_not_null(*VEHICLE_DAY_KEYS, "scheduled_start", "scheduled_end"))
        .select("work_item_key", *VEHICLE_DAY_KEYS, "scheduled_start", "scheduled_end")
        .join(actual_times, "work_item_key", "left")
    )
    trip_end = struct("work_item_key", "scheduled_end", "actual_end")
    return DUTY_GROUPS.with_earlier(
        DUTY_GROUPS.prepare(items), previous=running_last(trip_end)
    )
