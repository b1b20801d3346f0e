"""Transfers between routes, based on actual arrival and departure times."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    explode,
    posexplode,
    sequence,
    struct,
    when,
)

from ridelens.functions.clock import to_epoch_seconds
from ridelens.functions.numeric import integer_divide
from ridelens.operators.events import route_calls
from ridelens.operators.ordered import OrderedGroups, running_last
from ridelens.sources.tables import TableSource, open_tables

_SECONDS_PER_DAY = 86_400


def transfer_waits(
    spark: SparkSession,
    source: TableSource,
    *,
    min_wait_s: int = 60,
    max_wait_s: int = 3600,
) -> DataFrame:
    """Match each arrival with alightings to the next departure of another route from that stop.

    The departure must be ``min_wait_s`` to ``max_wait_s`` after the arrival, with ties broken by
    earliest upload. Arrivals without a connection have nulls.

    To avoid joining arrivals to departures, each stop's timeline is scanned in reverse, tracking
    the next departure and the next one on a route different from it; one of the two must be the
    connection. Timelines are partitioned by day and padded with the next day's first departures.
    A day that is still too large for one task is scanned in parallel slices.
    """
    is_departure = col("is_arrival") == 0
    epoch_s = col("second")
    match_start = when(
        is_departure, epoch_s - max(0, max_wait_s - min_wait_s)
    ).otherwise(epoch_s)
    days = sequence(
        integer_divide(match_start, _SECONDS_PER_DAY),
        integer_divide(epoch_s, _SECONDS_PER_DAY),
    )
    ready_at = when(col("alights") > 0, to_epoch_seconds("actual_arrive") + min_wait_s)
    event_times = array(to_epoch_seconds("actual_depart"), ready_at)
    timeline = (
        route_calls(open_tables(spark, source))
        .select(
            "stop_code",
            "stop_event_key",
            col("route_short_name").alias("route"),
            posexplode(event_times).alias("is_arrival", "second"),
        )
        .withColumn("day", explode(days))
        .withColumns({"latest_first": -epoch_s, "tie": bitwise_not("stop_event_key")})
    )
    stop_groups = OrderedGroups(
        ("stop_code", "day"), order=("latest_first", "is_arrival", "tie")
    )
    departure = when(is_departure, struct("route", "stop_event_key", "second"))
    next_if_other_route = when(col("next.route") != col("route"), col("next"))
    timeline = stop_groups.with_earlier(
        stop_groups.prepare(timeline), next=running_last(departure)
    )
    timeline = stop_groups.with_earlier(
        timeline, runner_up=running_last(when(is_departure, next_if_other_route))
    )

    connection = coalesce(next_if_other_route, "runner_up")
    wait_s = connection["second"] - epoch_s + min_wait_s

    def null_if_over_max_wait(value: Column) -> Column:
        return when(wait_s <= max_wait_s, value)

    return timeline.filter(~is_departure).select(
        "stop_event_key",
        "stop_code",
        col("route").alias("from_route"),
        null_if_over_max_wait(connection["route"]).alias("to_route"),
        null_if_over_max_wait(connection["stop_event_key"]).alias("next_event_key"),
        null_if_over_max_wait(wait_s).alias("wait_s"),
    )
