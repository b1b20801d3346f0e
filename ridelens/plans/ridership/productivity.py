"""Productivity metrics: ridership relative to revenue hours and revenue miles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.clock import to_epoch_hours, to_epoch_minutes, from_epoch_hours
from ridelens.functions.numeric import (
    all_not_null,
    non_negative,
    integer_divide,
    total,
    sum_if,
)
from ridelens.operators.combine import union_by_name
from ridelens.operators.fares import daily_riders
from ridelens.operators.intervals import sum_within_intervals
from ridelens.operators.lookups import with_route
from ridelens.operators.runs import TRIP_KEYS
from ridelens.operators.work import (
    driven_miles,
    get_revenue_items,
    get_revenue_trips,
    scheduled_trips,
    with_completions,
)
from ridelens.sources.tables import TableSource, Tables, open_tables

_ROUTE_MONTH_GRAIN = ("year", "month_number", "route_short_name")
_MINUTES_PER_DAY = 1440


def route_productivity(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute riders per revenue hour and per revenue mile, by route and month."""
    tables = open_tables(spark, source)
    service_df = get_revenue_trips(tables, rules=rules).select(
        *_ROUTE_MONTH_GRAIN, "actual_min", "miles"
    )
    ridership_df = daily_riders(tables, rules).select(*_ROUTE_MONTH_GRAIN, "fare_count")
    riders = col("riders")
    hours = col("revenue_hours")
    miles = col("revenue_miles")
    return (
        union_by_name(service_df, ridership_df)
        .groupBy(*_ROUTE_MONTH_GRAIN)
        .agg(
            total("fare_count").alias("riders"),
            (total("actual_min") / 60).alias("revenue_hours"),
            total("miles").alias("revenue_miles"),
        )
        .withColumn("riders_per_hour", when(hours > 0, riders / hours))
        .withColumn("riders_per_mile", when(miles > 0, riders / miles))
    )


def passenger_miles(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate passenger miles by route and month from each trip's mean load times its miles.

    A trip's load comes from stop events that match its route and trip name and are scheduled within
    its time range. The estimate is scaled up to total revenue miles to account for trips with no
    load data.
    """
    tables = open_tables(spark, source)
    distances_df = (
        tables["completed_work"]
        .groupBy("work_item_key")
        .agg(F.sum(driven_miles()).alias("miles"))
        .filter(col("miles").isNotNull())
    )
    miles, load = col("miles"), col("mean_load")
    counted_miles = sum_if(load.isNotNull(), miles)
    estimated_passenger_miles = try_divide(
        F.sum(load * miles) * F.sum(miles), counted_miles
    )
    return (
        scheduled_trips(tables, rules=rules)
        .join(distances_df, "work_item_key")
        .join(_compute_mean_loads(tables, rules), "work_item_key", "left")
        .groupBy(*_ROUTE_MONTH_GRAIN)
        .agg(
            count("*").alias("trip_count"),
            F.sum(miles).alias("revenue_miles"),
            count(load).alias("counted_trips"),
            counted_miles.alias("counted_miles"),
            estimated_passenger_miles.alias("passenger_miles"),
        )
    )


def hourly_service_supply(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate revenue service minutes and boardings by route and clock hour.

    Records with a duration under a minute or over a day are treated as invalid and excluded.
    """
    tables = open_tables(spark, source)
    revenue_items_df = with_route(get_revenue_items(tables, rules=rules), tables)
    start = col("start")
    end = col("end")
    hour = col("hour")
    minutes_in_hour = least(end, (hour + 1) * 60) - greatest(start, hour * 60)
    service_df = (
        with_completions(revenue_items_df, tables["completed_work"])
        .filter(col("actual_min").between(1, _MINUTES_PER_DAY))
        .withColumns(
            {
                "start": to_epoch_minutes("actual_start"),
                "end": to_epoch_minutes("actual_end"),
            }
        )
        .withColumn(
            "hour",
            explode(sequence(integer_divide(start, 60), integer_divide(end - 1, 60))),
        )
        .select("route_short_name", "hour", minutes_in_hour.alias("minutes"))
    )
    boardings_df = (
        with_route(tables["stop_events"], tables)
        .filter(all_not_null("boards", "actual_arrive"))
        .select(
            "route_short_name", to_epoch_hours("actual_arrive").alias("hour"), "boards"
        )
    )
    return (
        union_by_name(service_df, boardings_df)
        .groupBy("route_short_name", "hour")
        .agg(
            from_epoch_hours("hour").alias("hour_start"),
            total("minutes").alias("revenue_min"),
            total("boards").alias("total_boards"),
            try_divide(60 * total("boards"), total("minutes")).alias("boards_per_hour"),
        )
        .drop("hour")
    )


def _compute_mean_loads(tables: Tables, rules: Rules) -> DataFrame:
    intervals_df = get_revenue_items(tables, rules=rules).withColumnsRenamed(
        {"work_item_key": "id", "scheduled_start": "start", "scheduled_end": "end"}
    )
    readings_df = (
        tables["stop_events"]
        .filter(col("passenger_load").isNotNull())
        .withColumnsRenamed({"stop_event_key": "id", "scheduled_arrive": "moment"})
        .withColumns({"load": non_negative("passenger_load"), "readings": lit(1)})
    )
    totals_df = sum_within_intervals(
        intervals_df, readings_df, TRIP_KEYS, ["load", "readings"]
    )
    return totals_df.select("id", try_divide("load", "readings")).toDF(
        "work_item_key", "mean_load"
    )
