"""Trip run times, segment travel times and stop dwell times. Quantiles are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, hour, lead, when

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.clock import seconds_between
from ridelens.functions.numeric import all_not_null
from ridelens.operators.combine import histogram, histogram_mean, histogram_quantiles
from ridelens.operators.events import is_at_stop, with_dwell
from ridelens.operators.fares import with_bicycles
from ridelens.operators.runs import run_window, get_visits
from ridelens.operators.work import (
    is_plausible_runtime,
    get_revenue_trips,
    with_signed_direction,
)
from ridelens.sources.tables import TableSource, open_tables


def runtime_by_service_day(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare actual and scheduled run times per route, direction, service day and start hour.

    The 85th percentile indicates how much scheduled time would cover most trips.
    """
    tables = open_tables(spark, source)
    grain = ("year", "service_day", "route_short_name", "direction", "start_hour")
    trips = (
        with_signed_direction(get_revenue_trips(tables, rules=rules), tables)
        .filter(is_plausible_runtime(rules))
        .withColumn("start_hour", hour("scheduled_start"))
    )
    return (
        histogram(
            trips, grain, "actual_min", F.sum("scheduled_min").alias("scheduled_min")
        )
        .groupBy(*grain)
        .agg(
            (F.sum("scheduled_min") / F.sum("frequency")).alias("mean_scheduled_min"),
            histogram_mean("actual_min").alias("mean_runtime_min"),
            *histogram_quantiles(
                "actual_min", median_runtime_min=0.5, p85_runtime_min=0.85
            ),
            F.sum("frequency").alias("observation_count"),
        )
    )


def segment_travel_times(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize departure-to-arrival seconds per pair of consecutive stops and hour of day.

    Segments with a null stop, null timestamp or negative duration are dropped, not merged with
    adjacent segments.
    """
    events = open_tables(spark, source)["stop_events"]
    grain = ("from_stop", "to_stop", "hour_of_day")
    next_arrival = lead("actual_arrive").over(run_window())
    segments = (
        get_visits(events, "stop_code", "actual_arrive", "actual_depart", rules=rules)
        .select(
            col("stop_code").alias("from_stop"),
            lead("stop_code").over(run_window()).alias("to_stop"),
            hour("scheduled_arrive").alias("hour_of_day"),
            seconds_between("actual_depart", next_arrival).alias("travel_s"),
        )
        .filter(all_not_null("from_stop", "to_stop") & (col("travel_s") >= 0))
    )
    return (
        histogram(segments, grain, "travel_s")
        .groupBy(*grain)
        .agg(
            F.sum("frequency").alias("passage_count"),
            histogram_mean("travel_s").alias("mean_s"),
            *histogram_quantiles("travel_s", median_s=0.5, p90_s=0.9),
        )
    )


def stop_dwell_times(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize dwell time in seconds per stop, classifying each event by its slowest activity.

    ``activity`` is the first of ``lift``, ``bicycle``, ``riders`` and ``none`` that applies.
    """
    tables = open_tables(spark, source)
    grain = ("stop_code", "activity")
    positive_fares = tables["fare_events"].filter(col("fare_count") > 0)
    stop_events = with_dwell(tables["stop_events"]).filter(
        is_at_stop() & col("stop_code").isNotNull() & (col("dwell_s") >= 0)
    )
    activity = (
        when(col("lift_cycles") > 0, "lift")
        .when(col("bicycles") > 0, "bicycle")
        .when(greatest("boards", "alights") > 0, "riders")
        .otherwise("none")
    )
    dwells = with_bicycles(stop_events, positive_fares, rules).withColumn(
        "activity", activity
    )
    return (
        histogram(dwells, grain, "dwell_s")
        .groupBy(*grain)
        .agg(
            F.sum("frequency").alias("event_count"),
            *histogram_quantiles("dwell_s", median_dwell_s=0.5, p90_dwell_s=0.9),
        )
    )
