"""On-time performance (OTP) of arrivals and departures.

These reports use every stop visit with scheduled and actual arrival and departure times, not only
time points. Route and direction are the vehicle-reported values. Outliers are not removed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ridelens.config import REPORT_YEAR, DEFAULT_RULES, Rules, Scope
from ridelens.functions.adherence import (
    adherence_counts,
    adherence_shares,
    adherence_total,
)
from ridelens.functions.clock import time_of_day
from ridelens.functions.numeric import truncated_mean
from ridelens.operators.events import adherence_events
from ridelens.operators.lookups import join_lookup
from ridelens.plans.reports.grains import monthly_grain
from ridelens.sources.tables import TableSource, open_tables

_VEHICLE_TRIP_GRAIN = ("route_short_name", "direction", "trip")


def trip_otp(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_YEAR,
    *,
    exact_mean: bool = False,
) -> DataFrame:
    """Compute mean and max schedule deviation in signed seconds per trip, month and day of week."""
    events = adherence_events(open_tables(spark, source), scope)
    return _aggregate_deviations(
        events, monthly_grain(scope, "day_of_week", *_VEHICLE_TRIP_GRAIN), exact_mean
    )


def stop_otp(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_YEAR,
    *,
    exact_mean: bool = False,
) -> DataFrame:
    """Compute mean and max schedule deviation per scheduled stop visit, month and day of week.

    The grain includes scheduled times of day, so a loop route's two visits to the same stop get
    separate rows. Events without a matching pattern point are excluded.
    """
    tables = open_tables(spark, source)
    scheduled_times = {
        "scheduled_arrive_time": time_of_day("scheduled_arrive"),
        "scheduled_depart_time": time_of_day("scheduled_depart"),
    }
    events = join_lookup(
        adherence_events(tables, scope), tables["pattern_points"], "pattern_point_key"
    )
    visit_columns = ("stop_code", "stop_name", "is_time_point", *scheduled_times)
    grain = monthly_grain(scope, "day_of_week", *_VEHICLE_TRIP_GRAIN, *visit_columns)
    return _aggregate_deviations(events.withColumns(scheduled_times), grain, exact_mean)


def service_day_otp(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_YEAR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute early, on-time and late counts and shares per trip, by month and service day."""
    grain = monthly_grain(scope, "service_day", *_VEHICLE_TRIP_GRAIN)
    return (
        adherence_events(open_tables(spark, source), scope)
        .groupBy(grain)
        .agg(
            *adherence_counts("arrive_delta_s", "arrivals", rules),
            *adherence_counts("depart_delta_s", "departures", rules),
        )
        .select(
            *grain,
            *adherence_shares("arrivals"),
            *adherence_shares("departures"),
            adherence_total("arrivals").alias("total_stop_events"),
        )
    )


def _aggregate_deviations(
    events: DataFrame, grain: Sequence[str], exact_mean: bool
) -> DataFrame:
    return events.groupBy(*grain).agg(
        truncated_mean("arrive_delta_s", exact_mean).alias("avg_arrive_delta_s"),
        F.max("arrive_delta_s").alias("max_arrive_delta_s"),
        truncated_mean("depart_delta_s", exact_mean).alias("avg_depart_delta_s"),
        F.max("depart_delta_s").alias("max_depart_delta_s"),
        count("*").alias("observation_count"),
    )
