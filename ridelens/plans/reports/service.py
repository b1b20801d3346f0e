"""Run times, hours and miles of revenue service.

The three reports apply different filters: hours require only actual start and end times, miles
only valid odometer readings, and run times a plausible duration. ``revenue_trip_validation`` shows
which records each report includes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, median

from ridelens.config import REPORT_YEAR, DEFAULT_RULES, Rules, Scope
from ridelens.functions.clock import time_of_day
from ridelens.functions.numeric import all_not_null, truncated_mean
from ridelens.operators.work import (
    is_plausible_runtime,
    get_revenue_trips,
    with_scheduled_direction,
    with_signed_direction,
)
from ridelens.plans.reports.grains import ROUTE_GRAIN, TRIP_GRAIN, monthly_grain
from ridelens.sources.tables import TableSource, open_tables

PREVIEW_ROWS = 20


def trip_runtime(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_YEAR,
    rules: Rules = DEFAULT_RULES,
    *,
    exact_mean: bool = False,
) -> DataFrame:
    """Compare actual and scheduled minutes per revenue trip, excluding implausibly short records.

    The mean delta is truncated independently, so it can differ by one from the mean run time minus
    the scheduled run time. Direction comes from the vehicle sign-in.
    """
    tables = open_tables(spark, source)
    schedule_columns = {
        "scheduled_start_time": time_of_day("scheduled_start"),
        "scheduled_end_time": time_of_day("scheduled_end"),
        "scheduled_runtime_min": col("scheduled_min"),
    }
    scheduled_min = col("scheduled_runtime_min")
    trips = get_revenue_trips(tables, scope, rules).filter(is_plausible_runtime(rules))
    return (
        with_signed_direction(trips, tables)
        .withColumns(schedule_columns)
        .groupBy(monthly_grain(scope, "day_of_week", *TRIP_GRAIN, *schedule_columns))
        .agg(
            truncated_mean("actual_min", exact_mean).alias("avg_runtime_min"),
            median("actual_min").alias("median_runtime_min"),
            F.max("actual_min").alias("max_runtime_min"),
            truncated_mean(col("actual_min") - scheduled_min, exact_mean).alias(
                "avg_delta_min"
            ),
            (median("actual_min") - scheduled_min).alias("median_delta_min"),
            (F.max("actual_min") - scheduled_min).alias("max_delta_min"),
            count("*").alias("observation_count"),
        )
    )


def revenue_hours(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_YEAR,
    rules: Rules = DEFAULT_RULES,
    *,
    limit: int | None = None,
) -> DataFrame:
    """Sum revenue service hours per month, route and signed-in direction.

    Zero and negative durations are included as is. Set ``limit`` for a deterministic preview.
    """
    tables = open_tables(spark, source)
    trips = get_revenue_trips(tables, scope, rules).filter(
        all_not_null("actual_start", "actual_end")
    )
    hours = (
        with_signed_direction(trips, tables)
        .groupBy(monthly_grain(scope, *ROUTE_GRAIN))
        .agg((F.sum("actual_min") / 60).alias("revenue_hours"))
    )
    return _build_preview(hours, limit)


def revenue_hours_preview(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_YEAR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the first twenty rows of the revenue hours report, ordered by all columns."""
    return revenue_hours(spark, source, scope, rules, limit=PREVIEW_ROWS)


def revenue_miles(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_YEAR,
    rules: Rules = DEFAULT_RULES,
    *,
    limit: int | None = None,
) -> DataFrame:
    """Sum odometer miles and count revenue trips per month, route and scheduled direction.

    Only records whose odometer increased are included. Set ``limit`` for a deterministic preview.
    """
    tables = open_tables(spark, source)
    trips = get_revenue_trips(tables, scope, rules).filter(col("miles").isNotNull())
    miles = (
        with_scheduled_direction(trips, tables)
        .groupBy(monthly_grain(scope, *ROUTE_GRAIN))
        .agg(F.sum("miles").alias("revenue_miles"), count("*").alias("trip_count"))
    )
    return _build_preview(miles, limit)


def revenue_miles_preview(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_YEAR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the first twenty rows of the revenue miles report, ordered by all columns."""
    return revenue_miles(spark, source, scope, rules, limit=PREVIEW_ROWS)


def _build_preview(totals: DataFrame, limit: int | None) -> DataFrame:
    """Drop ``month_number`` and ``route_name``, deduplicate, and optionally sort and limit.

    A renamed route keeps one row per name unless the remaining columns are identical.
    """
    report = totals.drop("month_number", "route_name").distinct()
    return report if limit is None else report.orderBy(*report.columns).limit(limit)
