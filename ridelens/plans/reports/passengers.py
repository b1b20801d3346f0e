"""Boardings, alightings and loads from the automatic passenger counters (APC).

Readings taken between stops are included and negative readings are used as is. Means are integers
truncated toward zero unless ``exact_mean`` is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, median

from ridelens.config import REPORT_YEAR, Scope
from ridelens.functions.numeric import all_not_null, truncated_mean
from ridelens.operators.events import PASSENGER_COUNTS, directed_events
from ridelens.plans.reports.grains import (
    ROUTE_GRAIN,
    STOP_GRAIN,
    TRIP_GRAIN,
    monthly_grain,
)
from ridelens.sources.tables import TableSource, Tables, open_tables


def route_apc(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_YEAR,
    *,
    exact_mean: bool = False,
) -> DataFrame:
    """Summarize boardings, alightings and load per route and direction, by month and day of week.

    Maximums are computed over individual events, not per-stop totals.
    """
    return _summarize_passenger_load(
        open_tables(spark, source), scope, ROUTE_GRAIN, exact_mean
    )


def trip_apc(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_YEAR,
    *,
    exact_mean: bool = False,
) -> DataFrame:
    """Summarize boardings, alightings and load per trip, by month and day of week."""
    return _summarize_passenger_load(
        open_tables(spark, source), scope, TRIP_GRAIN, exact_mean
    )


def stop_apc(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_YEAR,
    *,
    exact_mean: bool = False,
) -> DataFrame:
    """Summarize boardings and alightings per trip and stop, by month and day of week.

    Events with a null load are included, so totals can exceed those of the trip report.
    """
    measures = [
        measure
        for column in ("boards", "alights")
        for measure in (
            F.sum(column).alias(f"total_{column}"),
            truncated_mean(column, exact_mean).alias(f"avg_{column}"),
            F.max(column).alias(f"max_{column}"),
        )
    ]
    return (
        directed_events(open_tables(spark, source), scope)
        .filter(all_not_null("boards", "alights"))
        .groupBy(monthly_grain(scope, "day_of_week", *STOP_GRAIN))
        .agg(*measures, count("*").alias("observation_count"))
    )


def _summarize_passenger_load(
    tables: Tables, scope: Scope, grain: Sequence[str], exact_mean: bool
) -> DataFrame:
    """Aggregate APC counts. The exact median's buffer stays small: one count per distinct load."""
    return (
        directed_events(tables, scope)
        .filter(all_not_null(*PASSENGER_COUNTS))
        .groupBy(monthly_grain(scope, "day_of_week", *grain))
        .agg(
            F.sum("boards").alias("total_boards"),
            F.max("boards").alias("max_boards"),
            F.sum("alights").alias("total_alights"),
            F.max("alights").alias("max_alights"),
            truncated_mean("passenger_load", exact_mean).alias("avg_load"),
            median("passenger_load").alias("median_load"),
            F.max("passenger_load").alias("max_load"),
            count("*").alias("observation_count"),
        )
    )
