"""Farebox reports: fare mix, APC reconciliation, trends, bicycles and wheelchair lifts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    concat,
    every,
    explode_outer,
    lit,
    lpad,
    when,
)

from ridelens.config import (
    REPORT_YEAR,
    DEFAULT_RULES,
    TREND_YEARS,
    YEAR_END_CLOSE,
    Rules,
    Scope,
)
from ridelens.functions.numeric import all_not_null, zero_if_null, percent, total
from ridelens.operators.combine import union_by_name
from ridelens.operators.events import directed_events
from ridelens.operators.fares import (
    fare_category_totals,
    sum_fares_by,
    is_bicycle,
    is_rider_fare,
    located_fares,
    peak_fare_counts,
    rider_fares,
    routed_fares,
)
from ridelens.operators.lookups import join_lookup
from ridelens.plans.reports.grains import (
    STOP_GRAIN,
    TRIP_GRAIN,
    get_join_keys,
    monthly_grain,
)
from ridelens.sources.tables import TableSource, Tables, open_tables


def trip_fare_types(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_YEAR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sum fares by category per trip, by month and day of week.

    ``total`` also includes known fare types that have no category.
    """
    return _aggregate_fare_types(open_tables(spark, source), scope, rules, TRIP_GRAIN)


def stop_fare_types(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_YEAR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Sum fares by category per trip and stop, by month and day of week."""
    return _aggregate_fare_types(open_tables(spark, source), scope, rules, STOP_GRAIN)


def trip_apc_vs_fare(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_YEAR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare APC boardings with recorded fares per trip to validate fare collection.

    Trips with fares but no APC data are excluded. The join keys omit the route's long name, so a
    route renamed within a month fans out to one row per pair of names. See
    ``daily_apc_fare_reconciliation`` for a comparison that neither drops nor duplicates data.
    """
    tables = open_tables(spark, source)
    events = directed_events(tables, scope).filter(col("boards").isNotNull())
    fares = rider_fares(located_fares(tables, scope), rules)
    return _reconcile(events, fares, monthly_grain(scope, "day_of_week", *TRIP_GRAIN))


def stop_apc_vs_fare(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_YEAR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compare APC boardings with recorded fares per trip and stop.

    Unlike the trip report, this keeps null counts: a stop with no APC reading has null
    boardings. Renamed stops cause the same row fan-out as renamed routes.
    """
    tables = open_tables(spark, source)
    fares = located_fares(tables, scope).filter(is_rider_fare(rules))
    return _reconcile(
        directed_events(tables, scope),
        fares,
        monthly_grain(scope, "day_of_week", *STOP_GRAIN),
    )


def ridership_trends(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = TREND_YEARS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute monthly ridership per route over several years, as of ``scope.last_day``.

    The default scope has no end date and runs through today. Farebox records are treated as
    cumulative counts, so this takes the maximum per date, trip and fare type, whereas the other
    fare reports sum them. ``fare_count_rule_gap`` measures the difference.
    """
    tables = open_tables(spark, source)
    peak_counts = peak_fare_counts(
        rider_fares(tables.read("fare_events", scope), rules)
    )
    year = col("year").cast("string")
    month = lpad(col("month_number").cast("string"), 2, "0")
    fares = (
        routed_fares(peak_counts, tables, scope)
        .filter(col("service_date") <= str(scope.last_day or date.today()))
        .withColumns({"year": year, "year_month": concat(year, lit("-"), month)})
    )
    grain = (
        "year",
        "month_number",
        "month_name",
        "year_month",
        "route_short_name",
        "route_name",
    )
    return sum_fares_by(fares, *grain, name="total_fare_counts")


def year_end_ridership_trends(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ridership trends as of the year-end close, regardless of the current date."""
    return ridership_trends(
        spark, source, replace(TREND_YEARS, last_day=YEAR_END_CLOSE), rules
    )


def bike_wheelchair_counts(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_YEAR,
    rules: Rules = DEFAULT_RULES,
    *,
    count_lifts_once: bool = False,
) -> DataFrame:
    """Count bicycles and wheelchair lift cycles per trip and stop, keeping only positive totals.

    By default, an event's lift cycles are counted once per matching fare record, so they are
    tripled with three records and dropped with none. ``count_lifts_once`` reads them from the stop
    events instead. Stops that only have bicycle records with null counts are excluded.
    """
    tables = open_tables(spark, source)
    grain = monthly_grain(scope, "day_of_week", *STOP_GRAIN)
    bicycles = when(is_bicycle(rules), col("fare_count")).otherwise(0)
    usage = located_fares(tables, scope).select(
        *grain, bicycles.alias("bicycles"), "lift_cycles"
    )
    if count_lifts_once:
        lift_events = directed_events(tables, scope).filter(col("lift_cycles") != 0)
        usage = usage.withColumn("lift_cycles", lit(0)).unionByName(
            lift_events.select(*grain, lit(0).alias("bicycles"), "lift_cycles")
        )
    return (
        usage.groupBy(grain)
        .agg(
            F.sum("bicycles").alias("bike_count"),
            total("lift_cycles").alias("wheelchair_count"),
        )
        .withColumn("total_count", col("bike_count") + col("wheelchair_count"))
        .filter(col("total_count") > 0)
    )


def _aggregate_fare_types(
    tables: Tables, scope: Scope, rules: Rules, grain: Sequence[str]
) -> DataFrame:
    fares = rider_fares(located_fares(tables, scope), rules)
    valid_fares = join_lookup(fares, tables["fare_types"], "fare_type_key", "left_semi")
    return valid_fares.groupBy(monthly_grain(scope, "day_of_week", *grain)).agg(
        *fare_category_totals(rules)
    )


def _reconcile(events: DataFrame, fares: DataFrame, grain: Sequence[str]) -> DataFrame:
    """Compare boardings with fares, aggregating first so fare records cannot fan out boardings.

    Both inputs are unioned and aggregated together. Each APC group then gets one row per fare
    total with the same join keys; there is one such total per display name for those keys.
    """
    join_keys = get_join_keys(grain)
    combined = union_by_name(
        events.select(*grain, "boards", lit(False).alias("is_fare")),
        fares.filter(all_not_null(*join_keys)).select(
            *grain, "fare_count", lit(True).alias("is_fare")
        ),
    )
    totals = combined.groupBy(*grain).agg(
        F.sum("boards").alias("apc_boards"),
        when(bool_or("is_fare"), total("fare_count")).alias("fares"),
        every("is_fare").alias("only_fares"),
    )
    total_fares = zero_if_null("fares")
    return (
        totals.withColumn(
            "fares", collect_list("fares").over(Window.partitionBy(join_keys))
        )
        .filter(~col("only_fares"))
        .withColumn("fares", explode_outer("fares"))
        .select(
            *grain,
            "apc_boards",
            total_fares.alias("total_fare_counts"),
            (col("apc_boards") - total_fares).alias("apc_minus_fare"),
            percent(total_fares, "apc_boards").alias("fare_pct_of_apc"),
        )
    )
