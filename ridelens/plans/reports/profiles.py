"""Route profiles that combine fares, load and on-time performance (OTP) per trip.

The join keys for APC and farebox aggregates omit the route's long name, so a route renamed within
a period fans out to one row per pair of names. Rows with a null trip never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, median, size, when

from ridelens.config import REPORT_SEASONS, REPORT_YEAR, DEFAULT_RULES, Rules, Scope
from ridelens.functions.adherence import (
    adherence_counts,
    adherence_shares,
    adherence_total,
)
from ridelens.functions.numeric import all_not_null, zero_if_null, rounded_ratio
from ridelens.operators.events import (
    ARRIVAL_TIMES,
    is_at_stop,
    directed_events,
    timed_arrivals,
    with_deltas,
)
from ridelens.operators.fares import (
    sum_fares_by,
    located_fares,
    join_fare_totals,
    rider_fares,
)
from ridelens.plans.reports.grains import (
    SEASON_GRAIN,
    TRIP_GRAIN,
    get_join_keys,
    monthly_grain,
)
from ridelens.sources.tables import TableSource, Tables, open_tables

_STATUS_ORDER = ("on_time", "early", "late")
_SEASONAL_GRAIN = (*SEASON_GRAIN, "service_day", *TRIP_GRAIN)


def monthly_route_profile(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_YEAR,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute fares, median load and arrival OTP per trip, by month and service day."""
    tables = open_tables(spark, source)
    grain = monthly_grain(scope, "service_day", *TRIP_GRAIN)
    trip_metrics = (
        timed_arrivals(directed_events(tables, scope))
        .filter(col("passenger_load").isNotNull())
        .groupBy(grain)
        .agg(
            median("passenger_load").alias("median_load"),
            *adherence_counts("arrive_delta_s", "arrivals", rules),
        )
    )
    fares = rider_fares(located_fares(tables, scope), rules)
    return join_fare_totals(trip_metrics, fares, grain, get_join_keys(grain)).select(
        *grain,
        "total_fare_counts",
        "median_load",
        *adherence_shares("arrivals", _STATUS_ORDER),
    )


def seasonal_route_profile(
    spark: SparkSession,
    source: TableSource,
    scope: Scope = REPORT_SEASONS,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute daily boardings, fares, median load and OTP per trip, by season and service day.

    Daily boardings are fares (not APC boardings) divided by the number of days the trip was
    observed; ``fare_service_days`` is the number of days with fares. If a trip ran under several
    route names, its fares and fare days are counted once per name and the denominator is the
    largest day count. ``daily_boardings`` gives route figures without this double counting.
    """
    tables = open_tables(spark, source)
    join_keys = get_join_keys(_SEASONAL_GRAIN)
    fares = rider_fares(located_fares(tables, scope), rules)
    seasonal_fares = (
        sum_fares_by(fares, *_SEASONAL_GRAIN, "service_date")
        .groupBy(*_SEASONAL_GRAIN)
        .agg(F.sum("fare_count").alias("fares"), count("*").alias("fare_days"))
        .select(*join_keys, "fares", "fare_days")
    )
    trip_window = Window.partitionBy(join_keys)
    profile = (
        _get_seasonal_observations(tables, scope, rules)
        .withColumns(
            {
                "route_names": count("*").over(trip_window),
                "days_run": F.max("days_run").over(trip_window),
            }
        )
        .filter(adherence_total("arrivals") > 0)
        .join(seasonal_fares, join_keys, "left")
    )
    total_fares = zero_if_null("fares") * col("route_names")
    return profile.select(
        *_SEASONAL_GRAIN,
        zero_if_null(rounded_ratio(total_fares, "days_run")).alias(
            "avg_daily_boardings"
        ),
        total_fares.alias("total_fare_counts"),
        (zero_if_null("fare_days") * col("route_names")).alias("fare_service_days"),
        "median_load",
        *adherence_shares("arrivals", _STATUS_ORDER),
        adherence_total("arrivals").alias("total_arrival_events"),
        *adherence_shares("departures", _STATUS_ORDER),
        adherence_total("departures").alias("total_departure_events"),
    )


def _get_seasonal_observations(tables: Tables, scope: Scope, rules: Rules) -> DataFrame:
    """Aggregate days operated, median load and schedule adherence at the seasonal grain.

    All stop visits count toward ``days_run``, but load and adherence require a load and arrival
    times. Nulling the measures of incomplete visits allows a single pass over the events.
    """
    is_complete = all_not_null("passenger_load", *ARRIVAL_TIMES)
    measures = ("passenger_load", "arrive_delta_s", "depart_delta_s")
    return (
        with_deltas(directed_events(tables, scope).filter(is_at_stop()))
        .withColumns({name: when(is_complete, col(name)) for name in measures})
        .groupBy(*_SEASONAL_GRAIN)
        .agg(
            # A season has at most 92 dates, so the set stays small regardless of event volume.
            size(collect_set("service_date")).alias("days_run"),
            median("passenger_load").alias("median_load"),
            *adherence_counts("arrive_delta_s", "arrivals", rules),
            *adherence_counts("depart_delta_s", "departures", rules),
        )
    )
