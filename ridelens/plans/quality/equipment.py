"""Data quality checks for automatic passenger counters (APC), fareboxes, clocks and odometers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, greatest, struct, when

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.clock import month_label
from ridelens.functions.numeric import (
    all_not_null,
    is_finite,
    zero_if_null,
    percent,
    total,
)
from ridelens.operators.combine import union_by_name, sum_by
from ridelens.operators.events import routed_events, with_deltas
from ridelens.operators.fares import rider_fares, routed_fares
from ridelens.operators.lookups import with_route
from ridelens.operators.ordered import OrderedGroups, running_last
from ridelens.operators.runs import (
    RUN_KEYS,
    VEHICLE_DAY_KEYS,
    run_window,
    get_visits_with_fares,
    get_run_events,
    get_visits,
)
from ridelens.operators.skew import left_join_salting_nulls
from ridelens.sources.tables import TableSource, open_tables


def daily_apc_fare_reconciliation(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Reconcile APC boardings and fares per trip and day without dropping or duplicating either.

    ``status`` indicates which sources have data. Fares with no matching stop event get a null trip.
    """
    tables = open_tables(spark, source)
    grain = ("service_date", "route_short_name", "trip")
    apc_events = routed_events(tables).filter(col("boards").isNotNull())
    trips = tables["stop_events"].select("stop_event_key", "trip")
    fares = rider_fares(tables["fare_events"], rules)
    trip_fares = routed_fares(
        left_join_salting_nulls(fares, trips, "stop_event_key"), tables
    )
    status = (
        when(col("apc_boards").isNull(), "fare_only")
        .when(col("total_fare_counts").isNull(), "apc_only")
        .otherwise("both")
    )
    return (
        union_by_name(
            apc_events.select(*grain, "boards"), trip_fares.select(*grain, "fare_count")
        )
        .groupBy(*grain)
        .agg(
            F.sum("boards").alias("apc_boards"),
            F.sum("fare_count").alias("total_fare_counts"),
        )
        .withColumn(
            "apc_minus_fare",
            zero_if_null("apc_boards") - zero_if_null("total_fare_counts"),
        )
        .withColumn("status", status)
    )


def silent_farebox_runs(
    spark: SparkSession,
    source: TableSource,
    rules: Rules = DEFAULT_RULES,
    *,
    min_boards: int = 10,
) -> DataFrame:
    """Return runs with at least ``min_boards`` APC boardings and no fare records of any type."""
    tables = open_tables(spark, source)
    record_counts = (
        tables["fare_events"].groupBy("stop_event_key").agg(count("*").alias("records"))
    )
    return (
        get_run_events(tables["stop_events"], rules)
        .join(record_counts, "stop_event_key", "left")
        .groupBy(*RUN_KEYS)
        .agg(
            F.sum("boards").alias("apc_boards"),
            count("*").alias("event_count"),
            F.min("scheduled_arrive").alias("first_scheduled"),
            total("records").alias("records"),
        )
        .filter((col("apc_boards") >= min_boards) & (col("records") == 0))
        .drop("records")
    )


def unpaid_boardings_by_stop(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the percentage of unpaid APC boardings per stop to help target fare inspection.

    Each visit uses the boardings from its latest upload and the fares from all its uploads. Visits
    with a null or implausible count are excluded along with their fares. Runs with no APC boardings
    or no fares are also excluded, so that faulty equipment is not mistaken for fare evasion.
    """
    tables = open_tables(spark, source)
    events = tables["stop_events"]
    fares = tables["fare_events"]
    visits = (
        get_visits_with_fares(events, fares, "stop_code", "boards", rules=rules)
        .filter(
            col("stop_code").isNotNull() & col("boards").between(0, rules.max_count)
        )
        .select(*RUN_KEYS, "stop_code", "boards", col("fares").alias("fare_count"))
    )
    window = Window.partitionBy(*RUN_KEYS)
    has_boards_and_fares = (F.sum("boards").over(window) > 0) & (
        F.sum("fare_count").over(window) > 0
    )
    return (
        sum_by(visits, *RUN_KEYS, "stop_code")
        .withColumn("both_worked", has_boards_and_fares)
        .filter("both_worked")
        .groupBy("stop_code")
        .agg(
            count("*").alias("run_count"),
            F.sum("boards").alias("apc_boards"),
            total("fare_count").alias("total_fare_counts"),
            percent(F.sum("boards") - total("fare_count"), F.sum("boards")).alias(
                "pct_unpaid"
            ),
        )
    )


def apc_run_balance(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Check whether each run's boardings and alightings balance and match the reported load.

    A working APC ends a run with an ``imbalance`` of 0, never implies a negative running load,
    and reports a load equal to the running load. Null counts are treated as 0.
    """
    events = open_tables(spark, source)["stop_events"]
    net_boards = zero_if_null("boards").cast("long") - zero_if_null("alights")
    return (
        get_visits(events, "boards", "alights", "passenger_load", rules=rules)
        .withColumn("running_load", F.sum(net_boards).over(run_window()))
        .groupBy(*RUN_KEYS)
        .agg(
            count("*").alias("visit_count"),
            count_if(~all_not_null("boards", "alights")).alias("uncounted_visits"),
            total("boards").alias("total_boards"),
            total("alights").alias("total_alights"),
            F.sum(net_boards).alias("imbalance"),
            F.min("running_load").alias("min_running_load"),
            F.max(F.abs(col("running_load") - col("passenger_load"))).alias(
                "max_load_gap"
            ),
        )
    )


def apc_coverage(
    spark: SparkSession,
    source: TableSource,
    rules: Rules = DEFAULT_RULES,
    *,
    tolerance_pct: int = 10,
) -> DataFrame:
    """Compute the percentage of runs with usable APC data per route and month.

    ``counted_runs`` have plausible counts at every visit. Such a run is usable if its boardings
    and alightings differ by at most ``tolerance_pct`` of the larger of the two. If it has fares but
    no boardings or alightings, it is unusable and is reported in ``stuck_counter_runs``.
    """
    tables = open_tables(spark, source)
    count_columns = ("boards", "alights")
    boards, alights = map(col, count_columns)
    is_plausible = boards.between(0, rules.max_count) & alights.between(
        0, rules.max_count
    )
    runs = (
        get_visits_with_fares(
            tables["stop_events"], tables["fare_events"], *count_columns, rules=rules
        )
        .groupBy(*RUN_KEYS)
        .agg(
            every(is_plausible.eqNullSafe(True)).alias("counted"),
            *[total(name).alias(name) for name in (*count_columns, "fares")],
        )
    )
    has_valid_counts = col("counted")
    riders = greatest(boards, alights)
    is_stuck = (riders == 0) & (col("fares") > 0)
    is_balanced = 100 * F.abs(boards - alights) <= tolerance_pct * riders
    return (
        with_route(runs, tables)
        .groupBy(month_label("operating_day").alias("year_month"), "route_short_name")
        .agg(
            count("*").alias("run_count"),
            count_if(has_valid_counts).alias("counted_runs"),
            count_if(has_valid_counts & is_stuck).alias("stuck_counter_runs"),
            count_if(has_valid_counts & ~is_stuck & is_balanced).alias("usable_runs"),
        )
        .withColumn("pct_usable", percent("usable_runs", "run_count"))
    )


def clock_offset_runs(
    spark: SparkSession,
    source: TableSource,
    rules: Rules = DEFAULT_RULES,
    *,
    min_arrivals: int = 3,
    tolerance_s: int = 900,
) -> DataFrame:
    """Return runs with a likely whole-hour vehicle clock offset, which distorts mean deviations.

    A run must have at least ``min_arrivals`` non-null arrival deviations, all within
    ``tolerance_s`` of the same non-zero ``offset_hours``.
    """
    events = with_deltas(open_tables(spark, source)["stop_events"])
    min_delta = F.min("arrive_delta_s")
    max_delta = F.max("arrive_delta_s")
    hours = F.round((min_delta + max_delta) / 2 / 3600).cast("long")
    return (
        get_visits(events, "arrive_delta_s", rules=rules)
        .groupBy(*RUN_KEYS)
        .agg(
            count("arrive_delta_s").alias("arrivals"),
            hours.alias("offset_hours"),
            greatest(max_delta - hours * 3600, hours * 3600 - min_delta).alias(
                "max_residual_s"
            ),
        )
        .filter(col("arrivals") >= min_arrivals)
        .filter((col("offset_hours") != 0) & (col("max_residual_s") <= tolerance_s))
    )


def odometer_continuity(
    spark: SparkSession, source: TableSource, *, tolerance_miles: float = 1.0
) -> DataFrame:
    """Find odometer gaps above ``tolerance_miles`` between consecutive records of a vehicle day."""
    tables = open_tables(spark, source)
    vehicle_days = tables["work_items"].filter(all_not_null(*VEHICLE_DAY_KEYS))
    records = (
        tables["completed_work"]
        .filter(col("actual_start").isNotNull())
        .filter(is_finite("odometer_start") & is_finite("odometer_end"))
        .join(vehicle_days.select("work_item_key", *VEHICLE_DAY_KEYS), "work_item_key")
        .select(
            *VEHICLE_DAY_KEYS,
            "completed_key",
            "actual_start",
            "odometer_start",
            "odometer_end",
        )
    )
    ordered_groups = OrderedGroups(
        VEHICLE_DAY_KEYS, order=("actual_start", "completed_key")
    )
    previous = running_last(struct("completed_key", "odometer_end"))
    gap = col("odometer_start") - col("previous.odometer_end")
    return (
        ordered_groups.with_earlier(ordered_groups.prepare(records), previous=previous)
        .filter(F.abs(gap) > tolerance_miles)
        .select(
            "completed_key",
            col("previous.completed_key").alias("previous_completed_key"),
            "block_key",
            gap.alias("gap_miles"),
            when(gap > 0, "jump").otherwise("rollback").alias("finding"),
        )
    )
