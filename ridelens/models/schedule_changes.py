"""Estimate the effect of route timetable changes on ridership and on-time performance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    exp,
    explode,
    expm1,
    greatest,
    lag,
    least,
    lit,
    log,
    max_by,
    posexplode,
    sequence,
    sqrt,
    stddev,
    try_divide,
    when,
)

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.adherence import adherence_conditions
from ridelens.functions.clock import seconds_between
from ridelens.functions.numeric import all_not_null, non_negative, zero_if_null, sum_if
from ridelens.operators.events import ARRIVAL_TIMES
from ridelens.operators.runs import RUN_KEYS, VISIT_KEYS, get_run_events
from ridelens.session import checkpoint_dataframe
from ridelens.sources.tables import TableSource, Tables, open_tables

_CHANGE_KEYS = ["route_short_name", "change_date"]
_TIMETABLE_METRICS = (
    "trips_added",
    "trips_dropped",
    "trips_retimed",
    "weekly_trips_before",
    "weekly_trips_after",
)
# Metrics compared before and after a change: name -> (numerator column, denominator column).
_RATIO_METRICS = {
    "riders_per_run": ("riders", "paid_runs"),
    "on_time_share": ("on_time", "arrivals"),
}


def schedule_change_effects(
    spark: SparkSession,
    source: TableSource,
    rules: Rules = DEFAULT_RULES,
    *,
    window_days: int = 28,
    min_runs: int = 3,
) -> DataFrame:
    """Estimate the effect of each route timetable change using difference-in-differences.

    A new version in ``route_versions`` counts as a change only if its departure times or run times
    in ``timetable_trips`` differ from the previous version; new keys and trip names do not count.
    The ``window_days`` before and after a change are compared, truncated at the route's previous
    and next change. Routes whose timetable is unchanged throughout are the controls, and their
    mean change accounts for seasonality and trend. Runs come from ``regional_stop_events``.

    ``riders_per_run_effect`` is the relative change net of the controls (0.1 is 10% more), and
    ``ridership_effect`` also accounts for the number of weekly trips. ``on_time_effect`` is the
    net change in the on-time share. Each ``_error`` column is a standard error based on the
    variance across controls. If the route or all controls have fewer than ``min_runs`` recorded
    runs in either period, or every route changed, the effects are null and ``reason`` says why.
    """
    tables = open_tables(spark, source)
    versions = checkpoint_dataframe(_compare_versions(tables))
    changes = _changes(versions, window_days)
    metrics = checkpoint_dataframe(
        _before_after_metrics(_daily_route_metrics(tables, versions, rules), changes)
    )
    metric_deltas = metrics.filter(
        least("runs_before", "runs_after") >= min_runs
    ).withColumns(
        {
            "riders": log(try_divide("riders_per_run_after", "riders_per_run_before")),
            "on_time": col("on_time_share_after") - col("on_time_share_before"),
        }
    )
    effects = metric_deltas.groupBy(_CHANGE_KEYS).agg(
        count_if(~col("is_changed")).alias("control_routes"),
        *_difference_in_differences("riders"),
        *_difference_in_differences("on_time"),
    )
    growth_factor = exp("riders_effect") * try_divide(
        "weekly_trips_after", "weekly_trips_before"
    )
    reason = (
        when(
            zero_if_null(least("runs_before", "runs_after")) < min_runs,
            "too few recorded runs",
        )
        .when(
            zero_if_null("control_routes") == 0, "no unchanged route with enough runs"
        )
        .when(
            ~all_not_null(growth_factor, "on_time_effect"),
            "no riders or no timed arrivals",
        )
    )
    observed_cols = [
        f"{name}_{period}"
        for name in ("runs", *_RATIO_METRICS)
        for period in ("before", "after")
    ]
    return (
        changes.join(metrics.filter("is_changed"), _CHANGE_KEYS, "left")
        .join(effects, _CHANGE_KEYS, "left")
        .select(
            *_CHANGE_KEYS,
            "first_day",
            "last_day",
            *_TIMETABLE_METRICS,
            *observed_cols,
            zero_if_null("control_routes").alias("control_routes"),
            expm1("riders_effect").alias("riders_per_run_effect"),
            (growth_factor - 1).alias("ridership_effect"),
            (growth_factor * col("riders_error")).alias("ridership_error"),
            "on_time_effect",
            "on_time_error",
            reason.alias("reason"),
        )
    )


def _compare_versions(tables: Tables) -> DataFrame:
    """Compare each route version with the previous one and add its timetable's effective dates."""
    version_window = Window.partitionBy("route_short_name").orderBy(
        "valid_from", "route_key"
    )
    versions = (
        tables["route_versions"]
        .filter(all_not_null("route_short_name", "valid_from"))
        .withColumn("previous_key", lag("route_key").over(version_window))
    )
    exploded_keys = posexplode(array("previous_key", "route_key")).alias(
        "is_after", "route_key"
    )
    period_conditions = {"before": col("is_after") == 0, "after": col("is_after") == 1}
    days_per_week = when(col("service_day") == "Weekday", 5).otherwise(1)
    differences = (
        versions.filter(col("previous_key").isNotNull())
        .select(col("route_key").alias("version"), exploded_keys)
        .join(tables["timetable_trips"], "route_key")
        .filter(all_not_null("service_day", "start_minute"))
        .groupBy("version", "service_day", "start_minute")
        .agg(
            *[
                bool_or(in_period).alias(period)
                for period, in_period in period_conditions.items()
            ],
            *[
                F.max(when(in_period, col("scheduled_min"))).alias(f"min_{period}")
                for period, in_period in period_conditions.items()
            ],
        )
        .groupBy(col("version").alias("route_key"))
        .agg(
            count_if(~col("before")).alias("trips_added"),
            count_if(~col("after")).alias("trips_dropped"),
            count_if(col("min_before") != col("min_after")).alias("trips_retimed"),
            *[
                sum_if(col(period), days_per_week).alias(f"weekly_trips_{period}")
                for period in period_conditions
            ],
        )
    )
    timetable_window = Window.partitionBy("route_short_name", "changes_so_far")
    valid_to = coalesce("valid_to", lit("9999-12-31").cast("date"))
    return (
        versions.join(differences, "route_key", "left")
        .withColumn(
            "is_change", greatest("trips_added", "trips_dropped", "trips_retimed") > 0
        )
        .withColumn("changes_so_far", count_if("is_change").over(version_window))
        .withColumn("since", F.min("valid_from").over(timetable_window))
        .withColumn("until", F.max(valid_to).over(timetable_window))
        .withColumn("previous_since", lag("since").over(version_window))
    )


def _changes(versions: DataFrame, window_days: int) -> DataFrame:
    """Return each change with the ``first_day`` and ``last_day`` of its evaluation window."""
    return versions.filter(col("is_change") & (col("since") <= col("until"))).select(
        "route_short_name",
        col("valid_from").alias("change_date"),
        greatest(date_sub("valid_from", window_days), "previous_since").alias(
            "first_day"
        ),
        least(date_add("valid_from", window_days - 1), "until").alias("last_day"),
        *_TIMETABLE_METRICS,
    )


def _daily_route_metrics(
    tables: Tables, versions: DataFrame, rules: Rules
) -> DataFrame:
    """Aggregate recorded runs, riders and arrivals per ``route`` and day.

    ``paid_runs`` counts runs with any fare record. It is the denominator for riders per run, so
    that non-reporting fareboxes and unrecorded runs are not mistaken for a drop in ridership.
    """
    non_rider_types = list(rules.non_rider_fare_types)
    rider_fares = F.filter(
        "fares", lambda fare: ~fare["fare_type_key"].isin(non_rider_types)
    )
    rider_count = aggregate(
        rider_fares,
        lit(0).cast("long"),
        lambda acc, fare: acc + zero_if_null(fare["fare_count"]),
    )
    daily_metrics = (
        get_run_events(tables["regional_stop_events"], rules)
        .groupBy(*VISIT_KEYS)
        .agg(
            max_by(seconds_between(*ARRIVAL_TIMES), "stop_event_key").alias("delta"),
            F.sum(rider_count).alias("riders"),
            bool_or(array_size("fares") > 0).alias("is_paid"),
        )
        .groupBy(*RUN_KEYS)
        .agg(
            count("delta").alias("arrivals"),
            count_if(adherence_conditions("delta", rules)["on_time"]).alias("on_time"),
            non_negative(F.sum("riders")).alias("riders"),
            bool_or("is_paid").alias("is_paid"),
        )
        .groupBy("route_key", "operating_day")
        .agg(
            count("*").alias("runs"),
            count_if("is_paid").alias("paid_runs"),
            *[F.sum(name).alias(name) for name in ("arrivals", "on_time", "riders")],
        )
    )
    effective_dates = versions.select(
        "route_key", col("route_short_name").alias("route"), "since", "until"
    )
    is_effective = col("operating_day").between(col("since"), col("until"))
    return daily_metrics.join(effective_dates, "route_key").filter(is_effective)


def _before_after_metrics(daily_metrics: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute metrics before and after each change, for the changed route and its controls."""
    evaluation_days = changes.withColumn(
        "operating_day", explode(sequence("first_day", "last_day"))
    )
    is_control = (col("since") <= col("first_day")) & (col("until") >= col("last_day"))
    is_after = col("operating_day") >= col("change_date")
    period_conditions = {"before": ~is_after, "after": is_after}
    run_aggs = [
        sum_if(in_period, "runs").alias(f"runs_{period}")
        for period, in_period in period_conditions.items()
    ]
    ratio_aggs = [
        try_divide(sum_if(in_period, numerator), sum_if(in_period, denominator)).alias(
            f"{name}_{period}"
        )
        for name, (numerator, denominator) in _RATIO_METRICS.items()
        for period, in_period in period_conditions.items()
    ]
    return (
        daily_metrics.join(evaluation_days, "operating_day")
        .withColumn("is_changed", col("route") == col("route_short_name"))
        .filter(col("is_changed") | is_control)
        .groupBy(*_CHANGE_KEYS, "route", "is_changed")
        .agg(*run_aggs, *ratio_aggs)
    )


def _difference_in_differences(delta_col: str) -> list[Column]:
    """Build aggregates for the treated delta minus the control mean, and its standard error."""
    treated_delta = F.max(when(col("is_changed"), col(delta_col)))
    control_delta = when(~col("is_changed"), col(delta_col))
    std_error = stddev(control_delta) * sqrt(
        1 + try_divide(lit(1), count(control_delta))
    )
    return [
        (treated_delta - avg(control_delta)).alias(f"{delta_col}_effect"),
        std_error.alias(f"{delta_col}_error"),
    ]
