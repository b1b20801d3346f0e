"""On-time performance, headway regularity and schedule retiming."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count,
    count_if,
    desc,
    lead,
    lit,
    posexplode,
    row_number,
    try_divide,
)

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.adherence import adherence_counts, adherence_conditions
from ridelens.functions.clock import to_epoch_seconds
from ridelens.functions.numeric import (
    all_not_null,
    non_negative,
    percent,
    total,
    sum_if,
)
from ridelens.operators.events import (
    routed_events,
    time_point_departures,
    timed_arrivals,
)
from ridelens.operators.lookups import with_date
from ridelens.operators.runs import get_visits
from ridelens.sources.tables import TableSource, open_tables


def timepoint_otp_by_hour(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute hourly on-time performance at published time points, per departure and per rider."""
    tables = open_tables(spark, source)
    is_on_time = adherence_conditions("depart_delta_s", rules)["on_time"]
    boardings = non_negative("boards")
    hour = F.hour("scheduled_depart").alias("depart_hour")
    return (
        with_date(time_point_departures(tables), tables)
        .groupBy("year", "service_day", "event_route_short_name", hour)
        .agg(
            *adherence_counts("depart_delta_s", "departures", rules),
            percent(count_if(is_on_time), count("*")).alias("pct_on_time"),
            percent(sum_if(is_on_time, boardings), total(boardings)).alias(
                "pct_riders_on_time"
            ),
        )
    )


def worst_trips(
    spark: SparkSession,
    source: TableSource,
    rules: Rules = DEFAULT_RULES,
    *,
    top: int = 5,
    min_arrivals: int = 20,
) -> DataFrame:
    """Return the ``top`` trips per route and month, ranked by share of late arrivals.

    Filtering on the row number lets Spark apply the limit within each partition before the shuffle.
    """
    group_keys = ("year", "month_number", "route_short_name")
    is_late = adherence_conditions("arrive_delta_s", rules)["late"]
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("late_share"), desc("arrivals"), "trip"
    )
    return (
        timed_arrivals(routed_events(open_tables(spark, source)))
        .filter(all_not_null(*group_keys, "trip"))
        .groupBy(*group_keys, "trip")
        .agg(count("*").alias("arrivals"), count_if(is_late).alias("late_arrivals"))
        .filter((col("arrivals") >= min_arrivals) & (col("late_arrivals") > 0))
        .withColumn("late_share", col("late_arrivals") / col("arrivals"))
        .withColumn("trip_rank", row_number().over(rank_window))
        .filter(col("trip_rank") <= top)
        .select(
            *group_keys, "trip_rank", "trip", "arrivals", "late_arrivals", "late_share"
        )
    )


def timepoint_retiming(
    spark: SparkSession,
    source: TableSource,
    rules: Rules = DEFAULT_RULES,
    *,
    max_shift_min: int = 10,
    min_departures: int = 5,
) -> DataFrame:
    """Find the whole-minute shift that maximizes on-time departures per trip and time point.

    Ties go to the smallest absolute shift, then the earlier one. All shifts are scored in one pass.
    """
    delta = col("depart_delta_s")
    shifts = sorted(range(-max_shift_min, max_shift_min + 1), key=abs)
    scores = [
        count_if(adherence_conditions(delta - 60 * shift, rules)["on_time"])
        for shift in shifts
    ]
    best_score = array_max("scores")
    return (
        time_point_departures(open_tables(spark, source))
        .filter(all_not_null("route_key", "trip"))
        .groupBy("route_key", "trip", "pattern_point_key")
        .agg(count("*").alias("departures"), array(*scores).alias("scores"))
        .filter(col("departures") >= min_departures)
        .withColumns(
            {
                "best_shift_min": lit(shifts)[array_position("scores", best_score) - 1],
                "on_time_now": col("scores")[shifts.index(0)],
                "on_time_after": best_score,
            }
        )
        .drop("scores")
    )


def headway_regularity(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute bunching and the mean wait of randomly arriving riders at each point of a route.

    Each day's nth scheduled headway is paired with its nth actual headway, so overtaking has no
    effect. A pair is bunched if the actual headway is less than half the scheduled one.

    Arrivals are pre-aggregated per second, so the sort size is bounded by the time span regardless
    of the number of buses. Only the last bus in each second has a nonzero headway to the next.
    """
    point_keys = ("route_key", "pattern_point_key")
    day_keys = (*point_keys, "operating_day")
    events = open_tables(spark, source)["stop_events"]
    arrival_times = array(
        to_epoch_seconds("scheduled_arrive"), to_epoch_seconds("actual_arrive")
    )
    arrival_window = Window.partitionBy(*day_keys, "is_actual").orderBy("second")
    is_actual = col("is_actual") == 1
    headway = col("gap")
    headway_pairs = (
        get_visits(events, "pattern_point_key", "actual_arrive", rules=rules)
        .filter(all_not_null("pattern_point_key", "actual_arrive"))
        .select(*day_keys, posexplode(arrival_times).alias("is_actual", "second"))
        .groupBy(*day_keys, "is_actual", "second")
        .count()
        .repartition(*day_keys)
        .withColumns(
            {
                "buses_so_far": F.sum("count").over(arrival_window),
                "gap": lead("second").over(arrival_window) - col("second"),
            }
        )
        .groupBy(*day_keys, "buses_so_far")
        .agg(
            sum_if(~is_actual, headway).alias("scheduled"),
            sum_if(is_actual, headway).alias("actual"),
            (count(headway) == 0).alias("ends_day"),
        )
    )

    def mean_wait(headway_col: str) -> Column:
        return try_divide(F.sum(F.pow(headway_col, 2)), 2 * F.sum(headway_col))

    return (
        headway_pairs.groupBy(*point_keys)
        .agg(
            sum_if(col("ends_day"), col("buses_so_far") - 1).alias("headway_count"),
            count_if(2 * col("actual") < col("scheduled")).alias("bunched_count"),
            mean_wait("scheduled").alias("scheduled_wait_s"),
            mean_wait("actual").alias("actual_wait_s"),
        )
        .filter(col("headway_count") > 0)
    )
