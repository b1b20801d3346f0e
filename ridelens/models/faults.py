"""Detect likely passenger counter and farebox faults per vehicle day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    log,
    mode,
    percentile_approx,
    struct,
    when,
)

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.numeric import all_not_null, non_negative, zero_if_null
from ridelens.operators.intervals import with_covering_intervals
from ridelens.operators.ordered import OrderedGroups, running_sum
from ridelens.operators.runs import (
    RUN_KEYS,
    TRIP_KEYS,
    VEHICLE_DAY_KEYS,
    get_visits_with_fares,
)
from ridelens.operators.skew import left_join_salting_nulls
from ridelens.session import checkpoint_dataframe
from ridelens.sources.tables import TableSource, Tables, open_tables

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Floor on the spread, so a one-rider mismatch is not flagged when fleet counts agree exactly.
_MIN_SPREAD = 0.02
# Additive smoothing for both sides of a ratio, so low-ridership days need more evidence to flag.
_SMOOTHING_RIDERS = 20


def counter_fault_detection(
    spark: SparkSession,
    source: TableSource,
    rules: Rules = DEFAULT_RULES,
    *,
    threshold: float = 4.0,
) -> DataFrame:
    """Score and rank vehicle days for maintenance by comparing boardings, alightings and fares.

    These are three independent counts of the same riders. Their baseline ratios and spread come
    from the fleet-wide median and quartiles, which are robust to faulty days. ``alight_score`` and
    ``fare_score`` measure how many standard deviations alightings and fares lie above the level
    expected from boardings, and ``fault_score`` is the larger absolute value. Above ``threshold``,
    ``finding`` gives the most likely cause:

    * ``counter_absent``: most visits have missing counts;
    * ``counter_silent``: fares were recorded, but almost no riders were counted;
    * ``counter_unbalanced``: boardings and alightings disagree;
    * ``counter_low``: boardings and alightings agree but are low relative to fares;
    * ``farebox_silent`` or ``farebox_low``: the counter is consistent but fares are too low.

    ``fault_rank`` orders all days, worst first. A vehicle day is a block on a date. If the source
    has ``record_vehicles``, ``vehicle_key`` is the bus that operated most of its runs. Runs with no
    matching block are aggregated per date under a null ``block_key``.
    """
    vehicle_days = checkpoint_dataframe(
        _vehicle_day_counts(open_tables(spark, source), rules)
    )
    boards = col("boards")
    alights = col("alights")
    fares = col("fares")
    scored_days = vehicle_days.withColumns(
        _robust_scores(vehicle_days, alight_score=alights, fare_score=fares)
    )
    alight_score = col("alight_score")
    fare_score = col("fare_score")
    fault_score = greatest(F.abs(alight_score), F.abs(fare_score))
    finding = (
        when(fault_score <= threshold, "normal")
        .when(2 * col("uncounted_visits") > col("visit_count"), "counter_absent")
        .when(10 * greatest(boards, alights) < fares, "counter_silent")
        .when(F.abs(alight_score) > threshold, "counter_unbalanced")
        .when(fare_score > 0, "counter_low")
        .when(10 * fares < boards, "farebox_silent")
        .otherwise("farebox_low")
    )
    classified_days = scored_days.withColumns(
        {"fault_score": fault_score, "finding": finding, "worst_first": -fault_score}
    )
    ranking = OrderedGroups((), order=("worst_first", *VEHICLE_DAY_KEYS))
    return ranking.with_earlier(
        ranking.sliced(classified_days, lit(True)), worse=running_sum(lit(1))
    ).select(
        *scored_days.columns,
        "fault_score",
        "finding",
        (zero_if_null("worse") + 1).alias("fault_rank"),
    )


def _vehicle_day_counts(tables: Tables, rules: Rules) -> DataFrame:
    """Aggregate visit, boarding, alighting and fare counts per vehicle day.

    Runs are matched to blocks by schedule, which works even if the farebox has failed. A run with
    no covering work item falls back to the work item its fares were recorded under.
    """
    work_items = tables["work_items"].filter(all_not_null(*VEHICLE_DAY_KEYS))
    intervals = work_items.withColumnsRenamed(
        {"scheduled_start": "start", "scheduled_end": "end"}
    )
    fallback_blocks = tables["completed_work"].join(work_items, "work_item_key")
    fallback_blocks = fallback_blocks.select(
        "completed_key", struct(*VEHICLE_DAY_KEYS).alias("booked")
    )
    agg_exprs = {
        "visit_count": F.count("*"),
        "uncounted_visits": count_if(~all_not_null("boards", "alights")),
        **{name: F.sum(non_negative(name)) for name in ("boards", "alights", "fares")},
    }
    primary_vehicle = mode("vehicle_key", deterministic=True).alias("vehicle_key")
    visit_cols = "date_key", "vehicle_key", "boards", "alights"
    runs = checkpoint_dataframe(
        get_visits_with_fares(
            _events_with_vehicle(tables),
            tables["fare_events"],
            *visit_cols,
            rules=rules,
        )
        .groupBy(*RUN_KEYS)
        .agg(
            F.min("stop_event_key").alias("id"),
            F.min("scheduled_arrive").alias("moment"),
            *[
                F.max(key).alias(key)
                for key in ("date_key", "completed_key", "vehicle_key")
            ],
            *[expr.alias(name) for name, expr in agg_exprs.items()],
        )
    )
    runs_with_intervals = with_covering_intervals(
        runs, intervals.select(*TRIP_KEYS, "start", "end", *VEHICLE_DAY_KEYS), TRIP_KEYS
    )
    unmatched_key = struct("date_key", lit(None).cast("long").alias("block_key"))
    return (
        left_join_salting_nulls(runs_with_intervals, fallback_blocks, "completed_key")
        .withColumn("day", coalesce("latest", "booked", unmatched_key))
        .groupBy("day.date_key", "day.block_key")
        .agg(primary_vehicle, *[F.sum(name).alias(name) for name in agg_exprs])
    )


def _events_with_vehicle(tables: Tables) -> DataFrame:
    if "record_vehicles" not in tables:
        return tables["stop_events"].withColumn("vehicle_key", lit(None).cast("long"))
    event_vehicles = tables["record_vehicles"].groupBy("stop_event_key")
    event_vehicles = event_vehicles.agg(F.max("vehicle_key").alias("vehicle_key"))
    return tables["stop_events"].join(event_vehicles, "stop_event_key", "left")


def _robust_scores(vehicle_days: DataFrame, **count_cols: Column) -> dict[str, Column]:
    """Return robust z-scores (fleet median and IQR) of each count's log ratio to boardings."""
    log_ratios = {
        name: log((count + _SMOOTHING_RIDERS) / (col("boards") + _SMOOTHING_RIDERS))
        for name, count in count_cols.items()
    }
    fleet_quartiles = vehicle_days.agg(
        *[percentile_approx(r, [0.25, 0.5, 0.75]) for r in log_ratios.values()]
    )
    scores = {}
    for (name, log_ratio), quartiles in zip(
        log_ratios.items(), fleet_quartiles.first()
    ):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        scores[name] = (log_ratio - median) / max((q3 - q1) / _NORMAL_IQR, _MIN_SPREAD)
    return scores
