"""Runtime, late arrival and dwell time models."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asinh,
    coalesce,
    col,
    count,
    exp,
    hour,
    lit,
    max_by,
    min_by,
    weekday,
    when,
)

from ridelens.config import MODEL_CUTOFF, DEFAULT_RULES, Rules
from ridelens.functions.clock import seconds_between
from ridelens.functions.numeric import all_not_null, clamp
from ridelens.models.rates import with_learned_rate
from ridelens.operators.events import is_at_stop, with_deltas, with_dwell
from ridelens.operators.fares import with_bicycles
from ridelens.operators.lookups import join_lookup
from ridelens.operators.runs import RUN_KEYS, get_visits
from ridelens.operators.work import is_plausible_runtime, get_revenue_trips
from ridelens.session import checkpoint_dataframe
from ridelens.sources.tables import TableSource, open_tables

_DWELL_FEATURES = ("boards", "alights", "lift_cycles", "bicycles")
_MAX_DWELL_S = 600
_MAX_COUNT = 100
# Cap overruns at this ratio, since outliers from breakdowns and clock errors do not reflect traffic.
_MAX_OVERRUN_RATIO = 0.3
# Typical error between a run's projected and actual final delay.
_RISK_SCALE_S = 120


def runtime_prediction(
    spark: SparkSession,
    source: TableSource,
    rules: Rules = DEFAULT_RULES,
    *,
    cutoff: date = MODEL_CUTOFF,
) -> DataFrame:
    """Return predicted, scheduled and actual minutes for each revenue trip on or after ``cutoff``.

    The actual-to-scheduled runtime ratio is fitted on earlier trips by service day and hour, then
    by route and pattern. Without training data, the prediction falls back to the schedule.
    """
    scheduled = col("scheduled_min")
    is_before_cutoff = col("service_date") < str(cutoff)
    is_training_row = is_before_cutoff & (scheduled > 0)
    trips = (
        get_revenue_trips(open_tables(spark, source), rules=rules)
        .filter(is_plausible_runtime(rules))
        .withColumn("hour", hour("scheduled_start"))
    )
    trips_with_rate = with_learned_rate(
        trips,
        observed=when(
            is_training_row, _clamp_to_schedule(col("actual_min"), scheduled)
        ),
        exposure=when(is_training_row, scheduled),
        factors=[("service_day", "hour"), "route_short_name", "pattern_key"],
        prior_exposure=400,
    )
    # Default to the minimum plausible runtime for trips without a scheduled duration.
    baseline = when(scheduled > 0, scheduled).otherwise(rules.min_runtime_min + 1)
    predicted = baseline * coalesce("rate", lit(1.0))
    return trips_with_rate.filter(~is_before_cutoff).select(
        "completed_key", "scheduled_min", "actual_min", predicted.alias("predicted_min")
    )


def late_arrival_prediction(
    spark: SparkSession,
    source: TableSource,
    rules: Rules = DEFAULT_RULES,
    *,
    cutoff: date = MODEL_CUTOFF,
) -> DataFrame:
    """Predict, at departure, the probability that each run on or after ``cutoff`` finishes late.

    The projected delay is the departure delay plus the delay that earlier runs accumulated on the
    same route and hour. A logistic regression converts it to a probability.
    """
    runs = checkpoint_dataframe(
        _run_outcomes(open_tables(spark, source)["stop_events"], rules)
    )
    scheduled = col("scheduled_s")
    start_delta = col("start_delta_s")
    is_before_cutoff = col("operating_day") < str(cutoff)
    clamped_runtime = _clamp_to_schedule(
        scheduled + col("end_delta_s") - start_delta, scheduled
    )
    runs_with_rate = with_learned_rate(
        runs,
        observed=when(is_before_cutoff, clamped_runtime),
        exposure=when(is_before_cutoff, scheduled),
        factors=[("is_weekend", "hour"), "route_key"],
        prior_exposure=20_000,
    )
    projected_delay = start_delta + scheduled * (coalesce("rate", lit(1.0)) - 1)
    # asinh is linear near the threshold but limits the influence of clock errors on the fit.
    scored_runs = runs_with_rate.withColumns(
        {
            "risk": asinh(
                clamp((projected_delay - rules.late_s) / _RISK_SCALE_S, -1000, 1000)
            ),
            "ended_late": col("end_delta_s") > rules.late_s,
        }
    )
    intercept, slope = _fit_logistic(
        scored_runs.filter(is_before_cutoff), "risk", "ended_late"
    )
    probability = 1 / (1 + exp(-intercept - slope * col("risk")))
    return scored_runs.filter(~is_before_cutoff).select(
        *RUN_KEYS, "start_delta_s", "ended_late", probability.alias("late_probability")
    )


def dwell_time_model(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Estimate the dwell seconds added by each boarding, alighting, lift cycle and bicycle.

    Fits ordinary least squares on stops that are not time points, so schedule holding is excluded.
    The normal equations are aggregated on the cluster with exact arithmetic, so ``seconds`` is null
    if and only if there is no unique solution.
    """
    tables = open_tables(spark, source)
    untimed_points = tables["pattern_points"].filter(col("is_time_point") == 0)
    stops = with_dwell(tables["stop_events"].filter(is_at_stop()))
    stops = join_lookup(stops, untimed_points, "pattern_point_key", "left_semi")
    for count_col in ("boards", "alights", "lift_cycles"):
        stops = stops.filter(col(count_col).between(0, _MAX_COUNT))
    dwell_stats = (
        with_bicycles(stops, tables["fare_events"], rules)
        .filter(col("dwell_s").between(0, _MAX_DWELL_S))
        .groupBy(*_DWELL_FEATURES)
        .agg(count("*").alias("events"), F.sum("dwell_s").alias("dwell_s"))
    )
    terms = [lit(1), *map(col, _DWELL_FEATURES)]
    event_count, dwell = (
        col(name).cast("decimal(38,0)") for name in ("events", "dwell_s")
    )
    sums = [
        array(*[F.sum(event_count * a * b) for b in terms], F.sum(dwell * a))
        for a in terms
    ]
    equations = [
        [Fraction(value or 0) for value in row]
        for row in dwell_stats.agg(*sums).first()
    ]
    model_summary = {
        "term": ["intercept", *_DWELL_FEATURES],
        "seconds": pa.array(
            _solve_normal_equations(equations) or [None] * len(terms), pa.float64()
        ),
        "event_count": [int(equations[0][0])] * len(terms),
    }
    return spark.createDataFrame(pa.table(model_summary))


def _clamp_to_schedule(actual: Column, scheduled: Column) -> Column:
    return clamp(
        actual,
        scheduled * (1 - _MAX_OVERRUN_RATIO),
        scheduled * (1 + _MAX_OVERRUN_RATIO),
    )


def _run_outcomes(events: DataFrame, rules: Rules) -> DataFrame:
    """Return start and end delays for runs with at least two visits and timings at both ends."""
    first_arrival = F.min("scheduled_arrive")
    last_arrival = F.max("scheduled_arrive")
    return (
        get_visits(with_deltas(events), "depart_delta_s", "arrive_delta_s", rules=rules)
        .groupBy(*RUN_KEYS)
        .agg(
            min_by("depart_delta_s", "scheduled_arrive").alias("start_delta_s"),
            max_by("arrive_delta_s", "scheduled_arrive").alias("end_delta_s"),
            when(
                last_arrival > first_arrival,
                seconds_between(first_arrival, last_arrival),
            ).alias("scheduled_s"),
            hour(first_arrival).alias("hour"),
            (weekday("operating_day") >= 5).alias("is_weekend"),
        )
        .filter(all_not_null("start_delta_s", "end_delta_s", "scheduled_s"))
    )


def _fit_logistic(
    df: DataFrame, feature_col: str, label_col: str
) -> tuple[float, float]:
    """Fit (intercept, slope) on binned feature counts; return (0, 1) unless both classes occur."""
    feature_bin = F.round(feature_col, 2).alias("band")
    label = col(label_col).cast("double").alias("label")
    bin_counts = checkpoint_dataframe(df.groupBy(feature_bin, label).count())
    if bin_counts.select("label").distinct().count() < 2:
        return 0.0, 1.0
    training_data = bin_counts.withColumn("features", array_to_vector(array("band")))
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-4).fit(
        training_data
    )
    return model.intercept, float(model.coefficients[0])


def _solve_normal_equations(equations: list[list[Fraction]]) -> list[float] | None:
    """Solve normal equations by Gauss-Jordan elimination; a zero pivot means they are singular."""
    rows = list(equations)
    for i in range(len(rows)):
        if rows[i][i] == 0:
            return None
        pivot_row = [value / rows[i][i] for value in rows[i]]
        rows = [
            [value - row[i] * p for value, p in zip(row, pivot_row)] for row in rows
        ]
        rows[i] = pivot_row
    return [float(row[-1]) for row in rows]
