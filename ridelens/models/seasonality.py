"""Month, weekday, year and route effects on boardings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    every,
    lit,
    month,
    try_divide,
    weekday,
    year,
)

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.numeric import zero_if_null
from ridelens.operators.combine import union_by_name
from ridelens.operators.runs import RUN_KEYS, get_visits
from ridelens.session import checkpoint_dataframe
from ridelens.sources.tables import TableSource, open_tables

_PERIODS = ["year", "month", "weekday"]
_PERIOD_FACTORS = [f"{dimension}_factor" for dimension in _PERIODS]


def ridership_seasonal_factors(
    spark: SparkSession,
    source: TableSource,
    rules: Rules = DEFAULT_RULES,
    *,
    iterations: int = 30,
) -> DataFrame:
    """Fit multiplicative route, year, month and weekday factors to boardings per run.

    Only runs with a non-null, non-negative boarding count at every visit are used. The method is
    iterative proportional fitting: factors start at 1, and each iteration rescales one dimension
    at a time so that fitted totals match observed boardings.

    The fit needs only one total per combination of the four dimensions. The three period factors
    form a table of at most 84 rows per year, which is joined to those totals once per iteration.
    """
    if iterations < 1:
        raise ValueError("iterations must be at least 1")
    cell_totals = checkpoint_dataframe(
        _boardings_per_cell(open_tables(spark, source)["stop_events"], rules)
    )
    initial_factors = dict.fromkeys(_PERIOD_FACTORS, lit(1.0))
    period_factors = (
        cell_totals.select(_PERIODS).distinct().withColumns(initial_factors)
    )
    for _ in range(iterations):
        cell_factors = _with_route_factors(cell_totals, period_factors)
        period_factors = checkpoint_dataframe(_rescale_period_factors(cell_factors))
    return union_by_name(
        _summarise_factor_levels(cell_factors, "route"),
        *[
            _summarise_factor_levels(period_factors, dimension)
            for dimension in _PERIODS
        ],
    )


def _boardings_per_cell(events: DataFrame, rules: Rules) -> DataFrame:
    return (
        get_visits(events, "boards", rules=rules)
        .groupBy(*RUN_KEYS)
        .agg(
            F.sum("boards").alias("boardings"),
            every((col("boards") >= 0).eqNullSafe(True)).alias("fully_counted"),
        )
        .filter("fully_counted")
        .groupBy(
            col("route_key").alias("route"),
            year("operating_day").alias("year"),
            month("operating_day").alias("month"),
            (weekday("operating_day") + 1).alias("weekday"),
        )
        .agg(F.sum("boardings").alias("boardings"), count("*").alias("run_count"))
    )


def _observed_to_fitted_ratio(dimension: str, weight_col: str) -> Column:
    """Return observed / fitted boardings per level of ``dimension``, or null if fitted is 0."""
    level_window = Window.partitionBy(dimension)
    fitted = math.prod(map(col, _PERIOD_FACTORS), start=col(weight_col))
    return try_divide(
        F.sum("boardings").over(level_window), F.sum(fitted).over(level_window)
    )


def _with_route_factors(cell_totals: DataFrame, period_factors: DataFrame) -> DataFrame:
    """Join the period factors and compute ``route_factor``, which is 0 without boardings.

    The previous route factor is not needed because it cancels out when rescaling.
    """
    cell_factors = cell_totals.join(
        broadcast(period_factors.select(*_PERIODS, *_PERIOD_FACTORS)), _PERIODS
    )
    return cell_factors.withColumn(
        "route_factor", zero_if_null(_observed_to_fitted_ratio("route", "run_count"))
    )


def _rescale_period_factors(cell_factors: DataFrame) -> DataFrame:
    period_factors = cell_factors.groupBy(*_PERIODS, *_PERIOD_FACTORS).agg(
        F.sum("boardings").alias("boardings"),
        F.sum("run_count").alias("run_count"),
        F.sum(col("run_count") * col("route_factor")).alias("weight"),
    )
    period_factors = period_factors.coalesce(1)
    for dimension, factor_col in zip(_PERIODS, _PERIOD_FACTORS):
        scale = coalesce(_observed_to_fitted_ratio(dimension, "weight"), lit(1.0))
        period_factors = period_factors.withColumn(factor_col, col(factor_col) * scale)
    return period_factors


def _summarise_factor_levels(factors: DataFrame, dimension: str) -> DataFrame:
    group_cols = lit(dimension).alias("kind"), col(dimension).cast("string").alias(
        "member"
    )
    aggs = F.max(f"{dimension}_factor").alias("factor"), F.sum("run_count").alias(
        "run_count"
    )
    return factors.groupBy(*group_cols).agg(*aggs)
