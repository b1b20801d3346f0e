"""Combine measures from multiple tables and compute exact quantiles over large groups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with nulls.

    Aggregating the result is equivalent to a null-safe full outer join of each DataFrame's totals,
    but needs only one shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by(df: DataFrame, *grain: str) -> DataFrame:
    """Group by ``grain`` and sum every other column, preserving the column names."""
    measures = [F.sum(name).alias(name) for name in df.columns if name not in grain]
    return df.groupBy(*grain).agg(*measures)


def histogram(
    df: DataFrame, grain: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Count the ``frequency`` of each integer in ``value_col`` per group.

    Loads, minutes and seconds have low cardinality, so the histogram stays small regardless of
    group size, and it is built by a plain hash aggregation before the shuffle.
    """
    return df.groupBy(*grain, value_col).agg(count("*").alias("frequency"), *extra_aggs)


def histogram_mean(value_col: str) -> Column:
    """Build an aggregate for the unrounded mean of a :func:`histogram`."""
    return F.sum(col(value_col) * col("frequency")) / F.sum("frequency")


def histogram_quantiles(value_col: str, **quantiles: float) -> list[Column]:
    """Build named aggregates for exact, linearly interpolated quantiles of a :func:`histogram`."""
    quantile_array = percentile(value_col, list(quantiles.values()), col("frequency"))
    return [quantile_array[index].alias(name) for index, name in enumerate(quantiles)]
