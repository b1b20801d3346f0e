"""Skew-tolerant running aggregates over ordered groups.

A window function sorts each group in a single task, which fails when one stop, trip or block
holds a large share of all rows. Such groups are range-partitioned into slices that are scanned in
parallel, and each slice's results are then merged with the aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    last,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from ridelens.functions import ColumnOrName, as_column
from ridelens.operators.combine import union_by_name
from ridelens.session import checkpoint_dataframe
from ridelens.sizing import build_oversized_group_filter

_SLICE = "group_slice"


class RunningAggregate(NamedTuple):
    """An input column and the functions that compute its running aggregate."""

    value: Column
    # Aggregates over a window frame.
    along: Callable[[Column], Column]
    # Aggregates unsorted rows, given their sort key.
    grouped: Callable[[Column, Column], Column]
    # Merges an earlier partial result with a later one.
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Build a running sum of the non-null values."""
    return RunningAggregate(
        as_column(value),
        along=F.sum,
        grouped=lambda values, _: F.sum(values),
        combine=lambda earlier, later: coalesce(earlier + later, earlier, later),
    )


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Build a running maximum of the non-null values."""
    return RunningAggregate(
        as_column(value),
        along=F.max,
        grouped=lambda values, _: F.max(values),
        combine=greatest,
    )


def running_last(value: ColumnOrName) -> RunningAggregate:
    """Build a running aggregate that returns the last non-null value."""
    return RunningAggregate(
        as_column(value),
        along=lambda values: last(values, ignorenulls=True),
        grouped=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
        combine=lambda earlier, later: coalesce(later, earlier),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Groups defined by ``keys`` and sorted ascending by ``order``, which must have no ties.

    Call :meth:`prepare` once, then :meth:`with_earlier` as often as needed. Groups that are not
    oversized need only one shuffle and one sort in total.
    """

    keys: Sequence[str]
    order: Sequence[str]

    def prepare(self, rows: DataFrame) -> DataFrame:
        """Split groups that are too large for one task into slices, leaving the others intact."""
        return self.sliced(rows, build_oversized_group_filter(rows, self.keys))

    def sliced(self, rows: DataFrame, is_oversized: Column | None) -> DataFrame:
        """Like :meth:`prepare`, but with a caller-supplied filter for the oversized groups."""
        if is_oversized is None:
            return rows
        partitioned = rows.filter(is_oversized).repartitionByRange(
            *self.keys, *self.order
        )
        # Range boundaries are nondeterministic, so checkpoint to keep the slice IDs stable.
        slices = checkpoint_dataframe(
            partitioned.withColumn(_SLICE, spark_partition_id())
        )
        return union_by_name(slices, rows.filter(~is_oversized))

    def with_earlier(self, rows: DataFrame, **aggs: RunningAggregate) -> DataFrame:
        """Add each aggregate over the group's preceding rows, or null if they have no value."""
        is_sliced = _SLICE in rows.columns
        window = _preceding_rows_window(
            [*self.keys, _SLICE] if is_sliced else self.keys, self.order
        )
        windowed = rows.withColumns(
            {name: agg.along(agg.value).over(window) for name, agg in aggs.items()}
        )
        if not is_sliced:
            return windowed
        # Safe to broadcast: only one group can continue into each slice, so at most one row each.
        prefixes = broadcast(self._carried_into_slices(rows, aggs))
        joined = windowed.join(
            prefixes, struct(*self.keys, _SLICE) == col("into_slice"), "left"
        )
        return joined.withColumns(
            {
                name: agg.combine(col("carried")[name], col(name))
                for name, agg in aggs.items()
            }
        ).drop("into_slice", "carried")

    def _carried_into_slices(
        self, rows: DataFrame, aggs: dict[str, RunningAggregate]
    ) -> DataFrame:
        """For each slice after a group's first, aggregate prior slices into struct ``carried``."""
        sort_key = struct(*self.order)
        window = _preceding_rows_window(self.keys, [_SLICE])
        slice_aggs = [
            agg.grouped(agg.value, sort_key).alias(name) for name, agg in aggs.items()
        ]
        prefix_aggs = [
            agg.along(col(name)).over(window).alias(name) for name, agg in aggs.items()
        ]
        return (
            rows.filter(col(_SLICE).isNotNull())
            .groupBy(*self.keys, _SLICE)
            .agg(*slice_aggs)
            .select(
                struct(*self.keys, _SLICE).alias("into_slice"),
                when(count("*").over(window) > 0, struct(*prefix_aggs)).alias(
                    "carried"
                ),
            )
            .filter(col("carried").isNotNull())
        )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
