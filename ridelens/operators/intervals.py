"""Match points in time to the intervals that contain them, without a range join.

Joining on the keys and filtering on time compares every point of a trip with every interval of
that trip. These operators use a sweep line over both instead, so their cost is that of a sort
however many rows share a key. Intervals have the columns ``start`` and ``end``, both inclusive;
points have ``moment`` and a unique ``id``. Null keys and null timestamps never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    inline,
    length,
    lit,
    sequence,
    struct,
    when,
)

from ridelens.functions import ColumnOrName, as_column
from ridelens.functions.clock import to_epoch_microseconds
from ridelens.functions.numeric import all_not_null, zero_if_null
from ridelens.operators.combine import union_by_name
from ridelens.operators.ordered import (
    OrderedGroups,
    running_last,
    running_max,
    running_sum,
)
from ridelens.sizing import build_oversized_group_filter

_TICK_BITS = 63


def sum_within_intervals(
    intervals: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum the integer ``measures`` of the points inside each interval, by interval ``id``.

    Each sum is the running total after the interval's end minus the total before its start.
    """
    boundary_events = array(
        _sweep_event("start", side=lit(-1)), _sweep_event("end", side=lit(1))
    )
    boundaries = _filter_valid_intervals(intervals, keys).select(
        *keys, "id", inline(boundary_events)
    )
    valid_points = points.filter(all_not_null(*keys, "moment")).select(
        *keys, "id", "moment", lit(0).alias("side"), *measures
    )
    timeline = OrderedGroups(keys, order=("moment", "side", "id"))
    sweep_events = timeline.prepare(union_by_name(boundaries, valid_points))
    return (
        timeline.with_earlier(
            sweep_events, **{f"{name}_so_far": running_sum(name) for name in measures}
        )
        .filter(col("side") != 0)
        .groupBy("id")
        .agg(
            *[
                F.sum(col("side") * zero_if_null(f"{name}_so_far")).alias(name)
                for name in measures
            ]
        )
    )


def with_covering_intervals(
    points: DataFrame, intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add the ``covering_count`` of intervals containing each point and the ``latest`` of them.

    ``latest`` is a struct of the columns of ``intervals`` other than keys and bounds, taken from
    the interval that started last. Ties are broken by the highest values of those columns.
    """
    is_valid_point = all_not_null(*keys, "moment")
    intervals = _filter_valid_intervals(intervals, keys)
    valid_points = points.filter(is_valid_point)
    oversized_filter = build_oversized_group_filter(
        valid_points.select(*keys).union(intervals.select(*keys)), keys
    )
    # Coverage changes have a null id, so they sort before points with the same timestamp.
    timeline = OrderedGroups(keys, order=("moment", "id"))
    changes = _coverage_changes(intervals, keys, oversized_filter)
    sweep_events = timeline.sliced(
        union_by_name(valid_points, changes), oversized_filter
    )
    forward_filled = timeline.with_earlier(
        sweep_events, current=running_last("coverage")
    )
    return union_by_name(
        forward_filled.filter(col("coverage").isNull()), points.filter(~is_valid_point)
    ).select(
        *points.columns,
        zero_if_null("current.count").alias("covering_count"),
        "current.latest",
    )


def _coverage_changes(
    intervals: DataFrame, keys: Sequence[str], oversized_filter: Column | None
) -> DataFrame:
    """Return each timestamp where an interval opens or closes, with the resulting ``coverage``."""
    detail_cols = [
        name for name in intervals.columns if name not in (*keys, "start", "end")
    ]
    span = struct("start", struct(*detail_cols).alias("details"), "end")
    spans = intervals.select(*keys, span.alias("span"))
    exclusive_end = col("span.end") + expr("INTERVAL 1 MICROSECOND")
    boundary_events = array(
        _sweep_event("span.start", step=lit(1), opened=col("span")),
        _sweep_event(exclusive_end, step=lit(-1), opened=lit(None)),
    )
    count_deltas = (
        spans.select(*keys, inline(boundary_events))
        .groupBy(*keys, "moment")
        .agg(F.sum("step").alias("step"), F.max("opened").alias("opened"))
    )
    timeline = OrderedGroups(keys, order=("moment",))
    running_aggs = {
        "open_before": running_sum("step"),
        "opened_before": running_last("opened"),
    }
    changes = timeline.with_earlier(
        timeline.sliced(count_deltas, oversized_filter), **running_aggs
    ).select(
        *keys,
        "moment",
        (zero_if_null("open_before") + col("step")).alias("count"),
        coalesce("opened", "opened_before").alias("span"),
    )
    # Use the most recently opened interval, unless it has closed while others are still open.
    is_open = col("span.end") >= col("moment")
    needs_search = (col("count") > 0) & ~is_open
    search_results = _with_latest_open_span(
        changes.filter(needs_search).drop("span"), spans, keys, oversized_filter
    )
    coverage = struct("count", when(is_open, col("span.details")).alias("latest"))
    resolved_changes = changes.filter(~needs_search).unionByName(search_results)
    return resolved_changes.select(*keys, "moment", coverage.alias("coverage"))


def _with_latest_open_span(
    points: DataFrame,
    spans: DataFrame,
    keys: Sequence[str],
    oversized_filter: Column | None,
) -> DataFrame:
    """Add the latest-starting ``span`` that contains each point, at any nesting depth.

    This uses an implicit interval tree: recursively bisect the time axis and assign each span to
    the first split it crosses. In the cell on either side of that split, the span extends from one
    endpoint all the way to the split. When a cell is scanned toward the split, a span therefore
    stays active once reached, and a running maximum gives the latest one. Each point queries its
    cell at every level.
    """
    endpoints = array(
        to_epoch_microseconds("span.start"), to_epoch_microseconds("span.end")
    )
    highest_differing_bit = length(F.bin(endpoints[0].bitwiseXOR(endpoints[1]))) - 1
    index_entries = (
        spans.withColumn("level", highest_differing_bit)
        .withColumn("tick", explode(endpoints))
        .groupBy(*keys, "level", "tick")
        .agg(F.max("span").alias("span"))
    )
    queries = points.withColumn("tick", to_epoch_microseconds("moment")).withColumn(
        "level", explode(sequence(lit(0), lit(_TICK_BITS - 1)))
    )
    tick = col("tick")
    cell_number = expr("shiftright(tick, level)")
    sweep_events = union_by_name(index_entries, queries).withColumns(
        {
            "cell": struct("level", cell_number.alias("number")),
            "toward_cut": when(cell_number % 2 == 0, tick).otherwise(-tick),
        }
    )
    # Index entries have a null moment, so they sort before queries at the same tick.
    scan_order = OrderedGroups(keys, order=("cell", "toward_cut", "moment"))
    # Cells are scanned in ascending order, so the maximum is from this cell once it has an entry.
    latest_entry = running_max(struct("cell", "span"))
    return (
        scan_order.with_earlier(
            scan_order.sliced(sweep_events, oversized_filter), entered=latest_entry
        )
        .filter(col("moment").isNotNull() & (col("entered.cell") == col("cell")))
        .groupBy(*points.columns)
        .agg(F.max("entered.span").alias("span"))
    )


def _filter_valid_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    return intervals.filter(all_not_null(*keys) & (col("start") <= col("end")))


def _sweep_event(timestamp: ColumnOrName, **fields: Column) -> Column:
    aliased_fields = [value.alias(name) for name, value in fields.items()]
    return struct(as_column(timestamp).alias("moment"), *aliased_fields)
