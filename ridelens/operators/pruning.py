"""Prune large tables by key range before a join."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable
from functools import reduce
from heapq import nlargest
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, shiftright, struct

from ridelens.sizing import estimate_input_bytes

# Key bucket width scales with table size, so the number of buckets stays bounded.
_TABLE_BYTES_PER_BUCKET_KEY = 1 << 14
_MAX_KEY_BUCKETS = 1 << 15
_MAX_RANGES = 32
# Skipping a gap below this fraction of the covered keys saves less than the extra predicate costs.
_MIN_GAP_FRACTION = 1 / 256


def prune_by_keys(table: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Filter ``table`` to the ranges of ``key`` referenced by ``keys_df``.

    Keys increase in upload order, so the rows referenced by one period or micro-batch fall in a
    few key ranges. Filtering on those ranges lets the file scan skip the remaining history instead
    of shuffling it. Matching rows are always kept; scattered keys may leave the table unpruned.
    """
    return prune_tables_by_keys(keys_df, **{key: table})[0]


def prune_tables_by_keys(keys_df: DataFrame, **tables: DataFrame) -> list[DataFrame]:
    """Apply :func:`prune_by_keys` to each ``key=table`` argument in one pass over ``keys_df``."""
    key_structs = [
        struct(
            lit(table_index).alias("table"),
            shiftright(key, _key_bucket_bits(table)).alias("stretch"),
            col(key).alias("key"),
        )
        for table_index, (key, table) in enumerate(tables.items())
    ]
    buckets = (
        keys_df.select(inline(array(*key_structs)))
        .filter(col("key").isNotNull())
        .groupBy("table", "stretch")
        .agg(F.min("key").alias("low"), F.max("key").alias("high"))
        .take(_MAX_KEY_BUCKETS + 1)
    )
    if len(buckets) > _MAX_KEY_BUCKETS:
        return list(tables.values())
    return [
        table.filter(
            build_range_filter(
                [(b.low, b.high) for b in buckets if b.table == i], col(key).between
            )
        )
        for i, (key, table) in enumerate(tables.items())
    ]


def build_range_filter(
    ranges: Iterable[tuple[int, int]], between: Callable[[int, int], Column]
) -> Column:
    """Build a predicate covering all ``ranges``, merging them across all but the widest gaps."""
    ranges = sorted(ranges)
    if not ranges:
        return lit(False)
    lows = [low for low, _ in ranges]
    highs = list(accumulate((high for _, high in ranges), max))
    gap_widths = {i: max(0, lows[i] - highs[i - 1] - 1) for i in range(1, len(lows))}
    covered_width = highs[-1] - lows[0] + 1 - sum(gap_widths.values())
    widest_gaps = nlargest(_MAX_RANGES - 1, gap_widths, key=gap_widths.get)
    split_indices = [
        i for i in widest_gaps if gap_widths[i] > _MIN_GAP_FRACTION * covered_width
    ]
    bounds = [0, *sorted(split_indices), len(lows)]
    return reduce(
        operator.or_,
        (between(lows[a], highs[b - 1]) for a, b in zip(bounds, bounds[1:])),
    )


def _key_bucket_bits(table: DataFrame) -> int:
    return (estimate_input_bytes(table) // _TABLE_BYTES_PER_BUCKET_KEY).bit_length()
