"""Size estimates and thresholds for broadcast joins, repartitioning and skew detection."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, xxhash64

log = logging.getLogger(__name__)

# Maximum size of a lookup table to broadcast.
MAX_BROADCAST_BYTES_CONF = "spark.ridelens.maxBroadcastBytes"
# Maximum rows per group for a single task to sort; Spark can spill these to disk.
MAX_GROUP_ROWS_CONF = "spark.ridelens.maxGroupRows"
# Target row count for tasks that hold nearly all their rows in memory.
ROWS_PER_TASK_CONF = "spark.ridelens.rowsPerTask"

_DEFAULTS = {
    MAX_BROADCAST_BYTES_CONF: 8 << 20,
    MAX_GROUP_ROWS_CONF: 2_000_000,
    ROWS_PER_TASK_CONF: 400_000,
}
_MAX_COLLECTED_GROUPS = 1000


def get_size_limit(spark: SparkSession, conf_key: str) -> int:
    """Return the session's value for one of the limits above, or its default."""
    return int(spark.conf.get(conf_key, str(_DEFAULTS[conf_key])))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the stored size of all inputs to ``df``; very large if Spark has no statistics."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def broadcast_if_small(
    lookup_df: DataFrame, size_bytes: int | None = None
) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` (by default the input size) is within the limit."""
    size_bytes = estimate_input_bytes(lookup_df) if size_bytes is None else size_bytes
    can_broadcast = size_bytes <= get_size_limit(
        lookup_df.sparkSession, MAX_BROADCAST_BYTES_CONF
    )
    return broadcast(lookup_df) if can_broadcast else lookup_df


def repartition_by_keys(
    df: DataFrame, keys: Sequence[Column | str], row_count: int
) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count with the estimated ``row_count``.

    If there are too few rows to fill one task per core, the count is left to adaptive execution.
    """
    spark = df.sparkSession
    num_partitions = row_count // get_size_limit(spark, ROWS_PER_TASK_CONF) + 1
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if num_partitions <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return df.repartition(*keys)
    return df.repartition(num_partitions, *keys)


def build_oversized_group_filter(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching groups too large for one task to sort, or None if there are none.

    This triggers a count over the key columns. If there are too many oversized groups to collect,
    the predicate matches all rows.
    """
    key_hash = xxhash64(*keys)
    max_rows = get_size_limit(df.sparkSession, MAX_GROUP_ROWS_CONF)
    oversized_groups = (
        df.groupBy(key_hash)
        .count()
        .filter(col("count") > max_rows)
        .take(_MAX_COLLECTED_GROUPS + 1)
    )
    if not oversized_groups:
        return None
    hashes, row_counts = zip(*oversized_groups)
    log.info(
        "a group by %s has %d rows and will be split", ", ".join(keys), max(row_counts)
    )
    return (
        key_hash.isin(*hashes)
        if len(oversized_groups) <= _MAX_COLLECTED_GROUPS
        else lit(True)
    )
