"""Joins and aggregations that keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, pmod, xxhash64

from ridelens.sizing import ROWS_PER_TASK_CONF, repartition_by_keys, get_size_limit

_KEY_BUCKETS = 4096


def salted_lookup_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: Column | str
) -> DataFrame:
    """Left join ``df`` to ``lookup`` on ``key``, salting the key to avoid skew.

    The salt is a hash of ``spread_by`` and distributes each key's rows across shuffle partitions.
    Lookup rows are replicated only for the salts that occur with their key, so rare keys add no
    needless copies and no list of hot keys is required.
    """
    num_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("_salt", pmod(xxhash64(spread_by), num_salts))
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def left_join_salting_nulls(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join on an integer ``key``, salting null keys to distribute them across partitions."""
    salted_key = coalesce(key, xxhash64(*left.columns))
    join_condition = (salted_key == col("_matched_key")) & col(key).isNotNull()
    joined = left.join(
        right.withColumnRenamed(key, "_matched_key"), join_condition, "left"
    )
    return joined.drop("_matched_key")


def make_balanced_aggregator(
    aggregate: Callable[[DataFrame], DataFrame],
    keys: Sequence[Column | str],
    batch: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Wrap an aggregation by nearly unique ``keys`` to run in partitions sized for ``batch``.

    Map-side aggregation of such rows would hold a whole input split in memory for little benefit,
    so they are shuffled unaggregated. Only keys in hot hash buckets, detected by one count over
    ``batch``, are pre-aggregated; ``aggregate`` must therefore accept its own output.
    """
    bucket = pmod(xxhash64(*keys), _KEY_BUCKETS)
    bucket_sizes = dict(batch.groupBy(bucket).count().collect())
    row_count = sum(bucket_sizes.values())
    threshold = (
        2 * row_count // _KEY_BUCKETS
        + get_size_limit(batch.sparkSession, ROWS_PER_TASK_CONF) // 8
    )
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > threshold
    ]

    def aggregate_balanced(df: DataFrame) -> DataFrame:
        if hot_buckets:
            is_hot = bucket.isin(hot_buckets)
            df = df.filter(~is_hot).unionByName(aggregate(df.filter(is_hot)))
        return aggregate(repartition_by_keys(df, keys, row_count))

    return aggregate_balanced
