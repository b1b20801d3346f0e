"""Sampling and bootstrapping. All randomness is hash-based, so task retries are deterministic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    least,
    lit,
    percentile,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.adherence import adherence_conditions
from ridelens.functions.numeric import all_not_null
from ridelens.operators.events import timed_arrivals
from ridelens.operators.work import scheduled_trips
from ridelens.sources.tables import TableSource, open_tables


def ride_check_sample(
    spark: SparkSession,
    source: TableSource,
    rules: Rules = DEFAULT_RULES,
    *,
    size: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Sample ``size`` revenue trips per route and service day for manual on-board counts.

    A trip's ``weight`` is the number of trips it represents. A given seed yields the same sample
    regardless of input order or partitioning, and each task shuffles only its top-ranked trips.
    """
    tables = open_tables(spark, source)
    stratum = struct("route_short_name", "service_day").alias("stratum")
    trips = scheduled_trips(tables, rules=rules).select("work_item_key", stratum)
    sample_window = Window.partitionBy("stratum").orderBy(
        xxhash64(lit(seed), "work_item_key"), "work_item_key"
    )
    stratum_sizes = trips.groupBy("stratum").agg(count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(size))
    return (
        trips.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= size)
        .join(stratum_sizes, "stratum")
        .select("work_item_key", "stratum.*", "stratum_size", weight.alias("weight"))
    )


def otp_confidence_intervals(
    spark: SparkSession,
    source: TableSource,
    rules: Rules = DEFAULT_RULES,
    *,
    level: float = 0.95,
    resamples: int = 1000,
    seed: int = 1,
) -> DataFrame:
    """Return the share of on-time arrivals per route name, with a bootstrap confidence interval.

    Same-day arrivals share weather and traffic, so whole days are resampled with replacement.
    Resampling uses an array of daily totals per route, whose size is independent of event volume.
    """
    route_col = "event_route_short_name"
    is_on_time = adherence_conditions("arrive_delta_s", rules)["on_time"]
    on_time_share = F.sum("on_time") / F.sum("arrivals")
    route_stats = (
        timed_arrivals(open_tables(spark, source)["stop_events"])
        .filter(all_not_null(route_col, "date_key"))
        .groupBy(route_col, "date_key")
        .agg(count("*").alias("arrivals"), count_if(is_on_time).alias("on_time"))
        # Set the partition count explicitly, because these few rows are exploded below.
        .repartition(spark.sparkContext.defaultParallelism, route_col)
        .groupBy(route_col)
        .agg(
            count("*").alias("day_count"),
            on_time_share.alias("on_time_share"),
            sort_array(collect_list(struct("arrivals", "on_time"))).alias("days"),
        )
    )
    group_keys = (route_col, "day_count", "on_time_share")
    sampled_day_idx = pmod(xxhash64(lit(seed), "resample", "draw"), "day_count")
    tail_probability = (1 - level) / 2
    return (
        route_stats.withColumn("resample", explode(sequence(lit(1), lit(resamples))))
        .withColumn("draw", explode(sequence(lit(1), "day_count")))
        .withColumn("day", col("days")[sampled_day_idx])
        .select(*group_keys, "resample", "day.*")
        .groupBy(*group_keys, "resample")
        .agg(on_time_share.alias("share"))
        .groupBy(*group_keys)
        .agg(
            percentile("share", tail_probability).alias("lower_share"),
            percentile("share", 1 - tail_probability).alias("upper_share"),
        )
    )
