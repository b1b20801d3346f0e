"""Infer each pattern's stop sequence, which the operational tables do not record."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, row_number, struct, when

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.clock import seconds_between
from ridelens.functions.numeric import all_not_null
from ridelens.operators.combine import histogram, histogram_quantiles
from ridelens.operators.runs import RUN_KEYS, get_visits
from ridelens.sources.tables import TableSource, open_tables

_PATTERN_POINT_KEYS = ("pattern_key", "pattern_point_key")


def pattern_stop_sequences(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each pattern's stops in order, with the number of runs missing a record at each.

    A point belongs to a pattern if more than half of its runs visit it. Points are ordered by their
    median scheduled offset in seconds from the start of a run and use their latest ``stop_code``.
    """
    events = open_tables(spark, source)["stop_events"]
    arrival = col("scheduled_arrive")
    pattern_window = Window.partitionBy("pattern_key")
    run_start = F.min(arrival).over(Window.partitionBy(*RUN_KEYS, "pattern_key"))
    versioned_code = when(
        col("stop_code").isNotNull(), struct(arrival, "stop_event_key", "stop_code")
    )
    visits = (
        get_visits(events, *_PATTERN_POINT_KEYS, "stop_code", rules=rules)
        .filter(all_not_null(*_PATTERN_POINT_KEYS))
        .repartition(*RUN_KEYS)
        .groupBy(*RUN_KEYS, *_PATTERN_POINT_KEYS)
        .agg(
            F.min(arrival).alias("scheduled_arrive"),
            F.max(versioned_code).alias("latest"),
        )
        .withColumns(
            {
                "offset": seconds_between(run_start, arrival),
                "starts_run": arrival == run_start,
            }
        )
    )
    latest_code = F.max("latest").alias("latest")
    start_count = count_if("starts_run").alias("starts")
    return (
        histogram(visits, _PATTERN_POINT_KEYS, "offset", latest_code, start_count)
        .groupBy(*_PATTERN_POINT_KEYS)
        .agg(
            *histogram_quantiles("offset", offset_s=0.5),
            latest_code,
            F.sum("frequency").alias("visiting_runs"),
            F.sum("starts").alias("starts"),
        )
        .withColumn("run_count", F.sum("starts").over(pattern_window))
        .filter(2 * col("visiting_runs") > col("run_count"))
        .select(
            *_PATTERN_POINT_KEYS,
            row_number()
            .over(pattern_window.orderBy("offset_s", *_PATTERN_POINT_KEYS))
            .alias("stop_sequence"),
            "latest.stop_code",
            "offset_s",
            "run_count",
            (col("run_count") - col("visiting_runs")).alias("missed_runs"),
        )
    )
