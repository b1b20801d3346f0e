"""Detect passenger crowding on buses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, max_by, min_by

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.operators.runs import RUN_KEYS, run_window, get_visits
from ridelens.sources.tables import TableSource, open_tables


def crowding_episodes(
    spark: SparkSession,
    source: TableSource,
    rules: Rules = DEFAULT_RULES,
    *,
    crowded_load: int = 35,
) -> DataFrame:
    """Find each run's episodes of consecutive visits with a load of at least ``crowded_load``.

    A lower or null load ends an episode.
    """
    events = open_tables(spark, source)["stop_events"]
    is_crowded = (col("passenger_load") >= crowded_load).eqNullSafe(True)
    return (
        get_visits(events, "stop_code", "passenger_load", rules=rules)
        .withColumn("breaks_so_far", count_if(~is_crowded).over(run_window()))
        .filter(is_crowded)
        .groupBy(*RUN_KEYS, "breaks_so_far")
        .agg(
            F.min("scheduled_arrive").alias("first_scheduled"),
            F.max("scheduled_arrive").alias("last_scheduled"),
            min_by("stop_code", "scheduled_arrive").alias("first_stop"),
            max_by("stop_code", "scheduled_arrive").alias("last_stop"),
            count("*").alias("visit_count"),
            F.max("passenger_load").alias("max_load"),
        )
        .drop("breaks_so_far")
    )
