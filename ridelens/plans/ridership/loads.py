"""Balanced passenger counts for service planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, least, when

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.numeric import zero_if_null, integer_divide
from ridelens.operators.runs import RUN_KEYS, run_window, get_visits
from ridelens.sources.tables import TableSource, open_tables


def balanced_passenger_loads(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Balance each visit's counts so that every run ends empty and no load is negative.

    Null and out-of-range counts are set to 0, as are alightings at the first stop and boardings at
    the last. Both cumulative sums are then scaled to end at the mean of the two totals, and
    alightings are capped at the on-board load. Runs with no boardings or no alightings cannot be
    scaled and yield nulls.
    """
    ordered_window = run_window()
    full_run_window = Window.partitionBy(*RUN_KEYS)

    def clean_count(count_col: str, adjacent_visit: Column) -> Column:
        is_valid = (
            col(count_col).between(0, rules.max_count)
            & adjacent_visit.over(ordered_window).isNotNull()
        )
        return when(is_valid, col(count_col)).otherwise(0)

    def scale_cumulative_sum(count_col: str) -> Column:
        run_total = col(f"total_{count_col}")
        target_total = integer_divide(col("total_boards") + col("total_alights") + 1, 2)
        rounded = integer_divide(
            2 * F.sum(count_col).over(ordered_window) * target_total + run_total,
            2 * run_total,
        )
        return when(least("total_boards", "total_alights") > 0, rounded)

    def lag_or_zero(cumulative_col: str) -> Column:
        return zero_if_null(lag(cumulative_col).over(ordered_window))

    boarded = col("boarded")
    alighted = col("alighted")
    return (
        get_visits(
            open_tables(spark, source)["stop_events"], "boards", "alights", rules=rules
        )
        .withColumn("boards", clean_count("boards", lead("stop_event_key")))
        .withColumn("alights", clean_count("alights", lag("stop_event_key")))
        .withColumns(
            {
                f"total_{c}": F.sum(c).over(full_run_window)
                for c in ("boards", "alights")
            }
        )
        .withColumns(
            {
                "boarded": scale_cumulative_sum("boards"),
                "alighted": scale_cumulative_sum("alights"),
            }
        )
        .withColumn(
            "alighted",
            when(alighted.isNotNull(), least(alighted, lag_or_zero("boarded"))),
        )
        .select(
            "stop_event_key",
            *RUN_KEYS,
            (boarded - lag_or_zero("boarded")).alias("balanced_boards"),
            (alighted - lag_or_zero("alighted")).alias("balanced_alights"),
            (boarded - alighted).alias("balanced_load"),
        )
    )
