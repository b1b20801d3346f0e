"""Streaming farebox jobs: ridership totals and reconciliation with passenger counters (APC)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, greatest, lit

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.numeric import all_not_null, zero_if_null, total
from ridelens.operators.combine import union_by_name, sum_by
from ridelens.operators.fares import FARE_COUNTER, peak_fare_counts, rider_fares
from ridelens.operators.lookups import with_date, with_route
from ridelens.session import cached, output_folder
from ridelens.sources.layouts import KEYS_PER_PARTITION, DateLayout, KeyRangeLayout
from ridelens.sources.stored import InputBatch, StoredTable
from ridelens.sources.tables import Tables
from ridelens.streaming.backlog import RetryBacklog
from ridelens.streaming.feeds import AVAILABLE_NOW, StreamConfig

_ROUTE_MONTH_GRAIN = ("year", "month_number", "route_short_name", "month_start")
_ROUTE_COUNTER_KEYS = (*FARE_COUNTER, "route_key")


def stream_ridership_trends(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    *,
    feed: StreamConfig = AVAILABLE_NOW,
    keys_per_partition: int = KEYS_PER_PARTITION,
) -> DataFrame:
    """Maintain ``monthly_ridership`` per route from each fare counter's maximum reading.

    Each counter's running peak is also stored, and a batch adds only the increase in those peaks
    to the totals. The completed work, calendar and routes in ``source`` are reloaded for each
    batch. A fare is recorded before its trip is completed, so readings stay in ``waiting_fares``
    until a batch finds their work record.
    """
    output = output_folder(spark, output)
    key_layout = KeyRangeLayout("completed_key", keys_per_partition)
    peaks_table = StoredTable(
        spark, f"{output}/fare_counter_peaks", key_layout, _ROUTE_COUNTER_KEYS
    )
    yearly_layout = DateLayout("month_start", "year")
    ridership_table = StoredTable(
        spark, f"{output}/monthly_ridership", yearly_layout, _ROUTE_MONTH_GRAIN
    )
    backlog = RetryBacklog(spark, output, "fares")

    def process_batch(batch_df: DataFrame, input_batch: InputBatch) -> None:
        tables = Tables(batch_df.sparkSession, source)
        completed_work = tables["completed_work"].select("completed_key", "route_key")
        new_readings = backlog.admit(
            peak_fare_counts(batch_df), completed_work, "completed_key", input_batch
        )
        peaks_scope = peaks_table.reach_of(new_readings, ["completed_key"])
        previous_peaks = (
            peaks_table.read_within(peaks_scope)
            if peaks_table.exists
            else new_readings.limit(0)
        )
        deltas = with_route(
            with_date(_compute_counter_deltas(new_readings, previous_peaks), tables),
            tables,
        )
        with cached(_aggregate_monthly_deltas(deltas)) as monthly_deltas:
            ridership_scope = ridership_table.reach_of(
                monthly_deltas, _ROUTE_MONTH_GRAIN
            )
            ridership_table.merge(
                ridership_scope, lambda df: sum_by(df, *_ROUTE_MONTH_GRAIN), input_batch
            )
        # Commit the peaks last so that a retried batch still reads their previous values.
        peaks_table.merge(peaks_scope, _get_max_readings, input_batch)

    fares = rider_fares(feed.read(spark, source, "fare_events"), rules)
    readings = fares.filter(all_not_null(*FARE_COUNTER)).select(
        *FARE_COUNTER, "fare_count"
    )
    feed.run(readings, process_batch, peaks_table)
    return ridership_table.read().drop("month_start")


def stream_apc_fare_match(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    *,
    feed: StreamConfig = AVAILABLE_NOW,
    keys_per_partition: int = KEYS_PER_PARTITION,
) -> DataFrame:
    """Maintain ``apc_fare_differences``: stop events whose APC boardings and fare counts differ.

    Both streams upsert into one ledger row per event, so arrival order and delay do not matter.
    A mismatch is removed when a late-arriving fare resolves it.
    """
    output = output_folder(spark, output)
    key_layout = KeyRangeLayout("stop_event_key", keys_per_partition)
    ledger_table = StoredTable(
        spark, f"{output}/apc_fare_ledger", key_layout, ["stop_event_key"]
    )
    differences_table = StoredTable(
        spark, f"{output}/apc_fare_differences", key=["stop_event_key"]
    )
    apc_counts = (
        feed.read(spark, source, "stop_events")
        .filter(col("boards").isNotNull())
        .select("stop_event_key", "boards")
    )
    fare_counts = (
        rider_fares(feed.read(spark, source, "fare_events"), rules)
        .filter(col("stop_event_key").isNotNull())
        .select("stop_event_key", col("fare_count").alias("total_fare_counts"))
        .withColumn("fare_rows", lit(1))
    )

    def merge_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy("stop_event_key").agg(
            F.max("boards").alias("boards"),
            total("total_fare_counts").alias("total_fare_counts"),
            total("fare_rows").alias("fare_rows"),
        )

    def find_mismatches(event_totals: DataFrame) -> DataFrame:
        difference = col("boards") - col("total_fare_counts")
        return event_totals.filter(difference != 0).withColumn(
            "apc_minus_fare", difference
        )

    def process_batch(batch_df: DataFrame, input_batch: InputBatch) -> None:
        scope = ledger_table.reach_of(batch_df, ["stop_event_key"])
        ledger_table.merge(scope, merge_counts, input_batch)
        differences_table.refresh_from(
            ledger_table, scope, find_mismatches, input_batch
        )

    feed.run(union_by_name(apc_counts, fare_counts), process_batch, differences_table)
    return differences_table.read()


def _get_max_readings(readings: DataFrame) -> DataFrame:
    return readings.groupBy(*_ROUTE_COUNTER_KEYS).agg(
        F.max("fare_count").alias("fare_count")
    )


def _compute_counter_deltas(readings: DataFrame, peaks: DataFrame) -> DataFrame:
    """Compute each counter's increase over its stored peak, and flag counters that are new."""
    previous_peak = F.max("peak")
    max_reading = F.max("fare_count")
    return (
        union_by_name(readings, peaks.withColumnRenamed("fare_count", "peak"))
        .groupBy(*_ROUTE_COUNTER_KEYS)
        .agg(
            (
                greatest(max_reading, previous_peak).cast("long")
                - zero_if_null(previous_peak)
            ).alias("gain"),
            previous_peak.isNull().alias("is_new"),
        )
    )


def _aggregate_monthly_deltas(deltas: DataFrame) -> DataFrame:
    """Sum deltas by route and month, counting a work record when its first counter appears."""
    return (
        deltas.groupBy(*_ROUTE_MONTH_GRAIN, "completed_key")
        .agg(F.sum("gain").alias("gain"), every("is_new").alias("is_new"))
        .filter(col("is_new") | (col("gain") != 0))
        .groupBy(*_ROUTE_MONTH_GRAIN)
        .agg(
            F.sum("gain").alias("total_fare_counts"),
            count_if("is_new").alias("work_records"),
        )
    )
