"""Streaming deduplication and trip sessionization of stop events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, every, lit, make_dt_interval

from ridelens.functions.clock import to_epoch_minutes, from_epoch_hours
from ridelens.functions.numeric import all_not_null, integer_divide, total
from ridelens.operators.events import with_event_date
from ridelens.operators.pruning import build_range_filter
from ridelens.operators.runs import TRIP_KEYS
from ridelens.operators.skew import make_balanced_aggregator
from ridelens.session import cached, output_folder
from ridelens.sources.layouts import DateLayout, PartitionLayout, Period
from ridelens.sources.schemas import SCHEMAS
from ridelens.sources.stored import InputBatch, MergeScope, StoredTable
from ridelens.streaming.feeds import AVAILABLE_NOW, StreamConfig


def stream_distinct_stop_events(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed: StreamConfig = AVAILABLE_NOW,
    period: Period = "month",
) -> DataFrame:
    """Append deduplicated events to ``distinct_stop_events``; return totals per date and route.

    Events that match on every non-key column are duplicates, however far apart they arrive.
    Duplicates share a date, so only the batch's dates are scanned and only duplicates are shuffled.
    """
    path = f"{output_folder(spark, output)}/distinct_stop_events"
    events_table = StoredTable(spark, path, DateLayout("event_date", period))
    key_column, *dedup_columns = *SCHEMAS["stop_events"].names, "event_date"

    def deduplicate(events: DataFrame) -> DataFrame:
        is_new = every("is_new").alias("is_new")
        return events.groupBy(*dedup_columns).agg(
            F.min(key_column).alias(key_column), is_new
        )

    def process_batch(batch_df: DataFrame, input_batch: InputBatch) -> None:
        candidates = batch_df.withColumn("is_new", lit(True))
        if events_table.exists:
            existing_events = events_table.read_within(
                events_table.reach_of(batch_df, dedup_columns)
            )
            candidates = candidates.unionByName(
                existing_events.withColumn("is_new", lit(False))
            )
        new_events = make_balanced_aggregator(deduplicate, dedup_columns, batch_df)(
            candidates
        ).filter("is_new")
        events_table.append(new_events.select(key_column, *dedup_columns), input_batch)

    feed.run(
        with_event_date(feed.read(spark, source, "stop_events")),
        process_batch,
        events_table,
    )
    return (
        events_table.read()
        .groupBy("date_key", "route_key")
        .agg(
            count("*").alias("event_count"),
            total("boards").alias("total_boards"),
            total("alights").alias("total_alights"),
        )
    )


def stream_trip_sessions(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    feed: StreamConfig = AVAILABLE_NOW,
    period: Period = "month",
    gap_min: int = 30,
) -> DataFrame:
    """Maintain ``trip_sessions``: each operated trip with its time range, boardings and peak load.

    A session groups events for one route and trip with no gap longer than ``gap_min`` minutes. Open
    sessions are stored like any other; a later event may extend one session or merge two.
    """
    path = f"{output_folder(spark, output)}/trip_sessions"
    key_columns = (*TRIP_KEYS, "first_arrive", "last_arrive")
    sessions_table = StoredTable(
        spark, path, DateLayout("first_arrive", period), key_columns
    )

    def process_batch(batch_df: DataFrame, input_batch: InputBatch) -> None:
        # A trip's events in the same gap-sized time bucket always share a session. Pre-aggregating
        # them bounds the later sort by the number of buckets, however many events the trip has.
        time_bucket = integer_divide(to_epoch_minutes("first_arrive"), gap_min)
        with cached(
            _aggregate_sessions(batch_df.withColumn("session", time_bucket))
        ) as partial_sessions:
            scope = _get_session_merge_scope(
                partial_sessions, sessions_table.layout, gap_min
            )
            sessions_table.merge(
                scope, lambda df: _merge_sessions(df, gap_min), input_batch
            )

    events = feed.read(spark, source, "stop_events").filter(
        all_not_null(*TRIP_KEYS, "actual_arrive")
    )
    single_event_sessions = events.select(
        *TRIP_KEYS,
        col("actual_arrive").alias("first_arrive"),
        col("actual_arrive").alias("last_arrive"),
        lit(1).alias("event_count"),
        col("boards").alias("total_boards"),
        col("passenger_load").alias("max_load"),
    )
    feed.run(single_event_sessions, process_batch, sessions_table)
    return sessions_table.read()


def _aggregate_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Aggregate partial sessions into one row per trip and ``session`` number."""
    sessions = partial_sessions.groupBy(*TRIP_KEYS, "session").agg(
        F.min("first_arrive").alias("first_arrive"),
        F.max("last_arrive").alias("last_arrive"),
        F.sum("event_count").alias("event_count"),
        total("total_boards").alias("total_boards"),
        F.max("max_load").alias("max_load"),
    )
    return sessions.drop("session")


def _merge_sessions(partial_sessions: DataFrame, gap_min: int) -> DataFrame:
    """Merge a trip's partial sessions that overlap or are at most ``gap_min`` minutes apart."""
    trip_window = Window.partitionBy(*TRIP_KEYS).orderBy("first_arrive")
    max_previous_end = F.max("last_arrive").over(
        trip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = make_dt_interval(mins=lit(gap_min))
    flagged_df = partial_sessions.withColumn(
        "follows_pause", col("first_arrive") > max_previous_end + gap
    )
    return _aggregate_sessions(
        flagged_df.withColumn("session", count_if("follows_pause").over(trip_window))
    )


def _get_session_merge_scope(
    partial_sessions: DataFrame, layout: PartitionLayout, gap_min: int
) -> MergeScope:
    """Build the scope of stored sessions, in any partition, that the new ones could merge with."""

    def build_overlap_filter(first_hour: int, last_hour: int) -> Column:
        # Literal bounds are pushed down to the Parquet scan, which skips unrelated sessions' files.
        start_time = from_epoch_hours(lit(first_hour))
        end_time = from_epoch_hours(lit(last_hour + 1))
        return (col("last_arrive") >= start_time) & (col("first_arrive") <= end_time)

    first_minute = to_epoch_minutes(F.min("first_arrive"))
    last_minute = to_epoch_minutes(F.max("last_arrive"))
    stats = (
        partial_sessions.groupBy(layout.partition())
        .agg(count("*"), first_minute, last_minute)
        .collect()
    )
    hour_ranges = [
        ((start - gap_min) // 60, (end + gap_min) // 60) for _, _, start, end in stats
    ]
    return MergeScope(
        partial_sessions,
        sum(row[1] for row in stats),
        TRIP_KEYS,
        None,
        build_range_filter(hour_ranges, build_overlap_filter),
    )
