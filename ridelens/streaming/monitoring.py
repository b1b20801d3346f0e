"""Streaming on-time performance (OTP) metrics and alerts for the control room."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, min_by, window

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.adherence import (
    adherence_counts,
    adherence_conditions,
    adherence_total,
)
from ridelens.functions.numeric import percent
from ridelens.operators.combine import sum_by
from ridelens.operators.events import is_at_stop, timed_arrivals, with_deltas
from ridelens.operators.runs import (
    RUN_KEYS,
    VISIT_KEYS,
    run_window,
    latest_uploads,
    get_run_events,
)
from ridelens.session import cached, output_folder
from ridelens.sources.layouts import DateLayout, Period
from ridelens.sources.stored import InputBatch, StoredTable
from ridelens.streaming.feeds import AVAILABLE_NOW, StreamConfig

_ALERT_DETAIL_COLUMNS = ("stop_event_key", "stop_code", "arrive_delta_s")


def stream_otp_windows(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    *,
    feed: StreamConfig = AVAILABLE_NOW,
    period: Period = "month",
) -> DataFrame:
    """Maintain ``otp_windows``: arrival OTP per route name in 1-hour windows sliding by 15 minutes."""
    path = f"{output_folder(spark, output)}/otp_windows"
    route_column = "event_route_short_name"
    otp_table = StoredTable(
        spark, path, DateLayout("window_start", period), ("window_start", route_column)
    )

    def merge_counts(counts: DataFrame) -> DataFrame:
        totals = sum_by(counts.drop("pct_on_time"), "window_start", route_column)
        pct_on_time = percent("on_time_arrivals", adherence_total("arrivals"))
        return totals.withColumn("pct_on_time", pct_on_time)

    def process_batch(batch_df: DataFrame, input_batch: InputBatch) -> None:
        # Pre-aggregate into 15-minute buckets so only the counts expand into four sliding windows.
        bucket_start = window("actual_arrive", "15 minutes").start.alias("quarter")
        counts = (
            batch_df.groupBy(bucket_start, route_column)
            .agg(*adherence_counts("arrive_delta_s", "arrivals", rules))
            .withColumn(
                "window_start", window("quarter", "60 minutes", "15 minutes").start
            )
            .drop("quarter")
        )
        with cached(counts):
            otp_table.merge(
                otp_table.reach_of(counts, ("window_start", route_column)),
                merge_counts,
                input_batch,
            )

    arrivals = timed_arrivals(feed.read(spark, source, "stop_events"))
    feed.run(
        arrivals.select(route_column, "actual_arrive", "arrive_delta_s"),
        process_batch,
        otp_table,
    )
    return otp_table.read()


def stream_late_alerts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    *,
    feed: StreamConfig = AVAILABLE_NOW,
    period: Period = "month",
    late_in_a_row: int = 3,
) -> DataFrame:
    """Maintain ``late_alerts``: the visit where each run first has too many consecutive late stops.

    An alert fires when the count reaches ``late_in_a_row``. Visits are also stored, so a
    late-arriving or resent event can create, update or retract an alert.
    """
    output = output_folder(spark, output)
    date_layout = DateLayout("operating_day", period)
    visits_table = StoredTable(
        spark, f"{output}/late_alert_visits", date_layout, VISIT_KEYS
    )
    alerts_table = StoredTable(spark, f"{output}/late_alerts", key=RUN_KEYS)
    is_late = adherence_conditions("arrive_delta_s", rules)["late"]
    rolling_late_count = count_if(is_late).over(
        run_window().rowsBetween(1 - late_in_a_row, 0)
    )

    def get_first_alerts(visits: DataFrame) -> DataFrame:
        return (
            visits.withColumn("recently_late", rolling_late_count)
            .filter(col("recently_late") == late_in_a_row)
            .groupBy(*RUN_KEYS)
            .agg(
                *[
                    min_by(name, "scheduled_arrive").alias(name)
                    for name in _ALERT_DETAIL_COLUMNS
                ]
            )
        )

    def process_batch(batch_df: DataFrame, input_batch: InputBatch) -> None:
        scope = visits_table.reach_of(batch_df, RUN_KEYS)
        visits_table.merge(scope, latest_uploads, input_batch)
        alerts_table.refresh_from(visits_table, scope, get_first_alerts, input_batch)

    run_events = get_run_events(
        feed.read(spark, source, "stop_events").filter(is_at_stop()), rules
    )
    feed.run(
        with_deltas(run_events).select(*VISIT_KEYS, *_ALERT_DETAIL_COLUMNS),
        process_batch,
        alerts_table,
    )
    return alerts_table.read()
