"""Tests that streaming jobs match batch results regardless of batching, input order or restarts."""

from __future__ import annotations

import inspect
import os
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ridelens.definitions import load_sql_definition
from ridelens.sizing import MAX_BROADCAST_BYTES_CONF, ROWS_PER_TASK_CONF
from ridelens.sources.layouts import KeyRangeLayout
from ridelens.sources.stored import InputBatch, StoredTable
from ridelens.streaming import completed_work, farebox, monitoring, stop_events
from ridelens.streaming.feeds import StreamConfig
from ridelens.warehouse.incremental import merge_stop_event_deliveries
from tests.comparing import assert_same_rows, run_sql
from tests.interrupting import stopping_before_commit_of
from tests.networks import (
    Network,
    make_timestamp,
    make_dirty_network,
    values,
    write_table,
)
from tests.stages import assert_shuffled_in_small_tasks, recorded_stages


class StreamingNetwork:
    """A test network that writes its ``streamed`` tables to directories one file at a time."""

    def __init__(self, network: Network, *streamed: str) -> None:
        self.network = network
        self.sent = dict.fromkeys(streamed, 0)
        self.paths = str(network.folder), str(network.folder.parent / "output")
        for name, rows in network.rows.items():
            if name in streamed:
                (network.folder / f"{name}.parquet").mkdir(parents=True)
            else:
                write_table(name, rows, network.folder / f"{name}.parquet")

    def send(
        self, up_to_fraction: float = 1.0, stamped: int | None = None
    ) -> tuple[str, str]:
        """Write unsent rows up to the given fraction and return the source and output paths."""
        for name, start in self.sent.items():
            rows = self.network.rows[name]
            self.sent[name] = end = int(len(rows) * up_to_fraction)
            if end > start:
                path = self.network.folder / f"{name}.parquet" / f"{start}.parquet"
                write_table(name, rows[start:end], path)
                os.utime(path, stamped and (stamped, stamped))
        return self.paths


@pytest.mark.parametrize(
    ("job", "streamed", "last_table"),
    [
        (monitoring.stream_otp_windows, ["stop_events"], "otp_windows"),
        (monitoring.stream_late_alerts, ["stop_events"], "late_alerts"),
        (
            stop_events.stream_distinct_stop_events,
            ["stop_events"],
            "distinct_stop_events",
        ),
        (stop_events.stream_trip_sessions, ["stop_events"], "trip_sessions"),
        (farebox.stream_ridership_trends, ["fare_events"], "fare_counter_peaks"),
        (
            farebox.stream_apc_fare_match,
            ["stop_events", "fare_events"],
            "apc_fare_differences",
        ),
        (
            completed_work.stream_revenue_service,
            ["completed_work"],
            "daily_revenue_service",
        ),
    ],
)
def test_matches_batch_after_unordered_input_and_crash(
    spark, tmp_path, job, streamed, last_table
):
    network = make_dirty_network(tmp_path / "source", seed=11)
    for name in streamed:
        random.Random(4).shuffle(network.rows[name])
    overrides = {
        "feed": StreamConfig(files_per_batch=1),
        "period": "day",
        "keys_per_partition": 30,
    }
    options = {
        name: overrides[name]
        for name in inspect.signature(job).parameters
        if name in overrides
    }
    producer = StreamingNetwork(network, *streamed)
    job(spark, *producer.send(0.3), **options)
    producer.send(0.302)
    producer.send(0.6)
    # Backdate this file's modification time to well before that of the files already processed.
    paths = producer.send(stamped=1_000_000_000)
    with stopping_before_commit_of(last_table):
        job(spark, *paths, **options)
    assert_same_rows(
        job(spark, *paths, **options), run_sql(load_sql_definition(job), network.folder)
    )


def test_late_event_merges_sessions_across_month_partitions(spark, network):
    producer = StreamingNetwork(network, "stop_events")

    def refresh_sessions():
        sessions_df = stop_events.stream_trip_sessions(spark, *producer.send())
        return values(sessions_df, "first_arrive", "event_count")

    assert refresh_sessions() == []
    network.event("23:40", "2026-01-31")
    network.event("00:40", "2026-02-01")
    assert len(refresh_sessions()) == 2
    network.event("00:10", "2026-02-01")
    network.event("01:10:00.000001", "2026-02-01")
    assert refresh_sessions() == [
        (make_timestamp("23:40", "2026-01-31"), 3),
        (make_timestamp("01:10:00.000001", "2026-02-01"), 1),
    ]


def test_alert_is_raised_updated_and_retracted(spark, network):
    producer = StreamingNetwork(network, "stop_events")

    def refresh_alerted_stops():
        return values(
            monitoring.stream_late_alerts(spark, *producer.send()), "stop_code"
        )

    for event_time in ("08:10", "08:20", "08:30"):
        network.event(event_time, late_s=301, stop_code=event_time)
    assert refresh_alerted_stops() == ["08:30"]
    network.event("08:00", late_s=400)
    assert refresh_alerted_stops() == ["08:20"]
    network.event("08:20", late_s=300)
    assert refresh_alerted_stops() == []


def test_ridership_updates_only_on_higher_counter_reading(spark, network):
    producer = StreamingNetwork(network, "fare_events", "completed_work")

    def process_reading(reading):
        network.fare(None, reading, record=1)
        totals_df = farebox.stream_ridership_trends(spark, *producer.send())
        return values(totals_df, "total_fare_counts", "work_records")

    assert process_reading(2) == []
    network.record()
    assert process_reading(5) == process_reading(3) == [(5, 1)]
    assert process_reading(9) == [(9, 1)]


def test_fare_is_buffered_until_work_record_arrives_despite_crash(spark, network):
    producer = StreamingNetwork(network, "fare_events", "completed_work")

    def refresh_ridership():
        return values(
            farebox.stream_ridership_trends(spark, *producer.send()),
            "total_fare_counts",
        )

    network.fare(None, 9, record=1)
    network.fare(None, 100, record=2)
    assert refresh_ridership() == []
    network.fare(None, 2, network.record())
    with stopping_before_commit_of("fare_counter_peaks"):
        refresh_ridership()
    # The second record arrives between the crash and the retry, so it is counted in the next batch.
    network.record()
    assert refresh_ridership() == [9]
    network.fare(None, 1, record=1)
    assert refresh_ridership() == [109]


def test_record_arriving_before_work_item_is_counted_once_despite_crash(spark, network):
    producer = StreamingNetwork(network, "completed_work", "work_items")

    def refresh_record_counts():
        return values(
            completed_work.stream_revenue_service(spark, *producer.send()),
            "record_count",
        )

    network.record(item=1)
    assert refresh_record_counts() == []
    network.record(network.item())
    with stopping_before_commit_of("waiting_records"):
        refresh_record_counts()
    assert refresh_record_counts() == [2]
    network.record(item=1)
    assert refresh_record_counts() == [3]


def merge_deliveries(spark, source, output):
    return merge_stop_event_deliveries(spark, f"{source}/stop_events.parquet", output)


@pytest.mark.parametrize(
    "job",
    [
        monitoring.stream_late_alerts,
        stop_events.stream_distinct_stop_events,
        stop_events.stream_trip_sessions,
        farebox.stream_ridership_trends,
        farebox.stream_apc_fare_match,
        merge_deliveries,
    ],
)
def test_rows_written_per_batch_do_not_grow_with_table_size(spark, tmp_path, job):
    def count_rows_written(initial_row_count):
        network = Network(tmp_path / str(initial_row_count) / "source")
        producer = StreamingNetwork(
            network, "stop_events", "fare_events", "completed_work"
        )
        totals = []
        for trip_count, event_time in ((initial_row_count, "08:00"), (100, "08:05")):
            for trip in range(trip_count):
                network.fare(network.event(event_time, trip=str(trip), boards=2), 1)
            job(spark, *producer.send())
            files = Path(producer.paths[1]).rglob("*.parquet")
            totals.append(sum(pq.read_metadata(file).num_rows for file in files))
        return totals[1] - totals[0]

    assert count_rows_written(500) == count_rows_written(5000) <= 300


def test_large_batch_is_deduplicated_in_small_tasks(small_task_spark, network):
    producer = StreamingNetwork(network, "stop_events")
    for i in range(2020):
        network.event(trip=str(i % 2000))
    with recorded_stages(small_task_spark) as stages:
        totals_df = stop_events.stream_distinct_stop_events(
            small_task_spark, *producer.send()
        )
    assert values(totals_df, "event_count") == [2000]
    assert_shuffled_in_small_tasks(stages, rows=2000, most_per_task=200)


def test_heavily_duplicated_key_does_not_cause_task_skew(small_task_spark, network):
    producer = StreamingNetwork(network, "stop_events")
    for trip_count in (30, 50):
        for i in range(2000):
            network.event(trip=str(i) if i < trip_count else None)
        with recorded_stages(small_task_spark) as stages:
            totals_df = stop_events.stream_distinct_stop_events(
                small_task_spark, *producer.send()
            )
        assert values(totals_df, "event_count") == [trip_count + 1]
        assert max(max(stage.rows_received) for stage in stages) <= 100


def test_large_deliveries_are_merged_and_read_in_small_tasks(small_task_spark, network):
    producer = StreamingNetwork(network, "stop_events")
    for i in range(2000):
        network.event(trip=str(i), boards=1)
    with recorded_stages(small_task_spark) as stages:
        merge_deliveries(small_task_spark, *producer.send())
    assert_shuffled_in_small_tasks(stages, rows=2000, most_per_task=200)

    network.event(trip="0", boards=2)
    merged_df = merge_deliveries(small_task_spark, *producer.send())
    with recorded_stages(small_task_spark) as stages:
        assert values(merged_df, "boards") == [1] * 1999 + [2]
    assert_shuffled_in_small_tasks(stages, rows=2000, most_per_task=200)


def test_key_lookup_above_broadcast_threshold_runs_in_small_tasks(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_CONF, "100")
    session.conf.set(MAX_BROADCAST_BYTES_CONF, "0")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    table = StoredTable(session, str(tmp_path), KeyRangeLayout("id", 10_000))
    merge_scope = table.overwrite(session.range(4000)).reach_of(
        session.range(0, 4000, 2), ["id"]
    )
    with recorded_stages(session) as stages:
        matched_rows = table.read_within(merge_scope).collect()
    assert sorted(row.id for row in matched_rows) == list(range(0, 4000, 2))
    assert 0 < max(stages[-1].rows_received) <= 500


def test_late_fare_resolves_apc_fare_difference(spark, network):
    producer = StreamingNetwork(network, "stop_events", "fare_events")

    def refresh_differences():
        return values(
            farebox.stream_apc_fare_match(spark, *producer.send()), "apc_minus_fare"
        )

    network.fare(event=1, count=1)
    assert refresh_differences() == []
    network.event(boards=3)
    assert refresh_differences() == [2]
    network.fare(event=1, count=2)
    assert refresh_differences() == []


def test_stream_fails_when_checkpoint_is_missing(spark, network):
    source, output = StreamingNetwork(network, "stop_events").paths
    StoredTable(spark, f"{output}/late_alerts").append(
        spark.range(1), InputBatch("stream", 5)
    )
    with pytest.raises(RuntimeError, match="lost its progress"):
        monitoring.stream_late_alerts(spark, source, output)


def test_invalid_odometer_readings_are_quarantined_once(spark, network):
    for odometer_end in (110.0, 100.0, None):
        network.record(network.item(), odometer_end=odometer_end)
    source, output = StreamingNetwork(network, "completed_work").send()
    with stopping_before_commit_of("daily_revenue_service"):
        completed_work.stream_revenue_service(spark, source, output)
    daily_service_df = completed_work.stream_revenue_service(spark, source, output)
    assert values(daily_service_df, "revenue_hours", "revenue_miles") == [(1.5, 10.0)]
    quarantine_df = StoredTable(spark, f"{output}/odometer_quarantine").read()
    assert values(quarantine_df, "completed_key") == [2, 3]
