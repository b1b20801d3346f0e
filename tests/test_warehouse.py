"""Tests for warehouse jobs: output tables, input validation and failure recovery."""

from __future__ import annotations

from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col

from ridelens import Scope, Tables
from ridelens.plans.reports import fares, passengers
from ridelens.sources.extracts import write_extracts
from ridelens.sources.schemas import SCHEMAS, SourceError
from ridelens.sources.stored import StoredTable
from ridelens.warehouse import incremental, labelled, loading
from ridelens.warehouse.publishing import publish_all_reports
from tests.comparing import assert_same_rows
from tests.interrupting import stopping_before_commit_of
from tests.networks import values, write_table


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def stored(spark, output):
    return lambda name: StoredTable(spark, f"{output}/{name}")


def test_load_resumes_after_crash_and_reports_prune_partitions(
    spark, tangled, output, stored
):
    with stopping_before_commit_of("fare_events"):
        loading.load_operational_tables(spark, tangled, output)
    committed_dirs = stored("stop_events").folders()
    loading.load_operational_tables(spark, tangled, output)
    assert stored("stop_events").folders() == committed_dirs
    for name in SCHEMAS:
        assert_same_rows(Tables(spark, output)[name], Tables(spark, tangled)[name])

    march_scope = Scope(date(2026, 3, 1), date(2026, 3, 8))
    input_files = passengers.route_apc(spark, output, march_scope).inputFiles()
    assert {path.split("/")[-2] for path in input_files if "stop_events" in path} == {
        "part=2026-03"
    }
    reports = [
        fares.stop_apc_vs_fare(spark, source, march_scope)
        for source in (output, tangled)
    ]
    assert_same_rows(*reports)


def test_load_detects_source_changes(spark, network, output):
    for expected in (1, 2):
        network.event()
        counts_df = loading.load_operational_tables(spark, network.save(), output)
        assert set(
            values(counts_df.filter("table_name = 'stop_events'"), "row_count")
        ) == {expected}


def test_modified_file_with_same_size_is_reloaded_and_republished(
    spark, network, output
):
    source = network.save()
    events_path = network.folder / "stop_events.parquet"
    events_path.unlink()
    network.event()
    file_sizes = set()
    for boards in (3, 7):
        network.rows["stop_events"][0]["boards"] = boards
        write_table(
            "stop_events", network.rows["stop_events"], events_path / "part-0.parquet"
        )
        file_sizes.add((events_path / "part-0.parquet").stat().st_size)
        loading.load_operational_tables(spark, source, output)
        publish_all_reports(spark, source, output, reports=["route_apc"])
        assert values(Tables(spark, output)["stop_events"], "boards") == [boards]
        assert values(spark.read.parquet(f"{output}/route_apc"), "total_boards") == [
            boards
        ]
    assert len(file_sizes) == 1


@pytest.mark.parametrize(
    ("key", "message"), [(1, "repeats key 1"), (None, "has a null key")]
)
def test_load_rejects_invalid_keys_before_writing(
    spark, network, output, stored, key, message
):
    network.add("routes", route_key=key)
    with pytest.raises(SourceError, match=f"routes {message}"):
        loading.load_operational_tables(spark, network.save(), output)
    assert not any(stored(name).exists for name in SCHEMAS)


def test_extract_round_trip_preserves_all_values(
    spark, network, tmp_path, output, stored
):
    # Synthetic stop names covering CSV edge cases.
    names = [
        None,
        "",
        " ",
        " padded ",
        "007",
        'a "b", c',
        '"',
        "\\",
        "\\N",
        "null",
        "#1",
        "é",
    ]
    for name in [*names, "two\nlines", "cr\r\nlf", "lone\rcr", "\n", "notice " * 5000]:
        network.event(
            "02:30:00.000001", "2026-03-08", stop_name=name, trip=name, boards=None
        )
    events_df = Tables(spark, network.save())["stop_events"]
    write_extracts(events_df, str(tmp_path / "extracts"))
    assert_same_rows(
        loading.ingest_extracts(spark, str(tmp_path / "extracts"), output), events_df
    )
    assert stored("stop_events_quarantine").read().isEmpty()


@pytest.mark.parametrize("crlf", [False, True])
def test_malformed_records_are_quarantined_with_reason(
    spark, tmp_path, output, stored, crlf
):
    # Synthetic malformed records, mapped to their expected quarantine reasons.
    rejected = {
        "2,n/a,,,,,,": "work_item_key is not a valid bigint",
        "3,1,,,2026-02-30 08:00:00,,,far": (
            "actual_start is not a valid timestamp_ntz; odometer_end is not a valid double"
        ),
        "4,1": "expected 8 fields",
        "5,1,,,,,,,extra": "expected 8 fields",
        '6,"1\n2",,,,,,': "work_item_key is not a valid bigint",
    }
    header = ",".join(SCHEMAS["completed_work"].names)
    valid_record = "1,1,,,2026-01-05T08:00:00.0000000,2026-01-05 08:30:00.5,1.5,2"
    extract_path = tmp_path / "extract.csv"
    extract_path.write_text(
        ("\r\n" if crlf else "\n").join([header, valid_record, *rejected, ""])
    )
    valid_df = loading.ingest_extracts(
        spark, str(extract_path), output, table="completed_work", crlf=crlf
    )
    assert values(valid_df, "completed_key", "odometer_end") == [(1, 2.0)]
    quarantine_df = stored("completed_work_quarantine").read()
    assert dict(values(quarantine_df, "raw_text", "reason")) == rejected


def test_ingest_rejects_extract_with_wrong_column_order(spark, tmp_path, output):
    (tmp_path / "extract.csv").write_text("direction_key,pattern_key\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        loading.ingest_extracts(
            spark, str(tmp_path / "extract.csv"), output, table="patterns"
        )


def test_merge_keeps_highest_key_regardless_of_delivery_order(
    spark, tangled, output, stored
):
    events_df = Tables(spark, tangled)["stop_events"]
    versions_by_key = defaultdict(list)
    for event in events_df.orderBy("stop_event_key").collect():
        arrival = event.actual_arrive or event.stop_event_key
        versions_by_key[event.route_key, event.trip, event.stop_code, arrival].append(
            event
        )
    expected = [
        (versions[-1].stop_event_key, versions[-1].boards, versions[0].stop_event_key)
        for versions in versions_by_key.values()
    ]

    batches = {
        f"part-{n}": events_df.filter(col("stop_event_key") % 3 == n) for n in (2, 0, 1)
    }
    initial_df = incremental.merge_stop_event_deliveries(
        spark, {"part-2": batches["part-2"]}, output
    )
    with stopping_before_commit_of("current_stop_events"):
        incremental.merge_stop_event_deliveries(spark, batches, output)
    assert_same_rows(stored("current_stop_events").read(), initial_df)
    merged_df = incremental.merge_stop_event_deliveries(
        spark, batches | {"again": events_df}, output
    )
    assert values(merged_df, "stop_event_key", "boards", "first_key") == sorted(
        expected
    )


def test_monthly_loads_merge_late_rows_idempotently(spark, network, output, stored):
    for day, load in (
        ("2026-01-05", 1),
        ("2026-02-02", 5),
        ("2026-01-06", 2),
        ("2026-01-07", 9),
    ):
        network.event(day=day, passenger_load=load)
    source = network.save()
    landing_dir = network.folder / "inbox"

    def refresh():
        summary_df = incremental.maintain_monthly_loads(
            spark, source, output, deliveries=landing_dir
        )
        return values(
            summary_df, "month_number", "mean_load", "median_load", "observation_count"
        )

    write_table(
        "stop_events", network.rows["stop_events"][:2], landing_dir / "1.parquet"
    )
    assert refresh() == [(1, 1.0, 1.0, 1), (2, 5.0, 5.0, 1)]
    february_dirs = stored("monthly_loads").folders(["2026-02"])
    write_table(
        "stop_events", network.rows["stop_events"][2:], landing_dir / "2.parquet"
    )
    with stopping_before_commit_of("monthly_loads"):
        refresh()
    assert refresh() == refresh() == [(1, 4.0, 2.0, 3), (2, 5.0, 5.0, 1)]
    assert stored("monthly_loads").folders(["2026-02"]) == february_dirs


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (labelled.enrich_stop_events, "labelled_stop_events"),
        (labelled.enrich_fare_events, "labelled_fares"),
    ],
)
def test_enriched_tables_are_overwritten_and_read_by_date(
    spark, network, output, stored, job, name
):
    for day in ("2026-01-05", "2026-01-06"):
        network.fare(network.event(day=day), 1, day=day)
        enriched_df = job(spark, network.save(), output, period="day")
    assert enriched_df.count() == 2
    assert stored(name).read_between(date(2026, 1, 6), None).count() == 1


def test_validation_lists_failed_checks_per_record(spark, network, output, stored):
    network.record(network.item())
    network.record(network.item(), minutes=3)
    network.record(network.item(), actual_end=None, odometer_end=float("nan"))
    assert labelled.revenue_trip_validation(spark, network.save(), output).count() == 3
    failures = values(
        stored("revenue_trips_quarantine").read(), "completed_key", "failed_checks"
    )
    assert failures == [(2, "runtime_ok"), (3, "hours_ok,miles_ok,runtime_ok")]


def test_reverted_stop_name_starts_new_validity_interval(spark, network, output):
    for day, names in {1: "aab", 5: "ab", 6: "aB", 9: "a"}.items():
        for name in names:
            network.event(day=date(2026, 1, day), stop_name=name)
    history_df = labelled.stop_name_history(spark, network.save(), output)
    assert values(history_df, *history_df.columns[1:]) == [
        (date(2026, 1, 1), date(2026, 1, 6), "a", 2),
        (date(2026, 1, 6), date(2026, 1, 9), "B", 1),
        (date(2026, 1, 9), None, "a", 1),
    ]
