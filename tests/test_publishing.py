"""Tests for report publishing: external reader compatibility, partition pruning and resumed runs."""

from __future__ import annotations

from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, nullif

from ridelens import Scope
from ridelens.sources.published import PublishedTable
from ridelens.warehouse.loading import load_operational_tables
from ridelens.warehouse.publishing import (
    STANDARD_REPORTS,
    publish_all_reports,
    publish_report_archive,
)
from tests.comparing import assert_same_rows
from tests.interrupting import stopping_before_commit_of
from tests.networks import ROUTE_UNLISTED, values
from tests.stages import recorded_stages

MARCH = Scope(date(2026, 3, 1), date(2026, 3, 31))


@pytest.fixture
def output(tmp_path):
    return tmp_path / "output"


@pytest.fixture(scope="module")
def warehouse(spark, tangled, tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    load_operational_tables(spark, tangled, warehouse_dir)
    return warehouse_dir


def find_scans_outside_march(report_df):
    """Return the table name for each scan that reads a date partition other than March 2026."""
    leaves = report_df._jdf.queryExecution().analyzed().collectLeaves()
    scans = (
        list(leaves.apply(n).relation().inputFiles()) for n in range(leaves.size())
    )
    return [
        files[0].split("/")[-5]
        for files in scans
        if any("/part=" in file and "/part=2026-03/" not in file for file in files)
    ]


@pytest.mark.parametrize("name", STANDARD_REPORTS)
def test_partitions_are_pruned_except_on_event_side_of_fare_join(
    spark, warehouse, name
):
    report = STANDARD_REPORTS[name]
    unpruned_scans = find_scans_outside_march(report.build(spark, warehouse, MARCH))
    assert unpruned_scans == ["stop_events"] * report.joins_fares


def test_reports_published_together_scan_only_partitions_in_scope(
    spark, warehouse, output, monkeypatch
):
    unpruned_scans = []
    monkeypatch.setattr(PublishedTable, "read", lambda _: spark.range(0))
    monkeypatch.setattr(
        PublishedTable,
        "publish",
        lambda _, df, *args: unpruned_scans.append(find_scans_outside_march(df)),
    )
    publish_all_reports(
        spark, warehouse, output, first_day=MARCH.first_day, last_day=MARCH.last_day
    )
    assert unpruned_scans == [[]] * 17


def test_publishing_resumes_with_uncommitted_reports(spark, tangled, output):
    with stopping_before_commit_of("trip_fare_types"):
        publish_all_reports(spark, tangled, output)
    committed_files = set(output.rglob("*.parquet"))
    assert set(STANDARD_REPORTS) - {file.parent.name for file in committed_files} == {
        "trip_fare_types"
    }

    sizes = publish_all_reports(spark, tangled, output).collect()
    assert committed_files < set(output.rglob("*.parquet")) and len(sizes) == 17
    for name, row_count, column_count in sizes:
        expected = STANDARD_REPORTS[name].build(spark, tangled).toArrow()
        assert (row_count, column_count) == expected.shape
        assert_same_rows(pq.read_table(output / name), expected)


def test_publishing_rebuilds_on_scope_change_and_writes_empty_reports(
    spark, network, output
):
    network.event(day="2026-01-05")
    network.event(day="2025-01-06")
    network.event(route_key=ROUTE_UNLISTED)
    source = network.save()
    two_year_scope = {"first_day": date(2025, 1, 1)}
    for scope, shape in (
        ({}, (1, 14)),
        ({"routes": ["10"]}, (0, 14)),
        ({"all_routes": True}, (2, 14)),
        (two_year_scope, (1, 14)),
        (two_year_scope | {"by_year": True}, (2, 15)),
    ):
        sizes_df = publish_all_reports(
            spark, source, output, reports=["route_apc"], **scope
        )
        assert values(sizes_df, *sizes_df.columns) == [("route_apc", *shape)]
        assert spark.read.parquet(f"{output}/route_apc").count() == shape[0]
    with pytest.raises(ValueError, match="chosen from"):
        publish_all_reports(spark, source, output, reports=["no_such_report"])


def test_published_trends_as_of_date_defaults_to_today(spark, network, output):
    future_date = date.today() + timedelta(2)
    network.fare(None, 3)
    network.rows["fare_events"][0]["date_key"] = network.add(
        "calendar", service_date=future_date
    )
    source = network.save()
    report_names = ["ridership_trends"]
    for as_of, expected_count in ((None, 0), (future_date, 1)):
        sizes_df = publish_all_reports(
            spark, source, output, reports=report_names, as_of=as_of
        )
        assert values(sizes_df, "row_count") == [expected_count]


def test_publish_does_not_overwrite_unmanaged_directory(spark, output):
    (output / "notes").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="in the way"):
        PublishedTable(spark, str(output), "notes").publish(spark.range(1), "first")


def test_archive_splits_by_year_and_reflects_source_corrections(spark, network, output):
    unnamed_route_key = network.add("routes", route_short_name=None)
    null_year_date_key = network.add(
        "calendar", service_date=date(2030, 1, 1), month_number=1
    )
    network.fare(network.event(day="2025-12-01", boards=2), 1, day="2025-12-01")
    network.fare(network.event(day="2026-12-07", boards=5), 4, day="2026-12-07")
    network.event(day="2026-12-07", boards=10, route_key=unnamed_route_key)
    network.event(boards=20, date_key=null_year_date_key)
    network.event(boards=40, date_key=network.add("calendar", year=2026))

    def publish_and_get_totals(*report_names):
        archive_df = publish_report_archive(spark, network.save(), output)
        return [
            row
            for row in values(archive_df, *archive_df.columns)
            if row[0] in report_names
        ]

    assert publish_and_get_totals(
        "route_apc", "ridership_trends", "seasonal_route_profile", "revenue_hours"
    ) == [
        ("ridership_trends", 2025, 1, 1.0),
        ("ridership_trends", 2026, 1, 4.0),
        ("route_apc", None, 1, 20.0),
        ("route_apc", 2025, 1, 2.0),
        ("route_apc", 2026, 2, 15.0),
        ("seasonal_route_profile", None, 1, 0.0),
        ("seasonal_route_profile", 2026, 1, 1.0),
        ("seasonal_route_profile", 2027, 2, 4.0),
    ]
    assert values(
        spark.read.parquet(f"{output}/route_apc/year-2025-*"), "total_boards"
    ) == [2]
    assert sorted(pq.read_table(output / "ridership_trends")["year"].to_pylist()) == [
        "2025",
        "2026",
    ]
    assert pq.read_table(output / "revenue_hours").shape == (0, 5)

    del network.rows["stop_events"][1:]
    assert publish_and_get_totals("route_apc") == [("route_apc", 2025, 1, 2.0)]
    assert pq.read_table(output / "route_apc").shape == (1, 15)


def test_splitting_output_by_year_does_not_shuffle(spark, output):
    df = spark.range(90).withColumn("year", nullif(2024 + col("id") % 3, lit(2024)))
    with recorded_stages(spark) as stages:
        PublishedTable(spark, str(output), "report").publish(df, "first", "year")
    assert stages and not any(stage.rows_sent for stage in stages)
    assert_same_rows(pq.read_table(output / "report"), df)
    assert (
        values(spark.read.parquet(f"{output}/report/year-2025-*"), "year")
        == [2025] * 30
    )


def test_shared_fare_join_writes_each_trip_to_one_file(
    cramped_spark, network, output, monkeypatch
):
    for n in range(120):
        network.fare(network.event(trip=str(n % 3)), 1)
    trip_file_counts = []

    def record_trip_file_count(_, df, *args):
        joined_fares_df = cramped_spark.read.parquet(
            *(f for f in df.inputFiles() if "joined_fares" in f)
        )
        trip_file_counts.append(
            joined_fares_df.select("trip", "_metadata.file_path").distinct().count()
        )

    monkeypatch.setattr(PublishedTable, "read", lambda _: cramped_spark.range(0))
    monkeypatch.setattr(PublishedTable, "publish", record_trip_file_count)
    report_names = ["trip_fare_types", "stop_fare_types"]
    publish_all_reports(cramped_spark, network.save(), output, reports=report_names)
    assert trip_file_counts == [3, 3]
