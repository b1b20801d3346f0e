"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from ridelens.catalog import JOBS
from ridelens.cli import main
from ridelens.sources.stored import StoredTable
from tests.networks import values, write_table


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(JOBS) <= set(capsys.readouterr().out.split())


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json", "orc"])
def test_export_applies_scope_and_rules(spark, network, tmp_path, file_format):
    network.event(day="2025-06-02", late_s=100, event_route_short_name="999")
    network.event(day="2025-06-03")
    rules_path = tmp_path / "rules.json"
    export_path = tmp_path / "export"
    rules_path.write_text('{"late_s": 60}')
    options = "--first-day 2025-01-01 --last-day 2025-06-02 --all-routes --by-year"
    options += f" --rules {rules_path} --export {export_path} --format {file_format}"
    main(["service_day_otp", network.save(), *options.split()])
    report_df = spark.read.load(
        str(export_path), file_format, header=True, inferSchema=True
    )
    assert values(report_df, "year", "late_arrivals") == [(2025, 1)]


def test_publish_lists_written_reports(spark, network, tmp_path, capsys):
    network.event()
    options = f"--output {tmp_path} --reports trip_otp stop_apc --routes 1 10"
    main(["publish_all_reports", network.save(), *options.split()])
    assert "stop_apc" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/trip_otp").count() == 1


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    (tmp_path / "stop_events.parquet").mkdir()
    options = f"--output {tmp_path}/live --period day --files-per-batch 5"
    main(["stream_otp_windows", str(tmp_path), *options.split()])
    assert StoredTable(spark, f"{tmp_path}/live/otp_windows").layout.unit == "day"


def test_rejects_empty_date_range(capsys):
    with pytest.raises(SystemExit):
        main(["trip_otp", "unused", "--first-day", "2028-01-01"])
    assert "is after last day" in capsys.readouterr().err


def test_rejects_source_with_missing_columns(spark, network):
    source = network.save()
    write_table("blocks", [], network.folder / "routes.parquet")
    with pytest.raises(SystemExit, match="routes.route_key is missing"):
        main(["route_apc", source])
