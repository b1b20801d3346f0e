"""Tests for mapping operator-specific table and column names, and for source profiling."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from ridelens import Tables
from ridelens.cli import main
from ridelens.plans.reports.passengers import route_apc
from ridelens.sources.mapping import SourceMapping
from ridelens.sources.schemas import SCHEMAS, SourceError
from ridelens.warehouse.profiling import profile_sources
from tests.comparing import assert_same_rows, run_sql
from tests.networks import values

MAPPING_CONFIG = {
    "tables": {"stop_events": "Calls"},
    "columns": {"stop_events": {"boards": "Pax. `on`", "alights": "boards"}},
}


@pytest.fixture
def source(network):
    """Write a source whose alightings column is named ``boards``, to expose unmapped reads."""
    network.event(boards=7, alights=2)
    source_dir = network.save()
    default_path = network.folder / "stop_events.parquet"
    renamed = pq.read_table(default_path).rename_columns(
        MAPPING_CONFIG["columns"]["stop_events"]
    )
    pq.write_table(
        renamed.select(renamed.column_names[::-1]), network.folder / "Calls.parquet"
    )
    default_path.unlink()
    return source_dir


def test_report_applies_source_mapping(spark, source):
    report_df = route_apc(spark, Tables(spark, source, SourceMapping(**MAPPING_CONFIG)))
    assert values(report_df, "total_boards", "total_alights") == [(7, 2)]


def test_cli_accepts_mapping_file(spark, source, tmp_path):
    (tmp_path / "names.json").write_text(json.dumps(MAPPING_CONFIG))
    options = (
        f"--mapping {tmp_path}/names.json --reports stop_apc --output {tmp_path}/out"
    )
    main(["publish_all_reports", source, *options.split()])
    assert pq.read_table(tmp_path / "out/stop_apc")["total_boards"].to_pylist() == [7]


@pytest.mark.parametrize(
    ("change", "message"),
    [
        ({"tables": {"stop_events": "Visits"}}, "table Visits is not in"),
        ({"columns": {}}, r"stop_events.alights \(Calls.alights\) is missing"),
        (
            {"columns": {"stop_events": {"alights": "trip"}}},
            r"\(Calls.trip\) is string, not int",
        ),
        ({"columns": {"routes": {"colour": "x"}}}, "unknown names: routes.colour"),
        ({"tables": {"trams": "x"}}, "unknown names: trams"),
    ],
)
def test_invalid_mapping_error_names_table_or_column(spark, source, change, message):
    with pytest.raises(SourceError, match=message):
        route_apc(
            spark, Tables(spark, source, SourceMapping(**MAPPING_CONFIG | change))
        )


def test_profile_matches_per_column_sql_counts(spark, tangled):
    counts_sql = " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
            coalesce(sum(n), 0)::BIGINT AS value_count, count(*) AS distinct_count,
            coalesce(max(n), 0) AS top_count
        FROM (SELECT count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY {column})"""
        for table, schema in SCHEMAS.items()
        for column in schema.names
    )
    profile_df = profile_sources(spark, tangled).drop("source_table", "source_column")
    assert_same_rows(profile_df, run_sql(counts_sql, tangled))


def test_profile_treats_signed_zeros_as_equal_and_includes_empty_columns(
    spark, network
):
    for odometer in (0.0, -0.0, 0.0, float("nan"), float("nan"), None):
        network.record(odometer_start=odometer)
    profile_df = profile_sources(spark, network.save())
    counts = {row[:2]: row[4:] for row in values(profile_df, *profile_df.columns)}
    assert counts["completed_work", "odometer_start"] == (5, 2, 3)
    assert len(counts) == 60 and counts["stop_events", "trip"] == (0, 0, 0)
