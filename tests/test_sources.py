"""Tests for source tables, text files and stored tables."""

from __future__ import annotations

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, date_add, lit, max_by, nullif

from ridelens import Tables
from ridelens.operators.combine import sum_by
from ridelens.plans.reports.punctuality import trip_otp
from ridelens.sources.files import Folder
from ridelens.sources.layouts import DateLayout
from ridelens.sources.schemas import FOREIGN_KEYS, SCHEMAS, SourceError
from ridelens.sources.stored import InputBatch, StoredTable
from tests.comparing import assert_same_rows
from tests.networks import values


@pytest.fixture
def days(spark):
    """Return one row for each of the first 100 days of 2026, plus one with a null date."""
    day_col = date_add(lit(date(2026, 1, 1)), nullif(col("id"), lit(100)).cast("int"))
    return spark.range(101).select(
        day_col.alias("day"), lit(1).cast("long").alias("riders")
    )


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, str(tmp_path / "table"), DateLayout("day", "month"))


def test_schema_has_expected_table_column_and_foreign_key_counts():
    assert (len(SCHEMAS), sum(map(len, SCHEMAS.values())), len(FOREIGN_KEYS)) == (
        12,
        60,
        18,
    )


def test_job_accepts_dataframes_and_requires_only_tables_it_reads(spark, sample):
    table_names = ("stop_events", "calendar", "directions")
    source_dfs = {
        name: spark.read.parquet(f"{sample}/{name}.parquet") for name in table_names
    }
    source_dfs["calendar"] = source_dfs["calendar"].withColumn(
        "trip", lit("an extra column")
    )
    assert_same_rows(trip_otp(spark, source_dfs), trip_otp(spark, sample))


def test_check_reports_all_schema_errors(spark, sample):
    routes_df = (
        Tables(spark, sample)["routes"]
        .drop("route_name")
        .withColumn("route_key", lit("1"))
    )
    with pytest.raises(
        SourceError, match="route_key is string, not bigint.*route_name is missing"
    ):
        Tables(spark, {"routes": routes_df}).check(["routes"])


def test_report_rejects_table_with_missing_column(spark, network):
    network.event()
    source = network.save()
    events_path = network.folder / "stop_events.parquet"
    assert trip_otp(spark, source).count() == 1
    pq.write_table(pq.read_table(events_path).drop_columns("in_between"), events_path)
    with pytest.raises(SourceError, match="stop_events.in_between is missing"):
        trip_otp(spark, source)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    for source in (tmp_path, {}):
        with pytest.raises(SourceError, match="table stop_events"):
            trip_otp(spark, source)


def test_overwrite_replaces_rows_and_keeps_previous_snapshot_readable(table, days):
    snapshot_df = table.overwrite(days).read()
    assert table.overwrite(days.filter("day < '2026-01-04'")).read().count() == 3
    assert snapshot_df.count() == 101
    unused = table.unused_paths()
    assert len(unused) == 2 and not any(
        f.startswith(tuple(unused)) for f in table.folders()
    )


def test_read_between_prunes_partitions(spark, table, days):
    table.overwrite(days)
    df = StoredTable(spark, table.path).read_between(
        date(2026, 2, 27), date(2026, 3, 1)
    )
    assert values(df, "day") == [date(2026, 2, 27), date(2026, 2, 28), date(2026, 3, 1)]
    assert {path.split("/")[-2] for path in df.inputFiles()} == {
        "part=2026-02",
        "part=2026-03",
    }


def add_riders(table, changes_df, batch):
    table.merge(
        table.reach_of(changes_df, ["day"]), lambda df: sum_by(df, "day"), batch
    )


def test_merge_writes_only_changed_rows_and_is_idempotent(spark, table, days):
    initial_dirs = table.overwrite(days).folders()
    for _ in range(2):
        reopened = StoredTable(spark, table.path)
        add_riders(
            reopened,
            days.filter("day = '2026-02-01' OR day IS NULL"),
            InputBatch("february"),
        )
        assert values(reopened.read(), "riders") == [1] * 99 + [2, 2]
        new_dirs = set(reopened.folders()) - set(initial_dirs)
        assert spark.read.parquet(*new_dirs).count() == 4


def test_repeated_merges_are_compacted_without_data_loss(table, days):
    for batch_id in range(18):
        add_riders(
            table,
            days.filter(f"dayofyear(day) = {1 + batch_id % 2}"),
            InputBatch("s", batch_id),
        )
    assert values(table.read(), "riders") == [9, 9] and len(table.folders()) == 3


def test_amend_preserves_duplicates_and_can_delete_all_rows(spark, table, days):
    first_day_df = days.filter("day = '2026-01-01'")
    table.append(first_day_df, InputBatch("s", 0))
    table.amend(
        table.read(),
        first_day_df.union(first_day_df).union(first_day_df),
        InputBatch("s", 1),
    )
    assert table.read().count() == 3
    table.amend(table.read(), first_day_df.limit(0), InputBatch("s", 2))
    assert table.read().collect() == []


@pytest.fixture
def keyed(spark, tmp_path):
    return StoredTable(
        spark, str(tmp_path / "keyed"), DateLayout("day", "month"), ["day"]
    )


def test_upsert_writes_one_row_per_key_readable_as_plain_parquet(spark, keyed, days):
    initial_dirs = keyed.overwrite(days).folders()
    add_riders(
        keyed, days.filter("day = '2026-02-01' OR day IS NULL"), InputBatch("february")
    )
    assert values(
        spark.read.parquet(*set(keyed.folders()) - set(initial_dirs)), "riders"
    ) == [2, 2]
    raw_df = spark.read.parquet(*keyed.folders(), mergeSchema=True).fillna(
        {"batch_number": 0}
    )
    latest_df = raw_df.groupBy("day").agg(
        max_by("riders", "batch_number").alias("riders")
    )
    assert_same_rows(StoredTable(spark, keyed.path).read(), latest_df)


def test_keyed_amend_allows_null_values_and_rejects_duplicate_keys(keyed, days):
    null_riders_df = days.withColumn("riders", lit(None).cast("long"))
    keyed.overwrite(days).amend(days, null_riders_df, InputBatch("s", 0))
    with pytest.raises(PySparkException, match="share a key"):
        keyed.amend(keyed.read(), days.union(null_riders_df), InputBatch("s", 1))
    assert_same_rows(keyed.read(), null_riders_df)


def test_compacted_partition_contains_only_current_rows(spark, table, days):
    first_day_df = days.filter("day = '2026-01-01'")
    table.overwrite(days.filter("day < '2026-01-03'"))
    table.amend(table.read(), first_day_df.limit(0), InputBatch("removal"))
    for batch_id in range(14):
        table.append(first_day_df, InputBatch("s", batch_id))
    (folder,) = table.folders()
    assert (
        spark.read.parquet(folder).collect()
        == table.read().collect()
        == first_day_df.collect() * 14
    )


def test_rejects_legacy_weighted_row_format(spark, tmp_path):
    Folder(spark, f"{tmp_path}/manifests").create_text(
        "00000001.json", '{"amended": true}'
    )
    with pytest.raises(ValueError, match="older format"):
        StoredTable(spark, str(tmp_path))


def test_repeated_appends_are_compacted_without_data_loss(table, days):
    for batch_id in range(20):
        table.append(days.filter("day = '2026-01-01'"), InputBatch("stream", batch_id))
    assert table.read().count() == 20 and len(table.folders()) < 10


def test_failed_write_leaves_table_unchanged(spark, table, days):
    table.overwrite(days)
    failing_df = days.withColumn(
        "riders", assert_true(col("day") < "2026-04-01").cast("long")
    )
    with pytest.raises(PySparkException):
        table.append(failing_df, InputBatch("broken"))
    reopened = StoredTable(spark, table.path)
    assert not reopened.holds(InputBatch("broken"))
    assert_same_rows(reopened.read(), days)


def test_rejects_concurrent_writer_and_mismatched_layout(spark, table, days):
    concurrent_writer = StoredTable(spark, table.path, table.layout)
    table.overwrite(days)
    with pytest.raises(FileExistsError):
        concurrent_writer.overwrite(days)
    with pytest.raises(ValueError, match="laid out by"):
        StoredTable(spark, table.path, DateLayout("day", "day"))


def test_temporary_subfolder_cleanup_preserves_other_files(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    folder.create_text("kept.txt", "é")
    with folder.temporary_subfolder() as temp_dir:
        Folder(spark, temp_dir).create_text("passing.txt", "")
    assert folder.names() == ["kept.txt"] and folder.read_text("kept.txt") == "é"
