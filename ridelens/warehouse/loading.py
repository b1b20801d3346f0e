"""Validate operational data and load it into reporting tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from ridelens.operators.combine import union_by_name
from ridelens.operators.lookups import join_lookup
from ridelens.session import cached, run_concurrently, output_folder
from ridelens.sources.extracts import RAW_TEXT_COLUMN, read_extracts, rejection_reason
from ridelens.sources.layouts import DateLayout, Period
from ridelens.sources.schemas import DATED_TABLES, PRIMARY_KEYS, SCHEMAS, SourceError
from ridelens.sources.stored import InputBatch, StoredTable
from ridelens.sources.tables import TableSource, Tables, open_tables

log = logging.getLogger(__name__)


def load_operational_tables(
    spark: SparkSession,
    source: TableSource,
    output: str | None = None,
    *,
    period: Period = "month",
) -> DataFrame:
    """Copy the twelve tables to ``output`` and return stored row and null counts per column.

    Nothing is written unless all schemas match and all primary keys are non-null and unique.
    Dated tables are partitioned by service ``period``, so reports that use ``output`` as their
    source can prune partitions by date. Tables already loaded from the same files are skipped.
    """
    tables, output = open_tables(spark, source), output_folder(spark, output)
    tables.check()
    layouts = dict.fromkeys(DATED_TABLES, DateLayout("service_date", period))
    targets = {
        name: StoredTable(spark, f"{output}/{name}", layouts.get(name))
        for name in SCHEMAS
    }
    digests = tables.fingerprints(SCHEMAS)
    batches = {
        name: InputBatch(
            digests[name] + (digests["calendar"] if name in DATED_TABLES else "")
        )
        for name in SCHEMAS
    }
    pending = [name for name in SCHEMAS if not targets[name].holds(batches[name])]
    log.info("%d of %d tables are still to be loaded", len(pending), len(SCHEMAS))
    _check_keys(tables, [name for name in pending if name in PRIMARY_KEYS])
    dates = tables["calendar"].select("date_key", "service_date")

    def load_table(name: str) -> None:
        df = tables[name]
        if name in DATED_TABLES:
            df = join_lookup(df, dates, "date_key", "left")
        targets[name].overwrite(df, batches[name])

    run_concurrently(spark, load_table, pending)
    return union_by_name(
        *[_count_rows_and_nulls(name, table.read()) for name, table in targets.items()]
    )


def ingest_extracts(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    table: str = "stop_events",
    crlf: bool = False,
) -> DataFrame:
    """Ingest the CSV extracts of ``table`` from folder ``source`` and return the valid records.

    A record is rejected if any of its fields does not match the schema. Rejected records are
    written to ``<table>_quarantine`` with their raw text and a reason, valid ones to ``<table>``.
    Set ``crlf`` for files with Windows line endings.
    """
    schema = SCHEMAS[table]
    output = output_folder(spark, output)
    # Cache to parse each file once and with all columns: Spark does not validate pruned columns.
    with cached(read_extracts(spark, source, schema, crlf)) as records:
        is_valid = col(RAW_TEXT_COLUMN).isNull()
        rejected = records.filter(~is_valid).select(
            RAW_TEXT_COLUMN, rejection_reason(schema).alias("reason")
        )
        StoredTable(spark, f"{output}/{table}_quarantine").overwrite(rejected)
        accepted = records.filter(is_valid).drop(RAW_TEXT_COLUMN)
        return StoredTable(spark, f"{output}/{table}").overwrite(accepted).read()


def _check_keys(tables: Tables, table_names: list[str]) -> None:
    key_dfs = [
        tables[name].select(
            lit(index).alias("table"), col(PRIMARY_KEYS[name]).alias("key")
        )
        for index, name in enumerate(table_names)
    ]
    if not key_dfs:
        return
    invalid_keys = (
        union_by_name(*key_dfs)
        .groupBy("table", "key")
        .count()
        .filter("key IS NULL OR count > 1")
    )
    errors = [
        (
            f"{table_names[index]} has a null key"
            if key is None
            else f"{table_names[index]} repeats key {key}"
        )
        for index, key in sorted(
            invalid_keys.groupBy("table").agg(F.min("key")).collect()
        )
    ]
    if errors:
        raise SourceError("; ".join(errors))


def _count_rows_and_nulls(table_name: str, df: DataFrame) -> DataFrame:
    columns = SCHEMAS[table_name].names
    null_counts = [count_if(col(column).isNull()).alias(column) for column in columns]
    return (
        df.agg(count("*").alias("row_count"), *null_counts)
        .unpivot("row_count", columns, "column_name", "null_count")
        .select(
            lit(table_name).alias("table_name"),
            "column_name",
            "row_count",
            "null_count",
        )
    )
