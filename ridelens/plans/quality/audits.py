"""Audits that explain excluded rows and discrepancies in the standard reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from ridelens.config import REPORT_YEAR, DEFAULT_RULES, Rules, Scope
from ridelens.functions.numeric import all_not_null, percent, total, sum_if
from ridelens.operators.combine import union_by_name
from ridelens.operators.events import is_at_stop, vehicle_directions
from ridelens.operators.fares import FARE_COUNTER, rider_fares, routed_fares
from ridelens.operators.lookups import (
    is_listed_route,
    is_within_dates,
    join_lookup,
    with_direction,
    with_route,
)
from ridelens.session import checkpoint_dataframe
from ridelens.sources.schemas import FOREIGN_KEYS, PRIMARY_KEYS
from ridelens.sources.tables import TableSource, Tables, open_tables

_TARGET_TABLE_IDS = {name: table_id for table_id, name in enumerate(PRIMARY_KEYS)}


def key_integrity_audit(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count null and orphaned values for every foreign key, since reports drop those rows.

    ``orphan_rows`` counts rows whose key is missing from the referenced table, and ``orphan_keys``
    counts the distinct missing keys. Each table is scanned once for all its foreign keys, and rows
    are pre-aggregated by key before the join to the referenced table.
    """
    tables = open_tables(spark, source)
    child_tables = dict.fromkeys(fk.table for fk in FOREIGN_KEYS)
    fk_values = union_by_name(
        *[_select_foreign_keys(tables, name) for name in child_tables]
    )
    pk_values = union_by_name(
        *[_select_primary_keys(tables, name) for name in PRIMARY_KEYS]
    )
    key_counts = (
        fk_values.groupBy("link", "target", "key")
        .count()
        .join(pk_values, ["target", "key"], "left")
    )
    # Include every foreign key so that those on empty tables still get a row of zero counts.
    all_fk_ids = spark.range(len(FOREIGN_KEYS), numPartitions=1).toDF("link")
    is_orphan = col("key").isNotNull() & col("is_known").isNull()
    return (
        union_by_name(key_counts, all_fk_ids)
        .groupBy("link")
        .agg(
            lit([fk.table for fk in FOREIGN_KEYS])[col("link")].alias("table_name"),
            lit([fk.column for fk in FOREIGN_KEYS])[col("link")].alias("column_name"),
            total("count").alias("row_count"),
            sum_if(col("key").isNull(), "count").alias("null_rows"),
            sum_if(is_orphan, "count").alias("orphan_rows"),
            count_if(is_orphan).alias("orphan_keys"),
        )
        .drop("link")
    )


def otp_exclusion_audit(
    spark: SparkSession, source: TableSource, scope: Scope = REPORT_YEAR
) -> DataFrame:
    """Count the stop events that the OTP reports use or exclude, by reported route and reason.

    Each event is assigned the first matching reason, so the counts sum to the table's row count.
    """
    tables = open_tables(spark, source)
    directions = vehicle_directions(tables).withColumn("has_direction", lit(True))
    events = join_lookup(tables["stop_events"], tables["calendar"], "date_key", "left")
    events = join_lookup(events, directions, "event_direction_key", "left")
    checks = {
        "no_date": col("service_date").isNotNull(),
        "out_of_range": is_within_dates(scope),
        "unlisted_route": is_listed_route(scope, "event_route_short_name"),
        "no_direction": col("has_direction"),
        "not_at_stop": is_at_stop(),
        "no_schedule": all_not_null("scheduled_arrive", "scheduled_depart"),
        "no_actual": all_not_null("actual_arrive", "actual_depart"),
    }
    failures = [
        when(~check.eqNullSafe(True), reason) for reason, check in checks.items()
    ]
    route_total = F.sum("event_count").over(
        Window.partitionBy("event_route_short_name")
    )
    return (
        events.groupBy(
            "event_route_short_name", coalesce(*failures, lit("used")).alias("outcome")
        )
        .agg(count("*").alias("event_count"))
        .withColumn("pct_of_route", percent("event_count", route_total))
    )


def fare_count_rule_gap(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare fare totals per route and month under each counting rule to explain discrepancies.

    The fare reports sum all records (``summed_fares``), while the trend report takes the maximum
    per counter (``peak_fares``). ``distinct_row_fares`` is the sum without exact duplicates.
    """
    tables = open_tables(spark, source)
    aggregations = {
        "summed_fares": F.sum(col("fare_count") * col("count")),
        "distinct_row_fares": F.sum("fare_count"),
        "peak_fares": F.max("fare_count"),
    }
    counter_totals = (
        rider_fares(tables["fare_events"], rules)
        .groupBy(*FARE_COUNTER, "stop_event_key", "fare_count")
        .count()
        .groupBy(*FARE_COUNTER)
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    return (
        routed_fares(counter_totals, tables)
        .groupBy("year", "month_number", "route_short_name")
        .agg(*[F.sum(name).alias(name) for name in aggregations])
        .withColumn("peak_pct_of_sum", percent("peak_fares", "summed_fares"))
    )


def route_source_conflicts(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count rows whose route or direction differs between two sources.

    ``event_*`` compare an event's keys with the vehicle-reported values, ``work_*`` compare the
    schedule with the sign-in, and ``fare_route`` compares a fare's stop event with its completed
    work. Rows are pre-aggregated by key pair, so names are looked up only once per pair.
    """
    tables = open_tables(spark, source)
    events = tables["stop_events"]
    sign_ins = tables["completed_work"].withColumnsRenamed(
        {"route_key": "signed_route_key", "pattern_key": "signed_pattern_key"}
    )
    work = tables["work_items"].join(sign_ins, "work_item_key")
    fares = (
        tables["fare_events"]
        .join(sign_ins.select("completed_key", "signed_route_key"), "completed_key")
        .join(events.select("stop_event_key", "route_key"), "stop_event_key")
    )
    # Events and work each feed two comparisons, so aggregate them once by the keys of both.
    keys = "route_key", "pattern_key"
    events = checkpoint_dataframe(
        events.groupBy(*keys, "event_route_short_name", "event_direction_key").count()
    )
    work = checkpoint_dataframe(
        work.groupBy(*keys, "signed_route_key", "signed_pattern_key").count()
    )
    fares = fares.groupBy("route_key", "signed_route_key").count()
    comparisons = {
        "event_route": (events, "route_key", "event_route_short_name"),
        "event_direction": (events, "pattern_key", "event_direction_key"),
        "work_route": (work, "route_key", "signed_route_key"),
        "work_direction": (work, "pattern_key", "signed_pattern_key"),
        "fare_route": (fares, "route_key", "signed_route_key"),
    }
    comparison_dfs = [
        df.select(first_key, second_key, "count")
        .transform(_replace_key_with_name, tables, first_key, "first_name")
        .transform(_replace_key_with_name, tables, second_key, "second_name")
        .withColumn("comparison", lit(comparison))
        for comparison, (df, first_key, second_key) in comparisons.items()
    ]
    return (
        union_by_name(*comparison_dfs)
        .filter(~col("first_name").eqNullSafe(col("second_name")))
        .groupBy("comparison", "first_name", "second_name")
        .agg(F.sum("count").alias("row_count"))
    )


def _select_foreign_keys(tables: Tables, name: str) -> DataFrame:
    """Unpivot the foreign keys of table ``name``, using integer IDs to keep rows narrow."""
    fk_structs = [
        struct(
            lit(fk_id).alias("link"),
            lit(_TARGET_TABLE_IDS[fk.target]).alias("target"),
            col(fk.column).alias("key"),
        )
        for fk_id, fk in enumerate(FOREIGN_KEYS)
        if fk.table == name
    ]
    return tables[name].select(inline(array(*fk_structs)))


def _select_primary_keys(tables: Tables, name: str) -> DataFrame:
    return tables[name].select(
        lit(_TARGET_TABLE_IDS[name]).alias("target"),
        col(PRIMARY_KEYS[name]).alias("key"),
        lit(True).alias("is_known"),
    )


def _replace_key_with_name(
    rows: DataFrame, tables: Tables, key: str, name: str
) -> DataFrame:
    """Replace a route, pattern or direction key with its name; other columns are only renamed."""
    other_columns = [column for column in rows.columns if column != key]
    if key.endswith("route_key"):
        rows = with_route(rows.withColumnRenamed(key, "route_key"), tables, how="left")
        return rows.select(*other_columns, col("route_short_name").alias(name))
    if key.endswith("pattern_key"):
        rows = with_direction(
            rows.withColumnRenamed(key, "pattern_key"), tables, "left"
        )
        return rows.select(*other_columns, col("direction").alias(name))
    if key == "event_direction_key":
        rows = join_lookup(rows, vehicle_directions(tables), key, "left")
        return rows.select(*other_columns, col("direction").alias(name))
    return rows.withColumnRenamed(key, name)
