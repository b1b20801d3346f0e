"""Derived tables for analysts. Jobs are idempotent: a rerun overwrites the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    desc,
    lag,
    lead,
    row_number,
    when,
)

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.adherence import adherence_status
from ridelens.functions.labels import fare_category
from ridelens.functions.numeric import all_not_null
from ridelens.operators.events import is_at_stop, with_deltas
from ridelens.operators.fares import located_fares
from ridelens.operators.lookups import with_date, with_direction, with_route
from ridelens.operators.work import (
    is_plausible_runtime,
    get_revenue_items,
    with_completions,
)
from ridelens.session import output_folder
from ridelens.sources.layouts import DateLayout, Period
from ridelens.sources.stored import StoredTable
from ridelens.sources.tables import TableSource, open_tables


def enrich_stop_events(
    spark: SparkSession,
    source: TableSource,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    *,
    period: Period = "month",
) -> DataFrame:
    """Write ``labelled_stop_events``: events with date, season, route, direction and deviation.

    Dimensions are left-joined, so every event is kept and unmatched keys produce null labels.
    """
    tables = open_tables(spark, source)
    status = when(is_at_stop(), adherence_status("arrive_delta_s", rules))
    events = (
        with_deltas(tables["stop_events"])
        .transform(with_date, tables, how="left")
        .transform(with_route, tables, how="left")
        .transform(with_direction, tables, how="left")
        .select(
            "stop_event_key",
            "service_date",
            "service_day",
            "season_year",
            "season",
            "route_short_name",
            "direction",
            "arrive_delta_s",
            "depart_delta_s",
            status.alias("arrival_status"),
        )
    )
    path = f"{output_folder(spark, output)}/labelled_stop_events"
    return (
        StoredTable(spark, path, DateLayout("service_date", period))
        .overwrite(events)
        .read()
    )


def enrich_fare_events(
    spark: SparkSession,
    source: TableSource,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    *,
    period: Period = "month",
) -> DataFrame:
    """Write ``labelled_fares``: fare records with date, route, direction, trip, stop and category.

    Lookups are left-joined, so every record is kept and unmatched keys produce null labels.
    """
    tables = open_tables(spark, source)
    fares = located_fares(tables, how="left").select(
        "stop_event_key",
        "completed_key",
        "fare_type_key",
        "fare_count",
        "service_date",
        "route_short_name",
        "direction",
        "trip",
        "stop_code",
        fare_category("fare_type_key", rules).alias("fare_category"),
    )
    path = f"{output_folder(spark, output)}/labelled_fares"
    return (
        StoredTable(spark, path, DateLayout("service_date", period))
        .overwrite(fares)
        .read()
    )


def revenue_trip_validation(
    spark: SparkSession,
    source: TableSource,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Write ``revenue_trips``: completed revenue records with a validity flag for each report.

    Records that fail any check are also written to ``revenue_trips_quarantine``, with the names of
    those checks in ``failed_checks``.
    """
    tables = open_tables(spark, source)
    output = output_folder(spark, output)
    checks = {
        "hours_ok": col("actual_min").isNotNull(),
        "miles_ok": col("miles").isNotNull(),
        "runtime_ok": is_plausible_runtime(rules).eqNullSafe(True),
    }
    flagged_trips = (
        with_completions(
            get_revenue_items(tables, rules=rules), tables["completed_work"]
        )
        .select(
            "completed_key", "work_item_key", "scheduled_min", "actual_min", "miles"
        )
        .withColumns(checks)
    )
    stored_trips = (
        StoredTable(spark, f"{output}/revenue_trips").overwrite(flagged_trips).read()
    )
    failed_checks = concat_ws(",", *[when(~col(check), check) for check in checks])
    invalid_trips = stored_trips.withColumn("failed_checks", failed_checks).filter(
        col("failed_checks") != ""
    )
    StoredTable(spark, f"{output}/revenue_trips_quarantine").overwrite(invalid_trips)
    return stored_trips


def stop_name_history(
    spark: SparkSession, source: TableSource, output: str | None = None
) -> DataFrame:
    """Write ``stop_names``: an SCD Type 2 history of the name of each stop code.

    A stop's name on a date is the most frequent one in its events, with ties broken by ascending
    name. A version is valid until ``valid_to`` (exclusive), the first date with a different name;
    dates without events do not close it.
    """
    tables = open_tables(spark, source)
    date_window = Window.partitionBy("stop_code").orderBy("service_date")
    version_window = Window.partitionBy("stop_code").orderBy("valid_from")
    frequency_window = Window.partitionBy("stop_code", "service_date").orderBy(
        desc("count"), "stop_name"
    )
    history = (
        with_date(tables["stop_events"], tables)
        .filter(all_not_null("stop_code", "stop_name", "service_date"))
        .groupBy("stop_code", "service_date", "stop_name")
        .count()
        .withColumn("usage_rank", row_number().over(frequency_window))
        .filter(col("usage_rank") == 1)
        .withColumn("renamed", lag("stop_name").over(date_window) != col("stop_name"))
        .withColumn("stretch", count_if("renamed").over(date_window))
        .groupBy("stop_code", "stretch", "stop_name")
        .agg(
            F.min("service_date").alias("valid_from"), count("*").alias("observed_days")
        )
        .withColumn("valid_to", lead("valid_from").over(version_window))
        .select("stop_code", "valid_from", "valid_to", "stop_name", "observed_days")
    )
    path = f"{output_folder(spark, output)}/stop_names"
    return StoredTable(spark, path).overwrite(history).read()
