"""Publish the standard reports in a single run, each as a folder of plain Parquet."""

from __future__ import annotations

import dataclasses
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from ridelens.config import DEFAULT_RULES, YEAR_END_CLOSE, Rules, Scope
from ridelens.functions.numeric import total
from ridelens.operators.combine import union_by_name
from ridelens.operators.fares import joined_fares
from ridelens.plans.reports import fares, passengers, profiles, punctuality, service
from ridelens.session import run_concurrently, output_folder, scratch_folder
from ridelens.sources.published import PublishedTable
from ridelens.sources.tables import TableSource, Tables, open_tables

log = logging.getLogger(__name__)


class Report(NamedTuple):
    """A standard report and the tables it reads."""

    build: Callable[..., DataFrame]
    reads: tuple[str, ...]

    @property
    def joins_fares(self) -> bool:
        """Whether the report joins fares to stop events."""
        return {"fare_events", "stop_events"} <= set(self.reads)

    @property
    def default_scope(self) -> Scope:
        """The dates and routes the report covers by default."""
        return inspect.signature(self.build).parameters["scope"].default

    def settings(self, scope: Scope, rules: Rules) -> dict:
        """Return the keyword arguments for ``build``, including ``rules`` only if it is accepted."""
        uses_rules = "rules" in inspect.signature(self.build).parameters
        return {"scope": scope, "rules": rules} if uses_rules else {"scope": scope}


_DIMENSION_TABLES = ("calendar", "routes", "patterns", "directions")
_PASSENGER_COUNT_TABLES = ("stop_events", *_DIMENSION_TABLES)
_FARE_TABLES = ("fare_events", "completed_work", *_PASSENGER_COUNT_TABLES)
_PUNCTUALITY_TABLES = ("stop_events", "calendar", "directions")
_WORK_TABLES = ("work_items", "completed_work", "work_item_types", *_DIMENSION_TABLES)

# An archived report's control total is the sum of the first of these columns that it contains.
_CONTROL_COLUMNS = (
    "total_boards",
    "total_fare_counts",
    "total",
    "total_count",
    "total_stop_events",
    "revenue_hours",
    "revenue_miles",
    "observation_count",
)

# The slowest reports start first, so that they run concurrently with the rest.
STANDARD_REPORTS = {
    report.build.__name__: report
    for report in (
        Report(profiles.seasonal_route_profile, _FARE_TABLES),
        Report(profiles.monthly_route_profile, _FARE_TABLES),
        Report(fares.stop_apc_vs_fare, _FARE_TABLES),
        Report(fares.trip_apc_vs_fare, _FARE_TABLES),
        Report(fares.stop_fare_types, (*_FARE_TABLES, "fare_types")),
        Report(fares.trip_fare_types, (*_FARE_TABLES, "fare_types")),
        Report(fares.bike_wheelchair_counts, _FARE_TABLES),
        Report(
            fares.ridership_trends,
            ("fare_events", "completed_work", "calendar", "routes"),
        ),
        Report(punctuality.stop_otp, (*_PUNCTUALITY_TABLES, "pattern_points")),
        Report(punctuality.trip_otp, _PUNCTUALITY_TABLES),
        Report(punctuality.service_day_otp, _PUNCTUALITY_TABLES),
        Report(passengers.stop_apc, _PASSENGER_COUNT_TABLES),
        Report(passengers.trip_apc, _PASSENGER_COUNT_TABLES),
        Report(passengers.route_apc, _PASSENGER_COUNT_TABLES),
        Report(service.trip_runtime, _WORK_TABLES),
        Report(service.revenue_hours, _WORK_TABLES),
        Report(service.revenue_miles, _WORK_TABLES),
    )
}


def publish_all_reports(
    spark: SparkSession,
    source: TableSource,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    *,
    reports: Sequence[str] = tuple(STANDARD_REPORTS),
    first_day: date | None = None,
    last_day: date | None = None,
    routes: Sequence[str] | None = None,
    all_routes: bool = False,
    by_year: bool = False,
    as_of: date | None = None,
) -> DataFrame:
    """Write each of ``reports`` to its own folder under ``output``; return row and column counts.

    Explicit dates and routes override each report's default scope, and ``by_year`` groups months
    separately for each year. The trend report runs through ``as_of``, which defaults to today.
    The source is validated before anything is written. Reports already published from the same
    files with the same settings are skipped, so an interrupted run resumes with the remaining
    reports.
    """
    if not reports or set(reports) - set(STANDARD_REPORTS):
        raise ValueError(
            f"reports must be chosen from {', '.join(sorted(STANDARD_REPORTS))}"
        )

    def resolve_scope(default: Scope) -> Scope:
        selected_routes = default.routes if routes is None else tuple(routes)
        end_date = last_day or default.last_day or as_of or date.today()
        return Scope(
            first_day or default.first_day,
            end_date,
            None if all_routes else selected_routes,
            by_year,
        )

    scopes = {
        n: resolve_scope(r.default_scope)
        for n, r in STANDARD_REPORTS.items()
        if n in reports
    }
    sizes = [
        df.agg(
            lit(name).alias("report"),
            count("*").alias("row_count"),
            lit(len(df.columns)).alias("column_count"),
        )
        for name, df in _publish(
            open_tables(spark, source), output, scopes, rules
        ).items()
    ]
    return union_by_name(*sizes)


def publish_year_end_reports(
    spark: SparkSession,
    source: TableSource,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Publish all standard reports as of the year-end close, regardless of the run date."""
    return publish_all_reports(spark, source, output, rules, as_of=YEAR_END_CLOSE)


def publish_report_archive(
    spark: SparkSession,
    source: TableSource,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    *,
    first_day: date = date.min,
    last_day: date = date.max,
    routes: Sequence[str] | None = None,
) -> DataFrame:
    """Publish all standard reports for all dates and routes, split by year, with control totals.

    Each report's folder has separate files for each year. The result has one row per report and
    year, computed from the published files, which recipients can use to reconcile their copy.
    """
    scope = Scope(first_day, last_day, routes and tuple(routes), by_year=True)
    scopes = dict.fromkeys(STANDARD_REPORTS, scope)

    def compute_control_totals(name: str, df: DataFrame) -> DataFrame:
        control_column = next(
            column for column in _CONTROL_COLUMNS if column in df.columns
        )
        year = col(_year_column(df)).cast("int").alias("year")
        return df.groupBy(lit(name).alias("report"), year).agg(
            count("*").alias("row_count"),
            total(control_column).cast("double").alias("control_total"),
        )

    published = _publish(open_tables(spark, source), output, scopes, rules)
    return union_by_name(
        *[compute_control_totals(name, df) for name, df in published.items()]
    )


def _publish(
    tables: Tables, output: str | None, scopes: Mapping[str, Scope], rules: Rules
) -> dict[str, DataFrame]:
    """Publish any missing or stale reports in ``scopes``, then read all of them back."""
    spark = tables.spark
    reports = {name: STANDARD_REPORTS[name] for name in scopes}
    required_tables = sorted(
        {table for report in reports.values() for table in report.reads}
    )
    tables.check(required_tables)
    digests, output = tables.fingerprints(required_tables), output_folder(spark, output)
    settings = {
        name: report.settings(scopes[name], rules) for name, report in reports.items()
    }
    versions = {
        n: f"{[digests[t] for t in r.reads]} {settings[n]}" for n, r in reports.items()
    }
    targets = {name: PublishedTable(spark, output, name) for name in reports}
    pending = [name for name in reports if targets[name].edition != versions[name]]
    log.info("%d of %d reports are still to be published", len(pending), len(reports))

    with scratch_folder(spark) as temp_dir:
        fare_join_scopes = [
            scopes[name] for name in pending if reports[name].joins_fares
        ]
        prepared_tables = _materialize_shared_fare_join(
            tables, fare_join_scopes, f"{temp_dir}/joined_fares"
        )

        def publish_report(name: str) -> None:
            df = reports[name].build(spark, prepared_tables, **settings[name])
            year_column = _year_column(df) if scopes[name].by_year else None
            targets[name].publish(df, versions[name], year_column)

        run_concurrently(spark, publish_report, pending)
    return dict(
        zip(targets, run_concurrently(spark, PublishedTable.read, targets.values()))
    )


def _year_column(df: DataFrame) -> str:
    return "year" if "year" in df.columns else "season_year"


def _materialize_shared_fare_join(
    tables: Tables, scopes: Sequence[Scope], path: str
) -> Tables:
    """Materialize the join of fares to work and events once if several reports need it.

    The join covers the reports' combined date range and spreads each trip's fares across
    partitions. The result is rebalanced by trip, so that each report can partially aggregate before
    its shuffle, and sorted within partitions, so that the label columns compress well.
    """
    if len(scopes) < 2:
        return tables
    first_day = min(s.first_day for s in scopes)
    last_day = max(s.last_day for s in scopes)
    combined_scope = dataclasses.replace(
        scopes[0], first_day=first_day, last_day=last_day
    )
    joined_df = joined_fares(tables, combined_scope).drop(
        "stop_event_key", "completed_key"
    )
    rebalanced_df = joined_df.hint("rebalance", "route_key", "trip")
    sorted_df = rebalanced_df.sortWithinPartitions(
        "route_key", "pattern_key", "stop_code", "trip"
    )
    sorted_df.write.parquet(path)
    return tables.replacing(joined_fares=tables.spark.read.parquet(path))
