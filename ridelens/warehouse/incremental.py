"""Tables maintained incrementally from batches (deliveries) of stop events.

Each batch writes only the rows it changes and records its name in the same commit, so a rerun
resumes from the first uncommitted batch.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from ridelens.functions.numeric import all_not_null
from ridelens.operators.combine import (
    histogram,
    histogram_mean,
    histogram_quantiles,
    sum_by,
)
from ridelens.operators.events import PASSENGER_COUNTS, with_event_date
from ridelens.operators.lookups import with_date, with_route
from ridelens.operators.skew import make_balanced_aggregator
from ridelens.session import cached, output_folder
from ridelens.sources.files import Folder
from ridelens.sources.layouts import DateLayout, Period
from ridelens.sources.schemas import SCHEMAS
from ridelens.sources.stored import InputBatch, StoredTable
from ridelens.sources.tables import TableSource, open_tables

# A folder with one Parquet file or subfolder per batch, read in name order, or named DataFrames.
BatchSource = str | os.PathLike | Mapping[str, DataFrame]

_OBSERVATION_KEYS = ("route_key", "trip", "stop_code", "actual_arrive")
_ROUTE_MONTH_GRAIN = ("year", "month_number", "route_short_name", "month_start")


def merge_stop_event_deliveries(
    spark: SparkSession,
    source: BatchSource,
    output: str | None = None,
    *,
    period: Period = "month",
) -> DataFrame:
    """Upsert the batches in ``source`` into ``current_stop_events``, one row per observation.

    Events are deduplicated on route, trip, stop and arrival time, keeping the entire row with the
    highest ``stop_event_key``; ``first_key`` records the lowest. Events with a null arrival time
    are treated as separate observations. The result is independent of batch order.
    """
    path = f"{output_folder(spark, output)}/current_stop_events"
    key_columns = (*_OBSERVATION_KEYS, "event_date", "stop_event_key")
    target = StoredTable(spark, path, DateLayout("event_date", period), key_columns)
    columns = (
        "stop_event_key",
        *_OBSERVATION_KEYS,
        *PASSENGER_COUNTS,
        "first_key",
        "event_date",
    )
    for batch, events in _iter_pending_batches(spark, source, target):
        versions = with_event_date(events).withColumn(
            "first_key", col("stop_event_key")
        )
        merge_scope = target.reach_of(
            versions.select(*columns), (*_OBSERVATION_KEYS, "event_date")
        )
        deduplicate = make_balanced_aggregator(
            _get_latest_versions, _observation_dedup_keys(), merge_scope.batch
        )
        target.merge(merge_scope, deduplicate, batch)
    return target.read()


def maintain_monthly_loads(
    spark: SparkSession,
    source: TableSource,
    output: str | None = None,
    *,
    deliveries: BatchSource,
) -> DataFrame:
    """Merge ``deliveries`` into ``monthly_loads``, a summary per route and month across all years.

    ``source`` supplies the calendar and route dimensions. A passenger load histogram is stored
    alongside the summary, which keeps medians exact without rereading earlier batches.
    """
    tables = open_tables(spark, source)
    output = output_folder(spark, output)
    monthly_layout = DateLayout("month_start", "month")
    histogram_key = (*_ROUTE_MONTH_GRAIN, "passenger_load")
    histograms = StoredTable(
        spark, f"{output}/monthly_load_histograms", monthly_layout, histogram_key
    )
    summary = StoredTable(spark, f"{output}/monthly_loads", key=_ROUTE_MONTH_GRAIN)
    totals = [F.sum(column).alias(column) for column in ("boards", "alights")]
    for batch, events in _iter_pending_batches(spark, deliveries, summary):
        enriched_events = with_route(with_date(events, tables), tables)
        valid_events = enriched_events.filter(all_not_null(*PASSENGER_COUNTS))
        with cached(
            histogram(valid_events, _ROUTE_MONTH_GRAIN, "passenger_load", *totals)
        ) as bins:
            merge_scope = histograms.reach_of(bins, _ROUTE_MONTH_GRAIN)
            histograms.merge(merge_scope, lambda df: sum_by(df, *histogram_key), batch)
            summary.refresh_from(
                histograms, merge_scope, _summarize_passenger_load, batch
            )
    return summary.read().drop("month_start")


def _iter_pending_batches(
    spark: SparkSession, deliveries: BatchSource, table: StoredTable
) -> Iterator[tuple[InputBatch, DataFrame]]:
    """Yield the batches not yet committed to ``table``, without opening committed ones."""
    is_mapping = isinstance(deliveries, Mapping)
    reader = spark.read.schema(SCHEMAS["stop_events"])
    for name in (
        deliveries if is_mapping else Folder(spark, os.fspath(deliveries)).names()
    ):
        if not table.holds(InputBatch(name)):
            events = (
                deliveries[name]
                if is_mapping
                else reader.parquet(f"{deliveries}/{name}")
            )
            yield InputBatch(name), events


def _observation_dedup_keys() -> list[Column | str]:
    null_arrival_key = when(col("actual_arrive").isNull(), col("stop_event_key"))
    return [*_OBSERVATION_KEYS, "event_date", null_arrival_key]


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    count_aggs = [
        max_by(column, "stop_event_key").alias(column) for column in PASSENGER_COUNTS
    ]
    key_aggs = [
        F.max("stop_event_key").alias("stop_event_key"),
        F.min("first_key").alias("first_key"),
    ]
    latest = versions.groupBy(*_observation_dedup_keys()).agg(*key_aggs, *count_aggs)
    return latest.select(*versions.columns)


def _summarize_passenger_load(histograms: DataFrame) -> DataFrame:
    return histograms.groupBy(*_ROUTE_MONTH_GRAIN).agg(
        F.sum("boards").alias("total_boards"),
        F.sum("alights").alias("total_alights"),
        histogram_mean("passenger_load").alias("mean_load"),
        *histogram_quantiles("passenger_load", median_load=0.5),
        F.sum("frequency").alias("observation_count"),
    )
