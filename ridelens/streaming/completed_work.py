"""Streaming aggregation of revenue hours and miles from completed work records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.numeric import total
from ridelens.operators.combine import sum_by
from ridelens.operators.pruning import prune_by_keys
from ridelens.operators.work import scheduled_trips, with_completions
from ridelens.session import cached, output_folder
from ridelens.sources.layouts import DateLayout
from ridelens.sources.stored import InputBatch, StoredTable
from ridelens.sources.tables import Tables
from ridelens.streaming.backlog import RetryBacklog
from ridelens.streaming.feeds import AVAILABLE_NOW, StreamConfig

_ROUTE_DAY_GRAIN = ("service_date", "route_short_name")
_MEASUREMENT_COLUMNS = ("actual_start", "actual_end", "odometer_start", "odometer_end")


def stream_revenue_service(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    rules: Rules = DEFAULT_RULES,
    *,
    feed: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain ``daily_revenue_service``: record count, hours and miles per route and service date.

    A record whose odometer did not advance adds no miles and is copied to ``odometer_quarantine``.
    The schedule in ``source`` is reloaded for each batch, and a record stays in
    ``waiting_records`` until its work item appears in the schedule.
    """
    output = output_folder(spark, output)
    yearly_layout = DateLayout("service_date", "year")
    daily_table = StoredTable(
        spark, f"{output}/daily_revenue_service", yearly_layout, _ROUTE_DAY_GRAIN
    )
    quarantine_table = StoredTable(
        spark, f"{output}/odometer_quarantine", yearly_layout
    )
    backlog = RetryBacklog(spark, output, "records")
    has_bad_odometer = col("miles").isNull()

    def merge_totals(totals: DataFrame) -> DataFrame:
        # Accumulate whole minutes so that hours do not depend on how records were batched.
        merged_totals = sum_by(totals.drop("revenue_hours"), *_ROUTE_DAY_GRAIN)
        return merged_totals.withColumn("revenue_hours", col("revenue_min") / 60)

    def process_batch(batch_df: DataFrame, input_batch: InputBatch) -> None:
        tables = Tables(batch_df.sparkSession, source)
        join_key = "work_item_key"
        completed = backlog.admit(
            batch_df, tables["work_items"].select(join_key), join_key, input_batch
        )
        schedule = prune_by_keys(
            scheduled_trips(tables, rules=rules), join_key, completed
        )
        trips = with_completions(schedule, completed).select(
            "completed_key",
            "work_item_key",
            *_ROUTE_DAY_GRAIN,
            *_MEASUREMENT_COLUMNS,
            "actual_min",
            "miles",
        )
        with cached(trips):
            quarantine_table.append(
                trips.filter(has_bad_odometer).drop("actual_min", "miles"), input_batch
            )
            totals = trips.groupBy(*_ROUTE_DAY_GRAIN).agg(
                count("*").alias("record_count"),
                total("actual_min").alias("revenue_min"),
                total("miles").alias("revenue_miles"),
                count_if(has_bad_odometer).alias("bad_odometer_records"),
            )
            daily_table.merge(
                daily_table.reach_of(totals, _ROUTE_DAY_GRAIN),
                merge_totals,
                input_batch,
            )

    records = feed.read(spark, source, "completed_work")
    feed.run(
        records.filter(col("work_item_key").isNotNull()), process_batch, daily_table
    )
    return daily_table.read().select(
        *_ROUTE_DAY_GRAIN,
        "record_count",
        "revenue_hours",
        "revenue_miles",
        "bad_odometer_records",
    )
