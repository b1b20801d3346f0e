"""Approximate percentiles and distinct counts using mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    xxhash64,
)

from ridelens.functions.clock import month_label
from ridelens.functions.numeric import all_not_null
from ridelens.operators.events import is_at_stop, timed_arrivals
from ridelens.operators.lookups import with_date
from ridelens.session import output_folder
from ridelens.sources.stored import StoredTable
from ridelens.sources.tables import TableSource, open_tables

_DELAY_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def approx_delay_percentiles(
    spark: SparkSession, source: TableSource, *, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate p50, p90 and p99 arrival delay per reported route name, monthly and for ``all``.

    Each percentile is an observed delay with a relative rank error of at most ``rank_error``.
    """
    route_col = "event_route_short_name"
    month_col = "month"
    quantiles = percentile_approx(
        "arrive_delta_s", list(_DELAY_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        timed_arrivals(open_tables(spark, source)["stop_events"])
        .filter(col(route_col).isNotNull())
        .withColumn(month_col, month_label("actual_arrive"))
        .groupingSets([[route_col, month_col], [route_col]], route_col, month_col)
        .agg(count("*").alias("event_count"), quantiles.alias("quantiles"))
        .select(
            route_col,
            coalesce(month_col, lit("all")).alias("period"),
            "event_count",
            *[
                col("quantiles")[i].alias(name)
                for i, name in enumerate(_DELAY_QUANTILES)
            ],
        )
    )


def approx_observed_trip_days(
    spark: SparkSession,
    source: TableSource,
    output: str | None = None,
    *,
    precision_bits: int = 14,
) -> DataFrame:
    """Estimate distinct trip-days per stop and year; a null stop marks the network-wide total.

    A trip-day is a route's trip on one date. Writes ``trip_day_sketches``, a HyperLogLog sketch per
    stop and month, so this and other rollups can be computed without rescanning the events. At
    14 bits a sketch takes at most 16 KB and is typically accurate to within 1%.
    """
    tables = open_tables(spark, source)
    trip_day_hash = xxhash64("date_key", "route_key", "trip")
    monthly_sketches = (
        with_date(tables["stop_events"], tables)
        .filter(is_at_stop() & all_not_null("year", "stop_code", "route_key", "trip"))
        .groupBy("year", "month_number", "stop_code")
        .agg(
            count("*").alias("event_count"),
            hll_sketch_agg(trip_day_hash, precision_bits).alias("sketch"),
        )
    )
    sketch_table = StoredTable(
        spark, f"{output_folder(spark, output)}/trip_day_sketches"
    )
    return (
        sketch_table.overwrite(monthly_sketches)
        .read()
        .groupingSets([["year", "stop_code"], ["year"]], "year", "stop_code")
        .agg(
            F.sum("event_count").alias("event_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("trip_days"),
        )
    )
