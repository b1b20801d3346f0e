"""Stop-level demand metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, grouping_id, lit, rank, try_divide

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.numeric import all_not_null, non_negative, total
from ridelens.operators.combine import histogram, histogram_mean, histogram_quantiles
from ridelens.operators.events import is_at_stop, directed_events
from ridelens.operators.fares import sum_fares_by, rider_fares, with_bicycles
from ridelens.operators.lookups import with_date, with_route
from ridelens.session import checkpoint_dataframe
from ridelens.sources.tables import TableSource, open_tables

_SUMMARY_LEVELS = ["route_stop", "route", "stop", "year"]


def accessibility_summary(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count yearly bicycles and wheelchair lift cycles by route and stop, route, stop and overall.

    Unlike ``bike_wheelchair_counts``, this counts every lift cycle exactly once.
    """
    tables = open_tables(spark, source)
    usage_df = with_bicycles(
        tables["stop_events"], tables["fare_events"], rules
    ).filter((col("bicycles") != 0) | (col("lift_cycles") != 0))
    year, route, stop = dimensions = ("year", "route_short_name", "stop_code")
    return (
        with_route(with_date(usage_df, tables), tables)
        .groupingSets(
            [[year, route, stop], [year, route], [year, stop], [year]], *dimensions
        )
        .agg(
            lit(_SUMMARY_LEVELS)[grouping_id()].alias("summary_level"),
            total("bicycles").alias("bike_count"),
            total("lift_cycles").alias("wheelchair_count"),
        )
        .select("summary_level", *dimensions, "bike_count", "wheelchair_count")
        .withColumn("total_count", col("bike_count") + col("wheelchair_count"))
        .filter(col("total_count") > 0)
    )


def stop_load_profile(spark: SparkSession, source: TableSource) -> DataFrame:
    """Summarize passenger load at each stop of a route, flagging those with the highest mean."""
    route_keys = ("year", "service_day", "route_short_name", "direction")
    grain = (*route_keys, "stop_code")
    events_df = directed_events(open_tables(spark, source)).filter(
        is_at_stop() & all_not_null("stop_code", "passenger_load")
    )
    max_mean_load = F.max("mean_load").over(Window.partitionBy(*route_keys))
    return (
        histogram(events_df, grain, "passenger_load")
        .groupBy(*grain)
        .agg(
            histogram_mean("passenger_load").alias("mean_load"),
            *histogram_quantiles("passenger_load", median_load=0.5),
            F.max("passenger_load").alias("max_load"),
            F.sum("frequency").alias("observation_count"),
        )
        .withColumn("is_peak_point", col("mean_load") == max_mean_load)
    )


def stop_ranking(spark: SparkSession, source: TableSource) -> DataFrame:
    """Rank stops by yearly boardings plus alightings and compute their cumulative share.

    Tied stops get the same rank and cumulative share. Events are aggregated to one row per stop and
    year before sorting.
    """
    tables = open_tables(spark, source)
    activity = non_negative("boards").cast("long") + non_negative("alights")
    year_window = Window.partitionBy("year")
    rank_window = year_window.orderBy(desc("activity"))
    cumulative_share = try_divide(
        F.sum("activity").over(rank_window), F.sum("activity").over(year_window)
    )
    return (
        with_date(tables["stop_events"], tables)
        .filter(is_at_stop() & all_not_null("year", "stop_code"))
        .groupBy("year", "stop_code", "service_date")
        .agg(F.sum(activity).alias("activity"))
        .groupBy("year", "stop_code")
        .agg(
            F.sum("activity").alias("activity"),
            count("service_date").alias("observed_days"),
        )
        .withColumn("stop_rank", rank().over(rank_window).cast("long"))
        .withColumn("cumulative_share", cumulative_share)
    )


def frequent_stop_fare_pairs(
    spark: SparkSession,
    source: TableSource,
    rules: Rules = DEFAULT_RULES,
    *,
    min_share: float = 0.002,
) -> DataFrame:
    """Return the (stop, fare type) pairs that account for at least ``min_share`` of all riders.

    Cardinality is bounded by stops times fare types, so exact counts are used.
    """
    tables = open_tables(spark, source)
    stop_events_df = tables["stop_events"].filter(col("stop_code").isNotNull())
    fares_df = (
        rider_fares(tables["fare_events"], rules)
        .filter(col("fare_count") > 0)
        .join(stop_events_df.select("stop_event_key", "stop_code"), "stop_event_key")
    )
    pairs_df = checkpoint_dataframe(
        sum_fares_by(fares_df, "stop_code", "fare_type_key", name="riders")
    )
    total_riders = lit(pairs_df.agg(F.sum("riders")).first()[0]).cast("long")
    frequent_pairs_df = pairs_df.filter(col("riders") / total_riders >= min_share)
    return frequent_pairs_df.withColumn("total_riders", total_riders)
