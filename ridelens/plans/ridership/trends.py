"""Daily, monthly and seasonal ridership trends.

Facts are pre-aggregated to one row per route and period, so every window in this module is bounded
by the number of calendar dates or routes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_sub,
    grouping_id,
    lead,
    lit,
    percentile,
    posexplode,
    sequence,
    size,
    try_divide,
    when,
)

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.labels import fare_category
from ridelens.functions.numeric import all_not_null, zero_if_null, rounded_ratio, total
from ridelens.operators.combine import union_by_name
from ridelens.operators.events import (
    PASSENGER_COUNTS,
    is_at_stop,
    directed_events,
    routed_events,
)
from ridelens.operators.fares import (
    FARE_COUNTER,
    daily_riders,
    sum_fares_by,
    peak_fare_counts,
    rider_fares,
    routed_fares,
)
from ridelens.sources.tables import TableSource, open_tables


def daily_boardings(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the average fare count per observed day, by route, season and service day.

    Routes are keyed by short name only, so a renamed route is not counted twice.
    """
    tables = open_tables(spark, source)
    grain = ("season_year", "season", "service_day", "route_short_name")
    daily_grain = (*grain, "service_date")
    observed_df = (
        routed_events(tables)
        .filter(is_at_stop())
        .select(*daily_grain, lit(True).alias("seen"))
    )
    fares_df = daily_riders(tables, rules).select(*daily_grain, "fare_count")
    avg_daily_boardings = zero_if_null(
        rounded_ratio("total_fare_counts", "observed_days")
    )
    return (
        union_by_name(observed_df, fares_df)
        .filter(all_not_null(*grain))
        .groupBy(*daily_grain)
        .agg(F.max("seen").alias("seen"), F.sum("fare_count").alias("fare_count"))
        .groupBy(*grain)
        .agg(
            count_if(all_not_null("service_date", "seen")).alias("observed_days"),
            total("fare_count").alias("total_fare_counts"),
            count_if(all_not_null("service_date", "fare_count")).alias(
                "fare_service_days"
            ),
            F.max("seen").alias("seen"),
        )
        .filter("seen")
        .withColumn("avg_daily_boardings", avg_daily_boardings)
        .drop("seen")
    )


def ridership_year_over_year(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute monthly riders per route with year-over-year change, YTD and 12-month totals.

    Riders are counted as in ``ridership_trends``. Months without fares are omitted.
    """
    tables = open_tables(spark, source)
    grain = ("year", "month_number", "route_short_name")
    peak_counts_df = routed_fares(
        peak_fare_counts(rider_fares(tables["fare_events"], rules)), tables
    )
    month_index = col("year").cast("long") * 12 + col("month_number")
    monthly_window = Window.partitionBy("route_short_name").orderBy(month_index)
    ytd_window = Window.partitionBy("route_short_name", "year").orderBy("month_number")
    prior_year_riders = F.sum("riders").over(monthly_window.rangeBetween(-12, -12))
    return sum_fares_by(
        peak_counts_df.filter(all_not_null(*grain)), *grain, name="riders"
    ).withColumns(
        {
            "prior_year_riders": prior_year_riders,
            "change_pct": try_divide(
                100 * (col("riders") - prior_year_riders), prior_year_riders
            ),
            "ytd_riders": F.sum("riders").over(ytd_window),
            "trailing_12m_riders": F.sum("riders").over(
                monthly_window.rangeBetween(-11, 0)
            ),
        }
    )


def rolling_ridership(spark: SparkSession, source: TableSource) -> DataFrame:
    """Build a gap-filled daily series of boardings per route, with rolling 7- and 28-day totals."""
    daily_window = Window.partitionBy("route_short_name").orderBy("service_date")
    fill_end_date = coalesce(
        date_sub(lead("service_date").over(daily_window), 1), "service_date"
    )
    is_observed = col("days_since_observed") == 0
    daily_df = (
        routed_events(open_tables(spark, source))
        .filter(all_not_null("boards", "service_date", "route_short_name"))
        .groupBy("route_short_name", "service_date")
        .agg(F.sum("boards").alias("boards"))
        .withColumn("dates", sequence("service_date", fill_end_date))
        .select(
            "route_short_name",
            "boards",
            posexplode("dates").alias("days_since_observed", "service_date"),
        )
        .select(
            "route_short_name",
            "service_date",
            is_observed.alias("observed"),
            when(is_observed, col("boards")).otherwise(0).alias("daily_boards"),
        )
    )
    window_28d = daily_window.rowsBetween(-27, 0)
    boards_28d = F.sum("daily_boards").over(window_28d)
    observed_days_28d = count_if("observed").over(window_28d)
    return daily_df.withColumns(
        {
            "boards_7d": F.sum("daily_boards").over(daily_window.rowsBetween(-6, 0)),
            "boards_28d": boards_28d,
            "mean_per_observed_day_28d": try_divide(boards_28d, observed_days_28d),
        }
    )


def ridership_cube(spark: SparkSession, source: TableSource) -> DataFrame:
    """Cube boardings, observed days and median load by year, service day, route and direction.

    ``rolled_up`` is the grouping ID bitmask (8, 4, 2 and 1 for those dimensions when rolled up),
    which distinguishes a subtotal from a null dimension value. Events are pre-aggregated to a load
    histogram and distinct dates per cell, so the cube's 16x row expansion applies to the aggregates
    rather than the raw events.
    """
    dimensions = ["year", "service_day", "route_short_name", "direction"]
    detail_cols = ("passenger_load", "service_date")
    preaggregated_df = (
        directed_events(open_tables(spark, source))
        .filter(all_not_null(*PASSENGER_COUNTS))
        .groupingSets(
            [[*dimensions, detail_col] for detail_col in detail_cols],
            *dimensions,
            *detail_cols,
        )
        .agg(
            F.sum("boards").alias("boards"),
            F.sum("alights").alias("alights"),
            count("*").alias("events"),
        )
    )
    is_histogram_row = col("passenger_load").isNotNull()
    measures = {
        "total_boards": F.sum(when(is_histogram_row, col("boards"))),
        "total_alights": F.sum(when(is_histogram_row, col("alights"))),
        "observed_days": size(collect_set("service_date")).cast("long"),
        "median_load": percentile("passenger_load", 0.5, col("events")),
    }
    return (
        preaggregated_df.cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .select("rolled_up", *dimensions, *measures)
    )


def fare_mix_by_season(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each fare category's share of riders per season, by route and network-wide."""
    tables = open_tables(spark, source)
    season_keys = ("season_year", "season")
    counter_totals_df = sum_fares_by(
        rider_fares(tables["fare_events"], rules), *FARE_COUNTER
    )
    fares_df = routed_fares(counter_totals_df, tables).withColumn(
        "fare_category", fare_category("fare_type_key", rules)
    )

    def sum_riders_by(*dimensions: str) -> Column:
        return F.sum("riders").over(Window.partitionBy(*season_keys, *dimensions))

    return (
        sum_fares_by(
            fares_df, *season_keys, "route_short_name", "fare_category", name="riders"
        )
        .repartition(*season_keys)
        .withColumn(
            "route_share", try_divide("riders", sum_riders_by("route_short_name"))
        )
        .withColumn(
            "network_share", try_divide(sum_riders_by("fare_category"), sum_riders_by())
        )
    )
