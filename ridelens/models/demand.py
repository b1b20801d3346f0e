"""Demand models: ridership forecasting, boarding imputation and stop clustering."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    hour,
    lit,
    transform,
    when,
)

from ridelens.config import MODEL_CUTOFF, DEFAULT_RULES, Rules
from ridelens.functions.numeric import (
    all_not_null,
    clamp,
    non_negative,
    integer_divide,
    total,
    sum_if,
)
from ridelens.models.rates import with_learned_rate
from ridelens.operators.combine import histogram, histogram_quantiles, union_by_name
from ridelens.operators.events import is_at_stop, with_dwell
from ridelens.operators.fares import daily_riders, sum_fares_by, rider_fares
from ridelens.operators.lookups import with_date
from ridelens.operators.work import scheduled_trips
from ridelens.session import checkpoint_dataframe
from ridelens.sources.tables import TableSource, open_tables

# Grouping keys for finding similar stop events, from most to least specific.
_SIMILARITY_KEYS = (
    ("fare_band", "dwell_band", "alight_band", "lift_band"),
    ("fare_band", "dwell_band", "lift_band"),
    ("fare_band",),
)
_MIN_COMPARABLE_EVENTS = 10


def ridership_forecast(
    spark: SparkSession,
    source: TableSource,
    rules: Rules = DEFAULT_RULES,
    *,
    cutoff: date = MODEL_CUTOFF,
) -> DataFrame:
    """Return forecast and actual ridership per route and scheduled day on or after ``cutoff``.

    Riders per trip are fitted on fares before the cutoff by route, service day, hour, month and
    year. The daily forecast sums this rate over the scheduled trips, so it reflects changes in the
    service plan. New routes fall back to the network average.
    """
    tables = open_tables(spark, source)
    route_col = "route_short_name"
    route_day_keys = (route_col, "service_date")
    is_before_cutoff = col("service_date") < str(cutoff)
    training_fares = with_date(
        rider_fares(tables["fare_events"], rules), tables
    ).filter(is_before_cutoff)
    trip_fares = sum_fares_by(training_fares, "completed_key").join(
        tables["completed_work"], "completed_key"
    )
    departures = checkpoint_dataframe(
        scheduled_trips(tables, rules=rules)
        .filter(all_not_null(*route_day_keys))
        .join(sum_fares_by(trip_fares, "work_item_key"), "work_item_key", "left")
        .withColumn("hour", hour("scheduled_start"))
        .groupBy(*route_day_keys, "year", "month_number", "service_day", "hour")
        .agg(
            count("*").alias("trips"),
            non_negative(F.sum("fare_count")).alias("carried"),
        )
    )
    departures_with_rate = with_learned_rate(
        departures,
        observed=when(is_before_cutoff, col("carried")),
        exposure=when(is_before_cutoff, col("trips")),
        # Refit the route factor last, after adjusting for each route's mix of days and hours.
        factors=[route_col, "service_day", "hour", "month_number", "year", route_col],
        prior_exposure=10,
    )
    forecasts = departures_with_rate.select(
        *route_day_keys, "trips", (col("trips") * col("rate")).alias("expected")
    )
    return (
        union_by_name(
            forecasts, daily_riders(tables, rules).select(*route_day_keys, "fare_count")
        )
        .filter(~is_before_cutoff)
        .groupBy(*route_day_keys)
        .agg(
            F.sum("trips").alias("scheduled_trips"),
            total("fare_count").alias("riders"),
            total("expected").alias("forecast_riders"),
        )
        .filter(col("scheduled_trips") > 0)
    )


def impute_missing_boards(
    spark: SparkSession,
    source: TableSource,
    rules: Rules = DEFAULT_RULES,
    *,
    hold_out_every: int = 10,
) -> DataFrame:
    """Impute boardings for stop visits with a missing count and for a holdout set.

    Visits whose key is a multiple of ``hold_out_every`` are excluded from training and keep their
    ``boards`` for evaluation. Each estimate is the median of training visits with similar fares,
    dwell time, alightings and lift use, falling back to coarser groups when there are too few.
    """
    tables = open_tables(spark, source)
    fares = sum_fares_by(rider_fares(tables["fare_events"], rules), "stop_event_key")
    events = (
        with_dwell(tables["stop_events"].filter(is_at_stop()))
        .join(fares, "stop_event_key", "left")
        .withColumns(
            {
                "fare_band": clamp("fare_count", 0, 99),
                "dwell_band": clamp(integer_divide("dwell_s", 4), -1, 48),
                "alight_band": clamp(integer_divide("alights", 3), -1, 8),
                "lift_band": clamp("lift_cycles", 0, 1),
            }
        )
    )
    should_impute = col("boards").isNull() | (
        col("stop_event_key") % hold_out_every == 0
    )
    boards_histogram = checkpoint_dataframe(
        histogram(events.filter(~should_impute), _SIMILARITY_KEYS[0], "boards")
    )
    estimates = events.filter(should_impute)
    median_cols = []
    for group_keys in _SIMILARITY_KEYS:
        median_cols.append(f"median_of_{len(group_keys)}")
        group_medians = (
            boards_histogram.groupBy(*group_keys)
            .agg(
                *histogram_quantiles("boards", median=0.5),
                F.sum("frequency").alias("events"),
            )
            .filter(col("events") >= _MIN_COMPARABLE_EVENTS)
            .select(*group_keys, col("median").alias(median_cols[-1]))
        )
        # Safe to broadcast: the clamps above allow at most 100,000 bin combinations.
        estimates = estimates.join(broadcast(group_medians), list(group_keys), "left")
    estimated_boards = non_negative(coalesce(*median_cols, "fare_count"))
    return estimates.select(
        "stop_event_key", "boards", estimated_boards.alias("estimated_boards")
    )


def stop_demand_clusters(
    spark: SparkSession,
    source: TableSource,
    *,
    clusters: int = 4,
    min_boards: int = 20,
    seed: int = 1,
) -> DataFrame:
    """Cluster stops with k-means on their share of boardings in each hour of the day.

    Stops are weighted equally, and those with fewer than ``min_boards`` boardings are excluded.
    Clusters are numbered by mean boarding hour, earliest first.
    """
    hours = range(24)
    hourly_shares = transform("by_hour", lambda boards: boards / col("total_boards"))
    stops = checkpoint_dataframe(
        open_tables(spark, source)["stop_events"]
        .filter(
            is_at_stop()
            & all_not_null("stop_code", "actual_arrive")
            & (col("boards") > 0)
        )
        .groupBy("stop_code", hour("actual_arrive").alias("hour"))
        .agg(F.sum("boards").alias("boards"))
        .groupBy("stop_code")
        .agg(
            F.sum("boards").alias("total_boards"),
            array(*[sum_if(col("hour") == h, "boards") for h in hours]).alias(
                "by_hour"
            ),
        )
        .filter(col("total_boards") >= min_boards)
        .withColumn("features", array_to_vector(hourly_shares))
    )
    cluster = lit(0)
    if not stops.isEmpty():
        model = KMeans(k=clusters, seed=seed, maxIter=100).fit(stops)
        mean_hours = [centroid.dot(hours) for centroid in model.clusterCenters()]
        cluster_order = sorted(range(len(mean_hours)), key=mean_hours.__getitem__)
        stops = model.transform(stops)
        cluster = array_position(lit(cluster_order), col("prediction")) - 1
    peak_hour = array_position("by_hour", array_max("by_hour")) - 1
    return stops.select(
        "stop_code",
        "total_boards",
        peak_hour.cast("int").alias("peak_hour"),
        cluster.cast("int").alias("cluster"),
    )
