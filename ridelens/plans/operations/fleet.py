"""Fleet utilization. A block is one vehicle's day of work and is a proxy for that vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lag,
    lit,
    min_by,
    stack,
    struct,
    try_divide,
    when,
)

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.clock import to_epoch_minutes, minutes_between, seconds_between
from ridelens.functions.numeric import (
    all_not_null,
    non_negative,
    zero_if_null,
    percent,
    total,
    sum_if,
)
from ridelens.operators.intervals import with_covering_intervals
from ridelens.operators.lookups import join_lookup, with_date
from ridelens.operators.ordered import OrderedGroups, running_last, running_sum
from ridelens.operators.runs import DUTY_GROUPS, TRIP_KEYS, get_duty_items
from ridelens.operators.work import (
    get_revenue_items,
    scheduled_trips,
    with_completions,
    with_scheduled_direction,
)
from ridelens.session import checkpoint_dataframe
from ridelens.sources.tables import TableSource, Tables, open_tables


def service_delivery(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compare scheduled and operated revenue trips per route and month, including missed minutes.

    A trip is missed if it has no completion record. Multiple records suggest a vehicle swap.
    """
    tables = open_tables(spark, source)
    record_counts = (
        tables["completed_work"]
        .groupBy("work_item_key")
        .agg(count("*").alias("records"))
    )
    is_missed = col("records").isNull()
    return (
        scheduled_trips(tables, rules=rules)
        .withColumn(
            "minutes", non_negative(minutes_between("scheduled_start", "scheduled_end"))
        )
        .join(record_counts, "work_item_key", "left")
        .groupBy("year", "month_number", "route_short_name")
        .agg(
            count("*").alias("scheduled_trips"),
            count_if(is_missed).alias("missed_trips"),
            count_if(col("records") > 1).alias("multi_record_trips"),
            total("minutes").alias("scheduled_min"),
            sum_if(is_missed, "minutes").alias("missed_min"),
            percent(count("records"), count("*")).alias("pct_operated"),
        )
    )


def service_span(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the first and last scheduled departures and headways per route, direction and date.

    Departures are deduplicated by minute, so duplicate work items do not affect the result.
    """
    tables = open_tables(spark, source)
    grain = ("service_date", "route_short_name", "direction")
    previous_minute = lag("minute").over(Window.partitionBy(*grain).orderBy("minute"))
    return (
        with_scheduled_direction(scheduled_trips(tables, rules=rules), tables)
        .filter(all_not_null("service_date", "scheduled_start"))
        .groupBy(*grain, to_epoch_minutes("scheduled_start").alias("minute"))
        .agg(F.min("scheduled_start").alias("departure"))
        .withColumn("gap_min", col("minute") - previous_minute)
        .groupBy(*grain)
        .agg(
            count("*").alias("departures"),
            F.min("departure").alias("first_departure"),
            F.max("departure").alias("last_departure"),
            avg("gap_min").alias("mean_gap_min"),
            F.max("gap_min").alias("max_gap_min"),
        )
    )


def peak_vehicles(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find each service date's peak concurrent revenue vehicles and when that peak first occurs.

    Each minute's peak is computed independently, relative to the start of that minute, so the
    window over a whole date sorts only one row per minute.
    """
    minute_window = Window.partitionBy("service_date", "minute").orderBy("moment")
    date_window = Window.partitionBy("service_date").orderBy("minute")
    vehicles_at_minute_start = F.sum("change").over(date_window) - col("change")
    peak_sort_key = struct(-col("vehicles"), "moment")
    return (
        _compute_vehicle_deltas(open_tables(spark, source), rules)
        .withColumn("minute", to_epoch_minutes("moment"))
        .withColumn("vehicles", F.sum("change").over(minute_window))
        .groupBy("service_date", "minute")
        .agg(
            F.max("vehicles").alias("vehicles"),
            min_by("moment", peak_sort_key).alias("moment"),
            F.sum("change").alias("change"),
            F.sum("new_blocks").alias("new_blocks"),
        )
        .withColumn("vehicles", col("vehicles") + vehicles_at_minute_start)
        .groupBy("service_date")
        .agg(
            F.max("vehicles").alias("peak_vehicles"),
            min_by("moment", peak_sort_key).alias("peak_at"),
            F.sum("new_blocks").alias("blocks_used"),
        )
    )


def block_deadhead_share(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Sum revenue and deadhead minutes and miles per block; unused blocks have zero totals."""
    tables = open_tables(spark, source)
    valid_types = tables["work_item_types"].filter(col("item_type_code").isNotNull())
    items = join_lookup(tables["work_items"], valid_types, "item_type_key")
    is_revenue = col("item_type_code") == rules.revenue_code
    minutes = non_negative("actual_min")
    block_totals = (
        with_completions(items, tables["completed_work"])
        .groupBy("block_key")
        .agg(
            sum_if(is_revenue, minutes).alias("revenue_min"),
            sum_if(~is_revenue, minutes).alias("deadhead_min"),
            sum_if(is_revenue, "miles").alias("revenue_miles"),
            sum_if(~is_revenue, "miles").alias("deadhead_miles"),
        )
    )
    total_miles = col("revenue_miles") + col("deadhead_miles")
    return (
        tables["blocks"]
        .join(block_totals, "block_key", "left")
        .fillna(0, block_totals.columns[1:])
        .withColumn("deadhead_mile_share", try_divide("deadhead_miles", total_miles))
    )


def block_layovers(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute scheduled and actual layover seconds between a duty's consecutive revenue trips."""
    scheduled_layover = seconds_between("previous.scheduled_end", "scheduled_start")
    actual_layover = seconds_between("previous.actual_end", "actual_start")
    return (
        get_duty_items(open_tables(spark, source), rules)
        .filter(col("previous").isNotNull())
        .select(
            "work_item_key",
            col("previous.work_item_key").alias("previous_work_item_key"),
            scheduled_layover.alias("scheduled_layover_s"),
            actual_layover.alias("actual_layover_s"),
        )
    )


def knock_on_delay_chains(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find trips that started late because the vehicle's previous trip overran their start time.

    Each is traced to its root: the nearest earlier trip that did not itself inherit a delay, which
    is ``chain_depth`` trips before it.
    """
    delay = seconds_between("scheduled_start", "actual_start")
    overrun = seconds_between("scheduled_start", "previous.actual_end")
    items = DUTY_GROUPS.with_earlier(
        get_duty_items(open_tables(spark, source), rules), place=running_sum(lit(1))
    )
    items = items.withColumns(
        {
            "place": zero_if_null("place"),
            "inherits": ((delay > rules.late_s) & (overrun > 0)).eqNullSafe(True),
        }
    )
    root = running_last(when(~col("inherits"), struct("work_item_key", "place")))
    return (
        DUTY_GROUPS.with_earlier(items, root=root)
        .filter("inherits")
        .select(
            "work_item_key",
            delay.alias("start_delay_s"),
            col("root.work_item_key").alias("root_work_item_key"),
            (col("place") - col("root.place")).cast("int").alias("chain_depth"),
        )
    )


def match_events_to_work(spark: SparkSession, source: TableSource) -> DataFrame:
    """Match each stop event to a completion record, as the source has no key linking them.

    Candidates are records scheduled under the event's route and trip whose actual interval contains
    its arrival. The one with the latest start is selected, with ties broken by latest upload.
    """
    tables = open_tables(spark, source)
    intervals = with_completions(tables["work_items"], tables["completed_work"]).select(
        *TRIP_KEYS,
        col("actual_start").alias("start"),
        col("actual_end").alias("end"),
        "completed_key",
        "work_item_key",
    )
    arrivals = tables["stop_events"].select(
        col("stop_event_key").alias("id"),
        *TRIP_KEYS,
        col("actual_arrive").alias("moment"),
    )
    return with_covering_intervals(
        arrivals, checkpoint_dataframe(intervals), TRIP_KEYS
    ).select(
        col("id").alias("stop_event_key"),
        "latest.*",
        col("covering_count").alias("candidate_count"),
    )


def _compute_vehicle_deltas(tables: Tables, rules: Rules) -> DataFrame:
    """Compute the net ``change`` in active blocks and the new block count per date and timestamp.

    A block is active while at least one of its completion records is open, so overlapping and
    duplicate records count once.
    """
    block_groups = OrderedGroups(("service_date", "block_key"), order=("moment",))
    items = with_date(get_revenue_items(tables, rules=rules), tables).filter(
        all_not_null(*block_groups.keys)
    )
    endpoints = stack(lit(2), "actual_start", lit(1), "actual_end", lit(-1))
    deltas = (
        with_completions(items, tables["completed_work"])
        .filter(col("actual_end") > col("actual_start"))
        .select(*block_groups.keys, endpoints.alias("moment", "step"))
        .groupBy(*block_groups.keys, "moment")
        .agg(F.sum("step").alias("step"))
    )
    open_before = zero_if_null("open_before")
    change = (open_before + col("step") > 0).cast("int") - (open_before > 0).cast("int")
    return (
        block_groups.with_earlier(
            block_groups.prepare(deltas), open_before=running_sum("step")
        )
        .groupBy("service_date", "moment")
        .agg(
            F.sum(change).alias("change"),
            count_if(col("open_before").isNull()).alias("new_blocks"),
        )
    )
