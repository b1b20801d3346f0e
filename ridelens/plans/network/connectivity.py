"""Connectivity between stops and routes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    lead,
    lit,
    regexp_replace,
    sort_array,
    stack,
    substr,
    substring_index,
    translate,
    trim,
    when,
)

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.clock import seconds_between
from ridelens.functions.numeric import zero_if_null, total
from ridelens.operators.events import route_calls
from ridelens.operators.graphs import connected_components, shortest_paths
from ridelens.operators.runs import run_window, get_visits
from ridelens.session import checkpoint_dataframe
from ridelens.sources.tables import TableSource, open_tables

# Sentinel distance greater than any real path length.
_UNREACHABLE = 1 << 40


def hub_travel_times(
    spark: SparkSession, source: TableSource, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the shortest scheduled ride time from the most visited stop to every other stop.

    Edges between consecutive stops are weighted by their minimum scheduled travel time, with no
    transfer penalty. Unreachable stops have nulls.
    """
    events = open_tables(spark, source)["stop_events"]
    next_arrival = lead("scheduled_arrive").over(run_window())
    edges = checkpoint_dataframe(
        get_visits(events, "stop_code", rules=rules)
        .select(
            col("stop_code").alias("node"),
            lead("stop_code").over(run_window()).alias("next_node"),
            seconds_between("scheduled_arrive", next_arrival).alias("length"),
        )
        .filter(col("node").isNotNull())
        .groupBy("node", "next_node")
        .agg(F.min("length").alias("length"), count("*").alias("visits"))
    )
    stops = edges.groupBy("node").agg(F.sum("visits").alias("visits"))
    hub = (
        stops.orderBy(desc("visits"), "node")
        .limit(1)
        .select(col("node").alias("origin"))
    )
    paths = shortest_paths(edges.filter(col("node") != col("next_node")), hub)
    return stops.join(paths, "node", "left").select(
        col("node").alias("stop_code"),
        col("distance").alias("ride_s"),
        col("hops").alias("link_count"),
    )


def route_transfer_counts(spark: SparkSession, source: TableSource) -> DataFrame:
    """Count the shared stops and minimum transfers between each pair of routes.

    ``transfers`` is null if no path of shared stops connects the pair. The search runs on a
    bipartite graph of routes and interchanges, so a hub needs one edge per route rather than per
    route pair. Stops served by the same routes form one interchange, whose size is bounded by the
    routes table.
    """
    route_interchanges = checkpoint_dataframe(
        route_calls(open_tables(spark, source))
        .select("stop_code", "route_short_name")
        .distinct()
        .groupBy("stop_code")
        .agg(sort_array(collect_list("route_short_name")).alias("routes"))
        .groupBy("routes")
        .agg(F.min("stop_code").alias("interchange"), count("*").alias("stops"))
        .select(explode("routes").alias("from_route"), "interchange", "stops")
    )
    to_routes = route_interchanges.select(
        col("from_route").alias("to_route"), "interchange"
    )
    shared_stops = (
        route_interchanges.join(to_routes, "interchange")
        .groupBy("from_route", "to_route")
        .agg(F.sum("stops").alias("shared_stops"))
    )
    # Prefix node IDs to distinguish routes from interchanges. Every route also links to a dummy
    # interchange at a prohibitive distance, so the search returns disconnected pairs too.
    route_node = concat(lit("r"), "from_route")
    stop_node = concat(lit("s"), "interchange")
    targets = stack(lit(2), stop_node, lit(1).cast("long"), lit(""), lit(_UNREACHABLE))
    route_edges = route_interchanges.select(
        route_node.alias("node"), targets.alias("next_node", "length")
    ).distinct()
    edges = route_edges.union(route_edges.select("next_node", "node", lit(0)))
    paths = shortest_paths(
        edges, route_interchanges.select(route_node.alias("origin")).distinct()
    )
    route_pairs = paths.filter(
        col("node").startswith("r") & (col("node") != col("origin"))
    ).select(
        substr("origin", lit(2)).alias("from_route"),
        substr("node", lit(2)).alias("to_route"),
        when(col("distance") < _UNREACHABLE, col("distance"))
        .cast("int")
        .alias("transfers"),
    )
    return route_pairs.join(shared_stops, ["from_route", "to_route"], "left").select(
        "from_route",
        "to_route",
        zero_if_null("shared_stops").alias("shared_stops"),
        "transfers",
    )


def stop_identity_groups(spark: SparkSession, source: TableSource) -> DataFrame:
    """Group stop codes into places to track ridership across renaming or renumbering.

    A place is a connected component of codes that ever shared a name, which also merges stops on
    opposite sides of a road. Each place is identified by its smallest code.
    """
    stop_names = checkpoint_dataframe(
        open_tables(spark, source)["stop_events"]
        .filter(col("stop_code").isNotNull())
        .groupBy(col("stop_code").alias("node"), "stop_name")
        .agg(total("boards").alias("boards"))
        .withColumn("stop_name", _normalize_stop_name())
    )
    # Linking each code to its name's smallest code gives the same components as linking all pairs.
    stops_by_name = stop_names.filter(col("stop_name") != "").groupBy("stop_name")
    edges = stop_names.join(
        stops_by_name.agg(F.min("node").alias("other")), "stop_name"
    )
    stop_codes = (
        stop_names.groupBy("node")
        .agg(F.sum("boards").alias("boards"))
        .join(connected_components(edges), "node", "left")
        .withColumn("place_code", coalesce("root", "node"))
    )
    places = stop_codes.groupBy("place_code").agg(
        count("*").alias("code_count"), F.sum("boards").alias("place_boards")
    )
    return stop_codes.join(places, "place_code").select(
        col("node").alias("stop_code"), *places.columns
    )


def _normalize_stop_name() -> Column:
    """Take the first line of the stop name, lowercase A-Z, and collapse and trim spaces."""
    first_line = substring_index("stop_name", "\n", 1)
    lowercased = translate(first_line, string.ascii_uppercase, string.ascii_lowercase)
    return trim(regexp_replace(lowercased, " +", " "))
