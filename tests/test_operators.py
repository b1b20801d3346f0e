"""The general operators against brute force in plain Python, with and without oversized groups."""

from __future__ import annotations

import random
from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    isnull,
    lit,
    signum,
    spark_partition_id,
)

from ridelens.operators.graphs import connected_components, shortest_paths
from ridelens.operators.intervals import sum_within_intervals, with_covering_intervals
from ridelens.operators.ordered import OrderedGroups, running_last, running_sum
from ridelens.operators.pruning import build_range_filter, prune_by_keys
from ridelens.operators.skew import left_join_salting_nulls, salted_lookup_join
from ridelens.sizing import build_oversized_group_filter
from tests.networks import make_timestamp, values


@pytest.fixture(params=["spark", "cramped_spark"])
def frame(request):
    session = request.getfixturevalue(request.param)
    return lambda rows, column_names: session.createDataFrame(
        pa.table(list(map(list, zip(*rows))), names=column_names.split())
    )


@pytest.fixture
def timeline():
    """Generate nested, adjacent, duplicate and inverted intervals, and points at or near their bounds."""
    rng = random.Random(3)
    offsets = [timedelta(0), timedelta(microseconds=1), timedelta(days=900)]

    def random_timestamp():
        base_time = make_timestamp("08:00") + timedelta(minutes=rng.randrange(12))
        return base_time + rng.choice(offsets) if rng.random() < 0.95 else None

    intervals = [
        (rng.choice(["a", "a", "b", None]), random_timestamp(), random_timestamp(), n)
        for n in range(60)
    ]
    points = [
        (rng.choice(["a", "b", "c", None]), random_timestamp(), n) for n in range(200)
    ]

    def contains(interval, point):
        all_non_null = None not in (*interval, *point)
        return (
            all_non_null
            and interval[0] == point[0]
            and interval[1] <= point[1] <= interval[2]
        )

    return intervals, points, contains


def test_running_aggregates(frame):
    rng = random.Random(1)
    groups = ["hot", "hot", "hot", "cold", None]
    amounts = [None] * 12 + [1, -2, 7]
    rows = [(rng.choice(groups), n, rng.choice(amounts)) for n in range(120)]
    rows += [("tiny", 120, 5), ("tiny", 121, 6)]
    ordered = OrderedGroups(["key"], order=["n"])
    result_df = ordered.with_earlier(
        ordered.prepare(frame(rows, "key n value")),
        sum=running_sum("value"),
        last=running_last("value"),
    )
    expected = []
    for key, n, _ in rows:
        preceding = [
            value for k, _, value in rows[:n] if k == key and value is not None
        ]
        expected.append(
            (n, sum(preceding), preceding[-1]) if preceding else (n, None, None)
        )
    assert values(result_df, "n", "sum", "last") == expected


def test_filter_matches_only_oversized_groups(cramped_spark):
    df = cramped_spark.range(20).withColumn("key", greatest("id", lit(4)))
    assert build_oversized_group_filter(df, ["id"]) is None
    assert values(df.filter(build_oversized_group_filter(df, ["key"])), "id") == [
        0,
        1,
        2,
        3,
        4,
    ]
    many_groups_df = cramped_spark.range(10_000).withColumn("key", col("id") % 2000)
    assert (
        many_groups_df.filter(
            build_oversized_group_filter(many_groups_df, ["key"])
        ).count()
        == 10_000
    )


def test_single_oversized_group_is_split_across_partitions(cramped_spark):
    df = cramped_spark.range(4000).withColumn("key", signum(col("id") + 1))
    ordered = OrderedGroups(["key"], order=["id"])
    result_df = ordered.with_earlier(ordered.prepare(df), place=running_sum(lit(1)))
    partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
        F.count("place").alias("rows")
    )
    assert max(values(partition_counts_df, "rows")) < 2500


def test_sums_within_intervals(frame, timeline):
    intervals, points, contains = timeline
    weighted_df = frame(points, "key moment id").withColumn("n", col("id"))
    result_df = sum_within_intervals(
        frame(intervals, "key start end id"), weighted_df, ["key"], ["n"]
    )
    expected = {
        interval[3]: sum(p[2] for p in points if contains(interval, p))
        for interval in intervals
    }
    assert dict.fromkeys(expected, 0) | dict(values(result_df, "id", "n")) == expected


def test_covering_intervals(frame, timeline):
    intervals, points, contains = timeline
    result_df = with_covering_intervals(
        frame(points, "key moment id"), frame(intervals, "key start end n"), ["key"]
    )
    expected = []
    for point in points:
        covering = sorted(
            (interval[1], interval[3])
            for interval in intervals
            if contains(interval, point)
        )
        expected.append(
            (point[2], len(covering), covering[-1][1] if covering else None)
        )
    assert (
        values(result_df.select("*", "latest.n"), "id", "covering_count", "n")
        == expected
    )


def test_deeply_nested_intervals_do_not_cause_join_explosion(spark):
    count = 20_000
    noon = "TIMESTAMP_NTZ '2026-01-05 12:00:00'"
    offsets_df = spark.range(count).selectExpr(
        "'a' AS key", "id", "INTERVAL 1 SECOND * id AS radius"
    )
    intervals_df = offsets_df.selectExpr(
        "key", f"{noon} - radius AS start", f"{noon} + radius AS end", "id"
    )
    points_df = offsets_df.selectExpr("key", f"{noon} + radius AS moment", "id")
    result_df = with_covering_intervals(points_df, intervals_df, ["key"])
    assert (
        result_df.filter(f"latest.id = id AND covering_count = {count} - id").count()
        == count
    )


def test_shortest_paths_break_ties_by_hop_count(frame):
    rng = random.Random(5)
    edges = [(n, n + 1, 1) for n in range(8)] + [(0, 2, 2), (20, 0, 0)]
    edges += [
        (rng.randrange(14), rng.randrange(14), rng.randrange(9)) for _ in range(14)
    ]
    min_costs = {(origin, origin): (0, 0) for origin in (0, 5, 99)}
    for _ in edges:
        for (origin, node), (distance, hops) in list(min_costs.items()):
            for _, next_node, length in (edge for edge in edges if edge[0] == node):
                cost = (distance + length, hops + 1)
                min_costs[origin, next_node] = min(
                    min_costs.get((origin, next_node), cost), cost
                )
    origins_df = frame([(0,), (5,), (99,)], "origin")
    result_df = shortest_paths(frame(edges, "node next_node length"), origins_df)
    assert values(result_df, *result_df.columns) == sorted(
        (*pair, *cost) for pair, cost in min_costs.items()
    )


def test_salted_lookup_distributes_hot_key_and_matches_unsalted_join(cramped_spark):
    df = cramped_spark.range(6000).selectExpr(
        "id", "nullif(greatest(id, 4000), 5999) AS key"
    )
    lookup_df = cramped_spark.range(4000, 5000).selectExpr("id AS key", "-id AS value")
    result_df = salted_lookup_join(df, lookup_df, "key", spread_by="id")
    assert values(result_df, "id", "value") == values(
        df.join(lookup_df, "key", "left"), "id", "value"
    )
    partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
        F.count("value").alias("rows")
    )
    assert max(values(partition_counts_df, "rows")) < 2500


def test_null_join_keys_are_salted_and_remain_unmatched(cramped_spark):
    df = cramped_spark.range(4000).selectExpr("id", "if(id < 10, id, NULL) AS key")
    result_df = left_join_salting_nulls(df, df.selectExpr("key", "id AS value"), "key")
    assert values(result_df, "value") == [None] * 3990 + list(range(10))
    partition_counts_df = result_df.groupBy(spark_partition_id()).agg(
        count_if(isnull("value")).alias("rows")
    )
    assert max(values(partition_counts_df, "rows")) < 1000


def test_connected_components_handle_long_chains_and_star_graphs(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *[(n, 700) for n in range(500, 900)], (1000, 1000)]
    table = pa.table(list(map(list, zip(*edges))), names=["node", "other"])
    actual = values(connected_components(spark.createDataFrame(table)), "node", "root")
    assert actual == [(n, 0) for n in range(1, 200)] + [
        (n, 500) for n in range(501, 900)
    ]


def test_pruning_keeps_all_requested_keys_and_skips_most_others(
    cramped_spark, tmp_path
):
    cramped_spark.range(-50_000, 50_000).write.parquet(str(tmp_path / "keys"))
    df = cramped_spark.read.parquet(str(tmp_path / "keys"))
    requested_keys = [-50_000, *range(100, 5_000, 70), 49_999]
    keys_df = cramped_spark.createDataFrame(
        pa.table({"id": [*requested_keys, None, 10**15]})
    )
    retained_keys = values(prune_by_keys(df, "id", keys_df), "id")
    assert set(requested_keys) <= set(retained_keys) and len(retained_keys) < 5_000
    assert prune_by_keys(df, "id", keys_df.filter("id IS NULL")).isEmpty()


@pytest.mark.parametrize(
    ("stretches", "ranges"),
    [
        ([(1, 1), (3, 3), (4, 4)], {(1, 1), (3, 4)}),
        ([(0, 999), (1_002, 1_999), (9_000, 9_001)], {(0, 1_999), (9_000, 9_001)}),
        ([(5, 6), (0, 50), (10, 20), (60, 60)], {(0, 50), (60, 60)}),
    ],
)
def test_range_filter_merges_overlapping_and_nearby_ranges(stretches, ranges):
    assert build_range_filter(stretches, lambda low, high: {(low, high)}) == ranges


def test_range_filter_caps_range_count_and_covers_all_inputs():
    keys = random.Random(1).sample(range(-(10**12), 10**12), 500)
    ranges = build_range_filter(
        [(key, key + 9) for key in keys], lambda low, high: {(low, high)}
    )
    assert len(ranges) == 32
    assert all(any(low <= key <= high - 9 for low, high in ranges) for key in keys)
