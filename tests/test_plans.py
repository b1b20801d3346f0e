"""Tests for the physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import re

import pytest

from ridelens.catalog import JOBS
from ridelens.warehouse.publishing import STANDARD_REPORTS

# The graph jobs iterate before returning, so they have no single plan to inspect.
SINGLE_PLAN_JOBS = [
    name
    for name, job in JOBS.items()
    if job.__module__.startswith("ridelens.plans")
    and "connectivity" not in job.__module__
]
GROWING_TABLES = "stop_events|fare_events|work_items|completed_work|blocks"


@pytest.fixture(scope="module")
def plan_of(spark, sample):
    """Return a function that gets a job's physical plan.

    Automatic broadcast joins are disabled to simulate large fact tables.
    """
    no_auto_broadcast_session = spark.newSession()
    no_auto_broadcast_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    no_auto_broadcast_session.conf.set("spark.sql.maxMetadataStringLength", "10000")

    def get_physical_plan(name, session=no_auto_broadcast_session):
        return (
            JOBS[name](session, sample)._jdf.queryExecution().executedPlan().toString()
        )

    return get_physical_plan


@pytest.mark.parametrize("name", SINGLE_PLAN_JOBS)
def test_plan_has_no_quadratic_single_partition_or_python_operators(plan_of, name):
    plan = plan_of(name)
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition|Python|InPandas|InArrow", plan
    )
    for broadcast_scan in re.findall(
        r"BroadcastExchange.*?(FileScan[^\n]*)", plan, re.DOTALL
    ):
        assert not re.search(GROWING_TABLES, broadcast_scan)


@pytest.mark.parametrize(
    "name",
    [
        *[
            name
            for name, report in STANDARD_REPORTS.items()
            if report.reads[0] == "stop_events"
        ],
        "timepoint_retiming",
        "transfer_waits",
    ],
)
def test_events_are_shuffled_once(plan_of, name):
    assert plan_of(name).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "name", ["apc_run_balance", "crowding_episodes", "balanced_passenger_loads"]
)
def test_events_are_deduplicated_before_runs_are_sorted(plan_of, name):
    *downstream_stages, scan_stage = plan_of(name).split("Exchange hashpartitioning")
    assert len(downstream_stages) == 2 and "partial_max_by" in scan_stage


@pytest.mark.parametrize(
    ("name", "exchanges", "fact_scans"),
    [
        ("trip_apc_vs_fare", 6, 4),
        ("stop_apc_vs_fare", 6, 4),
        ("route_source_conflicts", 6, 3),
        ("match_events_to_work", 7, 2),
    ],
)
def test_fact_joins_are_not_repeated(plan_of, name, exchanges, fact_scans):
    plan = plan_of(name)
    assert plan.count("Exchange hashpartitioning") <= exchanges
    assert len(re.findall(rf"({GROWING_TABLES})\.parquet", plan)) <= fact_scans


@pytest.mark.parametrize(
    ("name", "key"),
    [("stop_fare_types", "completed_key"), ("revenue_hours", "work_item_key")],
)
def test_completed_work_scan_is_pruned_to_keys_in_scope(plan_of, name, key):
    (scan,) = [line for line in plan_of(name).splitlines() if "completed_work" in line]
    assert f"GreaterThanOrEqual({key}," in scan


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    (scan,) = [
        line for line in plan_of("trip_otp").splitlines() if "stop_events" in line
    ]
    filters, columns = re.search("PushedFilters: (.*), ReadSchema: (.*)", scan).groups()
    assert (
        "In(event_route_short_name" in filters and "IsNotNull(actual_depart)" in filters
    )
    assert "stop_name" not in columns and "boards" not in columns


def test_seasonal_profile_scans_events_twice(plan_of):
    assert plan_of("seasonal_route_profile").count("stop_events.parquet") == 2


@pytest.mark.parametrize("name", ["worst_trips", "ride_check_sample"])
def test_top_n_limit_is_applied_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit.*Partial", plan_of(name))


def test_lookups_over_the_size_limit_are_not_broadcast(plan_of, cramped_spark):
    assert "Broadcast" in plan_of("route_apc")
    assert "Broadcast" not in plan_of("route_apc", cramped_spark)
