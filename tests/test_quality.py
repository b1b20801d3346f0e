"""Tests for the data quality jobs against hand-computed results."""

from __future__ import annotations

from ridelens.plans.quality import audits, equipment
from tests.networks import INBOUND, ROUTE_1_RENAMED, ROUTE_10, make_timestamp, values


def test_key_audit_distinguishes_null_from_orphaned_keys(spark, network):
    for route in (1, None, 98, 99, 99):
        network.event(route_key=route)
    audit_df = audits.key_integrity_audit(spark, network.save())
    actual = {row[:2]: row[2:] for row in values(audit_df, *audit_df.columns)}
    assert len(actual) == 18 and actual["stop_events", "route_key"] == (5, 1, 3, 2)
    assert actual["fare_events", "date_key"] == (0, 0, 0, 0)


def test_exclusion_audit_reports_first_matching_reason(spark, network):
    network.event(date_key=None, in_between=1)
    network.event(day="2025-12-31", event_direction_key=99)
    network.event(event_route_short_name="26S", event_direction_key=99)
    network.event(event_direction_key=99, in_between=1)
    network.event(in_between=None, scheduled_depart=None)
    network.event(scheduled_depart=None, actual_arrive=None)
    network.event(actual_depart=None)
    network.event()
    result_df = audits.otp_exclusion_audit(spark, network.save())
    reasons = "no_actual no_date no_direction no_schedule not_at_stop out_of_range used".split()
    expected = [
        *[("1", reason, 1, 14.3) for reason in reasons],
        ("26S", "unlisted_route", 1, 100.0),
    ]
    assert values(result_df, *result_df.columns) == expected


def test_fare_count_rule_gap_compares_three_counting_rules(spark, network):
    record = network.record()
    for event, count in ((None, 5), (None, 5), (1, 5), (2, 2), (3, -1)):
        network.fare(event, count, record)
    result_df = audits.fare_count_rule_gap(spark, network.save())
    assert values(result_df, *result_df.columns[3:]) == [(16, 11, 5, 31.3)]


def test_source_conflicts_compare_names_not_keys(spark, network):
    event = network.event(route_key=ROUTE_1_RENAMED, event_direction_key=INBOUND)
    network.event(route_key=99)
    network.event(route_key=99, event_route_short_name=None)
    record = network.record(network.item(), route_key=ROUTE_10, pattern_key=None)
    network.fare(event, 1, record)
    network.fare(event, 1, record)
    result_df = audits.route_source_conflicts(spark, network.save())
    assert values(result_df, *result_df.columns) == [
        ("event_direction", "Outbound", "Inbound", 1),
        ("event_route", None, "1", 1),
        ("fare_route", "1", "10", 2),
        ("work_direction", "Outbound", None, 1),
        ("work_route", "1", "10", 1),
    ]


def test_reconciliation_keeps_unmatched_rows_from_both_sides_and_matches_null_trips(
    spark, network
):
    network.event(boards=3)
    network.event(trip=None, boards=5)
    network.fare(None, 1)
    network.fare(999, 1)
    network.fare(network.event(trip="T2", boards=None), 4)
    result_df = equipment.daily_apc_fare_reconciliation(spark, network.save())
    assert values(result_df, *result_df.columns[2:]) == [
        (None, 5, 2, 3, "both"),
        ("T1", 3, None, 3, "apc_only"),
        ("T2", None, 4, -4, "fare_only"),
    ]


def test_silent_farebox_check_excludes_runs_with_any_fare_record(spark, network):
    network.event("23:50", boards=4)
    network.event("02:59", "2026-01-06", boards=6, in_between=1)
    network.event("03:00", "2026-01-06", boards=9)
    network.fare(network.event(trip="T2", boards=30), None, fare_type=None)
    result_df = equipment.silent_farebox_runs(spark, network.save())
    assert values(result_df, "trip", *result_df.columns[3:]) == [
        ("T1", 10, 2, make_timestamp("23:50"))
    ]


def test_unpaid_boardings_exclude_duplicates_spikes_and_device_failures(spark, network):
    network.fare(network.event("08:00", stop_code="resent", boards=9), 5)
    network.event("08:00", stop_code="resent", boards=5)
    network.fare(network.event("08:10", stop_code="spike", boards=255), 2)
    network.fare(network.event("08:20", stop_code="evasion", boards=4), 3)
    network.event(trip="silent farebox", stop_code="evasion", boards=30)
    network.fare(network.event(trip="stuck counter", stop_code="evasion", boards=0), 30)
    result_df = equipment.unpaid_boardings_by_stop(spark, network.save())
    assert values(result_df, *result_df.columns) == [
        ("evasion", 1, 4, 3, 25.0),
        ("resent", 1, 5, 5, 0.0),
    ]


def test_run_balance_computes_running_load_from_latest_records(spark, network):
    network.event("08:00", boards=50)
    network.event("08:00", boards=2, alights=None, passenger_load=2)
    network.event("08:10", boards=0, alights=5, passenger_load=1)
    network.event("08:20", boards=4, alights=-1, passenger_load=None)
    result_df = equipment.apc_run_balance(spark, network.save())
    assert values(result_df, *result_df.columns[3:]) == [(3, 1, 6, 4, 2, -3, 4)]


def test_apc_coverage_distinguishes_stuck_counter_from_empty_bus(spark, network):
    counts = {
        "empty": (0, 0),
        "close": (10, 9),
        "off": (10, 8),
        "gap": (1, None),
        "spike": (255, 255),
    }
    for trip, (boards, alights) in counts.items():
        network.event(trip=trip, boards=boards, alights=alights)
    network.fare(network.event(trip="stuck", boards=0, alights=0), 30)
    result_df = equipment.apc_coverage(spark, network.save())
    assert values(result_df, *result_df.columns) == [("2026-01", "1", 6, 4, 1, 2, 33.3)]


def test_clock_offset_requires_consistent_delay_across_all_arrivals(spark, network):
    runs = {
        "off": (-3500, -4500, -3600),
        "varied": (3600, 4501, 3600),
        "short": (3600, 3600),
    }
    for trip, delays in (runs | {"right": (0, 60, 120)}).items():
        for minute, late_s in enumerate(delays):
            network.event(f"08:0{minute}", trip=trip, late_s=late_s)
    result_df = equipment.clock_offset_runs(spark, network.save())
    assert values(result_df, "trip", *result_df.columns[3:]) == [("off", 3, -1, 900)]


def test_odometer_continuity_flags_gaps_over_one_mile_and_skips_invalid_readings(
    spark, network
):
    for hour, start in enumerate([100.0, 111.0, float("nan"), 122.5, 130.0], 10):
        network.record(
            network.item(), f"{hour}:00", odometer_start=start, odometer_end=start + 10
        )
    result_df = equipment.odometer_continuity(spark, network.save())
    assert values(result_df, *result_df.columns) == [
        (4, 2, 1, 1.5, "jump"),
        (5, 4, 1, -2.5, "rollback"),
    ]
