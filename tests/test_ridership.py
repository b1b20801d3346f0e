"""Tests for the ridership analyses against hand-calculated results."""

from __future__ import annotations

from ridelens.plans.ridership import loads, productivity, stops, trends
from tests.networks import (
    DEADHEAD,
    INBOUND,
    ROUTE_1_RENAMED,
    ROUTE_10,
    make_timestamp,
    values,
)


def test_daily_boardings_counts_renamed_route_once_and_rounds_half_up(spark, network):
    for day in ("2025-12-31", "2026-01-05", "2026-01-06", "2026-01-07"):
        network.event(day=day)
    network.event(route_key=ROUTE_1_RENAMED)
    network.event(day="2026-01-08", in_between=1)
    network.fare(None, 5)
    network.fare(None, 50, fare_type=11)
    result_df = trends.daily_boardings(spark, network.save())
    assert values(result_df, *result_df.columns) == [
        (2026, "Winter", "Weekday", "1", 4, 5, 1, 1.3)
    ]


def test_year_over_year_uses_max_fare_counts_and_calendar_months(spark, network):
    record = network.record()
    for day, count in (
        ("2025-01-06", 4),
        ("2025-02-03", 7),
        ("2026-01-05", 2),
        ("2026-01-05", 5),
    ):
        network.fare(None, count, record, day=day)
    result_df = trends.ridership_year_over_year(spark, network.save()).drop(
        "route_short_name"
    )
    assert values(result_df, *result_df.columns) == [
        (2025, 1, 4, None, None, 4, 4),
        (2025, 2, 7, None, None, 11, 11),
        (2026, 1, 5, 4, 25.0, 5, 12),
    ]


def test_rolling_ridership_fills_date_gaps_and_uses_seven_day_window(spark, network):
    network.event(day="2026-01-01", boards=4, in_between=1)
    network.event(day="2026-01-08", boards=2)
    network.event(day="2026-01-09", boards=None)
    result_df = trends.rolling_ridership(spark, network.save())
    series = [row[2:] for row in values(result_df, *result_df.columns)]
    assert series == [
        (True, 4, 4, 4, 4.0),
        *[(False, 0, 4, 4, 4.0)] * 6,
        (True, 2, 2, 6, 3.0),
    ]


def test_cube_computes_subtotals_from_event_level_rows(spark, network):
    for load in (1, 2, 3):
        network.event(passenger_load=load)
    network.event(passenger_load=30, pattern_key=INBOUND)
    network.event(alights=None)
    cube_df = trends.ridership_cube(spark, network.save())
    rows = values(
        cube_df,
        "rolled_up",
        "direction",
        "total_boards",
        "observed_days",
        "median_load",
    )
    assert len(rows) == 24 and rows[-1] == (15, None, 4, 1, 2.5)
    assert rows[:2] == [(0, "Inbound", 1, 1, 30.0), (0, "Outbound", 3, 1, 2.0)]


def test_fare_mix_reports_route_and_network_shares(spark, network):
    for fare_type, count in ((1, 2), (13, 1), (26, 1), (9, 40)):
        network.fare(None, count, fare_type=fare_type)
    network.fare(None, 4, network.record(route_key=ROUTE_10))
    result_df = trends.fare_mix_by_season(spark, network.save()).drop(
        "season_year", "season"
    )
    assert values(result_df, *result_df.columns) == [
        ("1", "other", 1, 0.25, 0.125),
        ("1", "reg", 3, 0.75, 0.875),
        ("10", "reg", 4, 1.0, 0.875),
    ]


def test_accessibility_counts_lift_cycles_once_per_summary_level(spark, network):
    event = network.event(lift_cycles=2)
    for fare_type in (11, 11, 1):
        network.fare(event, 1, fare_type=fare_type)
    network.event(stop_code="002", lift_cycles=1)
    network.event(stop_code="003", lift_cycles=None)
    result_df = stops.accessibility_summary(spark, network.save())
    assert values(
        result_df, "summary_level", "stop_code", "bike_count", "wheelchair_count"
    ) == [
        ("route", None, 2, 3),
        ("route_stop", "001", 2, 2),
        ("route_stop", "002", 0, 1),
        ("stop", "001", 2, 2),
        ("stop", "002", 0, 1),
        ("year", None, 2, 3),
    ]


def test_all_stops_tied_for_highest_load_are_peak_points(spark, network):
    for stop, load in (("A", -2), ("A", 1), ("A", 13), ("B", 4), ("C", 3), ("C", None)):
        network.event(stop_code=stop, passenger_load=load)
    result_df = stops.stop_load_profile(spark, network.save())
    assert values(
        result_df, "stop_code", "mean_load", "median_load", "is_peak_point"
    ) == [
        ("A", 4.0, 1.0, True),
        ("B", 4.0, 4.0, True),
        ("C", 3.0, 3.0, False),
    ]


def test_tied_stops_have_same_rank_and_cumulative_share(spark, network):
    for stop, boards, alights in (("A", 4, -1), ("B", None, 4), ("C", 1, 1)):
        network.event(stop_code=stop, boards=boards, alights=alights)
    result_df = stops.stop_ranking(spark, network.save())
    ranks = values(result_df, "stop_code", "stop_rank", "cumulative_share")
    assert ranks == [("A", 1, 0.8), ("B", 1, 0.8), ("C", 3, 1.0)]


def test_frequent_pairs_include_pair_at_minimum_support(spark, network):
    event = network.event()
    for fare_type, count in ((1, 997), (1, -50), (2, 2), (3, 1), (11, 500)):
        network.fare(event, count, fare_type=fare_type)
    result_df = stops.frequent_stop_fare_pairs(spark, network.save())
    assert values(result_df, *result_df.columns) == [
        ("001", 1, 997, 1000),
        ("001", 2, 2, 1000),
    ]


def test_productivity_keeps_routes_unmatched_in_join(spark, network):
    network.fare(None, 6, network.record(network.item(), minutes=40))
    network.record(network.item(), minutes=-10, odometer_end=90.0)
    network.record(network.item(item_type_key=DEADHEAD))
    network.fare(None, 3, network.record(route_key=ROUTE_10))
    result_df = productivity.route_productivity(spark, network.save()).drop(
        "year", "month_number"
    )
    expected = [("1", 6, 0.5, 10.0, 12.0, 0.6), ("10", 3, 0.0, 0.0, None, None)]
    assert values(result_df, *result_df.columns) == expected


def test_passenger_miles_uses_inclusive_bounds_and_scales_for_uncounted_trips(
    spark, network
):
    network.record(network.item("08:00"))
    network.record(network.item("12:00"), odometer_end=130.0)
    network.record(network.item("08:00"), odometer_end=100.0)
    for event_time, load in (
        ("08:00", 8),
        ("08:10", None),
        ("08:30", -5),
        ("08:30:00.000001", 99),
    ):
        network.event(event_time, passenger_load=load)
    result_df = productivity.passenger_miles(spark, network.save())
    assert values(result_df, *result_df.columns) == [
        (2026, 1, "1", 2, 40.0, 1, 10.0, 160.0)
    ]


def test_service_is_split_into_hourly_buckets_with_exclusive_end(spark, network):
    network.record(network.item(), "08:45:30", minutes=75)
    network.record(network.item(), minutes=1441)
    network.event("08:50", boards=3)
    network.event("10:00", boards=2)
    result_df = productivity.hourly_service_supply(spark, network.save()).drop(
        "route_short_name"
    )
    assert values(result_df, *result_df.columns) == [
        (make_timestamp("08:00"), 15, 3, 12.0),
        (make_timestamp("09:00"), 60, 0, 0.0),
        (make_timestamp("10:00"), 0, 2, None),
    ]


def test_balancing_scales_both_totals_and_prevents_negative_loads(spark, network):
    network.event("08:00", boards=50)
    # Cleaning leaves 4 boardings and 7 alightings, so both totals are scaled to 6.
    # Cumulative boardings are 2, 2, 6, 6; cumulative alightings are 0, 4, 4, 6.
    for minute, (boards, alights) in enumerate([(1, 9), (255, 5), (3, None), (8, 2)]):
        network.event(f"08:0{minute}", boards=boards, alights=alights)
    network.event(trip="one visit")
    result_df = loads.balanced_passenger_loads(spark, network.save())
    assert values(result_df, "stop_event_key", *result_df.columns[-3:]) == [
        (2, 2, 0, 2),
        (3, 0, 2, 0),
        (4, 4, 0, 4),
        (5, 0, 4, 0),
        (6, None, None, None),
    ]
