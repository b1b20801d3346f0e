"""Tests for the standard reports' business rules against small, hand-computed cases."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from ridelens import Rules, Scope
from ridelens.operators.combine import sum_by
from ridelens.plans.reports import fares, passengers, profiles, punctuality, service
from tests.comparing import assert_same_rows
from tests.networks import (
    ROUTE_1,
    ROUTE_1_RENAMED,
    ROUTE_26_CAPITAL,
    ROUTE_26_SHORT,
    values,
)


def test_load_statistics(spark, network):
    for load in (1, 2, 3, 11, None):
        network.event(passenger_load=load, boards=load)
    source = network.save()
    measures = (
        "avg_load",
        "median_load",
        "max_load",
        "max_boards",
        "observation_count",
    )
    assert values(passengers.route_apc(spark, source), *measures) == [
        (4, 2.5, 11, 11, 4)
    ]
    assert values(passengers.route_apc(spark, source, exact_mean=True), "avg_load") == [
        4.25
    ]


def test_events_between_stops_are_included_in_apc_but_not_otp(spark, network):
    for flag in (0, 1, None):
        network.event(in_between=flag)
    source = network.save()
    assert values(passengers.route_apc(spark, source), "observation_count") == [3]
    assert values(punctuality.trip_otp(spark, source), "observation_count") == [1]


def test_route_filter_uses_exact_string_match(spark, network):
    network.event(route_key=ROUTE_26_SHORT)
    network.event(route_key=ROUTE_26_CAPITAL)
    source = network.save()
    assert values(passengers.stop_apc(spark, source), "route_short_name") == ["26s"]
    assert values(passengers.stop_apc(spark, source, Scope()), "route_short_name") == [
        "26S",
        "26s",
    ]
    assert passengers.stop_apc(spark, source, Scope(routes=[])).isEmpty()


def test_months_are_aggregated_across_years_unless_by_year_is_set(spark, network):
    for day, count in (("2026-01-05", 3), ("2027-01-04", 4)):
        network.fare(network.event(day=day), count, day=day)
    source = network.save()
    assert values(
        fares.trip_apc_vs_fare(spark, source, Scope()), "total_fare_counts"
    ) == [7]
    by_year_df = fares.trip_apc_vs_fare(spark, source, Scope(by_year=True))
    assert values(by_year_df, "year", "total_fare_counts") == [(2026, 3), (2027, 4)]


def test_otp_counts_and_percentages(spark, network):
    for late_s in (-61, -60, 0, 300, 301):
        network.event(late_s=late_s)
    source = network.save()
    columns = (
        "early_arrivals",
        "on_time_arrivals",
        "late_departures",
        "pct_on_time_arrivals",
    )
    assert values(punctuality.service_day_otp(spark, source), *columns) == [
        (1, 3, 1, 60.0)
    ]
    strict_df = punctuality.service_day_otp(
        spark, source, rules=Rules(early_s=0, late_s=120)
    )
    assert values(strict_df, *columns) == [(2, 1, 2, 20.0)]


def test_reconciliation_keeps_exactly_the_trips_with_apc_counts(spark, network):
    for trip, boards, fare_count in (
        ("a", 10, 8),
        ("b", 0, 3),
        ("c", 5, None),
        ("d", None, 4),
    ):
        network.fare(network.event(trip=trip, boards=boards), fare_count)
    network.fare(network.event(trip=None, boards=5), 4)
    source = network.save()
    columns = ("trip", "apc_minus_fare", "fare_pct_of_apc")
    expected = [(None, 5, 0.0), ("a", 2, 80.0), ("b", -3, None), ("c", 5, 0.0)]
    assert values(fares.trip_apc_vs_fare(spark, source), *columns) == expected
    assert values(fares.stop_apc_vs_fare(spark, source), *columns) == [
        *expected,
        ("d", None, None),
    ]


def test_trends_use_max_fare_count_while_fare_reports_use_sum(spark, network):
    record = network.record()
    for count in (2, 5, 3):
        network.fare(network.event(), count, record)
    source = network.save()
    trend = values(
        fares.ridership_trends(spark, source), "year", "year_month", "total_fare_counts"
    )
    assert trend == [("2026", "2026-01", 5)]
    assert values(fares.trip_fare_types(spark, source), "total") == [10]


def test_trends_exclude_future_dates_by_default(spark, network):
    record = network.record()
    for days_ahead, count in ((0, 3), (2, 50)):
        date_key = network.add(
            "calendar", service_date=date.today() + timedelta(days_ahead)
        )
        network.fare(None, count, record)
        network.rows["fare_events"][-1]["date_key"] = date_key
    trend_df = fares.ridership_trends(spark, network.save())
    assert values(trend_df, "total_fare_counts") == [3]


def test_fare_total_includes_known_types_without_a_category(spark, network):
    for fare_type in (1, 11, 26, 99, None):
        network.fare(network.event(), 1, fare_type=fare_type)
    assert values(fares.stop_fare_types(spark, network.save()), "reg", "total") == [
        (1, 2)
    ]


def test_fares_use_booking_date_not_stop_event_date(spark, network):
    network.fare(network.event(day="2025-12-31"), 2, day="2026-01-01")
    source = network.save()
    assert values(fares.trip_fare_types(spark, source), "month_name", "total") == [
        ("January", 2)
    ]
    assert passengers.route_apc(spark, source).isEmpty()


@pytest.mark.parametrize(("once", "lifts"), [(False, 3), (True, 2)])
def test_lifts_are_counted_per_fare_record_unless_count_lifts_once_is_set(
    spark, network, once, lifts
):
    event = network.event(lift_cycles=1)
    for fare_type in (1, 2, 11):
        network.fare(event, 2, fare_type=fare_type)
    network.event(lift_cycles=1)
    report_df = fares.bike_wheelchair_counts(
        spark, network.save(), count_lifts_once=once
    )
    assert values(report_df, "bike_count", "wheelchair_count") == [(2, lifts)]


def test_stop_with_only_null_bike_count_is_excluded(spark, network):
    network.fare(network.event(lift_cycles=1), None, fare_type=11)
    assert fares.bike_wheelchair_counts(spark, network.save()).isEmpty()


def test_implausibly_short_runtimes_are_excluded(spark, network):
    for scheduled, actual in ((8, 5), (8, 6), (30, 15), (30, 16)):
        network.record(network.item(minutes=scheduled), minutes=actual)
    report_df = service.trip_runtime(spark, network.save())
    assert values(report_df, "avg_runtime_min", "observation_count") == [
        (6, 1),
        (16, 1),
    ]


def test_mean_delta_is_truncated_independently(spark, network):
    for actual in (28, 29):
        network.record(network.item(minutes=30), minutes=actual)
    report_df = service.trip_runtime(spark, network.save())
    assert values(report_df, "avg_runtime_min", "avg_delta_min") == [(28, -1)]
    assert values(report_df, "median_delta_min", "scheduled_end_time") == [
        (-1.5, "08:30:00")
    ]


def test_revenue_hours_and_miles_use_different_filters_and_direction_lookups(
    spark, network
):
    for minutes, odometer in ((90, 110.0), (-30, 100.0)):
        network.record(
            network.item(), minutes=minutes, odometer_end=odometer, pattern_key=None
        )
    source = network.save()
    hours_df = service.revenue_hours(spark, source)
    miles_df = service.revenue_miles(spark, source)
    assert values(hours_df, "direction", "revenue_hours") == [(None, 1.0)]
    assert values(miles_df, "direction", "revenue_miles", "trip_count") == [
        ("Outbound", 10.0, 1)
    ]


def test_renamed_route_duplicates_rows_and_doubles_seasonal_fares(spark, network):
    for route, count in ((ROUTE_1, 3), (ROUTE_1_RENAMED, 4)):
        network.fare(
            network.event(route_key=route), count, network.record(route_key=route)
        )
    source = network.save()
    monthly_df = profiles.monthly_route_profile(spark, source)
    assert values(monthly_df, "total_fare_counts") == [3, 3, 4, 4]
    seasonal_df = profiles.seasonal_route_profile(spark, source)
    assert (
        values(seasonal_df, "total_fare_counts", "fare_service_days")
        == [(6, 2)] * 2 + [(8, 2)] * 2
    )


def test_profiles_include_events_with_null_departure_time(spark, network):
    network.event(actual_depart=None)
    source = network.save()
    assert punctuality.service_day_otp(spark, source).isEmpty()
    columns = ("total_arrival_events", "total_departure_events", "pct_late_departures")
    assert values(profiles.seasonal_route_profile(spark, source), *columns) == [
        (1, 0, None)
    ]


def test_seasons_cover_thirteen_months(spark, network):
    for day in ("2025-11-30", "2025-12-01", "2026-03-01", "2026-12-31", "2027-01-01"):
        network.event(day=day)
    report_df = profiles.seasonal_route_profile(spark, network.save())
    seasons = [(2026, "Spring"), (2026, "Winter"), (2027, "Winter")]
    assert values(report_df, "season_year", "season") == seasons


def test_avg_daily_boardings_divides_fares_by_observed_days(spark, network):
    network.fare(network.event(day="2026-01-05"), 4, day="2026-01-05")
    network.fare(network.event(day="2026-01-06"), 6, day="2026-01-06")
    network.event(day="2026-01-07", passenger_load=None)
    report_df = profiles.seasonal_route_profile(spark, network.save())
    columns = ("avg_daily_boardings", "total_fare_counts", "fare_service_days")
    assert values(report_df, *columns) == [(3.3, 10, 2)]


@pytest.mark.parametrize(
    ("detail", "summary", "label_count", "measures"),
    [
        (
            passengers.trip_apc,
            passengers.route_apc,
            6,
            ["total_boards", "observation_count"],
        ),
        (fares.stop_fare_types, fares.trip_fare_types, 7, ["reg", "vet", "total"]),
    ],
)
def test_detailed_reports_roll_up(
    spark, sample, detail, summary, label_count, measures
):
    expected_df = summary(spark, sample)
    grain = expected_df.columns[:label_count]
    rollup_df = sum_by(detail(spark, sample).select(*grain, *measures), *grain)
    assert_same_rows(rollup_df, expected_df.select(*grain, *measures))


def test_otp_reports_cover_the_same_events(spark, sample):
    by_trip_df = punctuality.trip_otp(spark, sample).agg(F.sum("observation_count"))
    by_day_df = punctuality.service_day_otp(spark, sample).agg(
        F.sum("total_stop_events")
    )
    assert by_trip_df.first()[0] == by_day_df.first()[0] > 0


def test_stop_otp_groups_by_scheduled_time_across_dates(spark, network):
    network.event(late_s=-1)
    network.event(day="2026-01-12", late_s=-2)
    network.event("08:00:00.250", late_s=0.75, pattern_point_key=2)
    network.event(pattern_point_key=99)
    report_df = punctuality.stop_otp(spark, network.save())
    assert values(report_df, *report_df.columns[8:]) == [
        (0, "08:00:00.25", "08:00:00.25", 1, 1, 1, 1, 1),
        (1, "08:00:00", "08:00:00", -1, -1, -1, -1, 2),
    ]


@pytest.mark.parametrize(
    "preview", [service.revenue_hours_preview, service.revenue_miles_preview]
)
def test_previews_return_twenty_rows_sorted_by_month_name_with_nulls_first(
    spark, network, preview
):
    for month in range(1, 13):
        for pattern in (1, None):
            item = network.item(day=date(2026, month, 1), pattern_key=pattern)
            network.record(item, pattern_key=pattern)
    rows = [row[:3] for row in preview(spark, network.save()).collect()]
    assert len(rows) == 20 and rows[-1] == ("November", "1", "Outbound")
    assert rows[:2] == [("April", "1", None), ("April", "1", "Outbound")]
