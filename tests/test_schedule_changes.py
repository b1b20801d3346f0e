"""Tests for schedule change detection and effects, using synthetic routes with known results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from ridelens.models.schedule_changes import schedule_change_effects
from tests.networks import make_timestamp, values

START = date(2026, 2, 2)
CHANGE = date(2026, 3, 2)
END = date(2026, 3, 29)
DAY = timedelta(1)


def add_route_version(
    network, route, first, last, riders=10, late_s=0, starts=(480,), minutes=30, every=1
):
    """Add a route version that runs daily by default. Ridership doubles from CHANGE onward."""
    route_key = len(network.rows["route_versions"]) + 1
    network.add(
        "route_versions",
        route_key=route_key,
        route_short_name=route,
        valid_from=first,
        valid_to=last,
    )
    for start_minute in starts:
        trip_fields = dict(route_key=route_key, trip=f"{start_minute}-{route_key}")
        schedule_fields = dict(start_minute=start_minute, scheduled_min=minutes)
        network.add(
            "timetable_trips", service_day="Weekday", **trip_fields, **schedule_fields
        )
        for day in (first + n * DAY for n in range(0, (last - first).days + 1, every)):
            arrival = make_timestamp("00:00", day) + timedelta(minutes=start_minute)
            count = riders * (2 if day >= CHANGE else 1)
            network.add(
                "regional_stop_events",
                stop_event_key=len(network.rows["regional_stop_events"]),
                scheduled_arrive=arrival,
                actual_arrive=arrival + timedelta(seconds=late_s),
                fares=[
                    dict(fare_type_key=1, fare_count=count),
                    dict(fare_type_key=11, fare_count=9),
                ],
                **trip_fields,
            )


def rekey_route(network, route, on=CHANGE, **overrides):
    add_route_version(network, route, START, on - DAY)
    add_route_version(network, route, on, END, **overrides)


def test_new_keys_renamed_trips_and_sparse_days_are_not_schedule_changes(
    spark, network
):
    rekey_route(network, "A")
    rekey_route(network, "B", every=9, starts=(480, 480), minutes=None)
    assert schedule_change_effects(spark, network.save()).collect() == []


def test_separates_injected_effect_from_network_trend(spark, network):
    add_route_version(network, "A", START, CHANGE - DAY, riders=20, late_s=400)
    add_route_version(
        network, "A", CHANGE, END, riders=15, starts=(480, 600), minutes=35
    )
    events = network.rows["regional_stop_events"]
    events[-1]["fares"] = []
    events.append(events[-2] | {"stop_event_key": 10**6, "fares": None})
    rekey_route(network, "B", every=5)
    add_route_version(network, "C", START, END, riders=3)
    (effect,) = schedule_change_effects(spark, network.save()).collect()
    assert (effect.route_short_name, effect.change_date, effect.reason) == (
        "A",
        CHANGE,
        None,
    )
    assert (effect.trips_added, effect.trips_retimed, effect.control_routes) == (
        1,
        1,
        2,
    )
    assert (effect.riders_per_run_effect, effect.ridership_effect) == pytest.approx(
        (-0.25, 0.5)
    )
    assert (effect.on_time_effect, effect.ridership_error) == pytest.approx((1.0, 0.0))


def test_route_changed_one_day_later_is_excluded_from_controls(spark, network):
    rekey_route(network, "A", minutes=40)
    rekey_route(network, "B", on=CHANGE + DAY, starts=(490,))
    result_df = schedule_change_effects(spark, network.save())
    assert values(
        result_df, "change_date", "control_routes", "ridership_effect", "reason"
    ) == [
        (day, 0, None, "no unchanged route with enough runs")
        for day in (CHANGE, CHANGE + DAY)
    ]


def test_comparison_window_ends_at_next_change_on_same_route(spark, network):
    add_route_version(network, "A", START, CHANGE - DAY)
    add_route_version(network, "A", CHANGE, CHANGE + DAY, minutes=40)
    add_route_version(network, "A", CHANGE + 2 * DAY, END)
    add_route_version(network, "B", START, END)
    result_df = schedule_change_effects(spark, network.save())
    assert values(result_df, "first_day", "last_day", "reason") == [
        (START, CHANGE + DAY, "too few recorded runs"),
        (CHANGE, END, "too few recorded runs"),
    ]


def test_every_change_in_sample_data_has_effect_or_reason(spark, data_dir):
    changes = schedule_change_effects(spark, str(data_dir / "sf0.1")).collect()
    assert all(
        (change.reason is None) == (change.ridership_effect is not None)
        for change in changes
    )
    service_increases = [
        c
        for c in changes
        if not c.reason and c.weekly_trips_after > c.weekly_trips_before
    ]
    assert service_increases and all(
        change.ridership_effect > 0 for change in service_increases
    )
