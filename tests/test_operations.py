"""Tests for the operations and network analyses against hand-computed results."""

from __future__ import annotations

from datetime import timedelta

import pytest

from ridelens.plans.network import connectivity, sequences, transfers
from ridelens.plans.operations import crowding, fleet, reliability, running_times
from tests.networks import (
    DEADHEAD,
    OTHER_POINT,
    ROUTE_1_RENAMED,
    ROUTE_10,
    make_timestamp,
    values,
)


def test_timepoint_otp_per_departure_and_per_rider(spark, network):
    for late_s, boards in ((-61, -4), (-60, 1), (300, None), (301, 7)):
        network.event("08:58", late_s=late_s, boards=boards)
    network.event(pattern_point_key=OTHER_POINT)
    result_df = reliability.timepoint_otp_by_hour(spark, network.save())
    assert values(result_df, *result_df.columns[3:]) == [(8, 1, 2, 1, 50.0, 12.5)]


def test_worst_trips_require_twenty_arrivals_and_break_ties_by_count_then_name(
    spark, network
):
    trips = {"few": (19, 19), "never": (20, 0), "big": (40, 20), "top": (20, 11)}
    for trip, (arrival_count, late_count) in (
        trips | dict.fromkeys("bZca", (20, 10))
    ).items():
        for n in range(arrival_count):
            network.event(trip=trip, late_s=301 if n < late_count else 300)
    actual = values(reliability.worst_trips(spark, network.save()), "trip_rank", "trip")
    assert actual == list(enumerate(["top", "big", "Z", "a", "b"], 1))


def test_retiming_breaks_ties_by_smallest_then_earliest_shift(spark, network):
    for late_s in (-120, -120, 360, 360, 5000):
        network.event(late_s=late_s)
    for _ in range(4):
        network.event(trip="too few")
    result_df = reliability.timepoint_retiming(spark, network.save())
    assert values(result_df, *result_df.columns[3:]) == [(5, -1, 0, 2)]


def test_headways_handle_overtaking_and_ignore_duplicate_events(spark, network):
    network.event("08:10", trip="B", late_s=9000)
    for trip, time_of_day, late_s in (
        ("A", "08:00", 840),
        ("B", "08:10", 0),
        ("C", "08:20", -60),
    ):
        network.event(time_of_day, trip=trip, late_s=late_s)
    result_df = reliability.headway_regularity(spark, network.save())
    expected_wait = pytest.approx((240**2 + 300**2) / (2 * 540))
    assert values(result_df, *result_df.columns[2:]) == [(2, 1, 300.0, expected_wait)]


def test_runtime_quantiles_are_interpolated_over_valid_records(spark, network):
    for minutes in (15, 16, 30, 50):
        network.record(network.item(), minutes=minutes)
    result_df = running_times.runtime_by_service_day(spark, network.save())
    assert values(result_df, *result_df.columns[4:]) == [
        (8, 30.0, 32.0, 30.0, pytest.approx(44.0), 3)
    ]


def test_segments_do_not_span_a_stop_with_null_timestamps(spark, network):
    for trip, late_s in (("T1", 0), ("T2", 100)):
        network.event("08:59", trip=trip, stop_code="A")
        network.event("09:01", trip=trip, stop_code="B", late_s=late_s)
    network.event("09:05", stop_code="C", actual_arrive=None, actual_depart=None)
    network.event("09:09", stop_code="D")
    result_df = running_times.segment_travel_times(spark, network.save())
    assert values(result_df, *result_df.columns) == [
        ("A", "B", 8, 2, 170.0, 170.0, pytest.approx(210.0))
    ]


def test_dwell_is_classified_by_slowest_activity(spark, network):
    def add_dwell_event(seconds, bicycles=(), **counts):
        event = network.event(
            actual_depart=make_timestamp("08:00") + timedelta(seconds=seconds), **counts
        )
        for count in bicycles:
            network.fare(event, count, fare_type=11)

    add_dwell_event(90, [1], lift_cycles=1)
    add_dwell_event(40, [1, 1, -2])
    add_dwell_event(20, [0])
    add_dwell_event(0, boards=0, alights=None)
    add_dwell_event(-1)
    result_df = running_times.stop_dwell_times(spark, network.save())
    dwell = values(result_df, "activity", "event_count", "median_dwell_s")
    assert dwell == [
        ("bicycle", 1, 40.0),
        ("lift", 1, 90.0),
        ("none", 1, 0.0),
        ("riders", 1, 20.0),
    ]


def test_low_or_null_load_ends_crowding_episode(spark, network):
    network.event("08:02", passenger_load=99)
    for minute, load in enumerate([35, 40, 34, 36, None, 50]):
        network.event(f"08:0{minute}", stop_code=str(minute), passenger_load=load)
    result_df = crowding.crowding_episodes(spark, network.save())
    expected = [("0", "1", 2, 40), ("3", "3", 1, 36), ("5", "5", 1, 50)]
    assert values(result_df, *result_df.columns[5:]) == expected


def test_service_delivery_counts_trip_with_multiple_records_once(spark, network):
    split_item = network.item()
    network.record(split_item)
    network.record(split_item)
    network.item(minutes=20)
    network.item(minutes=-5)
    result_df = fleet.service_delivery(spark, network.save())
    assert values(result_df, *result_df.columns[3:]) == [(3, 2, 1, 50, 20, 33.3)]


def test_service_span_deduplicates_departures_by_minute(spark, network):
    for start_time in ("06:00", "06:00:30", "06:10", "06:40"):
        network.item(start_time)
    network.item("23:00", item_type_key=DEADHEAD)
    result_df = fleet.service_span(spark, network.save())
    assert values(result_df, *result_df.columns[3:]) == [
        (3, make_timestamp("06:00"), make_timestamp("06:40"), 20.0, 30)
    ]


def test_peak_vehicles_count_distinct_blocks_with_exclusive_end_time(spark, network):
    for block, start_time in (
        (1, "08:00"),
        (1, "08:10"),
        (2, "08:40"),
        (3, "09:09:59.5"),
        (1, "09:10"),
    ):
        network.record(network.item(block_key=block), start_time)
    network.record(network.item(block_key=4), "09:20", minutes=0)
    result_df = fleet.peak_vehicles(spark, network.save())
    assert values(result_df, *result_df.columns[1:]) == [
        (2, make_timestamp("09:09:59.5"), 3)
    ]


def test_deadhead_share_validates_times_and_odometers_independently(spark, network):
    network.record(network.item(), minutes=-3, odometer_end=130.0)
    network.record(network.item(), minutes=25, odometer_end=float("inf"))
    network.record(network.item(item_type_key=DEADHEAD), minutes=5)
    network.add("blocks")
    result_df = fleet.block_deadhead_share(spark, network.save())
    assert values(result_df, *result_df.columns) == [
        (1, 25, 5, 30.0, 10.0, 0.25),
        (2, 0, 0, 0.0, 0.0, None),
    ]


def test_layovers_merge_split_records_and_skip_deadheads(spark, network):
    first, second, missed = (
        network.item(start_time) for start_time in ("08:00", "08:40", "09:05")
    )
    network.item("08:32", minutes=3, item_type_key=DEADHEAD)
    network.record(first, "08:00", minutes=10)
    network.record(first, "08:15")
    network.record(second, "08:44")
    result_df = fleet.block_layovers(spark, network.save())
    assert values(result_df, *result_df.columns) == [
        (second, first, 600, -60),
        (missed, second, -300, None),
    ]


def test_delay_chain_ends_when_previous_trip_finishes_by_next_scheduled_start(
    spark, network
):
    starts = {
        "08:00": "08:10",
        "08:30": "08:40",
        "09:00": "09:05:01",
        "09:35:01": "09:50",
    }
    for scheduled, actual in (starts | {"10:10": "10:15"}).items():
        network.record(network.item(scheduled), actual)
    result_df = fleet.knock_on_delay_chains(spark, network.save())
    assert values(result_df, *result_df.columns) == [(2, 600, 1, 1), (3, 301, 1, 2)]


def test_event_matches_work_record_with_latest_start(spark, network):
    item = network.item()
    for time_of_day in ("08:10", "08:10", "08:00"):
        network.record(item, time_of_day)
    for time_of_day in ("08:00", "08:30", "08:40:00.000001"):
        network.event(time_of_day)
    network.event("08:20", trip=None)
    result_df = fleet.match_events_to_work(spark, network.save()).drop("work_item_key")
    assert values(result_df, *result_df.columns) == [
        (1, 3, 1),
        (2, 2, 3),
        (3, None, 0),
        (4, None, 0),
    ]


def test_transfer_requires_different_route_and_wait_of_one_to_sixty_minutes(
    spark, network
):
    network.event("08:00")
    network.event("12:00")
    network.event("08:01", route_key=ROUTE_1_RENAMED, alights=0)
    for time_of_day in ("08:00:59", "08:01:00.9", "08:01", "13:00:01"):
        network.event(time_of_day, route_key=ROUTE_10, alights=0)
    result_df = transfers.transfer_waits(spark, network.save()).drop(
        "stop_code", "from_route"
    )
    assert values(result_df, *result_df.columns) == [
        (1, "10", 5, 60),
        (2, None, None, None),
    ]


def test_hub_travel_times_traverse_long_paths_and_prefer_fewer_links(spark, network):
    for stop in range(41):
        network.event(f"08:{stop:02}", stop_code=f"{stop:02}")
    for time_of_day, stop in (("09:00", "00"), ("09:02", "02")):
        network.event(time_of_day, trip="express", stop_code=stop)
    network.event(trip="island", stop_code="99")
    actual = values(
        connectivity.hub_travel_times(spark, network.save()), "ride_s", "link_count"
    )
    assert actual == [
        (None, None),
        (0, 0),
        (60, 1),
        *[(60 * n, n - 1) for n in range(2, 41)],
    ]


def test_transfer_counts_with_hundreds_of_routes_on_one_hub(spark, network):
    stops_by_route = {f"h{n}": ["hub"] for n in range(300)}
    stops_by_route |= {
        "h0": ["hub", "a", "b"],
        "feeder": ["a", "b", "c"],
        "far": ["c"],
        "": ["island"],
    }
    for name, stops in stops_by_route.items():
        route = network.add("routes", route_short_name=name)
        for stop in stops:
            network.event(route_key=route, stop_code=stop)
    matrix_df = connectivity.route_transfer_counts(spark, network.save())
    actual = {row[:2]: row[2:] for row in values(matrix_df, *matrix_df.columns)}
    assert len(actual) == 303 * 302 and all(
        actual[b, a] == actual[a, b] for a, b in actual
    )
    pairs = ("h1", "h2"), ("h0", "feeder"), ("h7", "far"), ("h0", "")
    assert [actual[pair] for pair in pairs] == [(1, 1), (2, 1), (0, 3), (0, None)]


def test_stops_are_grouped_transitively_by_shared_name(spark, network):
    names = [
        ("3", "Elm St"),
        ("2", " ELM  st\nclosed"),
        ("2", "Oak"),
        ("1", "oak"),
        ("4", "Élm St"),
    ]
    for code, name in [*names, ("5", " "), ("6", "")]:
        network.event(stop_code=code, stop_name=name)
    result_df = connectivity.stop_identity_groups(spark, network.save())
    expected = [(code, "1", 3, 4) for code in "123"] + [
        (code, code, 1, 1) for code in "456"
    ]
    assert values(result_df, *result_df.columns) == expected


def test_pattern_includes_points_visited_by_majority_of_runs(spark, network):
    runs = {
        "A": {7: 0, 5: 2, 6: 9},
        "B": {7: 0, 5: 4, 6: 9},
        "C": {7: 0, 5: 6},
        "D": {5: 8},
    }
    for trip, points in runs.items():
        for point, minute in points.items():
            code = None if trip == "D" else f"{point}{trip}"
            network.event(
                f"08:0{minute}", trip=trip, pattern_point_key=point, stop_code=code
            )
    result_df = sequences.pattern_stop_sequences(spark, network.save())
    assert values(result_df, *result_df.columns[1:]) == [
        (5, 2, "5C", 180.0, 4, 0),
        (7, 1, "7C", 0.0, 4, 1),
    ]
