"""Test estimates against brute-force results or error bounds, and predictions on held-out data."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from ridelens import Tables
from ridelens.catalog import JOBS_BY_CATEGORY
from ridelens.definitions import prepend_common_views
from ridelens.models import (
    delays,
    demand,
    faults,
    flows,
    sampling,
    seasonality,
    sketches,
)
from tests.comparing import assert_same_rows, run_sql
from tests.networks import OTHER_POINT, make_timestamp, values


def run_query(source_dir, query) -> pd.DataFrame:
    return run_sql(prepend_common_views(query), source_dir).to_pandas()


def collect_as_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.fixture(scope="module")
def large_sample(data_dir):
    return str(data_dir / "sf0.1")


@pytest.fixture(
    params=[("spark", "sample"), ("cramped_spark", "tangled")], ids=" on ".join
)
def setting(request):
    return tuple(map(request.getfixturevalue, request.param))


@pytest.mark.parametrize("job", JOBS_BY_CATEGORY["Estimates and models"])
def test_models_handle_empty_and_dirty_data(spark, network, tangled, job):
    empty_result = job(spark, network.save()).toArrow()
    dirty_result = job(spark, tangled).toArrow()
    assert empty_result.schema.types == dirty_result.schema.types
    assert empty_result.num_rows == (5 if job is delays.dwell_time_model else 0)
    for column in dirty_result.columns:
        assert (
            column.type != "double" or np.isfinite(column.drop_null().to_numpy()).all()
        )


def test_flows_match_full_matrix_iterative_proportional_fitting(setting):
    spark, source_dir = setting
    runs = run_query(
        source_dir,
        """SELECT route_key, list(stop_code ORDER BY place),
               list(greatest(boards, 0) ORDER BY place), list(greatest(alights, 0) ORDER BY place)
           FROM visits GROUP BY route_key, trip, operating_day""",
    )
    expected = Counter()
    for route, stops, boards, alights in runs.itertuples(index=False):
        od_matrix = np.triu(np.ones((len(stops), len(stops))), 1)
        for marginals in (boards, alights) * 20:
            row_sums = od_matrix.sum(axis=1)
            od_matrix = (
                od_matrix * (marginals / np.where(row_sums > 0, row_sums, 1))[:, None]
            ).T
        for i, j in zip(*od_matrix.nonzero()):
            expected[route, stops[i], stops[j]] += od_matrix[i, j]
    actual = flows.origin_destination_flows(spark, source_dir).collect()
    assert {row[:3]: row.riders for row in actual} == pytest.approx(
        expected, rel=1e-9, abs=0
    )


@pytest.mark.parametrize(
    ("session", "iterations"), [("spark", 30), ("cramped_spark", 2)]
)
def test_seasonal_factors_match_run_level_fit(request, sample, session, iterations):
    runs = run_query(
        sample,
        """SELECT route_key AS route, year(operating_day) AS year, month(operating_day) AS month,
               isodow(operating_day) AS weekday, sum(boards)::DOUBLE AS boardings
           FROM visits GROUP BY route_key, trip, operating_day
           HAVING count(*) = count(*) FILTER (boards >= 0)""",
    ).assign(fitted=1.0)
    dimensions = ["route", "year", "month", "weekday"]
    expected = {}
    for dimension in dimensions * iterations:
        for level, group in runs.groupby(dimension):
            fitted_total = group.fitted.sum()
            scale = group.boardings.sum() / fitted_total if fitted_total else 1.0
            runs.loc[group.index, "fitted"] *= scale
            key = (dimension, str(level), len(group))
            expected[key] = expected.get(key, 1.0) * scale
    spark = request.getfixturevalue(session)
    actual = seasonality.ridership_seasonal_factors(
        spark, sample, iterations=iterations
    ).collect()
    assert {(r.kind, r.member, r.run_count): r.factor for r in actual} == pytest.approx(
        expected
    )


def test_delay_percentiles_are_within_rank_error(spark, large_sample):
    grouped_deltas = run_query(
        large_sample,
        """SELECT event_route_short_name AS route, arrive_delta_s,
               unnest([strftime(actual_arrive, '%Y-%m'), 'all']) AS period
           FROM timed_events WHERE at_stop AND arrive_delta_s IS NOT NULL""",
    ).groupby(["route", "period"])["arrive_delta_s"]
    actual = sketches.approx_delay_percentiles(spark, large_sample).collect()
    assert len(actual) == grouped_deltas.ngroups
    for route, period, count, *estimates in actual:
        deltas = grouped_deltas.get_group((route, period))
        assert count == len(deltas) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (deltas < estimate).mean() - 0.001 <= quantile
            assert (deltas <= estimate).mean() + 0.001 >= quantile


def test_trip_day_estimates_are_within_tolerance(spark, large_sample, tmp_path):
    exact_counts = run_query(
        large_sample,
        """SELECT year, stop_code, count(*) AS events,
               count(DISTINCT (date_key, route_key, trip)) AS exact
           FROM timed_events JOIN days USING (date_key)
           WHERE at_stop AND COLUMNS(['year', 'stop_code', 'route_key', 'trip']) IS NOT NULL
           GROUP BY year, ROLLUP (stop_code)""",
    )
    estimates = collect_as_pandas(
        sketches.approx_observed_trip_days(spark, large_sample, str(tmp_path))
    )
    merged = estimates.merge(exact_counts, how="outer")
    assert (merged.event_count == merged.events).all()
    assert (
        (merged.trip_days - merged.exact).abs() <= np.maximum(2, 0.03 * merged.exact)
    ).all()


def test_sample_is_stratified_uniform_and_deterministic(spark, cramped_spark, sample):
    trips = run_query(
        sample,
        """SELECT work_item_key, count(*) OVER stratum AS members,
               row_number() OVER (stratum ORDER BY work_item_key) AS place
           FROM scheduled_trips WINDOW stratum AS (PARTITION BY route_short_name, service_day)""",
    )
    sampled_df = sampling.ride_check_sample(spark, sample)
    merged = collect_as_pandas(sampled_df).merge(trips, validate="1:1")
    assert len(merged) == (trips.place <= 10).sum()
    assert (merged.stratum_size == merged.members).all()
    assert merged.weight.sum() == pytest.approx(len(trips))
    assert abs(((merged.place - 0.5) / merged.members).mean() - 0.5) < 1 / np.sqrt(
        len(merged)
    )

    tables = Tables(cramped_spark, sample)
    repartitioned = tables.replacing(work_items=tables["work_items"].repartition(5))
    assert_same_rows(
        sampling.ride_check_sample(cramped_spark, repartitioned), sampled_df
    )
    assert (
        not sampling.ride_check_sample(spark, sample, seed=2)
        .subtract(sampled_df)
        .isEmpty()
    )


def test_confidence_intervals_match_clustered_standard_error(spark, large_sample):
    days_by_route = run_query(
        large_sample,
        """SELECT event_route_short_name AS route, count(*) AS arrivals,
               count(*) FILTER (arrive_delta_s BETWEEN -60 AND 300) AS on_time
           FROM timed_events WHERE at_stop AND arrive_delta_s + date_key IS NOT NULL
           GROUP BY route, date_key""",
    ).groupby("route")
    actual = sampling.otp_confidence_intervals(spark, large_sample).collect()
    assert len(actual) == days_by_route.ngroups
    for route, day_count, otp_rate, lower, upper in actual:
        days = days_by_route.get_group(route)
        std_error = (
            np.linalg.norm(days.on_time - otp_rate * days.arrivals)
            / days.arrivals.sum()
        )
        assert (day_count, otp_rate) == (
            len(days),
            days.on_time.sum() / days.arrivals.sum(),
        )
        assert 0 <= lower <= upper <= 1
        if day_count >= 50:
            normal_interval = (otp_rate - 1.96 * std_error, otp_rate + 1.96 * std_error)
            assert (lower, upper) == pytest.approx(normal_interval, abs=0.6 * std_error)


def test_runtime_prediction_outperforms_schedule_baseline(spark, large_sample):
    trips = collect_as_pandas(delays.runtime_prediction(spark, large_sample))
    holdout_sql = (
        "FROM revenue_trips WHERE plausible AND service_date >= DATE '2026-07-01'"
    )
    assert sorted(trips.completed_key) == sorted(
        run_query(large_sample, holdout_sql).completed_key
    )
    errors = trips[["predicted_min", "scheduled_min"]].sub(trips.actual_min, axis=0)
    model_error, baseline_error = errors.abs().clip(upper=10).mean()
    assert model_error < 0.85 * baseline_error and (trips.predicted_min > 0).all()


def test_runtime_prediction_falls_back_to_schedule_without_history(spark, network):
    network.record(network.item(minutes=30, day="2026-07-01"), minutes=44)
    assert values(
        delays.runtime_prediction(spark, network.save()), "predicted_min"
    ) == [30.0]


def test_late_runs_rank_above_on_time_runs(spark, sample):
    runs = collect_as_pandas(delays.late_arrival_prediction(spark, sample))
    expected = run_query(
        sample,
        """SELECT route_key, trip, operating_day,
               first(depart_delta_s ORDER BY place) AS start_delta_s,
               last(arrive_delta_s ORDER BY place) > 300 AS ended_late
           FROM visits WHERE operating_day >= DATE '2026-07-01' GROUP BY ALL
           HAVING count(*) > 1 AND start_delta_s IS NOT NULL AND ended_late IS NOT NULL""",
    )
    assert len(runs) == len(expected) == len(runs.merge(expected))
    probs = runs.late_probability.to_numpy()
    assert (probs[runs.ended_late, None] > probs[~runs.ended_late]).mean() > 0.8
    assert probs.mean() == pytest.approx(runs.ended_late.mean(), abs=0.08)


def test_late_arrival_prediction_handles_sentinel_dates(spark, network):
    for day in ("2026-06-01", "2026-07-06"):
        for trip, late_s in (("late", 900), ("punctual", 0)):
            network.event("08:00", day, late_s, trip=trip)
            network.event("08:30", day, late_s, trip=trip)
        network.event(
            "08:00",
            day,
            trip="undated",
            scheduled_depart=make_timestamp("00:00", "9999-12-31"),
        )
        network.event("08:30", day, trip="undated")
    predictions_df = delays.late_arrival_prediction(spark, network.save())
    probs, trips = zip(*values(predictions_df, "late_probability", "trip"))
    assert trips == ("undated", "punctual", "late") and 0 <= probs[0] and probs[-1] <= 1


def test_dwell_model_matches_least_squares(setting):
    spark, source_dir = setting
    stops = run_query(
        source_dir,
        """SELECT 1 AS intercept, boards, alights, lift_cycles,
               (SELECT coalesce(sum(fare_count), 0)::BIGINT FROM fare_events
                WHERE stop_event_key = event.stop_event_key AND fare_type_key = 11) AS bicycles,
               dwell_s
           FROM timed_events AS event JOIN pattern_points USING (pattern_point_key)
           WHERE at_stop AND is_time_point = 0 AND dwell_s BETWEEN 0 AND 600
               AND COLUMNS(['boards', 'alights', 'lift_cycles']) BETWEEN 0 AND 100""",
    )
    coefficients = np.linalg.lstsq(stops.drop(columns="dwell_s"), stops.dwell_s)[0]
    actual = collect_as_pandas(delays.dwell_time_model(spark, source_dir))
    assert dict(zip(actual.term, actual.seconds)) == pytest.approx(
        dict(zip(stops, coefficients))
    )
    assert set(actual.event_count) == {len(stops)}


def test_dwell_model_returns_null_coefficients_when_a_feature_is_constant(
    spark, network
):
    for n in range(9):
        counts = dict(boards=n, alights=n % 2, lift_cycles=n % 3)
        network.event(
            pattern_point_key=OTHER_POINT,
            actual_depart=make_timestamp(f"08:0{n}"),
            **counts,
        )
    coefficients_df = delays.dwell_time_model(spark, network.save())
    assert values(coefficients_df, "seconds", "event_count") == [(None, 9)] * 5


def test_forecast_outperforms_mean_per_trip_baseline(spark, large_sample):
    days = run_query(
        large_sample,
        """SELECT route_short_name, service_date, count(*) AS scheduled_trips,
               coalesce(any_value(fares), 0)::BIGINT AS riders
           FROM scheduled_trips LEFT JOIN (
               SELECT route_short_name, service_date, sum(fare_count) AS fares
               FROM routed_fares WHERE counts_riders GROUP BY ALL
           ) USING (route_short_name, service_date)
           GROUP BY ALL""",
    ).dropna()
    train = days[days.service_date < date(2026, 7, 1)]
    forecast = collect_as_pandas(demand.ridership_forecast(spark, large_sample))
    assert len(forecast) == len(forecast.merge(days)) == len(days) - len(train)
    baseline = (
        forecast.scheduled_trips * train.riders.sum() / train.scheduled_trips.sum()
    )
    mae = (forecast.forecast_riders - forecast.riders).abs().mean()
    assert mae < 0.65 * (baseline - forecast.riders).abs().mean()


def test_imputed_boardings_outperform_median_baseline(spark, sample):
    events = run_query(
        sample, "SELECT stop_event_key, boards FROM timed_events WHERE at_stop"
    )
    impute_mask = events.boards.isna() | (events.stop_event_key % 10 == 0)
    imputed = collect_as_pandas(demand.impute_missing_boards(spark, sample))
    assert sorted(imputed.stop_event_key) == sorted(events.stop_event_key[impute_mask])
    baseline_mae = (imputed.boards - events.boards[~impute_mask].median()).abs().mean()
    assert (
        imputed.boards - imputed.estimated_boards
    ).abs().mean() < 0.35 * baseline_mae
    assert (imputed.estimated_boards >= 0).all()


@pytest.mark.parametrize(
    ("job", "table", "held_out", "column", "change"),
    [
        (
            delays.runtime_prediction,
            "completed_work",
            "actual_start > '2026-07-03' AND actual_end > actual_start + INTERVAL 40 MINUTES",
            "actual_end",
            "INTERVAL 9 MINUTES",
        ),
        (
            delays.late_arrival_prediction,
            "stop_events",
            "scheduled_arrive > '2026-07-03'",
            "actual_arrive",
            "INTERVAL 9 MINUTES",
        ),
        (
            demand.ridership_forecast,
            "fare_events",
            "month >= '2026-07'",
            "fare_count",
            "9",
        ),
        (
            demand.impute_missing_boards,
            "stop_events",
            "stop_event_key % 10 = 0",
            "boards",
            "9",
        ),
    ],
)
def test_predictions_have_no_target_leakage(
    spark, sample, job, table, held_out, column, change
):
    tables = Tables(spark, sample)
    df = tables[table]
    if "date_key" in df.columns:
        months_df = tables["calendar"].selectExpr(
            "date_key", "left(service_date, 7) AS month"
        )
        df = df.join(months_df, "date_key", "left")
    df = df.withColumn(column, expr(f"if({held_out}, {column} + {change}, {column})"))
    before_df = job(spark, tables)
    after_df = job(spark, tables.replacing(**{table: df.drop("month")}))
    target_cols = ("actual_min", "ended_late", "riders", "boards")
    assert_same_rows(after_df.drop(*target_cols), before_df.drop(*target_cols))
    (target_col,) = set(target_cols) & set(before_df.columns)
    assert values(after_df, target_col) != values(before_df, target_col)


def test_clusters_are_compact_and_converged(spark, sample):
    hourly = run_query(
        sample,
        """SELECT stop_code, hour(actual_arrive) AS hour, boards
           FROM timed_events WHERE at_stop AND boards > 0""",
    ).pivot_table("boards", "stop_code", "hour", "sum", fill_value=0)
    hourly = hourly[hourly.sum(axis=1) >= 20]
    actual = (
        collect_as_pandas(demand.stop_demand_clusters(spark, sample))
        .set_index("stop_code")
        .sort_index()
    )
    assert (actual.total_boards == hourly.sum(axis=1)).all()
    assert (actual.peak_hour == hourly.idxmax(axis=1)).all()

    shares = hourly.div(actual.total_boards, axis=0)
    centroids = shares.groupby(actual.cluster).mean()
    distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (distances.argmin(axis=1) == actual.cluster).mean() > 0.98
    assert (
        distances.min(axis=1).sum() < 0.85 * ((shares - shares.mean()) ** 2).sum().sum()
    )


def test_detects_and_classifies_injected_equipment_faults(spark, network):
    # Fraction of the true boardings, alightings and fares that each faulty vehicle records.
    injected_faults = {
        "counter_silent": (0, 0, 1),
        "counter_unbalanced": (1, 0.4, 1),
        "counter_low": (0.5, 0.5, 1),
        "farebox_silent": (1, 1, 0),
        "farebox_low": (1, 1, 0.4),
    }
    rng = random.Random(8)
    for block, rates in enumerate([*injected_faults.values(), *[(1, 1, 1)] * 40]):
        network.item(trip=f"T{block}", block_key=block)
        for minute in range(10, 30):
            riders = rng.randint(5, 15)
            boards, alights, fares = (
                int(rate * (riders + rng.randint(-1, 1))) for rate in rates
            )
            event = network.event(
                f"08:{minute}", trip=f"T{block}", boards=boards, alights=alights
            )
            network.fare(event, fares)
    network.item(trip="uncounted", block_key=45)
    network.fare(network.event(trip="uncounted", boards=None, alights=None), 200)
    faults_df = faults.counter_fault_detection(spark, network.save())
    expected = [*injected_faults, *["normal"] * 40, "counter_absent"]
    assert values(faults_df, "block_key", "finding") == list(enumerate(expected))
    ranks, scores = zip(*values(faults_df, "fault_rank", "fault_score"))
    assert list(ranks) == list(range(1, 47)) and list(scores) == sorted(
        scores, reverse=True
    )


def test_fault_detection_deduplicates_visits_and_keeps_unmatched_runs(spark, network):
    network.item(block_key=1)
    network.fare(network.event(boards=3), 4)
    network.add(
        "record_vehicles", stop_event_key=network.event(boards=5), vehicle_key=77
    )
    other_work_key = network.record(network.item("20:00", block_key=2))
    network.fare(
        network.event(trip="not in the timetable", boards=7), 6, other_work_key
    )
    network.event(trip="without fares too", boards=9)
    faults_df = faults.counter_fault_detection(spark, network.save())
    assert values(
        faults_df, "block_key", "vehicle_key", "visit_count", "boards", "fares"
    ) == [
        (None, None, 1, 9, 0),
        (1, 77, 1, 5, 4),
        (2, None, 1, 7, 6),
    ]
