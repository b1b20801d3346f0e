"""Test column functions against expected values computed by hand or in plain Python."""

from __future__ import annotations

from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import explode, expr, lit, sequence

from ridelens import Rules, Scope
from ridelens.functions import adherence, clock, labels, numeric


def timestamp_literal(text):
    return expr(f"TIMESTAMP_NTZ '{text}'")


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


@pytest.mark.parametrize(
    ("start", "end", "minutes", "seconds"),
    [
        ("2026-01-05 08:00:59", "2026-01-05 08:01:00", 1, 1),
        ("2026-01-05 08:00:00", "2026-01-05 08:00:59.999", 0, 59),
        ("2026-01-05 08:00:00", "2026-01-05 07:58:59.5", -2, -61),
        ("2026-03-08 01:50:00", "2026-03-08 02:30:00", 40, 2400),
        ("2026-11-01 00:30:00", "2026-11-01 02:30:00", 120, 7200),
        ("1969-12-31 23:59:59.5", "1970-01-01 00:00:00.25", 1, 1),
    ],
)
def test_durations_count_wall_clock_boundaries(evaluate, start, end, minutes, seconds):
    bounds = timestamp_literal(start), timestamp_literal(end)
    assert evaluate(clock.minutes_between(*bounds)) == [minutes]
    assert evaluate(clock.seconds_between(*bounds)) == [seconds]


def test_time_functions_handle_dst_gap(evaluate):
    dst_gap_ts = timestamp_literal("2026-03-08 02:30:00.250")
    assert evaluate(
        clock.time_of_day(dst_gap_ts),
        clock.month_label(dst_gap_ts),
        clock.from_epoch_hours(clock.to_epoch_hours(dst_gap_ts)).cast("string"),
        clock.operating_day(dst_gap_ts, 3),
        clock.operating_day(timestamp_literal("2026-03-08 03:00:00"), 3),
    ) == [
        "02:30:00.25",
        "2026-03",
        "2026-03-08 02:00:00",
        date(2026, 3, 7),
        date(2026, 3, 8),
    ]


def test_percent_matches_decimal_rounding_for_all_small_fractions(spark):
    df = spark.range(-170, 171).toDF("part")
    df = df.withColumn("whole", explode(sequence(lit(-80), lit(160))))
    for part, whole, actual in df.withColumn(
        "p", numeric.percent("part", "whole")
    ).collect():
        expected = whole and (Decimal(100 * part) / whole).quantize(
            Decimal("0.1"), ROUND_HALF_UP
        )
        assert actual == (float(expected) if whole else None)


def test_truncated_mean_rounds_toward_zero(spark):
    means = numeric.truncated_mean("id"), numeric.truncated_mean("id", exact=True)
    assert tuple(spark.range(-2, 0).agg(*means).first()) == (-1, -1.5)
    assert tuple(spark.range(0).agg(*means).first()) == (None, None)


def test_service_days(evaluate):
    days = [
        labels.service_day(lit(day)) for day in ("Friday", "Saturday", "Sunday", "Mon")
    ]
    assert evaluate(*days) == ["Weekday", "Saturday", "Sunday", None]


@pytest.mark.parametrize(
    ("month", "expected"),
    [
        (2, [2026, 1, "Winter"]),
        (3, [2026, 2, "Spring"]),
        (8, [2026, 3, "Summer"]),
        (11, [2026, 4, "Fall"]),
        (12, [2027, 1, "Winter"]),
        (None, [2026, None, None]),
    ],
)
def test_seasons(evaluate, month, expected):
    month = lit(month).cast("int")
    year = labels.season_year(lit(2026), month)
    assert (
        evaluate(year, labels.season_number(month), labels.season_name(month))
        == expected
    )


def test_fare_categories(evaluate):
    actual = evaluate(
        *[labels.fare_category(lit(key)) for key in (13, 11, 9, 26, None)]
    )
    assert actual == ["reg", "bicycle", "non_rider", "other", None]


def test_on_time_window_bounds_are_inclusive(evaluate):
    actual = evaluate(
        *[adherence.adherence_status(lit(s)) for s in (-61, -60, 300, 301, None)]
    )
    assert actual == ["early", "on_time", "on_time", "late", None]


@pytest.mark.parametrize(
    "settings",
    [
        lambda: Scope(date(2026, 2, 1), date(2026, 1, 1)),
        lambda: Scope(routes=[10]),
        lambda: Scope(routes="10"),
        lambda: Rules(early_s=10, late_s=0),
        lambda: Rules(fare_categories={"adult": [1], "child": [1]}),
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises((TypeError, ValueError)):
        settings()
