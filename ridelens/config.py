"""Report filters (:class:`Scope`) and agency-specific business rules (:class:`Rules`)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date

# Short names of the fixed routes that the standard reports cover.
REPORTED_ROUTES = tuple(
    "1 2 3 10 20 25 26 26s 27 40 41 42 47 48 50 64 65 67 68 123 123s 170 225 240".split()
)

# Fare type keys that make up each reported fare category, in report column order.
FARE_CATEGORIES = {
    "cbc": (7,),
    "reg": (1, 13, 23, 24, 25),
    "trl": (2, 19),
    "red": (3, 15, 16),
    "snr": (4,),
    "spe": (17,),
    "psl": (6, 8, 18),
    "ytf": (10, 12),
    "trn": (5,),
    "wsu": (21,),
    "vet": (22,),
}

# Fare type keys that do not represent a rider, including the key used to count bicycles.
NON_RIDER_FARE_TYPES = (9, 11, 14, 20)
BICYCLE_FARE_TYPE = 11


@dataclass(frozen=True)
class Scope:
    """The inclusive service date range and routes to report on; ``None`` means no filter.

    Monthly reports group by month only, so a range longer than a year combines the same month
    across years. ``by_year`` separates them by adding a leading ``year`` column.
    """

    first_day: date | None = None
    last_day: date | None = None
    routes: Sequence[str] | None = None
    by_year: bool = False

    def __post_init__(self) -> None:
        if self.first_day and self.last_day and self.first_day > self.last_day:
            raise ValueError(
                f"first day {self.first_day} is after last day {self.last_day}"
            )
        if isinstance(self.routes, str) or not all(
            isinstance(r, str) for r in self.routes or ()
        ):
            raise TypeError(
                "routes must be a list of short names, such as ['10', '26s']"
            )

    @property
    def is_dated(self) -> bool:
        """Whether the scope has a date filter."""
        return bool(self.first_day or self.last_day)


@dataclass(frozen=True)
class Rules:
    """Agency-specific thresholds and code lists.

    Attributes:
        early_s, late_s: inclusive bounds of the on-time window, in seconds of schedule deviation.
        fare_categories: the fare type keys of each reported category.
        non_rider_fare_types: fare type keys excluded from ridership.
        bicycle_fare_type: the fare type key used to count bicycles.
        revenue_code: the work item type code of a revenue trip.
        min_runtime_min, min_runtime_share: a run time is valid only if it exceeds both this many
            minutes and this fraction of the scheduled run time.
        day_start_hour: the hour that separates operating days, when service is paused.
        max_count: boardings or alightings above this at one stop are treated as a counter fault.
    """

    early_s: int = -60
    late_s: int = 300
    fare_categories: Mapping[str, Sequence[int]] = field(
        default_factory=FARE_CATEGORIES.copy
    )
    non_rider_fare_types: Sequence[int] = NON_RIDER_FARE_TYPES
    bicycle_fare_type: int = BICYCLE_FARE_TYPE
    revenue_code: int = 2
    min_runtime_min: int = 5
    min_runtime_share: float = 0.5
    day_start_hour: int = 3
    max_count: int = 100

    def __post_init__(self) -> None:
        if self.early_s > self.late_s:
            raise ValueError("the on-time window ends before it starts")
        keys = [key for category in self.fare_categories.values() for key in category]
        if len(keys) != len(set(keys)):
            raise ValueError("a fare type belongs to more than one category")


DEFAULT_RULES = Rules()

ALL_SERVICE = Scope()
REPORT_YEAR = Scope(date(2026, 1, 1), date(2026, 12, 31), REPORTED_ROUTES)
# Starts a month early so that the year's first winter is complete.
REPORT_SEASONS = Scope(date(2025, 12, 1), date(2026, 12, 31), REPORTED_ROUTES)
# No end date, so the range runs through today.
TREND_YEARS = Scope(date(2023, 1, 1), None, REPORTED_ROUTES)
# As-of date for the report year's year-end reports.
YEAR_END_CLOSE = date(2027, 1, 15)

# Models train on service before this date and score service on or after it.
MODEL_CUTOFF = date(2026, 7, 1)
