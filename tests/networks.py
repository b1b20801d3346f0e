"""Small bus networks for tests. All routes, stops and readings are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from ridelens.sources.schemas import ALL_SCHEMAS, PRIMARY_KEYS, SCHEMAS

MONDAY = "2026-01-05"
ROUTE_1, ROUTE_1_RENAMED, ROUTE_10, ROUTE_26_SHORT, ROUTE_26_CAPITAL, ROUTE_UNLISTED = (
    range(1, 7)
)
OUTBOUND, INBOUND = 1, 2
REVENUE, DEADHEAD = 1, 2
TIME_POINT, OTHER_POINT = 1, 2


def date_key(day: str | date) -> int:
    """Return a surrogate key that decreases as dates increase, to catch reliance on key order."""
    return 10_000_000_000 - date.fromisoformat(str(day)).toordinal()


def make_timestamp(time_str: str, day: str | date = MONDAY) -> datetime:
    return datetime.fromisoformat(f"{day} {time_str}")


def values(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as tuples (scalars for a single column), sorted with nulls first."""
    rows = df.select(*columns).orderBy(*columns).toArrow().to_pylist()
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]] for row in rows
    ]


def write_table(name: str, rows: list[dict], path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(ALL_SCHEMAS[name])), path)


class Network:
    """Test data builder for all tables, with valid lookup tables and defaults for fact columns."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self.rows: dict[str, list[dict]] = {name: [] for name in ALL_SCHEMAS}
        for offset in range(800):
            day = date(2025, 1, 1) + timedelta(offset)
            calendar_row = (
                date_key(day),
                day,
                day.year,
                day.month,
                f"{day:%B}",
                f"{day:%A}",
            )
            self.rows["calendar"].append(
                dict(zip(SCHEMAS["calendar"].names, calendar_row))
            )
        route_codes = ["1", "1", "10", "26s", "26S", "999"]
        for code, name in zip(
            route_codes, ["Main", "Centre", "Hill", "Park", "Park", "Depot"]
        ):
            self.add("routes", route_short_name=code, route_name=name)
        for direction in ("Outbound", "Inbound"):
            self.add(
                "patterns", direction_key=self.add("directions", direction=direction)
            )
        for is_time_point in (1, 0):
            self.add("pattern_points", is_time_point=is_time_point)
        for type_code in (2, 1):
            self.add("work_item_types", item_type_code=type_code)
        for _ in range(27):
            self.add("fare_types")
        self.add("blocks")

    def add(self, table: str, **row) -> int:
        """Append a row with an auto-incremented key and return that key."""
        assert set(row) <= set(ALL_SCHEMAS[table].names)
        key = len(self.rows[table]) + 1
        self.rows[table].append(
            {PRIMARY_KEYS[table]: key} | row if table in PRIMARY_KEYS else row
        )
        return key

    def event(
        self, time_str: str = "08:00", day=MONDAY, late_s: float = 0, **columns
    ) -> int:
        """Add a stop event due at ``time_str`` that arrives and departs ``late_s`` seconds late."""
        scheduled = make_timestamp(time_str, day)
        actual = scheduled + timedelta(seconds=late_s)
        defaults = dict(
            date_key=date_key(day),
            route_key=ROUTE_1,
            event_route_short_name="1",
            pattern_key=OUTBOUND,
            event_direction_key=OUTBOUND,
            pattern_point_key=TIME_POINT,
            trip="T1",
            stop_code="001",
            stop_name="First St",
            boards=1,
            alights=1,
            passenger_load=1,
            lift_cycles=0,
            in_between=0,
            scheduled_arrive=scheduled,
            actual_arrive=actual,
            scheduled_depart=scheduled,
            actual_depart=actual,
        )
        return self.add("stop_events", **defaults | columns)

    def item(
        self, time_str: str = "08:00", minutes: float = 30, day=MONDAY, **columns
    ) -> int:
        """Add a work item for a scheduled revenue trip."""
        defaults = dict(
            date_key=date_key(day),
            route_key=ROUTE_1,
            pattern_key=OUTBOUND,
            block_key=1,
            item_type_key=REVENUE,
            trip="T1",
            scheduled_start=make_timestamp(time_str, day),
            scheduled_end=make_timestamp(time_str, day) + timedelta(minutes=minutes),
        )
        return self.add("work_items", **defaults | columns)

    def record(
        self, item=None, time_str="08:00", minutes: float = 30, day=MONDAY, **columns
    ) -> int:
        """Add a completed work record."""
        defaults = dict(
            work_item_key=item,
            route_key=ROUTE_1,
            pattern_key=OUTBOUND,
            actual_start=make_timestamp(time_str, day),
            actual_end=make_timestamp(time_str, day) + timedelta(minutes=minutes),
            odometer_start=100.0,
            odometer_end=110.0,
        )
        return self.add("completed_work", **defaults | columns)

    def fare(
        self, event, count, record=None, fare_type: int | None = 1, day=MONDAY
    ) -> None:
        """Add a fare event linked to ``record``, or to a new completed work record on route 1."""
        self.add(
            "fare_events",
            stop_event_key=event,
            completed_key=record or self.record(),
            date_key=date_key(day),
            fare_type_key=fare_type,
            fare_count=count,
        )

    def save(self) -> str:
        for name, rows in self.rows.items():
            write_table(name, rows, self.folder / f"{name}.parquet")
        return str(self.folder)


def make_dirty_network(folder: Path, seed: int) -> Network:
    """Build a network of dirty, low-cardinality data with many ties, duplicates and overlaps.

    Includes nulls in every nullable column, orphaned foreign keys, boundary values for each
    threshold, fractional seconds, midnight and year rollovers, and times in a DST gap.
    """
    rng = random.Random(seed)
    choice = rng.choice
    network = Network(folder)
    days = [
        "2025-11-30",
        "2025-12-31",
        "2026-03-08",
        "2026-03-09",
        "2026-11-01",
        "2026-12-31",
    ]
    times = [
        "01:50",
        "02:20",
        "02:20:00.25",
        "02:59:59.5",
        "03:00",
        "03:30",
        "04:00:01",
        "23:45",
    ]
    delays = [
        -3600,
        -61,
        -60.5,
        -60,
        0,
        0.75,
        59,
        60,
        300,
        300.5,
        301,
        301,
        420,
        900,
        1800,
        86400,
    ]
    names = [
        "Elm St",
        "ELM  st ",
        "Élm St",
        'Oak, "Old"\nclosed',
        'oak, "old"',
        "",
        " ",
        "Pier",
    ]
    durations = [-30, 0, 0.5, 5, 6, 15, 16, 45, 1440, 200_000]
    odometers = [0.0, 100.0, 101.0, 102.125, 110.0, 110.0, float("nan"), float("inf")]

    def random_trip_keys() -> dict:
        route_key = choice([1, 1, 1, 1, 2, 2, 3, 3, 4, 5, 6, 7, 99])
        return dict(route_key=route_key, pattern_key=choice([1, 1, 1, 2, 3, 4, 99]))

    network.add("routes", route_short_name=None, route_name=None)
    network.add("patterns", direction_key=network.add("directions", direction=None))
    network.add("patterns", direction_key=99)
    network.add("pattern_points", is_time_point=None)
    network.add("work_item_types", item_type_code=None)
    network.add("blocks")
    network.add("blocks")
    for _ in range(400):
        network.item(
            choice(times),
            choice([-5, 0, 8, 30, 30, 40, 70, 2000]),
            choice(days),
            trip=choice(["T1", "T1", "T2", ""]),
            block_key=choice([1, 1, 2, 99]),
            item_type_key=choice([1, 1, 1, 1, 2, 3, 99]),
            **random_trip_keys(),
        )
    for _ in range(500):
        item = choice(network.rows["work_items"])
        start = item["scheduled_start"] + timedelta(seconds=choice(delays))
        network.record(
            choice([item["work_item_key"]] * 20 + [9999]),
            actual_start=start,
            actual_end=start + timedelta(minutes=choice(durations)),
            odometer_start=choice(odometers),
            odometer_end=choice(odometers),
            **random_trip_keys(),
        )
    for _ in range(2500):
        stop_index = rng.randrange(7)
        network.event(
            choice(times),
            choice(days),
            choice(delays),
            event_route_short_name=choice(["1", "1", "10", " 1", "26s", "26S"]),
            event_direction_key=choice([1, 1, 2, 3, 99]),
            pattern_point_key=choice([1, 1, 2, 2, 3, 99]),
            trip=choice(["T1", "T1", "T2", ""]),
            stop_code=["001", "01", "002", "003", "é", "Z", ""][stop_index],
            stop_name=names[stop_index + choice([0, 0, stop_index % 2])],
            boards=choice([-1, 0, 0, 1, 2, 3, 8, 255]),
            alights=choice([-1, 0, 1, 2, 5]),
            passenger_load=choice([-3, 0, 7, 34, 35, 36, 60]),
            lift_cycles=choice([-1, 0, 0, 0, 1, 2]),
            in_between=choice([0, 0, 0, 0, 0, 1, 2]),
            **random_trip_keys(),
        )
        event = network.rows["stop_events"][-1]
        event["actual_depart"] += timedelta(
            seconds=choice([-5, 0, 0.5, 20, 60, 600, 601, 3600])
        )
    for _ in range(3000):
        event = choice(network.rows["stop_events"][:1500])
        network.fare(
            choice([event["stop_event_key"]] * 20 + [1, 1, 99999]),
            choice([-2, 0, 1, 1, 2, 5]),
            rng.randint(1, 40) if rng.random() < 0.95 else 9999,
            choice([1, 1, 11, 11, 99, *range(1, 28)]),
            choice([event["scheduled_arrive"].date()] * 9 + [choice(days)]),
        )
    for table in ("stop_events", "fare_events", "work_items", "completed_work"):
        for row in list(network.rows[table]):
            non_pk_columns = [
                column for column in row if column != PRIMARY_KEYS.get(table)
            ]
            row.update(
                {column: None for column in non_pk_columns if rng.random() < 0.04}
            )
            if rng.random() < 0.1:
                network.add(table, **{column: row[column] for column in non_pk_columns})
    for column in SCHEMAS["calendar"].names[1:]:
        incomplete_row = dict(network.rows["calendar"][431], **{column: None})
        del incomplete_row["date_key"]
        key = network.add("calendar", **incomplete_row)
        for table in ("stop_events", "fare_events", "work_items"):
            for row in rng.sample(network.rows[table], len(network.rows[table]) // 50):
                row["date_key"] = key
    for time_str, late_s in (("08:00", 3540), ("08:10", 3700), ("08:20", 4500)):
        network.event(time_str, late_s=late_s, trip="wrong clock", pattern_key=77)
    return network


def with_extreme_values(network: Network) -> Network:
    """Append row copies with extreme counts and keys, special characters and sentinel dates."""
    rng = random.Random(0)
    extremes = {
        "int": [2**31 - 1, -(2**31)],
        "string": ["\N{BUS}", "\uffff", "a\x00b", "\r\n"],
        "timestamp_ntz": [datetime(1900, 1, 1), datetime(9999, 12, 31, 23, 59, 59)],
    }
    for table in ("stop_events", "fare_events", "work_items", "completed_work"):
        keys = [-(2**63), 2**63 - 1, 0, *[rng.getrandbits(62) for _ in range(60)]]
        for key, original in zip(
            keys, rng.sample(network.rows[table][:300], len(keys))
        ):
            row = original | (
                {PRIMARY_KEYS[table]: key} if table in PRIMARY_KEYS else {}
            )
            for field in SCHEMAS[table]:
                if field.dataType.simpleString() in extremes and rng.random() < 0.25:
                    row[field.name] = rng.choice(
                        extremes[field.dataType.simpleString()]
                    )
            network.rows[table].append(row)
    return network
