"""Schemas, primary keys and foreign keys of the operational tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY_TYPE = LongType()
COUNT_TYPE = IntegerType()
TEXT_TYPE = StringType()
TIMESTAMP_NTZ_TYPE = TimestampNTZType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


SCHEMAS = {
    "stop_events": _build_schema(
        stop_event_key=KEY_TYPE,
        date_key=KEY_TYPE,
        route_key=KEY_TYPE,
        event_route_short_name=TEXT_TYPE,
        pattern_key=KEY_TYPE,
        event_direction_key=KEY_TYPE,
        pattern_point_key=KEY_TYPE,
        trip=TEXT_TYPE,
        stop_code=TEXT_TYPE,
        stop_name=TEXT_TYPE,
        boards=COUNT_TYPE,
        alights=COUNT_TYPE,
        passenger_load=COUNT_TYPE,
        lift_cycles=COUNT_TYPE,
        in_between=COUNT_TYPE,
        scheduled_arrive=TIMESTAMP_NTZ_TYPE,
        actual_arrive=TIMESTAMP_NTZ_TYPE,
        scheduled_depart=TIMESTAMP_NTZ_TYPE,
        actual_depart=TIMESTAMP_NTZ_TYPE,
    ),
    "fare_events": _build_schema(
        stop_event_key=KEY_TYPE,
        completed_key=KEY_TYPE,
        date_key=KEY_TYPE,
        fare_type_key=KEY_TYPE,
        fare_count=COUNT_TYPE,
    ),
    "work_items": _build_schema(
        work_item_key=KEY_TYPE,
        date_key=KEY_TYPE,
        route_key=KEY_TYPE,
        pattern_key=KEY_TYPE,
        block_key=KEY_TYPE,
        item_type_key=KEY_TYPE,
        trip=TEXT_TYPE,
        scheduled_start=TIMESTAMP_NTZ_TYPE,
        scheduled_end=TIMESTAMP_NTZ_TYPE,
    ),
    "completed_work": _build_schema(
        completed_key=KEY_TYPE,
        work_item_key=KEY_TYPE,
        route_key=KEY_TYPE,
        pattern_key=KEY_TYPE,
        actual_start=TIMESTAMP_NTZ_TYPE,
        actual_end=TIMESTAMP_NTZ_TYPE,
        odometer_start=DoubleType(),
        odometer_end=DoubleType(),
    ),
    "blocks": _build_schema(block_key=KEY_TYPE),
    "calendar": _build_schema(
        date_key=KEY_TYPE,
        service_date=DateType(),
        year=COUNT_TYPE,
        month_number=COUNT_TYPE,
        month_name=TEXT_TYPE,
        day_of_week=TEXT_TYPE,
    ),
    "routes": _build_schema(
        route_key=KEY_TYPE, route_short_name=TEXT_TYPE, route_name=TEXT_TYPE
    ),
    "patterns": _build_schema(pattern_key=KEY_TYPE, direction_key=KEY_TYPE),
    "directions": _build_schema(direction_key=KEY_TYPE, direction=TEXT_TYPE),
    "pattern_points": _build_schema(
        pattern_point_key=KEY_TYPE, is_time_point=COUNT_TYPE
    ),
    "fare_types": _build_schema(fare_type_key=KEY_TYPE),
    "work_item_types": _build_schema(item_type_key=KEY_TYPE, item_type_code=COUNT_TYPE),
}

# The twelve core tables plus optional operator-supplied ones, which no standard report requires.
ALL_SCHEMAS = SCHEMAS | {
    "record_vehicles": _build_schema(
        stop_event_key=KEY_TYPE, completed_key=KEY_TYPE, vehicle_key=KEY_TYPE
    ),
    "route_versions": _build_schema(
        route_key=KEY_TYPE,
        route_short_name=TEXT_TYPE,
        valid_from=DateType(),
        valid_to=DateType(),
    ),
    "timetable_trips": _build_schema(
        timetable_trip_key=KEY_TYPE,
        route_key=KEY_TYPE,
        service_day=TEXT_TYPE,
        trip=TEXT_TYPE,
        start_minute=COUNT_TYPE,
        scheduled_min=COUNT_TYPE,
    ),
    "regional_stop_events": _build_schema(
        stop_event_key=KEY_TYPE,
        route_key=KEY_TYPE,
        trip=TEXT_TYPE,
        stop_code=TEXT_TYPE,
        scheduled_arrive=TIMESTAMP_NTZ_TYPE,
        actual_arrive=TIMESTAMP_NTZ_TYPE,
        fares=ArrayType(_build_schema(fare_type_key=KEY_TYPE, fare_count=COUNT_TYPE)),
    ),
}

# fare_events has no primary key; every other table is keyed by its first column.
PRIMARY_KEYS = {
    name: schema[0].name for name, schema in SCHEMAS.items() if name != "fare_events"
}

DATED_TABLES = ("stop_events", "fare_events", "work_items")


class ForeignKey(NamedTuple):
    """A column of ``table`` that references the primary key of ``target``."""

    table: str
    column: str
    target: str


_TARGET_TABLE_BY_KEY = {key: name for name, key in PRIMARY_KEYS.items()} | {
    "event_direction_key": "directions"
}

FOREIGN_KEYS = tuple(
    ForeignKey(name, column, _TARGET_TABLE_BY_KEY[column])
    for name, schema in SCHEMAS.items()
    for column in schema.names
    if _TARGET_TABLE_BY_KEY.get(column, name) != name
)


class SourceError(ValueError):
    """Raised when a source table does not match its declared schema or mapping."""
