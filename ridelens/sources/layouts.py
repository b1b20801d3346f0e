"""Partitioning schemes for stored tables, which are read and compacted by partition."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from datetime import date
from typing import Literal

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    lit,
    pmod,
    substring,
    unix_date,
)

from ridelens.functions.numeric import integer_divide

Period = Literal["year", "month", "day"]

KEYS_PER_PARTITION = 1 << 26
_ISO_PREFIX_LENGTHS = {"year": 4, "month": 7, "day": 10}
_MAX_KEY_RANGES = 4096


@dataclass(frozen=True)
class PartitionLayout(ABC):
    """A layout with one partition per ``unit`` of ``column``, plus a partition for nulls."""

    column: str
    unit: str | int

    @staticmethod
    def from_manifest(column: str, unit: str | int) -> PartitionLayout:
        """Reconstruct a layout from its manifest fields."""
        return (KeyRangeLayout if isinstance(unit, int) else DateLayout)(column, unit)

    def partition(self) -> Column:
        """Return each row's partition name."""
        return coalesce(self._name(), lit("unknown"))

    @abstractmethod
    def position(self) -> Column:
        """Return each row's date or key as a number, used as the sort key for data files."""

    @abstractmethod
    def between(self, low: int, high: int) -> Column:
        """Return a range predicate on :meth:`position` that can be pushed down to the file scan."""

    @abstractmethod
    def _name(self) -> Column:
        """Return the partition name for rows where ``column`` is not null."""


class DateLayout(PartitionLayout):
    """One partition per :data:`Period` of a date or timestamp, named like ``2026-03``."""

    def overlaps(self, partition: str, start_date: date, end_date: date) -> bool:
        """Return whether the partition overlaps the inclusive date range."""
        prefix_length = _ISO_PREFIX_LENGTHS[self.unit]
        return (
            str(start_date)[:prefix_length]
            <= partition
            <= str(end_date)[:prefix_length]
        )

    def position(self) -> Column:
        return unix_date(self._day())

    def between(self, low: int, high: int) -> Column:
        return self._day().between(
            *(date_from_unix_date(lit(day)) for day in (low, high))
        )

    def _name(self) -> Column:
        return substring(self._day().cast("string"), 1, _ISO_PREFIX_LENGTHS[self.unit])

    def _day(self) -> Column:
        return col(self.column).cast("date")


class KeyRangeLayout(PartitionLayout):
    """One partition per range of ``unit`` consecutive keys.

    Keys increase in upload order, so a delivery touches few partitions. Partition numbers wrap
    around to bound the partition count when keys are sparse.
    """

    def position(self) -> Column:
        return col(self.column)

    def between(self, low: int, high: int) -> Column:
        return col(self.column).between(low, high)

    def _name(self) -> Column:
        return pmod(integer_divide(self.column, self.unit), _MAX_KEY_RANGES).cast(
            "string"
        )
