"""Column expressions composed from Spark's built-in functions."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


@lru_cache(maxsize=256, typed=True)
def is_one_of(name: str, *values: str | int) -> Column:
    """Return an ``isin`` predicate for ``values``. Cached because each value requires JVM calls."""
    return col(name).isin(list(values))


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"
