"""Ratios, means and sums with exact rounding and well-defined results for empty input."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    coalesce,
    count,
    greatest,
    least,
    lit,
    nullif,
    when,
)

from ridelens.functions import ColumnOrName, as_column


def all_not_null(*columns: ColumnOrName) -> Column:
    """Return true where no column is null. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(operator.and_, (as_column(column).isNotNull() for column in columns))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def non_negative(value: ColumnOrName) -> Column:
    """Replace null and negative values with 0."""
    return greatest(value, lit(0))


def clamp(value: ColumnOrName, lower: Column | float, upper: Column | float) -> Column:
    """Clamp the value to ``[lower, upper]``; null becomes ``lower``."""
    return least(greatest(value, lit(lower)), lit(upper))


def total(value: ColumnOrName) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return zero_if_null(F.sum(value))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Return the aggregate sum over rows matching ``condition``, defaulting to 0."""
    return total(when(condition, as_column(value)))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", as_column(dividend), lit(divisor))


def truncated_mean(value: ColumnOrName, exact: bool = False) -> Column:
    """Return the aggregate mean, truncated toward zero (-1 and -2 give -1) unless ``exact``."""
    return avg(value) if exact else integer_divide(F.sum(value), count(value))


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide integers, rounding half away from zero to one decimal; null if the denominator is 0.

    Uses integer arithmetic because most ties cannot be represented exactly in floating point.
    """
    dividend = as_column(numerator).cast("long")
    divisor = as_column(denominator).cast("long")
    twentieths = integer_divide(dividend * 20, nullif(divisor, lit(0)))
    return (twentieths - integer_divide(twentieths, 2)) / 10


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return a percentage rounded to one decimal: 23 of 80 is 28.8, and 0 of 0 is null."""
    return rounded_ratio(as_column(numerator).cast("long") * 100, denominator)
