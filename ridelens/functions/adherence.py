"""Schedule adherence: a delta is actual minus scheduled seconds, so positive means late."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, when

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions import ColumnOrName, as_column
from ridelens.functions.numeric import percent

STATUSES = ("early", "on_time", "late")


def adherence_conditions(
    delta: ColumnOrName, rules: Rules = DEFAULT_RULES
) -> dict[str, Column]:
    """Return the condition for each status. A null delta matches none of them."""
    delta = as_column(delta)
    return {
        "early": delta < rules.early_s,
        "on_time": delta.between(rules.early_s, rules.late_s),
        "late": delta > rules.late_s,
    }


def adherence_status(delta: ColumnOrName, rules: Rules = DEFAULT_RULES) -> Column:
    """Classify a delta as ``early``, ``on_time`` or ``late``; null for a null delta."""
    conditions = adherence_conditions(delta, rules)
    return coalesce(*[when(cond, status) for status, cond in conditions.items()])


def adherence_counts(
    delta: ColumnOrName, unit: str, rules: Rules = DEFAULT_RULES
) -> list[Column]:
    """Return the count aggregates ``early_<unit>``, ``on_time_<unit>`` and ``late_<unit>``."""
    conditions = adherence_conditions(delta, rules)
    return [
        count_if(cond).alias(f"{status}_{unit}") for status, cond in conditions.items()
    ]


def adherence_total(unit: str) -> Column:
    """Sum the three columns produced by :func:`adherence_counts`."""
    return sum(col(f"{status}_{unit}") for status in STATUSES)


def adherence_shares(unit: str, order: Sequence[str] = STATUSES) -> list[Column]:
    """Return each :func:`adherence_counts` column followed by its ``pct_`` share of the total."""
    total = adherence_total(unit)
    names = [f"{status}_{unit}" for status in order]
    return [
        c
        for name in names
        for c in (col(name), percent(name, total).alias(f"pct_{name}"))
    ]
