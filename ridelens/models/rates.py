"""A multiplicative rate model over categorical factors, shared by the prediction jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, try_divide

from ridelens.functions.numeric import total
from ridelens.session import checkpoint_dataframe
from ridelens.sizing import broadcast_if_small

_CELL_BYTES = 64


def with_learned_rate(
    df: DataFrame,
    observed: Column,
    exposure: Column,
    factors: Sequence[str | tuple[str, ...]],
    prior_exposure: float,
) -> DataFrame:
    """Add a ``rate`` column: the fitted ``observed`` per unit of ``exposure`` for each row.

    Both inputs must be null in rows excluded from training. Starting from the global rate, each
    factor (one or more categorical columns) applies a correction in turn. Each level's correction
    is shrunk toward 1 by adding ``prior_exposure`` at the global rate, so rare and unseen levels
    fall back to the other factors. The rate is null if there is no training data.

    The model is fitted on an aggregate with one row per combination of levels, not on ``df`` itself.
    """
    factors = [(factor,) if isinstance(factor, str) else factor for factor in factors]
    factor_cols = list(dict.fromkeys(name for factor in factors for name in factor))
    cells = checkpoint_dataframe(
        df.groupBy(factor_cols).agg(
            total(observed).alias("observed"), total(exposure).alias("exposure")
        )
    )
    global_rate_expr = try_divide(F.sum("observed"), F.sum("exposure"))
    global_rate, cell_count = cells.agg(global_rate_expr, count("*")).first()
    if not global_rate:
        return df.withColumn("rate", lit(global_rate).cast("double"))
    prior = prior_exposure * global_rate
    cells = cells.withColumn("rate", lit(global_rate))
    for factor in factors:
        factor_window = Window.partitionBy(*factor)
        expected = F.sum(col("exposure") * col("rate")).over(factor_window)
        correction = (F.sum("observed").over(factor_window) + prior) / (
            expected + prior
        )
        cells = cells.withColumn("rate", col("rate") * correction)
    # Use a struct as the join key to make the join null-safe.
    rates = cells.select(struct(*factor_cols).alias("cell"), "rate")
    rates = broadcast_if_small(rates, cell_count * _CELL_BYTES)
    return df.join(rates, struct(*factor_cols) == col("cell")).drop("cell")
