"""Origin-destination flows estimated from boarding and alighting counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import row_number

from ridelens.config import DEFAULT_RULES, Rules
from ridelens.functions.numeric import non_negative
from ridelens.operators.combine import sum_by
from ridelens.operators.runs import VISIT_KEYS, run_window, get_visits
from ridelens.session import register_module_by_value
from ridelens.sources.tables import TableSource, open_tables

register_module_by_value(__name__)

_STOP_PAIR_KEYS = ["route_key", "from_stop", "to_stop"]
_ORIGIN_BATCH_SIZE = 32


def origin_destination_flows(
    spark: SparkSession,
    source: TableSource,
    rules: Rules = DEFAULT_RULES,
    *,
    iterations: int = 20,
) -> DataFrame:
    """Estimate riders from each stop of a route to each downstream stop, summed over all runs.

    Uses iterative proportional fitting per run: uniform flows from each visit to every later one
    are scaled alternately to the boardings and alightings. Null and negative counts are set to 0.

    Each flow is the product of an origin factor and a destination factor, so only those factors
    are fitted, at a cost linear in the run length. Each task pre-aggregates its flows by stop pair
    before the shuffle.
    """
    events = open_tables(spark, source)["stop_events"]
    visits = (
        get_visits(events, "stop_code", "boards", "alights", rules=rules)
        .withColumn("starts_run", row_number().over(run_window()) == 1)
        .sortWithinPartitions(*VISIT_KEYS)
        .select("route_key", "stop_code", "starts_run", "boards", "alights")
        .withColumns(
            {count_col: non_negative(count_col) for count_col in ("boards", "alights")}
        )
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_run(batches):
            yield from _estimate_flows(batch, iterations)

    schema = "route_key bigint, from_stop string, to_stop string, riders double"
    return sum_by(visits.mapInArrow(fit_partition, schema), *_STOP_PAIR_KEYS)


def _rebatch_by_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batches to run boundaries so that no run is split across batches."""
    pending = []
    for batch in batches:
        visits = pa.concat_batches([*pending, batch])
        last_run_start = int(np.flatnonzero(visits["starts_run"])[-1])
        if last_run_start:
            yield visits.slice(0, last_run_start)
        pending = [visits.slice(last_run_start)]
    yield from pending


def _estimate_flows(
    visits: pa.RecordBatch, iterations: int
) -> Iterator[pa.RecordBatch]:
    """Estimate flows, fitting runs of equal length together as matrices with one row per run."""
    is_run_start = np.asarray(visits["starts_run"])
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(visits))
    boards = np.asarray(visits["boards"])
    alights = np.asarray(visits["alights"])
    # Repeat visits to a stop within a run share one origin, identified by the first visit.
    stop_ids = np.asarray(
        visits["stop_code"].dictionary_encode(null_encoding="encode").indices
    )
    run_stop_keys = is_run_start.cumsum() * len(visits) + stop_ids
    _, first_visit_rows, origin_ids = np.unique(
        run_stop_keys, return_index=True, return_inverse=True
    )
    origin_rows = first_visit_rows[origin_ids]

    for length in np.unique(run_lengths[run_lengths > 1]):
        rows = run_starts[run_lengths == length, None] + np.arange(length)
        origin_factors, dest_factors = _fit_balancing_factors(
            boards[rows], alights[rows], iterations
        )
        origin_offsets = origin_rows[rows] - rows[:, :1]
        unique_offsets = np.unique(origin_offsets)
        for offset_batch in np.split(
            unique_offsets,
            range(_ORIGIN_BATCH_SIZE, len(unique_offsets), _ORIGIN_BATCH_SIZE),
        ):
            riders = (
                _exclusive_cumsum(
                    origin_factors * (origin_offsets == offset_batch[:, None, None])
                )
                * dest_factors
            )
            origin_idx, run_idx, dest_idx = np.nonzero(riders)
            from_rows = rows[run_idx, offset_batch[origin_idx]]
            to_rows = rows[run_idx, dest_idx]
            yield from _sum_by_stop_pair(
                visits, from_rows, to_rows, riders[origin_idx, run_idx, dest_idx]
            )


def _fit_balancing_factors(
    boards: np.ndarray, alights: np.ndarray, iterations: int
) -> tuple[np.ndarray, ...]:
    """Fit factors so the flow from visit i to j > i is ``origin_factors[i] * dest_factors[j]``."""
    origin_factors = np.ones(boards.shape)
    dest_factors = np.ones(boards.shape)
    for _ in range(iterations):
        origin_factors = _ratio_or_zero(
            boards, _exclusive_cumsum(dest_factors[:, ::-1])[:, ::-1]
        )
        dest_factors = _ratio_or_zero(alights, _exclusive_cumsum(origin_factors))
        # The factors diverge if a run's totals differ, so rescale to avoid overflow and underflow.
        scale = origin_factors.max(axis=1, keepdims=True)
        origin_factors = _ratio_or_zero(origin_factors, scale)
        dest_factors = dest_factors * scale
    return origin_factors, dest_factors


def _exclusive_cumsum(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(values.shape)
    np.cumsum(values[..., :-1], axis=-1, out=sums[..., 1:])
    return sums


def _ratio_or_zero(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(numerator.shape), where=denominator > 0
    )


def _sum_by_stop_pair(
    visits: pa.RecordBatch,
    from_rows: np.ndarray,
    to_rows: np.ndarray,
    riders: np.ndarray,
) -> list[pa.RecordBatch]:
    stops = visits["stop_code"]
    columns = [
        visits["route_key"].take(to_rows),
        stops.take(from_rows),
        stops.take(to_rows),
        riders,
    ]
    flows = pa.table(columns, names=[*_STOP_PAIR_KEYS, "riders"])
    totals = flows.group_by(_STOP_PAIR_KEYS, use_threads=False).aggregate(
        [("riders", "sum")]
    )
    return (
        totals.select([*_STOP_PAIR_KEYS, "riders_sum"])
        .rename_columns(flows.column_names)
        .to_batches()
    )
