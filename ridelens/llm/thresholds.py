"""Score threshold selection from a histogram aggregated in Spark over all rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, floor, greatest, least, lit

from ridelens.llm.blocks import offsets_of

_NUM_BINS = 20_000


@dataclass(frozen=True)
class ScoreHistogram:
    """Cumulative counts of all, good and bad rows below each evenly spaced bin edge in ``cuts``."""

    cuts: np.ndarray
    rows: np.ndarray
    good: np.ndarray
    bad: np.ndarray

    @classmethod
    def of(
        cls, scored: DataFrame, score: Column, low: float, high: float
    ) -> ScoreHistogram:
        """Build a fixed-bin histogram of ``scored``, whose ``is_good`` is null when unlabelled."""
        bin_index = floor((score - low) / (high - low) * _NUM_BINS)
        binned = scored.groupBy(
            greatest(lit(0), least(bin_index, lit(_NUM_BINS - 1)))
        ).agg(count("*"), count_if("is_good"), count_if(~col("is_good")))
        counts = np.zeros((_NUM_BINS, 3), np.int64)
        for index, *bin_counts in binned.collect():
            counts[index] = bin_counts
        return cls(np.linspace(low, high, _NUM_BINS + 1), *map(offsets_of, counts.T))

    @property
    def has_both_labels(self) -> bool:
        """Whether the histogram contains both good and bad rows."""
        return bool(self.good[-1] and self.bad[-1])

    def quantile(self, fraction: float) -> float:
        """Return the score with ``fraction`` of the rows below it, using the midpoint of a gap."""
        return float(
            self.cuts[_middle_argmin(np.abs(self.rows - fraction * self.rows[-1]))]
        )

    def best_cut(self) -> float:
        """Return the threshold with the fewest misclassified rows (good below it, bad above it).

        If several thresholds tie, the middle one is returned.
        """
        return float(self.cuts[_middle_argmin(self.good - self.bad)])

    def share_below(self, threshold: float) -> float:
        """Return the fraction of all rows that score below ``threshold``."""
        return float(np.interp(threshold, self.cuts, self.rows) / max(1, self.rows[-1]))


def _middle_argmin(values: np.ndarray) -> int:
    min_indices = np.flatnonzero(values == values.min())
    return int(min_indices[len(min_indices) // 2])
