"""Quality filtering with two hard limits followed by an isolation forest on text statistics.

Based on Liu, Ting and Zhou, "Isolation Forest" (2008): outliers are isolated in fewer random splits
than inliers. The trees are trained on documents labelled good, since low-quality documents form
large clusters that would otherwise be scored as normal. The anomaly score threshold for rejecting
a document is calibrated on all labelled rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from ridelens.llm.blocks import to_list_array, map_blocks, to_struct_array
from ridelens.llm.corpus import (
    bounded_sample,
    quality_labels,
    clean_text,
    with_struct_fields,
)
from ridelens.llm.text_statistics import Ratio, compute_text_counts, ratio_matrix
from ridelens.llm.thresholds import ScoreHistogram
from ridelens.session import checkpoint_dataframe

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RULE_RATIOS = (
    Ratio("word_chars", "n_words", 0.5),
    Ratio("n_short_words", "n_words", 0.05),
    Ratio("n_symbols", "word_chars", 0.01),
    Ratio("n_symbol_words", "n_words", 0.03),
    Ratio("n_non_letters", "word_chars", 0.05),
    Ratio("n_letterless_words", "n_words", 0.05),
    Ratio("n_upper", "word_chars", 0.05),
    Ratio("n_shouted_words", "n_words", 0.05),
    Ratio("n_dup_lines", "n_lines", 0.1),
    Ratio("n_repeat_words", "n_words", 0.1),
    Ratio("n_top_word", "n_words", 0.03),
)


@dataclass(frozen=True)
class RuleSettings:
    """Hard limits and isolation forest hyperparameters.

    At most ``trees * rows_per_tree`` rows of statistics are sampled to train the forest.
    ``default_threshold`` is used when there are no good or no bad labels to calibrate on.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    trees: int = 100
    rows_per_tree: int = 256
    default_threshold: float = 0.8
    seed: int = 0


@dataclass(frozen=True)
class IsolationTree:
    """An array-backed complete binary tree with root 1 and children at ``2i`` and ``2i+1``.

    ``low`` and ``high`` bound the training values of a node's split feature. ``length`` is the
    node's contribution to the path length: 1 for a split, the expected remaining depth for a leaf.
    """

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    length: np.ndarray

    @classmethod
    def grow(cls, points: np.ndarray, rng: np.random.Generator) -> IsolationTree:
        """Split ``points`` at random until they are isolated or reach depth ``ceil(log2(n))``."""
        size = 2 << math.ceil(math.log2(len(points)))
        tree = cls(
            np.zeros(size, int), *np.zeros((2, size)), np.ones(size), np.zeros(size)
        )
        stack = [(1, points)]
        while stack:
            node, node_points = stack.pop()
            feature = rng.integers(node_points.shape[1])
            values = node_points[:, feature]
            if len(node_points) < 2 or 2 * node >= size or values.min() == values.max():
                tree.length[node] = average_path_length(len(node_points))
                continue
            tree.feature[node], tree.length[node] = feature, 1
            tree.low[node], tree.high[node] = values.min(), values.max()
            tree.split[node] = rng.uniform(tree.low[node], tree.high[node])
            right_mask = values >= tree.split[node]
            stack += [
                (2 * node, node_points[~right_mask]),
                (2 * node + 1, node_points[right_mask]),
            ]
        return tree

    def path_lengths(self, points: np.ndarray, tolerances: np.ndarray) -> np.ndarray:
        """Return each point's expected path length as if it had been in the training set.

        A point outside a node's range would have been isolated there with a probability that grows
        with the gap. Without this correction, distant outliers would score like the nearest inlier.
        """
        rows = np.arange(len(points))
        node = np.ones(len(points), int)
        total_length = np.zeros(len(points))
        survival_prob = np.ones(len(points))
        for _ in range(len(self.length).bit_length() - 1):
            feature = self.feature[node]
            low = self.low[node]
            high = self.high[node]
            values = points[rows, feature]
            gap = np.maximum(
                np.maximum(low - values, values - high) - tolerances[feature], 0
            )
            total_length += survival_prob * self.length[node]
            survival_prob *= (high - low) / (high - low + gap)
            node = 2 * node + (values >= self.split[node])
        return total_length


def average_path_length(n_points: int) -> float:
    """Return the average number of random splits needed to isolate one of ``n_points`` points."""
    return 2 * sum(1 / k for k in range(2, n_points + 1))


class IsolationForest:
    """An ensemble of isolation trees, each trained on its own random subsample of ``points``.

    Samples are jittered by up to each feature's tolerance, so that a feature that is constant in
    the training set can still be split.
    """

    def __init__(
        self, points: np.ndarray, tolerances: np.ndarray, settings: RuleSettings
    ) -> None:
        rng = np.random.default_rng(settings.seed)
        sample_size = min(len(points), settings.rows_per_tree)
        self._tolerances = tolerances
        self._usual_length = average_path_length(sample_size)
        self._trees = []
        for _ in range(settings.trees if sample_size > 1 else 0):
            sample = rng.choice(points, sample_size, replace=False)
            jittered = sample + rng.uniform(-1, 1, sample.shape) * tolerances
            self._trees.append(IsolationTree.grow(jittered, rng))

    def anomaly(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores: about 0.5 for inliers, approaching 1 for outliers."""
        if not self._trees:
            return np.full(len(points), 0.5)
        total_length = sum(
            tree.path_lengths(points, self._tolerances) for tree in self._trees
        )
        return 2 ** (-total_length / len(self._trees) / self._usual_length)


@dataclass(frozen=True)
class QualityRules:
    """Fitted quality rules that can be applied to any text column without a shuffle."""

    settings: RuleSettings
    forest: IsolationForest
    threshold: float

    def keeps(self, text: Column) -> Column:
        """Return whether a text passes the hard limits and scores at most the anomaly threshold."""

        def evaluate_block(texts: pa.StringArray) -> pa.Array:
            counts = compute_text_counts(texts)
            is_inlier = (
                self.forest.anomaly(ratio_matrix(counts, RULE_RATIOS)) <= self.threshold
            )
            return pa.array(is_inlier & ~_fails_limits(counts, self.settings))

        return map_blocks(text, evaluate_block, "boolean")


def rule_statistics(
    docs: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return ``doc_id``, base counts, ``base_failed`` and the ``ratios`` features per document."""

    def compute_statistics(texts: pa.StringArray) -> pa.Array:
        counts = compute_text_counts(texts)
        ratios = ratio_matrix(counts, RULE_RATIOS)
        return to_struct_array(
            **{name: counts[name] for name in BASE_COUNTS},
            base_failed=_fails_limits(counts, settings),
            ratios=to_list_array(ratios.ravel(), np.full(len(texts), len(RULE_RATIOS))),
        )

    schema = "".join(f"{name} long, " for name in BASE_COUNTS)
    schema += "base_failed boolean, ratios array<double>"
    statistics_col = map_blocks(clean_text(), compute_statistics, schema)
    return with_struct_fields(docs.select("doc_id", "text"), statistics_col).drop(
        "text"
    )


def fit_quality_rules(
    statistics: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> QualityRules:
    """Fit the forest and its threshold on the :func:`rule_statistics` rows within the hard limits.

    The threshold minimises the number of misclassified labelled documents. With fewer than two good
    labels, the forest is trained on all documents not labelled bad.
    """
    passed = statistics.filter(~col("base_failed")).select("doc_id", "ratios")
    labelled = checkpoint_dataframe(passed.join(quality_labels(labels), "doc_id"))
    points = _sample_ratios(labelled.filter("is_good"), settings)
    if len(points) < 2:
        points = _sample_ratios(
            passed.join(labelled.filter("not is_good"), "doc_id", "anti"), settings
        )
    forest = IsolationForest(
        points, np.array([r.tolerance for r in RULE_RATIOS]), settings
    )
    scored = labelled.select("is_good", _anomaly_score(forest).alias("anomaly"))
    histogram = ScoreHistogram.of(scored, -col("anomaly"), -1.0, 0.0)
    threshold = (
        -histogram.best_cut()
        if histogram.has_both_labels
        else settings.default_threshold
    )
    return QualityRules(settings, forest, threshold)


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Return rule statistics and a pass/fail flag for each row of ``docs`` (``doc_id``, ``text``).

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points.
    * ``n_symbols``: occurrences of the characters ``#*$%&|<>``.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words in a trigram that occurs more than once in the text.
    * ``base_failed``: too few words, or too many repeated ones. Null and empty texts fail.
    * ``kept``: not ``base_failed``, and ``anomaly`` is at most the calibrated threshold.

    ``labels`` has ``doc_id`` and ``quality``; null and conflicting labels are ignored. Identical
    texts get identical results, and no other column is read or returned.
    """
    statistics = checkpoint_dataframe(rule_statistics(docs, settings))
    rules = fit_quality_rules(statistics, labels, settings)
    passes_rules = ~col("base_failed") & (col("anomaly") <= rules.threshold)
    scored = statistics.withColumn("anomaly", _anomaly_score(rules.forest))
    return scored.select(
        "doc_id", *BASE_COUNTS, "base_failed", passes_rules.alias("kept"), "anomaly"
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, settings: RuleSettings = RuleSettings()
) -> DataFrame:
    """Filter to the rows that pass :func:`evaluate_quality`. Texts are reread, never shuffled."""
    rules = fit_quality_rules(rule_statistics(docs, settings), labels, settings)
    return docs.filter(rules.keeps(clean_text()))


def _fails_limits(counts: dict[str, np.ndarray], settings: RuleSettings) -> np.ndarray:
    n_words = counts["n_words"]
    n_repeated = counts["n_repeat_words"]
    return (n_words < settings.min_words) | (
        100 * n_repeated > settings.max_repeat_percent * n_words
    )


def _sample_ratios(statistics: DataFrame, settings: RuleSettings) -> np.ndarray:
    sample_size = settings.trees * settings.rows_per_tree
    sample = bounded_sample(
        statistics.select("doc_id", "ratios"), sample_size, settings.seed
    )
    return np.array([row.ratios for row in sample.collect()])


def _anomaly_score(forest: IsolationForest) -> Column:
    def score_batch(ratios: pa.Array) -> pa.Array:
        return pa.array(
            forest.anomaly(ratios.flatten().to_numpy().reshape(len(ratios), -1))
        )

    return arrow_udf(score_batch, "double")("ratios")
