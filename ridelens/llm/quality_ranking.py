"""A Bradley-Terry quality classifier trained on pairwise preferences.

A document's *strength* is linear in its features, and the probability that one document is
preferred to another is the logistic function of their strength difference. Pairwise preferences do
not determine an intercept, so the decision threshold is chosen after fitting, at a quantile of the
strengths of all documents.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, exp, lit

from ridelens.llm.blocks import (
    TextSegments,
    combine_hashes,
    to_list_array,
    map_blocks,
    to_struct_array,
)
from ridelens.llm.corpus import bounded_sample, quality_labels, clean_text
from ridelens.llm.text_statistics import Ratio, compute_text_counts, ratio_matrix
from ridelens.llm.thresholds import ScoreHistogram
from ridelens.session import checkpoint_dataframe

_NUMERATORS_BY_DENOMINATOR = {
    "word_chars": "n_upper n_digits n_symbols n_other_marks n_controls n_non_ascii n_non_letters",
    "n_words": "word_chars n_stops n_exclamations n_symbol_words n_letterless_words n_lines "
    "n_shouted_words n_short_words n_distinct_words n_top_word n_repeat_words",
    "n_lines": "n_dup_lines n_closed_lines",
}
_RATIOS = [
    Ratio(numerator, denominator)
    for denominator, numerators in _NUMERATORS_BY_DENOMINATOR.items()
    for numerator in numerators.split()
]
_NUM_RAMPS = 12
_TERM_BITS = 18
_MAX_STRENGTH = 50.0


@dataclass(frozen=True)
class RankingSettings:
    """Settings for training the ranker and choosing its decision threshold.

    ``max_rows_per_label`` caps the training sample for each label, and each sampled document is
    paired with about ``rivals`` documents of the other label. ``reject_share`` is the corpus
    quantile below which documents are predicted bad; it defaults to the quantile that best matches
    all labels. A document exactly at the threshold scores ``pass_score``.
    """

    max_rows_per_label: int = 3000
    rivals: int = 32
    penalty: float = 1e-4
    reject_share: float | None = None
    pass_score: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class Features:
    """A feature matrix with dense columns for the statistics and sparse ones for hashed terms.

    Each statistic is encoded as piecewise-linear ramps between its ``knots``, so that a linear
    model can penalize both high and low values. Each text's term vector is L2-normalized.
    """

    ramps: np.ndarray
    owners: np.ndarray
    terms: np.ndarray
    term_value: np.ndarray

    @classmethod
    def of(cls, raw_features: pa.StructArray, knots: np.ndarray) -> Features:
        """Build the feature matrix from the output of :func:`describe_texts`."""
        ramps = (_statistics_matrix(raw_features)[:, None] - knots[:-1]) / np.diff(
            knots, axis=0
        ).clip(0.01)
        terms = raw_features.field("terms")
        lengths = pc.list_value_length(terms).to_numpy()
        return cls(
            ramps.clip(0, 1).reshape(len(raw_features), -1),
            np.repeat(np.arange(len(raw_features)), lengths),
            terms.flatten().to_numpy().astype(np.intp),
            np.maximum(lengths, 1) ** -0.5,
        )

    @property
    def width(self) -> int:
        """The number of features."""
        return (1 << _TERM_BITS) + self.ramps.shape[1]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one weight per feature."""
        term_sums = np.bincount(self.owners, weights[self.terms], len(self.ramps))
        return term_sums * self.term_value + (
            self.ramps * weights[1 << _TERM_BITS :]
        ).sum(axis=1)

    def transposed_times(self, text_values: np.ndarray) -> np.ndarray:
        """Multiply the transposed matrix by a vector with one value per text."""
        values = (text_values * self.term_value)[self.owners]
        return np.r_[
            np.bincount(self.terms, values, 1 << _TERM_BITS), text_values @ self.ramps
        ]


@dataclass(frozen=True)
class Ranker:
    """A fitted ranking model whose size depends only on the number of features."""

    knots: np.ndarray
    weights: np.ndarray

    def strength(self, text: Column) -> Column:
        """Compute the Bradley-Terry strength of each text."""

        def compute_strengths(texts: pa.StringArray) -> pa.Array:
            return pa.array(
                Features.of(describe_texts(texts), self.knots).times(self.weights)
            )

        return map_blocks(text, compute_strengths, "double")


def describe_texts(texts: pa.StringArray) -> pa.StructArray:
    """Extract each text's ``statistics`` and ``terms`` (distinct hashed unigrams and bigrams)."""
    counts = compute_text_counts(texts)
    statistics = np.column_stack(
        [ratio_matrix(counts, _RATIOS), np.log1p(counts["n_words"])]
    )
    words = TextSegments.words(pc.ascii_lower(texts))
    hashes = words.vocabulary_hashes()[words.ids]
    text_indices = words.owners
    same_text = text_indices[:-1] == text_indices[1:]
    hashes = np.r_[hashes, combine_hashes(hashes[:-1], hashes[1:])[same_text]]
    buckets = (hashes >> np.uint64(64 - _TERM_BITS)).astype(np.int64)
    sorted_keys = np.sort(
        np.r_[text_indices, text_indices[1:][same_text]] << _TERM_BITS | buckets
    )
    text_indices, terms = np.divmod(
        sorted_keys[np.diff(sorted_keys, prepend=-1) > 0], 1 << _TERM_BITS
    )
    return to_struct_array(
        statistics=to_list_array(
            statistics.ravel(), np.full(len(texts), statistics.shape[1])
        ),
        terms=to_list_array(
            terms.astype(np.int32), np.bincount(text_indices, minlength=len(texts))
        ),
    )


def fit_pairwise_ranker(
    raw_features: pa.StructArray,
    winners: np.ndarray,
    losers: np.ndarray,
    penalty: float,
) -> Ranker:
    """Fit a ranker by minimizing the pairwise logistic loss of ``winners`` over ``losers``.

    Both are parallel arrays of indices into ``raw_features``. The model is linear, so a pair's
    margin is the difference of two strengths, and feature differences need not be materialized.
    """
    knots = np.quantile(
        _statistics_matrix(raw_features), np.linspace(0, 1, _NUM_RAMPS + 1), axis=0
    )
    features = Features.of(raw_features, knots)
    n_texts = len(raw_features)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        strengths = features.times(weights)
        residuals = np.exp(
            -np.logaddexp(0, strengths[winners] - strengths[losers])
        ) / len(winners)
        strength_grad = np.bincount(losers, residuals, n_texts) - np.bincount(
            winners, residuals, n_texts
        )
        return features.transposed_times(strength_grad) + penalty * weights

    return Ranker(
        knots, _run_gradient_descent(compute_gradient, np.zeros(features.width))
    )


def fit_ranker(
    docs: DataFrame, labels: DataFrame, settings: RankingSettings = RankingSettings()
) -> Ranker | None:
    """Fit a ranker that prefers label 1 to label 0, or return None if either class is missing."""
    matched_labels = checkpoint_dataframe(
        quality_labels(labels).join(docs.select("doc_id"), "doc_id", "semi")
    )
    positives, negatives = (
        bounded_sample(
            matched_labels.filter(condition), settings.max_rows_per_label, settings.seed
        )
        for condition in ("is_good", "not is_good")
    )
    schema = "statistics array<double>, terms array<int>"
    sample = (
        docs.select("doc_id", clean_text().alias("text"))
        .join(broadcast(positives.union(negatives)), "doc_id")
        .groupBy("doc_id", "is_good")
        .agg(F.max("text").alias("text"))
        .select(
            "doc_id",
            "is_good",
            map_blocks(col("text"), describe_texts, schema).alias("text"),
        )
        .toArrow()
        .sort_by("doc_id")
    )
    is_good = sample["is_good"].to_numpy()
    if is_good.all() or not is_good.any():
        return None
    rng = np.random.default_rng(settings.seed)
    n_pairs = settings.rivals * len(sample) // 2
    winners, losers = (
        rng.permutation(np.resize(np.flatnonzero(mask), n_pairs))
        for mask in (is_good, ~is_good)
    )
    return fit_pairwise_ranker(
        sample["text"].combine_chunks(), winners, losers, settings.penalty
    )


def rank_quality(
    docs: DataFrame, labels: DataFrame, settings: RankingSettings = RankingSettings()
) -> DataFrame:
    """Return ``doc_id``, ``score``, ``predicted`` and ``strength`` for each row of ``docs``.

    Scores range from 0 to 1 and depend only on the text, so identical texts get the same score and
    prediction. Null and empty texts are scored like any other. ``predicted`` is 1 when the score
    is at least ``pass_score``.

    ``labels`` has ``doc_id`` and ``quality``; pass training labels only. Null and conflicting
    labels are ignored. If either class is missing, no preference pairs can be formed and every
    document scores 0.5. No other columns are read or returned.
    """
    ranker = fit_ranker(docs, labels, settings)
    if ranker is None:
        scored = docs.select(
            "doc_id", lit(0.0).alias("strength"), lit(0.5).alias("score")
        )
    else:
        ranked = checkpoint_dataframe(
            docs.select("doc_id", ranker.strength(clean_text()).alias("strength"))
        )
        histogram = ScoreHistogram.of(
            ranked.join(quality_labels(labels), "doc_id", "left"),
            col("strength"),
            -_MAX_STRENGTH,
            _MAX_STRENGTH,
        )
        reject_share = settings.reject_share
        if reject_share is None:
            reject_share = histogram.share_below(histogram.best_cut())
        log_odds = col("strength") - histogram.quantile(reject_share)
        log_odds += math.log(settings.pass_score / (1 - settings.pass_score))
        scored = ranked.withColumn("score", 1 / (1 + exp(-log_odds)))
    predicted = (col("score") >= settings.pass_score).cast("int")
    return scored.select("doc_id", "score", predicted.alias("predicted"), "strength")


def _statistics_matrix(raw_features: pa.StructArray) -> np.ndarray:
    return (
        raw_features.field("statistics")
        .flatten()
        .to_numpy()
        .reshape(len(raw_features), -1)
    )


def _run_gradient_descent(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
    max_steps: int = 200,
) -> np.ndarray:
    """Minimize a strongly convex loss with Barzilai-Borwein steps, clipping each to norm 1."""
    grad, learning_rate = gradient_fn(weights), 1.0
    for _ in range(max_steps):
        grad_norm = np.linalg.norm(grad)
        if grad_norm < 1e-4:
            break
        step = -min(learning_rate, 1 / grad_norm) * grad
        weights, prev_grad = weights + step, grad
        grad = gradient_fn(weights)
        learning_rate = step @ step / (step @ (grad - prev_grad))
    return weights
