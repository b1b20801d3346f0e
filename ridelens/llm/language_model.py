"""N-gram language model scoring with a weighted backoff automaton.

As in Allauzen, Mohri and Roark, "Generalized Algorithms for Constructing Statistical Language
Models" (2003), each history seen in training is a state and each n-gram an arc. A state with no
arc for the next token follows its failure arc to the history one word shorter and applies the
backoff weight.

The model uses Dirichlet smoothing. For a history ``h``, the shorter history ``h'`` contributes
``m = prior * sqrt(c(h))`` pseudo-counts, since distinct continuations grow at about that rate::

    P(w | h) = (c(h w) + m * P(w | h')) / (c(h) + m)

The full automaton is as large as the corpus, so each block of documents builds only the part it
can reach. Counts are corpus-wide, so scores do not depend on how documents are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from ridelens.llm.blocks import combine_hashes, offsets_of
from ridelens.llm.ngram_counts import (
    BEGIN,
    EMPTY_KEY,
    Ngrams,
    TokenBlock,
    count_ngrams,
    decode_responses,
    build_token_blocks,
)

_ROOT = -1
_LANE_TOKENS = 128


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters, with the training token count ``tokens`` and vocab size ``types``."""

    tokens: int
    types: int
    added_count: float
    prior: float

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return additively smoothed probabilities, treating unknown words as one extra type."""
        return (counts + self.added_count) / (
            self.tokens + self.added_count * (self.types + 1)
        )

    def backoff(self, history_counts: np.ndarray) -> np.ndarray:
        """Return the probability mass that each history reserves for the shorter history."""
        return self.prior / (np.sqrt(history_counts) + self.prior)


class BackoffAutomaton:
    """The states and arcs reachable from one block, both indexed by the block's n-grams.

    Arc ``i`` is looked up by key and consumes the last token of n-gram ``i`` from its history's
    state. It leads to state ``i``, unless the n-gram is too long to be a history.
    """

    def __init__(
        self, ngrams: Sequence[Ngrams], counts: np.ndarray, smoothing: Smoothing
    ) -> None:
        sizes = [len(table.keys) for table in ngrams]
        offsets = offsets_of(sizes)
        self._failure = np.full(len(counts), _ROOT, np.int32)
        probability = np.zeros(len(counts))
        probability[: sizes[0]] = smoothing.unigram(counts[: sizes[0]])
        for length in range(1, len(ngrams)):
            lower_order_ids, ngram_ids = (
                ngrams[length - 1].ending,
                ngrams[length].ending,
            )
            # Record one position per n-gram. Positions where none ends go to a final sentinel slot.
            positions = np.empty(sizes[length] + 1, np.int32)
            positions[ngram_ids] = np.arange(len(ngram_ids), dtype=np.int32)
            seen = np.flatnonzero(counts[offsets[length] : offsets[length + 1]])
            history, suffix = (
                lower_order_ids[positions[seen] - lag] + offsets[length - 1]
                for lag in (1, 0)
            )
            arcs = seen + offsets[length]
            history_counts = counts[history]
            backoff = smoothing.backoff(history_counts)
            mle = counts[arcs] / history_counts
            probability[arcs] = (1 - backoff) * mle + backoff * probability[suffix]
            self._failure[arcs] = suffix

        self._probability = probability
        self._memory = len(ngrams) - 1
        self._states = offsets[-2]
        self._backoff = np.append(smoothing.backoff(counts[: self._states]), 0.0)
        self._keys = np.concatenate([*(table.keys for table in ngrams), [EMPTY_KEY]])
        self._lengths = np.repeat(np.int8([*range(1, len(sizes) + 1), 0]), [*sizes, 1])
        self._bucket_bits = max(sizes).bit_length()
        buckets = self._bucket(self._lengths[:-1] - 1, self._keys[:-1])
        self._buckets = offsets_of(
            np.bincount(buckets, minlength=len(sizes) << self._bucket_bits)
        )

    def traverse(self, tokens: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each hashed token, scoring from left to right.

        The stream is split into lanes for vectorised processing. A state depends only on the last
        few tokens, so replaying those gives each lane the same start state as a sequential scan.
        """
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        states = np.full(len(starts), _ROOT)
        log_probs = [
            self._advance(states, tokens.take(starts + step, mode="clip"))
            for step in range(-self._memory, _LANE_TOKENS)
        ]
        return np.array(log_probs[self._memory :]).T.ravel()[: len(tokens)]

    def _advance(self, states: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Advance ``states`` in place, backing off as needed, and return log10 probabilities."""
        log_probs = np.zeros(len(states))
        lanes = np.arange(len(states))
        while len(lanes):
            has_arc, arcs = self._find_arcs(states[lanes], tokens[lanes])
            matched_lanes = lanes[has_arc]
            lanes = lanes[~has_arc]
            log_probs[matched_lanes] += np.log10(self._probability[arcs])
            states[matched_lanes] = np.where(
                arcs < self._states, arcs, self._failure[arcs]
            )
            log_probs[lanes] += np.log10(self._backoff[states[lanes]])
            states[lanes] = self._failure[states[lanes]]
        return log_probs

    def _find_arcs(
        self, states: np.ndarray, tokens: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the states that have an arc for their token, and the matching arcs."""
        keys = combine_hashes(self._keys[states], tokens)
        bucket = self._bucket(self._lengths[states], keys)
        arcs = self._buckets[bucket]
        ends = self._buckets[bucket + 1]
        pending = np.flatnonzero(arcs < ends)
        while len(pending := pending[self._keys[arcs[pending]] != keys[pending]]):
            arcs[pending] += 1
            pending = pending[arcs[pending] < ends[pending]]
        has_arc = (arcs < ends) & (self._probability.take(arcs, mode="clip") > 0)
        return has_arc, arcs[has_arc]

    def _bucket(self, history_lengths: np.ndarray, keys: np.ndarray) -> np.ndarray:
        leading_bits = (keys >> (64 - self._bucket_bits)).view(np.int64)
        return history_lengths.astype(np.int64) << self._bucket_bits | leading_bits


def score_texts(
    docs: DataFrame,
    held_out: Column,
    order: int = 3,
    prior: float = 20.0,
    added_count: float = 0.1,
    block_bytes: int = 6 << 20,
    max_fan_out: int = 4096,
) -> DataFrame:
    """Score every row of ``docs`` with an n-gram model trained on the rows not ``held_out``.

    Each text is tokenized into words, with A-Z lowercased, followed by an end token. Null and empty
    texts have only the end token. Rows are not deduplicated, and a null ``held_out`` is treated as
    false. The result contains only ``doc_id``, ``held_out`` and these columns:

    * ``n_tokens``, of which ``n_known`` occur among the ``train_tokens`` of all training rows;
    * ``base_score``, the log10 probability under the smoothed unigram model alone;
    * ``score``, the log10 probability under the full model. Both are 0 without training rows.

    ``block_bytes`` and ``max_fan_out`` tune n-gram counting and do not affect the scores.
    """
    if order < 1 or prior <= 0 or added_count <= 0:
        raise ValueError("order, prior and added_count must be positive")
    blocks = build_token_blocks(docs, held_out.eqNullSafe(True), block_bytes)
    responses, token_count, vocab_size = count_ngrams(
        blocks, order, max(2, max_fan_out)
    )
    smoothing = Smoothing(token_count, vocab_size, added_count, prior)

    def score_block(block_table: pa.Table, response_table: pa.Table) -> pa.Table:
        block = TokenBlock.from_row(block_table, 0)
        counts = decode_responses(response_table)
        hashes = block.hashes()
        ngrams = list(islice(block.ngrams(hashes), order))
        log_probs = BackoffAutomaton(ngrams, counts, smoothing).traverse(hashes)
        doc_starts = np.flatnonzero(block.tokens == BEGIN)
        is_scored = block.tokens != BEGIN
        word_counts = counts[ngrams[0].ending]

        def sum_by_document(values: np.ndarray | int) -> np.ndarray:
            return np.add.reduceat(np.where(is_scored, values, 0), doc_starts)

        return pa.table(
            {
                "doc_id": block.docs.field("doc_id"),
                "held_out": block.docs.field("held_out"),
                "n_tokens": sum_by_document(1),
                "n_known": sum_by_document(word_counts > 0),
                "train_tokens": np.full(len(doc_starts), smoothing.tokens),
                "base_score": sum_by_document(np.log10(smoothing.unigram(word_counts))),
                "score": sum_by_document(log_probs),
            }
        )

    schema = (
        f"doc_id {docs.select('doc_id').dtypes[0][1]}, held_out boolean, n_tokens long, "
        "n_known long, train_tokens long, base_score double, score double"
    )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("sender"))
    return cogrouped.applyInArrow(score_block, schema)
