"""Test the backoff automaton against a pure-Python implementation of the smoothing formula."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ridelens.llm.language_model import score_texts
from ridelens.llm.ngram_counts import count_ngrams, decode_responses, build_token_blocks
from ridelens.llm.queries import language_model_scores
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    WORDS,
    ascii_lower,
    collect_by_id,
    make_documents,
    make_prose,
    split_words,
)

COLUMNS = ("held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def compute_reference_scores(texts, held_out, order=3, prior=20.0):
    sequences = [(" begin", *split_words(ascii_lower(text)), " end") for text in texts]
    train_sequences = [
        sequence
        for sequence, is_held_out in zip(sequences, held_out)
        if not is_held_out
    ]
    ngram_counts = Counter(
        s[i : i + n]
        for s in train_sequences
        for n in range(1, order + 1)
        for i in range(len(s) - n + 1)
    )
    token_counts = Counter(
        token for sequence in train_sequences for token in sequence[1:]
    )
    total = token_counts.total()

    def probability(ngram):
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.1) / (total + 0.1 * (len(token_counts) + 1))
        context_count = ngram_counts[ngram[:-1]]
        backoff_prob = probability(ngram[1:])
        prior_weight = prior * math.sqrt(context_count)
        return (
            (ngram_counts[ngram] + prior_weight * backoff_prob)
            / (context_count + prior_weight)
            if context_count
            else backoff_prob
        )

    def score(sequence, n):
        ends = range(2, len(sequence) + 1)
        return sum(
            math.log10(probability(sequence[max(0, end - n) : end])) for end in ends
        )

    return [
        (
            is_held_out,
            len(s) - 1,
            sum(t in token_counts for t in s),
            total,
            score(s, 1),
            score(s, order),
        )
        for s, is_held_out in zip(sequences, held_out)
    ]


def assert_scores(actual, expected):
    np.testing.assert_allclose(
        collect_by_id(actual, *COLUMNS), expected, rtol=1e-10, atol=1e-12
    )


def test_sample_scores_match_reference(spark, sample, sample_texts):
    held_out = [zlib.crc32(str(n).encode()) % 10 == 0 for n in range(len(sample_texts))]
    assert_scores(
        language_model_scores(spark, sample),
        compute_reference_scores(sample_texts, held_out),
    )


@pytest.mark.parametrize(
    ("order", "block_bytes"), [(1, 10**6), (2, 1), (3, 500), (5, 10**6)]
)
def test_scores_do_not_depend_on_block_size(spark, order, block_bytes):
    rng = random.Random(order)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(rng.choices("abcAé", k=n * n)) for n in range(25)),
    ]
    texts += [texts[20], "never seen before", "a b unseen a b"]
    held_out = [n % 4 == 0 or n > 35 for n in range(len(texts))]
    condition = (col("doc_id") % 4 == 0) | (col("doc_id") > 35)
    actual = score_texts(
        make_documents(spark, texts), condition, order, 2.0, block_bytes=block_bytes
    )
    assert_scores(actual, compute_reference_scores(texts, held_out, order, 2.0))


@pytest.mark.parametrize("max_fan_out", [2, 3])
def test_scores_do_not_depend_on_max_fan_out(spark, max_fan_out):
    texts = [*EDGE_CASE_TEXTS, *(make_prose(n % 20, 40) for n in range(30))]
    options = {"block_bytes": 700, "max_fan_out": max_fan_out}
    actual = score_texts(
        make_documents(spark, texts), col("doc_id") % 5 == 0, order=2, **options
    )
    assert_scores(
        actual,
        compute_reference_scores(
            texts, [n % 5 == 0 for n in range(len(texts))], order=2
        ),
    )


def test_scores_are_zero_without_training_rows(spark):
    actual = score_texts(make_documents(spark, ["a b", None]), lit(True))
    assert collect_by_id(actual, *COLUMNS) == [
        (True, 3, 0, 0, 0.0, 0.0),
        (True, 1, 0, 0, 0.0, 0.0),
    ]


def test_word_order_affects_ngram_score_but_not_unigram_baseline(spark):
    def sample_markov_chain(seed):
        steps = random.Random(seed).choices([1, 2, 7], k=200)
        return [WORDS[index % 50] for index in np.cumsum(steps)]

    texts = [
        sample_markov_chain(0),
        random.Random(0).sample(sample_markov_chain(0), 200),
        *map(sample_markov_chain, range(1, 100)),
    ]
    actual = score_texts(
        make_documents(spark, list(map(" ".join, texts))), col("doc_id") < 2
    )
    (base_score, score), (shuffled_base_score, shuffled_score) = collect_by_id(
        actual, "base_score", "score"
    )[:2]
    assert (
        shuffled_score < base_score == pytest.approx(shuffled_base_score)
        and base_score < score
    )


def test_shards_stay_balanced_with_skewed_word_frequencies(spark):
    docs = make_documents(
        spark, [make_prose(n, 400).replace(" ", " the ") for n in range(100)]
    )
    responses = count_ngrams(build_token_blocks(docs, lit(False), 50_000), 3, 4096)[
        0
    ].toArrow()
    shards = responses["shard"].to_numpy()
    sizes = [
        len(decode_responses(responses.filter(shards == shard)))
        for shard in set(shards)
    ]
    assert len(sizes) == 8 and max(sizes) < 1.2 * min(sizes)
