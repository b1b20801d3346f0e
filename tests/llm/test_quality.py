"""Test the quality rules against reference counts, and both models on held-out documents."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when, xxhash64

from ridelens.llm.corpus import bounded_sample, in_fold, read_table
from ridelens.llm.quality_ranking import (
    Features,
    RankingSettings,
    describe_texts,
    fit_pairwise_ranker,
    rank_quality,
)
from ridelens.llm.quality_rules import (
    BASE_COUNTS,
    IsolationForest,
    RuleSettings,
    drop_low_quality,
    evaluate_quality,
)
from ridelens.llm.queries import quality_scores, quality_verdicts
from ridelens.llm.thresholds import ScoreHistogram
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_junk,
    make_labels,
    make_prose,
    split_words,
)


def plain_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for k in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
    return *counts, len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)


def test_rule_statistics_match_reference_on_sample(spark, sample, sample_texts):
    actual = collect_by_id(quality_verdicts(spark, sample), *BASE_COUNTS, "base_failed")
    assert actual == list(map(plain_counts, sample_texts))


def test_rule_statistics_match_reference_on_edge_cases_and_boundaries(spark):
    unique_words = [f"w{n}" for n in range(50)]
    boundary_cases = [
        unique_words,
        unique_words[:49],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a b",
        "c a b c",
        make_prose(1, 400_000),
        *map(" ".join, boundary_cases),
    ]
    actual = collect_by_id(
        evaluate_quality(make_documents(spark, texts), make_labels(spark, [])),
        *BASE_COUNTS,
        "base_failed",
    )
    assert actual == list(map(plain_counts, texts))
    assert [row[-1] for row in actual[-4:]] == [False, True, False, True]


def test_isolation_forest_classifies_held_out_sample_documents(spark, sample):
    labels_df = read_table(spark, sample, "labels")
    result_df = evaluate_quality(
        read_table(spark, sample, "documents"), labels_df.filter(~in_fold(2))
    )
    held_out_df = result_df.filter("not base_failed").join(
        labels_df.filter(in_fold(2)), "doc_id"
    )
    assert set(collect_by_id(held_out_df, "quality", "kept")) == {(0, False), (1, True)}


def test_filter_keeps_clean_documents_and_drops_unlabelled_junk(spark):
    texts = [make_junk(n) if n % 5 == 0 else make_prose(n, 60 + n) for n in range(300)]
    labels_df = make_labels(spark, [int(n % 5 > 0) for n in range(100)])
    retained_ids = collect_by_id(
        drop_low_quality(make_documents(spark, texts), labels_df), "doc_id"
    )
    assert retained_ids == [n for n in range(300) if n % 5]


def test_keeps_clean_documents_when_labels_are_empty(spark):
    docs_df = make_documents(spark, [make_prose(n) for n in range(40)])
    assert all(collect_by_id(evaluate_quality(docs_df, make_labels(spark, [])), "kept"))


def test_anomaly_score_increases_with_distance_even_on_constant_feature():
    points = np.column_stack(
        [np.random.default_rng(0).normal(size=1000), np.zeros(1000)]
    )
    forest = IsolationForest(points, np.array([0.01, 0.01]), RuleSettings())
    centre_score, tail_score, outlier_score, off_axis_score = forest.anomaly(
        np.array([[0, 0], [2.5, 0], [30, 0], [0, 1]])
    )
    assert centre_score < 0.5 < tail_score < outlier_score and off_axis_score > 0.8


def test_thresholds_are_midpoints_between_adjacent_scores(spark):
    rows = [
        (0.1, False),
        (0.2, False),
        (0.2, None),
        (0.6, True),
        (0.9, True),
        (7.0, None),
    ]
    scores_df = spark.createDataFrame(rows, "score double, is_good boolean")
    histogram = ScoreHistogram.of(scores_df, col("score"), 0.0, 1.0)
    assert (
        histogram.best_cut() == histogram.quantile(0.5) == pytest.approx(0.4, abs=1e-3)
    )
    assert histogram.share_below(0.95) == 5 / 6


def test_ranker_predicts_held_out_labels_without_leakage(spark, sample, tmp_path):
    labels_df = read_table(spark, sample, "labels")
    scores_df = quality_scores(spark, sample)
    rows = collect_by_id(scores_df, "doc_id", "held_out", "score", "predicted")
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    confusion_matrix = Counter(
        collect_by_id(
            scores_df.filter("held_out").join(labels_df, "doc_id"),
            "quality",
            "predicted",
        )
    )
    assert (
        confusion_matrix[0, 0] >= 5 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] >= 30 * confusion_matrix[1, 0]
    )

    flipped_label = when(in_fold(5), 1 - col("quality")).otherwise(col("quality"))
    labels_df.withColumn("quality", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = read_table(spark, sample, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_by_id(quality_scores(spark, str(tmp_path)), "score") == [
        row[2] for row in rows
    ]


def test_ranker_learns_spam_words_not_captured_by_text_statistics(spark):
    def make_spam(seed):
        words = make_prose(seed).split(" ")
        rng = random.Random(seed)
        for position in rng.sample(range(len(words)), 12):
            words[position] = rng.choice(["offer", "cheap", "prize", "bonus"])
        return " ".join(words)

    texts = [make_spam(n) if n % 3 == 0 else make_prose(n) for n in range(600)]
    true_labels = [int(n % 3 > 0) for n in range(600)]
    predicted = collect_by_id(
        rank_quality(
            make_documents(spark, texts), make_labels(spark, true_labels[:450])
        ),
        "predicted",
    )
    assert np.mean(np.equal(predicted, true_labels)[450:]) > 0.9


def test_ranker_recovers_total_order_from_adjacent_pairs():
    texts = [" ".join(["plain"] * (50 - 5 * n) + ["###"] * 5 * n) for n in range(8)]
    raw_features = describe_texts(pa.array(texts))
    ranker = fit_pairwise_ranker(
        raw_features, np.arange(7), np.arange(1, 8), penalty=1e-3
    )
    scores = Features.of(raw_features, ranker.knots).times(ranker.weights)
    assert (np.diff(scores) < 0).all()


def test_reject_share_sets_fraction_of_documents_rejected(spark):
    docs_df = make_documents(
        spark, [make_junk(n) if n < 20 else make_prose(n) for n in range(200)]
    )
    labels_df = make_labels(spark, [0] * 20 + [1] * 20)
    predicted = collect_by_id(
        rank_quality(docs_df, labels_df, RankingSettings(reject_share=0.4)), "predicted"
    )
    assert predicted[:20] == [0] * 20 and predicted.count(0) == pytest.approx(80, abs=2)


def test_all_scores_are_equal_without_valid_labels_for_both_classes(spark):
    labels_df = make_labels(spark, [1, 0, 1, None], [0, 1, 1, 2])
    scores_df = rank_quality(
        make_documents(spark, [make_prose(0), make_junk(1), None]), labels_df
    )
    assert collect_by_id(scores_df, "score", "predicted") == [(0.5, 1)] * 3


def test_bounded_sample_returns_rows_with_lowest_hashes(spark):
    df = spark.range(50_000)
    expected = df.orderBy(xxhash64("id", lit(3))).take(40)
    assert bounded_sample(df.repartition(7), 40, seed=3).collect() == expected
    assert bounded_sample(df.filter("id < 5"), 40, seed=3).count() == 5
