"""Tests for verbatim and reparameterised benchmark contamination, using synthetic questions."""

from __future__ import annotations

import random
import re

import pyarrow.parquet as pq
import pytest

from ridelens.llm.decontamination import drop_contaminated, flag_contamination
from ridelens.llm.queries import benchmark_leaks
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_benchmark,
    collect_by_id,
    make_documents,
    make_prose,
)

QUESTION_TEMPLATE = (
    "{} walks {} {} to the market and buys {} ripe melons from {}. On the way home {} drops some "
    "of them, so how many does {} still owe to the baker?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Mara", 3, "miles", 12, "Tom", "Mara", "Tom")


def flags(spark, texts, items, *columns):
    result = flag_contamination(
        make_documents(spark, texts), make_benchmark(spark, items)
    )
    return collect_by_id(result, *columns)


def test_flags_exactly_the_sample_documents_containing_benchmark_items(
    spark, sample, sample_texts
):
    def normalize(text):
        return " ".join(re.findall(r"\w+", text.casefold()))

    items = list(
        map(normalize, pq.read_table(f"{sample}/benchmark.parquet")["text"].to_pylist())
    )
    expected = [
        any(item in text for item in items) for text in map(normalize, sample_texts)
    ]
    assert (
        any(expected)
        and collect_by_id(benchmark_leaks(spark, sample), "contaminated") == expected
    )


def test_flags_reparameterised_items_only_if_substitutions_are_consistent(spark):
    cases = {
        BENCHMARK_ITEM: (True, False),
        BENCHMARK_ITEM.upper(): (True, False),
        BENCHMARK_ITEM.title().replace(" ", " |\n"): (True, False),
        QUESTION_TEMPLATE.format("Ines", "7.5", "km", "twenty", "Raj", "Ines", "Raj"): (
            True,
            True,
        ),
        QUESTION_TEMPLATE.format(
            "Mara", 9, "feet", "1,200", "Tom", "Mara", "Tom"
        ).lower(): (True, True),
        QUESTION_TEMPLATE.format("Ines", 7, "km", 20, "Raj", "Olga", "Wim"): (
            False,
            False,
        ),
        QUESTION_TEMPLATE.format("Ines", 7, "km", 20, "Ines", "Ines", "Ines"): (
            False,
            False,
        ),
        QUESTION_TEMPLATE.format(1, "Ines", "Raj", "km", 2, 1, 2): (False, False),
    }
    texts = [f"{make_prose(1)} {passage} {make_prose(2)}" for passage in cases]
    assert flags(
        spark, texts, [BENCHMARK_ITEM], "contaminated", "reparameterised"
    ) == list(cases.values())


@pytest.mark.parametrize("shortest", [4, 6, 9])
def test_overlap_counts_match_brute_force(spark, shortest):
    rng = random.Random(0)
    items = [rng.choices("xyz", k=size) for size in (shortest, 8, 15, 40, 40)]
    texts = [rng.choices("xyz", k=rng.randrange(400)) for _ in range(150)]

    def count_overlap(item, text):
        ngram_size, text = min(8, len(item)), "".join(text)
        starts = [
            s
            for s in range(len(item) - ngram_size + 1)
            if "".join(item[s : s + ngram_size]) in text
        ]
        matched_words = len(
            {start + offset for start in starts for offset in range(ngram_size)}
        )
        return matched_words if matched_words >= min(13, 0.7 * len(item)) else 0

    actual = flags(
        spark, list(map(" ".join, texts)), list(map(" ".join, items)), "matched_words"
    )
    assert actual == [
        max(count_overlap(item, text) for item in items) for text in texts
    ]


def test_detects_copies_with_insertions_and_ignores_short_quotes(spark):
    words = make_prose(3, 20).lower().split()
    texts = [
        words[:10] + ["inserted"] + words[10:],
        words[:13],
        words[:12],
        words[:12] * 3,
    ]
    actual = flags(
        spark, list(map(" ".join, texts)), [" ".join(words)], "matched_words"
    )
    assert actual == [20, 13, 0, 0]


def test_items_with_only_slot_values_require_verbatim_match(spark):
    numbers = " ".join(map(str, range(20)))
    texts = [numbers, " ".join(map(str, range(100, 120))), "STRASSE UND FUSS UND MASS"]
    actual = flags(spark, texts, [numbers, "Straße und Fuß und Maß"], "contaminated")
    assert actual == [True, False, True]


def test_ignores_degenerate_items_and_counts_duplicates_once(spark):
    items = [None, "", "two words", BENCHMARK_ITEM, BENCHMARK_ITEM]
    actual = flags(spark, [*EDGE_CASE_TEXTS, BENCHMARK_ITEM], items, "leaked_items")
    assert actual == [""] * len(EDGE_CASE_TEXTS) + ["3"]
    assert flags(spark, [BENCHMARK_ITEM], [], "contaminated") == [False]


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    docs = make_documents(
        spark,
        [BENCHMARK_ITEM, "clean", BENCHMARK_ITEM, "clean", None],
        [1, 1, None, None, 2],
    )
    clean_rows = collect_by_id(
        drop_contaminated(docs, make_benchmark(spark, [BENCHMARK_ITEM])),
        "doc_id",
        "text",
    )
    assert clean_rows == [(1, "clean"), (2, None), (None, "clean")]
