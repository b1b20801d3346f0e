"""Compare the positional-index license scanner with a brute-force scan of every word position."""

from __future__ import annotations

import math
import random
import re

import pytest

from ridelens.llm.license_scan import inverse_document_frequencies, scan_licenses
from ridelens.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from ridelens.llm.queries import license_findings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_documents,
    make_prose,
)

PHRASES = {
    "mit": "mit license",
    "apache": "apache license",
    "gpl": "general public license",
}
BASE_COLUMNS = ("n_words", "n_base", "first_word", "last_word", "base_labels")


def plain_base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    matches = {
        start: label
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if " ".join(words[start : start + phrase.count(" ") + 1]) == phrase
    }
    bounds = min(matches, default=None), max(matches, default=None)
    return len(words), len(matches), *bounds, sorted(set(matches.values()))


def test_sample_findings_match_brute_force(spark, sample, sample_texts):
    actual = collect_by_id(
        license_findings(spark, sample), *BASE_COLUMNS, "labels", "score"
    )
    expected = [(*row[:-1], ",".join(row[-1])) for row in map(plain_base, sample_texts)]
    assert [row[:5] for row in actual] == expected
    for text, (*_, base_labels, labels, score) in zip(sample_texts, actual):
        assert not base_labels or set(base_labels.split(",")) <= set(labels.split(","))
        assert ("cc-by-nc-4.0" in labels) == ("cc by-nc 4.0" in text.lower())
        assert 0 <= score <= 1 and (score > 0) == bool(labels)


def test_random_and_edge_case_texts_match_brute_force(spark):
    rng = random.Random(0)
    words = "MIT mit License LICENSE licenses apache General public émit MİT x".split()
    separators = [" ", " ", "-", "_\n", " ", ""]
    texts = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(60))
        )
        for _ in range(400)
    ]
    texts += [*EDGE_CASE_TEXTS, "mit license " * 20_000]
    assert collect_by_id(
        scan_licenses(make_documents(spark, texts)), *BASE_COLUMNS
    ) == list(map(plain_base, texts))


def test_detects_every_notice_standalone_and_embedded_in_prose(spark):
    notices = [re.sub("[{}]", "", template.text) for template in NOTICE_TEMPLATES]
    texts = [
        *notices,
        *(
            f"{make_prose(1)}\n# {notice.upper()}\n{make_prose(2)}"
            for notice in notices
        ),
    ]
    actual = collect_by_id(
        scan_licenses(make_documents(spark, texts)), "labels", "base_labels", "score"
    )
    for template, (labels, base_labels, score) in zip(NOTICE_TEMPLATES * 2, actual):
        assert set(labels) == {template.label, *base_labels} and score == 1


def test_key_phrases_are_required_and_optional_words_only_increase_score(spark):
    cases = {
        "Apache License 2.0 applies": ["apache", "apache-2.0"],
        "Licensed under the Apache License, Version 1.1": ["apache"],
        "Apache License " + "filler " * 20 + "Version 2.0": ["apache"],
        "Licensed under the Apache Software Terms, Version 2.0": [],
        "all rights are reserved": [],
        "Photo: CC BY-SA 4.0": ["cc-by-sa-4.0"],
    }
    actual = collect_by_id(
        scan_licenses(make_documents(spark, list(cases))), "labels", "score"
    )
    assert [labels for labels, _ in actual] == list(cases.values())
    assert actual[1][1] == 0.5 and 0.4 < actual[-1][1] < 1


def test_idf_counts_documents_rather_than_occurrences(spark):
    idf = inverse_document_frequencies(
        make_documents(spark, ["A a a", "a b", None]), "abc"
    )
    assert idf == pytest.approx(
        {w: 1 + math.log(4 / n) for w, n in zip("abc", (3, 2, 1))}
    )


def test_custom_templates_require_key_phrase(spark):
    docs_df = make_documents(spark, ["see the Madeup terms"])
    template = LicenseTemplate("own", "the {madeup} terms")
    assert collect_by_id(scan_licenses(docs_df, [template]), "labels") == [["own"]]
    with pytest.raises(ValueError, match="lacks a key phrase"):
        scan_licenses(docs_df, [template._replace(text="the madeup terms")])
