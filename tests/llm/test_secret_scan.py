"""Compare the combined automaton with Python's regular expressions. All credentials are fake."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from ridelens.llm.automata import Automaton
from ridelens.llm.queries import secret_findings
from ridelens.llm.secret_scan import (
    BASE_RULES,
    SecretRule,
    SecretScanner,
    find_secrets,
    redact_secrets,
)
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, make_documents, make_prose

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.IGNORECASE | re.ASCII), 2, 8),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]+"), 0, 32),
}


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in REFERENCE_RULES.items()
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def places(secrets):
    return [(secret["kind"], secret["start"], secret["end"]) for secret in secrets]


def test_sample_findings_match_regex_reference(spark, sample, sample_texts):
    expected = []
    for spans in map(plain_spans, sample_texts):
        spans_str = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        expected.append(
            (
                *map(spans_str.count, REFERENCE_RULES),
                sha256(spans_str.encode()).hexdigest(),
                spans_str,
            )
        )
    columns = "n_assign", "n_access", "n_hex", "base_sha256", "spans"
    assert collect_by_id(secret_findings(spark, sample), *columns) == expected


def test_random_fragments_match_regex_reference():
    fragments = [
        *"=: \"'\né\N{BUS}",
        "=",
        "token",
        "PassWd",
        "api_",
        "key",
        "toKen",
        "AKIA",
    ]
    fragments += ["secret=", "ABCDEF", "0123456789abcdef", "abc"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(5000)]
    texts += [
        "token=token: 0123456789",
        "token=" + "é" * 9,
        "x" * 245 + "token = " + "z" * 100_000,
    ]
    actual = SecretScanner(BASE_RULES).spans(pa.array(texts)).to_pylist()
    assert list(map(places, actual)) == list(map(plain_spans, texts))


@pytest.mark.parametrize(
    "pattern",
    [
        "a(b|cc)*a",
        "(?i)A{2,3}b?",
        "(?:a|b){3}",
        "[^a]c+",
        r"\x61.c{2,}",
        "(a*b*)*c",
        "a|",
    ],
)
def test_automata_match_regex_at_every_position(pattern):
    text = "".join(random.Random(1).choices("abc", k=700))
    regex, data = re.compile(pattern), text.encode()
    start_finder = Automaton.start_finder([[pattern]])
    anchored_dfa = Automaton.anchored(pattern)
    is_match_start = start_finder.accepts[
        start_finder.states(np.frombuffer(data[::-1], np.uint8))[::-1], 0
    ]
    for start in range(len(text)):
        ends = [
            end
            for end in range(start, len(text) + 1)
            if regex.fullmatch(text, start, end)
        ]
        assert is_match_start[start] == bool(ends)
        assert anchored_dfa.longest_match(data, start) == max(ends, default=start)


def test_automaton_has_minimal_state_count():
    # The textbook minimal DFA has four live states, plus a dead state for any other byte.
    assert len(Automaton.anchored("(a|b)*abb").transitions) == 5
    assert len(Automaton.anchored("ab|ab|a(b|b)").transitions) == 4


@pytest.mark.parametrize("value", ["^key", r"key\b", "k+?", "(?=k)k", r"(k)\1", "k*"])
def test_rejects_rules_with_unsupported_patterns(value):
    with pytest.raises(ValueError):
        SecretScanner([SecretRule("odd", value)])


def test_detects_additional_credential_types_without_false_positives(spark):
    fake_secrets = {
        "github": "ghp_" + "Xy3" * 12,
        "gitlab": "glpat-" + "Xy3z" * 5,
        "slack": "xoxb-" + "made-up-" * 3,
        "stripe": "sk_test_" + "Xy3" * 8,
        "google": "AIza" + "Xy3z_" * 7,
        "jwt": ".".join(["eyJ" + "Xy3" * 4] * 3),
        "bearer": "Bearer " + "Xy3" * 9,
        "url_login": "://someone:made-up@",
        "private_key": "-----BEGIN PRIVATE KEY-----\nbWFkZSB1cA==\n-----END PRIVATE KEY-----",
    }
    texts = [
        *(f"é {secret} é" for secret in fake_secrets.values()),
        *EDGE_CASE_TEXTS,
        make_prose(1, 5000),
    ]
    actual = list(
        map(
            places, collect_by_id(find_secrets(make_documents(spark, texts)), "secrets")
        )
    )
    assert actual[: len(fake_secrets)] == [
        [(kind, 2, 2 + len(s))] for kind, s in fake_secrets.items()
    ]
    assert not any(actual[len(fake_secrets) :])


def test_redaction_replaces_only_values_and_leaves_no_secrets(spark):
    texts = [
        f'é token = "{"0f" * 20}" and AKIA{"X" * 16}',
        "0f" * 16,
        "password: short",
        *EDGE_CASE_TEXTS,
    ]
    redacted_df = redact_secrets(make_documents(spark, texts))
    assert collect_by_id(redacted_df, "text") == [
        'é token = "[SECRET]" and [SECRET]',
        "[SECRET]",
        *texts[2:],
    ]
    assert not any(collect_by_id(find_secrets(redacted_df), "secrets"))
