"""Credential detection and redaction with one deterministic finite automaton (DFA) for all rules.

A single pass finds match start offsets, at one table lookup per byte regardless of the number of
rules. Only those few candidates are then scanned forward to find their ends. No shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from ridelens.llm.automata import TEXT_SEPARATOR, Automaton
from ridelens.llm.blocks import to_list_array, map_blocks, to_struct_array
from ridelens.llm.corpus import clean_text, with_struct_fields


class SecretRule(NamedTuple):
    """A rule matching the prefix pattern ``lead`` directly followed by ``value``; both are greedy.

    A rule's matches are leftmost and non-overlapping. Those with a value shorter than
    ``min_length`` bytes are then dropped, which needs far fewer states than counted repetition.
    """

    kind: str
    value: str
    min_length: int = 1
    lead: str = ""


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"[A-Za-z0-9+/_.=-]+",
        8,
        lead=r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Documented formats of other common credentials.
SECRET_RULES = (
    *BASE_RULES,
    SecretRule("github", r"(gh[pousr]|github_pat)_[A-Za-z0-9_]+", 24),
    SecretRule("gitlab", r"glpat-[A-Za-z0-9_-]+", 26),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 20),
    SecretRule("stripe", r"[rs]k_(live|test)_[A-Za-z0-9]+", 24),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", 39),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 36),
    SecretRule("bearer", r"[A-Za-z0-9+/_.=~-]+", 24, lead=r"Bearer\x20+"),
    SecretRule("url_login", r"[^\s/:@]+:[^\s/@]+@", 6, lead=r"://"),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\\\s]+-----END [A-Z ]*PRIVATE KEY-----",
    ),
)


class SecretScanner:
    """Rules compiled into DFA transition tables, for scanning blocks of texts inside a task."""

    def __init__(self, rules: Sequence[SecretRule]) -> None:
        self._rules = rules
        self._starts = Automaton.start_finder(
            [(rule.lead, rule.value) for rule in rules]
        )
        self._leads = [Automaton.anchored(rule.lead) for rule in rules]
        self._values = [Automaton.anchored(rule.value) for rule in rules]
        if self._starts.accepts[0].any():
            raise ValueError("a secret rule must not match the empty text")

    def spans(self, texts: pa.StringArray) -> pa.Array:
        """Return the secret spans in each text, with offsets in code points."""
        joined = _join_texts(texts)
        matches = np.array(sorted(self._matches(joined)), np.int64).reshape(-1, 4)
        start, rule_index, value_start, end = matches.T
        data = np.frombuffer(joined, np.uint8)
        text_starts = np.r_[0, np.flatnonzero(data == TEXT_SEPARATOR[0]) + 1]
        continuation_offsets = np.flatnonzero(data >> 6 == 2)
        text_index = np.searchsorted(text_starts, start, "right") - 1
        offsets = np.array([text_starts[text_index], start, value_start, end])
        offsets -= np.searchsorted(continuation_offsets, offsets)
        start, value_start, end = offsets[1:] - offsets[0]
        kind = pa.array([rule.kind for rule in self._rules]).take(rule_index)
        spans = to_struct_array(
            kind=kind, start=start, end=end, value_start=value_start
        )
        return to_list_array(spans, np.bincount(text_index, minlength=len(texts)))

    def redact(self, texts: pa.StringArray, placeholder: str) -> pa.Array:
        """Replace each secret value with ``placeholder``, merging overlapping spans."""
        joined, chunks, cursor = _join_texts(texts), [], 0
        for value_start, end in sorted(match[2:] for match in self._matches(joined)):
            if value_start >= cursor:
                chunks.append(joined[cursor:value_start])
            cursor = max(cursor, end)
        return pa.array(
            placeholder.encode().join([*chunks, joined[cursor:]]).split(TEXT_SEPARATOR),
            pa.string(),
        )

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield ``(start, rule_index, value_start, end)`` for each secret, using byte offsets."""
        states = self._starts.states(np.frombuffer(data, np.uint8)[::-1])[::-1]
        candidates = np.flatnonzero(self._starts.accepts.any(axis=1)[states])
        for rule_index, rule in enumerate(self._rules):
            end = 0
            for start in candidates[
                self._starts.accepts[states[candidates], rule_index]
            ].tolist():
                if start >= end:
                    value_start = self._leads[rule_index].longest_match(data, start)
                    end = self._values[rule_index].longest_match(data, value_start)
                    if end - value_start >= rule.min_length:
                        yield start, rule_index, value_start, end


def find_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = SECRET_RULES
) -> DataFrame:
    """Add a ``secrets`` array of structs with ``kind``, ``start``, ``end`` and ``value_start``.

    Offsets are zero-based, in code points and end-exclusive; ``start`` includes the rule's prefix.
    The array is sorted by start and then by rule order, and is empty for null and empty texts.
    """
    schema = "array<struct<kind string, start long, end long, value_start long>>"
    secrets = map_blocks(clean_text(), SecretScanner(rules).spans, schema)
    return with_struct_fields(docs, struct(secrets.alias("secrets")))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    placeholder: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret value in ``text`` with ``placeholder``. A null text stays null."""
    scanner = SecretScanner(rules)
    redacted = map_blocks(
        clean_text(), lambda texts: scanner.redact(texts, placeholder), "string"
    )
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def _join_texts(texts: pa.StringArray) -> bytes:
    return TEXT_SEPARATOR.join(texts.cast(pa.binary()).to_pylist())
