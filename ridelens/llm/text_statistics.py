"""Text count and ratio features used by the quality operators.

Words are delimited by ASCII whitespace. No statistic depends on a word list, so the same features
work for any language that separates words with spaces.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ridelens.llm.blocks import TextSegments, dense_ids, utf8_bytes

Counts = Mapping[str, np.ndarray]

# UTF-8 leading bytes of each character class. Together they cover all non-whitespace characters.
_CHARACTER_CLASSES = {
    "n_lower": string.ascii_lowercase.encode(),
    "n_upper": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
    "n_other_marks": b"\"'()+-/=@[\\]^_`{}~",
    "n_controls": bytes([*range(0x09), *range(0x0E, 0x20), 0x7F]),
    "n_non_ascii": bytes(range(0xC0, 0x100)),
}
_WORD_PATTERNS = {
    "n_symbol_words": r"[#*$%&|<>]",
    "n_letterless_words": r"^[\x00-@\[-`{-\x7f]+$",
    "n_shouted_words": r"^[^a-z]*[A-Z]{2}[^a-z]*$",
    "n_short_words": r"^.{1,3}$",
}
_ENDS_SENTENCE = r"""[.!?]["')]?\s*$"""


class Ratio(NamedTuple):
    """A ratio of two counts. Differences below ``tolerance`` are treated as noise."""

    numerator: str
    denominator: str
    tolerance: float = 0.0


def compute_text_counts(texts: pa.StringArray) -> dict[str, np.ndarray]:
    """Return character, word and line counts for each text, keyed by statistic name."""
    words = TextSegments.words(texts)
    lines = TextSegments.lines(texts)
    counts = _character_counts(texts)
    counts["word_chars"] = sum(counts.values())
    n_letters = counts["n_lower"] + counts["n_upper"] + counts["n_non_ascii"]
    text_indices, frequencies = words.frequencies()
    max_word_frequency = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_frequency, text_indices, frequencies)
    return {
        **counts,
        **{
            name: words.count_matching(pattern)
            for name, pattern in _WORD_PATTERNS.items()
        },
        "n_non_letters": counts["word_chars"] - n_letters,
        "n_words": words.count(),
        "n_distinct_words": np.bincount(text_indices, minlength=len(texts)),
        "n_top_word": max_word_frequency,
        "n_repeat_words": words.count(_in_repeated_window(words)),
        "n_lines": lines.count(),
        "n_dup_lines": lines.count()
        - np.bincount(lines.frequencies()[0], minlength=len(texts)),
        "n_closed_lines": lines.count_matching(_ENDS_SENTENCE),
    }


def ratio_matrix(counts: Counts, ratios: Iterable[Ratio]) -> np.ndarray:
    """Build a feature matrix with one row per text and one column per ratio; 0/0 gives 0."""
    return np.column_stack(
        [
            counts[ratio.numerator] / np.maximum(counts[ratio.denominator], 1)
            for ratio in ratios
        ]
    )


def _character_counts(texts: pa.StringArray) -> dict[str, np.ndarray]:
    data, offsets = utf8_bytes(texts)
    byte_counts = np.array(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    return {
        name: byte_counts[:, list(lead_bytes)].sum(axis=1)
        for name, lead_bytes in _CHARACTER_CLASSES.items()
    }


def _in_repeated_window(words: TextSegments) -> np.ndarray:
    """Return a mask of the words in any trigram that occurs more than once in the same text."""
    ids = words.ids
    text_indices = words.owners
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(text_indices[:-2] == text_indices[2:])
    bigrams = dense_ids(ids[starts] * vocab_size + ids[starts + 1])
    trigrams = dense_ids(
        (bigrams * vocab_size + ids[starts + 2]) * words.n_texts + text_indices[starts]
    )
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(ids), bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask
