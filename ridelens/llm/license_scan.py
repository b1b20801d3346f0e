"""Licence detection through a positional index of rare words, in built-in functions only.

One pass counts in how many documents each licence word occurs. Each template is then indexed under
two *anchors*, the highest-IDF words of its rarest key phrase, which every true match must contain.
The second pass looks up a document's anchors, intersects their postings by the template start that
they imply, and verifies the key phrases around each such start. No text is shuffled, and the index
is as small as the list of templates.
"""

from __future__ import annotations

import math
import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    concat,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    map_from_arrays,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    zip_with,
)

from ridelens.llm.corpus import let, clean_text, with_struct_fields
from ridelens.llm.license_templates import (
    BASE_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def inverse_document_frequencies(
    docs: DataFrame, vocabulary: Iterable[str]
) -> dict[str, float]:
    """The IDF of each word of ``vocabulary`` over all ``docs``; always positive."""
    counts = dict.fromkeys(vocabulary, 0)
    present = array_distinct(
        F.filter(_tokenize_column(), lambda word: word.isin(*counts))
    )
    # The empty word is in every document, and so counts them in the same pass.
    found = docs.select(explode(array_append(present, "")).alias("word"))
    counts.update(found.groupBy("word").count().collect())
    total = counts.pop("", 0)
    return {
        word: 1 + math.log((1 + total) / (1 + count)) for word, count in counts.items()
    }


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseTemplate] = NOTICE_TEMPLATES,
    slack: int = 4,
    min_coverage: float = 0.4,
) -> DataFrame:
    """``docs`` with the licences that each whole text names or states.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z in lower case. A
    template matches if all its key phrases lie within ``slack`` words of where it would stand, and
    the words found there carry ``min_coverage`` of its IDF. These columns are added:

    * ``n_words``, and ``matches``: the ``label``, ``start`` word and ``score`` of each match;
    * ``n_base``, ``first_word``, ``last_word`` and ``base_labels``: the number of places where a
      licence family is named, their smallest and largest start from 0, and their labels;
    * ``labels`` of all matches, distinct and sorted, and the best ``score`` from 0 to 1.

    A text without a match, also a null or empty one, has no labels, null starts and score 0.
    """
    templates = [*BASE_TEMPLATES, *notices]
    idf = inverse_document_frequencies(
        docs, (w for t in templates for w in _tokenize_text(t.text))
    )
    described = array(
        *(_template_to_struct(t, idf, t in BASE_TEMPLATES) for t in templates)
    )

    def scan(words: Column) -> Column:
        matches = transform(
            _find_candidates(words, _build_postings(templates, idf)),
            lambda place: _verify_candidate(
                words, place["start"], described[place["template"]], slack
            ),
        )
        matches = F.filter(
            matches, lambda m: m["has_phrases"] & (m["coverage"] >= min_coverage)
        )
        return let(matches, lambda found: _summarise_matches(found, size(words)))

    return with_struct_fields(docs, let(_tokenize_column(), scan))


def _tokenize_column() -> Column:
    lowered = translate(clean_text(), string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _tokenize_text(text: str) -> list[str]:
    return re.findall(_WORD, text.translate(_ASCII_LOWER))


def _extract_key_phrases(template: LicenseTemplate) -> list[list[tuple[int, str]]]:
    """The words of each key phrase, with their offsets in the template."""
    phrases = [
        list(
            enumerate(
                _tokenize_text(phrase[0]),
                len(_tokenize_text(template.text[: phrase.start()])),
            )
        )
        for phrase in re.finditer(r"\{[^}]*\}", template.text)
    ]
    if not phrases or not all(phrases):
        raise ValueError(
            f"a template for {template.label} lacks a key phrase in braces"
        )
    return phrases


def _build_postings(
    templates: Sequence[LicenseTemplate], idf: Mapping[str, float]
) -> list[dict[str, list[list[int]]]]:
    """For first and for second anchors: the templates and offsets under which a word is indexed."""
    postings = [defaultdict(list), defaultdict(list)]
    for number, template in enumerate(templates):
        rarest = [
            sorted(phrase, key=lambda w: -idf[w[1]])[:2]
            for phrase in _extract_key_phrases(template)
        ]
        anchors = max(rarest, key=lambda pair: sum(idf[word] for _, word in pair))
        for index, (offset, word) in zip(postings, (anchors[0], anchors[-1])):
            index[word].append([number, offset])
    return postings


def _template_to_struct(
    template: LicenseTemplate, idf: Mapping[str, float], is_base: bool
) -> Column:
    words = sorted(set(_tokenize_text(template.text)))
    total = sum(idf[word] for word in words)
    phrases = [
        " ".join(word for _, word in phrase)
        for phrase in _extract_key_phrases(template)
    ]
    fields = {
        "label": template.label,
        "is_base": is_base,
        "confidence": template.confidence,
        "length": len(_tokenize_text(template.text)),
        "phrases": [f" {phrase} " for phrase in phrases],
        "words": [f" {word} " for word in words],
        "weights": [idf[word] / total for word in words],
    }
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _find_candidates(
    words: Column, postings: Sequence[Mapping[str, list[list[int]]]]
) -> Column:
    """Each ``template`` and ``start`` at which both of the template's anchors stand."""
    anchors = sorted(set().union(*postings))
    hits = array_compact(
        transform(words, lambda word, at: when(word.isin(anchors), at))
    )

    def implied(positions: Column, index: Mapping[str, list[list[int]]]) -> Column:
        lookup = map_from_arrays(lit(list(index)), lit(list(index.values())))

        def places(at: Column) -> Column:
            return transform(
                try_element_at(lookup, words[at]),
                lambda p: struct(p[0].alias("template"), (at - p[1]).alias("start")),
            )

        return flatten(array_compact(transform(positions, places)))

    def intersection(positions: Column) -> Column:
        # Sorted and compared with its neighbours, since array_intersect is quadratic on structs.
        merged = sort_array(concat(*(implied(positions, index) for index in postings)))
        return let(
            merged, lambda both: F.filter(both, lambda p, i: p == get(both, i + 1))
        )

    return let(hits, intersection)


def _verify_candidate(
    words: Column, start: Column, template: Column, slack: int
) -> Column:
    first = greatest(start - slack, lit(0))
    near = F.slice(words, first + 1, start + template["length"] + slack - first)

    def compare(window: Column) -> Column:
        weights = zip_with(
            template["words"],
            template["weights"],
            lambda w, x: window.contains(w).cast("int") * x,
        )
        coverage = F.round(aggregate(weights, lit(0.0), lambda total, x: total + x), 6)
        return struct(
            template["label"].alias("label"),
            start.cast("long").alias("start"),
            (coverage * template["confidence"]).alias("score"),
            coverage.alias("coverage"),
            template["is_base"].alias("is_base"),
            forall(template["phrases"], lambda p: window.contains(p)).alias(
                "has_phrases"
            ),
        )

    return let(concat(lit(" "), array_join(near, " "), lit(" ")), compare)


def _summarise_matches(matches: Column, n_words: Column) -> Column:
    base = F.filter(matches, lambda match: match["is_base"])
    return struct(
        n_words.cast("long").alias("n_words"),
        size(base).cast("long").alias("n_base"),
        array_min(base["start"]).alias("first_word"),
        array_max(base["start"]).alias("last_word"),
        sort_array(array_distinct(base["label"])).alias("base_labels"),
        sort_array(array_distinct(matches["label"])).alias("labels"),
        coalesce(array_max(matches["score"]), lit(0.0)).alias("score"),
        transform(matches, lambda match: match.dropFields("has_phrases")).alias(
            "matches"
        ),
    )
