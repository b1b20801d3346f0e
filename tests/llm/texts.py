"""Helpers for building small test corpora. All words, names and documents are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zé ül".split()
WORDS = [a + b + c for c in ("", *_SYLLABLES) for a in _SYLLABLES for b in _SYLLABLES]
_WEIGHTS = [1 / (rank + 5) for rank in range(len(WORDS))]
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Edge cases: null, empty and whitespace-only texts, non-ASCII whitespace, letters whose Unicode
# lowercase is ASCII, characters outside the Basic Multilingual Plane, and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "  two\twords\n",
    "a b c\x85d\x1ce f",
    "K İ ÉCOLE École école ß",
    "\N{BUS} x\N{BUS}\N{BUS} \U00020000 a\x00b",
    "same\nsame\n\n\nsame \nsame\r\n \n ",
    "la la la la la la la",
]


def make_prose(seed: int, n_words: int = 120) -> str:
    """Generate sentences and paragraphs with a Zipf-like word frequency distribution."""
    rng = random.Random(seed)
    words = rng.choices(WORDS, _WEIGHTS, k=n_words)
    parts = []
    for start in range(0, n_words, 11):
        parts += [
            " ".join(words[start : start + 11]).capitalize(),
            rng.choice([". ", ". ", ".\n"]),
        ]
    return "".join(parts).rstrip()


def make_junk(seed: int, n_words: int = 120) -> str:
    """Generate low-quality text by corrupting prose in one of four ways, chosen by the seed."""
    words = make_prose(seed, n_words).split()
    return [
        " | ".join(words),
        " ".join(word + "###" for word in words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(words[:4] * (n_words // 4)),
    ][seed % 4]


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_dataframe(
    spark: SparkSession, **columns: tuple[Sequence, pa.DataType]
) -> DataFrame:
    arrays = {
        name: pa.array(values, dtype) for name, (values, dtype) in columns.items()
    }
    return spark.createDataFrame(pa.table(arrays))


def make_documents(
    spark: SparkSession, texts: Sequence, ids: Sequence | None = None
) -> DataFrame:
    ids = range(len(texts)) if ids is None else ids
    return make_dataframe(
        spark, doc_id=(ids, pa.int64()), text=(texts, pa.string())
    ).coalesce(2)


def make_labels(
    spark: SparkSession, labels: Sequence, ids: Sequence | None = None
) -> DataFrame:
    ids = range(len(labels)) if ids is None else ids
    return make_dataframe(spark, doc_id=(ids, pa.int64()), quality=(labels, pa.int32()))


def make_benchmark(spark: SparkSession, texts: Sequence) -> DataFrame:
    return make_documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def pages(spark: SparkSession, urls: Sequence, html: Sequence) -> DataFrame:
    ids = range(len(urls))
    return make_dataframe(
        spark,
        page_id=(ids, pa.int64()),
        url=(urls, pa.string()),
        html=(html, pa.string()),
    )


def collect_by_id(df: DataFrame, *columns: str) -> list:
    """Collect ``columns`` as tuples (scalars for one column), sorted by ``df``'s first column."""
    rows = df.toArrow().sort_by(df.columns[0]).select(columns).to_pylist()
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]] for row in rows
    ]
