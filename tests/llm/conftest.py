"""Fixtures for the text operators."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from ridelens.llm.bpe import BpeVocabulary
from ridelens.llm.queries import BPE_TOKENIZER


@pytest.fixture(scope="session")
def sample_texts(sample) -> list[str]:
    return (
        pq.read_table(f"{sample}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


@pytest.fixture(scope="session")
def vocabulary() -> BpeVocabulary:
    return BpeVocabulary.load(BPE_TOKENIZER)
