"""Test the corpus pipeline on synthetic documents with one injected case per stage."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from ridelens.llm.bpe import decode_documents
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_benchmark,
    collect_by_id,
    make_documents,
    make_junk,
    make_labels,
    make_prose,
)

BENCHMARK_ITEM = make_prose(900, 30)
CLEAN_TEXTS = [make_prose(n, 200) for n in range(60)]
JUNK_TEXTS = [make_junk(n, 200) for n in range(8)]
# This is a fake credential for testing.
TEXT_WITH_SECRET = make_prose(70) + ' token = "' + "0f" * 20 + '"'


@pytest.fixture
def corpus(spark, tmp_path):
    def write_corpus(texts):
        docs_df = make_documents(spark, texts).withColumns(
            {"lang": lit("xx"), "n_chars": length("text").cast("long"), "key": lit(1)}
        )
        docs_df.union(docs_df.filter("doc_id = 0")).write.parquet(
            f"{tmp_path}/documents.parquet"
        )
        labels_df = make_labels(spark, [1] * 40 + [0] * 4, [*range(40), *range(60, 64)])
        labels_df.write.parquet(f"{tmp_path}/labels.parquet")
        make_benchmark(spark, [BENCHMARK_ITEM]).write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_corpus


def test_each_stage_handles_injected_case_and_preserves_clean_documents(
    spark, corpus, vocabulary
):
    long_text = make_prose(71, 5000)
    injected_texts = [
        TEXT_WITH_SECRET,
        long_text,
        long_text + " more",
        CLEAN_TEXTS[5],
        f"{make_prose(72)} {BENCHMARK_ITEM}",
    ]
    corpus_dir = corpus([*CLEAN_TEXTS, *JUNK_TEXTS, *injected_texts, *EDGE_CASE_TEXTS])
    tokens_df = corpus_pipeline.run(spark, corpus_dir, f"{corpus_dir}/output")

    *stage_dfs, _ = (
        spark.read.parquet(f"{corpus_dir}/output/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        df.columns == ["doc_id", "text", "lang", "n_chars", "key"] for df in stage_dfs
    )
    assert collect_by_id(stage_dfs[0], "doc_id") == [0, *range(60), 68, 69, 70, 71, 72]
    assert collect_by_id(stage_dfs[1], "doc_id") == [*range(60), 68, 69, 72]
    assert collect_by_id(stage_dfs[2], "doc_id") == [*range(60), 68, 69]
    expected_texts = [*CLEAN_TEXTS, make_prose(70) + ' token = "[SECRET]"', long_text]
    assert collect_by_id(stage_dfs[3], "text", "n_chars") == [
        (text, len(text)) for text in expected_texts
    ]
    decoded = collect_by_id(
        decode_documents(tokens_df, vocabulary), "decoded", "decodes_exactly"
    )
    assert decoded == [(text, True) for text in expected_texts]


def test_returns_no_rows_when_first_stage_drops_all_documents(spark, corpus):
    assert corpus_pipeline.run(spark, corpus(EDGE_CASE_TEXTS)).collect() == []
