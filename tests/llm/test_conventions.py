"""Contract tests for all document operators: edge-case rows, extra columns and empty tables."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import lit

from ridelens.llm import (
    bpe,
    decontamination,
    quality_rules,
    queries,
    secret_scan,
    simhash,
)
from ridelens.llm.corpus import in_fold, read_table
from ridelens.llm.language_model import score_texts
from ridelens.llm.license_scan import scan_licenses
from ridelens.llm.quality_ranking import rank_quality
from ridelens.llm.token_counts import count_tokens
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_benchmark,
    make_documents,
    make_junk,
    make_labels,
    make_prose,
)

TEXTS = [
    make_prose(0),
    make_junk(1),
    make_prose(2),
    make_prose(2),
    make_prose(3),
    make_prose(4),
    make_prose(5, 60_000),
    *EDGE_CASE_TEXTS,
]
IDS = [0, 1, 2, 2, 2, None, 5, *range(10, 10 + len(EDGE_CASE_TEXTS))]
# Output and intermediate column names used by the operators, plus two names that need quoting.
CONFLICTING_COLUMNS = (
    """key score kept n_words n_tokens fingerprint root words hash start item_id is_good
quality held_out secrets token_ids labels ratios block _salt a.b c`d""".split()
)


def make_known_labels(docs):
    return make_labels(docs.sparkSession, [1, 0, 1, None, 1, 0], [0, 1, 2, 5, None, 99])


def items(docs):
    return make_benchmark(docs.sparkSession, [make_prose(3, 30), None, ""])


PER_ROW_JOBS = {
    "simhash": simhash.simhash_groups,
    "ranking": lambda docs: rank_quality(docs, make_known_labels(docs)),
    "token counts": lambda docs: count_tokens(docs, {"ba": -1.0, " ": -2.0}),
    "language model": lambda docs: score_texts(docs, in_fold(10)),
    "rules": lambda docs: quality_rules.evaluate_quality(docs, make_known_labels(docs)),
    "bpe": lambda docs: bpe.encode_documents(
        docs, bpe.BpeVocabulary.load(queries.BPE_TOKENIZER)
    ),
    "licences": scan_licenses,
    "secrets": secret_scan.find_secrets,
    "decontamination": lambda docs: decontamination.flag_contamination(
        docs, items(docs)
    ),
}
FILTER_JOBS = {
    "rules": lambda docs: quality_rules.drop_low_quality(docs, make_known_labels(docs)),
    "simhash": simhash.drop_near_duplicates,
    "decontamination": lambda docs: decontamination.drop_contaminated(
        docs, items(docs)
    ),
    "secrets": secret_scan.redact_secrets,
}


def with_conflicting_columns(docs):
    return docs.select(*(lit("extra").alias(name) for name in CONFLICTING_COLUMNS), "*")


def collect_sorted_rows(df, columns):
    return sorted(map(repr, df.toArrow().select(columns).to_pylist()))


@pytest.mark.parametrize("name", PER_ROW_JOBS)
def test_returns_one_result_per_row_regardless_of_extra_columns(spark, name):
    docs = make_documents(spark, TEXTS, IDS)
    baseline = PER_ROW_JOBS[name](docs)
    result = PER_ROW_JOBS[name](with_conflicting_columns(docs))
    expected = collect_sorted_rows(baseline, baseline.columns)
    assert len(expected) == len(TEXTS)
    assert len(set(result.columns)) == len(result.columns)
    assert collect_sorted_rows(result, baseline.columns) == expected


@pytest.mark.parametrize("name", FILTER_JOBS)
def test_filters_pass_all_columns_through(spark, name):
    docs = with_conflicting_columns(make_documents(spark, TEXTS, IDS))
    filtered = FILTER_JOBS[name](docs).toArrow()
    assert filtered.column_names == docs.columns
    assert {0, None, 5} <= set(filtered["doc_id"].to_pylist())
    assert {
        value for name in CONFLICTING_COLUMNS for value in filtered[name].to_pylist()
    } == {"extra"}


@pytest.mark.parametrize("name", PER_ROW_JOBS)
def test_empty_table_returns_empty_result(spark, tmp_path, name):
    (tmp_path / "documents.parquet").mkdir()
    assert PER_ROW_JOBS[name](read_table(spark, tmp_path, "documents")).collect() == []


@pytest.mark.parametrize("query", [queries.license_findings, queries.benchmark_leaks])
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, sample, query):
    plan = query(spark, sample)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query",
    [
        queries.token_counts,
        queries.bpe_round_trip,
        queries.license_findings,
        queries.secret_findings,
    ],
)
def test_row_wise_operators_scan_two_columns_once_without_shuffle(spark, sample, query):
    plan = query(spark, sample)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("EvalPython") <= 1
    assert re.findall("ReadSchema: (.*)", plan) == ["struct<doc_id:bigint,text:string>"]
