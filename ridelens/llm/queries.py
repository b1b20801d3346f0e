"""Queries that run each operator with production parameters on a full table in a corpus folder."""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    concat_ws,
    sha2,
    size,
    transform,
)

from ridelens.llm.blocks import to_struct_array
from ridelens.llm.bpe import BpeVocabulary, round_trip
from ridelens.llm.corpus import in_fold, read_table, with_struct_fields
from ridelens.llm.decontamination import flag_contamination
from ridelens.llm.language_model import score_texts
from ridelens.llm.license_scan import scan_licenses
from ridelens.llm.main_text import extract_main_text
from ridelens.llm.quality_ranking import rank_quality
from ridelens.llm.quality_rules import evaluate_quality
from ridelens.llm.secret_scan import BASE_RULES, find_secrets
from ridelens.llm.simhash import simhash_groups
from ridelens.llm.token_counts import count_tokens, load_piece_scores

BPE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, folder, "pages"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    return simhash_groups(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's quality score. The ``held_out`` 20% of labels are not trained on."""
    train_labels = read_table(spark, folder, "labels").filter(~in_fold(5))
    ranked = rank_quality(read_table(spark, folder, "documents"), train_labels)
    return ranked.select(
        "doc_id", in_fold(5).alias("held_out"), "score", "predicted", "strength"
    )


def token_counts(
    spark: SparkSession, folder: str, tokenizer: str = PIECE_TOKENIZER
) -> DataFrame:
    """Count the tokens in each document's most likely unigram segmentation."""
    counts = count_tokens(
        read_table(spark, folder, "documents"), load_piece_scores(tokenizer)
    )
    return counts.select("doc_id", "n_pre_tokens", "n_tokens", "log_prob")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with 10% held out."""
    return score_texts(read_table(spark, folder, "documents"), held_out=in_fold(10))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality rules."""
    docs = read_table(spark, folder, "documents")
    return evaluate_quality(docs, read_table(spark, folder, "labels"))


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer: str = BPE_TOKENIZER
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    digest = arrow_udf(
        _digest_tokens, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return with_struct_fields(
        docs, digest(round_trip(BpeVocabulary.load(tokenizer)))
    ).drop("text")


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licences detected by name or text in each document, as comma-separated labels."""
    label_cols = (
        array_join(name, ",").alias(name) for name in ("base_labels", "labels")
    )
    scanned = scan_licenses(read_table(spark, folder, "documents"))
    return scanned.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", *label_cols, "score"
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with base-rule counts and digest.

    ``spans`` cover whole matches, such as ``token = "abc``, and ``value_spans`` only their values.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column | str, start_field: str = "start") -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s[start_field], s["end"])
        )
        return array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        format_spans("secrets", "value_start").alias("value_spans"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents containing a benchmark item, verbatim or with different slot values."""
    docs = read_table(spark, folder, "documents")
    return flag_contamination(docs, read_table(spark, folder, "benchmark"))


def _digest_tokens(trips: pa.Array) -> pa.Array:
    token_ids = [row.values.to_numpy() for row in trips.field("token_ids")]
    return to_struct_array(
        n_tokens=pa.array(map(len, token_ids), pa.int64()),
        ids_sha256=pa.array(sha256(row.astype("<u4")).hexdigest() for row in token_ids),
        decoded_sha256=pa.array(
            sha256(t.as_buffer()).hexdigest() for t in trips.field("decoded")
        ),
    )
