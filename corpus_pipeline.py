"""From raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Run it as ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``. The corpus folder holds
the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from ridelens.llm.bpe import BpeVocabulary, round_trip
from ridelens.llm.corpus import read_table, clean_text, with_struct_fields
from ridelens.llm.decontamination import drop_contaminated
from ridelens.llm.quality_rules import drop_low_quality
from ridelens.llm.queries import BPE_TOKENIZER
from ridelens.llm.secret_scan import redact_secrets
from ridelens.llm.simhash import drop_near_duplicates
from ridelens.session import build_session, output_folder


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that violate a fixed threshold or are isolation forest outliers."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or with substituted values."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder and recompute ``n_chars``."""
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and flag whether decoding reproduces its text."""
    round_trip_col = round_trip(BpeVocabulary.load(BPE_TOKENIZER))
    return with_struct_fields(docs.select("doc_id", "text"), round_trip_col).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == clean_text()).alias("decodes_exactly"),
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("secret_scans", hide_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each result to ``<output>/<stage>``.

    ``output`` defaults to a new folder under ``spark.checkpoint.dir``. Existing stage folders are
    never overwritten. The first stage drops null, empty and short texts, and the second drops
    duplicate rows. Extra columns pass through all stages but the last. Empty input produces empty
    output.
    """
    output = output_folder(spark, output)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("corpus_folder")
    parser.add_argument("output_folder")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus_folder, arguments.output_folder)
