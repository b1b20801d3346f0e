"""Corpus table reader and column helpers shared by all text operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    make_valid_utf8,
    struct,
    transform,
    xxhash64,
)

from ridelens.functions import quoted
from ridelens.session import checkpoint_dataframe
from ridelens.sizing import broadcast_if_small

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "pages": "page_id long, url string, html string",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}
_ROW_KEY_BYTES = 40


def read_table(
    spark: SparkSession, base_dir: str | os.PathLike, name: str
) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``. A table directory with no files gives an empty table."""
    path = f"{os.fspath(base_dir).rstrip('/')}/{name}.parquet"
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.read.schema(SCHEMAS[name]).parquet(path)


def clean_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` as columns, replacing any columns with the same names.

    The struct is expanded with a generator so downstream filters cannot cause it to be recomputed.
    """
    fields = inline(array(struct_col))
    other_columns = df.drop(*df.select(fields).columns).columns
    return df.select(*map(quoted, other_columns), fields)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row instead of at each lambda use."""
    return transform(array(value), lambda bound: body(bound))[0]


def in_fold(num_folds: int) -> Column:
    """Check if the CRC-32 of ``doc_id`` as a string is divisible by ``num_folds``; false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def quality_labels(labels: DataFrame) -> DataFrame:
    """Return ``doc_id`` and ``is_good`` for documents whose 0/1 ``quality`` labels all agree."""
    return (
        labels.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("lowest"), F.max("quality").alias("highest"))
        .filter(col("lowest") == col("highest"))
        .select("doc_id", (col("lowest") == 1).alias("is_good"))
    )


def bounded_sample(df: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample up to ``size`` rows with the lowest hashes, sorting only about ``2 * size`` rows."""
    row_hash = xxhash64(*df.columns, lit(seed))
    fraction = (2 * size + 100) / max(1, df.count())
    return df.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(size)


def row_key() -> Column:
    """Return a compact join key that distinguishes documents even with null or duplicate ids."""
    return struct("doc_id", xxhash64(col("text").cast("string")).alias("digest"))


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi-join or anti-join ``docs`` to ``keys``, whose ``key`` column is a :func:`row_key`.

    The keys are counted first and broadcast if small enough, which avoids shuffling the text.
    """
    keys = checkpoint_dataframe(keys.select("key"))
    keys = broadcast_if_small(keys, keys.count() * _ROW_KEY_BYTES)
    return docs.join(keys, row_key() == keys["key"], how)
