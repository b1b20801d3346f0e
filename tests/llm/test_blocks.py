"""Tests for the Arrow batch size limit on text columns."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.functions import arrow_udf, col, lpad, repeat

from ridelens.llm.blocks import BLOCK_BYTES, MAX_BATCH_BYTES, limit_arrow_batch_size


def test_limits_arrow_batch_size_for_long_texts(spark):
    session = spark.newSession()
    limit_arrow_batch_size(session)

    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.array([texts.nbytes] * len(texts), pa.int64())

    text = repeat(lpad(col("id").cast("string"), 10, " "), 10_000)
    sizes_df = session.range(200, numPartitions=1).select(
        arrow_udf(get_batch_bytes, "long")(text)
    )
    batch_sizes = [size for (size,) in sizes_df.collect()]
    assert len(batch_sizes) == 200
    assert max(batch_sizes) < 2 * BLOCK_BYTES


def test_preserves_user_configured_batch_limit(spark):
    session = spark.newSession()
    session.conf.set(MAX_BATCH_BYTES, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(MAX_BATCH_BYTES) == "32m"
