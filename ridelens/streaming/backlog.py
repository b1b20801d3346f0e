"""Buffer streaming rows until the records they reference arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelens.operators.pruning import prune_by_keys
from ridelens.session import cached
from ridelens.sources.stored import InputBatch, StoredTable


class RetryBacklog:
    """Stores unmatched rows in the ``waiting`` table and retries the join on every batch.

    Matched rows are committed to ``admitted`` before any further processing, so a batch retried
    after a crash sees the same rows even if more reference records have arrived since.
    """

    def __init__(self, spark: SparkSession, output: str, name: str) -> None:
        self.admitted = StoredTable(spark, f"{output}/admitted_{name}")
        self.waiting = StoredTable(spark, f"{output}/waiting_{name}")

    def admit(
        self,
        batch_df: DataFrame,
        reference_df: DataFrame,
        join_key: str,
        input_batch: InputBatch,
    ) -> DataFrame:
        """Join new and pending rows to ``reference_df`` on ``join_key``; buffer unmatched rows."""
        if not self.waiting.holds(input_batch):
            pending_df = self.waiting.read() if self.waiting.exists else None
            with cached(
                batch_df if pending_df is None else batch_df.unionByName(pending_df)
            ) as candidates_df:
                if not self.admitted.holds(input_batch):
                    matched_df = candidates_df.join(
                        prune_by_keys(reference_df, join_key, candidates_df), join_key
                    )
                    self.admitted.overwrite(matched_df, input_batch)
                unmatched_df = candidates_df.join(
                    self.admitted.read(), join_key, "left_anti"
                )
                self.waiting.amend(pending_df, unmatched_df, input_batch)
        return self.admitted.read()
