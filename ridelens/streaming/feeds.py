"""Read operational tables as streams and process their micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ridelens.sources.files import Folder
from ridelens.sources.schemas import SCHEMAS, SourceError
from ridelens.sources.stored import InputBatch, StoredTable


@dataclass(frozen=True)
class StreamConfig:
    """Trigger and rate limit settings for a file stream.

    Attributes:
        interval: processing-time trigger interval, such as ``"1 minute"``; the stream runs until
            stopped. If unset, the stream processes the available files and terminates.
        files_per_batch: maximum files per micro-batch, for processing a backlog incrementally.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    def read(self, spark: SparkSession, source: str, table: str) -> DataFrame:
        """Read ``table`` as a file stream with its declared schema."""
        if not Folder(spark, str(source)).contains(f"{table}.parquet"):
            raise SourceError(f"table {table} is not in {source}")
        reader = spark.readStream.schema(SCHEMAS[table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # By default Spark skips files modified over a week before the newest one it has seen.
        reader = reader.option("maxFileAge", "36500d")
        # A glob pattern lets the path match either a single file or a directory.
        return reader.parquet(f"{source}/{{{table}.parquet}}")

    def run(
        self,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, InputBatch], None],
        table: StoredTable,
    ) -> None:
        """Call ``process_batch`` on each micro-batch until the stream ends.

        ``process_batch`` must write ``table`` last. The checkpoint is stored under that table's
        path. After a failure, the incomplete batch is replayed with the same :class:`InputBatch`.
        Projections and filters are pushed down to the file scan only if they are applied to
        ``stream_df``, not inside ``process_batch``.
        """
        has_checkpoint = Folder(stream_df.sparkSession, table.path).contains("progress")
        if table.holds(InputBatch("stream")) and not has_checkpoint:
            # Batch IDs would restart at 0, so new batches would be skipped as already committed.
            raise RuntimeError(
                f"{table.path} has lost its progress folder; use a new output"
            )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = (
            stream_df.writeStream.foreachBatch(
                lambda df, batch_id: process_batch(df, InputBatch("stream", batch_id))
            )
            .option("checkpointLocation", f"{table.path}/progress")
            .trigger(**trigger)
            .start()
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()
        if not table.exists:
            # No files have arrived yet, so process an empty batch to create the output tables.
            process_batch(
                stream_df.sparkSession.read.schema(stream_df.schema).parquet(),
                InputBatch("empty"),
            )


AVAILABLE_NOW = StreamConfig()
