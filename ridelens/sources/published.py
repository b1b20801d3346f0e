"""Publish results as plain Parquet directories that any tool can read without this library."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from ridelens.sources.files import Folder

_VERSION_MARKER = "_edition"
_YEAR_PARTITION_COLUMN = "file_year"


class PublishedTable:
    """A result table at ``<output>/<name>`` that either holds one complete version or is absent.

    Each new version is written to a staging directory and renamed into place. The previous version
    is kept under ``<output>/_superseded`` for a retention job to clean up. Publishing fails if the
    target directory exists but was not published by this class.
    """

    def __init__(self, spark: SparkSession, output: str, name: str) -> None:
        self._spark = spark
        self._name = name
        self._path = f"{output}/{name}"
        self._output, self._folder = Folder(spark, output), Folder(spark, self._path)

    @property
    def edition(self) -> str | None:
        """The current version identifier, or None if nothing has been published."""
        return (
            self._folder.read_text(_VERSION_MARKER)
            if self._folder.contains(_VERSION_MARKER)
            else None
        )

    def read(self) -> DataFrame:
        """Read the current version."""
        return self._spark.read.parquet(self._path)

    def publish(
        self, df: DataFrame, version: str, year_column: str | None = None
    ) -> None:
        """Publish ``df`` as ``version``, split into ``year-<n>-*`` files if ``year_column`` is set."""
        if self._output.contains(self._name) and self.edition is None:
            raise FileExistsError(
                f"{self._path} is in the way and is not a published result"
            )
        with self._output.temporary_subfolder() as temp_dir:
            staging_dir = f"{temp_dir}/{self._name}"
            if year_column:
                self._write_by_year(df, staging_dir, f"{temp_dir}/years", year_column)
            else:
                df.write.parquet(staging_dir)
            Folder(self._spark, staging_dir).create_text(_VERSION_MARKER, version)
            if self.edition is not None:
                self._output.move(
                    self._name, f"_superseded/{self._name}-{uuid.uuid4().hex}"
                )
            self._output.move(staging_dir, self._name)

    def _write_by_year(
        self, df: DataFrame, staging_dir: str, partitioned_dir: str, year_column: str
    ) -> None:
        """Write ``df`` partitioned by year, then flatten the files into ``staging_dir``.

        Keeping the partition directories would change the schema that readers see. Each task writes
        one file per year in its data, since repartitioning by year would add a full shuffle.
        """
        year = coalesce(col(year_column).cast("string"), lit("unknown"))
        df.withColumn(_YEAR_PARTITION_COLUMN, year).write.parquet(
            partitioned_dir, partitionBy=_YEAR_PARTITION_COLUMN
        )
        partitions = Folder(self._spark, partitioned_dir).names()
        if not partitions:
            df.limit(0).write.parquet(staging_dir)
        for partition in partitions:
            partition_folder = Folder(self._spark, f"{partitioned_dir}/{partition}")
            for name in partition_folder.names():
                partition_folder.move(
                    name,
                    f"{staging_dir}/year-{partition.removeprefix(f'{_YEAR_PARTITION_COLUMN}=')}-{name}",
                )
