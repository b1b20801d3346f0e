"""Read the operational tables independently of their storage and source-specific names."""

from __future__ import annotations

import copy
import os
import uuid
from collections.abc import Iterable, Mapping
from functools import cache, lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, lit, xxhash64
from pyspark.sql.types import StructField, StructType

from ridelens.config import ALL_SERVICE, Scope
from ridelens.functions import quoted
from ridelens.operators.combine import union_by_name
from ridelens.sources.files import Folder
from ridelens.sources.mapping import DEFAULT_MAPPING, SourceMapping
from ridelens.sources.schemas import ALL_SCHEMAS, DATED_TABLES, SCHEMAS, SourceError
from ridelens.sources.stored import StoredTable


class Tables:
    """The operational tables under their standard names. Schemas are validated on first read.

    ``source`` is one of:

    * a directory with one Parquet file or directory ``<table>.parquet`` per table;
    * a directory written by ``load_operational_tables``, which supports date partition pruning;
    * a mapping from table names to DataFrames, for catalog tables, JDBC or any other format.

    ``mapping`` maps the standard table and column names to those used by the source.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | os.PathLike | Mapping[str, DataFrame],
        mapping: SourceMapping = DEFAULT_MAPPING,
    ) -> None:
        self.spark = spark
        self.mapping = mapping
        self._opened: dict[tuple, DataFrame] = {}
        self._replaced: dict[str, DataFrame] = {}
        self._is_plain_parquet = cache(self._has_parquet_entry)
        self._frames = source if isinstance(source, Mapping) else None
        if self._frames is None:
            self._path = os.fspath(source).rstrip("/")
            self._folder = Folder(spark, self._path)

    def __getitem__(self, name: str) -> DataFrame:
        return self.read(name)

    def __contains__(self, name: str) -> bool:
        if name in self._replaced or name not in ALL_SCHEMAS:
            return name in self._replaced
        if self._frames is not None:
            return self.mapping.table(name) in self._frames
        return self._is_plain_parquet(name) or self._folder.contains(
            self.mapping.table(name)
        )

    def read(self, name: str, scope: Scope = ALL_SERVICE) -> DataFrame:
        """Read table ``name``. Date pruning is best effort: rows outside ``scope`` may remain."""
        if name in self._replaced:
            return self._replaced[name]
        date_range = (
            (scope.first_day, scope.last_day)
            if name in DATED_TABLES and scope.is_dated
            else ()
        )
        is_plain_parquet = self._is_plain_parquet(name)
        cache_key = name, () if is_plain_parquet else date_range
        if cache_key not in self._opened:
            self.check([name])
            source_schema = self._declared(name)
            if is_plain_parquet:
                df = self.spark.read.schema(source_schema).parquet(self._location(name))
            elif self._frames is not None:
                df = self._frames[self.mapping.table(name)]
            else:
                table = self._stored(name)
                df = table.read_between(*date_range) if date_range else table.read()
            standard_names = ALL_SCHEMAS[name].names
            if not df.columns == source_schema.names == standard_names:
                df = df.select(*map(quoted, source_schema.names)).toDF(*standard_names)
            self._opened[cache_key] = df
        return self._opened[cache_key]

    def replacing(self, **overrides: DataFrame) -> Tables:
        """Return a copy with ``overrides`` added, replacing any tables of the same name."""
        tables = copy.copy(self)
        tables._replaced = self._replaced | overrides
        return tables

    def check(self, names: Iterable[str] = SCHEMAS) -> None:
        """Validate schemas; raise :class:`SourceError` listing missing columns and type mismatches."""
        if errors := [error for name in names for error in self._problems(name)]:
            raise SourceError("; ".join(errors))

    def fingerprints(self, names: Iterable[str]) -> dict[str, str]:
        """Hash each table's file paths, sizes and modification times to detect changes on a rerun.

        DataFrame sources cannot be fingerprinted, so they are always treated as changed.
        """
        if self._frames is not None:
            return {name: uuid.uuid4().hex for name in names}
        digests = dict.fromkeys(names, "empty")
        # The content column is never selected, so no file is opened.
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing_dfs = [
            reader.load(self._location(n)).withColumn("table", lit(n)) for n in digests
        ]
        digest = F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        return digests | dict(
            union_by_name(*listing_dfs).groupBy("table").agg(digest).collect()
        )

    def _problems(self, name: str) -> Iterable[str]:
        actual_types = {
            field.name: field.dataType.simpleString() for field in self._found(name)
        }
        for standard_name, field in zip(ALL_SCHEMAS[name].names, self._declared(name)):
            label = f"{name}.{standard_name}"
            source_label = f"{self.mapping.table(name)}.{field.name}"
            label += "" if source_label == label else f" ({source_label})"
            if field.name not in actual_types:
                yield f"{label} is missing"
            elif actual_types[field.name] != field.dataType.simpleString():
                yield f"{label} is {actual_types[field.name]}, not {field.dataType.simpleString()}"

    def _declared(self, name: str) -> StructType:
        """Return the table's expected schema using the source's column names."""
        schema = ALL_SCHEMAS[name]
        return StructType(
            [
                StructField(self.mapping.column(name, field.name), field.dataType)
                for field in schema
            ]
        )

    def _found(self, name: str) -> StructType:
        source_name = self.mapping.table(name)
        if self._is_plain_parquet(name):
            stamp = self._folder.stamp_of_first_file(f"{source_name}.parquet")
            # Treat a directory with no files yet as an empty table.
            if not stamp:
                return self._declared(name)
            return _infer_schema(self.spark, self._location(name), stamp)
        if self._frames is None:
            return self._stored(name).schema
        if source_name not in self._frames:
            raise SourceError(f"table {source_name} was not given")
        return self._frames[source_name].schema

    def _has_parquet_entry(self, name: str) -> bool:
        return self._frames is None and self._folder.contains(
            f"{self.mapping.table(name)}.parquet"
        )

    def _location(self, name: str) -> str:
        """Return the path to the table's data or manifests, which change whenever the table does."""
        suffix = ".parquet" if self._is_plain_parquet(name) else "/manifests"
        return f"{self._path}/{self.mapping.table(name)}{suffix}"

    def _stored(self, name: str) -> StoredTable:
        table = StoredTable(self.spark, f"{self._path}/{self.mapping.table(name)}")
        if not table.exists:
            raise SourceError(
                f"table {self.mapping.table(name)} is not in {self._path}"
            )
        return table


TableSource = str | os.PathLike | Mapping[str, DataFrame] | Tables


def open_tables(spark: SparkSession, source: TableSource) -> Tables:
    """Return ``source`` as :class:`Tables`. Jobs that share an instance list its files only once."""
    return source if isinstance(source, Tables) else Tables(spark, source)


@lru_cache(maxsize=256)
def _infer_schema(spark: SparkSession, path: str, stamp: tuple) -> StructType:
    """Infer the schema from the first Parquet file's footer.

    This triggers a Spark job, so the result is cached until that file's ``stamp`` changes.
    """
    return spark.read.parquet(path).schema
