"""Mapping from standard table and column names to a transit operator's source names."""

from __future__ import annotations

import json
import posixpath
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from ridelens.sources.files import Folder
from ridelens.sources.schemas import ALL_SCHEMAS, SourceError


@dataclass(frozen=True)
class SourceMapping:
    """Source names keyed by standard name; unmapped tables and columns keep their standard name.

    As JSON: ``{"tables": {"routes": "LINES"}, "columns": {"routes": {"route_key": "Line Id"}}}``.
    """

    tables: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown_names = [
            name for name in (*self.tables, *self.columns) if name not in ALL_SCHEMAS
        ] or [
            f"{name}.{column}"
            for name, columns in self.columns.items()
            for column in columns
            if column not in ALL_SCHEMAS[name].names
        ]
        if unknown_names:
            raise SourceError(
                f"the mapping has unknown names: {', '.join(unknown_names)}"
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SourceMapping:
        """Load a mapping from a JSON file on any file system that Spark supports."""
        parent_dir, filename = posixpath.split(str(path))
        folder = Folder(spark, parent_dir or ".")
        if not folder.contains(filename):
            raise SourceError(f"there is no mapping at {path}")
        try:
            return cls(**json.loads(folder.read_text(filename)))
        except (TypeError, json.JSONDecodeError) as error:
            raise SourceError(f"{path} is not a mapping: {error}") from error

    def table(self, name: str) -> str:
        """Return the source name for a standard table."""
        return self.tables.get(name, name)

    def column(self, table: str, name: str) -> str:
        """Return the source name for a standard column."""
        return self.columns.get(table, {}).get(name, name)


DEFAULT_MAPPING = SourceMapping()
