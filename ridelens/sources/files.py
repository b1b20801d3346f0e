"""Helpers for small control files on any file system that Spark writes to."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed via the Hadoop FileSystem API: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def contains(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._path_type(self._path, name))

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not _is_hidden(name))

    def stamp_of_first_file(self, name: str) -> tuple[str, int, int] | None:
        """Return the path, size and mtime of the first data file at or under ``name``, or None."""
        status = self._files.getFileStatus(self._path_type(self._path, name))
        if status.isFile():
            return name, status.getLen(), status.getModificationTime()
        child_names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(status.getPath())
        )
        file_stats = (
            self.stamp_of_first_file(f"{name}/{n}")
            for n in child_names
            if not _is_hidden(n)
        )
        return next(filter(None, file_stats), None)

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically; an existing file is never overwritten."""
        temp_path = self._path_type(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.contains(name) or not self._files.rename(
            temp_path, self._path_type(self._path, name)
        ):
            raise FileExistsError(f"{self._path}/{name} was written by another job")

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory without overwriting. Paths may be relative or absolute."""
        source_path = self._path_type(self._path, source)
        target_path = self._path_type(self._path, target)
        self._files.mkdirs(target_path.getParent())
        if self._files.exists(target_path) or not self._files.rename(
            source_path, target_path
        ):
            raise OSError(f"could not move {source_path} to {target_path}")

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory and delete only that subdirectory on exit."""
        temp_dir = self._files.makeQualified(
            self._path_type(self._path, f"_scratch-{uuid.uuid4().hex}")
        )
        self._files.mkdirs(temp_dir)
        try:
            yield str(temp_dir)
        finally:
            self._files.delete(temp_dir, True)


def _is_hidden(name: str) -> bool:
    return name.startswith(("_", "."))
