"""Parquet result tables with atomic commits.

Overwriting a Parquet directory in place deletes the old rows before the new ones are durable.
Instead, each write goes to a new directory and is committed by a small manifest, written last,
that lists the table's directories. A failed job leaves the previous version readable, and the
manifest tells a restarted job which batches are committed. Concurrent writers are not supported.

Updates are merge-on-read, so unchanged rows are not rewritten. Each update appends one row per
changed key, with its ``batch_number`` and new ``row_copies`` count (0 marks a delete). Reads return
each key's row from its latest batch. A partition is compacted once it reaches sixteen fragments.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    raise_error,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ridelens.operators.combine import union_by_name
from ridelens.operators.pruning import build_range_filter
from ridelens.sizing import (
    MAX_BROADCAST_BYTES_CONF,
    repartition_by_keys,
    estimate_input_bytes,
    get_size_limit,
)
from ridelens.sources.files import Folder
from ridelens.sources.layouts import DateLayout, PartitionLayout

log = logging.getLogger(__name__)

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
_BATCH_COLUMN = "batch_number"
_COPY_COUNT_COLUMN = "row_copies"
_MAX_FRAGMENTS = 16
_DIGEST_BYTES = 16
# Deliberately underestimate the Parquet row size to err toward smaller tasks.
_STORED_ROW_BYTES = 16


class InputBatch(NamedTuple):
    """Identifies an input batch: a named extract, or micro-batch ``number`` of a stream."""

    name: str
    number: int = 0


class MergeScope(NamedTuple):
    """The stored rows a batch can affect: those that match one of its rows on ``keys``.

    Only ``partitions`` are scanned (all if None), and the ``within`` predicate prunes the scan
    further. The keys are broadcast if the batch's ``row_count`` is small enough.
    """

    batch: DataFrame
    row_count: int
    keys: Sequence[str]
    partitions: Collection[str] | None
    within: Column

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows in scope. Keys are compared by hash, so nulls match."""
        key_hash = xxhash64(*self.keys)
        batch_hashes = self.batch.select(key_hash.alias("wanted_digest")).distinct()
        if self.row_count * _DIGEST_BYTES <= get_size_limit(
            batch_hashes.sparkSession, MAX_BROADCAST_BYTES_CONF
        ):
            batch_hashes = broadcast(batch_hashes)
        else:
            batch_hashes = repartition_by_keys(
                batch_hashes, ["wanted_digest"], self.row_count
            )
        return df.filter(self.within).join(
            batch_hashes, key_hash == col("wanted_digest"), "left_semi"
        )


class StoredTable:
    """A result table. Readers need only its path; the first writer sets ``layout`` and ``key``.

    The ``key`` columns (all columns by default) identify a row. They must include the layout's
    column and every column that a :class:`MergeScope` filters on.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionLayout | None = None,
        key: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.layout = layout
        self._manifests = Folder(spark, f"{self.path}/manifests")
        self._state = dict(
            version=0, partitions={}, deliveries={}, key=list(key), changed=[]
        )
        if versions := self._manifests.names():
            self._state |= json.loads(self._manifests.read_text(versions[-1]))
            if self._state.get("amended"):
                raise ValueError(
                    f"{path} holds weighted rows of an older format; use a new output"
                )
            if key and self._state["key"] not in ([], list(key)):
                raise ValueError(
                    f"{path} is keyed by {self._state['key']}, not by {list(key)}"
                )
            self.layout = self._state["layout"] and PartitionLayout.from_manifest(
                **self._state["layout"]
            )
            if layout and layout != self.layout:
                raise ValueError(
                    f"{path} is laid out by {self.layout}, not by {layout}"
                )

    @property
    def exists(self) -> bool:
        """Whether the table has a committed version."""
        return self._state["version"] > 0

    @property
    def schema(self) -> StructType:
        """The schema of the current version."""
        if not self.exists:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return StructType.fromJson(self._state["schema"])

    def holds(self, input_batch: InputBatch) -> bool:
        """Return whether ``input_batch`` has been committed."""
        return self._state["deliveries"].get(input_batch.name, -1) >= input_batch.number

    def folders(self, partitions: Collection[str] | None = None) -> list[str]:
        """List the current version's Parquet directories, optionally limited to ``partitions``."""
        return [
            f"{self.path}/{folder}"
            for name, folders in self._state["partitions"].items()
            if partitions is None or name in partitions
            for folder in folders
        ]

    def unused_paths(self) -> list[str]:
        """List superseded and orphaned paths for a retention job to delete between runs."""
        active_paths = set(self.folders())
        stale_paths = [
            f"{self.path}/manifests/{name}" for name in self._manifests.names()[:-1]
        ]
        for name in Folder(self.spark, f"{self.path}/data").names():
            if (write_path := f"{self.path}/data/{name}") not in active_paths:
                part_paths = {
                    f"{write_path}/{part}"
                    for part in Folder(self.spark, write_path).names()
                }
                stale_paths += (
                    sorted(part_paths - active_paths)
                    if part_paths & active_paths
                    else [write_path]
                )
        return stale_paths

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``partitions``."""
        return self._current(partitions)

    def read_within(self, scope: MergeScope) -> DataFrame:
        """Read the current rows in ``scope`` without shuffling rows outside it."""
        return self._current(scope.partitions, scope)

    def read_between(self, first_day: date | None, last_day: date | None) -> DataFrame:
        """Read rows dated ``first_day`` to ``last_day`` inclusive, pruning other partitions."""
        if not isinstance(self.layout, DateLayout):
            raise ValueError(f"{self.path} is not laid out by date")
        first_day, last_day = first_day or date.min, last_day or date.max
        partitions = self._state["partitions"]
        df = self.read(
            {
                name
                for name in partitions
                if self.layout.overlaps(name, first_day, last_day)
            }
        )
        day = col(self.layout.column).cast("date")
        return df.filter(day.between(str(first_day), str(last_day)))

    def reach_of(self, batch_df: DataFrame, keys: Sequence[str]) -> MergeScope:
        """Build the merge scope for ``batch_df``. ``keys`` must determine the layout's column."""
        position = self.layout.position()
        agg_exprs = count("*"), F.min(position), F.max(position)
        stats = batch_df.groupBy(self.layout.partition()).agg(*agg_exprs).collect()
        ranges = [(low, high) for _, _, low, high in stats if low is not None]
        predicate = (
            build_range_filter(ranges, self.layout.between)
            | col(self.layout.column).isNull()
        )
        partitions = {row[0] for row in stats}
        row_count = sum(row[1] for row in stats)
        return MergeScope(batch_df, row_count, keys, partitions, predicate)

    def overwrite(
        self, df: DataFrame, input_batch: InputBatch | None = None
    ) -> StoredTable:
        """Replace all rows and reset the history of committed batches."""
        self._commit(df, {}, dict([input_batch]) if input_batch else {})
        return self

    def append(self, df: DataFrame, input_batch: InputBatch) -> None:
        """Append ``df``, unless ``input_batch`` is already committed."""
        old_df = self.read() if self._state["changed"] else None
        self.amend(
            old_df, df if old_df is None else union_by_name(df, old_df), input_batch
        )

    def amend(
        self, old_df: DataFrame | None, new_df: DataFrame, input_batch: InputBatch
    ) -> None:
        """Replace ``old_df`` with ``new_df``, unless ``input_batch`` is already committed.

        ``old_df`` must contain every stored row whose key appears in either DataFrame. Unchanged
        keys are not written.
        """
        if self.holds(input_batch):
            log.info("%s already holds %s", self.path, input_batch)
            return
        batch_history = self._state["deliveries"] | dict([input_batch])
        df = new_df if old_df is None else self._changes(old_df, new_df)
        self._commit(
            df, self._state["partitions"], batch_history, are_changes=old_df is not None
        )
        fragments = self._state["partitions"]
        if to_compact := {
            name for name in fragments if len(fragments[name]) >= _MAX_FRAGMENTS
        }:
            self._commit(
                self.read(to_compact),
                {n: fragments[n] for n in fragments if n not in to_compact},
                batch_history,
            )

    def merge(
        self,
        scope: MergeScope,
        merge_fn: Callable[[DataFrame], DataFrame],
        input_batch: InputBatch,
    ) -> None:
        """Merge a batch into the stored rows in its ``scope``.

        ``merge_fn`` takes the union of those rows and the batch, and returns the replacement rows.
        The batch is evaluated more than once, so cache it if it is expensive to compute.
        """
        old_df = self.read_within(scope) if self.exists else None
        combined_df = (
            scope.batch if old_df is None else union_by_name(scope.batch, old_df)
        )
        self.amend(old_df, merge_fn(combined_df), input_batch)

    def refresh_from(
        self,
        base_table: StoredTable,
        scope: MergeScope,
        transform_fn: Callable[[DataFrame], DataFrame],
        input_batch: InputBatch,
    ) -> None:
        """Recompute the rows in ``scope`` from ``base_table``, inheriting its partition layout."""
        self.layout = base_table.layout
        old_df = self.read_within(scope) if self.exists else None
        self.amend(old_df, transform_fn(base_table.read_within(scope)), input_batch)

    def _current(
        self, partitions: Collection[str] | None, scope: MergeScope | None = None
    ) -> DataFrame:
        apply_scope = scope.narrow if scope else lambda df: df
        selected = set(self._state["partitions"] if partitions is None else partitions)
        changed = selected.intersection(self._state["changed"])
        unchanged_df = apply_scope(
            self.spark.read.schema(self.schema).parquet(
                *self.folders(selected - changed)
            )
        )
        if not changed:
            return unchanged_df
        reader = self.spark.read.schema(
            self.schema.add(_BATCH_COLUMN, "long").add(_COPY_COUNT_COLUMN, "long")
        )
        versions_df = reader.parquet(*self.folders(changed))
        row_count = (
            scope.row_count
            if scope
            else estimate_input_bytes(versions_df) // _STORED_ROW_BYTES
        )
        return unchanged_df.unionByName(
            self._latest(apply_scope(versions_df), row_count)
        )

    def _latest(self, versions_df: DataFrame, row_count: int) -> DataFrame:
        """Return the latest version of each key. Rows that were never updated have no batch number.

        A key's versions are in different files, so they are shuffled without map-side aggregation.
        """
        columns = self.schema.names
        batch_number = coalesce(_BATCH_COLUMN, lit(0))
        key_columns = self._state["key"] or columns
        latest_values = [
            max_by(name, batch_number).alias(name)
            for name in columns
            if name not in key_columns
        ]
        copy_count = (
            coalesce(max_by(_COPY_COUNT_COLUMN, _BATCH_COLUMN), count("*"))
            .cast("int")
            .alias(_COPY_COUNT_COLUMN)
        )
        explode_copies = explode(array_repeat(lit(0), _COPY_COUNT_COLUMN))
        latest_df = (
            repartition_by_keys(versions_df, key_columns, row_count)
            .groupBy(*key_columns)
            .agg(copy_count, *latest_values)
        )
        return latest_df.withColumn(_COPY_COUNT_COLUMN, explode_copies).drop(
            _COPY_COUNT_COLUMN
        )

    def _changes(self, old_df: DataFrame, new_df: DataFrame) -> DataFrame:
        """Return one change record per key whose rows differ between ``old_df`` and ``new_df``."""
        combined_df = union_by_name(
            new_df.withColumn(_COPY_COUNT_COLUMN, lit(1)),
            old_df.withColumn(_COPY_COUNT_COLUMN, lit(0)),
        )
        before, after = (
            when(col(_COPY_COUNT_COLUMN) == n, struct(*new_df.columns)) for n in (0, 1)
        )
        key_conflict_error = raise_error(
            lit(f"different rows for {self.path} share a key")
        )
        comparison_df = combined_df.groupBy(
            struct(*(self._state["key"] or new_df.columns))
        ).agg(
            F.max(before).alias("before"),
            when(F.min(after) != F.max(after), key_conflict_error)
            .otherwise(F.max(after))
            .alias("after"),
            (count(before) != count(after)).alias("recounted"),
            count(after).alias(_COPY_COUNT_COLUMN),
        )
        return (
            comparison_df.filter(col("recounted") | (col("before") != col("after")))
            .withColumn("row", coalesce("after", "before"))
            .select(
                "row.*",
                _COPY_COUNT_COLUMN,
                lit(self._state["version"] + 1).cast("long").alias(_BATCH_COLUMN),
            )
        )

    def _commit(
        self,
        df: DataFrame,
        retained_partitions: dict,
        batch_history: dict,
        are_changes: bool = False,
    ) -> None:
        version = self._state["version"] + 1
        partitions = dict(retained_partitions)
        changed = set(self._state["changed"]).intersection(retained_partitions)
        for name, folder in self._write(
            df, f"data/{version:08d}-{uuid.uuid4().hex[:8]}"
        ).items():
            partitions[name] = [*partitions.get(name, ()), folder]
            if are_changes:
                changed.add(name)
        manifest = {
            "version": version,
            "schema": (
                df.drop(_BATCH_COLUMN, _COPY_COUNT_COLUMN) if are_changes else df
            ).schema.jsonValue(),
            "layout": self.layout and asdict(self.layout),
            "key": self._state["key"],
            "partitions": partitions,
            "changed": sorted(changed),
            "deliveries": batch_history,
        }
        self._manifests.create_text(f"{version:08d}.json", json.dumps(manifest))
        self._state = manifest
        log.info("%s is now at version %d", self.path, version)

    def _write(self, df: DataFrame, folder: str) -> dict[str, str]:
        target_path = f"{self.path}/{folder}"
        if not self.layout:
            df.write.parquet(target_path)
            return {_DEFAULT_PARTITION: folder}
        # Rebalancing coalesces small partitions into one task and splits large ones across tasks.
        partitioned_df = df.withColumn(_PARTITION_COLUMN, self.layout.partition()).hint(
            "rebalance", _PARTITION_COLUMN
        )
        sorted_df = partitioned_df.sortWithinPartitions(
            _PARTITION_COLUMN, self.layout.column
        )
        sorted_df.write.parquet(target_path, partitionBy=_PARTITION_COLUMN)
        partition_dirs = Folder(self.spark, target_path).names()
        return {
            name.removeprefix(f"{_PARTITION_COLUMN}="): f"{folder}/{name}"
            for name in partition_dirs
        }
