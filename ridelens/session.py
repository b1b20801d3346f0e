"""Spark session configuration and the shared directory for checkpoints and default outputs."""

from __future__ import annotations

import atexit
import re
import shutil
import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ridelens.sources.files import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")

# These settings only affect performance and stability, not results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings; ``settings`` take precedence."""
    builder = SparkSession.builder.appName("ridelens")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def register_module_by_value(module_name: str) -> None:
    """Pickle a module's functions by value, so executors do not need the module installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    A single-machine session without the setting gets a temporary folder, which is removed at exit.
    A cluster is refused, because files on one machine would be invisible to the others.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="ridelens-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def output_folder(spark: SparkSession, path: str | None = None) -> str:
    """Return a job's output path: ``path`` if given, else a new one in the checkpoint directory."""
    if path:
        return str(path).rstrip("/")
    return f"{get_checkpoint_dir(spark)}/ridelens-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Create a checkpoint subdirectory for intermediate tables, removed when the context exits."""
    return Folder(spark, get_checkpoint_dir(spark)).temporary_subfolder()


def checkpoint_dataframe(rows: DataFrame, free_shuffle: bool = False) -> DataFrame:
    """Truncate the lineage of ``rows`` with a reliable checkpoint, which survives executor loss.

    With ``free_shuffle``, Spark removes the upstream shuffle files immediately rather than at a
    later garbage collection. Use it only for plans without joins, where every stage runs to
    completion.
    """
    spark = rows.sparkSession
    get_checkpoint_dir(spark)
    if free_shuffle:
        # Spark reads this setting when a DataFrame is created, not when it is executed.
        original_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            rows = rows.select("*")
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions within the context; lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 6,
) -> list[Result]:
    """Run independent Spark actions concurrently, so stragglers do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
