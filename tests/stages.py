"""Capture per-stage shuffle metrics for scalability tests."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class StageMetrics(NamedTuple):
    """A completed stage's shuffle rows written, rows read per task and peak execution memory."""

    rows_sent: int
    rows_received: list[int]
    memory_bytes: int


@contextmanager
def recorded_stages(spark: SparkSession) -> Iterator[list[StageMetrics]]:
    """Yield a list that is populated on exit with metrics for the stages run inside the block."""
    sc = spark.sparkContext._jsc.sc()
    as_list = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    store, stages = sc.statusStore(), []

    def list_jobs() -> list:
        sc.listenerBus().waitUntilEmpty()
        return as_list(store.jobsList(None))

    last_job_id = next((job.jobId() for job in list_jobs()), -1)
    yield stages
    stage_ids = {
        n
        for job in list_jobs()
        if job.jobId() > last_job_id
        for n in as_list(job.stageIds())
    }
    for stage_id in sorted(stage_ids):
        tasks = [
            task.taskMetrics().get()
            for task in as_list(store.taskList(stage_id, 0, 10_000))
        ]
        if tasks:
            stage = store.lastStageAttempt(stage_id)
            rows_read = [task.shuffleReadMetrics().recordsRead() for task in tasks]
            stages.append(
                StageMetrics(
                    stage.shuffleWriteRecords(), rows_read, stage.peakExecutionMemory()
                )
            )


def assert_shuffled_in_small_tasks(
    stages: list[StageMetrics], rows: int, most_per_task: int
) -> None:
    """Assert that the scan uses no execution memory and the next stage's tasks stay small.

    Only stages that shuffle at least ``rows`` rows are considered. Each task in the stage
    after the scan may read at most ``most_per_task`` rows.
    """
    scan, *downstream = [
        s for s in stages if max(s.rows_sent, sum(s.rows_received)) >= rows
    ]
    assert scan.memory_bytes == 0
    assert max(downstream[0].rows_received) <= most_per_task
