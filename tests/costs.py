"""Collect execution metrics for a test's Spark jobs from the session's status store."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass
class ExecutionMetrics:
    shuffled_bytes: int = 0
    shuffled_rows: int = 0
    written_rows: int = 0
    most_rows_shuffled_to_a_task: int = 0


@contextmanager
def measured(spark: SparkSession) -> Iterator[ExecutionMetrics]:
    """Yield metrics for the Spark jobs run inside the block. They are populated when the block exits."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = ExecutionMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    quantiles = sc._gateway.new_array(sc._jvm.double, 1)
    quantiles[0] = 1.0
    for stage_id in {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        if tracker.getStageInfo(stage_id):
            stage = store.lastStageAttempt(stage_id)
            metrics.shuffled_bytes += stage.shuffleWriteBytes()
            metrics.shuffled_rows += stage.shuffleWriteRecords()
            metrics.written_rows += stage.outputRecords()
            if stage.shuffleReadRecords():
                records_read = (
                    store.taskSummary(stage_id, stage.attemptId(), quantiles)
                    .get()
                    .shuffleReadMetrics()
                    .readRecords()
                )
                metrics.most_rows_shuffled_to_a_task = max(
                    metrics.most_rows_shuffled_to_a_task, int(records_read.apply(0))
                )
