"""Shared test utilities."""

import contextlib
import io
import uuid
from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

# Make AQE coalesce partitions for a few megabytes of data as it would for a large table.
SMALL_TASK_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 32,
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum": 8,
}


def june(day: int, hour: int = 0, minute: int = 0, second: float = 0) -> datetime:
    """Return a datetime in June 2024."""
    return datetime(
        2024, 6, day, hour, minute, int(second), round(second % 1 * 1_000_000)
    )


def local_path(uri: str) -> Path:
    """Convert a test lake URI to a local filesystem path."""
    return Path(urlsplit(uri).path)


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan, or only the final adaptive plan if an action has run."""
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue().split("== Initial Plan ==")[0]


def capture_job_ids(spark: SparkSession, action: Callable[[], object]) -> list[int]:
    """Run ``action`` and return the IDs of the Spark jobs it triggers."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group)


def capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return its stages, omitting skipped ones, which long sessions soon evict."""
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    stage_ids = set()
    for job_id in capture_job_ids(spark, action):
        stage_infos = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        executed = [stage for stage in stage_infos if stage and stage.numCompletedTasks]
        assert (
            sum(stage.numCompletedTasks for stage in executed)
            >= store.job(job_id).numCompletedTasks()
        )
        stage_ids.update(stage.stageId for stage in executed)
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def shuffled_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written."""
    return sum(stage.shuffleWriteBytes() for stage in capture_stages(spark, action))


def shuffled_rows(spark: SparkSession, df: DataFrame) -> int:
    """Evaluate ``df`` and return the total shuffle records written."""
    return sum(
        stage.shuffleWriteRecords()
        for stage in capture_stages(spark, lambda: write_noop(df))
    )


def write_noop(df) -> None:
    df.write.format("noop").mode("overwrite").save()


def max_shuffle_rows_per_task(spark, df) -> int:
    """Evaluate ``df`` and return the maximum number of shuffle records read by a single task."""
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    job_ids = capture_job_ids(spark, lambda: write_noop(df))
    records_read = []
    for stage_id in {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }:
        tasks = store.taskList(stage_id, 0, 1_000)
        task_metrics = (tasks.apply(i).taskMetrics().get() for i in range(tasks.size()))
        records_read += [
            metrics.shuffleReadMetrics().recordsRead() for metrics in task_metrics
        ]
    return max(records_read)
