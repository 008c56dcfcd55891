"""Spark session setup, shared scratch storage and concurrent job submission."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Session config key and default value for the maximum number of concurrent table jobs.
CONCURRENT_JOBS_SETTING = "spark.siltworks.concurrentJobs"
CONCURRENT_JOBS = "12"

# These settings do not affect job results.
SESSION_SETTINGS = {
    # AQE splits skewed join partitions and sizes shuffle partitions and output files.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Above 2000 partitions, tasks report only average block sizes, which would hide data skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # A run over many tables exceeds the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing call sites costs about a dozen JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for the library's jobs. ``master`` defaults to that of ``spark-submit``."""
    builder = SparkSession.builder.appName("siltworks")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles AQE cannot size: as configured, or one per core."""
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured) if configured else spark.sparkContext.defaultParallelism


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Name a new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave that setting out; it then gets a temporary folder.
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
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="siltworks-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/siltworks/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to shared storage, which survives executor loss."""
    spark = df.sparkSession
    folder = new_scratch_path(spark, "stage")
    df.write.parquet(folder, compression="zstd")
    return spark.read.schema(df.schema).parquet(folder)


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``job`` to each item concurrently, so that small Spark jobs can use idle executors.

    Results preserve the order of ``items``. The first error is raised after all jobs have finished.
    """
    items, max_workers = list(items), int(
        spark.conf.get(CONCURRENT_JOBS_SETTING, CONCURRENT_JOBS)
    )
    # Inheriting the caller's job group and tags requires JVM calls, so do it once per thread,
    # giving each thread its own copy.
    initializers = [
        inheritable_thread_target(spark)(lambda: None) for _ in items[:max_workers]
    ]
    with ThreadPoolExecutor(
        max_workers, initializer=lambda: initializers.pop()()
    ) as pool:
        futures = [pool.submit(job, item) for item in items]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results."""
    return map_concurrently(spark, lambda job: job(), jobs)
