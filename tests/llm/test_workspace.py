"""Test that intermediate tables are written in small batches and session state is restored."""

import sys

import pyarrow as pa

from siltworks.llm import workspace
from siltworks.llm.workspace import Workspace

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_limits_arrow_batch_size_and_restores_config(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"size": [batch.nbytes]}) for batch in batches)

    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)
    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('x', 10000) AS text")
    with Workspace(spark, "batches") as ws:
        sizes = [
            row.size
            for row in ws.stage(
                texts.mapInArrow(get_batch_sizes, "size long")
            ).collect()
        ]
    assert sum(sizes) >= 30_000_000 and max(sizes) < 5_000_000
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == original_limit


def test_native_memory_is_released_after_every_table(spark, monkeypatch):
    release = workspace.release_jvm_memory
    results = []
    monkeypatch.setattr(
        workspace, "release_jvm_memory", lambda s: results.append(release(s))
    )
    with Workspace(spark, "memory") as ws:
        assert ws.keep(ws.stage(spark.range(5))).count() == 5

    version = spark._jvm.java.lang.Runtime.version()
    assert len(results) == 2
    if sys.platform == "linux" and (version.feature(), version.update()) >= (17, 9):
        assert all(results)
