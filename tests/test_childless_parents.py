"""Test that finding childless parents needs neither an oversized task nor a second wide shuffle."""

from pyspark.sql.functions import expr

from siltworks.operators.joins import left_join_children
from siltworks.operators.versions import collapse_batches
from tests.helpers import (
    SMALL_TASK_SETTINGS,
    write_noop,
    max_shuffle_rows_per_task,
    shuffled_bytes,
)

NUM_ORDERS = 40_000


def test_no_single_task_reads_all_parent_keys(spark, settings):
    settings(SMALL_TASK_SETTINGS)
    source_df = spark.range(NUM_ORDERS).selectExpr(
        "id * 3 AS id", "-id AS n", "sha2(string(id), 512) AS v", "1 AS batch_ts"
    )
    parents = collapse_batches(source_df, ["id"]).selectExpr("id", "v AS w")
    children = collapse_batches(source_df, ["id", "n"]).select("id", "v")
    left_joined = left_join_children(parents, children, "id", "id")
    assert max_shuffle_rows_per_task(spark, left_joined) < NUM_ORDERS

    inner_joined = parents.join(children.toDF("parent", "v"), expr("id <=> parent"))
    shuffle_sizes = [
        shuffled_bytes(spark, lambda: write_noop(df))
        for df in (left_joined, inner_joined)
    ]
    assert shuffle_sizes[0] < 1.15 * shuffle_sizes[1]
