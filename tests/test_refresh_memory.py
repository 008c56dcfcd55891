"""Test task sizes and shuffle volume when refreshing the gold order lines."""

from siltworks.plans.gold.refresh import LINE_COLUMNS, ORDER_COLUMNS, order_lines
from siltworks.session import checkpoint_to_storage
from tests.compare import assert_same_rows
from tests.helpers import SMALL_TASK_SETTINGS, max_shuffle_rows_per_task, shuffled_rows


def test_order_ids_are_not_shuffled_to_a_single_task(spark, settings):
    settings(SMALL_TASK_SETTINGS)
    columns = ("sales_order_detail_id", *ORDER_COLUMNS, *LINE_COLUMNS)
    exprs = (f"md5(concat(id, '{name}')) AS {name}" for name in columns)
    batches_df = spark.range(40_000).selectExpr(
        "id * 3 AS sales_order_id", "1 AS batch_ts", *exprs
    )
    assert (
        max_shuffle_rows_per_task(spark, order_lines(batches_df, batches_df)) < 40_000
    )


def test_unchanged_orders_are_filtered_before_shuffle(spark):
    exprs = (
        f"id AS {name}"
        for name in ("sales_order_detail_id", *ORDER_COLUMNS, *LINE_COLUMNS)
    )
    batches_df = spark.range(40_000).selectExpr(
        "id AS sales_order_id", "1 AS batch_ts", *exprs
    )
    orders_df = checkpoint_to_storage(batches_df)
    lines_df = checkpoint_to_storage(batches_df)
    recomputed_df = order_lines(
        orders_df,
        lines_df,
        only=checkpoint_to_storage(spark.range(100).toDF("sales_order_id")),
    )
    assert_same_rows(
        recomputed_df, [(*[order_id] * 8, True) for order_id in range(100)]
    )
    assert shuffled_rows(spark, recomputed_df) < 1_000


def test_swapped_keys_are_deduplicated_before_joining_stored_rows(
    spark, lake, settings
):
    settings(SMALL_TASK_SETTINGS)
    stored_df = spark.range(200).selectExpr("nullif(id, 0) AS k", "-1L AS v")
    replacement_df = spark.range(20_000).selectExpr(
        "nullif(id % 100, 0) AS k", "id AS v"
    )
    table = lake.table("gold", "lines", ["k"]).replace(stored_df).swap(replacement_df)
    assert_same_rows(table.read(), stored_df.filter("k >= 100").union(replacement_df))
    assert shuffled_rows(spark, table.read()) < 1.2 * 20_000
