"""Incremental refresh of the gold order lines table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import literal
from siltworks.model import Source
from siltworks.operators.joins import lookup_join, union_by_name, left_join_children
from siltworks.operators.versions import collapse_batches
from siltworks.retail import LINE, ORDER
from siltworks.session import checkpoint_to_storage
from siltworks.sources.extracts import Extracts
from siltworks.sources.lake import Lake
from siltworks.sources.tables import StoredTable

ORDER_COLUMNS = ("customer_id", "status", "total_due")
LINE_COLUMNS = ("product_id", "order_qty", "line_total")


def order_lines(
    order_batches: DataFrame, line_batches: DataFrame, only: DataFrame | None = None
) -> DataFrame:
    """Left join the latest version of each order to the latest versions of its lines.

    ``only`` restricts the orders to those IDs and marks their rows as ``refreshed``. If the IDs
    are few enough to broadcast, Spark applies the filter before the batches are shuffled.
    """

    def select_latest(batches: DataFrame, source: Source, *columns: str) -> DataFrame:
        df = batches.select(*source.keys, *columns, "batch_ts")
        if only is not None:
            df = lookup_join(df, only, "sales_order_id", "left_semi")
        return collapse_batches(df, source.keys).select(*source.keys, *columns)

    orders = select_latest(order_batches, ORDER, *ORDER_COLUMNS)
    lines = select_latest(line_batches, LINE, *LINE_COLUMNS)
    return left_join_children(
        orders, lines, "sales_order_id", "sales_order_id"
    ).selectExpr(
        *LINE.keys,
        *ORDER_COLUMNS,
        *LINE_COLUMNS,
        f"{literal(only is not None)} AS refreshed",
    )


def refresh_orders(
    table: StoredTable,
    order_batches: DataFrame,
    line_batches: DataFrame,
    since: datetime,
) -> StoredTable:
    """Recompute and replace the orders whose header or lines arrived at or after ``since``.

    The affected IDs are checkpointed first, so that Spark knows their size when it plans the joins.
    """
    is_recent = f"batch_ts >= {literal(since)}"
    id_dfs = [
        df.filter(is_recent).select("sales_order_id")
        for df in (order_batches, line_batches)
    ]
    affected_ids = checkpoint_to_storage(union_by_name(id_dfs).distinct())
    recomputed = order_lines(order_batches, line_batches, only=affected_ids)
    return table.swap(recomputed, affected_ids)


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    since: datetime = datetime(2024, 6, 24),
) -> DataFrame:
    """Refresh the gold order lines, replacing only orders with new data at or after ``since``.

    If the table does not exist, it is first built from the earlier batches.
    """
    table = (lake or Lake.scratch(spark)).table("gold", "order_lines", ORDER.keys)
    if not table.exists():
        history = Extracts(spark, data_dir, before=since)
        table.replace(order_lines(history.batches(ORDER), history.batches(LINE)))
    extracts = Extracts(spark, data_dir)
    return refresh_orders(
        table, extracts.batches(ORDER), extracts.batches(LINE), since
    ).read()
