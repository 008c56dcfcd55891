"""Silver table maintenance: compaction, file expiration and delete propagation."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import REVENUE_TYPE, literal, quoted, total
from siltworks.model import Run, Source
from siltworks.operators.joins import lookup_join, union_by_name
from siltworks.plans.gold.dimensions import SALES_TABLE, sales_dimension
from siltworks.plans.silver.steps import conform_to_silver, upsert_batches
from siltworks.retail import LINE, ORDER
from siltworks.session import run_concurrently
from siltworks.sources.extracts import Extracts
from siltworks.sources.inline import inline_frame
from siltworks.sources.lake import Lake

_STAGE_SCHEMA = f"""
    stage string, row_count bigint, updated_rows bigint, line_total_sum {REVENUE_TYPE},
    stored_files bigint, stored_rows bigint"""


def remove_deleted(
    lake: Lake, source: Source, source_keys_df: DataFrame, run: Run
) -> DataFrame:
    """Delete the silver rows whose keys are missing from ``source_keys_df``.

    Watermarks cannot detect hard deletes, so the source's full key set is required. Deleted keys
    and their audit dates are first written to a deletion log. Returns the entries for ``run.time``.
    """
    table = lake.silver(source)
    keys = list(source.silver_keys)
    active_keys_df = conform_to_silver(
        source_keys_df.select(*map(quoted, source.keys)), source
    ).distinct()
    missing_df = (
        table.read()
        .join(active_keys_df, keys, "left_anti")
        .selectExpr(
            *map(quoted, keys),
            "created_date",
            "last_updated_date",
            f"{literal(run.time)} AS deleted_at",
        )
    )
    deletion_log = lake.source_table("deleted", source, [*keys, "deleted_at"]).swap(
        missing_df
    )
    deleted_df = deletion_log.read().filter(f"deleted_at = {literal(run.time)}")
    keys_to_delete_df = deleted_df.select(*map(quoted, keys)).join(
        active_keys_df, keys, "left_anti"
    )
    table.swap(table.read().limit(0), keys_to_delete_df)
    return deleted_df


def sync_deleted_sales(
    lake: Lake, order_keys_df: DataFrame, line_keys_df: DataFrame, run: Run
) -> DataFrame:
    """Propagate order and line deletes to silver and the gold sales dimension, and return them."""

    def apply_deletes(source: Source, source_keys_df: DataFrame) -> DataFrame:
        df = remove_deleted(lake, source, source_keys_df, run)
        df = df.withColumnsRenamed(dict(zip(source.silver_keys, source.keys)))
        return df.selectExpr(f"{literal(source.name)} AS table_name", "*")

    deleted_df = union_by_name(
        run_concurrently(
            lake.spark,
            lambda: apply_deletes(LINE, line_keys_df),
            lambda: apply_deletes(ORDER, order_keys_df),
        )
    )
    affected_orders_df = deleted_df.select("sales_order_id").distinct()

    def read_affected_rows(source: Source) -> DataFrame:
        join_keys = {source.prefix + "sales_order_id": "sales_order_id"}
        return lookup_join(
            lake.silver(source).read(), affected_orders_df, join_keys, "left_semi"
        )

    gold_table = lake.table("gold", SALES_TABLE, ORDER.silver_keys)
    if gold_table.exists():
        gold_table.swap(
            sales_dimension(read_affected_rows),
            affected_orders_df.toDF(*ORDER.silver_keys),
        )
    return deleted_df


def silver_table_upkeep(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    load_times: Sequence[datetime] = tuple(
        datetime(2024, 6, day) for day in (10, 20, 30)
    ),
    keep_bases: int = 0,
) -> DataFrame:
    """Load order lines in several merges, compact the table and expire superseded files.

    Each load takes the new batches before its cutoff in ``load_times``, and a final load takes the
    rest. Returns table metrics after loading, compaction and expiration. Expiration retains
    ``keep_bases`` earlier snapshots.
    """
    lake = lake or Lake.scratch(spark)
    batches_df = Extracts(spark, data_dir).batches(LINE)
    table = lake.silver(LINE)

    def collect_metrics(stage: str) -> dict:
        summary_df = table.read().selectExpr(
            "count(*) AS row_count",
            "count_if(last_updated_date > created_date) AS updated_rows",
            f"{total(LINE.prefix + 'line_total', REVENUE_TYPE)} AS line_total_sum",
        )
        summary, (stored_files, stored_rows) = run_concurrently(
            spark, summary_df.first, table.stored
        )
        return {
            "stage": stage,
            **summary.asDict(),
            "stored_files": stored_files,
            "stored_rows": stored_rows,
        }

    cutoff_filters = [f"batch_ts < {literal(cutoff)}" for cutoff in sorted(load_times)]
    for previous_filter, current_filter in pairwise(["false", *cutoff_filters, "true"]):
        upsert_batches(
            lake, LINE, batches_df.filter(f"{current_filter} AND NOT {previous_filter}")
        )
    stage_metrics = [collect_metrics("loaded")]
    table.compact()
    stage_metrics.append(collect_metrics("compacted"))
    table.expire(keep_bases)
    return inline_frame(
        spark, [*stage_metrics, collect_metrics("expired")], _STAGE_SCHEMA
    )
