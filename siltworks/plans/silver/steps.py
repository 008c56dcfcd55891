"""Steps shared by all silver loads."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame

from siltworks.functions.sql import exprs, literal, in_list_sql, quoted
from siltworks.model import DEFAULT_USER, NULL_KEY_PARTS, Run, Source
from siltworks.operators.cleanse import (
    AUDIT_COLUMNS,
    with_run_audit_columns,
    fill_nulls,
    null_default,
    prefix_columns,
    with_audit_columns,
)
from siltworks.operators.merge import require_keys
from siltworks.operators.profile import profile_columns
from siltworks.operators.versions import collapse_batches
from siltworks.session import run_concurrently
from siltworks.sources.lake import Lake
from siltworks.sources.tables import StoredTable

log = logging.getLogger(__name__)


def conform_to_silver(
    df: DataFrame, source: Source, unprefixed_columns: Collection[str] = ("batch_ts",)
) -> DataFrame:
    """Prefix column names and fill nulls for the silver layer, leaving data types unchanged."""
    if source.nullable_keys:
        null_key_exprs = [
            f"IF({quoted(key)} IS NULL, {literal(key)}, NULL)" for key in source.keys
        ]
        df = df.selectExpr(
            "*", f"concat_ws(',', {', '.join(null_key_exprs)}) AS {NULL_KEY_PARTS}"
        )
    return fill_nulls(
        prefix_columns(df, source.prefix, skip={*unprefixed_columns, NULL_KEY_PARTS})
    )


def silver_rows(
    batches_df: DataFrame,
    source: Source,
    user: str = DEFAULT_USER,
    order_by: str = "batch_ts",
) -> DataFrame:
    """Deduplicate batches to one conformed row per key, as if loaded in order, and add audit columns.

    The audit dates are the key's first and last ``batch_ts``. ``order_by`` is an expression over
    the conformed columns that determines the latest row for each key.
    """
    require_keys(source.keys, source.name)
    latest_df = collapse_batches(
        conform_to_silver(batches_df, source), source.silver_keys, order_by
    )
    audited_df = with_audit_columns(latest_df, user, "first_batch_ts", "last_batch_ts")
    return audited_df.drop("first_batch_ts", "last_batch_ts")


def upsert_batches(
    lake: Lake, source: Source, batches_df: DataFrame, user: str = DEFAULT_USER
) -> StoredTable:
    """Upsert any number of batches into a source's silver table in a single write.

    The table is created if it does not exist. Existing rows are compared by ``last_updated_date``,
    so duplicate or late-arriving batches never overwrite newer data.
    """
    return lake.silver(source).merge(
        silver_rows(batches_df, source, user), newest_wins=True
    )


def load_extract(
    lake: Lake,
    source: Source,
    df: DataFrame,
    run: Run,
    batch_ts: datetime,
    is_full_load: bool,
) -> StoredTable:
    """Load an extract with unique keys into silver and write its profile under ``batch_ts``.

    A full load overwrites the table, including its audit columns; an incremental load is upserted.
    """
    require_keys(source.keys, source.name)
    table = lake.silver(source)
    conformed_df = conform_to_silver(df, source)
    write = table.replace if is_full_load else table.merge
    run_concurrently(
        lake.spark,
        lambda: write(with_run_audit_columns(conformed_df, run)),
        lambda: store_profile(lake, source, conformed_df, batch_ts),
    )
    return table


def store_profile(
    lake: Lake, source: Source, df: DataFrame, timestamp: datetime
) -> DataFrame:
    """Profile conformed rows, per ``batch_ts`` if present, and write the result under ``timestamp``.

    Logs a warning for columns that still contain nulls because their type has no default value.
    """
    df = df.drop(*AUDIT_COLUMNS, NULL_KEY_PARTS)
    profile_df = profile_columns(
        df, by=["batch_ts"] if "batch_ts" in df.columns else []
    )
    folder = lake.profile_folder(source, timestamp)
    profile_df.write.mode("overwrite").parquet(folder)
    stored_profile_df = lake.storage.read([folder], profile_df)

    unfilled_columns = [
        field.name for field in df.schema if not null_default(field.dataType)
    ]
    if unfilled_columns:
        null_stats_df = stored_profile_df.filter(
            f"null_count > 0 AND {in_list_sql('column_name', unfilled_columns)}"
        )
        null_counts = dict(
            null_stats_df.groupBy("column_name")
            .agg(*exprs("sum(null_count)"))
            .collect()
        )
        if null_counts:
            log.warning(
                "%s still holds nulls after filling: %s", source.name, null_counts
            )
    return stored_profile_df
