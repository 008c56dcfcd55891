"""History tables that preserve the values overwritten by silver upserts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltworks.functions.sql import quoted
from siltworks.model import Source
from siltworks.operators.history import extend_scd2_history, get_field_changes
from siltworks.operators.versions import get_batch_times
from siltworks.retail import CUSTOMER, ORDER
from siltworks.sources.extracts import Extracts
from siltworks.sources.inline import inline_frame
from siltworks.sources.lake import Lake
from siltworks.sources.tables import StoredTable

TRACKED_CUSTOMER_COLUMNS = ("company_name", "sales_person", "email_address", "phone")


class LateBatchError(ValueError):
    """Raised when a new batch is older than one already loaded into the history table."""


def load_history(
    lake: Lake, source: Source, batches_df: DataFrame, tracked_columns: Sequence[str]
) -> StoredTable:
    """Apply batches to a source's SCD Type 2 history table, creating the table if needed.

    Only the current and new versions of incoming keys are written. A batch can be reloaded, but
    new batches must arrive in order: the history does not store the unchanged records needed to
    determine the validity period of a late-arriving version.
    """
    table = lake.source_table("history", source, [*source.keys, "version_no"])
    batch_log = lake.source_table("history_batches", source, ())
    loaded_times = get_batch_times(batch_log.read()) if batch_log.exists() else []
    new_times = sorted(set(get_batch_times(batches_df)) - set(loaded_times))
    if loaded_times and new_times and new_times[0] < loaded_times[-1]:
        raise LateBatchError(
            f"{table.name} already holds batches after that of {new_times[0]}"
        )

    current_df = None
    if table.exists():
        current_df = table.read().filter("is_current").alias("stored")
        join_condition = " AND ".join(
            f"stored.{key} <=> new.{key}" for key in map(quoted, source.keys)
        )
        incoming_keys_df = (
            batches_df.select(*map(quoted, source.keys)).distinct().alias("new")
        )
        current_df = current_df.join(
            incoming_keys_df, expr(join_condition), "left_semi"
        )
    table.swap(
        extend_scd2_history(current_df, batches_df, source.keys, tracked_columns)
    )
    log_rows = [{"batch_ts": batch_ts} for batch_ts in loaded_times + new_times]
    batch_log.replace(
        inline_frame(lake.spark, log_rows, "batch_ts timestamp_ntz").coalesce(1)
    )
    return table


def customer_history(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    tracked: Sequence[str] = TRACKED_CUSTOMER_COLUMNS,
) -> DataFrame:
    """Build the SCD Type 2 history of each customer's tracked columns, with validity periods."""
    lake = lake or Lake.scratch(spark)
    initial_df, incremental_df = Extracts(spark, data_dir).first_and_later(CUSTOMER)
    load_history(lake, CUSTOMER, initial_df, tracked)
    return load_history(lake, CUSTOMER, incremental_df, tracked).read()


def order_change_feed(
    spark: SparkSession, data_dir: str, *, source: Source = ORDER
) -> DataFrame:
    """Return an audit trail of the fields changed by each batch, with old and new values."""
    batches_df = Extracts(spark, data_dir).batches(source)
    return get_field_changes(batches_df, source.keys, source.value_columns(batches_df))
