"""Streaming sinks that write micro-batches with regular batch code via ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siltworks.operators.versions import get_latest_records
from siltworks.session import get_shuffle_partitions
from siltworks.sources.lake import Lake
from siltworks.sources.tables import StoredTable

# Rows may arrive arbitrarily late, so state never expires. RocksDB keeps it on disk rather than
# on the heap, and changelog checkpointing uploads only each micro-batch's changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def start_stream(
    lake: Lake,
    name: str,
    stream: DataFrame,
    store: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``store``, checkpointing in the lake under ``name``.

    The last micro-batch is retried after a failure, so ``store`` must be idempotent.
    """
    spark = stream.sparkSession
    partition_conf = {
        "spark.sql.shuffle.partitions": str(get_shuffle_partitions(spark))
    }
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(store)
    with _temporary_conf_defaults(spark, _STATE_SETTINGS | partition_conf):
        return writer.option("checkpointLocation", lake.stream_folder(name)).start()


def start_summary(
    lake: Lake,
    name: str,
    summary_df: DataFrame,
    table: StoredTable,
    keys: Sequence[str],
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregate by upserting the groups that change."""
    if not table.exists():
        table.replace(lake.storage.read([], summary_df))

    def upsert_micro_batch(updates_df: DataFrame, _: int) -> None:
        # Reference the micro-batch only once so that Spark does not compute its state twice.
        combined_df = (
            table.read()
            .selectExpr("*", "0 AS _turn")
            .union(updates_df.selectExpr("*", "1"))
        )
        table.replace(get_latest_records(combined_df, keys, by="_turn").drop("_turn"))

    return start_stream(lake, name, summary_df, upsert_micro_batch, "update")


def start_totals(
    lake: Lake,
    name: str,
    changes_df: DataFrame,
    table: StoredTable,
    accumulate: Callable[[DataFrame, DataFrame], DataFrame],
) -> StreamingQuery:
    """Keep running totals in ``table`` from a streaming aggregate; see ``update_totals_once``."""

    def process_micro_batch(micro_batch_df: DataFrame, batch_id: int) -> None:
        if not update_totals_once(table, micro_batch_df, batch_id, accumulate):
            # The micro-batch must still be consumed, or Spark would not commit its state.
            micro_batch_df.write.format("noop").mode("overwrite").save()

    return start_stream(lake, name, changes_df, process_micro_batch, "update")


def update_totals_once(
    table: StoredTable,
    micro_batch_df: DataFrame,
    batch_id: int,
    accumulate: Callable[[DataFrame, DataFrame], DataFrame],
) -> bool:
    """Idempotently overwrite ``table`` with ``accumulate(totals_df, micro_batch_df)``.

    The ``portion`` column records the last applied batch ID, so a retried micro-batch is not
    counted twice. Return whether the update was applied.
    """
    totals_df = table.read()
    if is_new_batch := totals_df.filter(f"portion = {batch_id}").isEmpty():
        table.replace(
            accumulate(totals_df.drop("portion"), micro_batch_df).selectExpr(
                "*", f"{batch_id}L AS portion"
            )
        )
    return is_new_batch


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys while a query copies the session config."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
