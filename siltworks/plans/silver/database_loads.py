"""Loads for a single database source: upserts, full reloads, resumable catch-up and restores."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import literal, in_list_sql
from siltworks.model import DEFAULT_USER, Run, Source
from siltworks.operators.cleanse import with_run_audit_columns, with_audit_columns
from siltworks.operators.joins import lookup_join
from siltworks.operators.versions import (
    get_batch_times,
    get_latest_records,
    deduplicate_versions,
)
from siltworks.plans.silver.steps import (
    conform_to_silver,
    silver_rows,
    store_profile,
    upsert_batches,
)
from siltworks.retail import (
    ADDRESS,
    CUSTOMER,
    CUSTOMER_ADDRESS,
    LINE,
    MID_MONTH,
    NIGHTLY_RUN,
    PRODUCT,
)
from siltworks.session import run_concurrently
from siltworks.sources.extracts import Extracts
from siltworks.sources.inline import inline_frame
from siltworks.sources.lake import Lake
from siltworks.sources.tables import StoredTable


class ResumableLoad:
    """Loads a source's batches and tracks completed ones in a commit log.

    A batch is committed only after it is written. If a run stops in between, the next run
    reloads that batch, which is safe because the upsert is idempotent.
    """

    def __init__(
        self, lake: Lake, source: Source, batches: DataFrame, user: str = DEFAULT_USER
    ):
        self._lake = lake
        self._source = source
        self._batches = batches
        self._user = user
        self._key = {"schema_name": source.schema, "table_name": source.name}
        self._finished = lake.log(
            "finished_batches",
            "schema_name string, table_name string, batch_ts timestamp_ntz",
        )

    def pending(self) -> list[datetime]:
        """Return the timestamps of uncommitted batches, oldest first."""
        predicate = " AND ".join(
            f"{name} = {literal(value)}" for name, value in self._key.items()
        )
        committed = set(get_batch_times(self._finished.read().filter(predicate)))
        return [ts for ts in get_batch_times(self._batches) if ts not in committed]

    def store(self, batch_times: list[datetime]) -> None:
        """Upsert the batches with the given timestamps; all others are pruned from the scan."""
        if batch_times or not self._lake.silver(self._source).exists():
            selected_batches = self._batches.filter(
                in_list_sql("batch_ts", batch_times)
            )
            upsert_batches(self._lake, self._source, selected_batches, self._user)

    def record(self, batch_times: list[datetime]) -> None:
        """Append the given batch timestamps to the commit log."""
        if batch_times:
            rows = [{**self._key, "batch_ts": ts} for ts in batch_times]
            self._finished.append(
                inline_frame(self._lake.spark, rows, self._finished.ddl)
            )

    def catch_up(self) -> StoredTable:
        """Upsert and commit all pending batches."""
        batch_times = self.pending()
        self.store(batch_times)
        self.record(batch_times)
        return self._lake.silver(self._source)


def restore_table(
    lake: Lake,
    source: Source,
    batches: DataFrame,
    as_of: datetime,
    user: str = DEFAULT_USER,
) -> StoredTable:
    """Roll back a source's silver table to ``as_of`` without modifying ``batches``.

    Only keys that appear in later batches are recomputed: they revert to their earlier values, or
    are deleted if they did not exist yet.
    """
    keys = list(source.silver_keys)
    later_df = conform_to_silver(batches.filter(f"batch_ts > {literal(as_of)}"), source)
    affected_keys = later_df.select(*keys).distinct()
    snapshot = silver_rows(
        batches.filter(f"batch_ts <= {literal(as_of)}"), source, user
    )
    return lake.silver(source).swap(
        lookup_join(snapshot, affected_keys, keys, "left_semi"), affected_keys
    )


def silver_customer_load(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    source: Source = CUSTOMER,
    run: Run = NIGHTLY_RUN,
) -> DataFrame:
    """Create a silver table from a source's first batch, upsert the rest and profile each batch."""
    lake, extracts = lake or Lake.scratch(spark), Extracts(spark, data_dir)

    def load() -> None:
        for batches in extracts.first_and_later(source):
            upsert_batches(lake, source, batches, run.user)

    conformed = conform_to_silver(
        deduplicate_versions(extracts.batches(source), source.keys), source
    )
    run_concurrently(
        spark, load, lambda: store_profile(lake, source, conformed, run.time)
    )
    return lake.silver(source).read()


def silver_load_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    source: Source = LINE,
    stop_before: datetime = MID_MONTH,
) -> DataFrame:
    """Simulate a failure between writing a batch and committing it, then resume the load.

    The first run stops with the last batch before ``stop_before`` written but uncommitted. The
    second uses only state persisted in the lake and yields the same table as an uninterrupted load.
    """
    lake = lake or Lake.scratch(spark)
    batches = Extracts(spark, data_dir).batches(source)
    first_run = ResumableLoad(lake, source, batches)
    batch_times = [ts for ts in first_run.pending() if ts < stop_before]
    first_run.store(batch_times)
    first_run.record(batch_times[:-1])
    return ResumableLoad(lake.reopened(), source, batches).catch_up().read()


def silver_restore_as_of(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    source: Source = ADDRESS,
    as_of: datetime = MID_MONTH,
) -> DataFrame:
    """Restore a silver table to its state at ``as_of``, loading it first if it does not exist."""
    lake = lake or Lake.scratch(spark)
    batches = Extracts(spark, data_dir).batches(source)
    if not lake.silver(source).exists():
        upsert_batches(lake, source, batches)
    return restore_table(lake, source, batches, as_of).read()


def truncate_and_load(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    run: Run = Run(NIGHTLY_RUN.time, "reload"),
) -> DataFrame:
    """Overwrite the silver product table with a full extract of active products.

    Upserts never delete, so a full reload is needed to remove discontinued products. If the table
    does not exist, it is first created from the initial batch.
    """
    lake = lake or Lake.scratch(spark)
    extracts = Extracts(spark, data_dir)
    table = lake.silver(PRODUCT)
    if not table.exists():
        upsert_batches(lake, PRODUCT, extracts.first_and_later(PRODUCT)[0])
    active_df = extracts.current(PRODUCT).filter("discontinued_date IS NULL")
    return table.replace(
        with_run_audit_columns(conform_to_silver(active_df, PRODUCT), run)
    ).read()


def keyed_upsert(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    source: Source = CUSTOMER_ADDRESS,
    run: Run = Run(NIGHTLY_RUN.time, "merger"),
    first_user: str = "loader",
) -> DataFrame:
    """Maintain an exact replica of a source: load its first batch, then upsert all later changes.

    Source column names and nulls are preserved, as are each row's creation audit columns.
    """
    first_batch, later_batches = Extracts(spark, data_dir).first_and_later(source)
    table = (lake or Lake.scratch(spark)).table("replica", source.name, source.keys)
    if not table.exists():
        initial_df = get_latest_records(first_batch, source.keys)
        table.replace(
            with_audit_columns(initial_df, first_user, "batch_ts", "batch_ts").drop(
                "batch_ts"
            )
        )
    return table.upsert(
        get_latest_records(later_batches, source.keys).drop("batch_ts"), run
    ).read()
