"""Metadata-driven daily load that discovers tables and batches from the registry and bronze."""

from __future__ import annotations

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, Row

from siltworks.failures import reported
from siltworks.functions.sql import exprs, literal
from siltworks.functions.text import sanitize_name_sql
from siltworks.model import Run, Source
from siltworks.operators.merge import MissingKeyError, require_keys
from siltworks.operators.profile import profile_columns
from siltworks.plans.control.registry import (
    PRIMARY_KEYS_SQL,
    filter_by_source_type,
    get_registry_table,
)
from siltworks.plans.control.reports import LAKE_NAME
from siltworks.plans.silver.daily import FAILED, LOADED, STATUS_SCHEMA, LoadStatus
from siltworks.plans.silver.feed_loads import UnusableBatchError, load_text_extract
from siltworks.plans.silver.steps import conform_to_silver, silver_rows
from siltworks.session import map_concurrently, run_concurrently
from siltworks.sources.bronze import Batch, read_batches
from siltworks.sources.inline import inline_frame
from siltworks.sources.lake import Lake
from siltworks.sources.listing import bronze_files, list_lake, get_latest_batches

_NAMES = ["schema_name", "table_name"]
_OUTCOME_SCHEMA = """
    run_date date, schema_name string, table_name string, load_status string,
    batches_loaded bigint, inserted bigint, updated bigint, silver_rows bigint,
    quarantined bigint, error_message string"""


def catch_up(lake: Lake, source_type: str, run_date: date, run: Run) -> DataFrame:
    """Upsert the latest batch of each pending day up to ``run_date``; return a status per table.

    Covers every bronze table in a schema that the registry lists for ``source_type``. Tables with
    no pending batches are skipped. A table with an unregistered primary key or a missing key
    column fails without writing anything, and catches up once the registry is fixed.
    A failure in one table does not stop the others.
    """
    status_log = lake.log("load_status", STATUS_SCHEMA)
    is_file = source_type.rstrip(" ").lower() == "file"

    def try_load_table(table: Row) -> tuple[LoadStatus, list[Row]]:
        watermark = table.watermark_column or Source.watermark_column
        keys = tuple(dict.fromkeys(table["keys"]))
        source = Source(
            table.schema_name, table.table_name, keys, watermark, is_file=is_file
        )
        status = LoadStatus(source.schema, source.name)
        try:
            status.silver_rows = lake.silver(source).row_count()
            if table.pending:
                batches = [
                    Batch(f"{lake.root}/{b.file_path}", b.batch_ts)
                    for b in table.pending
                ]
                _load_source(lake, source, batches, run, status)
        except Exception as error:
            status.load_status, status.error_message = FAILED, reported(
                source.name, error
            )
        return status, table.pending if status.load_status == LOADED else []

    tables = _get_pending_batches(
        lake, status_log.read(), source_type, is_file, run_date
    )
    results = map_concurrently(lake.spark, try_load_table, tables.collect())

    # Log one row per loaded day; only a table's last row includes the run's counts.
    log_rows, result_rows = [], []
    for status, batches in results:
        days = [{"load_day": b.folder_date, "batch_ts": b.batch_ts} for b in batches]
        base_fields = {name: getattr(status, name) for name in (*_NAMES, "load_status")}
        log_rows += [base_fields | day_fields for day_fields in days[:-1]]
        log_rows.append(asdict(status) | (days[-1] if days else {"load_day": run_date}))
        result_rows.append(
            asdict(status) | {"run_date": run_date, "batches_loaded": len(batches)}
        )
    timestamped_rows = [row | {"run_time": run.time} for row in log_rows]
    status_log.append(inline_frame(lake.spark, timestamped_rows, STATUS_SCHEMA))
    return inline_frame(lake.spark, result_rows, _OUTCOME_SCHEMA)


def _get_pending_batches(
    lake: Lake, status_df: DataFrame, source_type: str, is_file: bool, run_date: date
) -> DataFrame:
    """Return a row per bronze table with ``keys``, ``watermark_column`` and ``pending`` batches."""

    def sanitize_names(df: DataFrame, name_expr: str, *columns: str) -> DataFrame:
        schema = sanitize_name_sql("schema_name")
        table = sanitize_name_sql(name_expr)
        return df.selectExpr(
            f"{schema} AS schema_name", f"{table} AS table_name", *columns
        )

    registry = get_registry_table(lake).read()
    name_expr = LAKE_NAME if is_file else "table_name"
    schemas = (
        sanitize_names(filter_by_source_type(registry, source_type), name_expr)
        .select("schema_name")
        .distinct()
    )
    files = bronze_files(list_lake(lake), fractions=True).join(
        schemas, "schema_name", "left_semi"
    )
    loaded = sanitize_names(
        status_df.filter(f"load_status = '{LOADED}'"),
        "table_name",
        "load_day AS folder_date",
    ).selectExpr("*", "true AS loaded")
    daily_batches = get_latest_batches(files, [*_NAMES, "folder_date"]).join(
        loaded.distinct(), [*_NAMES, "folder_date"], "left"
    )
    pending = f"""sort_array(collect_list(struct(folder_date, file_path, batch_ts))
        FILTER (WHERE loaded IS NULL AND folder_date <= {literal(run_date)})) AS pending"""
    config_columns = ("primary_key_columns", "watermark_column")
    configs = sanitize_names(registry, name_expr, *config_columns).groupBy(*_NAMES)
    configs = configs.agg(
        *exprs(*(f"max({column}) AS {column}" for column in config_columns))
    )
    tables = (
        daily_batches.groupBy(*_NAMES)
        .agg(*exprs(pending))
        .join(configs, _NAMES, "left")
    )
    return tables.selectExpr("*", f"coalesce({PRIMARY_KEYS_SQL}, array()) AS keys")


def _load_source(
    lake: Lake, source: Source, batches: list[Batch], run: Run, status: LoadStatus
) -> None:
    require_keys(source.keys, source.name)
    table = lake.silver(source)
    table.require_name()
    upsert = _upsert_text if source.is_file else _upsert_typed
    key_count, status.quarantined = upsert(lake, source, batches, run)
    row_count = table.row_count()
    status.load_status, status.inserted, status.silver_rows = (
        LOADED,
        row_count - status.silver_rows,
        row_count,
    )
    status.updated = key_count - status.inserted


def _upsert_typed(
    lake: Lake, source: Source, batches: list[Batch], run: Run
) -> tuple[int, int]:
    """Upsert all batches in a single merge, using batch timestamps as the audit dates."""
    df = read_batches(lake, batches)
    if missing_keys := set(source.keys) - set(df.drop("batch_ts").columns):
        raise MissingKeyError(
            f"{source.name} lacks the key columns {sorted(missing_keys)}"
        )
    changes = silver_rows(df, source, run.user)
    profiles = profile_columns(conform_to_silver(df, source), by=["batch_ts"])
    key_count, _ = run_concurrently(
        lake.spark,
        changes.count,
        lambda: lake.storage.write_by_batch(
            profiles, lambda ts: lake.profile_folder(source, ts)
        ),
    )
    lake.silver(source).merge(changes, newest_wins=True)
    return key_count, 0


def _upsert_text(
    lake: Lake, source: Source, batches: list[Batch], run: Run
) -> tuple[int, int]:
    """Upsert and count text batches one at a time, since their schemas may differ."""
    key_count = quarantined = 0
    for folder, batch_ts in batches:
        df = lake.spark.read.parquet(folder).drop("batch_ts")
        try:
            upserted, rejected = load_text_extract(lake, source, df, run, batch_ts) or (
                0,
                0,
            )
        except UnusableBatchError as error:
            upserted, rejected = 0, error.quarantined
        key_count = key_count + upserted
        quarantined = quarantined + rejected
    if quarantined and not key_count:
        raise UnusableBatchError(quarantined)
    return key_count, quarantined
