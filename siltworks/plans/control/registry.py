"""The source registry: registered sources, their freshness and their watermarks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from siltworks.functions.sql import exprs, literal, in_list_sql
from siltworks.functions.text import column_prefix, normalize_key, normalize_key_columns
from siltworks.functions.times import parse_watermark
from siltworks.model import Source
from siltworks.operators.joins import lookup_join
from siltworks.plans.control.reports import (
    IS_TABLE_REPORT,
    LAKE_NAME,
    LOAD_SUCCEEDED,
    SOURCE_NAMES,
    strategy_columns,
)
from siltworks.retail import INPUT_SCHEMAS, MONTH_END
from siltworks.session import checkpoint_to_storage
from siltworks.sources.extracts import Extracts
from siltworks.sources.inline import inline_frame
from siltworks.sources.lake import Lake
from siltworks.sources.tables import StoredTable

RELOAD_AFTER = timedelta(hours=24)

# Split the comma-separated primary key list into trimmed, non-empty column names.
PRIMARY_KEYS_SQL = (
    "array_remove(transform(split(primary_key_columns, ','), piece -> trim(piece)), '')"
)

_IS_FILE_SQL = "coalesce(table_name, '') = '' AS is_file"


def get_registry_table(lake: Lake) -> StoredTable:
    """Return the lake's copy of the source registry table."""
    return lake.table("control", "source_registry")


def registry_rows(spark: SparkSession, sources: Sequence[Source]) -> DataFrame:
    """Build registry rows for ``sources``, without watermark values."""
    rows = [
        {
            **source.control_names,
            "primary_key_columns": ",".join(source.keys),
            "watermark_column": source.watermark_column,
        }
        for source in sources
    ]
    return inline_frame(spark, rows, INPUT_SCHEMAS["source_registry"])


def filter_by_source_type(registry: DataFrame, source_type: str) -> DataFrame:
    """Filter the registry to one source type."""
    return registry.filter(
        f"{normalize_key('source_type')} = {normalize_key(literal(source_type))}"
    )


def get_registered_sources(registry: DataFrame, source_type: str) -> list[Source]:
    """Return the registered sources of one type, for use in a multi-table load.

    Duplicate registrations resolve to the entry with the most key columns.
    """
    entries = filter_by_source_type(registry, source_type).selectExpr(
        "schema_name",
        f"{LAKE_NAME} AS name",
        f"coalesce({PRIMARY_KEYS_SQL}, array()) AS keys",
        "watermark_column",
        _IS_FILE_SQL,
    )
    deduplicated = (
        entries.filter("schema_name != '' AND name != ''")
        .groupBy("schema_name", "name")
        .agg(*exprs("max(struct(size(keys), keys, watermark_column, is_file))"))
    )
    return [
        Source(
            schema,
            name,
            tuple(keys),
            watermark or Source.watermark_column,
            is_file=is_file,
        )
        for schema, name, (_, keys, watermark, is_file) in sorted(
            deduplicated.collect()
        )
    ]


def add_missing_sources(registry: DataFrame, sources: Sequence[Source]) -> DataFrame:
    """Return the registry with a row appended for each unregistered source in ``sources``."""
    key_sql = (
        "array(schema_name, nullif(table_name, ''), nullif(file_name, '')) AS identity"
    )
    existing = registry.filter(_source_name_filter(sources)).selectExpr(key_sql)
    incoming = registry_rows(registry.sparkSession, sources).selectExpr("*", key_sql)
    return registry.unionByName(
        incoming.join(existing, "identity", "left_anti").drop("identity")
    )


def get_stored_watermarks(
    registry: DataFrame, sources: Sequence[Source]
) -> dict[Source, datetime | None]:
    """Return each source's latest valid watermark, matching registry rows on exact names."""
    watermarks = _max_per_source(registry, sources, parse_watermark("watermark_value"))
    return {source: watermarks.get(source) for source in sources}


def get_registered_databases(
    registry: DataFrame, sources: Sequence[Source]
) -> dict[Source, str | None]:
    """Map each source to its registered database, omitting unregistered sources."""
    return _max_per_source(registry, sources, "db_name")


def _max_per_source(
    registry: DataFrame, sources: Sequence[Source], value_sql: str
) -> dict[Source, Any]:
    max_values = (
        registry.filter(_source_name_filter(sources))
        .groupBy(*exprs("schema_name", f"{LAKE_NAME} AS name", _IS_FILE_SQL))
        .agg(*exprs(f"max({value_sql})"))
    )
    sources_by_key = {
        (source.schema, source.name, source.is_file): source for source in sources
    }
    return {
        sources_by_key[row[:3]]: row[3]
        for row in max_values.collect()
        if row[:3] in sources_by_key
    }


def get_due_sources(
    registry: DataFrame, loads: DataFrame, source_types: Sequence[str], now: datetime
) -> DataFrame:
    """Return the registry rows of ``source_types`` with no successful load in the last 24 hours.

    Sources are matched on table and file name, ignoring database and schema. Older loads cannot
    affect freshness, so the time filter is pushed down to the run log scan.
    """
    recent_loads = loads.filter(
        f"job_end_date >= {literal(now - RELOAD_AFTER)} AND {LOAD_SUCCEEDED}"
    )
    join_keys = ("table_name", "file_name")
    type_filter = in_list_sql(
        normalize_key("source_type"),
        [name.rstrip(" ").lower() for name in source_types],
    )
    fresh_sources = recent_loads.selectExpr(
        *normalize_key_columns(*join_keys)
    ).distinct()
    return _join_on_names(
        registry.filter(type_filter), fresh_sources, join_keys, "left_anti"
    )


def with_new_watermarks(registry: DataFrame, loads: DataFrame) -> DataFrame:
    """Add ``old_watermark``, ``new_watermark`` and an ``advanced`` flag to the registry.

    The new watermark is the latest valid value among the stored one and those from successful
    loads, so it never moves backwards and does not depend on load order.
    """
    candidates = (
        loads.filter(LOAD_SUCCEEDED)
        .groupBy(*exprs(*normalize_key_columns(*SOURCE_NAMES)))
        .agg(*exprs(f"max({parse_watermark('new_watermark_value')}) AS proposed"))
    )
    parsed = registry.selectExpr(
        "*", f"{parse_watermark('watermark_value')} AS old_watermark"
    )
    return _join_on_names(parsed, candidates, SOURCE_NAMES).selectExpr(
        "* EXCEPT (proposed)",
        "greatest(old_watermark, proposed) AS new_watermark",
        "NOT greatest(old_watermark, proposed) <=> old_watermark AS advanced",
    )


def store_watermarks(table: StoredTable, watermarks: DataFrame) -> None:
    """Write the result of ``with_new_watermarks``, changing only the watermarks that advanced."""
    watermark_sql = "IF(advanced, CAST(new_watermark AS string), watermark_value)"
    updated = watermarks.withColumn("watermark_value", expr(watermark_sql))
    table.replace(updated.drop("old_watermark", "new_watermark", "advanced"))


def _source_name_filter(sources: Sequence[Source]) -> str:
    schema_filter = in_list_sql(
        "schema_name", sorted({source.schema for source in sources})
    )
    return f"{schema_filter} AND {in_list_sql(LAKE_NAME, [source.name for source in sources])}"


def _join_on_names(
    registry: DataFrame,
    lookup_df: DataFrame,
    name_columns: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join the registry to ``lookup_df``, whose ``name_columns`` must already be normalized."""
    keys = {name: f"_{name}" for name in name_columns}
    normalized = registry.selectExpr(
        "*", *(f"{normalize_key(name)} AS {key}" for name, key in keys.items())
    )
    joined = lookup_join(
        normalized, lookup_df.withColumnsRenamed(keys), list(keys.values()), how
    )
    return joined.drop(*keys.values())


def registered_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct schemas to load for each source type."""
    registry = Extracts(spark, data_dir).table("source_registry")
    normalized = registry.selectExpr(
        *normalize_key_columns("source_type"),
        f"{normalize_key('schema_name')} AS schema_key",
        "rtrim(schema_name) AS spelling",
    )
    return (
        normalized.filter("source_type != '' AND schema_key != ''")
        .groupBy("source_type", "schema_key")
        .agg(*exprs("min(spelling) AS schema_name", "count(*) AS registry_rows"))
        .drop("schema_key")
    )


def registry_key_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registered source's column prefix and prefixed merge keys (null if it has none)."""
    registry = Extracts(spark, data_dir).table("source_registry")
    entries = registry.selectExpr("*", f"{LAKE_NAME} AS source_name")
    exploded_keys = entries.filter("source_name != ''").selectExpr(
        "schema_name",
        "source_name",
        f"{column_prefix('source_name')} AS column_prefix",
        f"posexplode_outer({PRIMARY_KEYS_SQL}) AS (position, piece)",
    )
    return exploded_keys.selectExpr(
        "* EXCEPT (position, piece)",
        "position + 1 AS key_position",
        "concat(column_prefix, piece) AS key_column",
    ).distinct()


def last_successful_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest end time and the count of successful loads per table or file name."""
    reports = Extracts(spark, data_dir).table("run_reports")
    return (
        reports.filter(f"{IS_TABLE_REPORT} AND {LOAD_SUCCEEDED}")
        .groupBy(*exprs(*normalize_key_columns("table_name", "file_name")))
        .agg(
            *exprs(
                "max(job_end_date) AS last_success",
                "count(DISTINCT report_id) AS successful_loads",
            )
        )
    )


def stale_sources(
    spark: SparkSession,
    data_dir: str,
    *,
    source_types: Sequence[str] = ("SQL", "File"),
    now: datetime = MONTH_END,
) -> DataFrame:
    """Return the registered sources with no successful load in the last 24 hours."""
    extracts = Extracts(spark, data_dir)
    loads = extracts.table("run_reports").filter(IS_TABLE_REPORT)
    return get_due_sources(
        extracts.table("source_registry"), loads, source_types, now
    ).select(
        "db_name",
        "table_name",
        "schema_name",
        "file_name",
        "source_type",
        "watermark_column",
        "watermark_value",
    )


def next_load_strategy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine whether each registered source's next load is full or incremental."""
    extracts = Extracts(spark, data_dir)
    loads = extracts.table("run_reports").filter(
        f"{IS_TABLE_REPORT} AND file_name != ''"
    )
    seen_files = loads.selectExpr(
        *normalize_key_columns("file_name"), "true AS seen"
    ).distinct()
    return _join_on_names(
        extracts.table("source_registry"), seen_files, ["file_name"]
    ).selectExpr(
        "db_name", *SOURCE_NAMES, *strategy_columns(file_seen="seen IS NOT NULL")
    )


def advance_watermarks(
    spark: SparkSession, data_dir: str, *, lake: Lake | None = None
) -> DataFrame:
    """Advance all registry watermarks from successful loads and write the result."""
    extracts = Extracts(spark, data_dir)
    table = get_registry_table(lake or Lake.scratch(spark))
    registry = table.read() if table.exists() else extracts.table("source_registry")
    loads = extracts.table("run_reports").filter(IS_TABLE_REPORT)
    watermarks = checkpoint_to_storage(with_new_watermarks(registry, loads))
    store_watermarks(table, watermarks)
    return watermarks.select(
        "db_name", *SOURCE_NAMES, "old_watermark", "new_watermark", "advanced"
    )
