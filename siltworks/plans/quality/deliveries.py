"""Audits of how batches affect silver: changes, late rows, skipped batches and duplicate keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import (
    exprs,
    fingerprint,
    literal,
    in_list_sql,
    quoted,
    struct_sql,
)
from siltworks.functions.text import strip_whitespace
from siltworks.model import Source
from siltworks.operators.cleanse import NUMBER_DEFAULT
from siltworks.operators.joins import lookup_join, union_by_name
from siltworks.operators.ordered import EARLIER_ROWS
from siltworks.operators.versions import (
    get_batch_times,
    get_latest_time_per_day,
    version_window_sql,
)
from siltworks.retail import CUSTOMER_FEED, DATABASE_SOURCES, FEED_COLUMNS, LINE
from siltworks.session import checkpoint_to_storage
from siltworks.sources.extracts import Extracts

_BATCH_KEYS = ("table_name", "batch_ts")
_SOURCE_HISTORY_WINDOW = "PARTITION BY table_name ORDER BY batch_ts"
_GENERIC_KEY_COLUMNS = ("table_name", "key_1", "key_2", "key_3")


def _union_sources(
    extracts: Extracts, payload_fn: Callable[[Source, DataFrame], str]
) -> DataFrame:
    """Union the batches of all database sources into one narrow DataFrame so they share shuffles.

    Keys are aligned by position. ``payload_fn`` returns the SQL for one additional column.
    """
    source_dfs = []
    for source in DATABASE_SOURCES:
        batches = extracts.batches(source)
        key_exprs = [
            f"{quoted(key)} AS key_{i}" for i, key in enumerate(source.keys, 1)
        ]
        table_name_sql = f"{literal(source.name)} AS table_name"
        source_dfs.append(
            batches.selectExpr(
                table_name_sql, *key_exprs, "batch_ts", payload_fn(source, batches)
            )
        )
    return union_by_name(source_dfs)


def merge_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the keys an upsert inserts, changes or rewrites unchanged, per source and batch.

    Versions are compared by fingerprint to avoid shuffling long strings. A hash collision hides a
    change with probability 2^-64.
    """
    versions = _union_sources(
        Extracts(spark, data_dir),
        lambda source, batches: f"{fingerprint(source.value_columns(batches))} AS content",
    ).distinct()
    compared = versions.selectExpr(
        *_BATCH_KEYS,
        f"content = lag(content) {version_window_sql(_GENERIC_KEY_COLUMNS)} AS same",
    )
    counts = compared.groupBy(*_BATCH_KEYS).agg(
        *exprs(
            "count_if(same IS NULL) AS inserted",
            "count_if(NOT same) AS changed",
            "count_if(same) AS unchanged",
        )
    )
    return counts.selectExpr(
        "*", f"sum(inserted) OVER ({_SOURCE_HISTORY_WINDOW}) AS silver_rows"
    )


def late_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stale overwrites and rows a strict watermark would miss, per source and batch."""
    versions = _union_sources(
        Extracts(spark, data_dir),
        lambda source, _: f"{quoted(source.watermark_column)} AS modified",
    )
    watermarks = (
        versions.groupBy(*_BATCH_KEYS)
        .agg(*exprs("max(modified) AS latest"))
        .selectExpr(
            *_BATCH_KEYS,
            f"max(latest) OVER ({_SOURCE_HISTORY_WINDOW} {EARLIER_ROWS}) AS watermark_before",
        )
    )
    key_watermark_sql = f"max(modified) {version_window_sql(_GENERIC_KEY_COLUMNS, EARLIER_ROWS)} AS key_before"
    with_key_watermark = versions.distinct().selectExpr(
        *_BATCH_KEYS, "modified", key_watermark_sql
    )
    return (
        lookup_join(with_key_watermark, watermarks, _BATCH_KEYS)
        .groupBy(*_BATCH_KEYS)
        .agg(
            *exprs(
                "count(*) AS row_count",
                "max(watermark_before) AS watermark_before",
                "count_if(modified IS NULL) AS undated_rows",
                "count_if(modified <= watermark_before) AS behind_watermark",
                "count_if(modified < key_before) AS stale_overwrites",
            )
        )
    )


def superseded_batch_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order lines left missing or stale in silver if only each day's latest batch is loaded.

    Only keys in skipped batches can be affected. If those keys are few enough to broadcast, Spark
    filters the history to them before the shuffle.
    """
    batches = Extracts(spark, data_dir).batches(LINE)
    keys = list(LINE.keys)
    batch_times = get_batch_times(batches)
    is_skipped = in_list_sql(
        "batch_ts", sorted(set(batch_times) - set(get_latest_time_per_day(batch_times)))
    )
    skipped_keys = checkpoint_to_storage(
        batches.filter(is_skipped).select(*keys).distinct()
    )

    content_sql = struct_sql(LINE.value_columns(batches))
    loaded_ts_sql = f"IF({is_skipped}, NULL, batch_ts)"
    outcomes = batches.groupBy(*keys).agg(
        *exprs(
            f"max_by({content_sql}, batch_ts) <=> max_by({content_sql}, {loaded_ts_sql}) AS intact",
            f"IF(max({loaded_ts_sql}) IS NULL, 'missing', 'outdated') AS problem",
            "max(batch_ts) AS needed_batch_ts",
            f"max({loaded_ts_sql}) AS loaded_batch_ts",
        )
    )
    # Checkpoint before filtering, because a filter on the aggregate would block semi-join pushdown.
    candidates = checkpoint_to_storage(
        lookup_join(outcomes, skipped_keys, keys, "left_semi")
    )
    return candidates.filter("NOT intact").drop("intact")


def duplicate_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys within a customer feed batch, which make its upsert ambiguous.

    Keys are normalized as in the merge: trimmed, stripped of leading zeros, and defaulted if null.
    ``variants`` is 1 for exact duplicates; ``hits_target`` marks keys seen in an earlier batch.
    """
    (key,) = CUSTOMER_FEED.keys
    stripped_key_sql = (
        rf"regexp_replace({strip_whitespace(key)}, r'\A(?=[0-9]++\z)0+(?=.)', '')"
    )
    merge_key_sql = f"coalesce({stripped_key_sql}, '{NUMBER_DEFAULT}')"
    value_columns = [name for name in FEED_COLUMNS if name != key]
    variants = (
        Extracts(spark, data_dir)
        .batches(CUSTOMER_FEED)
        .groupBy(*exprs("batch_ts", f"{merge_key_sql} AS merge_key", *value_columns))
        .agg(*exprs("count(*) AS records", "min(record_id) AS first_record_id"))
    )
    key_counts = variants.groupBy("batch_ts", "merge_key").agg(
        *exprs(
            "sum(records) AS record_count",
            "min(first_record_id) AS first_record_id",
            "count(*) AS variants",
        )
    )
    exists_in_target = f"row_number() {version_window_sql(['merge_key'])} > 1"
    return key_counts.selectExpr("*", f"{exists_in_target} AS hits_target").filter(
        "record_count > 1"
    )
