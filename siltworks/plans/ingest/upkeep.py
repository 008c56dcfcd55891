"""Bronze layer maintenance: batch readability checks and compaction."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siltworks.functions.sql import exprs, fingerprint, struct_sql
from siltworks.model import Run, Source
from siltworks.operators.versions import version_window_sql, deduplicate_versions
from siltworks.retail import LINE
from siltworks.session import run_concurrently
from siltworks.sources.bronze import batch_manifest, record_corrupt_files
from siltworks.sources.extracts import Extracts
from siltworks.sources.inline import inline_frame
from siltworks.sources.lake import Lake

ARCHIVE_ROWS_PER_FILE = 2_000_000


def check_batches(
    lake: Lake, source: Source, schema: StructType, run: Run
) -> DataFrame:
    """Read every bronze batch of a source and report it as read, empty or quarantined.

    ``row_count`` and ``key_count`` are 0 for empty and quarantined batches.
    """
    batch_glob = f"{lake.bronze_folder(source)}/*/*/*/*.parquet"
    folders = [batch_glob] if lake.storage.matching(batch_glob) else []
    check = record_corrupt_files(lake, source, folders, run.time, schema)
    counts = check.keys.groupBy("batch").agg(
        *exprs("sum(decoded) AS row_count", "count(DISTINCT key) AS key_count")
    )
    corrupt_batches = check.damage.selectExpr("batch", "true AS damaged").distinct()
    report = (
        batch_manifest(lake, source)
        .join(counts, "batch", "left")
        .join(corrupt_batches, "batch", "left")
    )
    return report.selectExpr(
        "batch_ts",
        """CASE WHEN damaged THEN 'quarantined' WHEN row_count IS NULL THEN 'empty'
                ELSE 'read' END AS read_status""",
        "IF(damaged, 0, coalesce(row_count, 0)) AS row_count",
        "IF(damaged, 0, coalesce(key_count, 0)) AS key_count",
    )


def with_resent_flag(df: DataFrame, keys: Sequence[str], content_sql: str) -> DataFrame:
    """Add ``_resent``, true when ``content_sql`` is unchanged from the key's previous version."""
    return df.selectExpr(
        "*",
        f"{content_sql} <=> lag({content_sql}) {version_window_sql(keys)} AS _resent",
    )


def compact_batches(
    lake: Lake,
    source: Source,
    batches: DataFrame,
    rows_per_file: int = ARCHIVE_ROWS_PER_FILE,
) -> DataFrame:
    """Archive a source's batches in evenly sized files, dropping duplicate and resent rows.

    The archive still supports point-in-time lookups for every key. Returns the number of rows
    dropped per batch and reason. These counts are computed from fingerprints, independently of
    the write, and then validated against the stored archive.
    """
    keys = source.keys
    archive = lake.table("archive", source.name)
    value_columns = [
        name for name in batches.columns if name not in (*keys, "batch_ts")
    ]

    # A single shuffle sizes the output files and co-locates each key's versions for the window.
    num_files = max(1, math.ceil(batches.count() / rows_per_file))
    partitioned = deduplicate_versions(batches, keys).repartition(num_files, *keys)
    compacted = (
        with_resent_flag(partitioned, keys, struct_sql(value_columns))
        .filter("NOT _resent")
        .drop("_resent")
    )

    version_counts = batches.groupBy(
        *keys, *exprs("batch_ts", f"{fingerprint(value_columns)} AS content")
    ).count()
    batch_stats = (
        with_resent_flag(version_counts, keys, "content")
        .groupBy("batch_ts")
        .agg(
            *exprs(
                "sum(count) AS rows_in",
                "sum(count - 1) AS repeated_rows",
                "count_if(_resent) AS resent_rows",
                "count_if(NOT _resent) AS rows_kept",
            )
        )
    )
    _, stats_rows = run_concurrently(
        lake.spark, lambda: archive.replace(compacted), batch_stats.collect
    )

    archived_counts = dict(archive.read().groupBy("batch_ts").count().collect())
    if archived_counts != {
        row.batch_ts: row.rows_kept for row in stats_rows if row.rows_kept
    }:
        raise RuntimeError(
            f"{archive.name} does not hold the rows that were to be kept"
        )
    return inline_frame(
        lake.spark, [row.asDict() for row in stats_rows], batch_stats.schema
    )


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    source: Source = LINE,
) -> DataFrame:
    """Compact a source's small batches into one archive that preserves their change history."""
    batches = Extracts(spark, data_dir).batches(source)
    return compact_batches(lake or Lake.scratch(spark), source, batches)
