"""Write, list and read bronze batches, and quarantine corrupt files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date, datetime
from itertools import compress
from typing import NamedTuple
from urllib.parse import urlsplit

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siltworks.functions.sql import exprs, literal, quoted, struct_sql
from siltworks.model import Source
from siltworks.session import map_concurrently, checkpoint_to_storage
from siltworks.sources.inline import inline_frame
from siltworks.sources.lake import Lake
from siltworks.sources.listing import bronze_files, get_latest_batches


class Batch(NamedTuple):
    """A stored bronze batch."""

    folder: str
    batch_ts: datetime


class BronzeCheck(NamedTuple):
    """Integrity check results by ``batch`` name: ``decoded`` row counts per ``key``, and corrupt files."""

    keys: DataFrame
    damage: DataFrame


def store_batches(
    lake: Lake, source: Source, df: DataFrame, append: bool = False
) -> list[str]:
    """Write rows to the bronze path for their ``batch_ts`` in a single job."""
    return lake.storage.write_by_batch(
        df, lambda batch_ts: lake.bronze_batch(source, batch_ts), append
    )


def get_latest_batches_for_day(
    lake: Lake, sources: Sequence[Source], day: date
) -> dict[Source, Batch]:
    """Return each source's latest batch for ``day`` by file name, omitting sources with no batch."""
    source_by_folder = {lake.bronze_day(source, day): source for source in sources}
    paths = [
        f"{folder}/{name}"
        for folder in source_by_folder
        for name in lake.storage.names(folder)
    ]
    latest_rows = get_latest_batches(
        _build_manifest(lake, paths), ["schema_name", "table_name"]
    ).collect()
    batches = [
        Batch(f"{lake.root}/{row.file_path}", row.batch_ts) for row in latest_rows
    ]
    return {
        source_by_folder[batch.folder.rpartition("/")[0]]: batch for batch in batches
    }


def batch_manifest(lake: Lake, source: Source) -> DataFrame:
    """List a source's batches with their ``batch`` name and ``batch_ts``."""
    manifest_df = _build_manifest(
        lake, lake.storage.descendants(lake.bronze_folder(source), depth=4)
    )
    return manifest_df.filter("batch_ts IS NOT NULL").selectExpr(
        "file_name AS batch", "batch_ts"
    )


def read_batches(lake: Lake, batches: Sequence[Batch]) -> DataFrame:
    """Read batches of a single source, setting each row's ``batch_ts`` from its batch name."""
    batch_times = [
        {"_batch": folder.rpartition("/")[2], "batch_ts": batch_ts}
        for folder, batch_ts in batches
    ]
    df = lake.spark.read.parquet(*(batch.folder for batch in batches))
    with_batch_name_df = df.selectExpr(
        "*", f"{_batch_name_from_path('_metadata.file_path')} AS _batch"
    ).drop("batch_ts")
    batch_times_df = inline_frame(
        lake.spark, batch_times, "_batch string, batch_ts timestamp_ntz"
    )
    return with_batch_name_df.join(batch_times_df, "_batch").drop("_batch")


def record_corrupt_files(
    lake: Lake,
    source: Source,
    folders: Sequence[str],
    run_time: datetime,
    schema: StructType | None = None,
) -> BronzeCheck:
    """Decode ``folders`` once and record each corrupt file's path and reason under ``run_time``.

    With ``ignoreCorruptFiles``, Spark silently skips corrupt files or reads them only partially,
    so each footer's row count is compared with the decoded row count. Only files that report no
    rows are inspected individually, to distinguish corrupt files from valid empty ones.
    """
    spark = lake.spark
    reader = spark.read.option("ignoreCorruptFiles", "true")
    raw_df = reader.schema(schema or _infer_footer_schema(spark, folders)).parquet(
        *folders
    )
    files = [{"uri": uri} for uri in raw_df.inputFiles()]
    path_expr = (
        f"{_uri_to_path('_metadata.file_path') if files else 'string(NULL)'} AS path"
    )
    key_expr = struct_sql(name for name in source.keys if name in raw_df.columns)
    # The checksum forces the scan to decode every column; a plain count reads only the footers.
    checksum_expr = (
        f"max(xxhash64({', '.join(['0', *map(quoted, raw_df.columns)])})) AS checksum"
    )
    by_key = raw_df.groupBy(
        *exprs(path_expr, f"{'0' if key_expr == 'struct()' else key_expr} AS key")
    )
    decoded_counts_df = checkpoint_to_storage(
        by_key.agg(*exprs("count(*) AS decoded", checksum_expr))
    )

    files_df = inline_frame(spark, files, "uri string").selectExpr(
        f"{_uri_to_path('uri')} AS path"
    )
    footer_counts_df = raw_df.groupBy(*exprs(path_expr)).agg(
        *exprs("count(*) AS promised")
    )
    counts_df = files_df.join(footer_counts_df, "path", "left").join(
        decoded_counts_df.groupBy("path").agg(*exprs("sum(decoded) AS decoded")),
        "path",
        "left",
    )
    suspect_df = checkpoint_to_storage(
        counts_df.filter("NOT coalesce(decoded = promised, false)")
    )
    reason_expr = "concat('only ', coalesce(decoded, 0), ' of ', promised, ' rows can be decoded')"
    zero_row_paths = [
        row.path for row in suspect_df.filter("promised IS NULL").collect()
    ]
    corrupt_df = suspect_df.filter("promised IS NOT NULL").selectExpr(
        "path", f"{reason_expr} AS reason"
    )
    corrupt_df = corrupt_df.union(_find_files_without_footer(lake, zero_row_paths))
    if not corrupt_df.isEmpty():
        root_length = len(urlsplit(lake.root).path)
        quarantine_df = corrupt_df.selectExpr(
            f"{literal(source.name)} AS source_name",
            f"substr(path, {root_length + 2}) AS file_path",
            "reason",
        )
        lake.quarantine(quarantine_df, "files", source, run_time)
    batch_expr = f"{_batch_name_from_path('path')} AS batch"
    return BronzeCheck(
        decoded_counts_df.selectExpr(batch_expr, "key", "decoded"),
        corrupt_df.selectExpr(batch_expr, "*"),
    )


def _batch_name_from_path(path_expr: str) -> str:
    """Build SQL for a file's batch name: its parent ``.parquet`` folder, or else the file name."""
    folder_expr = f"split_part({path_expr}, '/', -2)"
    return f"IF(endswith({folder_expr}, '.parquet'), {folder_expr}, split_part({path_expr}, '/', -1))"


def _uri_to_path(uri_expr: str) -> str:
    """Build SQL that converts a percent-encoded URI to a path without scheme or authority."""
    return f"url_decode(replace(regexp_replace({uri_expr}, '^[^/]*(//[^/]*)?', ''), '+', '%2B'))"


def _find_files_without_footer(lake: Lake, paths: list[str]) -> DataFrame:
    """Return the zero-row files with a missing or unreadable footer, excluding valid empty files."""
    fs_prefix = lake.root.removesuffix(urlsplit(lake.root).path)

    def has_parquet_magic(path: str) -> bool:
        try:
            return lake.storage.tail(fs_prefix + path, 4) == b"PAR1"
        except Py4JJavaError as error:
            if not re.search(
                "ChecksumException|EOFException", error.java_exception.toString()
            ):
                raise
            return False

    paths_with_footer = list(
        compress(paths, map_concurrently(lake.spark, has_parquet_magic, paths))
    )
    reasons = dict.fromkeys(
        set(paths) - set(paths_with_footer), "cut short or not Parquet: no footer"
    )
    for file in _find_unreadable_files(
        lake.spark, [fs_prefix + path for path in paths_with_footer]
    ):
        reasons[file.removeprefix(fs_prefix)] = "unreadable footer"
    rows = [{"path": path, "reason": reason} for path, reason in reasons.items()]
    return inline_frame(lake.spark, rows, "path string, reason string")


def _find_unreadable_files(spark: SparkSession, files: list[str]) -> list[str]:
    """Bisect ``files`` to find those that fail a strict read. Needs one job if all are readable."""
    if not files:
        return []
    try:
        spark.read.schema("unused int").parquet(*_escape_globs(files)).count()
    except (Py4JJavaError, PySparkException) as error:
        if "FAILED_READ_FILE" not in str(error):
            raise
        mid = len(files) // 2
        return (
            _find_unreadable_files(spark, files[:mid])
            + _find_unreadable_files(spark, files[mid:])
            if mid
            else files
        )
    return []


def _escape_globs(files: list[str]) -> list[str]:
    """Escape glob metacharacters so that Spark reads the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in files]


def _infer_footer_schema(spark: SparkSession, paths: Sequence[str]) -> StructType:
    try:
        return (
            spark.read.options(ignoreCorruptFiles=True, mergeSchema=True)
            .parquet(*paths)
            .schema
        )
    except (Py4JJavaError, PySparkException):
        return StructType.fromDDL("unused int")


def _build_manifest(lake: Lake, paths: Sequence[str]) -> DataFrame:
    entries = [{"file_path": lake.relative(path)} for path in paths]
    listing_df = inline_frame(lake.spark, entries, "file_path string, file_size bigint")
    return bronze_files(listing_df, fractions=True)
