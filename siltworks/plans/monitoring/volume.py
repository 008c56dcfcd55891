"""Load volume, load concurrency, and reconciliation of the run log with bronze files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import exprs, total
from siltworks.functions.text import normalize_key, normalize_key_columns, source_name
from siltworks.functions.times import truncate_to_day, to_whole_seconds
from siltworks.operators.joins import union_by_name
from siltworks.plans.control.reports import (
    IS_TABLE_REPORT,
    JOB_DURATION,
    LOAD_SUCCEEDED,
    deduplicate_reports,
)
from siltworks.sources.extracts import Extracts
from siltworks.sources.listing import bronze_files

# Length of the time slots that partition a factory's timeline. Must divide a day evenly.
SLOT_SECONDS = 300

_STARTED_LOAD = f"{IS_TABLE_REPORT} AND job_start_date IS NOT NULL"
_LOAD_DAY = f"{truncate_to_day('job_start_date')} AS load_day"


def load_volume(reports: DataFrame) -> DataFrame:
    """Compute load counts, failures, bytes and exact duration percentiles per day and source type.

    Percentiles come from a histogram of whole seconds, so the window runs over each day's
    distinct durations rather than its individual loads.
    """
    loads = deduplicate_reports(
        reports,
        _STARTED_LOAD,
        _LOAD_DAY,
        *normalize_key_columns("source_type"),
        f"nullif(greatest({JOB_DURATION}, -1), -1) AS seconds",
        f"{LOAD_SUCCEEDED} AS succeeded",
        "data_read",
        "data_written",
    )
    histogram = loads.groupBy("load_day", "source_type", "seconds").agg(
        *exprs(
            "count(*) AS loads",
            "count(seconds) AS timed",
            "count_if(NOT succeeded) AS failed",
            "sum(data_read) AS data_read",
            "sum(data_written) AS data_written",
        )
    )
    ranked = histogram.selectExpr(
        "*",
        "sum(timed) OVER (PARTITION BY load_day, source_type ORDER BY seconds) AS position",
        "sum(timed) OVER (PARTITION BY load_day, source_type) AS all_timed",
    )
    return ranked.groupBy("load_day", "source_type").agg(
        *exprs(
            "sum(loads) AS load_count",
            "sum(failed) AS failed_loads",
            f"{total('data_read')} AS data_read",
            f"{total('data_written')} AS data_written",
            "min(IF(100 * position >= 50 * all_timed, seconds, NULL)) AS median_seconds",
            "min(IF(100 * position >= 95 * all_timed, seconds, NULL)) AS p95_seconds",
        )
    )


def daily_peak_concurrency(reports: DataFrame) -> DataFrame:
    """Return peak concurrency at load starts, and when it was first reached, per factory and day.

    Uses a sweep line with +1 for each start and -1 for each end. Running sums are computed within
    each time slot, then offset by the net total of all earlier slots. This spreads a busy factory
    across many tasks and avoids a self-join.
    """
    loads = deduplicate_reports(
        reports,
        f"{IS_TABLE_REPORT} AND adf_name IS NOT NULL AND job_end_date > job_start_date",
        "adf_name",
        "job_start_date",
        "job_end_date",
    )
    events = (
        loads.selectExpr(
            "adf_name", "stack(2, job_start_date, 1, job_end_date, -1) AS (at, step)"
        )
        .groupBy("adf_name", "at")
        .agg(*exprs("sum(step) AS step", "count_if(step = 1) AS starts"))
        .selectExpr("*", f"{to_whole_seconds('at')} DIV {SLOT_SECONDS} AS slot")
    )
    slots = (
        events.selectExpr(
            "*", "sum(step) OVER (PARTITION BY adf_name, slot ORDER BY at) AS rise"
        )
        .groupBy("adf_name", "slot")
        .agg(
            *exprs(
                "sum(step) AS step",
                "sum(starts) AS starts",
                "min_by(struct(rise, at), IF(starts > 0, struct(-rise, at), NULL)) AS top",
            )
        )
    )
    slot_offset_sql = "sum(step) OVER (PARTITION BY adf_name ORDER BY slot) - step"
    slot_peaks = slots.selectExpr(
        "adf_name", "starts", "top.at", f"{slot_offset_sql} + top.rise AS running"
    )
    return (
        slot_peaks.filter("starts > 0")
        .groupBy(*exprs("adf_name", f"{truncate_to_day('at')} AS load_day"))
        .agg(
            *exprs(
                "sum(starts) AS loads_started",
                "max(running) AS peak_loads",
                "min_by(at, struct(-running, at)) AS peak_at",
            )
        )
    )


def reconcile_log_with_files(reports: DataFrame, listing: DataFrame) -> DataFrame:
    """Return sources and days where successful loads and bronze files differ in count or bytes."""
    loads = deduplicate_reports(
        reports,
        f"{_STARTED_LOAD} AND {LOAD_SUCCEEDED}",
        *normalize_key_columns("schema_name"),
        f"{source_name(normalize_key('table_name'), normalize_key('file_name'))} AS source_name",
        _LOAD_DAY,
        "data_written",
    )
    files = bronze_files(listing).filter("file_name LIKE '_%.parquet'")
    files = files.selectExpr(
        *normalize_key_columns("schema_name"),
        f"{normalize_key('table_name')} AS source_name",
        "folder_date AS load_day",
        "file_size",
    )
    daily_totals = (
        union_by_name([loads, files])
        .groupBy("schema_name", "source_name", "load_day")
        .agg(
            *exprs(
                "count(report_id) AS load_count",
                f"{total('data_written')} AS logged_bytes",
                "count_if(report_id IS NULL) AS file_count",
                f"{total('file_size')} AS stored_bytes",
            )
        )
    )
    mismatch_sql = """CASE WHEN file_count < load_count THEN 'files_missing'
                      WHEN file_count > load_count THEN 'files_unlogged'
                      WHEN stored_bytes != logged_bytes THEN 'size_differs' END"""
    return daily_totals.selectExpr("*", f"{mismatch_sql} AS problem").filter(
        "problem IS NOT NULL"
    )


def daily_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load counts, failures, bytes, and median and p95 durations per day and source type."""
    return load_volume(Extracts(spark, data_dir).table("run_reports"))


def peak_concurrent_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the peak number of concurrent loads per factory and day."""
    return daily_peak_concurrency(Extracts(spark, data_dir).table("run_reports"))


def bronze_log_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile successful loads in the run log with the files stored in bronze."""
    extracts = Extracts(spark, data_dir)
    return reconcile_log_with_files(
        extracts.table("run_reports"), extracts.table("lake_files")
    )
