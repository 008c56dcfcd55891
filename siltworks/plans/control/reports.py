"""Shared constants and SQL expressions for run reports.

A table report records one attempt to load one source, and a run report marks the end of a run.
Reports that share a ``report_id`` are duplicate deliveries. Names and statuses are compared as in
the control database: ignoring case and trailing spaces, with null equal to the empty string.
"""

from pyspark.sql import DataFrame

from siltworks.functions.text import normalize_key, source_name
from siltworks.functions.times import seconds_between
from siltworks.operators.versions import deduplicate_by

# The statuses and strategies as they are written to the run log.
SUCCEEDED, FAILED = "Succeeded", "Failed"
FULL_LOAD = "Full Load"
INCREMENTAL_LOAD = "Incremental Load"
TRUNCATE_AND_LOAD = "Truncate & Load"
KEYED_UPSERT = "PK-Based Upsert"

# The columns that identify a source, and the SQL expression for its name in the lake.
SOURCE_NAMES = ("schema_name", "table_name", "file_name")
LAKE_NAME = source_name("table_name", "file_name")

IS_TABLE_REPORT = "report_kind = 'table'"
IS_RUN_REPORT = "report_kind = 'run'"
LOAD_SUCCEEDED = f"({normalize_key('table_load_status')} = '{SUCCEEDED.lower()}')"
JOB_DURATION = seconds_between("job_start_date", "job_end_date")


def deduplicate_reports(reports: DataFrame, condition: str, *columns: str) -> DataFrame:
    """Return ``report_id`` and ``columns`` for reports matching ``condition``, deduplicated by ID.

    The filter and projection are applied first to minimize the data shuffled.
    """
    return deduplicate_by(
        reports.filter(condition).selectExpr("report_id", *columns), ["report_id"]
    )


def strategy_columns(file_seen: str) -> list[str]:
    """Build the ``acquisition_strategy`` and ``merge_strategy`` SQL expressions.

    A table (empty ``file_name``) gets a full load while it has no ``watermark_value``. A file gets
    a full load until the ``file_seen`` predicate is true.
    """
    is_full_load = f"IF({normalize_key('file_name')} = '', {normalize_key('watermark_value')} = '', NOT ({file_seen}))"
    return [
        f"IF({is_full_load}, '{FULL_LOAD}', '{INCREMENTAL_LOAD}') AS acquisition_strategy",
        f"IF({is_full_load}, '{TRUNCATE_AND_LOAD}', '{KEYED_UPSERT}') AS merge_strategy",
    ]
