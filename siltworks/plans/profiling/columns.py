"""Column-level profiles of the source tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField

from siltworks.functions.sql import literal, quoted
from siltworks.model import NULL_KEY_PARTS, Source
from siltworks.operators.joins import union_by_name
from siltworks.operators.ordered import EARLIER_ROWS
from siltworks.operators.profile import (
    count_nulls,
    aggregate_per_column,
    profile_columns,
    profile_days,
    profile_numeric_columns,
)
from siltworks.operators.versions import deduplicate_versions
from siltworks.plans.silver.steps import conform_to_silver
from siltworks.retail import CUSTOMER_FEED, DATABASE_TABLES, FEED_COLUMNS, LINE, ORDER
from siltworks.sources.extracts import Extracts
from siltworks.sources.lake import Lake


def detect_null_drift(batches: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compare each batch's null rate and mean length per string column with all earlier batches.

    A column is flagged as ``drifted`` if the two null rates differ by more than 0.25. The windows
    run over one summary row per batch, and the rates are compared as exact fractions.
    """

    def build_aggregates(field: StructField) -> dict[str, str]:
        column = quoted(field.name)
        return {
            "rows": "count(*)",
            "filled": f"count({column})",
            "chars": f"sum(length({column}))",
        }

    summary = aggregate_per_column(
        batches,
        [batches.schema[name] for name in columns],
        build_aggregates,
        ["batch_ts"],
    )
    baseline_window = (
        f"OVER (PARTITION BY column_name ORDER BY batch_ts {EARLIER_ROWS})"
    )
    with_baseline = summary.selectExpr(
        "*",
        *(
            f"sum({name}) {baseline_window} AS earlier_{name}"
            for name in ("rows", "filled", "chars")
        ),
    )
    scaled_diff_sql = "abs(filled * 1BD * earlier_rows - earlier_filled * 1BD * rows)"
    return with_baseline.selectExpr(
        "batch_ts",
        "column_name",
        "rows AS row_count",
        "(rows - filled) / rows AS null_share",
        "try_divide(chars, filled) AS mean_length",
        "(earlier_rows - earlier_filled) / earlier_rows AS earlier_null_share",
        "try_divide(earlier_chars, earlier_filled) AS earlier_mean_length",
        f"coalesce(4 * {scaled_diff_sql} > rows * 1BD * earlier_rows, false) AS drifted",
    )


def _profile_tables(
    extracts: Extracts, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    return union_by_name(
        [
            profile_fn(extracts.table(name)).selectExpr(
                f"{literal(name)} AS table_name", "*"
            )
            for name in DATABASE_TABLES
        ]
    )


def null_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls before and after filling, and values matching the default, per source column."""
    return _profile_tables(
        Extracts(spark, data_dir), lambda df: count_nulls(df.drop("batch_ts"))
    )


def temporal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the date range, distinct days and null count of every temporal source column."""
    return _profile_tables(Extracts(spark, data_dir), profile_days)


def numeric_profile(
    spark: SparkSession, data_dir: str, *, source: Source = LINE
) -> DataFrame:
    """Compute exact statistics for a source's raw numeric columns, before defaults distort them."""
    return profile_numeric_columns(Extracts(spark, data_dir).batches(source))


def table_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    source: Source = ORDER,
) -> DataFrame:
    """Profile every column of each cleansed batch and store the profiles in dated folders."""
    lake = lake or Lake.scratch(spark)
    batches = deduplicate_versions(
        Extracts(spark, data_dir).batches(source), source.keys
    )
    profile = profile_columns(
        conform_to_silver(batches, source).drop(NULL_KEY_PARTS), by=["batch_ts"]
    )
    folders = lake.storage.write_by_batch(
        profile, lambda batch_ts: lake.profile_folder(source, batch_ts)
    )
    return lake.storage.read(folders, profile)


def batch_profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag customer feed columns whose null rate in a batch drifts from earlier batches."""
    return detect_null_drift(
        Extracts(spark, data_dir).batches(CUSTOMER_FEED), FEED_COLUMNS
    )
