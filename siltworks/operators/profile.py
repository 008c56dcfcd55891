"""Column statistics. Each profile is one aggregation over all columns, not one scan per column."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    AtomicType,
    DateType,
    NumericType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from siltworks.functions.sql import exprs, literal, quoted
from siltworks.functions.times import truncate_to_day
from siltworks.functions.typed import shown
from siltworks.operators.cleanse import filled, null_default
from siltworks.operators.joins import union_by_name

TIME_TYPES = (DateType, TimestampType, TimestampNTZType)


def distinct_estimate(sketch: str) -> str:
    """Return SQL for an HLL sketch's distinct count, independent of row order and partitioning.

    An unmerged sketch's estimate depends on insertion order; a self-union removes that dependency.
    """
    return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"


def aggregate_per_column(
    rows: DataFrame,
    fields: Iterable[StructField],
    build_metrics: Callable[[StructField], dict[str, str]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group and field, with ``column_name`` and the field's metrics."""
    structs = [
        f"struct({literal(field.name)} AS column_name, "
        + ", ".join(
            f"{value} AS {name}" for name, value in build_metrics(field).items()
        )
        + ")"
        for field in fields
    ]
    aggregated = rows.groupBy(*by).agg(expr(f"array({', '.join(structs)}) AS _columns"))
    return aggregated.selectExpr(*by, "inline(_columns)")


def profile_columns(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the min, max, approximate distinct count and null count of every column.

    Numeric columns also get a standard deviation, mean and sum. Dates and timestamps are profiled
    by calendar day. Min and max use each column's native ordering and are formatted as strings.
    Nested columns get only a null count.
    """
    fields = [field for field in rows.schema if field.name not in by]
    rows, double_columns = _with_doubles(rows, fields)

    def build_metrics(field: StructField) -> dict[str, str]:
        value = column = quoted(field.name)
        if isinstance(field.dataType, TIME_TYPES):
            value = truncate_to_day(column)
        elif not isinstance(field.dataType, AtomicType):
            value = "CAST(NULL AS string)"
        numeric_value = double_columns.get(field.name, "CAST(NULL AS double)")
        hashed = f"IF({value} IS NULL, NULL, xxhash64({value}))"
        return {
            "min_value": shown(f"min({value})"),
            "max_value": shown(f"max({value})"),
            "distinct_count": distinct_estimate(f"hll_sketch_agg({hashed})"),
            "null_count": f"count(*) - count({column})",
            "std_dev": f"stddev_samp({numeric_value})",
            "mean_value": f"avg({numeric_value})",
            "sum_value": f"sum({numeric_value})",
        }

    return aggregate_per_column(rows, fields, build_metrics, by)


def profile_numeric_columns(rows: DataFrame) -> DataFrame:
    """Compute exact statistics for every numeric column.

    Summary statistics come from one aggregation. Exact distinct counts need a shuffle, so each
    column gets a separate one, which reads only that column and deduplicates on the map side.
    """
    fields = [field for field in rows.schema if isinstance(field.dataType, NumericType)]
    rows_with_doubles, double_columns = _with_doubles(rows, fields)

    def build_metrics(field: StructField) -> dict[str, str]:
        column = quoted(field.name)
        sum_sql = _overflow_safe_sum(field, double_columns[field.name])
        return {
            "min_value": f"CAST(min({column}) AS double)",
            "max_value": f"CAST(max({column}) AS double)",
            "distinct_count": "CAST(NULL AS bigint)",
            "null_count": f"count(*) - count({column})",
            "std_dev": f"stddev_samp({double_columns[field.name]})",
            "mean_value": f"try_divide({sum_sql}, count({column}))",
            "sum_value": sum_sql,
        }

    stats = aggregate_per_column(rows_with_doubles, fields, build_metrics)
    distinct_counts = [
        rows.selectExpr(
            f"{literal(field.name)} AS column_name",
            f"count(DISTINCT {quoted(field.name)}) AS distinct_count",
        )
        for field in fields
    ]
    combined = union_by_name([stats, *distinct_counts]).groupBy("column_name")
    return combined.agg(
        *exprs(*(f"max({name}) AS {name}" for name in stats.columns[1:]))
    )


def profile_days(rows: DataFrame) -> DataFrame:
    """Compute the day range, exact distinct days and null count of each date or timestamp column.

    The set that each task collects is bounded by the number of calendar days, not the row count.
    """

    def build_metrics(field: StructField) -> dict[str, str]:
        day = truncate_to_day(quoted(field.name))
        return {
            "min_day": f"array_min(collect_set({day}))",
            "max_day": f"array_max(collect_set({day}))",
            "distinct_days": f"CAST(size(collect_set({day})) AS bigint)",
            "null_count": f"count(*) - count({quoted(field.name)})",
        }

    time_fields = [
        field for field in rows.schema if isinstance(field.dataType, TIME_TYPES)
    ]
    return aggregate_per_column(rows, time_fields, build_metrics)


def count_nulls(rows: DataFrame) -> DataFrame:
    """Count nulls per column before and after filling, and existing values equal to the default."""

    def build_metrics(field: StructField) -> dict[str, str]:
        column = quoted(field.name)
        return {
            "row_count": "count(*)",
            "nulls_before": f"count(*) - count({column})",
            "nulls_after": f"count(*) - count({filled(field)})",
            "default_clashes": f"count_if({column} = {null_default(field.dataType) or 'NULL'})",
        }

    return aggregate_per_column(rows, rows.schema, build_metrics)


def _with_doubles(
    rows: DataFrame, fields: Sequence[StructField]
) -> tuple[DataFrame, dict[str, str]]:
    """Add each numeric field as a double, so that its aggregates share one cast per row."""
    numeric_columns = [
        field.name for field in fields if isinstance(field.dataType, NumericType)
    ]
    double_columns = {name: f"_double_{i}" for i, name in enumerate(numeric_columns)}
    casts = [
        f"CAST({quoted(name)} AS double) AS {alias}"
        for name, alias in double_columns.items()
    ]
    return rows.selectExpr("*", *casts), double_columns


def _overflow_safe_sum(field: StructField, double_column: str) -> str:
    """Sum in the column's native type for order independence; fall back to double on overflow."""
    return (
        f"coalesce(CAST(try_sum({quoted(field.name)}) AS double), sum({double_column}))"
    )
