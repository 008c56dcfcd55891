"""Standardise a batch for the silver layer: prefix columns, fill nulls and add audit columns."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from siltworks.functions.sql import literal, quoted
from siltworks.model import Run

# Default values that replace nulls in the silver layer.
TEXT_DEFAULT = "NA"
NUMBER_DEFAULT = -1
TIME_DEFAULT = "1900-01-01"

AUDIT_COLUMNS = ("created_by", "created_date", "last_updated_by", "last_updated_date")


class SchemaMismatchError(ValueError):
    """Raised when two DataFrames that must share a schema differ in column names or types."""


def require_same_schema(expected: DataFrame, actual: DataFrame, step: str) -> None:
    """Raise ``SchemaMismatchError`` unless both DataFrames have the same column names and types."""
    mismatches = set(expected.dtypes) ^ set(actual.dtypes)
    if mismatches:
        raise SchemaMismatchError(
            f"{step}: names or types differ: {sorted(mismatches)}"
        )


def prefix_columns(df: DataFrame, prefix: str, skip: Collection[str] = ()) -> DataFrame:
    """Add ``prefix`` to every column not in ``skip``, renaming in one step to avoid collisions."""
    return df.toDF(*(name if name in skip else prefix + name for name in df.columns))


def null_default(data_type: DataType) -> str | None:
    """Return the SQL expression that replaces nulls of this type, or ``None`` if there is none.

    Tinyints are excluded because they hold codes, booleans because they have no sentinel value,
    and decimals with no integer digits because they cannot represent -1.
    """
    if isinstance(data_type, StringType):
        default = TEXT_DEFAULT
    elif isinstance(data_type, (DateType, TimestampType, TimestampNTZType)):
        default = TIME_DEFAULT
    elif isinstance(data_type, (ShortType, IntegerType, LongType)):
        default = NUMBER_DEFAULT
    elif isinstance(data_type, DecimalType) and data_type.precision > data_type.scale:
        default = NUMBER_DEFAULT
    else:
        return None
    return f"CAST({literal(default)} AS {data_type.simpleString()})"


def filled(field: StructField) -> str:
    """Return a SQL expression that fills the column's nulls with its type's default, if any."""
    default = null_default(field.dataType)
    return (
        f"coalesce({quoted(field.name)}, {default})" if default else quoted(field.name)
    )


def fill_nulls(df: DataFrame) -> DataFrame:
    """Replace nulls with each type's default and check that column names and types are unchanged."""
    result = df.selectExpr(
        *(f"{filled(field)} AS {quoted(field.name)}" for field in df.schema)
    )
    require_same_schema(df, result, "filling nulls")
    return result


def with_audit_columns(
    df: DataFrame, user: str, created_expr: str, updated_expr: str
) -> DataFrame:
    """Append the audit columns, using SQL expressions for the created and updated timestamps."""
    values = (literal(user), created_expr, literal(user), updated_expr)
    return df.selectExpr(
        "*", *(f"{v} AS {name}" for name, v in zip(AUDIT_COLUMNS, values))
    )


def with_run_audit_columns(df: DataFrame, run: Run) -> DataFrame:
    """Append audit columns marking every row as created and last updated by ``run``."""
    return with_audit_columns(df, run.user, literal(run.time), literal(run.time))
