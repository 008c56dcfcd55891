"""Safe quoting of identifiers and literals in Spark SQL expressions."""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Result types of summed order amounts and summed line totals.
AMOUNT_TYPE = "decimal(38,4)"
REVENUE_TYPE = "decimal(38,6)"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | int | date | datetime | None) -> str:
    """Render a value as a SQL literal. Timestamps are NTZ, so the session time zone is ignored."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, int):
        return str(value)
    # Also escape the opening brace to prevent Spark's ${...} variable substitution.
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", value) + "'"


def in_list_sql(value: str, choices: Iterable[str | int | date | datetime]) -> str:
    """Build ``value IN (...)``, or ``false`` for an empty list, which SQL would reject."""
    literals = ", ".join(map(literal, choices))
    return f"{value} IN ({literals})" if literals else "false"


def struct_sql(columns: Iterable[str]) -> str:
    """Combine columns into a struct. Struct comparison treats null fields as equal."""
    return f"struct({', '.join(map(quoted, columns))})"


def fingerprint(columns: Iterable[str]) -> str:
    """Build a 64-bit hash of the columns, including null flags because ``xxhash64`` skips nulls."""
    return f"xxhash64({', '.join(f'{c} IS NULL, {c}' for c in map(quoted, columns))})"


def total(value: str, data_type: str = "bigint") -> str:
    """Sum the non-null values, returning 0 instead of null if there are none."""
    return f"CAST(coalesce(sum({value}), 0) AS {data_type})"


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL strings to Columns for DataFrame methods that require them, such as ``agg``."""
    return [expr(expression) for expression in expressions]
