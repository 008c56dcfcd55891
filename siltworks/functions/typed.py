"""Strict conversion between raw strings and typed values.

Spark's built-in casts accept ``1e3``, ``.5`` and ``2024-1-2T3`` and round excess decimal places.
File feeds must match stricter formats, so malformed values are detected instead of coerced.
"""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from siltworks.functions.times import TIME_OF_DAY_PATTERN, DATE_PATTERN

# Accepted formats for integers, decimals and timestamps.
INTEGER_PATTERN = "-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
TIMESTAMP_PATTERN = rf"{DATE_PATTERN}(\s+{TIME_OF_DAY_PATTERN})?"


def matches_pattern(text: str, pattern: str) -> str:
    """Check whether a string fully matches a pattern, ignoring surrounding ASCII whitespace."""
    return rf"{text} RLIKE r'\A\s*+{pattern}\s*+\z'"


def parse_timestamp(text: str) -> str:
    """Parse a date with an optional time of day as a timestamp; null if invalid."""
    # The cast expects a single space before the time, so retry with whitespace collapsed.
    normalized = rf"regexp_replace({text}, r'\s+', ' ')"
    parsed = f"coalesce(try_cast({text} AS timestamp_ntz), try_cast({normalized} AS timestamp_ntz))"
    return f"IF({matches_pattern(text, TIMESTAMP_PATTERN)}, {parsed}, NULL)"


def parse_as_type(text: str, data_type: DataType) -> str:
    """Parse a string as ``data_type``; null if it is malformed or the cast would be lossy."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, TimestampNTZType):
        return parse_timestamp(text)
    if isinstance(data_type, IntegralType):
        pattern = INTEGER_PATTERN
    elif isinstance(data_type, DecimalType):
        pattern = rf"{INTEGER_PATTERN}(\.(?=[0-9])[0-9]{{0,{data_type.scale}}}0*)?"
    else:
        raise TypeError(f"text cannot be parsed as {data_type.simpleString()}")
    return f"IF({matches_pattern(text, pattern)}, try_cast({text} AS {data_type.simpleString()}), NULL)"


def shown(value: str) -> str:
    """Cast to string. ``try_cast`` avoids scientific notation for decimals in every SQL mode."""
    return f"try_cast({value} AS string)"
