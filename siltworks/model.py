"""Core types shared by every load: source definition, source system and run metadata."""

from __future__ import annotations

import string
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame

# Format of the run timestamp in job parameters.
STAMP_FORMAT = "%Y-%m-%d_%H-%M-%S"

DEFAULT_USER = "etl"

# Silver column that records which key columns were null before they were filled.
NULL_KEY_PARTS = "null_key_parts"


def format_run_stamp(timestamp: datetime) -> str:
    """Format a timestamp for use in folder names, preserving any fractional seconds."""
    return timestamp.isoformat(sep="_").replace(":", "-")


@dataclass(frozen=True)
class Source:
    """A database table or file feed that is loaded into the lake.

    ``keys`` are the columns that identify a row at the source. Set ``nullable_keys`` if they
    can be null, so that a null key stays distinct from the default that replaces it. File sources
    (``is_file``) contain only strings and need type inference. ``database`` is the database
    name used to register the source if it is missing from the registry.
    """

    schema: str
    name: str
    keys: tuple[str, ...]
    watermark_column: str = "modified_date"
    nullable_keys: bool = False
    is_file: bool = False
    database: str | None = field(default=None, compare=False)

    @property
    def control_names(self) -> dict[str, str | None]:
        """The column values that identify the source in the registry and the run log."""
        return {
            "source_type": "File" if self.is_file else "SQL",
            "db_name": self.database,
            "schema_name": self.schema,
            "table_name": None if self.is_file else self.name,
            "file_name": f"{self.name}.csv" if self.is_file else None,
        }

    @property
    def prefix(self) -> str:
        """The prefix of the source's silver columns, e.g. ``soh_`` for ``SalesOrderHeader``."""
        return (
            "".join(c for c in self.name if c in string.ascii_uppercase).lower() + "_"
        )

    @property
    def silver_keys(self) -> tuple[str, ...]:
        """The merge keys of the source's silver table."""
        keys = tuple(self.prefix + key for key in self.keys)
        return (*keys, NULL_KEY_PARTS) if keys and self.nullable_keys else keys

    def value_columns(self, batches: DataFrame) -> list[str]:
        """Return the columns used for change detection: all but keys, watermark and ``batch_ts``."""
        excluded_columns = (*self.keys, self.watermark_column, "batch_ts")
        return [name for name in batches.columns if name not in excluded_columns]


@dataclass(frozen=True)
class Run:
    """The timestamp and user of a load, both recorded in the audit columns."""

    time: datetime
    user: str = DEFAULT_USER

    @classmethod
    def from_stamp(cls, timestamp: str, user: str = DEFAULT_USER) -> Run:
        """Parse the run time from a scheduler parameter such as ``2024-07-01_02-00-00``."""
        return cls(datetime.strptime(timestamp, STAMP_FORMAT), user)


class SourceSystem(Protocol):
    """A system that sources can be extracted from, such as a database or a folder of extracts."""

    def changed_since(self, source: Source, watermark: datetime | None) -> DataFrame:
        """Return the rows modified strictly after ``watermark``, or all rows if it is ``None``."""
