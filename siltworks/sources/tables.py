"""Named Parquet tables: versioned merge-on-read tables and append-only logs.

Vanilla Spark cannot update Parquet in place. A ``StoredTable`` therefore consists of a snapshot
folder, its *base*, plus one folder per later change set. Its catalog name is a view that applies
the changes to the base, so a merge writes only its changes and reads no existing rows. ``compact``
merges them into a new base, and only ``expire`` deletes files. A failed write leaves the table
unchanged, and existing readers are unaffected. Each table supports one writer at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from siltworks.functions.sql import literal, quoted
from siltworks.model import Run
from siltworks.operators import merge
from siltworks.operators.cleanse import with_run_audit_columns, require_same_schema
from siltworks.session import map_concurrently
from siltworks.sources.storage import Storage

ROWS_PER_FILE = 2_000_000

_WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "compression": "zstd",
}
_FOLDER_NAME = re.compile(r"v(?P<version>\d+)(?P<changes>-changes)?-[0-9a-f]+")
_ROW_FOLDER_EXPR = "split_part(_metadata.file_path, '/', -2)"


class StoredTable:
    """A merge-on-read table registered in the catalog as ``name`` and stored under ``path``."""

    def __init__(
        self, storage: Storage, name: str, path: str, keys: Sequence[str] = ()
    ):
        self.name = name
        self.path = path
        self.keys = tuple(keys)
        self._spark = storage.spark
        self._storage = storage
        self._registered: str | None = None
        self._finished: set[str] = set()
        self._schemas: dict[str, StructType] = {}

    def exists(self) -> bool:
        """Return whether the table has at least one committed write."""
        return bool(self.folders())

    def folders(self) -> list[str]:
        """Return the current base and its change folders, oldest first; empty if never written."""
        return self._since_base(earlier_bases=0)

    def read(self) -> DataFrame:
        """Read the table by name, re-registering a missing or stale view from storage."""
        folders = self.folders()
        if not folders:
            raise FileNotFoundError(f"{self.name} has not been written yet")
        if folders[-1] != self._registered and folders[-1] != self.require_name():
            self._register(folders)
        self._registered = folders[-1]
        return self._spark.table(self.name)

    def row_count(self) -> int:
        """Return the row count, or 0 if the table does not exist."""
        folders = self.folders()
        if len(folders) == 1:
            return self._spark.read.schema(StructType()).parquet(*folders).count()
        return self.read().count() if folders else 0

    def require_name(self) -> str | None:
        """Return the latest registered folder, if any. Raise if another table has this name."""
        if not self._spark.catalog.tableExists(self.name):
            return None
        folder = dict(self._spark.sql(f"SHOW TBLPROPERTIES {self.name}").collect()).get(
            "folder", ""
        )
        if folder.rpartition("/")[0] != self.path:
            raise ValueError(
                f"the name {self.name} belongs to a table outside {self.path}"
            )
        return folder

    def replace(
        self, df: DataFrame, write_options: Mapping[str, str] | None = None
    ) -> StoredTable:
        """Overwrite the table with ``df``, which may be derived from the table itself.

        ``write_options`` holds additional options for the Parquet writer.
        """
        return self._write(df, write_options)

    def merge(self, changes_df: DataFrame, newest_wins: bool = False) -> StoredTable:
        """Merge changes that have audit columns and unique keys, creating the table if needed.

        See ``merge.as_upserts`` for how existing keys are updated.
        """
        merge.require_keys(self.keys, self.name)
        if not (folders := self.folders()):
            return self.replace(changes_df)
        target_df = self._spark.read.schema(self._schema(folders[-1])).parquet(
            folders[-1]
        )
        target_df = target_df.drop(merge.CHANGE_KIND)
        require_same_schema(target_df, changes_df, "merging")
        aligned_df = changes_df.select(*map(quoted, target_df.columns))
        return self._write(merge.as_upserts(aligned_df, self.keys, newest_wins))

    def upsert(self, changes_df: DataFrame, run: Run) -> StoredTable:
        """Add the audit columns for ``run`` and merge the changes, raising on duplicate keys."""
        merge.require_keys(self.keys, self.name)
        merge.require_unique_keys(changes_df, self.keys)
        return self.merge(with_run_audit_columns(changes_df, run))

    def swap(
        self, df: DataFrame, affected_keys_df: DataFrame | None = None
    ) -> StoredTable:
        """Replace all rows for the keys in ``df``; delete any other keys in ``affected_keys_df``.

        ``df`` may add new columns, which are null for all other keys.
        """
        merge.require_keys(self.keys, self.name)
        return self._write(
            merge.as_replacements(df, self.keys, affected_keys_df)
            if self.exists()
            else df
        )

    def adopt(self, staging_folder: str, schema: StructType) -> StoredTable:
        """Move a completed base or change folder from a multi-table job into this table."""
        folder = self._next_folder(schema)
        self._storage.make_folder(self.path)
        self._storage.move(staging_folder, folder)
        self._storage.make_folder(f"{folder}/_SUCCESS")
        self._register(self.folders())
        return self

    def compact(self, rows_per_file: int = ROWS_PER_FILE) -> StoredTable:
        """Merge all changes into a new base of evenly sized files, so that reads need no join."""
        df = self.read()
        return self.replace(
            df.repartition(max(1, math.ceil(df.count() / rows_per_file)))
        )

    def superseded_folders(self, keep_bases: int = 0) -> list[str]:
        """List obsolete folders and failed writes, retaining ``keep_bases`` previous bases."""
        retained = self._since_base(keep_bases)
        return [
            folder
            for folder in self._all_folders()
            if retained
            and folder not in retained
            and _parse_version(folder) <= _parse_version(retained[-1])
        ]

    def expire(self, keep_bases: int) -> list[str]:
        """Delete the ``superseded_folders`` written by this run and return those from other runs.

        The library never deletes another run's files; use storage-level cleanup for those.
        """
        for folder in filter(self._storage.made, self.superseded_folders(keep_bases)):
            self._storage.discard(folder)
        return self.superseded_folders(keep_bases)

    def stored(self) -> tuple[int, int]:
        """Return the data file count and row count in storage, including superseded versions."""
        all_versions_df = self._spark.read.schema(StructType()).parquet(
            *self._all_folders()
        )
        return len(all_versions_df.inputFiles()), all_versions_df.count()

    def _all_folders(self) -> list[str]:
        names = filter(_FOLDER_NAME.fullmatch, self._storage.names(self.path))
        return sorted(
            (f"{self.path}/{name}" for name in sorted(names)), key=_parse_version
        )

    def _since_base(self, earlier_bases: int) -> list[str]:
        folders = []
        for folder in reversed(self._all_folders()):
            if folder in self._finished or self._storage.exists(f"{folder}/_SUCCESS"):
                self._finished.add(folder)
                folders.append(folder)
                earlier_bases -= not _parse_folder_name(folder)["changes"]
                if earlier_bases < 0:
                    break
        return folders[::-1]

    def _schema(self, folder: str) -> StructType:
        if folder not in self._schemas:
            self._schemas[folder] = self._spark.read.parquet(folder).schema
        return self._schemas[folder]

    def _next_folder(self, schema: StructType) -> str:
        """Allocate the folder path for the next version.

        Change sets on one base must share columns and keys, so a mismatch triggers compaction.
        """
        if not self._registered:
            self.require_name()
        is_change = merge.CHANGE_KIND in schema.names
        folders = self.folders()
        if (
            is_change
            and folders[1:]
            and _shape(self._schema(folders[-1])) != _shape(schema)
        ):
            folders = self.compact().folders()
        version = _parse_version(folders[-1]) + 1 if folders else 1
        folder = self._storage.new_folder(
            f"{self.path}/v{version:06d}{'-changes' * is_change}"
        )
        self._schemas[folder] = schema
        return folder

    def _write(
        self, df: DataFrame, write_options: Mapping[str, str] | None = None
    ) -> StoredTable:
        options = {**(write_options or {}), **_WRITE_OPTIONS}
        df.write.options(**options).parquet(self._next_folder(df.schema))
        self._register(self.folders())
        return self

    def _register(self, folders: list[str]) -> None:
        """Create or replace the table's view over ``folders`` in a single statement."""
        (base, *change_folders), schema = folders, self._schema(folders[-1])
        query = f"SELECT * FROM parquet.{quoted(base)}"
        if change_folders:
            names = ",".join(folder.rpartition("/")[2] for folder in change_folders)
            version_expr = (
                f"int(substr(substring_index({_ROW_FOLDER_EXPR}, '-', 1), 2))"
            )
            changes_query = f"SELECT *, {version_expr} AS _turn FROM parquet.{quoted(f'{self.path}/{{{names}}}')}"
            query = merge.apply_changes_sql(
                query, self._schema(base), changes_query, schema
            )
        columns = ", ".join(
            _column_ddl(field) for field in schema if field.name != merge.CHANGE_KIND
        )
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.name} ({columns}) "
            f"TBLPROPERTIES (folder = {literal(folders[-1])}) AS {query}"
        )
        self._registered = folders[-1]


class LogTable:
    """An append-only table with a fixed schema."""

    def __init__(self, storage: Storage, name: str, path: str, ddl: str):
        self.name, self.path, self.ddl = name, path, ddl
        self._spark = storage.spark
        storage.make_folder(path)
        self._spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet LOCATION {literal(path)}"
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later appends are not visible in it."""
        df = self._spark.read.schema(self.ddl).parquet(self.path)
        # limit(0) tells the optimizer that a new log is empty, so it can prune joins against it.
        return df if df.inputFiles() else df.limit(0)

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name and ignoring extra columns."""
        df = df.to(StructType.fromDDL(self.ddl))
        df.write.parquet(self.path, mode="append", compression="zstd")
        self._spark.catalog.refreshTable(self.name)


def row_counts(spark: SparkSession, tables: Sequence[StoredTable]) -> list[int]:
    """Count each table's rows. Base-only tables are counted from Parquet footers in one job."""
    folders = [table.folders() for table in tables]
    bases = [table_folders[0] for table_folders in folders if len(table_folders) == 1]
    bases_df = spark.read.schema(StructType()).parquet(*bases)
    counts = (
        dict(bases_df.groupBy(expr(_ROW_FOLDER_EXPR)).count().collect())
        if bases
        else {}
    )

    def get_row_count(index: int) -> int:
        if len(folders[index]) == 1:
            return counts.get(folders[index][0].rpartition("/")[2], 0)
        return tables[index].row_count()

    return map_concurrently(spark, get_row_count, range(len(tables)))


def _parse_folder_name(folder: str) -> re.Match:
    return _FOLDER_NAME.fullmatch(folder.rpartition("/")[2])


def _parse_version(folder: str) -> int:
    return int(_parse_folder_name(folder)["version"])


def _shape(schema: StructType) -> tuple:
    return merge.get_merge_keys(schema), {
        (field.name, field.dataType.simpleString()) for field in schema
    }


def _column_ddl(field: StructField) -> str:
    comment = field.metadata.get("comment")
    return quoted(field.name) + (
        "" if comment is None else f" COMMENT {literal(comment)}"
    )
