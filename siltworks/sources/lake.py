"""Data lake layout: storage paths and catalog table names.

landing/{schema}/{source}/{source}_{stamp}.parquet
bronze/{schema}/{source}/{yyyy}/{MM}/{dd}/{source}_{stamp}.parquet
silver/{schema}/{source}                                  named silver.{source}
silver/{schema}/ProfileStats/{source}/{yyyy}/{MM}/{dd}/{stamp}
gold/{table}                                              named gold.{table}
control/{table}                                           named control.{table}
quality/{schema}/{source}/verdict={verdict}
bad_records/{kind}/{yyyy}/{MM}/{dd}/{stamp}/source={source}
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import literal
from siltworks.functions.text import sanitize_name
from siltworks.model import Source, format_run_stamp
from siltworks.retail import DATABASE_SCHEMA
from siltworks.session import new_scratch_path
from siltworks.sources.storage import Storage
from siltworks.sources.tables import LogTable, StoredTable


def format_date_path(day: date) -> str:
    """Format a date as a ``yyyy/MM/dd`` partition path."""
    return f"{day.year:04d}/{day.month:02d}/{day.day:02d}"


class Lake:
    """Resolves paths and tables for the data lake zones under ``root``.

    ``namespace`` prefixes the catalog schemas, as in ``dev_silver``. Sources in ``main_schema`` are
    named ``silver.{source}``; all others use ``silver_{schema}.{source}`` to avoid name collisions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        namespace: str = "",
        main_schema: str = DATABASE_SCHEMA,
    ):
        self.spark = spark
        self.namespace = namespace
        self.main_schema = main_schema
        self.storage = Storage(spark, root)
        self.root = self.storage.root
        self._schemas: set[str] = set()
        self._tables: dict[tuple, StoredTable] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake with a unique namespace in the session's shared scratch storage."""
        root = new_scratch_path(spark, "lake")
        return cls(spark, root, namespace=root.rpartition("/")[2].replace("-", "_"))

    def reopened(self) -> Lake:
        """Return a new instance of this lake with no cached state, as a later run would see it."""
        return Lake(self.spark, self.root, self.namespace, self.main_schema)

    def relative(self, path: str) -> str:
        """Return ``path`` relative to the lake root."""
        return path.removeprefix(self.root + "/")

    def landing_folder(self, source: Source, batch_ts: datetime) -> str:
        """Return the path where an extract is staged before it is copied to bronze."""
        return f"{self._home('landing', source)}/{_batch_name(source, batch_ts)}"

    def bronze_folder(self, source: Source) -> str:
        """Return the base path of a source's bronze batches."""
        return self._home("bronze", source)

    def bronze_day(self, source: Source, day: date) -> str:
        """Return the path of a source's bronze partition for ``day``."""
        return f"{self.bronze_folder(source)}/{format_date_path(day)}"

    def bronze_batch(self, source: Source, batch_ts: datetime) -> str:
        """Return the path of the bronze batch extracted at ``batch_ts``."""
        return f"{self.bronze_day(source, batch_ts)}/{_batch_name(source, batch_ts)}"

    def silver_day(self, source: Source, day: date) -> str:
        """Return the path of a source's published silver copy for ``day``."""
        return f"{self._home('silver', source)}/{format_date_path(day)}"

    def profile_folder(self, source: Source, timestamp: datetime) -> str:
        """Return the path of the data profile for the batch or run at ``timestamp``."""
        base_path = f"{self.root}/silver/{sanitize_name(source.schema)}/ProfileStats"
        return f"{base_path}/{sanitize_name(source.name)}/{format_date_path(timestamp)}/{format_run_stamp(timestamp)}"

    def bad_records_folder(self, kind: str, run_time: datetime) -> str:
        """Return the quarantine path for the files, lines or records rejected by a run."""
        return f"{self.root}/bad_records/{kind}/{format_date_path(run_time)}/{format_run_stamp(run_time)}"

    def checked_folder(self, source: Source) -> str:
        """Return the output path for a source's rows after data quality checks."""
        return self._home("quality", source)

    def stream_folder(self, name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/control/streams/{sanitize_name(name)}"

    def silver(self, source: Source) -> StoredTable:
        """Return a source's silver table, keyed on the source's primary key."""
        return self.source_table("silver", source, source.silver_keys)

    def source_table(
        self, zone: str, source: Source, keys: Sequence[str]
    ) -> StoredTable:
        """Return a source's table in the given zone."""
        schema = (
            zone
            if source.schema == self.main_schema
            else f"{zone}/{sanitize_name(source.schema)}"
        )
        return self._table(
            self._table_name(schema, source.name), self._home(zone, source), keys
        )

    def table(self, zone: str, name: str, keys: Sequence[str] = ()) -> StoredTable:
        """Return a named table that supports overwrite and merge, such as a ``gold`` table."""
        return self._table(
            self._table_name(zone, name), f"{self.root}/{zone}/{name}", keys
        )

    def log(self, name: str, ddl: str) -> LogTable:
        """Return an append-only control table."""
        path = f"{self.root}/control/{name}"
        return LogTable(self.storage, self._table_name("control", name), path, ddl)

    def quarantine(
        self, df: DataFrame, kind: str, source: Source, run_time: datetime
    ) -> None:
        """Write a source's rejected rows. A rerun with the same ``run_time`` overwrites only these."""
        folder = f"{self.bad_records_folder(kind, run_time)}/source={sanitize_name(source.name)}"
        df.hint("rebalance").write.mode("overwrite").parquet(folder)

    def _table(self, name: str, path: str, keys: Sequence[str]) -> StoredTable:
        return self._tables.setdefault(
            (path, *keys), StoredTable(self.storage, name, path, keys)
        )

    def _home(self, zone: str, source: Source) -> str:
        return f"{self.root}/{zone}/{sanitize_name(source.schema)}/{sanitize_name(source.name)}"

    def _table_name(self, zone: str, name: str) -> str:
        schema = sanitize_name(
            "_".join(filter(None, [self.namespace, *zone.split("/")]))
        )
        if schema not in self._schemas:
            location = literal(f"{self.root}/{zone}")
            self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema} LOCATION {location}")
            self._schemas.add(schema)
        return f"{schema}.{sanitize_name(name).lower()}"


def _batch_name(source: Source, batch_ts: datetime) -> str:
    return f"{sanitize_name(source.name)}_{format_run_stamp(batch_ts)}.parquet"
