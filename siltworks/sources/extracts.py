"""Read the input tables: source batches, the source registry, run reports and the file listing."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from siltworks.functions.sql import literal, quoted
from siltworks.model import Source
from siltworks.operators.versions import get_latest_records
from siltworks.retail import INPUT_SCHEMAS, INPUT_TABLE


@dataclass(frozen=True)
class Extracts:
    """Reads ``{folder}/{table}.parquet`` with the declared schema of each table.

    If ``before`` is set, only earlier batches are read, giving a point-in-time view of the sources.
    """

    spark: SparkSession
    folder: str
    before: datetime | None = None

    def table(self, name: str) -> DataFrame:
        """Read an input table without filtering."""
        path = f"{self.folder.rstrip('/')}/{name}.parquet"
        return self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(path)

    def batches(self, source: Source) -> DataFrame:
        """Return the rows of all of a source's batches with their ``batch_ts``, including duplicates."""
        df = self.table(INPUT_TABLE[source.name])
        if self.before is not None:
            df = df.filter(f"batch_ts < {literal(self.before)}")
        if "source_table" in df.columns:
            return df.filter(f"source_table = {literal(source.name)}").drop(
                "source_table"
            )
        return df

    def current(self, source: Source) -> DataFrame:
        """Return the source's current snapshot: the latest record for each key."""
        return get_latest_records(self.batches(source), source.keys).drop("batch_ts")

    def changed_since(self, source: Source, watermark: datetime | None) -> DataFrame:
        """Return the current rows modified strictly after ``watermark``, or all if it is ``None``.

        A row can only be superseded by a later batch, so the scan skips all batches before the
        first one containing a modified row. This avoids reprocessing the initial full load.
        """
        if watermark is None:
            return self.current(source)
        df = self.batches(source)
        watermark_filter = f"{quoted(source.watermark_column)} > {literal(watermark)}"
        first_batch_ts = (
            df.filter(watermark_filter).selectExpr("min(batch_ts)").first()[0]
        )
        recent_df = df.filter(f"batch_ts >= {literal(first_batch_ts)}")
        return (
            get_latest_records(recent_df, source.keys)
            .filter(watermark_filter)
            .drop("batch_ts")
        )

    def first_and_later(self, source: Source) -> tuple[DataFrame, DataFrame]:
        """Split a source's batches into the initial full load and all subsequent batches."""
        df = self.batches(source)
        first_batch_ts = literal(df.selectExpr("min(batch_ts)").first()[0])
        return df.filter(f"batch_ts = {first_batch_ts}"), df.filter(
            f"batch_ts > {first_batch_ts}"
        )
