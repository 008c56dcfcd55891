"""Build the bronze file manifest from a storage listing."""

from pyspark.sql import DataFrame, SparkSession

from siltworks.operators.joins import lookup_join
from siltworks.sources.extracts import Extracts
from siltworks.sources.listing import bronze_files, get_latest_batches


def bronze_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the bronze files of registered schemas, with batch times parsed from the file names."""
    extracts = Extracts(spark, data_dir)
    schemas = extracts.table("source_registry").select("schema_name").distinct()
    return lookup_join(
        bronze_files(extracts.table("lake_files")), schemas, "schema_name", "left_semi"
    )


def latest_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest bronze batch per table and day, ignoring files with unparseable names."""
    files = bronze_files(Extracts(spark, data_dir).table("lake_files"))
    return get_latest_batches(files, ["schema_name", "table_name", "folder_date"]).drop(
        "stored_bytes"
    )
