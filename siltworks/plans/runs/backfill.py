"""Backfill silver and gold from all source batches in one call."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siltworks.failures import reported
from siltworks.model import Run, Source
from siltworks.plans.gold.dimensions import GOLD_TABLES, rebuild_gold
from siltworks.plans.silver.steps import store_profile, upsert_batches
from siltworks.retail import DATABASE_SOURCES, NIGHTLY_RUN
from siltworks.session import map_concurrently, run_concurrently
from siltworks.sources.extracts import Extracts
from siltworks.sources.inline import inline_frame
from siltworks.sources.lake import Lake
from siltworks.sources.tables import row_counts

OUTCOME_SCHEMA = """
    run_time timestamp_ntz, lake_zone string, table_name string, row_count bigint,
    error_message string"""


def backfill(lake: Lake, extracts: Extracts, run: Run) -> DataFrame:
    """Upsert every batch of every database source, profile the tables and rebuild gold.

    Logs and returns one status row per table. A failed source has an ``error_message`` instead of
    a ``row_count``; the other sources are still loaded, but the gold rebuild is skipped.
    """
    spark = lake.spark

    def try_load_source(source: Source) -> str | None:
        try:
            upsert_batches(lake, source, extracts.batches(source), run.user)
        except Exception as error:
            return reported(source.name, error)
        return None

    errors = dict(
        zip(
            DATABASE_SOURCES, map_concurrently(spark, try_load_source, DATABASE_SOURCES)
        )
    )

    def profile_silver(source: Source) -> dict:
        status = {"lake_zone": "silver", "table_name": source.name}
        if errors[source]:
            return {**status, "error_message": errors[source]}
        silver_df = lake.silver(source).read()
        store_profile(lake, source, silver_df, run.time)
        return {**status, "row_count": silver_df.count()}

    def build_gold() -> list[dict]:
        if any(errors.values()):
            results = [{"error_message": "not rebuilt, as a source failed"}] * len(
                GOLD_TABLES
            )
        else:
            tables = rebuild_gold(lake)
            counts = row_counts(spark, [tables[name] for name in GOLD_TABLES])
            results = [{"row_count": count} for count in counts]
        return [
            {"lake_zone": "gold", "table_name": name, **result}
            for name, result in zip(GOLD_TABLES, results)
        ]

    gold_statuses, silver_statuses = run_concurrently(
        spark,
        build_gold,
        lambda: map_concurrently(spark, profile_silver, DATABASE_SOURCES),
    )
    rows = [
        {"run_time": run.time, **status} for status in silver_statuses + gold_statuses
    ]
    status_df = inline_frame(spark, rows, OUTCOME_SCHEMA)
    lake.log("backfill_status", OUTCOME_SCHEMA).append(status_df)
    return status_df


def lakehouse_full_run(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    run: Run = NIGHTLY_RUN,
) -> DataFrame:
    """Backfill the ten silver and four gold tables and return their row counts.

    If a source fails, this raises after the other sources are loaded and all statuses are logged.
    """
    status_df = backfill(lake or Lake.scratch(spark), Extracts(spark, data_dir), run)
    failures = status_df.filter("error_message IS NOT NULL").select(
        "table_name", "error_message"
    )
    if errors := dict(failures.collect()):
        raise RuntimeError(f"the backfill is incomplete: {errors}")
    return status_df.select("lake_zone", "table_name", "row_count")
