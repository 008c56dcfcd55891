"""Replay a file source's quarantined records after widening its table's column types."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType, DecimalType, StringType

from siltworks.functions.sql import exprs, literal, quoted
from siltworks.functions.text import sanitize_name
from siltworks.model import Run, Source
from siltworks.operators.inference import cast_columns, misfits
from siltworks.operators.joins import lookup_join, union_by_name
from siltworks.plans.silver.feed_loads import (
    CUSTOMER_FEED_TYPES,
    RECORD_FORMAT,
    record_rank,
    settled_records,
    stored_types,
    upsert_text,
)
from siltworks.plans.silver.steps import conform_to_silver, store_profile
from siltworks.retail import CUSTOMER_FEED, NIGHTLY_RUN
from siltworks.session import map_concurrently, run_concurrently, checkpoint_to_storage
from siltworks.sources.extracts import Extracts
from siltworks.sources.inline import inline_frame
from siltworks.sources.lake import Lake

# Wider types for the customer feed columns whose values no longer fit the declared schema.
WIDER_FEED_TYPES = {
    "loyalty_points": DecimalType(38, 6),
    "member_number": DecimalType(38, 6),
    "credit_limit": DecimalType(38, 6),
    "postal_code": StringType(),
}
REPLAY_RUN = Run.from_stamp("2024-07-01_03-00-00")


def widen_columns(
    lake: Lake, source: Source, target_types: Mapping[str, DataType]
) -> None:
    """Rewrite a silver table with wider column types. No-op if the types already match."""
    table = lake.silver(source)
    current_types = stored_types(table, source)
    type_changes = {
        source.prefix + name: dtype
        for name, dtype in target_types.items()
        if current_types[name] != dtype
    }
    if type_changes:
        casts = {
            name: col(quoted(name)).cast(dtype) for name, dtype in type_changes.items()
        }
        table.replace(table.read().withColumns(casts))


def replay_quarantine(
    lake: Lake, source: Source, run: Run, record_id_type: str = "bigint"
) -> DataFrame:
    """Load quarantined records that now fit the table schema and return each record's outcome.

    The ``outcome`` is 'still_bad' if the record remains invalid, 'superseded' if an existing or
    another replayed record takes precedence, and otherwise 'updated' or 'inserted'. Only invalid
    records stay in quarantine, which is rewritten last so an interrupted replay can be retried.
    """
    table = lake.silver(source)
    keys = list(source.silver_keys)
    column_types = stored_types(table, source)
    existing_df = table.read()
    folders, quarantined_df = _read_quarantine(lake, source)
    string_columns_ddl = "".join(f"{quoted(name)} string, " for name in column_types)
    record_schema = literal(
        f"record_id {record_id_type}, {string_columns_ddl} batch_ts timestamp_ntz"
    )
    parsed_df = quarantined_df.selectExpr(
        "struct(*) AS _held",
        f"inline(array(from_json(record, {record_schema}, {RECORD_FORMAT})))",
    )
    validated_df = checkpoint_to_storage(
        parsed_df.selectExpr("*", f"{misfits(column_types)} AS _reason")
    )
    invalid_df = validated_df.filter("_reason != ''")
    typed_df = cast_columns(
        validated_df.filter("_reason = ''").drop("_held", "_reason"), column_types
    )

    recovered_df = conform_to_silver(typed_df, source)
    replay_rank = record_rank(source, recovered_df.columns)
    max_rank_df = recovered_df.groupBy(*map(quoted, keys)).agg(
        *exprs(f"max({replay_rank}) AS _best")
    )
    existing_rank_df = existing_df.selectExpr(
        *map(quoted, keys),
        f"{record_rank(source, existing_df.columns, 'last_updated_date')} AS _holder",
    )
    outcomes_df = checkpoint_to_storage(
        lookup_join(
            recovered_df, lookup_join(max_rank_df, existing_rank_df, keys), keys
        ).selectExpr(
            f"{source.prefix}record_id AS record_id",
            "batch_ts",
            *map(quoted, keys),
            f"""CASE WHEN _best > {replay_rank} OR _holder > {record_rank(source, existing_df.columns)}
                     THEN 'superseded' ELSE nvl2(_holder, 'updated', 'inserted') END AS outcome""",
        )
    )
    if not outcomes_df.isEmpty():
        upsert_keys_df = outcomes_df.filter("outcome != 'superseded'").select(
            *map(quoted, keys)
        )
        changes_df = lookup_join(
            settled_records(typed_df, source, run.user),
            upsert_keys_df,
            keys,
            "left_semi",
        )
        run_concurrently(
            lake.spark,
            lambda: table.merge(changes_df.select(*map(quoted, existing_df.columns))),
            lambda: store_profile(
                lake,
                source,
                conform_to_silver(typed_df.drop("record_id"), source),
                run.time,
            ),
        )

        def rewrite_quarantine_folder(folder: str) -> None:
            folder_df = invalid_df.filter(
                f"_held.stamp = {literal(folder.split('/')[-2])}"
            )
            remaining_df = folder_df.selectExpr(
                "_held.source_name", "_held.record", "_reason AS reason"
            )
            remaining_df.write.mode("overwrite").parquet(folder)

        map_concurrently(lake.spark, rewrite_quarantine_folder, folders)
    invalid_outcomes_df = invalid_df.selectExpr(
        "record_id", "batch_ts", "'still_bad' AS outcome"
    )
    return union_by_name(
        [
            outcomes_df.withColumnsRenamed(dict(zip(keys, source.keys))),
            invalid_outcomes_df,
        ]
    )


def _read_quarantine(lake: Lake, source: Source) -> tuple[list[str], DataFrame]:
    """Return a source's quarantine folders, one per load, and their rows with the run ``stamp``."""
    folders = lake.storage.matching(
        f"{lake.root}/bad_records/records/*/*/*/*/source={sanitize_name(source.name)}"
    )
    schema_ddl = "source_name string, record string"
    if not folders:
        return [], inline_frame(lake.spark, [], f"{schema_ddl}, stamp string")
    df = lake.spark.read.schema(schema_ddl).parquet(*folders, recursiveFileLookup=True)
    return folders, df.selectExpr(
        "*", "split_part(_metadata.file_path, '/', -3) AS stamp"
    )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    *,
    lake: Lake | None = None,
    run: Run = REPLAY_RUN,
) -> DataFrame:
    """Widen the customer feed's silver columns and replay its quarantined records.

    If the table does not exist, it is first loaded from all batches with the original, narrower types.
    """
    lake = lake or Lake.scratch(spark)
    if not lake.silver(CUSTOMER_FEED).exists():
        batches_df = Extracts(spark, data_dir).batches(CUSTOMER_FEED)
        upsert_text(
            lake,
            CUSTOMER_FEED,
            batches_df,
            CUSTOMER_FEED_TYPES,
            NIGHTLY_RUN,
            keep_record_ids=True,
        )
    widen_columns(lake, CUSTOMER_FEED, WIDER_FEED_TYPES)
    return replay_quarantine(lake, CUSTOMER_FEED, run)
