"""Streaming loads into the bronze and silver layers."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siltworks.functions.sql import REVENUE_TYPE, exprs, total
from siltworks.functions.text import sanitize_name
from siltworks.model import DEFAULT_USER, Source
from siltworks.operators.joins import union_by_name
from siltworks.operators.merge import exclude_keys
from siltworks.operators.versions import get_batch_times, deduplicate_versions
from siltworks.plans.silver.steps import silver_rows
from siltworks.retail import FILE_SCHEMA, LINE, ORDER
from siltworks.session import map_concurrently, run_concurrently
from siltworks.sources import landing
from siltworks.sources.bronze import store_batches
from siltworks.sources.extracts import Extracts
from siltworks.sources.lake import Lake
from siltworks.sources.split import write_apart
from siltworks.streaming.replay import StreamReplay, play
from siltworks.streaming.sinks import start_stream


def start_bronze_ingest(lake: Lake, source: Source, rows: DataFrame) -> StreamingQuery:
    """Append each row to the bronze folder for its ``batch_ts``, skipping duplicates.

    Each micro-batch is deduplicated against the existing keys of only the bronze batches it
    affects. This avoids unbounded streaming state, accepts arbitrarily late data and makes
    retries idempotent.
    """
    dedup_keys = [*source.keys, "batch_ts"]

    def append_micro_batch(micro_batch_df: DataFrame, _: int) -> None:
        folders = [
            lake.bronze_batch(source, ts) for ts in get_batch_times(micro_batch_df)
        ]
        existing_df = lake.storage.read(
            list(filter(lake.storage.exists, folders)), micro_batch_df
        )
        deduped_df = deduplicate_versions(micro_batch_df, source.keys)
        existing_keys_df = existing_df.select(*dedup_keys)
        if source.nullable_keys:
            new_df = exclude_keys(deduped_df, existing_keys_df)
        else:
            # A plain equi-join reuses the shuffle from deduplication.
            new_df = deduped_df.join(existing_keys_df, dedup_keys, "left_anti").select(
                *micro_batch_df.columns
            )
        store_batches(lake, source, new_df, append=True)

    return start_stream(lake, f"bronze_{source.name}", rows, append_micro_batch)


def start_silver_upsert(
    lake: Lake, source: Source, rows: DataFrame, user: str = DEFAULT_USER
) -> StreamingQuery:
    """Upsert each micro-batch into the silver table, tolerating out-of-order and duplicate rows."""
    table = lake.silver(source)
    if not table.exists():
        table.replace(silver_rows(lake.storage.read([], rows), source, user))

    def upsert_micro_batch(micro_batch_df: DataFrame, _: int) -> None:
        table.merge(silver_rows(micro_batch_df, source, user), newest_wins=True)

    return start_stream(lake, f"silver_{source.name}", rows, upsert_micro_batch)


class LandingStream:
    """Splits incoming landing CSV files into valid and invalid lines, and logs each file.

    Valid lines are appended, with their file's header, to their source's bronze batch for the day,
    which the daily load reads. Each micro-batch is fully written to its own staging folder before
    its files are moved into place. A retry moves only the remaining staged files, so no file is
    lost or duplicated.
    """

    def __init__(
        self,
        lake: Lake,
        schema: str = FILE_SCHEMA,
        today: Callable[[], date] = date.today,
    ):
        self._lake = lake
        self._schema = schema
        self._today = today
        self._folders = {
            "file_count": f"{lake.root}/control/landed_files/{sanitize_name(schema)}",
            "good_lines": f"{lake.root}/bronze/{sanitize_name(schema)}",
            "bad_lines": f"{lake.root}/bad_records/streamed_lines/{sanitize_name(schema)}",
        }

    def start(self, listing_df: DataFrame) -> StreamingQuery:
        """Start the query on a streaming file listing that includes ``file_text``."""
        files_df = landing.files_of_schema(listing_df, self._schema)
        return start_stream(
            self._lake, f"landing_{self._schema}", files_df, self._store
        )

    def tally(self) -> DataFrame:
        """Count the ingested files, valid lines and invalid lines for each source."""
        reader = self._lake.spark.read.schema("source_name string")
        output_dfs = []
        for name, folder in self._folders.items():
            self._lake.storage.make_folder(folder)
            df = reader.parquet(folder, recursiveFileLookup=True).dropna()
            output_dfs.append(df.selectExpr("source_name", f"1 AS {name}"))
        count_exprs = [f"count({name}) AS {name}" for name in self._folders]
        return (
            union_by_name(output_dfs).groupBy("source_name").agg(*exprs(*count_exprs))
        )

    def _store(self, files_df: DataFrame, batch_id: int) -> None:
        lines = landing.checked_lines(files_df)
        log_path, quarantine_path = (
            f"{self._folders[n]}/portion={batch_id}"
            for n in ("file_count", "bad_lines")
        )
        run_concurrently(
            self._lake.spark,
            lambda: files_df.drop("file_text")
            .write.mode("overwrite")
            .parquet(log_path),
            lambda: self._append_to_bronze(lines.filter("reason IS NULL"), batch_id),
            lambda: landing.bad_lines(lines)
            .write.mode("overwrite")
            .parquet(quarantine_path),
        )

    def _append_to_bronze(self, lines: DataFrame, batch_id: int) -> None:
        storage = self._lake.storage
        staging_root = (
            f"{self._lake.stream_folder(f'landing_{self._schema}_outbox')}/{batch_id}"
        )
        if commit_markers := storage.matching(f"{staging_root}/*/_written"):
            staging_folder = commit_markers[0].removesuffix("/_written")
        else:
            tagged_df = lines.selectExpr("*", "source_name AS owner")
            prefix = f"{staging_root}/{self._today()}"
            staging_folder = write_apart(
                storage, tagged_df, ["owner", "file_path"], stem=prefix
            )
            storage.make_folder(f"{staging_folder}/_written")
        batch_date = datetime.fromisoformat(
            staging_folder.rpartition("/")[2][: len("yyyy-MM-dd")]
        )

        def move_to_bronze(file_path: str) -> None:
            *_, source_partition, file_name = file_path.split("/")
            source = Source(self._schema, source_partition.removeprefix("source="), ())
            batch_folder = self._lake.bronze_batch(source, batch_date)
            storage.make_folder(batch_folder)
            storage.move(file_path, f"{batch_folder}/{file_name}")

        map_concurrently(
            self._lake.spark,
            move_to_bronze,
            storage.matching(f"{staging_folder}/source=*/*.parquet"),
        )


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream order lines into dated bronze folders across a restart, and summarize each batch."""
    lake = Lake.scratch(spark)
    lines = Extracts(spark, data_dir).batches(LINE)
    replay = StreamReplay.shuffled(lines)
    play(lambda: start_bronze_ingest(lake, LINE, replay.stream), replay, restart=True)
    bronze_df = lake.storage.read(
        lake.storage.descendants(lake.bronze_folder(LINE), depth=4), lines
    )
    return bronze_df.groupBy("batch_ts").agg(
        *exprs(
            "count(*) AS row_count",
            "count(DISTINCT sales_order_id) AS order_count",
            f"{total('line_total', REVENUE_TYPE)} AS line_total_sum",
        )
    )


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the order extracts into silver across a restart, and return the silver table."""
    lake = Lake.scratch(spark)
    replay = StreamReplay.shuffled(Extracts(spark, data_dir).batches(ORDER))
    play(lambda: start_silver_upsert(lake, ORDER, replay.stream), replay, restart=True)
    return lake.silver(ORDER).read()


def stream_landing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream landing files into bronze and quarantine across a restart, and return the counts."""
    job = LandingStream(Lake.scratch(spark))
    replay = StreamReplay.shuffled(Extracts(spark, data_dir).table("lake_files"))
    play(lambda: job.start(replay.stream), replay, restart=True)
    return job.tally()
