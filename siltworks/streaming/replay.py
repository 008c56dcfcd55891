"""Replay stored tables as streams to backfill a streaming job or test its restart recovery."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from siltworks.functions.sql import literal
from siltworks.operators.versions import get_batch_times
from siltworks.session import new_scratch_path
from siltworks.sources.storage import Storage

NUM_MICRO_BATCHES = 3


class StreamReplay:
    """Splits a table into micro-batches, delivered one by one to the folder ``stream`` reads."""

    def __init__(self, rows: DataFrame, batch_id_expr: str, num_batches: int):
        spark = rows.sparkSession
        self.portions = num_batches
        self._storage = Storage(spark, new_scratch_path(spark, "replay"))
        self._waiting, self._inbox = (
            f"{self._storage.root}/waiting",
            f"{self._storage.root}/inbox",
        )
        batched_df = rows.selectExpr("*", f"{batch_id_expr} AS portion")
        batched_df.write.partitionBy("portion").parquet(self._waiting)
        self._storage.make_folder(self._inbox)
        reader = spark.readStream.schema(rows.schema).option(
            "recursiveFileLookup", "true"
        )
        self.stream = reader.parquet(self._inbox)

    @classmethod
    def shuffled(
        cls, df: DataFrame, num_batches: int = NUM_MICRO_BATCHES
    ) -> StreamReplay:
        """Split a file-backed table by row position hash, so duplicates can span micro-batches."""
        position_hash = "xxhash64(_metadata.file_name, _metadata.row_index)"
        return cls(df, f"pmod({position_hash}, {num_batches})", num_batches)

    @classmethod
    def oldest_first(
        cls, df: DataFrame, num_batches: int = NUM_MICRO_BATCHES
    ) -> StreamReplay:
        """Replay whole source batches in ``batch_ts`` order, a similar number per micro-batch."""
        timestamps = get_batch_times(df)
        boundaries = (
            [
                timestamps[len(timestamps) * i // num_batches]
                for i in range(1, num_batches)
            ]
            if timestamps
            else []
        )
        indicator_exprs = [
            f"CAST(batch_ts >= {literal(ts)} AS int)" for ts in boundaries
        ]
        return cls(df, " + ".join(["0", *indicator_exprs]), num_batches)

    def deliver(self, batch_id: int) -> None:
        """Make a micro-batch visible to the stream."""
        folder = f"{self._waiting}/portion={batch_id}"
        if self._storage.exists(folder):
            self._storage.move(folder, f"{self._inbox}/{batch_id}")


def play(
    start_query: Callable[[], StreamingQuery],
    *replays: StreamReplay,
    restart: bool = False,
) -> None:
    """Run a query through all micro-batches, optionally restarting it before the last one."""
    batch_ids = range(max(replay.portions for replay in replays))
    for run_batch_ids in (batch_ids[:-1], batch_ids[-1:]) if restart else (batch_ids,):
        query = start_query()
        try:
            for batch_id in run_batch_ids:
                for replay in replays:
                    replay.deliver(batch_id)
                query.processAllAvailable()
        finally:
            query.stop()
