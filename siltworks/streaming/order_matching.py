"""Join a stream of order lines to a separate stream of order headers.

Spark's built-in stream-stream join processes all rows for a key in one task, returns every header
in the time range instead of the first, and never emits lines still pending when the streams end.
Pending lines and the headers still needed are therefore persisted as files, and each micro-batch
is matched with a batch join that can split a skewed order across tasks.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from siltworks.functions.sql import literal
from siltworks.operators.joins import lookup_join, union_by_name
from siltworks.operators.versions import deduplicate_versions
from siltworks.retail import LINE, ORDER
from siltworks.session import map_concurrently
from siltworks.sources.extracts import Extracts
from siltworks.sources.inline import inline_frame
from siltworks.sources.lake import Lake
from siltworks.sources.storage import overwrite_partitioned
from siltworks.streaming.replay import StreamReplay, play
from siltworks.streaming.sinks import start_stream

HEADER_WAIT = timedelta(hours=72)

# Lines and headers share one DataFrame: lines have a batch_ts and headers a header_batch_ts.
_SCHEMA = """
    sales_order_id bigint, sales_order_detail_id bigint, batch_ts timestamp_ntz, product_id bigint,
    line_total decimal(38,6), header_batch_ts timestamp_ntz, customer_id bigint, status tinyint"""
_LINE_COLUMNS = (*LINE.keys, "batch_ts", "product_id", "line_total")
_HEADER_COLUMNS = ("sales_order_id", "header_batch_ts", "customer_id", "status")


def with_first_header(
    lines: DataFrame, headers: DataFrame, max_delay: timedelta
) -> DataFrame:
    """Join each line to its order's first header between ``batch_ts`` and ``batch_ts + max_delay``.

    A header matches only lines that arrived after the order's previous header, so each line has
    at most one match and no ranking is needed after the join.
    """
    order_window = "OVER (PARTITION BY sales_order_id ORDER BY header_batch_ts)"
    intervals_df = headers.distinct().selectExpr(
        "*", f"lag(header_batch_ts) {order_window} AS previous"
    )
    join_condition = f"""coalesce(batch_ts > previous, true)
                 AND header_batch_ts BETWEEN batch_ts AND batch_ts + {_interval_literal(max_delay)}"""
    return lookup_join(
        lines, intervals_df, "sales_order_id", where=join_condition
    ).drop("previous")


class OrderMatcher:
    """Writes each line version once, matched or not. Each stream must arrive in timestamp order.

    Micro-batch ``n`` reads the pending rows of micro-batch ``n - 1`` and writes its finalized and
    pending rows to its own folder in one job, so retries are idempotent.
    """

    def __init__(self, lake: Lake, max_delay: timedelta = HEADER_WAIT):
        self._lake, self._wait = lake, max_delay
        self._folder = f"{lake.root}/silver/{LINE.schema}/MatchedOrderLines"
        self._shape = inline_frame(lake.spark, [], _SCHEMA)

    def start(self, lines: DataFrame, headers: DataFrame) -> StreamingQuery:
        """Start matching the two streams; either may run ahead of the other."""
        headers = headers.withColumnRenamed("batch_ts", "header_batch_ts")
        combined_df = union_by_name(
            [lines.select(*_LINE_COLUMNS), headers.select(*_HEADER_COLUMNS)]
        )
        return start_stream(self._lake, "order_matching", combined_df, self._store)

    def finish(self) -> None:
        """Finalize pending lines. Call this after the streams have ended and the query has stopped.

        If the streams resume, the next micro-batch reprocesses those lines.
        """
        num_batches = self._portion_count()
        remaining_df = self._match(self._pending_before(num_batches))
        remaining_df.write.mode("overwrite").parquet(
            f"{self._folder}/end_before={num_batches}"
        )

    def matches(self) -> DataFrame:
        """Return all finalized line versions."""
        num_batches = self._portion_count()
        finalized_folders = [
            f"portion={batch_id}/settled=true" for batch_id in range(num_batches)
        ]
        return self._read(*finalized_folders, f"end_before={num_batches}")

    def _store(self, micro_batch_df: DataFrame, batch_id: int) -> None:
        rows = micro_batch_df.unionByName(self._pending_before(batch_id))
        max_timestamps = rows.selectExpr(
            "max(batch_ts)", "max(header_batch_ts)"
        ).first()
        max_line_ts, max_header_ts = map(literal, max_timestamps)

        # Each stream's latest batch may be incomplete, so duplicate lines and additional headers
        # can still arrive for it.
        is_expired = f"batch_ts + {_interval_literal(self._wait)} < {max_header_ts}"
        is_final = f"batch_ts < {max_line_ts} AND (header_batch_ts IS NOT NULL OR {is_expired})"
        lines = self._match(rows).selectExpr(
            "*", f"coalesce({is_final}, false) AS settled"
        )
        retain_header = f"{max_line_ts} IS NULL OR header_batch_ts >= least({max_line_ts}, {max_header_ts})"
        headers = rows.filter(f"batch_ts IS NULL AND ({retain_header})").selectExpr(
            "*", "false AS settled"
        )
        folder = f"{self._folder}/portion={batch_id}"
        overwrite_partitioned(lines.unionByName(headers), folder, "settled")

    def _match(self, rows: DataFrame) -> DataFrame:
        lines = deduplicate_versions(
            rows.filter("batch_ts IS NOT NULL").select(*_LINE_COLUMNS), LINE.keys
        )
        headers = rows.filter("batch_ts IS NULL").select(*_HEADER_COLUMNS)
        return with_first_header(lines, headers, self._wait)

    def _portion_count(self) -> int:
        return sum(
            name.startswith("portion=")
            for name in self._lake.storage.names(self._folder)
        )

    def _pending_before(self, batch_id: int) -> DataFrame:
        return self._read(f"portion={batch_id - 1}/settled=false")

    def _read(self, *subfolders: str) -> DataFrame:
        folders = (f"{self._folder}/{name}" for name in subfolders)
        return self._lake.storage.read(
            list(filter(self._lake.storage.exists, folders)), self._shape
        )


def _interval_literal(duration: timedelta) -> str:
    return f"INTERVAL {int(duration.total_seconds())} SECONDS"


def stream_order_line_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streamed order lines to their headers, which may arrive up to three days late."""
    extracts = Extracts(spark, data_dir)
    matcher = OrderMatcher(Lake.scratch(spark))
    input_dfs = (
        extracts.batches(LINE).select(*_LINE_COLUMNS),
        extracts.batches(ORDER).select(
            "sales_order_id", "batch_ts", "customer_id", "status"
        ),
    )
    line_replay, header_replay = map_concurrently(
        spark, StreamReplay.oldest_first, input_dfs
    )
    play(
        lambda: matcher.start(line_replay.stream, header_replay.stream),
        line_replay,
        header_replay,
    )
    matcher.finish()
    return matcher.matches()
