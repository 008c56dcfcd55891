"""Deduplication and version selection over a history of batches.

Every reduction here starts on the map side, so even a heavily duplicated row is shuffled only
once per input partition. Windows over a key run only after deduplication, when a key has at most
one row per batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from siltworks.functions.sql import exprs, quoted, struct_sql


def get_latest_records(
    batches: DataFrame, keys: Sequence[str], by: str = "batch_ts"
) -> DataFrame:
    """Return one row per key: the one with the greatest value of ``by``."""
    return _first_row_per_group(batches, keys, f"{by} DESC")


def deduplicate_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate on ``keys``, assuming that rows with the same key are identical."""
    return _first_row_per_group(df, keys, quoted(keys[0]))


def deduplicate_versions(batches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate to one row per key and batch."""
    return deduplicate_by(batches, [*keys, "batch_ts"])


def version_window_sql(keys: Sequence[str], frame: str = "") -> str:
    """Build an ``OVER`` clause partitioned by ``keys`` and ordered by batch time, oldest first."""
    return (
        f"OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY batch_ts {frame})"
    )


def collapse_batches(
    batches: DataFrame, keys: Sequence[str], sequence_by: str = "batch_ts"
) -> DataFrame:
    """Reduce batches to one row per key, with its latest values and first and last batch times.

    Merging the result once is equivalent to merging the batches one by one. The latest row is the
    one with the greatest value of the ``sequence_by`` expression.
    """
    columns = [name for name in batches.columns if name != "batch_ts"]
    value_columns = [name for name in batches.columns if name not in keys]
    latest = batches.groupBy(*map(quoted, keys)).agg(
        *exprs(
            f"max_by({struct_sql(value_columns)}, {sequence_by}) AS _newest",
            "min(batch_ts) AS first_batch_ts",
        )
    )
    return latest.selectExpr(
        *(
            quoted(name) if name in keys else f"_newest.{quoted(name)}"
            for name in columns
        ),
        "first_batch_ts",
        "_newest.batch_ts AS last_batch_ts",
    )


def get_batch_times(batches: DataFrame) -> list[datetime]:
    """Collect the distinct batch times, oldest first: one value per load, regardless of its size."""
    return sorted(
        row.batch_ts for row in batches.select("batch_ts").distinct().collect()
    )


def get_latest_time_per_day(batch_times: Sequence[datetime]) -> list[datetime]:
    """Return the latest batch time of each calendar day. The input must be in ascending order."""
    return list({ts.date(): ts for ts in batch_times}.values())


def _first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    """Keep each group's first row. Spark plans a group limit before and after the shuffle."""
    rank = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {order_by})"
    return df.selectExpr("*", f"{rank} AS _rank").filter("_rank = 1").drop("_rank")
