"""Tests for extracts, landed files and bronze layer maintenance."""

import os
import uuid
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name

from siltworks import Extracts, Source
from siltworks.operators.versions import get_latest_records
from siltworks.plans.ingest.upkeep import check_batches, compact_batches
from siltworks.retail import LINE, NIGHTLY_RUN
from siltworks.sources.bronze import get_latest_batches_for_day, store_batches
from tests.compare import assert_same_rows
from tests.helpers import june, local_path

STOCK = Source("Shop", "Stock", ("id",))
STOCK_SCHEMA = "id bigint, modified_date timestamp_ntz"


def test_selects_latest_batch_by_name_and_ignores_unrelated_files(lake, frame):
    batch_times = [june(3, 15), june(3, 2), june(4)]
    store_batches(
        lake, STOCK, frame("id int, batch_ts timestamp_ntz", *enumerate(batch_times))
    )
    (local_path(lake.bronze_day(STOCK, june(3))) / "junk.parquet").touch()
    latest_batches = get_latest_batches_for_day(lake, [STOCK, LINE], date(2024, 6, 3))
    assert latest_batches == {
        STOCK: (lake.bronze_batch(STOCK, june(3, 15)), june(3, 15))
    }


def test_quarantines_only_batches_with_corrupt_files(spark, lake):
    def write_file(day: int, name: str = "part [0].parquet", num_rows: int = 4_000):
        folder = local_path(lake.bronze_batch(STOCK, june(day)))
        folder.mkdir(parents=True, exist_ok=True)
        ids = pa.array(range(num_rows), pa.int64())
        pq.write_table(pa.table({"id": ids}), folder / name, row_group_size=1_000)
        return folder / name

    # Simulate corruption: a truncated file, a zero-byte file, a corrupt page and a corrupt footer.
    valid_bytes = write_file(1).read_bytes()
    mid = len(valid_bytes) // 2
    write_file(2, num_rows=0)
    write_file(3).write_bytes(valid_bytes[:mid])
    write_file(3, name="sound.parquet")
    write_file(4).write_bytes(b"")
    write_file(5).write_bytes(
        valid_bytes[: mid - 3_000] + b"\xff" * 6_000 + valid_bytes[mid + 3_000 :]
    )
    write_file(6).write_bytes(valid_bytes[:-608] + b"\xff" * 600 + valid_bytes[-8:])

    report = check_batches(lake, STOCK, spark.range(0).schema, NIGHTLY_RUN)
    quarantined = [(june(day), "quarantined", 0, 0) for day in (3, 4, 5, 6)]
    assert_same_rows(
        report,
        [(june(1), "read", 4_000, 4_000), (june(2), "empty", 0, 0), *quarantined],
    )
    bad_records = spark.read.parquet(
        lake.bad_records_folder("files", NIGHTLY_RUN.time)
    ).collect()
    assert sorted(int(row.file_path.split("/")[5]) for row in bad_records) == [
        3,
        4,
        5,
        6,
    ]
    assert all(
        row.reason and row.file_path.endswith("part [0].parquet") for row in bad_records
    )


def test_compaction_preserves_history_in_evenly_sized_files(spark, lake, sample_dir):
    batches = Extracts(spark, sample_dir).batches(LINE)
    compact_batches(lake, LINE, batches, rows_per_file=600)
    archive = lake.table("archive", LINE.name).read()

    row_counts = [
        row["count"] for row in archive.groupBy(input_file_name()).count().collect()
    ]
    assert len(row_counts) == 4 and max(row_counts) < 1.25 * min(row_counts)
    for day in (5, 18, 30):
        as_of_dfs = [df.filter(f"day(batch_ts) <= {day}") for df in (archive, batches)]
        assert_same_rows(
            *(get_latest_records(df, LINE.keys).drop("batch_ts") for df in as_of_dfs)
        )
