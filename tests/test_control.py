"""Tests for the source registry and the run log."""

import pytest

from siltworks import Extracts
from siltworks.plans.control.registry import (
    advance_watermarks,
    get_due_sources,
    get_registry_table,
)
from tests.compare import assert_same_rows
from tests.helpers import june


def test_source_is_due_only_after_more_than_24_hours(frame):
    registry = frame(
        "table_name string, file_name string, source_type string",
        *((name, None, "SQL") for name in ("Exactly", "Over", "Failing", "Never")),
        (None, "Feed.csv", "File"),
    )
    loads = frame(
        "table_name string, file_name string, table_load_status string, job_end_date timestamp_ntz",
        ("EXACTLY ", "", "succeeded", june(9)),
        ("Over", None, "Succeeded", june(8, 23, 59, 59.999)),
        ("Failing", None, "Failed", june(10)),
    )
    due_sources = get_due_sources(registry, loads, ["sql"], now=june(10))
    assert sorted(row.table_name for row in due_sources.collect()) == [
        "Failing",
        "Never",
        "Over",
    ]


def test_advance_watermarks_is_idempotent_and_preserves_other_columns(
    spark, lake, odd_dir
):
    original = Extracts(spark, odd_dir).table("source_registry")
    first_run = advance_watermarks(spark, odd_dir, lake=lake)
    stored = get_registry_table(lake).read()
    assert stored.dtypes == original.dtypes
    assert_same_rows(stored.drop("watermark_value"), original.drop("watermark_value"))
    assert (
        0 < original.exceptAll(stored).count() == first_run.filter("advanced").count()
    )

    second_run = advance_watermarks(spark, odd_dir, lake=lake)
    assert second_run.filter("advanced").isEmpty()
    assert_same_rows(
        second_run.select("old_watermark"), first_run.select("new_watermark")
    )
