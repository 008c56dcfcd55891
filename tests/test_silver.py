"""Test silver loads from database sources: incremental loads, failure recovery and restores."""

import logging
from dataclasses import replace
from datetime import date

import pytest

from siltworks import Extracts, Source
from siltworks.operators.history import extend_scd2_history
from siltworks.plans.control.registry import registry_rows, get_registry_table
from siltworks.plans.silver.catch_up import catch_up
from siltworks.plans.silver.database_loads import (
    ResumableLoad,
    restore_table,
    silver_customer_load,
)
from siltworks.plans.silver.history import LateBatchError, load_history
from siltworks.plans.silver.steps import silver_rows, upsert_batches
from siltworks.retail import BRIDGE, CUSTOMER, LINE, NIGHTLY_RUN, ORDER
from siltworks.sources.bronze import store_batches
from tests.compare import assert_same_rows
from tests.helpers import june
from tests.odd_tables import BATCH_TIMES

ITEM = Source("Shop", "Item", ("id",))
BATCH_SCHEMA = "id int, note string, batch_ts timestamp_ntz"


def test_upsert_handles_out_of_order_batches_and_null_keys(spark, lake, odd_dir):
    batches_df = Extracts(spark, odd_dir).batches(BRIDGE)
    for predicate in (
        "day(batch_ts) > 20",
        "day(batch_ts) < 12",
        "day(batch_ts) >= 10",
    ):
        upsert_batches(lake, BRIDGE, batches_df.filter(predicate))
    assert_same_rows(lake.silver(BRIDGE).read(), silver_rows(batches_df, BRIDGE))
    assert (
        lake.silver(BRIDGE).row_count()
        == batches_df.select(*BRIDGE.keys).distinct().count()
    )


def test_load_profiles_each_batch_and_logs_remaining_nulls(
    spark, lake, odd_dir, caplog
):
    with caplog.at_level(logging.WARNING):
        silver_customer_load(spark, odd_dir, lake=lake)
    assert "c_name_style" in caplog.text
    profile_df = spark.read.parquet(lake.profile_folder(CUSTOMER, NIGHTLY_RUN.time))
    assert profile_df.count() == len(BATCH_TIMES) * 14


def test_resumed_load_processes_only_unrecorded_batches(lake, frame):
    interrupted_load = ResumableLoad(
        lake, ITEM, frame(BATCH_SCHEMA, (1, "a", june(1)), (2, "b", june(2)))
    )
    interrupted_load.store([june(1), june(2)])
    interrupted_load.record([june(1)])
    assert lake.silver(ITEM).row_count() == 2

    batches_df = frame(
        BATCH_SCHEMA,
        (1, "must not be read", june(1)),
        (2, "b", june(2)),
        (3, "c", june(3)),
    )
    resumed_load = ResumableLoad(lake.reopened(), ITEM, batches_df)
    assert resumed_load.pending() == [june(2), june(3)]
    assert_same_rows(resumed_load.catch_up().read().select("i_note"), ["a", "b", "c"])
    assert resumed_load.pending() == []


def test_restore_reverts_later_updates_and_inserts(lake, frame):
    rows = [
        (1, "kept", june(1)),
        (2, "good", june(2)),
        (2, "bad", june(3)),
        (3, "bad", june(3)),
    ]
    upsert_batches(lake, ITEM, frame(BATCH_SCHEMA, *rows))
    restored = restore_table(lake, ITEM, frame(BATCH_SCHEMA, *rows), as_of=june(2))
    assert_same_rows(restored.read(), silver_rows(frame(BATCH_SCHEMA, *rows[:2]), ITEM))


def test_scd2_history_load_is_incremental_and_idempotent(lake, frame):
    notes = ["a", "a", None, None, "a"]
    batches_df = frame(
        BATCH_SCHEMA, *((1, note, june(day)) for day, note in enumerate(notes, 1))
    )
    for day_filter in ("<= 2", "= 3", "<= 4", "= 5", "<= 5"):
        history = load_history(
            lake, ITEM, batches_df.filter(f"day(batch_ts) {day_filter}"), ["note"]
        )
    expected = [
        (1, 1, "a", june(1), june(3), False),
        (1, 2, None, june(3), june(5), False),
        (1, 3, "a", june(5), None, True),
    ]
    assert_same_rows(history.read(), expected)
    assert_same_rows(extend_scd2_history(None, batches_df, ["id"], ["note"]), expected)


def test_scd2_history_load_rejects_late_batch(lake, frame):
    history = load_history(
        lake, ITEM, frame(BATCH_SCHEMA, (1, "a", june(1)), (1, "a", june(3))), ["note"]
    )
    with pytest.raises(LateBatchError):
        load_history(
            lake.reopened(), ITEM, frame(BATCH_SCHEMA, (1, "b", june(2))), ["note"]
        )
    assert_same_rows(history.read(), [(1, 1, "a", june(1), None, True)])


def test_new_table_requires_only_registry_entry_and_batch(spark, lake, frame):
    outlet_source = replace(ITEM, schema="Outlet")
    unregistered_source = replace(ITEM, name="Stray")
    invalid_key_source = replace(ITEM, name="Odd", keys=("code",))
    rows = [
        (1, "a", june(1)),
        (9, "passed over", june(2)),
        (1, "b", june(2, 5)),
        (1, "c", june(3)),
    ]
    store_batches(lake, ITEM, frame(BATCH_SCHEMA, *rows))
    for source in (outlet_source, unregistered_source, invalid_key_source):
        store_batches(
            lake, source, frame(BATCH_SCHEMA, (None, "x", june(1)), (7, "y", june(1)))
        )

    def run_catch_up(day: int, *registered_sources: Source):
        get_registry_table(lake).replace(registry_rows(spark, registered_sources))
        result_df = catch_up(lake.reopened(), "sql", date(2024, 6, day), NIGHTLY_RUN)
        return result_df.drop("run_date", "quarantined", "error_message")

    failed_loads = [("Shop", name, "failed", 0, 0, 0, 0) for name in ("Odd", "Stray")]
    assert_same_rows(
        run_catch_up(2, ITEM, invalid_key_source),
        [("Shop", "Item", "loaded", 2, 1, 0, 1), *failed_loads],
    )
    new_loads = [
        (source.schema, source.name, "loaded", 1, 2, 0, 2)
        for source in (outlet_source, unregistered_source)
    ]
    expected = [("Shop", "Item", "loaded", 1, 0, 1, 1), failed_loads[0], *new_loads]
    assert_same_rows(
        run_catch_up(3, ITEM, invalid_key_source, outlet_source, unregistered_source),
        expected,
    )
    assert_same_rows(
        spark.table(f"{lake.namespace}_silver_outlet.item").select("i_id"), [[-1], [7]]
    )
    assert lake.storage.exists(lake.profile_folder(ITEM, june(2, 5)))
    assert not lake.silver(invalid_key_source).exists()
