"""Test stored tables: merges, atomic writes, catalog recovery, compaction and version expiry."""

import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from siltworks import Lake, Run
from siltworks.expected import prepend_shared_views
from siltworks.operators.cleanse import SchemaMismatchError, with_run_audit_columns
from siltworks.operators.merge import DuplicateKeyError, MissingKeyError
from siltworks.plans.silver.upkeep import silver_table_upkeep
from tests.compare import assert_same_rows, run_sql
from tests.helpers import june, local_path, get_physical_plan

ROWS = "a int, b int, note string"
FIRST = Run(june(1), "loader")
SECOND = Run(june(2), "merger")


@pytest.fixture
def table(lake, frame):
    df = frame(ROWS, (1, 1, "untouched"), (1, 2, "old"))
    return lake.table("silver", "notes", ["a", "b"]).upsert(df, FIRST)


def test_upsert_updates_inserts_and_preserves_creation_audit_columns(table, frame):
    changes_df = frame(ROWS, (1, 2, None), (2, 1, "new"))
    expected = [
        (1, 1, "untouched", "loader", june(1), "loader", june(1)),
        (1, 2, None, "loader", june(1), "merger", june(2)),
        (2, 1, "new", "merger", june(2), "merger", june(2)),
    ]
    assert_same_rows(table.upsert(changes_df, SECOND).read(), expected)
    assert_same_rows(table.upsert(changes_df, SECOND).read(), expected)


def test_upsert_rejects_duplicate_keys_missing_keys_and_schema_mismatch(
    lake, table, frame
):
    original_rows = table.read().collect()
    with pytest.raises(DuplicateKeyError, match="'a': 3"):
        table.upsert(frame(ROWS, (3, 1, "x"), (3, 1, "y")), SECOND)
    with pytest.raises(MissingKeyError):
        lake.table("silver", "notes").upsert(frame(ROWS, (3, 1, "x")), SECOND)
    with pytest.raises(SchemaMismatchError):
        table.upsert(frame("a int, b bigint, note string", (3, 1, "x")), SECOND)
    assert_same_rows(table.read(), original_rows)


def test_failed_merge_write_leaves_table_unchanged(spark, table):
    original_rows = table.read().collect()
    failing_df = spark.range(50).selectExpr(
        "int(id) AS a", "1 AS b", "IF(id = 40, raise_error('disk full'), 'x') AS note"
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        table.upsert(failing_df, SECOND)
    assert_same_rows(spark.table(table.name), original_rows)
    assert table.upsert(failing_df.filter("a < 5"), SECOND).row_count() == 6


def test_replace_does_not_affect_existing_readers(table, frame):
    snapshot_df = table.read()
    table.replace(frame("other string", ("shape",)))
    assert snapshot_df.count() == 2
    assert table.read().columns == ["other"]
    assert [local_path(folder).is_dir() for folder in table.superseded_folders()] == [
        True
    ]


def test_files_are_deleted_only_on_expiry_by_the_run_that_wrote_them(
    spark, lake, table
):
    writer = lake.reopened().table("silver", "notes")
    snapshots = [writer.replace(spark.range(size)).read() for size in range(7)]
    assert [df.count() for df in snapshots] == list(range(7))

    (skipped_folder,) = writer.expire(keep_bases=2)
    assert sorted(int(name[1:7]) for name in lake.storage.names(table.path)) == [
        1,
        6,
        7,
        8,
    ]
    assert "/v000001-" in skipped_folder
    with pytest.raises(ValueError, match="not created by this run"):
        lake.storage.discard(*writer.folders())


def test_table_missing_from_catalog_is_recovered_from_storage(spark, lake, table):
    spark.sql(f"DROP VIEW {table.name}")
    assert lake.reopened().table("silver", "notes").row_count() == 2


def test_replace_rejects_table_name_owned_by_another_lake(spark, lake, table, tmp_path):
    conflicting_table = Lake(spark, str(tmp_path), lake.namespace).table(
        "silver", "notes"
    )
    with pytest.raises(ValueError, match="belongs to a table outside"):
        conflicting_table.replace(spark.range(1))
    assert not conflicting_table.exists() and table.row_count() == 2


def test_lake_path_supports_special_characters(spark, lake, tmp_path):
    table = Lake(spark, str(tmp_path / "a b%20c"), lake.namespace).table(
        "gold", "hourly"
    )
    assert table.replace(spark.range(3)).replace(table.read().limit(2)).row_count() == 2


def test_newest_wins_merge_is_order_independent(lake, frame):
    older_df = with_run_audit_columns(frame(ROWS, (1, 1, "early")), FIRST)
    newer_df = with_run_audit_columns(frame(ROWS, (1, 1, "late")), SECOND)
    for target_df, source_df in ((older_df, newer_df), (newer_df, older_df)):
        table = lake.table("silver", "notes", ["a", "b"]).replace(target_df)
        merged_df = table.merge(source_df, newest_wins=True).read()
        assert_same_rows(
            merged_df, [(1, 1, "late", "loader", june(1), "merger", june(2))]
        )


def test_merge_writes_only_changes_and_compaction_preserves_rows(spark, lake):
    def generate_rows(start: int, end: int):
        return spark.range(start, end).selectExpr(
            "id", f"md5(string(id + {start})) AS note"
        )

    def get_file_mtimes(folder: str) -> dict:
        return {file: file.stat().st_mtime_ns for file in local_path(folder).iterdir()}

    table = lake.table("silver", "big", ["id"]).upsert(generate_rows(0, 20_000), FIRST)
    original_mtimes = get_file_mtimes(*table.folders())
    base_folder, *change_folders = (
        table.upsert(generate_rows(7, 8), SECOND)
        .upsert(generate_rows(-1, 0), SECOND)
        .folders()
    )
    assert (
        get_file_mtimes(base_folder) == original_mtimes
        and spark.read.parquet(*change_folders).count() == 2
    )

    spark.sql(f"DROP VIEW {table.name}")
    merged_df = lake.reopened().table("silver", "big").read()
    assert "SortMergeJoin" not in get_physical_plan(merged_df)
    expected_df = (
        generate_rows(0, 20_000)
        .filter("id != 7")
        .union(generate_rows(7, 8))
        .union(generate_rows(-1, 0))
    )
    assert_same_rows(merged_df.select("id", "note"), expected_df)

    table.compact(rows_per_file=6_000)
    assert len(spark.table(table.name).inputFiles()) == 4
    assert_same_rows(spark.table(table.name), merged_df)

    table.upsert(generate_rows(-2, -1), SECOND)
    rekeyed_table = (
        lake.reopened()
        .table("silver", "big", ["note"])
        .upsert(generate_rows(0, 5), SECOND)
    )
    assert rekeyed_table.row_count() == 20_002


def test_mixed_operations_match_sequential_application(lake, frame):
    rng = random.Random(4)
    table = lake.table("silver", "mixed", ["a"])
    expected = {}
    for step, operation in enumerate(
        "swap newest upsert remove newest newest swap upsert".split()
    ):
        run, keys = Run(june(rng.randint(1, 4)), f"user {step}"), rng.sample(
            [None, *range(40)], 22
        )
        df = with_run_audit_columns(
            frame("a int, note int", *((key, step) for key in keys)), run
        )
        if operation == "remove":
            table.swap(df.limit(0), df.select("a"))
        elif operation == "swap":
            table.swap(df)
        else:
            table.merge(df, newest_wins=operation == "newest")

        for key in keys:
            note = step
            created = (run.user, run.time)
            updated = (run.user, run.time)
            if (old := expected.pop(key, None)) and operation != "swap":
                created = (
                    created
                    if operation == "newest" and run.time < old[1][1]
                    else old[1]
                )
                if operation == "newest" and run.time < old[2][1]:
                    note, _, updated = old
            if operation != "remove":
                expected[key] = note, created, updated
    assert_same_rows(
        table.read(), [(key, n, *c, *u) for key, (n, c, u) in expected.items()]
    )


def test_table_maintenance_frees_storage_and_preserves_data(spark, odd_dir):
    stages = silver_table_upkeep(spark, odd_dir).collect()
    aggregates = "count(*), count(*) FILTER (last_updated_date > created_date), sum(sod_line_total)"
    _, (expected,) = run_sql(
        prepend_shared_views(f"SELECT {aggregates} FROM silver_lines"), odd_dir
    )
    assert [row[:4] for row in stages] == [
        (s, *expected) for s in ("loaded", "compacted", "expired")
    ]
    loaded, compacted, expired = stages
    assert compacted.stored_rows == loaded.stored_rows + loaded.row_count
    assert (expired.stored_files, expired.stored_rows) == (1, expired.row_count)
