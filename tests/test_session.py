"""Test shared scratch paths, concurrent jobs and the CLI."""

from types import SimpleNamespace

import pytest

from siltworks import cli
from siltworks.session import map_concurrently, new_scratch_path
from tests.helpers import june


def fake_cluster_session(conf: dict):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_path_is_under_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_scratch_path(session, "stage").startswith(
        "hdfs:///shared/siltworks/stage-"
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_cluster_session({}), "stage")


def test_map_concurrently_preserves_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "data")
    results = map_concurrently(
        spark, lambda n: (n, context.getLocalProperty("team")), range(30)
    )
    context.setLocalProperty("team", None)
    assert results == [(n, "data") for n in range(30)]


def test_cli_runs_job(spark, lake, sample_dir, tmp_path):
    output_path = str(tmp_path / "result")
    location_args = [
        "--lake",
        lake.root,
        "--namespace",
        lake.namespace,
        "--output",
        output_path,
    ]
    run_args = ["--run-time", "2024-06-09_08-07-06", "--user", "night"]
    cli.main(["truncate_and_load", sample_dir, *location_args, *run_args])
    for df in (
        spark.read.parquet(output_path),
        spark.table(f"{lake.namespace}_silver.product"),
    ):
        assert {(row.created_by, row.created_date) for row in df.collect()} == {
            ("night", june(9, 8, 7, 6))
        }


def test_cli_parses_options_using_job_parameter_types():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        ["stale_sources", "in", "--now", "2024-06-02", "--source-types", "API", "SQL"]
    )
    assert (args.now, args.source_types) == (june(2), ["API", "SQL"])
    assert parse_args(["numeric_profile", "in"]).source.name == "SalesOrderDetail"
    with pytest.raises(SystemExit):
        parse_args(["numeric_profile", "in", "--source", "Unknown"])
