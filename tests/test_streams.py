"""Test streams that fail between a micro-batch write and its commit, or have out-of-sync inputs."""

import pytest
from pyspark.errors import StreamingQueryException

from siltworks import Extracts
from siltworks.expected import load_expected_sql
from siltworks.retail import LINE, ORDER
from siltworks.streaming import loads, order_matching, sinks, summaries
from siltworks.streaming.replay import StreamReplay, play
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "job",
    [
        loads.stream_bronze_ingest,
        loads.stream_silver_upsert,
        loads.stream_landing_csv,
        order_matching.stream_order_line_match,
        summaries.stream_category_sales,
        summaries.stream_load_monitor,
    ],
)
def test_micro_batch_writes_are_idempotent(spark, odd_dir, monkeypatch, job):
    start_stream = sinks.start_stream
    written_batch_ids = []

    def start_failing_stream(lake, name, stream, write_batch, *mode):
        def write_and_fail_once(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            written_batch_ids.append(batch_id)
            if written_batch_ids == [0, 1]:
                raise ConnectionError("lost before the portion was recorded")

        return start_stream(lake, name, stream, write_and_fail_once, *mode)

    def play_with_recovery(start_query, *replays, restart=False):
        query = start_query()
        for batch_id in range(replays[0].portions):
            for replay in replays:
                replay.deliver(batch_id)
            try:
                query.processAllAvailable()
            except StreamingQueryException:
                query.stop()
                query = start_query()
                query.processAllAvailable()
        query.stop()

    for module in (loads, order_matching, sinks):
        monkeypatch.setattr(module, "start_stream", start_failing_stream)
    for module in (loads, order_matching, summaries):
        monkeypatch.setattr(module, "play", play_with_recovery)

    assert_matches_sql(job(spark, odd_dir), load_expected_sql(job), odd_dir)
    assert written_batch_ids[:4] == [0, 1, 1, 2]


@pytest.mark.parametrize("lines_first", [True, False])
def test_order_matching_handles_stream_lag_and_split_batches(
    spark, lake, odd_dir, lines_first
):
    def build_split_batch_replay(source):
        df = Extracts(spark, odd_dir).batches(source)
        split_key = "struct(batch_ts, _metadata.row_index % 2)"
        return StreamReplay(
            df, f"int({split_key} > struct(TIMESTAMP_NTZ '2024-06-30 02:00:00', 0L))", 2
        )

    lines = build_split_batch_replay(LINE)
    headers = build_split_batch_replay(ORDER)
    matcher = order_matching.OrderMatcher(lake)
    query = matcher.start(lines.stream, headers.stream)
    for replay in (lines, headers) if lines_first else (headers, lines):
        for batch_id in range(replay.portions):
            replay.deliver(batch_id)
            query.processAllAvailable()
    query.stop()

    count_before_finish = matcher.matches().count()
    matcher.finish()
    assert 0 < count_before_finish < matcher.matches().count()
    expected_sql = load_expected_sql(order_matching.stream_order_line_match)
    assert_matches_sql(matcher.matches(), expected_sql, odd_dir)


def test_streaming_job_preserves_session_config_and_stops_queries(spark, empty_dir):
    original_conf = spark.conf.getAll
    summaries.stream_latest_batch(spark, empty_dir)
    assert spark.conf.getAll == original_conf and not spark.streams.active


def test_micro_batches_append_changes_without_rewriting_base(spark, lake, odd_dir):
    replay = StreamReplay.shuffled(Extracts(spark, odd_dir).batches(ORDER))
    play(lambda: loads.start_silver_upsert(lake, ORDER, replay.stream), replay)
    base_folder, *change_folders = lake.silver(ORDER).folders()
    assert "/v000001-" in base_folder and len(change_folders) == replay.portions
