"""Tests for streaming files from many sources. All CSV content is synthetic."""

from siltworks.session import map_concurrently
from siltworks.streaming.loads import LandingStream
from siltworks.streaming.replay import StreamReplay, play
from tests.compare import assert_same_rows
from tests.helpers import june


def count_jvm_calls(spark, monkeypatch, action) -> int:
    client = spark.sparkContext._gateway._gateway_client
    commands = []
    original_send = client.send_command

    def record_and_send(command, *args, **kwargs):
        commands.append(command)
        return original_send(command, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(client, "send_command", record_and_send)
        action()
    return sum(command.startswith("c\n") for command in commands)


def test_map_concurrently_makes_no_per_item_jvm_calls(spark, monkeypatch):
    assert (
        0
        < count_jvm_calls(
            spark, monkeypatch, lambda: map_concurrently(spark, abs, range(2_000))
        )
        < 500
    )


def test_landing_stream_makes_no_per_source_jvm_calls(spark, lake, frame, monkeypatch):
    def count_stream_calls(num_sources: int) -> int:
        names = [f"Feed{i}" for i in range(num_sources)]
        files = frame(
            "file_path string, modified_at timestamp_ntz, file_text string",
            *(
                (f"landing/Of{num_sources}/{name}/1.csv", june(1), "id,a\n1,x\n2")
                for name in names
            ),
        )
        job = LandingStream(lake, f"Of{num_sources}")
        replay = StreamReplay(files, "0", 1)
        num_calls = count_jvm_calls(
            spark, monkeypatch, lambda: play(lambda: job.start(replay.stream), replay)
        )
        assert_same_rows(job.tally(), [(name, 1, 1, 1) for name in names])
        return num_calls

    assert count_stream_calls(102) < count_stream_calls(2) + 100
