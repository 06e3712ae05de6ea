"""Tests for ingesting lines into tables and replaying a recorded feed. All lines are synthetic."""

import pytest

from passerby.keys import ARRIVAL_ORDER
from passerby.sources.feed import (
    read_feed,
    replay_feed,
    stream_feed,
    stream_socket,
    stream_text_files,
)
from passerby.sources.tables import read_table
from passerby.storage import Folder
from passerby.streaming.ingest import LandingJob, LineFileJob
from tests.support import assert_same_rows, parse_test_time, line


def test_text_files_with_mixed_line_endings_are_ingested_once(spark, tmp_path, output):
    source = tmp_path / "files"
    source.mkdir()
    a, b, c = (line("s", "10:00:00", device) for device in ('"a', "b\\", "c"))
    (source / "first.txt").write_bytes(f"{a}\r\n{b}\rnoise\n\n{c}".encode())
    LineFileJob(spark, output).catch_up(stream_text_files(spark, str(source)))
    (source / "second.txt").write_text(line("s", "2025-04-02 08:00:00", "c"))
    job = LineFileJob(spark, output).catch_up(stream_text_files(spark, str(source)))

    first_day = [
        ("s", parse_test_time("10:00:00"), device, -60, "2025-04-01", "10")
        for device in ('"a', "b\\", "c")
    ]
    assert_same_rows(
        job.result(),
        [
            *first_day,
            ("s", parse_test_time("2025-04-02 08:00"), "c", -60, "2025-04-02", "08"),
        ],
    )
    assert_same_rows(job.quarantine(), [("noise", "few_fields"), ("", "empty")])
    assert len(list(tmp_path.rglob("visit_date=2025-*"))) == 2


def test_landing_assigns_sequential_line_ids_across_restarts(spark, output):
    def create_round_robin_batch(start, count):
        lines = spark.range(3, numPartitions=3).selectExpr(
            f"explode(sequence(id, {count - 1}, 3)) AS n"
        )
        return lines.selectExpr(
            "localtimestamp() AS received_at", f"STRING({start} + n) AS line"
        )

    LandingJob(spark, output).process(create_round_robin_batch(1, 7), 0)
    restarted_job = LandingJob(spark, output)
    restarted_job.process(create_round_robin_batch(0, 3).limit(0), 0)
    restarted_job.process(create_round_robin_batch(8, 5), 1)
    assert_same_rows(
        restarted_job.result().select("line_id", "line"),
        [(n, str(n)) for n in range(1, 13)],
    )


@pytest.mark.parametrize(("keeps_times", "files"), [(True, 8), (False, 2)])
def test_large_batches_are_split_into_files_and_read_in_order(
    spark, output, monkeypatch, keeps_times, files
):
    session, batches = spark.newSession(), []
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    if not keeps_times:
        monkeypatch.setattr(Folder, "set_modified_at", lambda *_: None)
    lines = session.range(400, numPartitions=4).selectExpr(
        "localtimestamp() AS received_at", "STRING(id) AS line"
    )
    LandingJob(session, output).process(lines, 0)
    restarted_job = LandingJob(session, output)
    restarted_job.process(lines, 0)

    per_file_writer = stream_feed(
        session, restarted_job.feed_path, max_batch_bytes=1
    ).writeStream.trigger(availableNow=True)
    writer = per_file_writer.foreachBatch(
        lambda batch, _: batches.append([row.line_id for row in batch.collect()])
    )
    writer.start(checkpointLocation=restarted_job.path("reader")).awaitTermination()
    assert len(batches) == files and sum(batches, []) == list(range(1, 801))


def test_socket_stream_matches_landing_input_schema(spark):
    stream = stream_socket(spark, "receiver.invalid", 9999)
    assert stream.isStreaming and stream.dtypes == [
        ("received_at", "timestamp_ntz"),
        ("line", "string"),
    ]


@pytest.mark.parametrize(
    ("host", "port"), [("", 9999), ("receiver.invalid", 0), ("receiver.invalid", 65536)]
)
def test_invalid_socket_address_is_rejected(spark, host, port):
    with pytest.raises(ValueError, match="host and port"):
        stream_socket(spark, host, port)


def test_interrupted_replay_delivers_lines_exactly_once_in_arrival_order(
    spark, awkward_dir, output
):
    recorded_feed = read_table(spark, awkward_dir, "feed_lines")
    expected = sorted(recorded_feed.select(*ARRIVAL_ORDER).collect())

    def verify_and_count_delivered():
        arrivals = sorted(
            read_feed(spark, f"{output}/inbox").select(*ARRIVAL_ORDER).collect()
        )
        assert arrivals == expected[: len(arrivals)]
        return len(arrivals)

    next(replay_feed(recorded_feed, output, slices=4))
    counts = [
        verify_and_count_delivered(),
        *[
            verify_and_count_delivered()
            for _ in replay_feed(recorded_feed, output, slices=4)
        ],
    ]
    assert len(set(counts)) == 4 and counts[-1] == len(expected)
