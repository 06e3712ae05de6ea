"""Tests for how streaming jobs and their maintenance tasks partition and shuffle large inputs."""

import re
from collections import defaultdict
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from passerby.streaming.ingest import DeduplicateLinesJob
from passerby.streaming.visitors import CounterSessionsJob
from tests.support import assert_same_rows, parse_test_time, line

DAY = "2025-04-01"


def get_shuffle_keys(df: DataFrame) -> list[str]:
    """Return the partitioning of each shuffle in the physical plan of ``df``, excluding cached subplans."""
    stack = [df._jdf.queryExecution().executedPlan()]
    shuffle_keys = []
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        if node.nodeName() == "Exchange":
            shuffle_keys.append(
                re.sub(r"#\d+L?", "", node.outputPartitioning().toString())
            )
        stack += map(node.children().apply, range(node.children().size()))
    return shuffle_keys


@pytest.fixture
def written(spark, output, monkeypatch) -> dict[str, list[str]]:
    """Capture the shuffle keys of Parquet writes to the output directory, grouped by table."""

    def parquet_spy(writer, path, **options):
        if path.startswith(output):
            shuffles_by_table[
                Path(path).relative_to(output).parts[0]
            ] += get_shuffle_keys(writer._df)
        original_parquet(writer, path, **options)

    writer_type = type(spark.range(0).write)
    shuffles_by_table = defaultdict(list)
    original_parquet = writer_type.parquet
    monkeypatch.setattr(writer_type, "parquet", parquet_spy)
    return shuffles_by_table


def test_single_large_feed_file_is_split_across_partitions(spark, inbox, output):
    sighting = line("s", "10:00:00", "d")
    inbox.add_rows(
        (line_id, parse_test_time("10:00:00"), sighting) for line_id in range(80_000)
    )
    job = CounterSessionsJob(spark, output).run_recorded(str(inbox.folder))
    files = Path(job.path("replay/inbox")).rglob("*.parquet")
    assert [pq.read_metadata(file).num_rows for file in files] == [20_000] * 4
    assert_same_rows(job.result().select("life_no", "sightings"), [(1, 80_000)] * 2)


def test_deduplication_keeps_first_occurrence_and_shuffles_once_by_line(
    spark, inbox, output, written
):
    inbox.add(*[line("s", "10:00:00", device) for device in "aab"])
    job = DeduplicateLinesJob(spark, output).run_recorded(str(inbox.folder))
    assert_same_rows(job.result().select("line_id", "device_mac"), [(1, "a"), (3, "b")])
    assert written["distinct_lines"] == ["hashpartitioning(seen_at, line, 4)"]
