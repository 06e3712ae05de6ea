"""Tests that streaming results are unaffected by micro-batch boundaries, batch redelivery and table compaction."""

import inspect
from collections import Counter
from concurrent.futures import wait
from pathlib import Path

import pytest

from passerby.plans.catalog import PLANS
from passerby.plans.definitions import list_sql_plans, load_plan_sql
from passerby.sources.tables import table_path
from passerby.streaming.job import FeedJob
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Inbox,
    assert_same_rows,
    delete_last_commit,
    run_sql,
    side_by_side,
    write_tables,
)

# The first two batches are compacted during the third, so the fourth looks up its keys in compacted data.
BATCHES = 4
STREAM_PLANS = [
    plan
    for plan in list_sql_plans()
    if "batches" in inspect.signature(PLANS[plan]).parameters
]


@pytest.fixture(scope="module")
def interrupted(request, spark, awkward_dir):
    """Replay each plan with its second batch written but not committed, and return the completed futures."""
    original_catch_up = FeedJob.catch_up
    call_counts = Counter()

    def crash_after_second_batch(job, feed_df):
        original_catch_up(job, feed_df)
        call_counts[job.output_dir] += 1
        if call_counts[job.output_dir] == 2:
            delete_last_commit(job)
        return job

    def run_plan(plan):
        return PLANS[plan](spark.newSession(), awkward_dir, batches=BATCHES).collect()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(FeedJob, "catch_up", crash_after_second_batch)
        patch.setattr(FeedJob, "folders_per_merge", 2)
        with side_by_side(request, run_plan) as futures:
            wait(futures.values())
    assert set(call_counts.values()) == {BATCHES}
    return futures


@pytest.mark.parametrize(
    "plan", [plan for plan in STREAM_PLANS if plan != "dwell_traffic_stream"]
)
def test_interrupted_replay_matches_reference_sql(interrupted, awkward_dir, plan):
    assert_same_rows(
        interrupted[plan].result(), run_sql(awkward_dir, load_plan_sql(plan))
    )


@pytest.mark.parametrize("plan", ["dwell_traffic_stream"])
def test_multi_batch_peak_mean_is_at_least_single_batch_value(
    interrupted, awkward_dir, plan
):
    multi_batch_peaks = {row[:-1]: row[-1] for row in interrupted[plan].result()}
    single_batch_peaks = {
        row[:-1]: row[-1] for row in run_sql(awkward_dir, load_plan_sql(plan))
    }
    assert multi_batch_peaks.keys() == single_batch_peaks.keys()
    assert all(
        peak >= single_batch_peaks[key] for key, peak in multi_batch_peaks.items()
    )


@pytest.mark.parametrize("plan", ["history_insert_stream", "stay_sessions_stream"])
def test_large_out_of_order_feed_is_processed_in_multiple_batches(
    spark, tmp_path, output, monkeypatch, plan
):
    tables = generate_edge_case_tables()
    data_dir = write_tables(tmp_path / "data", **tables)
    expected = run_sql(data_dir, load_plan_sql(plan))
    feed_path = Path(table_path(data_dir, "feed_lines"))
    feed_path.unlink()
    inbox = Inbox(spark, feed_path)
    for start in range(3):
        inbox.add_rows(tables["feed_lines"][start::3])

    max_file_bytes = max(file.stat().st_size for file in feed_path.iterdir())
    monkeypatch.setattr(
        "passerby.streaming.job.backlog_batch_bytes", lambda _spark: max_file_bytes
    )
    assert_same_rows(PLANS[plan](spark, data_dir, output), expected)
    assert len(list(Path(output).glob("progress/main/commits/[0-9]*"))) == 3
