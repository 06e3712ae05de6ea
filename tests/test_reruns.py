"""Rerunning a plan on the full input, reusing the output directory of a partial run, matches a fresh run."""

import inspect
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from passerby.plans.catalog import PLANS
from passerby.plans.definitions import list_sql_plans, load_plan_sql
from passerby.plans.privacy import SECRET_CONFIG_KEY, TRIAL_SECRET
from passerby.sources.tables import read_table, table_path
from tests.awkward import generate_edge_case_tables
from tests.support import (
    Inbox,
    create_arrow_table,
    assert_same_rows,
    line,
    run_sql,
    side_by_side,
    write_tables,
)

PLANS_WITH_OUTPUT = [
    name
    for name, plan in PLANS.items()
    if "output_dir" in inspect.signature(plan).parameters
]
# Cut off partway through a day so that the first run sees an incomplete daily load.
FIRST_RUN_AT = datetime(2025, 3, 10, 0, 30)
# The restart must occur before the first run ends, but after some edge-case feed lines have arrived.
PLAN_OPTIONS = {"history_reload_stream": {"restart_on": date(2025, 3, 10)}}
# These columns depend on how the input was batched, so they are expected to differ.
BATCH_DEPENDENT_COLUMNS = {
    "dwell_traffic_stream": {"peak_avg_duration_minute"},
    "max_merge_changes": {"previous_total", "previous_unique", "action"},
}


def get_incremental_tables(plan: str) -> list[str]:
    """Return the tables, other than the feed, that grow between runs.

    Streaming plans have none, because they detect new records using the history and archive as of processing time.
    """
    is_stream = PLANS[plan].__module__.rpartition(".")[2].startswith("live_")
    return [] if is_stream else ["sightings", "device_history"]


def create_data_dir_with_inbox(spark, directory: Path, **tables) -> tuple[str, Inbox]:
    data_dir = write_tables(directory, **tables)
    Path(table_path(data_dir, "feed_lines")).unlink()
    return data_dir, Inbox(spark, Path(table_path(data_dir, "feed_lines")))


@pytest.fixture(scope="module")
def rerun(request, spark, awkward_dir, tmp_path_factory):
    """Yield a future per plan that resolves to its actual and expected rows after the second run."""
    root = tmp_path_factory.mktemp("reruns")
    tables = generate_edge_case_tables()

    def run_plan_twice(plan):
        session = spark.newSession()
        output_dir = str(root / f"{plan}-output")
        options = PLAN_OPTIONS.get(plan, {})
        session.conf.set(SECRET_CONFIG_KEY, TRIAL_SECRET)
        partial_tables = {
            name: tables[name][::2] for name in get_incremental_tables(plan)
        }
        data_dir, inbox = create_data_dir_with_inbox(
            session, root / plan, **tables | partial_tables
        )
        inbox.add_rows(row for row in tables["feed_lines"] if row[1] < FIRST_RUN_AT)
        PLANS[plan](session, data_dir, output_dir, **options)

        inbox.add_rows(row for row in tables["feed_lines"] if row[1] >= FIRST_RUN_AT)
        for name in partial_tables:
            pq.write_table(
                create_arrow_table(name, tables[name]), table_path(data_dir, name)
            )
        actual = PLANS[plan](session, data_dir, output_dir, **options).collect()
        if plan not in list_sql_plans():
            return actual, PLANS[plan](session, data_dir).collect()
        return actual, run_sql(
            awkward_dir, load_plan_sql(plan).replace("2025-04-05", "2025-03-10")
        )

    with side_by_side(request, run_plan_twice) as futures:
        yield futures


@pytest.mark.parametrize("plan", PLANS_WITH_OUTPUT)
def test_incremental_rerun_matches_fresh_run(rerun, plan):
    actual, expected = rerun[plan].result()
    column_indices = [
        i
        for i, name in enumerate(actual[0].__fields__)
        if name not in BATCH_DEPENDENT_COLUMNS.get(plan, ())
    ]
    assert_same_rows(
        *(
            [[row[i] for i in column_indices] for row in rows]
            for rows in (actual, expected)
        )
    )


def test_rerun_reads_new_files_when_feed_exceeds_batch_limit(
    spark, tmp_path, output, monkeypatch
):
    data_dir, inbox = create_data_dir_with_inbox(spark, tmp_path / "data")
    inbox.add(line("s", "10:00:00", "a"), line("s", "10:00:00", "b"))
    max_batch_bytes = next(inbox.folder.iterdir()).stat().st_size - 1
    monkeypatch.setattr(
        "passerby.streaming.job.backlog_batch_bytes", lambda _spark: max_batch_bytes
    )
    PLANS["history_insert_stream"](spark, data_dir, output)
    inbox.add(line("s", "10:00:00", "c"))
    assert_same_rows(
        PLANS["history_insert_stream"](spark, data_dir, output).select("device_mac"),
        ["a", "b", "c"],
    )


def test_quarantine_recovery_emits_each_recovered_line_once(spark, tmp_path, output):
    data_dir, inbox = create_data_dir_with_inbox(spark, tmp_path / "data")
    first = line("s", "10:00:00", "a")
    second = line("s", "11:00:00", "b")
    for lines in (
        [first.replace("\t", ","), "made-up, noise", first],
        [second.replace("\t", " ")],
        [],
    ):
        inbox.add(*lines)
        PLANS["quarantine_recovery"](spark, data_dir, output)
    assert_same_rows(
        read_table(spark, output, "feed_lines").select("line_id", "line"),
        [(1, first), (4, second)],
    )
    assert_same_rows(
        spark.read.parquet(table_path(output, "unrecovered")).select("line"),
        [("made-up, noise",)],
    )
