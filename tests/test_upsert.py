"""Tests for batch upserts into the Parquet-backed ``UpsertTable``."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from passerby.sinks.upsert import Layout, UpsertTable, latest
from tests.support import assert_same_rows, create_df

LAYOUT = Layout(
    "counts",
    "visit_date STRING, added BIGINT, peak BIGINT, newest BIGINT",
    merge={"added": F.sum, "peak": F.max, "newest": latest},
    period="visit_date",
)


@pytest.fixture
def table(spark, tmp_path):
    return UpsertTable(spark, str(tmp_path), LAYOUT, folders_per_merge=2)


def rows(spark, **values_by_day):
    return create_df(
        spark,
        LAYOUT.schema,
        [(day, value, value, value) for day, value in values_by_day.items()],
    )


def list_partition_dirs(root: Path) -> set[str]:
    return {path.name for path in (root / LAYOUT.name).iterdir()}


def test_new_table_is_empty_with_expected_columns(table):
    assert table.read().columns == ["visit_date", "added", "peak", "newest"]
    assert table.read().isEmpty()


def test_upsert_applies_column_merge_rules_and_is_idempotent(spark, table):
    table.seed(rows(spark, monday=5, sunday=1))
    assert table.upsert(rows(spark, monday=3, friday=2), 0)
    table.seed(rows(spark, monday=100))
    assert not table.upsert(rows(spark, monday=3, friday=2), 0)
    assert_same_rows(
        table.read(), [("monday", 8, 5, 3), ("sunday", 1, 1, 1), ("friday", 2, 2, 2)]
    )
    assert_same_rows(table.read(before=0), rows(spark, monday=5, sunday=1))


def test_rejects_stale_batch_id_after_checkpoint_loss(spark, table):
    table.upsert(rows(spark, monday=1), 7)
    with pytest.raises(ValueError, match="already holds batch 7"):
        table.upsert(rows(spark, monday=1), 0)


def test_uncommitted_write_is_ignored_and_can_be_retried(spark, table, tmp_path):
    with pytest.raises(PySparkException, match="disk full"):
        table.upsert(
            rows(spark, monday=1).withColumn("peak", raise_error("disk full")), 0
        )
    table.upsert(rows(spark, monday=1), 0)
    next(tmp_path.rglob("_SUCCESS")).unlink()

    reopened = UpsertTable(spark, str(tmp_path), LAYOUT)
    assert reopened.read().isEmpty()
    assert reopened.upsert(rows(spark, monday=1), 0)
    assert_same_rows(reopened.read(), rows(spark, monday=1))


def test_compaction_preserves_rows_and_enables_partition_pruning(
    spark, table, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr("passerby.sinks.upsert._written_here", set())
        UpsertTable(spark, str(tmp_path), LAYOUT).upsert(rows(spark, sunday=1), 0)
    previous_run_dirs = list_partition_dirs(tmp_path)
    for batch_id in range(1, 11):
        table.upsert(rows(spark, monday=20 - batch_id), batch_id)

    assert_same_rows(table.read(), [("monday", 145, 19, 10), ("sunday", 1, 1, 1)])
    assert (
        previous_run_dirs < list_partition_dirs(tmp_path)
        and len(list_partition_dirs(tmp_path)) <= 6
    )
    matched_df = table.lookup(create_df(spark, "visit_date STRING", [("monday",)]))
    assert_same_rows(matched_df, [("monday", 145, 19, 10)])
    assert not any("sunday" in path for path in matched_df.inputFiles())


def test_amendment_survives_replay_and_applies_before_next_batch(spark, table):
    table.upsert(rows(spark, monday=5), 0)
    table.amend(rows(spark, monday=3))
    assert not table.upsert(rows(spark, monday=5), 0)
    assert_same_rows(table.written_in(0), rows(spark, monday=5))
    table.upsert(rows(spark, monday=1), 1)
    assert_same_rows(table.read(before=1), [("monday", 8, 5, 3)])
    assert_same_rows(table.read(), [("monday", 9, 5, 1)])


def test_seed_files_of_unpartitioned_table_are_never_rewritten(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), replace(LAYOUT, period=None), folders_per_merge=2
    )
    table.seed(rows(spark, monday=1))
    seed_files = set(table.read().inputFiles())
    for batch_id in range(5):
        table.upsert(rows(spark, monday=1), batch_id)
    assert seed_files < set(table.read().inputFiles())
    assert_same_rows(table.read(), [("monday", 6, 1, 1)])
