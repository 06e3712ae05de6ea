"""Tests for storing intermediate tables in the cluster's shared checkpoint directory."""

from types import SimpleNamespace

import pytest

from passerby.session import default_settings
from passerby.storage import (
    IterationCheckpointer,
    materialize,
    scratch_path,
    temporary_tables,
)


@pytest.fixture
def configured(spark, tmp_path):
    """Return a session that uses ``tmp_path`` as its shared checkpoint directory."""
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    return session


def test_materialize_uses_configured_checkpoint_dir(configured, tmp_path):
    materialized_df = materialize(configured.range(5), "numbers")
    assert materialized_df.count() == 5 and all(
        str(tmp_path) in path for path in materialized_df.inputFiles()
    )


def test_checkpointer_retains_only_latest_checkpoint(configured, tmp_path):
    (tmp_path / "unrelated").mkdir()
    checkpointer = IterationCheckpointer("loop")
    df = configured.range(1)
    for _ in range(3):
        df = checkpointer.advance(df.selectExpr("id + 1 AS id"))
    assert df.first().id == 3
    assert sorted(path.name.split("-")[0] for path in tmp_path.iterdir()) == [
        "loop",
        "unrelated",
    ]


def test_temporary_tables_cleans_up_only_tables_in_its_scope(configured, tmp_path):
    result_checkpointer = IterationCheckpointer("result")
    with temporary_tables(configured):
        df = result_checkpointer.advance(
            IterationCheckpointer("loop").advance(
                materialize(configured.range(5), "numbers")
            )
        )
    assert df.count() == 5 and [
        path.name.split("-")[0] for path in tmp_path.iterdir()
    ] == ["result"]


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_default_settings_preserve_explicit_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.noDataMicroBatches.enabled"
    original_value = spark.conf.get(configured_key)
    with default_settings(spark, {configured_key: "999", unset_key: "false"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "false",
        )
    assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
        original_value,
        "true",
    )
