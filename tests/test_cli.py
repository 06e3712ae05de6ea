"""Tests for the CLI, run against the shared test SparkSession."""

from datetime import timedelta

import pytest

from passerby import cli
from passerby.sources.tables import table_path
from tests.support import assert_same_rows, parse_test_time, line, write_tables


@pytest.mark.parametrize(
    "arguments",
    [
        "figures --source feed",
        "figures --source feed --output feed/figures",
        "figures --source feed --output out --jobs week_visits",
        "figures --source feed --output out --jobs dwell dwell",
        "figures --source feed --output out --interval 0",
        "figures --source feed --output out --filter-history",
        "figures --source feed --output out --database",
        "track live-presence --source feed --output out",
        "run site_visits --data tables --gap soon",
    ],
)
def test_invalid_arguments_are_rejected_before_spark_starts(monkeypatch, arguments):
    monkeypatch.delenv("PASSERBY_DB_URL", raising=False)
    monkeypatch.setattr(cli, "build_session", pytest.fail)
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments.split())
    assert exc_info.value.code == 2


def test_duration_accepts_optional_unit_suffix():
    assert [cli.duration(text) for text in ("90", "90s", "1.5m")] == [
        timedelta(seconds=90)
    ] * 3


def test_metrics_resume_from_checkpoint_and_can_be_exported(
    spark, inbox, tmp_path, output
):
    data_dir = write_tables(
        tmp_path / "data", device_history=[("s", "known", None, None)]
    )
    history_path = table_path(data_dir, "device_history")
    export_dir = tmp_path / "export"
    command = f"figures --source {inbox.folder} --output {output} --mode once --history {history_path}"
    for devices in (["known", "first"], ["first", "second"]):
        inbox.add(*[line("s", "10:00:00", device) for device in devices])
        cli.main(f"{command} --jobs new_old".split())

    cli.main(f"show new_old --output {output} --result {export_dir}".split())
    assert_same_rows(spark.read.parquet(str(export_dir)), [("s", "2025-04-01", 2, 1)])
    with pytest.raises(SystemExit):
        cli.main(f"show dwell --output {output}".split())


def test_plan_parameters_are_exposed_as_cli_options(spark, tmp_path, output):
    sightings = [
        ("s", parse_test_time(time), "d", None) for time in ("10:00:00", "10:20:00")
    ]
    data_dir = write_tables(
        tmp_path / "data", sightings=sightings, sensors=[("s", 1, None, None, None)]
    )
    cli.main(f"run site_visits --data {data_dir} --gap 10m --result {output}".split())
    assert_same_rows(spark.read.parquet(output).select("visit_no"), [(1,), (2,)])


def test_tracker_exports_result_after_processing_backlog(
    spark, inbox, tmp_path, output
):
    inbox.add(line("s", "10:00:00", "d"), line("s", "10:20:00", "d"))
    result_dir = str(tmp_path / "stays")
    cli.main(
        f"track stays --source {inbox.folder} --output {output} --mode once --result {result_dir}".split()
    )
    assert_same_rows(
        spark.read.parquet(result_dir).select("sightings", "stay_minutes"), [(2, 20)]
    )
