"""Tests for the four traffic metrics and their backfills, using hand-computed expected results."""

from passerby.operators import figures
from passerby.operators.visitors import DwellThresholds
from passerby.plans.backfill import day_visits_backfill
from passerby.plans.definitions import load_plan_sql
from passerby.plans.feed import archive_feed
from passerby.sources.tables import read_table
from passerby.streaming.ingest import LandingJob
from tests.support import (
    assert_same_rows,
    parse_test_time,
    create_df,
    run_sql,
    write_tables,
)

DAY, NEXT_DAY = "2025-04-01", "2025-04-02"


def create_sightings(spark, *rows):
    return create_df(
        spark,
        "sightings",
        [(sensor, parse_test_time(time), device, -60) for sensor, time, device in rows],
    )


def test_dwell_thresholds_use_whole_minutes(spark):
    end_times = ["10:00:59", "10:01:00", "10:09:59", "10:10:00"]
    sightings = create_sightings(
        spark, *[(end, time, "d") for end in end_times for time in ("10:00:00", end)]
    )
    expected = [(0, 0, 0), (1, 0, 1), (1, 0, 9), (1, 1, 10)]
    assert_same_rows(
        figures.dwell_traffic(sightings),
        [(end, DAY, *row) for end, row in zip(end_times, expected)],
    )


def test_dwell_thresholds_are_configurable(spark):
    intervals = {"a": ("10:00", "10:02"), "b": ("10:00", "10:05")}
    sightings = create_sightings(
        spark,
        *[("s", time, device) for device in intervals for time in intervals[device]],
    )
    assert_same_rows(figures.dwell_traffic(sightings), [("s", DAY, 2, 0, 3)])
    assert_same_rows(
        figures.dwell_traffic(sightings, DwellThresholds(3, 5)), [("s", DAY, 1, 1, 5)]
    )


def test_dwell_does_not_cross_midnight(spark):
    sightings = create_sightings(
        spark, ("s", "23:59:00", "d"), ("s", f"{NEXT_DAY} 00:05:00", "d")
    )
    assert_same_rows(
        figures.dwell_traffic(sightings),
        [("s", DAY, 0, 0, 0), ("s", NEXT_DAY, 0, 0, 0)],
    )


def test_duplicates_count_as_sightings_but_not_as_distinct_devices(spark):
    sightings = create_sightings(
        spark, *[("s", "09:59", "d")] * 2, ("s", "10:00", "d"), ("s", "10:00", "D")
    )
    assert_same_rows(figures.day_visits(sightings), [("s", DAY, 4, 2)])
    assert_same_rows(
        figures.hour_visits(sightings), [("s", DAY, "09", 2, 1), ("s", DAY, "10", 2, 2)]
    )


def test_device_is_new_only_on_first_seen_date_per_sensor(spark):
    sightings = create_sightings(
        spark,
        *[(sensor, "10:00", "d") for sensor in "abc"],
        ("a", f"{NEXT_DAY} 10:00", "d"),
    )
    history = create_df(
        spark,
        "device_history",
        [("b", "d", "2025-03-31", None), ("c", "d", DAY, "10:00:00")],
    )
    assert_same_rows(
        figures.new_old_devices(sightings, history),
        [("a", DAY, 1, 0), ("a", NEXT_DAY, 0, 1), ("b", DAY, 0, 1), ("c", DAY, 1, 0)],
    )


def test_backfill_overwrites_only_dates_in_input(spark, tmp_path):
    first_dir = write_tables(
        tmp_path / "a",
        sightings=[("s", parse_test_time(day), "d", None) for day in (DAY, NEXT_DAY)],
    )
    second_dir = write_tables(
        tmp_path / "b", sightings=[("t", parse_test_time(NEXT_DAY), "d", None)] * 2
    )
    day_visits_backfill(spark, first_dir, str(tmp_path / "out"))
    backfilled = day_visits_backfill(spark, second_dir, str(tmp_path / "out"))
    assert_same_rows(backfilled, [("s", DAY, 1, 1), ("t", NEXT_DAY, 2, 1)])


def test_backfill_from_archived_feed_matches_live_metrics(
    spark, awkward_dir, tmp_path, output
):
    landing_dir = str(tmp_path / "landing")
    LandingJob(spark, landing_dir).process(
        read_table(spark, awkward_dir, "feed_lines"), 0
    )
    for _ in range(2):
        archive_feed(spark, landing_dir, output)
    live_metrics = [
        row[:4] for row in run_sql(awkward_dir, load_plan_sql("all_figures_app"))
    ]
    assert_same_rows(day_visits_backfill(spark, output), live_metrics)
