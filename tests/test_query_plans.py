"""Regression tests for the physical plans that the core operators rely on at scale."""

import re

import pytest

from passerby.keys import SENSOR_DAY, VISITOR
from passerby.operators import arrivals, figures, hot_keys, per_batch, sensor_health
from passerby.sources.tables import read_table, read_tables


@pytest.fixture
def plan_of(capsys):
    def get_executed_plan(df):
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


def get_shuffle_keys(plan: str) -> list[str]:
    """Return the partitioning keys of each shuffle, starting with the one closest to the scan."""
    return re.findall(r"- Exchange hashpartitioning\((.*)\)", plan)[::-1]


@pytest.mark.parametrize(
    "figure", [figures.day_visits, figures.hour_visits, figures.dwell_traffic]
)
def test_metrics_prune_columns_push_down_filters_and_preaggregate_by_device(
    spark, awkward_dir, plan_of, figure
):
    plan = plan_of(figure(read_table(spark, awkward_dir, "sightings")))
    assert (
        "rssi" not in plan
        and "PushedFilters: [IsNotNull(sensor_mac), IsNotNull(device_mac)" in plan
    )
    assert ["device_mac" in keys for keys in get_shuffle_keys(plan)] == [True, False]
    assert plan.count("HashAggregate") == 4 and "Python" not in plan


def test_lines_are_parsed_once_without_python_udfs(spark, awkward_dir, plan_of):
    plan = plan_of(
        per_batch.compute_batch_visits(
            read_table(spark, awkward_dir, "feed_lines"), SENSOR_DAY
        )
    )
    assert (
        sum("split(" in node for node in plan.splitlines()) == 1
        and "Python" not in plan
    )


def test_feed_without_hot_keys_is_scanned_and_shuffled_once(
    spark, awkward_dir, plan_of
):
    feed, history = read_tables(spark, awkward_dir, "feed_lines", "device_history")
    for df in (
        arrivals.running_dwell(feed),
        arrivals.flag_new_sightings(feed, history),
    ):
        plan = plan_of(df)
        assert (
            plan.count("FileScan parquet [line_id") == len(get_shuffle_keys(plan)) == 1
        )


def test_feed_with_hot_keys_is_scanned_once_for_sampling_and_once_for_processing(
    spark, awkward_dir, monkeypatch
):
    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(hot_keys, "MIN_HOT_LINES", 1)
    monkeypatch.setattr(hot_keys, "SAMPLED_FRACTION", 0.5)
    feed = read_table(spark, awkward_dir, "feed_lines")
    rows_read = spark.sparkContext.accumulator(0)
    assert hot_keys.HotKeys.find(feed, VISITOR).hashes
    per_batch.compute_batch_dwell(feed.mapInArrow(count_rows, feed.schema)).collect()
    assert rows_read.value == 2 * feed.count()


def test_salted_aggregation_scans_once_and_reuses_exchange(spark, awkward_dir, plan_of):
    plan = plan_of(
        sensor_health.find_heavy_hitter_devices(
            read_table(spark, awkward_dir, "sightings")
        )
    )
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
