"""Tests that sketch estimates and position fits match brute-force results within their error bounds."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import numpy as np
import pytest

from passerby.operators import overlap, sketches
from passerby.plans.live_tracking import approx_day_visits_stream
from passerby.plans.movement import device_position_fit
from passerby.plans.sensors import redundant_sensors
from passerby.plans.traffic import approx_dwell_quantiles, approx_reach
from tests.support import create_df, run_sql

EXACT_DAY_VISITS_SQL = """
    WITH $usable_lines
    SELECT sensor_mac, visit_date, count(*), count(DISTINCT device_mac) FROM usable_lines GROUP BY ALL
"""
EXACT_REACH_SQL = """
    WITH $at_sites
    SELECT ['site_week', 'site', 'week', 'all'][grouping(site_id, monday) + 1], site_id, monday,
           count(*), count(DISTINCT device_mac)
    FROM (SELECT *, CAST(date_trunc('week', seen_at) AS DATE) AS monday FROM at_sites)
    GROUP BY CUBE (site_id, monday)
"""
SORTED_DWELLS_SQL = """
    WITH $at_sites
    SELECT site_id, list_sort(list(date_sub('second', first_seen, last_seen)))
    FROM site_dwells WHERE dwell >= 1 GROUP BY ROLLUP (site_id)
"""
AUDIENCES_SQL = (
    "WITH $heard SELECT sensor_mac, list(DISTINCT device_mac) FROM heard GROUP BY ALL"
)
SENSOR_RANGES_SQL = """
    WITH $at_sites,
    ranges AS (
        SELECT site_id, device_mac, time_bucket(INTERVAL 30 SECOND, seen_at) AS slot, sensor_mac, x_m, y_m,
               pow(10, (-40 - max(rssi)) / 30) AS range_m
        FROM at_sites WHERE rssi BETWEEN -120 AND -1 AND isfinite(x_m) AND isfinite(y_m) GROUP BY ALL
    )
    SELECT site_id, device_mac, slot, list([x_m, y_m, range_m]) FROM ranges GROUP BY ALL HAVING count(*) >= 3
"""


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(estimated, exact):
    """Assert that sighting counts (second-to-last column) are equal and device counts (last column) are close."""
    estimated_counts, exact_counts = (
        {tuple(row[:-1]): row[-1] for row in rows} for rows in (estimated, exact)
    )
    assert (
        len(estimated) == len(exact) and estimated_counts.keys() == exact_counts.keys()
    )
    assert all(
        abs(estimated_counts[key] - n_devices) <= max(2, 0.05 * n_devices)
        for key, n_devices in exact_counts.items()
    )


def create_sensor_sightings(spark, **devices_by_sensor):
    """Create sightings for each sensor's range of device IDs, spread over two weeks."""
    ranges = [
        (sensor, devices.start, devices.stop - 1)
        for sensor, devices in devices_by_sensor.items()
    ]
    return (
        create_df(spark, "sensor_mac STRING, low INT, high INT", ranges)
        .selectExpr("sensor_mac", "explode(sequence(low, high)) AS n")
        .selectExpr(
            "sensor_mac",
            "TIMESTAMP_NTZ '2025-03-03 10:00:00' + pmod(hash(sensor_mac, n), 14) * INTERVAL 1 DAY AS seen_at",
            "STRING(n) AS device_mac",
        )
    )


def test_daily_sketches_deduplicate_devices_across_batches(spark, data_dir):
    estimated = approx_day_visits_stream(spark, data_dir, batches=3).collect()
    assert_close_counts(estimated, run_sql(data_dir, EXACT_DAY_VISITS_SQL))
    assert all(1 <= row.approx_devices <= row.total_sightings for row in estimated)


def test_reach_is_within_tolerance_at_every_grouping_level(spark, data_dir):
    assert_close_counts(
        approx_reach(spark, data_dir).collect(), run_sql(data_dir, EXACT_REACH_SQL)
    )


def test_reach_sketch_size_is_bounded_at_high_cardinality(spark):
    sensors_df = create_df(
        spark, "sensors", [("a", 1, None, None, None), ("b", 2, None, None, None)]
    )
    sightings_df = create_sensor_sightings(
        spark, a=range(300_000), b=range(200_000, 400_000)
    )
    sketches_df = sketches.build_reach_sketches(sightings_df, sensors_df)
    assert sketches_df.selectExpr("max(length(devices))").first()[0] < 66_000
    grand_total = sketches.reach(sketches_df).filter("level = 'all'").first()
    assert (grand_total.total_sightings, grand_total.approx_devices) == (
        500_000,
        pytest.approx(400_000, rel=0.05),
    )


def test_dwell_quantiles_are_within_rank_error_bound(spark, data_dir):
    exact = dict(run_sql(data_dir, SORTED_DWELLS_SQL))
    estimated = approx_dwell_quantiles(spark, data_dir).collect()
    assert {row.site_id: row.dwell_count for row in estimated} == {
        site: len(exact[site]) for site in exact
    }
    for row in estimated:
        dwells = exact[row.site_id]
        for name, quantile in sketches.DWELL_QUANTILES.items():
            lower_rank, upper_rank = (
                bisect_fn(dwells, row[name]) / len(dwells)
                for bisect_fn in (bisect_left, bisect_right)
            )
            assert (
                lower_rank < upper_rank
                and lower_rank - 0.005 <= quantile <= upper_rank + 0.005
            )


def test_redundant_sensors_approximate_exact_jaccard_similarity(spark, data_dir):
    device_sets = {
        sensor: set(devices)
        for sensor, devices in run_sql(data_dir, AUDIENCES_SQL)
        if len(devices) >= 20
    }
    exact = {
        (a, b): len(device_sets[a] & device_sets[b])
        / len(device_sets[a] | device_sets[b])
        for a, b in combinations(sorted(device_sets), 2)
    }
    estimated = {
        (a, b): similarity
        for a, b, similarity in redundant_sensors(spark, data_dir).collect()
    }
    assert (
        estimated and {pair for pair in exact if exact[pair] >= 0.5} <= estimated.keys()
    )
    assert estimated == pytest.approx(
        {pair: exact[pair] for pair in estimated}, abs=0.1
    )


def test_similarity_is_accurate_when_cardinality_far_exceeds_sketch_size(spark):
    sightings_df = create_sensor_sightings(
        spark, a=range(30_000), b=range(10_000, 40_000), c=range(28_000, 58_000)
    )
    assert overlap.find_redundant_sensors(sightings_df).collect() == [
        ("a", "b", pytest.approx(0.5, abs=0.05))
    ]


def test_position_fit_error_is_comparable_to_grid_search(spark, data_dir):
    measurements = {
        row[:3]: np.array(row[3]).T for row in run_sql(data_dir, SENSOR_RANGES_SQL)
    }
    fits = device_position_fit(spark, data_dir).collect()
    assert fits and sorted(fit[:3] for fit in fits) == sorted(measurements)

    axis = np.linspace(-1, 1, 101)
    n_within_tolerance = 0
    grid = (axis + 1j * axis[:, None]).ravel()
    for fit in fits:
        x, y, ranges = measurements[fit[:3]]
        sensors = x + 1j * y
        extent = (np.abs(sensors - sensors.mean()) + ranges).max()
        points = np.concatenate(
            [[fit.x_m + 1j * fit.y_m, sensors.mean()], sensors.mean() + extent * grid]
        )
        squared_errors = ((np.abs(points[:, None] - sensors) - ranges) ** 2).sum(axis=1)
        assert (fit.sensor_count, fit.misfit) == (
            len(sensors),
            pytest.approx(squared_errors[0], abs=1e-9),
        )
        assert fit.misfit <= squared_errors[1] + 1e-9
        n_within_tolerance += fit.misfit <= 1.05 * squared_errors.min() + 0.1
    assert n_within_tolerance >= 0.97 * len(fits)
