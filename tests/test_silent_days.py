"""Tests for imputing device counts on days when a sensor reported no data."""

from datetime import date

import numpy as np

from passerby.plans.models import silent_day_estimates
from passerby.sources.tables import table_path
from tests.awkward import generate_edge_case_tables
from tests.support import assert_same_rows, run_sql, write_tables

DAILY_DEVICES_SQL = """
    WITH $heard
    SELECT sensor_mac, seen_date, nullif(count(DISTINCT device_mac), 0) AS devices,
           devices IS NOT NULL AND (day(seen_date) + greatest(unicode(right(sensor_mac, 1)), 0)) % 7 = 0
    FROM (SELECT DISTINCT sensor_mac, DATE '2025-03-03' + CAST(unnest(range(28)) AS INT) AS seen_date FROM heard)
    LEFT JOIN heard USING (sensor_mac, seen_date)
    GROUP BY sensor_mac, seen_date
"""


def test_estimates_outperform_sensor_mean_and_fill_missing_days(
    spark, large_dir, output
):
    estimates_pdf = silent_day_estimates(spark, large_dir, output).toPandas()
    baseline = (
        estimates_pdf.devices.where(~estimates_pdf.held_out)
        .groupby(estimates_pdf.sensor_mac)
        .transform("mean")
        .fillna(0)
    )
    errors = [
        np.abs(pred - estimates_pdf.devices)[estimates_pdf.held_out].mean()
        for pred in (estimates_pdf.estimated_devices, baseline)
    ]
    assert errors[0] < 0.55 * errors[1]

    daily_pdf = spark.read.parquet(table_path(output, "daily_devices")).toPandas()
    assert (daily_pdf.devices.count(), daily_pdf.is_estimated.sum()) == (
        len(estimates_pdf),
        estimates_pdf.devices.isna().sum(),
    )


def test_held_out_counts_do_not_leak_into_estimates(spark, awkward_dir, tmp_path):
    rows = silent_day_estimates(spark, awkward_dir).collect()
    assert_same_rows([row[:4] for row in rows], run_sql(awkward_dir, DAILY_DEVICES_SQL))
    assert all(0 <= row.estimated_devices < np.inf for row in rows)

    tables = generate_edge_case_tables()
    held_out_keys = {row[:2] for row in rows if row.held_out}
    held_out_sightings = [
        row
        for row in tables["sightings"]
        if (row[0], row[1].date() if row[1] else date.min) in held_out_keys
    ]
    tables["sightings"] += [
        (sensor, time, f"extra {n}", None)
        for n, (sensor, time, *_) in enumerate(held_out_sightings)
    ]
    recomputed_df = silent_day_estimates(spark, write_tables(tmp_path, **tables)).drop(
        "devices", "held_out"
    )
    assert held_out_sightings
    assert_same_rows(recomputed_df, [(*row[:2], row.estimated_devices) for row in rows])
