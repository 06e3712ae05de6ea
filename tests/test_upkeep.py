"""Tests for the output tables and idempotency of the maintenance and privacy plans."""

import hashlib
import shutil
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from passerby.keys import SENSOR_DEVICE
from passerby.operators import history
from passerby.operators.profiles import DeviceProfileTable
from passerby.plans import privacy, upkeep
from passerby.plans.definitions import load_plan_sql
from passerby.sources.tables import read_table, read_tables, table_path
from tests.support import assert_same_rows, parse_test_time, run_sql, write_tables

# Dummy value for tests only.
SECRET = "invented-secret"


def total(df, column):
    return df.agg(F.sum(column)).first()[0]


def test_history_repair_deduplicates_pairs_and_is_idempotent(
    spark, awkward_dir, output
):
    inserted_df = upkeep.history_repair(spark, awkward_dir, output).where(
        "action = 'inserted'"
    )
    original_df, sightings_df = read_tables(
        spark, awkward_dir, "device_history", "sightings"
    )
    repaired_df = read_table(spark, output, "device_history")
    assert_same_rows(
        repaired_df.select(*SENSOR_DEVICE),
        original_df.select(*SENSOR_DEVICE)
        .union(inserted_df.select(*SENSOR_DEVICE))
        .distinct(),
    )
    assert history.find_repairs(repaired_df, sightings_df).isEmpty()


def test_history_expiry_leaves_retained_rows_unchanged(spark, awkward_dir, output):
    summary_df = upkeep.history_expiry(spark, awkward_dir, output)
    retained_rows = read_table(spark, output, "device_history").collect()
    assert set(retained_rows) < set(
        read_table(spark, awkward_dir, "device_history").collect()
    )
    assert len(retained_rows) == total(summary_df, "kept_pairs")


def test_address_cleanup_row_counts_reconcile(spark, awkward_dir, output):
    cleaned_df = upkeep.history_address_cleanup(spark, awkward_dir, output)
    quarantined_count = spark.read.parquet(table_path(output, "quarantine")).count()
    input_count = read_table(spark, awkward_dir, "device_history").count()
    assert 0 < quarantined_count == input_count - total(cleaned_df, "spellings")


def test_max_merge_is_idempotent(spark, awkward_dir, output):
    audit_columns = ("previous_total", "previous_unique", "action")
    merged_rows = (
        upkeep.max_merge_changes(spark, awkward_dir, output)
        .drop(*audit_columns)
        .collect()
    )
    rerun_df = upkeep.max_merge_changes(spark, awkward_dir, output)
    assert_same_rows(rerun_df.drop(*audit_columns), merged_rows)
    assert_same_rows(rerun_df.select("action").distinct(), [("kept",), ("untouched",)])


def test_profile_loads_are_applied_once_even_if_marker_is_lost(
    spark, awkward_dir, output
):
    sightings_df, feed_df = read_tables(spark, awkward_dir, "sightings", "feed_lines")
    profiles = DeviceProfileTable(spark, output)
    profiles.start_from(sightings_df)
    initial_load_dates = profiles.merge_feed(
        feed_df.where("DATE(received_at) <= '2025-03-09'")
    )
    assert initial_load_dates == [date(2025, 3, 8), date(2025, 3, 9)]

    next(Path(output).glob("applied_loads/2025-03-09*")).rmdir()
    result_df = upkeep.device_profiles_incremental(spark, awkward_dir, output)
    assert_same_rows(
        result_df, run_sql(awkward_dir, load_plan_sql("device_profiles_incremental"))
    )
    assert DeviceProfileTable(spark, output).merge_feed(feed_df) == []


def test_erasure_matches_receipt_counts_and_is_idempotent(spark, awkward_dir, output):
    receipt_pdf = (
        privacy.opt_out_erasure(spark, awkward_dir, output)
        .toPandas()
        .set_index("device_key")
    )
    for table, deleted_count in zip(
        ("sightings", "device_history", "feed_lines"), receipt_pdf.sum()
    ):
        original_df, cleaned_df = (
            read_table(spark, directory, table) for directory in (awkward_dir, output)
        )
        assert 0 < deleted_count == original_df.count() - cleaned_df.count()
        assert cleaned_df.exceptAll(original_df).isEmpty()

    shutil.copy(table_path(awkward_dir, "device_tags"), output)
    assert_same_rows(
        privacy.opt_out_erasure(spark, output),
        [(key, 0, 0, 0) for key in receipt_pdf.index],
    )


def test_export_reads_secret_from_spark_config(spark, tmp_path, output):
    sightings = [("s", parse_test_time("10:00:00"), device, None) for device in "abcde"]
    data_dir = write_tables(
        tmp_path / "data", sightings=sightings, sensors=[("s", 1, None, None, None)]
    )
    session = spark.newSession()
    with pytest.raises(ValueError, match=privacy.SECRET_CONFIG_KEY):
        privacy.pseudonymous_export(session, data_dir, output)

    session.conf.set(privacy.SECRET_CONFIG_KEY, SECRET)
    expected_keys = [
        (hashlib.sha256(f"{SECRET}|1|2025-04-01|{device}".encode()).hexdigest(),)
        for device in "abcde"
    ]
    assert_same_rows(
        privacy.pseudonymous_export(session, data_dir, output).select("visitor_key"),
        expected_keys,
    )
