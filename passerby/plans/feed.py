"""Batch jobs that archive and analyze a recorded feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct, when

from passerby.functions.times import HALF_MINUTE, date_of
from passerby.keys import SENSOR_DAY, SENSOR_HOUR
from passerby.operators import arrivals, lines, per_batch
from passerby.sinks.files import (
    append_new_feed_lines,
    resolve_output_dir,
    overwrite_date_partitions,
    write_table,
)
from passerby.sources.tables import read_table, read_tables


def rejected_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine each invalid line with its rejection reason.

    Jobs do not fail on invalid lines, so faulty sensors surface here. The reason is the first match among
    empty, few_fields, no_sensor, no_device and bad_time.
    """
    rejected = lines.get_rejected_lines(read_table(spark, data_dir, "feed_lines"))
    return write_table(rejected, resolve_output_dir(spark, output_dir), "quarantine")


def quarantine_recovery(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair lines that were quarantined only for their format and write them back as a feed.

    Recovered lines keep their ID and arrival time and are appended idempotently to the output's ``feed_lines``.
    The rest are written unchanged to ``unrecovered``. Returns the outcome for every quarantined line.
    """
    output_path = resolve_output_dir(spark, output_dir)
    quarantine = (
        rejected_lines(spark, data_dir, output_path)
        .withColumn("original", struct("*"))
        .drop("reason")
    )
    repaired = lines.parse_lines(quarantine.withColumn("line", lines.repair_line()))
    repaired = repaired.withColumn("recovered", isnull("reason"))
    append_new_feed_lines(repaired.filter("recovered"), output_path)
    write_table(
        repaired.filter("NOT recovered").select("original.*"),
        output_path,
        "unrecovered",
    )
    fields = [
        when(col("recovered"), col(name)).alias(name)
        for name in ("sensor_mac", "device_mac", "seen_at")
    ]
    return repaired.select("line_id", "received_at", "recovered", *fields)


def archive_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid lines to the sightings archive used by backfills and reports.

    The archive is partitioned by arrival date, so late data never modifies an earlier partition. A rerun
    overwrites the arrival dates it covers, so the feed must contain complete data for those dates.
    """
    valid_lines = lines.get_valid_lines(read_table(spark, data_dir, "feed_lines"))
    date_cols = [
        date_of("received_at").alias("arrival_date"),
        date_of("seen_at").alias("seen_date"),
    ]
    sightings = valid_lines.select(
        "sensor_mac", "seen_at", "device_mac", "rssi", *date_cols
    )
    # Sorting by event date enables data skipping when a backfill reads only a few dates.
    archive = overwrite_date_partitions(
        sightings,
        resolve_output_dir(spark, output_dir),
        "sightings",
        "arrival_date",
        "seen_date",
    )
    return archive.drop("seen_date")


def running_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's running dwell time after every line, in arrival order.

    Dwell time is measured from the first line to arrive. This shows how out-of-order lines distort a
    line-by-line calculation by producing negative values.
    """
    return arrivals.running_dwell(read_table(spark, data_dir, "feed_lines"))


def flag_new_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each line's device is known to the sensor, registered by that line, and new that day.

    Provides a line-level breakdown of the new and returning device metrics.
    """
    return arrivals.flag_new_sightings(
        *read_tables(spark, data_dir, "feed_lines", "device_history")
    )


def per_batch_day_visits(
    spark: SparkSession, data_dir: str, interval: timedelta = HALF_MINUTE
) -> DataFrame:
    """Compute daily visit metrics as the maximum over micro-batches.

    Reproduces metrics published under that rule. ``max_batch_total`` is the maximum per-batch sum of each
    line's running count for its device; ``max_batch_lines`` is the maximum line count of a batch.
    """
    return per_batch.compute_batch_visits(
        read_table(spark, data_dir, "feed_lines"), SENSOR_DAY, interval
    )


def per_batch_hour_visits(
    spark: SparkSession, data_dir: str, interval: timedelta = HALF_MINUTE
) -> DataFrame:
    """Compute hourly visit metrics as the maximum over micro-batches.

    Same as :func:`per_batch_day_visits`, but each device's running count resets on the hour.
    """
    return per_batch.compute_batch_visits(
        read_table(spark, data_dir, "feed_lines"), SENSOR_HOUR, interval
    )


def per_batch_dwell_traffic(
    spark: SparkSession, data_dir: str, interval: timedelta = HALF_MINUTE
) -> DataFrame:
    """Compute dwell metrics as the maximum over micro-batches.

    Reproduces metrics published under that rule. Counts lines rather than devices, measuring each line's dwell
    time from the device's first-arriving line. The maximum is taken independently for each metric.
    """
    return per_batch.compute_batch_dwell(
        read_table(spark, data_dir, "feed_lines"), interval
    )


def per_batch_new_old_devices(
    spark: SparkSession, data_dir: str, interval: timedelta = HALF_MINUTE
) -> DataFrame:
    """Compute new and returning device metrics as the maximum over micro-batches.

    Reproduces metrics published under that rule: the maximum per-batch line counts for new and other devices.
    """
    return per_batch.compute_batch_new_old(
        *read_tables(spark, data_dir, "feed_lines", "device_history"), interval
    )


def counting_rule_comparison(
    spark: SparkSession, data_dir: str, interval: timedelta = HALF_MINUTE
) -> DataFrame:
    """Compare exact daily visit metrics with the maximum over micro-batches, to explain a time series break."""
    return per_batch.compare_counting_rules(
        read_table(spark, data_dir, "feed_lines"), SENSOR_DAY, interval
    )


def dwell_peak_mean(
    spark: SparkSession, data_dir: str, interval: timedelta = HALF_MINUTE
) -> DataFrame:
    """Compare the peak and final mean dwell time for each sensor and day.

    A table that upserts by maximum retains the peak, and this shows how much that overstates the final
    value. ``peak_batch`` is the start time of the first batch to reach the peak.
    """
    return per_batch.compute_peak_mean_dwell(
        read_table(spark, data_dir, "feed_lines"), interval
    )
