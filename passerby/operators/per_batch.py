"""Metrics as published by a deployment that processes each line and keeps the maximum batch result.

Such a deployment emits a running value for every line, sums the values within each batch, and stores
the largest batch result. Its "unique devices" are therefore the line count of the busiest batch. These
operators replay that logic on a recorded feed, so its published metrics can be reproduced and compared.

Lines are pre-aggregated by batch, so a window partition holds at most one row per batch, regardless of
how many lines the key has.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, max_by

from passerby.functions.times import HALF_MINUTE, minutes_between, slot_start
from passerby.keys import SENSOR_DEVICE, SENSOR_DAY, VISITOR, order_keys_device_first
from passerby.operators.arrivals import with_first_line
from passerby.operators.figures import (
    dwell_measures,
    mean_dwell_minutes,
    new_old_measures,
    sum_measures,
)
from passerby.operators.lines import arrival_order_struct, get_valid_lines
from passerby.operators.visitors import presence_aggregates
from passerby.operators.windows import cumulative_window


def compute_batch_visits(
    feed: DataFrame, period_keys: Sequence[str], interval: timedelta = HALF_MINUTE
) -> DataFrame:
    """Return the maximum per-batch sum of running counts and line count, grouped by ``period_keys``."""
    return compare_counting_rules(feed, period_keys, interval).select(
        *period_keys, "max_batch_total", "max_batch_lines"
    )


def compare_counting_rules(
    feed: DataFrame, period_keys: Sequence[str], interval: timedelta = HALF_MINUTE
) -> DataFrame:
    """Return the :func:`compute_batch_visits` metrics alongside the exact sighting and device counts."""
    visitor_keys = ["device_mac", *period_keys]
    return (
        _assign_batches(feed, interval)
        .groupBy(*visitor_keys, "batch")
        .agg(count("*").alias("lines"))
        .withColumn(
            "so_far", F.sum("lines").over(cumulative_window(visitor_keys, "batch"))
        )
        .groupBy(*period_keys, "batch")
        .agg(
            # A visitor's running counts within a batch are consecutive, so sum them as an arithmetic series.
            expr("sum(lines * so_far - lines * (lines - 1) DIV 2) AS positions"),
            expr("count_if(lines = so_far) AS first_heard"),
            F.sum("lines").alias("lines"),
        )
        .groupBy(*period_keys)
        .agg(
            F.sum("lines").alias("total_sightings"),
            F.sum("first_heard").alias("unique_devices"),
            F.max("positions").alias("max_batch_total"),
            F.max("lines").alias("max_batch_lines"),
        )
    )


def compute_batch_dwell(
    feed: DataFrame, interval: timedelta = HALF_MINUTE
) -> DataFrame:
    """Return the maximum per-batch dwell metrics, counting every line with its running dwell time."""
    return (
        with_first_line(feed, VISITOR)
        .groupBy(*SENSOR_DAY, slot_start("received_at", interval))
        .agg(*sum_measures(dwell_measures(minutes_between("first.seen_at", "seen_at"))))
        .groupBy(*SENSOR_DAY)
        .agg(
            F.max("passenger_flow").alias("max_batch_flow"),
            F.max("shop_count").alias("max_batch_shop"),
            F.max(mean_dwell_minutes()).alias("max_batch_mean"),
        )
    )


def compute_batch_new_old(
    feed: DataFrame, history: DataFrame, interval: timedelta = HALF_MINUTE
) -> DataFrame:
    """Return the maximum per-batch line counts for new devices and for returning devices."""
    pair_keys = order_keys_device_first(SENSOR_DEVICE)
    is_new = expr("known IS NULL AND visit_date = first.visit_date")
    return (
        _assign_batches(feed, interval)
        .groupBy(*order_keys_device_first(VISITOR), "batch")
        .agg(
            count("*").alias("lines"),
            F.min(arrival_order_struct("visit_date")).alias("first"),
        )
        .withColumn("first", F.min("first").over(Window.partitionBy(*pair_keys)))
        .join(history.selectExpr(*pair_keys, "true AS known"), pair_keys, "left")
        .groupBy(*SENSOR_DAY, "batch")
        .agg(*sum_measures(new_old_measures(is_new), weight="lines"))
        .groupBy(*SENSOR_DAY)
        .agg(
            F.max("new_devices").alias("max_batch_new"),
            F.max("old_devices").alias("max_batch_old"),
        )
    )


def compute_peak_mean_dwell(
    feed: DataFrame, interval: timedelta = HALF_MINUTE
) -> DataFrame:
    """Return the final mean dwell time, its peak after any batch, and the first batch to reach that peak.

    Accumulates per-batch deltas instead of re-aggregating all visitors after each batch.
    """
    visitor_keys = order_keys_device_first(VISITOR)
    visitor_window = cumulative_window(visitor_keys, "batch")
    dwell = minutes_between(
        F.min("first_seen").over(visitor_window),
        F.max("last_seen").over(visitor_window),
    )
    current = dwell_measures(col("dwell"))
    previous = dwell_measures(col("dwell_before"))
    deltas = {name: current[name] - previous[name] for name in current}
    return (
        _assign_batches(feed, interval)
        .groupBy(*VISITOR, "batch")
        .agg(*presence_aggregates())
        .withColumn("dwell", dwell)
        .withColumn(
            "dwell_before",
            lag("dwell").over(Window.partitionBy(*visitor_keys).orderBy("batch")),
        )
        .groupBy(*SENSOR_DAY, "batch")
        .agg(*sum_measures(deltas))
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window(SENSOR_DAY, "batch"))
                for name in deltas
            }
        )
        .withColumn("mean", mean_dwell_minutes())
        .groupBy(*SENSOR_DAY)
        .agg(
            max_by("mean", "batch").alias("avg_duration_minute"),
            F.max("mean").alias("peak_avg_duration_minute"),
            expr("min_by(batch, struct(-mean, batch)) AS peak_batch"),
        )
    )


def _assign_batches(feed: DataFrame, interval: timedelta) -> DataFrame:
    return get_valid_lines(feed).withColumn(
        "batch", slot_start("received_at", interval)
    )
