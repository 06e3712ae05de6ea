"""Sessionize sightings into visits separated by an inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr, struct, when

from passerby.functions.times import (
    HOUR,
    date_of,
    elapsed,
    minutes_between,
    slot_number,
)
from passerby.keys import SENSOR_DEVICE, SITE_DEVICE, order_keys_device_first
from passerby.operators.visitors import (
    filter_complete_sightings,
    get_site_sightings,
    with_site,
)
from passerby.operators.windows import (
    preceding_window,
    total,
    with_preceding_aggregates,
)

VISIT_GAP = timedelta(minutes=30)


def spans(
    sightings: DataFrame, keys: Sequence[str], gap: timedelta, time: str = "seen_at"
) -> DataFrame:
    """Aggregate rows to ``started_at``, ``ended_at`` and ``sightings`` per key and time slot of length ``gap``.

    A gap that long cannot fit inside a slot, so it always falls between two spans. Each key has at most one
    span per slot regardless of its row count, so its spans fit safely in a single window partition.
    """
    return (
        sightings.groupBy(*keys, slot_number(time, gap).alias("slot"))
        .agg(
            F.min(time).alias("started_at"),
            F.max(time).alias("ended_at"),
            count("*").alias("sightings"),
        )
        .drop("slot")
    )


def assign_visit_numbers(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add a 1-based ``visit_no``, shared by intervals that overlap or are at most ``gap`` apart."""
    keys = order_keys_device_first(keys)
    order_cols = ("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(preceding_window(keys, *order_cols))
    new_visit_flag = when(elapsed(max_previous_end, "started_at") <= gap, 0).otherwise(
        1
    )
    return (
        intervals.withColumn("opens", new_visit_flag)
        .withColumn(
            "visit_no",
            F.sum("opens")
            .over(Window.partitionBy(*keys).orderBy(*order_cols))
            .cast("int"),
        )
        .drop("opens")
    )


def merge_visit_intervals(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each visit's intervals into a single interval."""
    return (
        assign_visit_numbers(intervals, keys, gap)
        .groupBy(*keys, "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("sightings").alias("sightings"),
        )
        .drop("visit_no")
    )


def sessionize_site_visits(
    sightings: DataFrame, sensors: DataFrame, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Sessionize sightings into visits per site and device, with each visit's entry and exit sensors."""
    sensor_spans = with_site(
        spans(filter_complete_sightings(sightings), SENSOR_DEVICE, gap), sensors
    )
    return (
        assign_visit_numbers(sensor_spans, SITE_DEVICE, gap)
        .groupBy(*SITE_DEVICE, "visit_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            minutes_between(F.min("started_at"), F.max("ended_at")).alias(
                "stay_minutes"
            ),
            F.sum("sightings").alias("sightings"),
            count_distinct("sensor_mac").cast("int").alias("sensor_count"),
            F.min(struct("started_at", "sensor_mac"))["sensor_mac"].alias(
                "entry_sensor"
            ),
            F.max(struct("ended_at", "sensor_mac"))["sensor_mac"].alias("exit_sensor"),
        )
    )


def compute_peak_occupancy(
    sightings: DataFrame, sensors: DataFrame, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Return the peak number of concurrent visits per site and date, and when it was first reached.

    A visit is active from its first to its last sighting, inclusive. Occupancy can only peak when a
    visit starts, so it is evaluated at those timestamps as a running total of starts minus ends.
    """
    visits = merge_visit_intervals(
        spans(get_site_sightings(sightings, sensors), SITE_DEVICE, gap),
        SITE_DEVICE,
        gap,
    )
    events = (
        visits.selectExpr(
            "site_id",
            "stack(2, started_at, true, ended_at, false) AS (instant, is_start)",
        )
        .groupBy("site_id", "instant")
        .agg(
            expr("count_if(is_start) AS starts"), expr("count_if(NOT is_start) AS ends")
        )
    )
    hour = slot_number("instant", HOUR)
    return (
        with_preceding_aggregates(
            events,
            ["site_id"],
            ["instant"],
            hour,
            started=total("starts"),
            ended=total("ends"),
        )
        .filter("starts > 0")
        .withColumn("present", expr("started - ended + starts"))
        .groupBy("site_id", date_of("instant").alias("seen_date"))
        .agg(
            F.sum("starts").alias("visits_started"),
            F.max("present").alias("peak_devices"),
            expr("min_by(instant, struct(-present, instant)) AS peak_at"),
        )
    )
