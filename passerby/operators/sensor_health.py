"""Sensor health checks for assessing the reliability of each sensor's metrics."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lead

from passerby.functions.times import HOUR, MINUTE, elapsed, minutes_between, slot_number
from passerby.keys import SENSOR_DEVICE
from passerby.operators.visitors import filter_complete_sightings, with_site
from passerby.operators.visits import spans
from passerby.operators.windows import (
    total,
    with_group_aggregates,
    with_preceding_aggregates,
)
from passerby.storage import materialize


def detect_sensor_outages(
    sightings: DataFrame,
    sensors: DataFrame,
    min_gap: timedelta = timedelta(hours=6),
    min_expected: int = 30,
) -> DataFrame:
    """Find long gaps in a sensor's data during which the rest of its site was busy.

    The expected count assumes the sensor keeps its overall share of the site's sightings. Site sightings
    within a gap are the difference between the running totals at its endpoints, which avoids a range join.
    """
    timestamped = sightings.filter("seen_at IS NOT NULL")
    sensor_spans = materialize(
        with_site(spans(timestamped, ["sensor_mac"], min_gap), sensors), "sensor-spans"
    )
    sensor_window = Window.partitionBy("sensor_mac")
    gaps = sensor_spans.select(
        "sensor_mac",
        col("ended_at").alias("silent_from"),
        "site_id",
        lead("started_at")
        .over(sensor_window.orderBy("started_at"))
        .alias("silent_until"),
        F.sum("sightings").over(sensor_window).alias("own_rows"),
    ).filter(elapsed("silent_from", "silent_until") >= min_gap)

    affected_site_sensors = sensors.join(
        gaps.select("site_id").distinct(), "site_id", "left_semi"
    )
    timestamp_counts = (
        with_site(timestamped, affected_site_sensors)
        .groupBy("site_id", "seen_at")
        .count()
    )
    running_totals = with_preceding_aggregates(
        timestamp_counts,
        ["site_id"],
        ["seen_at"],
        slot_number("seen_at", HOUR),
        earlier=total("count"),
    )
    site_totals = sensor_spans.groupBy("site_id").agg(
        F.sum("sightings").alias("site_rows")
    )
    gap_sightings_sql = (
        "sum(IF(seen_at = silent_until, earlier, -(earlier + count))) AS site_sightings"
    )
    return (
        gaps.withColumn("seen_at", explode(array("silent_from", "silent_until")))
        .join(running_totals, ["site_id", "seen_at"])
        .groupBy(*gaps.columns)
        .agg(expr(gap_sightings_sql))
        .join(site_totals, "site_id")
        .withColumn("others", expr("CAST(site_rows - own_rows AS DECIMAL(19))"))
        .filter(
            f"others > 0 AND CAST(site_sightings AS DECIMAL(19)) * own_rows >= {min_expected} * others"
        )
        .select(
            "sensor_mac",
            "silent_from",
            "site_id",
            "silent_until",
            minutes_between("silent_from", "silent_until").alias("silent_minutes"),
            "site_sightings",
        )
    )


def find_heavy_hitter_devices(
    sightings: DataFrame, min_share: float = 0.02
) -> DataFrame:
    """Find devices that account for at least ``min_share`` of a sensor's sightings.

    ``approx_sightings`` is currently exact: per-pair counts are partially aggregated before the shuffle,
    so a sketch would save little.
    """
    pairs = (
        filter_complete_sightings(sightings)
        .groupBy(*SENSOR_DEVICE)
        .agg(count("*").alias("approx_sightings"))
    )
    return (
        with_group_aggregates(
            pairs,
            ["sensor_mac"],
            "device_mac",
            sensor_sightings=total("approx_sightings"),
        )
        .filter(col("approx_sightings") / col("sensor_sightings") >= min_share)
        .select(*SENSOR_DEVICE, "sensor_sightings", "approx_sightings")
    )


def find_unassigned_sensors(sightings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Find reporting sensors that have no site in the registry and are thus excluded from all site metrics.

    ``witnesses`` counts devices detected at a site, and at no other, in the same clock minute as at the
    sensor. ``likely_site_id`` is the site with the highest count, with ties broken by the lowest ID.
    """
    join_keys = ["device_mac", "minute"]
    complete_sightings = filter_complete_sightings(sightings).withColumn(
        "minute", slot_number("seen_at", MINUTE)
    )
    device_sites = (
        with_site(complete_sightings, sensors)
        .groupBy(*join_keys)
        .agg(expr("IF(min(site_id) = max(site_id), min(site_id), NULL) AS site_id"))
    )
    return (
        complete_sightings.join(
            sensors.filter("site_id IS NOT NULL"), "sensor_mac", "left_anti"
        )
        .hint("rebalance")
        .groupBy("sensor_mac", *join_keys)
        .count()
        .join(device_sites, join_keys, "left")
        .groupBy("sensor_mac", "site_id")
        .agg(
            F.sum("count").alias("sightings"),
            expr("count(DISTINCT nvl2(site_id, device_mac, NULL)) AS witnesses"),
        )
        .groupBy("sensor_mac")
        .agg(
            F.sum("sightings").alias("sightings"),
            expr("min_by(site_id, struct(-witnesses, site_id)) AS likely_site_id"),
            F.max("witnesses").alias("witnesses"),
        )
    )
