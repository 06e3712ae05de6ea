"""Device movement between sensors and zones."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    row_number,
    struct,
)

from passerby.functions.numbers import share_of_total
from passerby.functions.signals import max_valid_rssi, strongest_sighting
from passerby.functions.times import (
    HALF_MINUTE,
    HOUR,
    seconds_between,
    slot_number,
    slot_start,
)
from passerby.keys import SITE_DEVICE, order_keys_device_first
from passerby.operators.visitors import filter_complete_sightings, get_site_sightings
from passerby.operators.visits import VISIT_GAP
from passerby.operators.windows import (
    max_aggregate,
    with_preceding_aggregates,
    with_previous_row,
)
from passerby.storage import materialize

ROUTE = ["from_sensor", "to_sensor"]


def select_strongest_sensor(
    sightings: DataFrame, slot_duration: timedelta = HALF_MINUTE
) -> DataFrame:
    """Return the sensor with the highest valid RSSI and the number of detecting sensors per device and time slot."""
    return (
        filter_complete_sightings(sightings)
        .groupBy(
            "device_mac",
            slot_start("seen_at", slot_duration).alias("slot_start"),
            "sensor_mac",
        )
        .agg(max_valid_rssi())
        .groupBy("device_mac", "slot_start")
        .agg(
            strongest_sighting()["sensor_mac"].alias("sensor_mac"),
            F.max("rssi").alias("rssi"),
            count("*").cast("int").alias("heard_by"),
        )
    )


def build_device_tracks(
    sightings: DataFrame, keys: Sequence[str], max_gap: timedelta, *columns: str
) -> DataFrame:
    """Return the strongest sensor and its ``columns`` per key and timestamp, with the preceding row as ``previous``.

    ``previous`` is null if that row is more than ``max_gap`` earlier.
    """
    location_columns = ["sensor_mac", *columns]
    locations = (
        sightings.groupBy(*order_keys_device_first(keys), "seen_at")
        .agg(strongest_sighting(*columns).alias("best"))
        .select(*keys, "seen_at", *[f"best.{name}" for name in location_columns])
    )
    return with_previous_row(locations, keys, location_columns, max_gap)


def detect_sensor_transitions(
    sightings: DataFrame, max_gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Return one row per change in a device's strongest sensor within ``max_gap``, with the elapsed ``seconds``."""
    return (
        build_device_tracks(
            filter_complete_sightings(sightings), ["device_mac"], max_gap
        )
        .filter("previous.sensor_mac <> sensor_mac")
        .select(
            col("previous.sensor_mac").alias("from_sensor"),
            col("sensor_mac").alias("to_sensor"),
            "device_mac",
            seconds_between("previous.seen_at", "seen_at").alias("seconds"),
        )
    )


def sensor_moves(sightings: DataFrame, max_gap: timedelta = VISIT_GAP) -> DataFrame:
    """Compute each route's transitions, distinct devices, lower median duration and share of its origin's transitions.

    The exact median keeps one counter per distinct duration, and ``max_gap`` keeps that cardinality low.
    """
    by_route = materialize(
        detect_sensor_transitions(sightings, max_gap), "moves"
    ).groupBy(*ROUTE)
    counts = by_route.agg(
        count("*").alias("moves"), count_distinct("device_mac").alias("devices")
    )
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)")
    medians = by_route.agg(median.cast("long").alias("median_seconds"))
    return counts.join(medians, ROUTE).withColumn(
        "share", share_of_total("moves", "from_sensor")
    )


def find_top_zone_paths(
    sightings: DataFrame,
    sensors: DataFrame,
    top_n: int = 5,
    max_gap: timedelta = VISIT_GAP,
) -> DataFrame:
    """Return each site's most frequent three-zone sequences within a visit, collapsing consecutive repeats."""
    zone_sightings = get_site_sightings(sightings, sensors.filter("zone IS NOT NULL"))
    zone_entries = (
        build_device_tracks(zone_sightings, SITE_DEVICE, max_gap, "zone")
        .filter("previous.zone IS DISTINCT FROM zone")
        .selectExpr(*SITE_DEVICE, "seen_at", "previous.zone AS came_from", "zone")
    )
    zone_entries = with_preceding_aggregates(
        zone_entries,
        SITE_DEVICE,
        ["seen_at"],
        slot_number("seen_at", 6 * HOUR),
        entry_before=max_aggregate(struct("seen_at", "came_from")),
    )
    path_columns = ["zone_1", "zone_2", "zone_3"]
    rank_window = Window.partitionBy("site_id").orderBy(
        desc("occurrences"), *path_columns
    )
    return (
        zone_entries.select("site_id", "entry_before.came_from", "came_from", "zone")
        .toDF("site_id", *path_columns)
        .dropna()
        .groupBy("site_id", *path_columns)
        .agg(count("*").alias("occurrences"))
        .select(
            "site_id",
            row_number().over(rank_window).alias("place"),
            *path_columns,
            "occurrences",
        )
        .filter(col("place") <= top_n)
    )
