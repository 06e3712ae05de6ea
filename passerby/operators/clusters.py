"""Clusters sensors with overlapping coverage and devices that visit together."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from passerby.functions.times import HALF_MINUTE, MICROSECOND, epoch_micros, slot_number
from passerby.keys import SENSOR_DEVICE, SITE_DAY
from passerby.operators.encounters import EncounterRule, find_encounter_links
from passerby.operators.graph import connected_components, with_component
from passerby.operators.visitors import (
    filter_complete_sightings,
    is_shop_visitor,
    aggregate_site_visitor_days,
)
from passerby.storage import materialize


def coverage_clusters(sightings: DataFrame, min_devices: int = 3) -> DataFrame:
    """Return each sensor's coverage cluster with the cluster's sensor and distinct device counts.

    Two sensors overlap if at least ``min_devices`` devices were each detected by both at the same timestamp.
    Clusters are the connected components of the overlap graph, identified by their minimum sensor MAC.
    """
    complete_sightings = filter_complete_sightings(sightings)
    event_keys = ["device_mac", "seen_at"]
    # Nearly all (device, timestamp) keys have a single sighting and cannot link sensors, so filter them out early.
    repeated_events = materialize(
        complete_sightings.groupBy(*event_keys).count().filter("count > 1"),
        "repeated-instants",
    )
    presences = (
        complete_sightings.select("sensor_mac", *event_keys)
        .distinct()
        .join(repeated_events, event_keys, "left_semi")
        .selectExpr(
            "sensor_mac AS member",
            "device_mac AS occasion",
            "seen_at AS cell",
            "0 AS detail",
        )
    )
    links = find_encounter_links(
        materialize(presences, "shared-hearings"), EncounterRule(min_devices)
    )
    components = connected_components(links)
    members = with_component(
        complete_sightings.select("sensor_mac").distinct(), "sensor_mac", components
    )
    sensor_counts = members.groupBy("component").agg(
        count("*").alias("cluster_sensors")
    )
    device_counts = (
        with_component(
            complete_sightings.select(*SENSOR_DEVICE), "sensor_mac", components
        )
        .groupBy("component")
        .agg(count_distinct("device_mac").alias("cluster_devices"))
    )
    cluster_sizes = sensor_counts.join(device_counts, "component").hint("rebalance")
    return members.join(cluster_sizes, "component").selectExpr(
        "sensor_mac", "component AS cluster_id", "cluster_sensors", "cluster_devices"
    )


def visitor_parties(
    sightings: DataFrame,
    sensors: DataFrame,
    tolerance: timedelta = HALF_MINUTE,
    min_dates: int = 2,
) -> DataFrame:
    """Compute the shop visitor count, party count and largest party size per site and date.

    Two devices are linked if they arrived and departed within ``tolerance`` of each other on at least
    ``min_dates`` dates. Visits are bucketed into a grid by arrival and departure time, so only the same
    and adjacent cells are compared.
    """
    visits = materialize(
        aggregate_site_visitor_days(sightings, sensors).filter(is_shop_visitor()),
        "shop-visits",
    )
    time_cols = {"came": "first_seen", "went": "last_seen"}
    cell = struct(
        "site_id",
        *[
            slot_number(column, tolerance).alias(field)
            for field, column in time_cols.items()
        ],
    )
    detail = struct(
        *[epoch_micros(column).alias(field) for field, column in time_cols.items()]
    )
    neighbour_cells = ", ".join(
        f"struct(cell.site_id AS site_id, cell.came + {arrival_offset} AS came, cell.went + {departure_offset} AS went)"
        for arrival_offset in (-1, 0, 1)
        for departure_offset in (-1, 0, 1)
    )
    tolerance_micros = tolerance // MICROSECOND
    within_tolerance = " AND ".join(
        f"abs(detail.{field} - other_detail.{field}) <= {tolerance_micros}"
        for field in time_cols
    )

    repeat_devices = (
        visits.groupBy("device_mac").count().filter(col("count") >= min_dates)
    )
    presences = visits.join(repeat_devices, "device_mac", "left_semi").select(
        col("device_mac").alias("member"),
        col("seen_date").alias("occasion"),
        cell.alias("cell"),
        detail.alias("detail"),
    )
    links = find_encounter_links(
        presences,
        EncounterRule(min_dates, f"array({neighbour_cells})", within_tolerance),
    )
    return (
        with_component(visits, "device_mac", connected_components(links))
        .groupBy(*SITE_DAY, "component")
        .count()
        .groupBy(*SITE_DAY)
        .agg(
            F.sum("count").alias("shop_visitors"),
            count("*").alias("parties"),
            F.max("count").alias("largest_party"),
        )
    )
