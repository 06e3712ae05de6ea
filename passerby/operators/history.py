"""Maintenance of the device history, the table of known sensor-device pairs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, greatest, lit, when

from passerby.functions.addresses import standard_address
from passerby.functions.times import (
    SECOND,
    date_of,
    format_date,
    slot_start,
    parse_date_strict,
    parse_timestamp_strict,
    format_time,
)
from passerby.keys import SENSOR_DEVICE, order_keys_device_first
from passerby.operators.visitors import filter_complete_sightings

HISTORY_COLUMNS = [*SENSOR_DEVICE, "add_date", "add_time"]


def find_repairs(history: DataFrame, sightings: DataFrame) -> DataFrame:
    """Find pairs missing from the history (``inserted``) or registered after their first sighting (``backdated``).

    Entries with an unparseable date or time are left unchanged, since they may predate the archive.
    """
    join_keys = order_keys_device_first(SENSOR_DEVICE)
    first_sightings = (
        filter_complete_sightings(sightings)
        .groupBy(*join_keys)
        .agg(F.min("seen_at").alias("first_seen"))
    )
    action = when(col("known").isNull(), "inserted").when(
        parse_timestamp_strict("add_date", "add_time")
        > slot_start("first_seen", SECOND),
        "backdated",
    )
    return (
        first_sightings.join(history.withColumn("known", lit(True)), join_keys, "left")
        .select(
            *SENSOR_DEVICE,
            action.alias("action"),
            format_date("first_seen").alias("add_date"),
            format_time("first_seen").alias("add_time"),
            col("add_date").alias("previous_date"),
            col("add_time").alias("previous_time"),
        )
        .filter("action IS NOT NULL")
    )


def apply_repairs(history: DataFrame, repairs: DataFrame) -> DataFrame:
    """Upsert the output of :func:`find_repairs` and return the full history, with one row per pair."""
    unchanged = history.join(
        repairs.filter("action = 'backdated'"),
        order_keys_device_first(SENSOR_DEVICE),
        "left_anti",
    )
    return unchanged.select(*HISTORY_COLUMNS).unionByName(
        repairs.select(*HISTORY_COLUMNS)
    )


def mark_expired(
    history: DataFrame, sightings: DataFrame, as_of: date, retention: timedelta
) -> DataFrame:
    """Add ``last_active`` and ``expired`` to each entry. A pair without known activity never expires."""
    last_seen = (
        filter_complete_sightings(sightings)
        .groupBy(*SENSOR_DEVICE)
        .agg(date_of(F.max("seen_at")).alias("last_seen_on"))
    )
    last_active = greatest("last_seen_on", parse_date_strict("add_date"))
    is_expired = coalesce(last_active < as_of - retention, lit(False))
    return history.join(last_seen, SENSOR_DEVICE, "left").select(
        *HISTORY_COLUMNS, last_active.alias("last_active"), is_expired.alias("expired")
    )


def drop_expired(marked_history: DataFrame) -> DataFrame:
    """Drop the entries flagged by :func:`mark_expired` and return the rest unchanged."""
    return marked_history.filter("NOT expired").select(*HISTORY_COLUMNS)


def expiry_summary(marked_history: DataFrame) -> DataFrame:
    """Count removed, retained and undated pairs per sensor."""
    return marked_history.groupBy("sensor_mac").agg(
        expr("count_if(expired) AS removed_pairs"),
        expr("count_if(NOT expired) AS kept_pairs"),
        expr("count_if(last_active IS NULL) AS undated_pairs"),
    )


def deduplicate_by_normalized_mac(history: DataFrame) -> DataFrame:
    """Return one row per normalized MAC pair, with the number of raw variants and the earliest entry time."""
    deduplicated = history.groupBy(
        *[standard_address(name).alias(name) for name in SENSOR_DEVICE]
    ).agg(
        count("*").alias("spellings"),
        F.min(parse_timestamp_strict("add_date", "add_time")).alias("added_at"),
    )
    return deduplicated.dropna(subset=SENSOR_DEVICE)


def get_unparseable_entries(history: DataFrame) -> DataFrame:
    """Return the raw entries with an unparseable MAC address, which :func:`deduplicate_by_normalized_mac` drops."""
    return history.filter(
        standard_address("sensor_mac").isNull()
        | standard_address("device_mac").isNull()
    )
