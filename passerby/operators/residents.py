"""Detect and exclude resident devices (staff phones and fixtures), whose long stays skew dwell metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from passerby.keys import SITE_DAY, SITE_DEVICE
from passerby.operators.figures import dwell_measures, mean_dwell_minutes, sum_measures
from passerby.operators.visitors import (
    dwell_minutes,
    presence_merge_aggregates,
    aggregate_visitor_days,
    with_site,
)

RESIDENT_TAGS = ("staff", "fixture")


def aggregate_sensor_visitors(sightings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Build this module's input: one row per sensor, date and device, with the sensor's site."""
    visitors = with_site(aggregate_visitor_days(sightings), sensors)
    return visitors.select(
        *SITE_DAY, "sensor_mac", "device_mac", "sightings", "first_seen", "last_seen"
    )


def find_residents(
    visitors: DataFrame,
    tags: DataFrame,
    long_stay_minutes: int = 240,
    min_long_stay_days: int = 5,
) -> DataFrame:
    """Return the devices seen at each site that are tagged as resident or have enough long-stay days there."""
    tagged_devices = tags.filter(col("tag").isin(*RESIDENT_TAGS)).selectExpr(
        "device_mac", "true AS tagged"
    )
    return (
        visitors.groupBy(*SITE_DAY, "device_mac")
        .agg(*presence_merge_aggregates())
        .groupBy(*SITE_DEVICE)
        .agg(count_if(dwell_minutes() >= long_stay_minutes).alias("long_days"))
        .join(tagged_devices.distinct(), "device_mac", "left")
        .fillna({"tagged": False})
        .filter(col("tagged") | (col("long_days") >= min_long_stay_days))
        .select(*SITE_DEVICE, "tagged", "long_days")
    )


def compute_dwell_without_residents(
    visitors: DataFrame, residents: DataFrame
) -> DataFrame:
    """Return the resident device count and non-resident dwell metrics per sensor and date."""
    resident_flags = residents.selectExpr(*SITE_DEVICE, "true AS resident")
    non_resident_dwell = when(col("resident").isNull(), dwell_minutes())
    return (
        visitors.join(resident_flags, SITE_DEVICE, "left")
        .groupBy("sensor_mac", "seen_date")
        .agg(
            count("resident").alias("resident_devices"),
            *sum_measures(dwell_measures(non_resident_dwell))
        )
        .withColumn("avg_duration_minute", mean_dwell_minutes())
        .drop("passer_minutes")
    )
