"""Per-device aggregations of sightings, the basis for all metrics and reports.

Grouping by device first allows partial aggregation before the shuffle and avoids skew from busy sensors or
sites. Each device then has at most one row per date or hour, which keeps its window partitions small.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_distinct,
    expr,
    hour,
    when,
)

from passerby.functions.times import (
    date_of,
    format_date,
    minutes_between,
    pad_two_digits,
)
from passerby.keys import SITE_DAY, VISITOR, VISITOR_HOUR


@dataclass(frozen=True)
class DwellThresholds:
    """Minimum dwell times, in whole minutes, to classify a device as a passer-by or a shop visitor."""

    passer_by: int = 1
    shop_visitor: int = 10


DEFAULT_THRESHOLDS = DwellThresholds()


def filter_complete_sightings(sightings: DataFrame) -> DataFrame:
    """Keep sightings with a non-null sensor, device and timestamp."""
    return sightings.filter(
        "sensor_mac IS NOT NULL AND device_mac IS NOT NULL AND seen_at IS NOT NULL"
    )


def with_site(df: DataFrame, sensors: DataFrame) -> DataFrame:
    """Join to the sensor registry, keeping only rows whose sensor is assigned to a site.

    The registry grows with the network, so there is no broadcast hint: Spark broadcasts it while it is
    under the session's size threshold, and otherwise splits skewed partitions. Aggregate by sensor before
    this join, because Spark skips skew handling when the next step could reuse the join's partitioning.
    """
    return df.join(sensors.filter("site_id IS NOT NULL"), "sensor_mac")


def get_site_sightings(sightings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return complete sightings at sites, enriched with sensor registry columns and ``seen_date``."""
    return with_site(filter_complete_sightings(sightings), sensors).withColumn(
        "seen_date", date_of("seen_at")
    )


def presence_aggregates() -> list[Column]:
    """Return aggregate expressions for ``sightings``, ``first_seen`` and ``last_seen``."""
    return [
        count("*").alias("sightings"),
        F.min("seen_at").alias("first_seen"),
        F.max("seen_at").alias("last_seen"),
    ]


def active_hours_bitmask() -> Column:
    """Aggregate sightings into a bitmask where bit h is set if there was a sighting in clock hour h."""
    return expr("bit_or(shiftleft(1, hour(seen_at))) AS hours_heard")


def presence_merge_aggregates() -> list[Column]:
    """Return aggregate expressions that merge partial results of :func:`presence_aggregates`."""
    return [
        F.sum("sightings").alias("sightings"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def dwell_minutes() -> Column:
    return minutes_between("first_seen", "last_seen")


def is_passer_by(thresholds: DwellThresholds = DEFAULT_THRESHOLDS) -> Column:
    return dwell_minutes() >= thresholds.passer_by


def is_shop_visitor(thresholds: DwellThresholds = DEFAULT_THRESHOLDS) -> Column:
    return dwell_minutes() >= thresholds.shop_visitor


def aggregate_visitor_days(sightings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate by sensor, date (as a string and as ``seen_date``) and device, including ``extra_aggs``."""
    return (
        filter_complete_sightings(sightings)
        .withColumn("visit_date", date_of("seen_at"))
        .groupBy(*VISITOR)
        .agg(*presence_aggregates(), active_hours_bitmask(), *extra_aggs)
        .withColumns(
            {"seen_date": col("visit_date"), "visit_date": format_date("visit_date")}
        )
    )


def aggregate_visitor_hours(sightings: DataFrame) -> DataFrame:
    """Aggregate by sensor, date, clock hour and device."""
    return (
        filter_complete_sightings(sightings)
        .withColumns({"visit_date": date_of("seen_at"), "visit_hour": hour("seen_at")})
        .groupBy(*VISITOR_HOUR)
        .agg(*presence_aggregates())
        .withColumns(
            {
                "visit_date": format_date("visit_date"),
                "visit_hour": pad_two_digits("visit_hour"),
            }
        )
    )


def aggregate_site_visitor_days(
    sightings: DataFrame, sensors: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Aggregate by site, date and device across all of the site's sensors, including ``extra_aggs``."""
    site_sightings = get_site_sightings(sightings, sensors)
    return site_sightings.groupBy(*SITE_DAY, "device_mac").agg(
        *presence_aggregates(), *extra_aggs
    )


def count_hourly_site_devices(sightings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count distinct ``devices`` per site, date and ``hour_of_day``."""
    return (
        get_site_sightings(sightings, sensors)
        .groupBy(*SITE_DAY, hour("seen_at").alias("hour_of_day"))
        .agg(count_distinct("device_mac").alias("devices"))
    )


def compute_visitor_dwell(
    sightings: DataFrame, thresholds: DwellThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return sightings, active hours, first and last timestamps, dwell and class per sensor, date and device."""
    visitor_class = (
        when(is_shop_visitor(thresholds), "shop_visitor")
        .when(is_passer_by(thresholds), "passer_by")
        .otherwise("brief")
    )
    return aggregate_visitor_days(sightings).select(
        *VISITOR,
        "sightings",
        bit_count("hours_heard").alias("active_hours"),
        "first_seen",
        "last_seen",
        dwell_minutes().alias("dwell_minutes"),
        visitor_class.alias("visitor_class"),
    )
