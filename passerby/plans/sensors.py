"""Sensor network health checks: clock skew, outages, noise and coverage overlap."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from passerby.operators import clocks, clusters, figures, overlap, sensor_health
from passerby.sources.tables import read_table, read_tables


def late_lines_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late and how far out of order each sensor's feed lines arrive.

    Used to tune timeouts and grace periods, and to find dates that need a backfill.
    """
    return clocks.late_lines_report(read_table(spark, data_dir, "feed_lines"))


def sensor_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sensor's clock offset and the lines that it shifts into the wrong hour or day.

    The offset is the median lag between event time and arrival time. A clock is considered skewed if its
    offset exceeds one minute in either direction.
    """
    return clocks.clock_offsets(read_table(spark, data_dir, "feed_lines"))


def corrected_hour_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the feed's hourly metrics after correcting for sensor clock skew.

    A clock that is eight hours off shifts the evening peak into the next morning. Event times from each clock
    that :func:`sensor_clock_offsets` flags as skewed are adjusted by its offset before aggregation.
    """
    return figures.hour_visits(
        clocks.correct_clock_skew(read_table(spark, data_dir, "feed_lines"))
    )


def sensor_outages(
    spark: SparkSession,
    data_dir: str,
    min_silence: timedelta = timedelta(hours=6),
    min_expected: int = 30,
) -> DataFrame:
    """Detect periods in which a sensor reported no sightings although its site was busy.

    Low counts from these periods are unreliable. A gap is an outage if it lasts at least ``min_silence``
    and the site's other sensors suggest at least ``min_expected`` missed sightings.
    """
    sightings, sensors = read_tables(spark, data_dir, "sightings", "sensors")
    return sensor_health.detect_sensor_outages(
        sightings, sensors, min_silence, min_expected
    )


def chatty_devices(
    spark: SparkSession, data_dir: str, min_share: float = 0.02
) -> DataFrame:
    """Find heavy hitters: devices that account for a large share of a sensor's sightings.

    They inflate the sensor's totals, and are usually equipment or placeholder MAC addresses.
    """
    return sensor_health.find_heavy_hitter_devices(
        read_table(spark, data_dir, "sightings"), min_share
    )


def unplaced_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active sensors with no site in the sensor registry, and infer the likely site of each.

    Used to keep the registry complete, since site reports exclude these sensors.
    """
    return sensor_health.find_unassigned_sensors(
        *read_tables(spark, data_dir, "sightings", "sensors")
    )


def coverage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors with overlapping radio coverage, and count unique devices per cluster.

    Summing the metrics of overlapping sensors would count the same people several times.
    """
    return clusters.coverage_clusters(read_table(spark, data_dir, "sightings"))


def redundant_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of sensors, anywhere in the network, that detect largely the same devices.

    One of the two can usually be relocated. Sensors with fewer than 20 devices are excluded.
    """
    return overlap.find_redundant_sensors(read_table(spark, data_dir, "sightings"))
