"""Traffic reports: device counts, patterns over time and dwell times."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from passerby.operators import residents, sketches, traffic, visits
from passerby.sinks.files import resolve_output_dir, write_table
from passerby.sources.tables import read_table, read_tables
from passerby.storage import materialize


def site_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's daily funnel from detected devices to passers-by, shop visitors and checkout.

    Shows where people drop off. Devices are deduplicated across the site's sensors, and ``capture_rate`` is
    the share of passers-by who became shop visitors.
    """
    return traffic.compute_site_funnel(
        *read_tables(spark, data_dir, "sightings", "sensors")
    )


def traffic_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sightings and exact unique device counts by site, city and network, per day and overall.

    Distinct counts are not additive, so each level is counted separately. Grouping columns that do not apply
    to a ``level`` are null.
    """
    return traffic.compute_traffic_rollup(
        *read_tables(spark, data_dir, "sightings", "sensors", "sites")
    )


def dwell_bands(
    spark: SparkSession,
    data_dir: str,
    band_starts: Sequence[int] = traffic.DWELL_BAND_STARTS,
) -> DataFrame:
    """Compute a histogram of dwell times per sensor and day.

    Gives bounce and deep-visit rates. ``devices_at_least`` is the cumulative count of devices at or above
    the band's lower bound.
    """
    return traffic.compute_dwell_histogram(
        read_table(spark, data_dir, "sightings"), band_starts
    )


def nearby_visitors(
    spark: SparkSession, data_dir: str, radius_m: float = 10.0
) -> DataFrame:
    """Count the daily devices and shop visitors that came within ``radius_m`` of each sensor.

    Dwell time alone would count customers of a neighbouring cafe as shop visitors, but their signal stays weak.
    """
    return traffic.count_nearby_visitors(
        read_table(spark, data_dir, "sightings"), radius_m
    )


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique devices per sensor over trailing 1-, 7- and 28-day windows.

    The ratios between daily, weekly and monthly reach indicate how often visitors return.
    """
    return traffic.count_rolling_active_devices(
        read_table(spark, data_dir, "sightings")
    )


def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the typical device count per site for each hour of the week.

    Used to plan staffing and opening hours. Dates on which a site has no sightings are treated as outages
    and excluded from its means. Weekday 1 is Monday.
    """
    return traffic.compute_hour_of_week_profile(
        *read_tables(spark, data_dir, "sightings", "sensors")
    )


def after_hours_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the devices detected outside opening hours per site and day.

    A large share means that the sensors pick up street traffic, or that the registered hours are wrong.
    """
    return traffic.compute_after_hours_traffic(
        *read_tables(spark, data_dir, "sightings", "sensors", "sites")
    )


def top_sensors_by_city(
    spark: SparkSession, data_dir: str, places: int = 3
) -> DataFrame:
    """Find each city's sensors with the most shop visitors per day, with their peak hour.

    Used to rank locations. Ties are broken by the lower sensor MAC address, and by the earlier hour.
    """
    return traffic.find_top_sensors_by_city(
        *read_tables(spark, data_dir, "sightings", "sensors", "sites"), places
    )


def traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily device counts per site, flagging those that deviate strongly from the baseline.

    Detects traffic spikes and partial outages. Weekdays and weekends have separate baselines; no score is
    computed if the baseline has fewer than five days.
    """
    return traffic.detect_traffic_anomalies(
        *read_tables(spark, data_dir, "sightings", "sensors")
    )


def site_visits(
    spark: SparkSession, data_dir: str, gap: timedelta = visits.VISIT_GAP
) -> DataFrame:
    """Sessionize each device's sightings into site visits.

    Daily dwell time makes two short visits look like one long one. Here a new visit starts after more than
    ``gap`` of inactivity, and a visit can span midnight.
    """
    return visits.sessionize_site_visits(
        *read_tables(spark, data_dir, "sightings", "sensors"), gap
    )


def peak_occupancy(
    spark: SparkSession, data_dir: str, gap: timedelta = visits.VISIT_GAP
) -> DataFrame:
    """Compute the peak number of concurrent devices per site and day, and when it occurred.

    Used for capacity and safety limits. A device is present from the first to the last sighting of a visit.
    """
    return visits.compute_peak_occupancy(
        *read_tables(spark, data_dir, "sightings", "sensors"), gap
    )


def dwell_without_residents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each site's resident devices (staff phones and equipment), and return dwell metrics excluding them.

    A few devices that stay all day dominate the mean dwell time. A device is resident at a site if it is
    tagged as staff or fixture, or stayed there for four hours on at least five dates.
    """
    sightings, sensors, tags = read_tables(
        spark, data_dir, "sightings", "sensors", "device_tags"
    )
    visitors = materialize(
        residents.aggregate_sensor_visitors(sightings, sensors), "visitors"
    )
    target_dir = resolve_output_dir(spark, output_dir)
    resident_devices = write_table(
        residents.find_residents(visitors, tags), target_dir, "residents"
    )
    return residents.compute_dwell_without_residents(visitors, resident_devices)


def approx_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a compact sketch per site and day, and merge the sketches to estimate unique devices at every level.

    Sites, weeks and the whole network can then be queried without the raw sightings. A device counts once
    per group, even if it appears in several sketches.
    """
    reach_sketches = sketches.build_reach_sketches(
        *read_tables(spark, data_dir, "sightings", "sensors")
    )
    return sketches.reach(
        write_table(
            reach_sketches, resolve_output_dir(spark, output_dir), "reach_summaries"
        )
    )


def approx_dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of dwell time, per site and overall.

    Staff and equipment skew quantiles far less than the mean. Dwell times under one minute are excluded.
    """
    return sketches.estimate_dwell_quantiles(
        *read_tables(spark, data_dir, "sightings", "sensors")
    )
