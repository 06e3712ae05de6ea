"""Audience composition, retention and overlap between sites."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from passerby.operators import audience, clusters, overlap
from passerby.sources.tables import read_tables


def weekly_audience_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each site's week-over-week change into new, retained, reactivated and churned devices.

    Shows whether a change is driven by acquisition or retention. Weeks start on Monday.
    """
    return audience.weekly_audience_change(
        *read_tables(spark, data_dir, "sightings", "sensors")
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention per site, with devices grouped into cohorts by first-seen week.

    Shows whether new visitors become regulars. Devices with an earlier history entry are excluded.
    """
    return audience.retention_cohorts(
        *read_tables(spark, data_dir, "sightings", "sensors", "device_history")
    )


def return_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of days between a shop visitor's consecutive visits to a site.

    Helps determine how long a visitor must be inactive to count as churned.
    """
    return audience.return_intervals(
        *read_tables(spark, data_dir, "sightings", "sensors")
    )


def loyalty_segments(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 3, 30)
) -> DataFrame:
    """Segment each site's shop visitors into single, repeat, loyal and lapsed.

    A visitor is lapsed if inactive for more than 14 days at ``as_of``. Otherwise, repeat requires at least
    two visit days and loyal at least five.
    """
    return audience.loyalty_segments(
        *read_tables(spark, data_dir, "sightings", "sensors"), as_of
    )


def maker_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's device share by manufacturer, along with the share of randomized MAC addresses.

    A phone appears new each time it randomizes its address, so a high randomized share inflates new-device counts.
    """
    return audience.maker_share(
        *read_tables(spark, data_dir, "sightings", "sensors", "mac_prefixes")
    )


def visitor_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count shop visitors as parties, which are clusters of devices that repeatedly visit together.

    A phone and a watch, or a couple, count as one customer. Two devices are linked if they arrived and left
    within 30 seconds of each other on two dates. Each connected component is a party.
    """
    return clusters.visitor_parties(
        *read_tables(spark, data_dir, "sightings", "sensors")
    )


def site_overlap(
    spark: SparkSession, data_dir: str, max_sites: int = overlap.MAX_SITES_PER_VISITOR
) -> DataFrame:
    """Compute the device overlap for each pair of sites.

    Reveals cross-shopping and sites that compete for the same audience. An address seen at more than
    ``max_sites`` sites is treated as a placeholder rather than a visitor.
    """
    return overlap.compute_site_overlap(
        *read_tables(spark, data_dir, "sightings", "sensors"), max_sites
    )


def trade_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sites that share more visitors with each other than with the rest of the network.

    Supports campaign and site planning based on observed visitor behavior rather than city boundaries.
    """
    return overlap.cluster_trade_areas(
        *read_tables(spark, data_dir, "sightings", "sensors")
    )
