"""Audience composition, retention and loyalty metrics per site."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    datediff,
    expr,
    lag,
    lit,
    struct,
    substring,
    unix_date,
    when,
)

from passerby.functions.addresses import ascii_lower, is_random, is_standard
from passerby.functions.numbers import share_of_total
from passerby.functions.times import parse_date_strict, truncate_to_week
from passerby.keys import SITE_DEVICE
from passerby.operators.visitors import (
    dwell_minutes,
    is_shop_visitor,
    get_site_sightings,
    aggregate_site_visitor_days,
    with_site,
)
from passerby.operators.windows import cumulative_window

_MAC_ADDRESS_LENGTH = len("00:00:00:00:00:00")


def weekly_audience_change(sightings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and churned devices per site and week."""
    device_window = Window.partitionBy(*SITE_DEVICE).orderBy("week_start")
    previous_week_window = (
        Window.partitionBy("site_id")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        _get_device_weeks(sightings, sensors)
        .withColumn(
            "days_away", datediff("week_start", lag("week_start").over(device_window))
        )
        .groupBy("site_id", "week_start")
        .agg(
            count("*").alias("devices"),
            expr("count_if(days_away IS NULL) AS first_time"),
            expr("count_if(days_away = 7) AS kept"),
            expr("count_if(days_away > 7) AS won_back"),
        )
        .withColumn("before", F.max("devices").over(previous_week_window))
        .selectExpr(
            "*",
            "coalesce(before, 0) - kept AS lost",
            "(devices - before) / before AS growth",
        )
        .drop("before")
    )


def retention_cohorts(
    sightings: DataFrame, sensors: DataFrame, history: DataFrame
) -> DataFrame:
    """Compute weekly retention per site, with devices grouped into cohorts by the week they were first seen.

    Devices recorded at the site in ``history`` before their cohort week are not new and are excluded.
    """
    known_since = (
        with_site(history, sensors)
        .groupBy(*SITE_DEVICE)
        .agg(F.min(parse_date_strict("add_date")).alias("known_since"))
    )
    cohort_keys = ["site_id", "cohort_week"]
    return (
        _get_device_weeks(sightings, sensors)
        .withColumn(
            "cohort_week", F.min("week_start").over(Window.partitionBy(*SITE_DEVICE))
        )
        .join(known_since, SITE_DEVICE, "left")
        .filter("known_since IS NULL OR known_since >= cohort_week")
        .groupBy(
            *cohort_keys,
            expr("INT(datediff(week_start, cohort_week) DIV 7) AS weeks_later"),
        )
        .agg(count("*").alias("active_devices"))
        .withColumn(
            "cohort_size",
            F.max("active_devices").over(Window.partitionBy(*cohort_keys)),
        )
        .selectExpr(
            *cohort_keys,
            "weeks_later",
            "cohort_size",
            "active_devices",
            "active_devices / cohort_size AS retention",
        )
    )


def return_intervals(sightings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute each site's distribution of days between a device's consecutive shop visits."""
    previous_visit = lag("seen_date").over(
        Window.partitionBy(*SITE_DEVICE).orderBy("seen_date")
    )
    cumulative_returns = F.sum("return_count").over(
        cumulative_window(["site_id"], "gap_days")
    )
    total_returns = F.sum("return_count").over(Window.partitionBy("site_id"))
    return (
        aggregate_site_visitor_days(sightings, sensors)
        .filter(is_shop_visitor())
        .withColumn("gap_days", datediff("seen_date", previous_visit))
        .filter("gap_days IS NOT NULL")
        .groupBy("site_id", "gap_days")
        .agg(
            count("*").alias("return_count"),
            count_distinct("device_mac").alias("devices"),
        )
        .withColumn("cumulative_share", cumulative_returns / total_returns)
    )


def loyalty_segments(
    sightings: DataFrame,
    sensors: DataFrame,
    as_of: date,
    lapsed_after_days: int = 14,
    min_loyal_days: int = 5,
) -> DataFrame:
    """Segment each site's shop visitors by recency (days since last visit) and frequency (visit days)."""
    segment = (
        when(col("days_since") > lapsed_after_days, "lapsed")
        .when(col("visit_days") >= min_loyal_days, "loyal")
        .when(col("visit_days") > 1, "repeat")
        .otherwise("single")
    )
    return (
        aggregate_site_visitor_days(sightings, sensors)
        .filter(is_shop_visitor() & (col("seen_date") <= as_of))
        .groupBy(*SITE_DEVICE)
        .agg(
            count("*").alias("visit_days"),
            F.sum(dwell_minutes()).alias("total_minutes"),
            datediff(lit(as_of), F.max("seen_date")).alias("days_since"),
        )
        .withColumn("segment", segment)
    )


def maker_share(
    sightings: DataFrame, sensors: DataFrame, prefixes: DataFrame
) -> DataFrame:
    """Compute each site's device share by address class (malformed, random, listed, unlisted) and manufacturer.

    The manufacturer is resolved by longest prefix match, using one equi-join per distinct prefix length
    after pre-aggregating devices by address prefix.
    """
    prefix_lookup = (
        prefixes.filter(F.length("prefix") <= _MAC_ADDRESS_LENGTH)
        .groupBy(ascii_lower("prefix").alias("block"))
        .agg(F.min(struct("prefix", "maker")).alias("entry"))
    )
    prefix_lengths = sorted(
        prefix_lookup.agg(collect_set(F.length("block"))).first()[0]
    )

    site_sightings = with_site(sightings.filter("device_mac IS NOT NULL"), sensors)
    special_class = when(~is_standard("address"), "malformed").when(
        is_random("address"), "random"
    )
    address_prefix = when(
        col("odd_class").isNull(),
        substring("address", 1, max(prefix_lengths, default=0)),
    )
    counts = (
        site_sightings.select("site_id", ascii_lower("device_mac").alias("address"))
        .distinct()
        .withColumn("odd_class", special_class)
        .groupBy("site_id", "odd_class", address_prefix.alias("head"))
        .count()
        .withColumn("match", lit(None).cast(prefix_lookup.schema["entry"].dataType))
    )
    for length in prefix_lengths:
        counts = (
            counts.withColumn("block", substring("head", 1, length))
            .join(prefix_lookup, "block", "left")
            .withColumn("match", coalesce("entry", "match"))
            .drop("entry")
        )
    address_class = expr(
        "coalesce(odd_class, nvl2(match, 'listed', 'unlisted')) AS address_class"
    )
    return (
        counts.groupBy("site_id", address_class, col("match.maker").alias("maker"))
        .agg(F.sum("count").alias("devices"))
        .withColumn("share", share_of_total("devices", "site_id"))
    )


def _get_device_weeks(sightings: DataFrame, sensors: DataFrame) -> DataFrame:
    site_sightings = get_site_sightings(sightings, sensors)
    return site_sightings.select(
        *SITE_DEVICE, truncate_to_week("seen_date").alias("week_start")
    ).distinct()
