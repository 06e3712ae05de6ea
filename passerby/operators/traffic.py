"""Traffic reports for sensors, sites and cities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lead,
    least,
    lit,
    map_from_entries,
    median,
    row_number,
    struct,
    try_divide,
    when,
)

from passerby.functions.numbers import share_of_total
from passerby.functions.signals import max_valid_rssi, rssi_to_metres
from passerby.functions.times import is_weekend
from passerby.keys import SENSOR_DEVICE, SITE_DAY, SITE_DEVICE, order_keys_device_first
from passerby.operators.visitors import (
    dwell_minutes,
    active_hours_bitmask,
    is_passer_by,
    is_shop_visitor,
    count_hourly_site_devices,
    aggregate_site_visitor_days,
    aggregate_visitor_days,
    with_site,
)
from passerby.operators.windows import cumulative_window

DWELL_BAND_STARTS = (0, 1, 5, 10, 30, 60, 240)
TRAILING_DAYS = (1, 7, 28)
ROLLUP_LEVELS = {
    "site_day": ("city", "site_id", "seen_date"),
    "site": ("city", "site_id"),
    "city_day": ("city", "seen_date"),
    "city": ("city",),
    "day": ("seen_date",),
    "all": (),
}

# Converts the median absolute deviation of normally distributed data to its standard deviation.
_MAD_TO_STDDEV = 1.4826


def compute_site_funnel(sightings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Count devices, passers-by, and shop, checkout and returning visitors per site and date."""
    at_checkout = expr("bool_or(zone <=> 'checkout') AS at_checkout")
    is_returning = col("seen_date") > F.min("seen_date").over(
        Window.partitionBy(*SITE_DEVICE)
    )
    return (
        aggregate_site_visitor_days(sightings, sensors, at_checkout)
        .withColumns({"came_before": is_returning, "shopped": is_shop_visitor()})
        .groupBy(*SITE_DAY)
        .agg(
            count("*").alias("devices"),
            count_if(is_passer_by()).alias("passers_by"),
            expr("count_if(shopped) AS shop_visitors"),
            expr("count_if(shopped AND at_checkout) AS checkout_visitors"),
            expr("count_if(shopped AND came_before) AS returning_visitors"),
        )
        .withColumn("capture_rate", try_divide("shop_visitors", "passers_by"))
    )


def compute_traffic_rollup(
    sightings: DataFrame, sensors: DataFrame, sites: DataFrame
) -> DataFrame:
    """Count sightings and exact unique devices at each of ``ROLLUP_LEVELS``."""
    visitors = aggregate_site_visitor_days(sightings, sensors).join(
        sites.select("site_id", "city"), "site_id", "left"
    )
    return (
        expand_grouping_sets(visitors, ROLLUP_LEVELS)
        .groupBy("level", "city", *SITE_DAY)
        .agg(
            F.sum("sightings").alias("total_sightings"),
            count_distinct("device_mac").alias("unique_devices"),
        )
    )


def expand_grouping_sets(df: DataFrame, levels: dict[str, Sequence[str]]) -> DataFrame:
    """Repeat each row once per named ``level``, setting dimensions outside that grouping set to null."""
    dimensions = {column for columns in levels.values() for column in columns}
    masked_dimensions = {
        column: when(
            col("level").isin([level for level in levels if column in levels[level]]),
            col(column),
        )
        for column in dimensions
    }
    return df.withColumn("level", explode(lit(list(levels)))).withColumns(
        masked_dimensions
    )


def compute_dwell_histogram(
    sightings: DataFrame, band_starts: Sequence[int] = DWELL_BAND_STARTS
) -> DataFrame:
    """Return the device count, share and at-or-above count per sensor, date and dwell band (in minutes)."""
    if min(band_starts, default=None) != 0:
        raise ValueError("the lowest dwell band must start at 0 minutes")
    band_start = lit(0)
    for start in sorted(band_starts):
        band_start = when(col("dwell") >= start, start).otherwise(band_start)
    day_keys = ["sensor_mac", "seen_date"]
    return (
        aggregate_visitor_days(sightings)
        .withColumn("dwell", dwell_minutes())
        .groupBy(*day_keys, band_start.alias("band_start"))
        .agg(count("*").alias("devices"))
        .withColumn("share", share_of_total("devices", *day_keys))
        .withColumn(
            "devices_at_least",
            F.sum("devices").over(cumulative_window(day_keys, desc("band_start"))),
        )
    )


def count_nearby_visitors(sightings: DataFrame, radius_m: float) -> DataFrame:
    """Count devices and shop visitors per sensor and date, both in total and within ``radius_m``.

    A device's minimum distance is estimated from its strongest valid RSSI on that date.
    """
    is_nearby = rssi_to_metres("rssi") <= radius_m
    return (
        aggregate_visitor_days(sightings, max_valid_rssi())
        .groupBy("sensor_mac", "seen_date")
        .agg(
            count("*").alias("devices"),
            count_if(is_nearby).alias("near_devices"),
            count_if(is_shop_visitor()).alias("shop_count"),
            count_if(is_shop_visitor() & is_nearby).alias("near_shop_count"),
        )
    )


def count_rolling_active_devices(
    sightings: DataFrame, window_days: Sequence[int] = TRAILING_DAYS
) -> DataFrame:
    """Count exact unique devices per sensor over each trailing window, for every date with a sighting.

    Each device is counted by its latest visit in the window, so a visit applies from its date until the
    device's next visit. Visits are pre-aggregated to counts before being exploded across those dates.
    """
    next_date = lead("seen_date").over(
        Window.partitionBy(*order_keys_device_first(SENSOR_DEVICE)).orderBy("seen_date")
    )
    rolling_counts = [
        expr(f"sum(IF(age < {days}, count, 0)) AS devices_{days}d")
        for days in window_days
    ]
    return (
        aggregate_visitor_days(sightings)
        .withColumn(
            "counts_for", least(datediff(next_date, "seen_date"), lit(max(window_days)))
        )
        .groupBy("sensor_mac", "seen_date", "counts_for")
        .count()
        .withColumn("age", expr("explode(sequence(0, counts_for - 1))"))
        .groupBy("sensor_mac", date_add("seen_date", "age").alias("seen_date"))
        .agg(*rolling_counts, expr("bool_or(age = 0) AS heard"))
        .filter("heard")
        .drop("heard")
    )


def compute_hour_of_week_profile(sightings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return each site's mean and maximum device count for all 168 hours of the week, over dates with data."""
    devices_by_hour = map_from_entries(collect_list(struct("hour_of_day", "devices")))
    hour_of_week = expr("explode(sequence(0, 7 * 24 - 1))")
    device_count = expr(
        "IF(weekday = weekday(seen_date) + 1, coalesce(by_hour[hour_of_day], 0), NULL)"
    )
    return (
        count_hourly_site_devices(sightings, sensors)
        .groupBy(*SITE_DAY)
        .agg(devices_by_hour.alias("by_hour"))
        .withColumn("hour_of_week", hour_of_week)
        .selectExpr(
            "*",
            "INT(hour_of_week DIV 24 + 1) AS weekday",
            "hour_of_week % 24 AS hour_of_day",
        )
        .groupBy("site_id", "weekday", "hour_of_day")
        .agg(
            count(device_count).alias("observed_days"),
            avg(device_count).alias("mean_devices"),
            F.max(device_count).alias("max_devices"),
        )
    )


def compute_after_hours_traffic(
    sightings: DataFrame, sensors: DataFrame, sites: DataFrame
) -> DataFrame:
    """Count all devices, those seen after hours, and those seen only after hours, per site and date.

    A closing hour earlier than the opening hour falls after midnight, and equal hours mean always open.
    Sites with unknown opening hours are excluded.
    """
    hour_range_mask = "abs(shiftleft(1, close_hour) - shiftleft(1, open_hour))"
    closed_hours_mask = f"IF(open_hour < close_hour, ~{hour_range_mask}, {hour_range_mask}) AS closed_hours"
    sites_with_hours = sites.filter(
        "open_hour BETWEEN 0 AND 23 AND close_hour BETWEEN 0 AND 23"
    )
    return (
        aggregate_site_visitor_days(sightings, sensors, active_hours_bitmask())
        .groupBy(*SITE_DAY, "hours_heard")
        .count()
        .join(sites_with_hours.selectExpr("site_id", closed_hours_mask), "site_id")
        .groupBy(*SITE_DAY)
        .agg(
            F.sum("count").alias("devices"),
            expr(
                "sum(IF(hours_heard & closed_hours <> 0, count, 0)) AS heard_while_closed"
            ),
            expr(
                "sum(IF(hours_heard & closed_hours = hours_heard, count, 0)) AS only_while_closed"
            ),
        )
    )


def find_top_sensors_by_city(
    sightings: DataFrame, sensors: DataFrame, sites: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` sensors by shop visitor count per city and date, with their peak hour."""
    hourly_counts_sql = ", ".join(
        f"sum(getbit(hours_heard, {hour}))" for hour in range(24)
    )
    sensor_days = (
        aggregate_visitor_days(sightings)
        .groupBy("sensor_mac", "seen_date")
        .agg(
            count_if(is_shop_visitor()).alias("shop_count"),
            expr(f"array({hourly_counts_sql}) AS by_hour"),
        )
        .filter("shop_count > 0")
    )
    rank_window = Window.partitionBy("city", "seen_date").orderBy(
        desc("shop_count"), "sensor_mac"
    )
    return (
        with_site(sensor_days, sensors)
        .join(sites.filter("city IS NOT NULL"), "site_id")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .selectExpr(
            "city",
            "seen_date",
            "place",
            "sensor_mac",
            "shop_count",
            "INT(array_position(by_hour, array_max(by_hour)) - 1) AS peak_hour",
            "array_max(by_hour) AS peak_hour_devices",
        )
    )


def detect_traffic_anomalies(
    sightings: DataFrame,
    sensors: DataFrame,
    threshold: float = 3.5,
    min_baseline_days: int = 5,
) -> DataFrame:
    """Score each site's daily device count against its own weekday or weekend median.

    Uses a robust z-score, so outliers do not inflate the scale they are measured against.
    """
    baseline_window = Window.partitionBy("site_id", "weekend")
    deviation = col("devices") - col("usual_devices")
    scale = greatest(
        _MAD_TO_STDDEV * median(F.abs(deviation)).over(baseline_window), lit(1.0)
    )
    return (
        aggregate_site_visitor_days(sightings, sensors)
        .groupBy(*SITE_DAY)
        .agg(count("*").alias("devices"))
        .withColumn("weekend", is_weekend("seen_date"))
        .withColumn("usual_devices", median("devices").over(baseline_window))
        .withColumn(
            "score",
            when(
                count("*").over(baseline_window) >= min_baseline_days, deviation / scale
            ),
        )
        .withColumn("is_anomaly", coalesce(F.abs("score") > threshold, lit(False)))
        .drop("weekend")
    )
