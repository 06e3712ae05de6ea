"""The four published metrics: daily visits, hourly visits, dwell time, and new versus returning devices.

Each metric is a sum of per-visitor measures. The batch operators here and the streaming job aggregate the
same measures, which keeps backfills consistent with the live tables.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from passerby.functions.numbers import integer_mean
from passerby.functions.times import parse_date_strict
from passerby.keys import (
    SENSOR_DEVICE,
    SENSOR_DAY,
    SENSOR_HOUR,
    order_keys_device_first,
)
from passerby.operators.visitors import (
    DEFAULT_THRESHOLDS,
    DwellThresholds,
    dwell_minutes,
    aggregate_visitor_days,
    aggregate_visitor_hours,
)


def visit_measures() -> dict[str, Column]:
    return {"total_sightings": col("sightings"), "unique_devices": lit(1)}


def dwell_measures(
    minutes: Column, thresholds: DwellThresholds = DEFAULT_THRESHOLDS
) -> dict[str, Column]:
    """Return the per-visitor dwell measures.

    Short or null dwell times contribute zeros instead of being filtered out, so a day without stays keeps its row.
    """
    is_passer_by = minutes >= thresholds.passer_by
    return {
        "passenger_flow": when(is_passer_by, 1).otherwise(0),
        "shop_count": when(minutes >= thresholds.shop_visitor, 1).otherwise(0),
        "passer_minutes": when(is_passer_by, minutes).otherwise(0),
    }


def new_old_measures(is_new: Column) -> dict[str, Column]:
    return {
        "new_devices": when(is_new, 1).otherwise(0),
        "old_devices": when(is_new, 0).otherwise(1),
    }


def sum_measures(
    measures: Mapping[str, Column], weight: str | None = None
) -> list[Column]:
    """Return a sum expression for each measure, optionally weighted by the ``weight`` column."""
    return [
        F.sum(measure if weight is None else measure * col(weight)).alias(name)
        for name, measure in measures.items()
    ]


def mean_dwell_minutes() -> Column:
    """Return the mean passer-by dwell in whole minutes from summed :func:`dwell_measures`, or 0 with no passers-by."""
    return integer_mean("passer_minutes", "passenger_flow")


def day_visits(sightings: DataFrame) -> DataFrame:
    """Count sightings and unique devices per sensor and date."""
    return (
        aggregate_visitor_days(sightings)
        .groupBy(*SENSOR_DAY)
        .agg(*sum_measures(visit_measures()))
    )


def hour_visits(sightings: DataFrame) -> DataFrame:
    """Count sightings and unique devices per sensor, date and hour of day."""
    return (
        aggregate_visitor_hours(sightings)
        .groupBy(*SENSOR_HOUR)
        .agg(*sum_measures(visit_measures()))
    )


def dwell_traffic(
    sightings: DataFrame, thresholds: DwellThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute passers-by, shop visitors and mean dwell time per sensor and date. Dwell never crosses midnight."""
    return aggregate_dwell(aggregate_visitor_days(sightings), thresholds)


def aggregate_dwell(
    visitor_days: DataFrame, thresholds: DwellThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute :func:`dwell_traffic` from input with one row per sensor, date and device."""
    return (
        visitor_days.groupBy(*SENSOR_DAY)
        .agg(*sum_measures(dwell_measures(dwell_minutes(), thresholds)))
        .select(
            *SENSOR_DAY,
            "passenger_flow",
            "shop_count",
            mean_dwell_minutes().alias("avg_duration_minute")
        )
    )


def new_old_devices(sightings: DataFrame, history: DataFrame) -> DataFrame:
    """Count new and returning devices per sensor and date, including dates that ``history`` already covers.

    A sensor-device pair is new on the date of its first sighting, unless its history entry has an earlier
    or unparseable date.
    """
    return aggregate_new_old_devices(aggregate_visitor_days(sightings), history)


def aggregate_new_old_devices(visitor_days: DataFrame, history: DataFrame) -> DataFrame:
    """Compute :func:`new_old_devices` from input with one row per sensor, date and device."""
    join_keys = order_keys_device_first(SENSOR_DEVICE)
    first_date = F.min("seen_date").over(Window.partitionBy(*join_keys))
    known_pairs = history.select(
        *SENSOR_DEVICE,
        parse_date_strict("add_date").alias("added_on"),
        lit(True).alias("known")
    )
    is_new = expr(
        "seen_date = first_date AND (known IS NULL OR added_on >= first_date)"
    )
    return (
        visitor_days.withColumn("first_date", first_date)
        .join(known_pairs, join_keys, "left")
        .groupBy(*SENSOR_DAY)
        .agg(*sum_measures(new_old_measures(is_new)))
    )
