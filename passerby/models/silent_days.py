"""Imputes a sensor's daily device count from its other dates and from related sensors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from passerby.functions.times import DateRange, date_of, is_weekend
from passerby.operators.visitors import filter_complete_sightings
from passerby.storage import IterationCheckpointer

# (grouping keys, smoothing prior), applied in order. The prior is the device count at which half the adjustment applies.
_ADJUSTMENTS = (
    (("kind", "weekday"), 20),
    (("city", "seen_date"), 400),
    (("place", "is_weekend"), 100),
    (("place", "seen_date"), 15),
    (("sensor_mac",), 5),
)


def build_sensor_day_examples(
    sightings: DataFrame, sensors: DataFrame, sites: DataFrame, period: DateRange
) -> DataFrame:
    """Build one row per date in ``period`` for each sensor that ever reported, with null ``devices`` on missing days.

    About one in seven rows with a count is ``held_out``. A sensor without a site gets its own ``place``.
    """
    daily = filter_complete_sightings(sightings).groupBy(
        "sensor_mac", date_of("seen_at").alias("seen_date")
    )
    daily = daily.agg(count_distinct("device_mac").alias("devices"))
    by_date = map_from_entries(
        collect_list(when(period.holds("seen_date"), struct("seen_date", "devices")))
    )
    return (
        daily.groupBy("sensor_mac")
        .agg(by_date.alias("by_date"))
        .join(sensors.join(sites, "site_id", "left"), "sensor_mac", "left")
        .withColumn("seen_date", explode(sequence(lit(period.first), lit(period.last))))
        .withColumn("devices", try_element_at("by_date", "seen_date"))
        .select(
            "sensor_mac",
            "seen_date",
            "devices",
            expr(
                "devices IS NOT NULL AND (day(seen_date) + ascii(right(sensor_mac, 1))) % 7 = 0 AS held_out"
            ),
            expr(
                "struct(site_id, nvl2(site_id, NULL, sensor_mac) AS sensor_mac) AS place"
            ),
            "kind",
            "city",
            weekday("seen_date").alias("weekday"),
            is_weekend("seen_date").alias("is_weekend"),
        )
    )


def estimate(examples: DataFrame) -> DataFrame:
    """Add ``estimated_devices`` and ``baseline_devices`` (the sensor's mean) without using held-out counts.

    The estimate starts at the sensor's mean and is scaled for each grouping by the smoothed ratio of observed to
    estimated counts. A traffic spike at a site's other sensors therefore also raises the estimate for a missing day.
    """
    df = examples.withColumn("known", when(~col("held_out"), col("devices")))
    sensor_mean = avg("known").over(Window.partitionBy("sensor_mac"))
    # Default to 1: a sensor MAC with no observed counts is usually a misspelt address with a single device.
    initial_estimate = coalesce(sensor_mean, lit(1.0))
    checkpointer = IterationCheckpointer("silent-days")
    df = checkpointer.advance(
        df.withColumns(
            {
                "baseline_devices": zeroifnull(sensor_mean),
                "estimated_devices": initial_estimate,
            }
        )
    )
    for keys, prior in _ADJUSTMENTS:
        df = checkpointer.advance(_apply_group_adjustment(df, keys, prior))
    return df


def evaluate(estimates: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute error of the model and of the baseline on the held-out rows."""
    errors = [
        avg(F.abs(col(f"{name}_devices") - col("devices")))
        for name in ("estimated", "baseline")
    ]
    return dict(
        zip(
            ("model_mae", "baseline_mae"),
            estimates.filter("held_out").agg(*errors).first(),
        )
    )


def _apply_group_adjustment(
    df: DataFrame, keys: Sequence[str], prior: float
) -> DataFrame:
    grouped = df.withColumn("group", struct(*keys))
    factor = f"(sum(known) + {prior}) / (sum(nvl2(known, estimated_devices, 0)) + {prior}) AS factor"
    # Spark can split a skewed partition across tasks only if both sides of the join are shuffled.
    scaled = grouped.join(
        grouped.groupBy("group").agg(expr(factor)).hint("rebalance"), "group"
    )
    return scaled.withColumn(
        "estimated_devices", expr("estimated_devices * nvl(factor, 1)")
    ).select(*df.columns)
