"""Forecasts each site's hourly unique devices for the coming week."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    expr,
    least,
    lit,
    map_from_entries,
    median,
    sequence,
    struct,
    weekday,
    when,
)

from passerby.functions.times import is_weekend
from passerby.keys import SITE_DAY

_HALF_LIFE_DAYS = 42
# Weights of past days by day type (weekday or weekend), relative to 1 for the same day of the week.
_SAME_DAY_TYPE_WEIGHT = 0.6
_OTHER_DAY_TYPE_WEIGHT = 0.02
# Traffic spikes rarely recur, so daily totals are capped at this multiple of the median for their day type.
_CROWD_FACTOR = 1.5


def forecast_week(hourly: DataFrame, cutoff: date) -> DataFrame:
    """Return ``forecast_devices`` for the 168 hours from ``cutoff``, for every site with earlier sightings.

    ``hourly`` comes from ``count_hourly_site_devices``. Each forecast is a weighted mean of the same hour
    of day over the site's history, with higher weights for recent and similar days. Days without sightings
    are treated as outages and excluded.
    """
    by_hour = map_from_entries(collect_list(struct("hour_of_day", "devices")))
    median_total = median("total").over(
        Window.partitionBy("site_id", is_weekend("seen_date"))
    )
    age = datediff(F.max("seen_date").over(Window.partitionBy("site_id")), "seen_date")
    similarity = (
        when(weekday("seen_date") == weekday("day"), 1.0)
        .when(is_weekend("seen_date") == is_weekend("day"), _SAME_DAY_TYPE_WEIGHT)
        .otherwise(_OTHER_DAY_TYPE_WEIGHT)
    )
    hour_means = [
        f"sum(weight * scale * coalesce(by_hour[{hour}], 0)) / sum(weight)"
        for hour in range(24)
    ]
    return (
        hourly.filter(col("seen_date") < cutoff)
        .groupBy(*SITE_DAY)
        .agg(by_hour.alias("by_hour"), F.sum("devices").alias("total"))
        .withColumns(
            {
                "scale": least(lit(1.0), _CROWD_FACTOR * median_total / col("total")),
                "age": age,
            }
        )
        .withColumn("day", explode(sequence(lit(cutoff), date_add(lit(cutoff), 6))))
        .withColumn("weight", similarity * F.pow(0.5, col("age") / _HALF_LIFE_DAYS))
        .groupBy("site_id", col("day").alias("seen_date"))
        .agg(expr(f"array({', '.join(hour_means)}) AS by_hour"))
        .selectExpr(*SITE_DAY, "posexplode(by_hour) AS (hour_of_day, forecast_devices)")
        .select("site_id", _hour_start(), "forecast_devices")
    )


def with_actuals_and_baseline(forecast: DataFrame, hourly: DataFrame) -> DataFrame:
    """Add each hour's ``actual_devices`` and ``baseline_devices`` (the count one week earlier)."""
    actual = hourly.select(
        "site_id", _hour_start(), col("devices").alias("actual_devices")
    )
    baseline = actual.selectExpr(
        "site_id",
        "hour_start + INTERVAL 7 DAYS AS hour_start",
        "actual_devices AS baseline_devices",
    )
    join_keys = ["site_id", "hour_start"]
    comparison = forecast.join(actual, join_keys, "left").join(
        baseline, join_keys, "left"
    )
    return comparison.fillna(0, ["actual_devices", "baseline_devices"])


def evaluate(comparison: DataFrame) -> dict[str, float | None]:
    """Return the mean squared error of the forecast and of the baseline."""
    errors = [
        expr(f"avg(pow({name}_devices - actual_devices, 2)) AS {name}_mse")
        for name in ("forecast", "baseline")
    ]
    return comparison.agg(*errors).first().asDict()


def _hour_start() -> Column:
    return expr(
        "CAST(seen_date AS TIMESTAMP_NTZ) + hour_of_day * INTERVAL 1 HOUR AS hour_start"
    )
