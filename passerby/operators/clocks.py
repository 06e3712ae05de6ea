"""Measures and corrects sensor clock skew relative to the receiver's clock."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, zeroifnull

from passerby.functions.times import DAY, HOUR, MINUTE, SECOND, slot_number
from passerby.keys import ARRIVAL_ORDER, SENSOR_DEVICE, SENSOR_DAY
from passerby.operators.hot_keys import HotKeys
from passerby.operators.lines import get_valid_lines
from passerby.operators.windows import max_aggregate, total, with_preceding_aggregates
from passerby.storage import materialize

_SECONDS_PER_HOUR = HOUR // SECOND
_SECONDS_PER_DAY = DAY // SECOND


def late_lines_report(feed: DataFrame) -> DataFrame:
    """Count early, late and out-of-order lines per sensor and date."""
    hot_keys = HotKeys.find(feed, SENSOR_DAY)
    lines = with_preceding_aggregates(
        get_valid_lines(feed),
        SENSOR_DAY,
        ARRIVAL_ORDER,
        hot_keys.block(),
        hot_keys.is_hot(),
        latest=max_aggregate("seen_at"),
    )
    return (
        lines.withColumn("lag", _lag_seconds())
        .groupBy(*SENSOR_DAY)
        .agg(
            count("*").alias("total_lines"),
            expr("count_if(lag < 0) AS early_lines"),
            expr(f"count_if(lag > {_SECONDS_PER_HOUR}) AS over_hour"),
            expr(f"count_if(lag > {_SECONDS_PER_DAY}) AS over_day"),
            F.max("lag").alias("max_delay_s"),
            expr("count_if(seen_at < latest) AS out_of_order"),
        )
    )


def clock_offsets(feed: DataFrame, tolerance: timedelta = MINUTE) -> DataFrame:
    """Compute each sensor's median lag and count the lines that clock skew puts in the wrong hour or date.

    Whether a correction moves a line to another hour or date depends only on its second of the day, so
    lines are pre-aggregated to counts per second before the join with the sensor medians.
    """
    timings = {
        "lag": _lag_seconds(),
        "second": slot_number("seen_at", SECOND) % _SECONDS_PER_DAY,
    }
    lines = get_valid_lines(feed).withColumns(timings)
    counts = lines.groupingSets(
        [["sensor_mac", name] for name in timings], "sensor_mac", *timings
    ).count()
    counts = materialize(counts, "timings")
    medians = _compute_median_lags(
        counts.filter("lag IS NOT NULL").drop("second"), tolerance
    )

    def count_in_wrong_period(period_seconds: int) -> Column:
        crosses_boundary = f"floor((second + median_lag_s) / {period_seconds}) <> second DIV {period_seconds}"
        return expr(f"sum(IF(clock_wrong AND {crosses_boundary}, count, 0))")

    return (
        counts.filter("second IS NOT NULL")
        .join(medians, "sensor_mac")
        .groupBy(*medians.columns)
        .agg(
            count_in_wrong_period(_SECONDS_PER_HOUR).alias("wrong_hour_lines"),
            count_in_wrong_period(_SECONDS_PER_DAY).alias("wrong_date_lines"),
        )
    )


def correct_clock_skew(feed: DataFrame, tolerance: timedelta = MINUTE) -> DataFrame:
    """Return valid lines as sightings, shifting ``seen_at`` by the median lag for sensors with clock skew."""
    lines = get_valid_lines(feed)
    lag_counts = materialize(
        lines.groupBy("sensor_mac", _lag_seconds().alias("lag")).count(), "lags"
    )
    skewed_clocks = materialize(
        _compute_median_lags(lag_counts, tolerance).filter("clock_wrong"),
        "wrong-clocks",
    )
    seen_at = col("seen_at") + lit(SECOND) * zeroifnull("median_lag_s")
    corrected = lines.join(skewed_clocks, "sensor_mac", "left").select(
        *SENSOR_DEVICE, seen_at.alias("seen_at")
    )
    # Without the rebalance, a downstream aggregation by sensor would disable Spark's skew join optimisation.
    return corrected.hint("rebalance")


def _compute_median_lags(lag_counts: DataFrame, tolerance: timedelta) -> DataFrame:
    """Compute each sensor's lower median lag from its line ``count`` per ``lag``."""
    line_counts = lag_counts.groupBy("sensor_mac").agg(
        F.sum("count").alias("total_lines")
    )
    return (
        with_preceding_aggregates(
            lag_counts,
            ["sensor_mac"],
            ["lag"],
            expr(f"lag DIV {_SECONDS_PER_DAY}"),
            smaller=total("count"),
        )
        .join(line_counts, "sensor_mac")
        .filter("(total_lines + 1) DIV 2 BETWEEN smaller + 1 AND smaller + count")
        .selectExpr(
            "sensor_mac",
            "total_lines",
            "lag AS median_lag_s",
            f"abs(lag) > {tolerance // SECOND} AS clock_wrong",
        )
    )


def _lag_seconds() -> Column:
    """Return arrival time minus event time, both truncated to whole seconds."""
    return slot_number("received_at", SECOND) - slot_number("seen_at", SECOND)
