"""Tests for column expressions. The session time zone has a DST gap from 02:00 to 03:00 on 2025-03-09."""

from datetime import date

from pyspark.sql.functions import expr, lit

from passerby.functions import numbers, times
from tests.support import parse_test_time


def evaluate(spark, *columns):
    return list(spark.range(1).select(*columns).first())


def timestamp_literal(text):
    return expr(f"TIMESTAMP_NTZ '{parse_test_time(text)}'")


def test_minutes_between_truncates_toward_zero(spark):
    end_times = ["10:00:59.999", "10:01:00", "09:59:06", "09:58:30"]
    minutes = [
        times.minutes_between(timestamp_literal("10:00:00"), timestamp_literal(end))
        for end in end_times
    ]
    assert evaluate(spark, *minutes) == [0, 1, 0, -1]


def test_wall_clock_times_ignore_daylight_saving(spark):
    dst_gap_time = timestamp_literal("2025-03-09 02:30:45")
    assert evaluate(
        spark,
        times.format_time(dst_gap_time),
        times.slot_start(dst_gap_time, times.HALF_MINUTE),
        times.minutes_between(
            timestamp_literal("2025-03-09 01:00:00"),
            timestamp_literal("2025-03-09 04:00:00"),
        ),
    ) == ["02:30:45", parse_test_time("2025-03-09 02:30:30"), 180]


def test_slot_start_rounds_down_before_unix_epoch(spark):
    start = times.slot_start(
        timestamp_literal("1969-12-31 23:59:59"), times.HALF_MINUTE
    )
    assert evaluate(spark, start) == [parse_test_time("1969-12-31 23:59:30")]


def test_parse_date_strict_returns_null_for_invalid_or_malformed_dates(spark):
    date_strings = [
        "2024-02-29",
        "2025-02-29",
        "0000-01-01",
        "2025/03/03",
        "2025-03-03 ",
        "2025-3-3",
    ]
    dates = evaluate(
        spark, *[times.parse_date_strict(lit(text)) for text in date_strings]
    )
    assert dates == [date(2024, 2, 29), None, None, None, None, None]


def test_integer_mean_is_zero_when_count_is_zero(spark):
    means = [
        numbers.integer_mean(lit(total), lit(count))
        for total, count in [(19, 10), (0, 0)]
    ]
    assert evaluate(spark, *means) == [1, 0]
