"""Parsing and validation of raw sensor lines, for batch and streaming DataFrames.

A line contains tab-separated fields: sensor MAC, timestamp, device MAC and, optionally, signal strength. The
timestamp has yyyy-MM-dd at characters 1-10 and HH:mm:ss at 12-19. Its other characters and any extra fields
are ignored. MAC addresses are not normalized.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    expr,
    get,
    inline,
    lit,
    split,
    struct,
    substring,
    transform,
    translate,
    trim,
    when,
)

from passerby.functions.times import SECOND, parse_timestamp_strict
from passerby.keys import ARRIVAL_ORDER

RECORD_LAYOUT = ("sensor_mac", "stamp", "device_mac", "signal")

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"


def line_field(name: str) -> Column:
    """Extract the named field from the ``line`` column, or null if the line has too few fields."""
    return get(split("line", "\t", len(RECORD_LAYOUT) + 1), RECORD_LAYOUT.index(name))


def parse_lines(feed: DataFrame) -> DataFrame:
    """Parse ``line`` into typed columns and add a rejection ``reason``, which is null only for valid lines."""
    raw_timestamp = col("stamp")
    date = substring(raw_timestamp, 1, 10)
    time = substring(raw_timestamp, 12, 8)
    record = struct(*RECORD_LAYOUT, parse_timestamp_strict(date, time).alias("seen_at"))
    # The generator blocks predicate pushdown. Without it, each filter condition would split the line again.
    parsed = feed.withColumns(
        {name: line_field(name) for name in RECORD_LAYOUT}
    ).select(*feed.columns, inline(array(record)))
    reason_sql = """
        CASE WHEN line IS NULL OR line = '' THEN 'empty'
             WHEN device_mac IS NULL THEN 'few_fields'
             WHEN sensor_mac = '' THEN 'no_sensor'
             WHEN device_mac = '' THEN 'no_device'
             WHEN seen_at IS NULL THEN 'bad_time'
        END"""
    signal = col("signal")
    return parsed.withColumns(
        {
            "rssi": when(signal.rlike(r"\A-?[0-9]{1,3}\z"), signal.try_cast("int")),
            "visit_date": date,
            "visit_hour": substring(time, 1, 2),
            "reason": expr(reason_sql),
        }
    ).drop("stamp", "signal")


def get_valid_lines(feed: DataFrame) -> DataFrame:
    """Return the parsed lines that have a sensor, a device and a valid timestamp."""
    return parse_lines(feed).filter("reason IS NULL").drop("reason")


def get_rejected_lines(feed: DataFrame) -> DataFrame:
    """Return the invalid rows of ``feed`` unchanged, with the first rejection ``reason`` that applies."""
    return (
        parse_lines(feed).filter("reason IS NOT NULL").select(*feed.columns, "reason")
    )


def repair_line() -> Column:
    """Normalize the ``line`` column from known alternative sensor formats, without guessing any values.

    If a line has no tabs, the delimiter is a comma, or failing that a space outside the timestamp. The
    timestamp may be padded, contain full-width digits or slashes, or be ten-digit Unix epoch seconds.
    """

    def normalize_field(field: Column, index: Column) -> Column:
        text = translate(trim(field), f"{_FULL_WIDTH_DIGITS}/", "0123456789-")
        epoch_timestamp = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + lit(
            SECOND
        ) * text.try_cast("long")
        return (
            when(index != 1, field)
            .when(text.rlike(r"\A[0-9]{10}\z"), epoch_timestamp.cast("string"))
            .otherwise(text)
        )

    line = col("line")
    sensor, date, time, device, rest = (
        get(split(line, " ", 5), index) for index in range(5)
    )
    tab_delimited = (
        when(line.contains("\t"), line)
        .when(line.contains(","), translate(line, ",", "\t"))
        .when(
            line.contains(" "),
            concat_ws("\t", sensor, concat_ws(" ", date, time), device, rest),
        )
        .otherwise(line)
    )
    return array_join(transform(split(tab_delimited, "\t", 3), normalize_field), "\t")


def arrival_order_struct(*columns: str) -> Column:
    """Build a struct that sorts in arrival order and includes ``columns``; its minimum is the first arrival."""
    return struct(*ARRIVAL_ORDER, *columns)
