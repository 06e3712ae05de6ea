"""Running per-device metrics as of each feed line's arrival.

These operators return one row per line, so the input cannot be reduced by aggregation. Non-skewed keys use
one shuffle and a standard window; lines with hot keys stay distributed across all tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lead, lit

from passerby.functions.times import minutes_between, format_time
from passerby.keys import (
    ARRIVAL_ORDER,
    SENSOR_DEVICE,
    VISITOR,
    VISITOR_HOUR,
    order_keys_device_first,
)
from passerby.operators.hot_keys import HotKeys
from passerby.operators.lines import arrival_order_struct, get_valid_lines
from passerby.operators.windows import (
    cumulative_window,
    min_aggregate,
    total,
    with_preceding_aggregates,
)
from passerby.storage import materialize


def with_first_line(
    feed: DataFrame, keys: Sequence[str], lookup: DataFrame | None = None
) -> DataFrame:
    """Return valid lines with a ``first`` struct: the arrival order and ``seen_at`` of each key's first line.

    If given, ``lookup`` is left-joined and must have at most one row per key. Hot keys (at most two per
    task) are aggregated to one row each and broadcast-joined back to their lines. The feed is parsed once,
    with or without hot keys.
    """

    def join_lookup(df: DataFrame) -> DataFrame:
        return df if lookup is None else df.join(lookup, keys, "left")

    keys = order_keys_device_first(keys)
    hot_keys = HotKeys.find(feed, keys)
    lines = (
        get_valid_lines(feed)
        .drop("line")
        .withColumn("hot", hot_keys.is_hot().cast("int"))
    )
    is_hot = col("hot") == 1
    if hot_keys.hashes:
        lines = materialize(lines, "parsed-lines", divided_by="hot")
    first_line = F.min(arrival_order_struct("seen_at"))
    non_hot_lines = join_lookup(
        lines.filter(~is_hot).withColumn(
            "first", first_line.over(Window.partitionBy(*keys))
        )
    )
    hot_first_lines = join_lookup(
        lines.filter(is_hot).groupBy(*keys).agg(first_line.alias("first"))
    )
    return non_hot_lines.unionByName(
        lines.filter(is_hot).join(broadcast(hot_first_lines), keys)
    ).drop("hot")


def running_dwell(feed: DataFrame) -> DataFrame:
    """For each line, compute the device's running daily count and dwell time since its first-arriving line.

    An out-of-order line can produce a negative dwell time.
    """
    hot_keys = HotKeys.find(feed, VISITOR)
    lines = with_preceding_aggregates(
        get_valid_lines(feed),
        order_keys_device_first(VISITOR),
        ARRIVAL_ORDER,
        hot_keys.block(),
        hot_keys.is_hot(),
        earlier_lines=total(lit(1)),
        first_arrival=min_aggregate(arrival_order_struct("seen_at")),
    )
    first_seen = coalesce("first_arrival.seen_at", "seen_at")
    return lines.select(
        "line_id",
        *SENSOR_DEVICE,
        "visit_date",
        (col("earlier_lines") + 1).alias("sightings_so_far"),
        format_time(first_seen).alias("first_time"),
        format_time("seen_at").alias("last_time"),
        minutes_between(first_seen, "seen_at").alias("dwell_minutes"),
    )


def running_counts(feed: DataFrame, prior_counts: DataFrame) -> DataFrame:
    """For each line, compute the running daily and hourly line counts of its sensor-device pair.

    ``prior_counts`` holds the ``sightings`` per visitor and hour that arrived before ``feed``. Counts that
    precede a block are added to its window as offset rows, which have a null arrival time and so sort first.
    """
    hot_keys = HotKeys.find(feed, VISITOR)
    lines = get_valid_lines(feed).withColumns(
        {"block": hot_keys.block(), "sightings": lit(1)}
    )
    day_keys = [*order_keys_device_first(VISITOR), "block"]
    return (
        lines.unionByName(
            _count_prior_sightings(lines, prior_counts, hot_keys),
            allowMissingColumns=True,
        )
        .select(
            "line_id",
            *SENSOR_DEVICE,
            "visit_date",
            "visit_hour",
            F.sum("sightings")
            .over(cumulative_window(day_keys, *ARRIVAL_ORDER))
            .alias("day_count"),
            F.sum("sightings")
            .over(cumulative_window([*day_keys, "visit_hour"], *ARRIVAL_ORDER))
            .alias("hour_count"),
        )
        .filter("line_id IS NOT NULL")
    )


def flag_new_sightings(feed: DataFrame, history: DataFrame) -> DataFrame:
    """Flag whether each line's sensor-device pair is in ``history``, is registered by the line, or is new that day.

    The first line of an unknown pair registers it, and the pair is new on that line's date only.
    """
    return with_first_line(
        feed, SENSOR_DEVICE, history.selectExpr(*SENSOR_DEVICE, "true AS known")
    ).selectExpr(
        "line_id",
        *SENSOR_DEVICE,
        "visit_date",
        "known IS NOT NULL AS in_history",
        "known IS NULL AND line_id = first.line_id AS registers",
        "known IS NULL AND DATE(seen_at) = DATE(first.seen_at) AS is_new",
    )


def _count_prior_sightings(
    lines: DataFrame, prior_counts: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Count the ``sightings`` that arrived before each ``block``, per visitor and hour."""
    block_counts = (
        lines.filter(hot_keys.is_hot())
        .groupBy(*VISITOR_HOUR, "block")
        .agg(count("*").alias("sightings"))
    )
    block_window = Window.partitionBy(*VISITOR_HOUR).orderBy("block")
    hot_key_offsets = (
        block_counts.unionByName(
            prior_counts.filter(hot_keys.is_hot()).withColumn("block", lit(-1))
        )
        .withColumn("sightings", F.sum("sightings").over(block_window))
        .withColumn(
            "holds_until",
            lead("block", default=len(hot_keys.cuts) + 1).over(block_window),
        )
        .selectExpr(
            *VISITOR_HOUR,
            "sightings",
            "explode(sequence(block + 1, holds_until)) AS block",
        )
    )
    return (
        prior_counts.filter(~hot_keys.is_hot())
        .withColumn("block", lit(0))
        .unionByName(hot_key_offsets)
    )
