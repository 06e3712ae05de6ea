"""Lifetime profiles of sensor-device pairs, updated incrementally by daily loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, expr, lit

from passerby.functions.times import format_date
from passerby.keys import SENSOR_DEVICE
from passerby.operators.lines import get_valid_lines
from passerby.operators.visitors import (
    filter_complete_sightings,
    presence_merge_aggregates,
    presence_aggregates,
)
from passerby.sinks.upsert import Layout, UpsertTable
from passerby.storage import Folder

PROFILES = Layout(
    "device_profiles",
    "sensor_mac STRING, device_mac STRING, load STRING, month INT, "
    "first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, sightings BIGINT, days_heard BIGINT",
    merge={
        "first_seen": F.min,
        "last_seen": F.max,
        "sightings": F.max,
        "days_heard": bit_or,
    },
)
_ARCHIVE_LOAD_ID = "archive"


class DeviceProfileTable:
    """Profile table stored in ``folder``, with a log of applied loads and their row counts.

    Each pair has one row per load and active month, with that month's active days stored as a bitmask. A load
    can therefore be merged without reading other loads, and late-arriving lines never double-count a date.
    A load that has grown is upserted again, which updates its rows monotonically.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._profiles = UpsertTable(spark, folder, PROFILES)
        self._applied = Folder(spark, f"{folder}/applied_loads")

    def start_from(self, sightings: DataFrame) -> None:
        """Backfill the archive as a single load. It must not overlap with lines passed to ``merge_feed``."""
        archive = sightings.withColumn("load", lit(_ARCHIVE_LOAD_ID))
        self._merge(
            filter_complete_sightings(archive),
            self._pending({_ARCHIVE_LOAD_ID: sightings.count()}),
        )

    def applied_loads(self) -> dict[str, int]:
        """Return the number of input rows applied for each load."""
        return {
            load_id: int(count)
            for load_id, count in (name.split("_") for name in self._applied.names())
        }

    def merge_feed(self, feed: DataFrame) -> list[date]:
        """Merge one load per arrival date in ``feed``, skip those already applied, and return the merged dates.

        For each date, the feed must contain either all lines received so far or none. A backlog is aggregated
        in one pass, so the feed is parsed once regardless of how many loads it contains.
        """
        feed = feed.withColumn("load", format_date("received_at"))
        pending = self._pending(dict(feed.groupBy("load").count().collect()))
        self._merge(get_valid_lines(feed.filter(col("load").isin([*pending]))), pending)
        return sorted(map(date.fromisoformat, pending))

    def read(self) -> DataFrame:
        """Return one row per pair with its first and last timestamps, sighting count and active day count."""
        return (
            self._profiles.read()
            .groupBy(*SENSOR_DEVICE, "month")
            .agg(*presence_merge_aggregates(), bit_or("days_heard").alias("days_heard"))
            .groupBy(*SENSOR_DEVICE)
            .agg(
                *presence_merge_aggregates(),
                F.sum(bit_count("days_heard")).alias("active_days"),
            )
            .select(
                *SENSOR_DEVICE, "first_seen", "last_seen", "sightings", "active_days"
            )
        )

    def _pending(self, row_counts: dict[str, int]) -> dict[str, int]:
        applied = self.applied_loads()
        if truncated := sorted(
            load_id
            for load_id, count in row_counts.items()
            if 0 < count < applied.get(load_id, 0)
        ):
            raise ValueError(
                f"only a part of what was applied is left of the loads {', '.join(truncated)}"
            )
        return {
            load_id: count
            for load_id, count in row_counts.items()
            if count > applied.get(load_id, 0)
        }

    def _merge(self, sightings: DataFrame, row_counts: dict[str, int]) -> None:
        if row_counts:
            month = expr("100 * year(seen_at) + month(seen_at) AS month")
            days_bitmask = expr("bit_or(shiftleft(1L, day(seen_at))) AS days_heard")
            summaries = sightings.groupBy("load", *SENSOR_DEVICE, month).agg(
                *presence_aggregates(), days_bitmask
            )
            self._profiles.upsert(summaries, self._profiles.next_batch_id())
        for load_id, count in row_counts.items():
            (self._applied / f"{load_id}_{count:019d}").create()
