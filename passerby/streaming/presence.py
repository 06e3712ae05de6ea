"""Streaming jobs that track device presence. Results do not depend on line order or batch boundaries."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_union_agg,
    hour,
    isnull,
    lit,
    sequence,
    transform,
    window,
)

from passerby.functions.times import HOUR, minutes_between, seconds_between, slot_start
from passerby.keys import SENSOR_DEVICE, SENSOR_DAY, SITE_DEVICE
from passerby.operators.lines import get_valid_lines
from passerby.operators.visitors import with_site
from passerby.operators.visits import VISIT_GAP, merge_visit_intervals, spans
from passerby.operators.windows import with_previous_row
from passerby.sinks.files import overwrite_metric_partitions
from passerby.sinks.upsert import Layout
from passerby.sources.tables import table_path
from passerby.storage import Folder, cached
from passerby.streaming.job import TableBackedJob, format_duration
from passerby.streaming.memory import RememberingJob, lifetime, memory_layout

_HOUR_PERIOD_TEMPLATE = "concat(DATE({0}), 'T', hour({0}))"
_SITE_WINDOW_KEYS = ["site_id", "window_start"]
_STAY_KEYS = [*SENSOR_DEVICE, "started_at", "ended_at"]

WINDOW_DEVICES = memory_layout(
    "window_devices",
    "site_id BIGINT, window_start TIMESTAMP_NTZ, device_mac STRING",
    _HOUR_PERIOD_TEMPLATE.format("window_start"),
)
WINDOWS = Layout(
    "presence_windows",
    "site_id BIGINT, window_start TIMESTAMP_NTZ, total_sightings BIGINT, devices BIGINT",
    merge={"total_sightings": F.sum, "devices": F.sum},
    period="DATE(window_start)",
)
# Stays are partitioned by end hour. The rare stays longer than this share a single partition.
_LONG_STAY_HOURS = 6
_LONG_STAY_PERIOD = "long"
STAYS = Layout(
    "stays",
    "sensor_mac STRING, device_mac STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, "
    "sightings BIGINT",
    merge={"sightings": F.sum},
    period=f"IF(ended_at - started_at > INTERVAL {_LONG_STAY_HOURS} HOURS, "
    f"'{_LONG_STAY_PERIOD}', {_HOUR_PERIOD_TEMPLATE.format('ended_at')})",
    found_by=SENSOR_DEVICE,
)
PASSAGES = Layout(
    "passages",
    "line_id BIGINT, site_id BIGINT, device_mac STRING, seen_at TIMESTAMP_NTZ, zone STRING, batch BIGINT",
    period=_HOUR_PERIOD_TEMPLATE.format("seen_at"),
    found_by=SITE_DEVICE,
)
CHECKOUTS = Layout(
    "checkouts",
    "line_id BIGINT, site_id BIGINT, device_mac STRING, checkout_at TIMESTAMP_NTZ, entered_at TIMESTAMP_NTZ",
    merge={"entered_at": F.max},
    period="DATE(checkout_at)",
)
DAY_SKETCHES = Layout(
    "day_sketches",
    "sensor_mac STRING, visit_date STRING, total_sightings BIGINT, devices BINARY",
    merge={"total_sightings": F.sum, "devices": hll_union_agg},
    period="visit_date",
)

# 2**13 HyperLogLog registers: at most 8 KB per sensor and date, with a standard error of 1.2%.
_LOG_REGISTERS = 13
_CHECKOUT_SALTS = 64


class LivePresenceJob(RememberingJob):
    """Counts sightings and exact distinct devices per site in sliding windows."""

    needs_arrival_order = False

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        sensors: DataFrame,
        window_duration: timedelta = timedelta(minutes=10),
        slide_duration: timedelta = timedelta(minutes=5),
    ):
        super().__init__(spark, output_dir, WINDOW_DEVICES, [HOUR])
        self._sensors = sensors
        self._window = window(
            "seen_at", format_duration(window_duration), format_duration(slide_duration)
        )
        self._windows = self.table(WINDOWS)

    def parse(self, feed_df: DataFrame) -> DataFrame:
        return with_site(get_valid_lines(feed_df), self._sensors).select(
            *SITE_DEVICE, "seen_at"
        )

    def keyed(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.select(
            "*", self._window["start"].alias("window_start"), *lifetime(HOUR)
        )

    def process(
        self,
        lines_df: DataFrame,
        updates_df: DataFrame,
        prior_state_df: DataFrame,
        batch_id: int,
    ) -> None:
        join_keys = [*_SITE_WINDOW_KEYS, "device_mac"]
        increments_df = (
            updates_df.join(
                prior_state_df.selectExpr(*join_keys, "true AS counted").distinct(),
                join_keys,
                "left",
            )
            .groupBy(*_SITE_WINDOW_KEYS)
            .agg(
                F.sum("sightings").alias("total_sightings"),
                count_if(isnull("counted")).alias("devices"),
            )
        )
        self._windows.upsert(increments_df, batch_id)

    def result(self) -> DataFrame:
        return self._windows.read()


class StaysJob(TableBackedJob):
    """Sessionizes each device's lines into continuous stays at a sensor.

    Each batch is merged with the stored stays that are close in time. When a stay is extended or merged with
    another, it is retracted by a row with negative sightings, which cancels the original in the table.
    """

    needs_arrival_order = False

    def __init__(
        self, spark: SparkSession, output_dir: str, gap: timedelta = VISIT_GAP
    ):
        super().__init__(spark, output_dir)
        self._gap = gap
        self._stays = self.table(STAYS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            spans(get_valid_lines(batch_df), SENSOR_DEVICE, self._gap)
        ) as new_stays_df:
            hour_periods = _hour_periods_in_range(
                "started_at",
                back=self._gap,
                ahead=2 * self._gap + _LONG_STAY_HOURS * HOUR,
            )
            lookup_keys_df = new_stays_df.select(
                *SENSOR_DEVICE,
                explode(array_append(hour_periods, _LONG_STAY_PERIOD)).alias("period"),
            )
            existing_stays_df = self._stays.lookup(lookup_keys_df, batch_id).filter(
                "sightings > 0"
            )
            changes_df = (
                merge_visit_intervals(
                    existing_stays_df.unionByName(new_stays_df),
                    SENSOR_DEVICE,
                    self._gap,
                )
                .unionByName(
                    existing_stays_df.withColumn("sightings", -col("sightings"))
                )
                .groupBy(*_STAY_KEYS)
                .agg(F.sum("sightings").alias("sightings"))
            )
            self._stays.upsert(changes_df.filter("sightings <> 0"), batch_id)

    def result(self) -> DataFrame:
        stays_df = self._stays.read().filter("sightings > 0")
        return stays_df.withColumn(
            "stay_minutes", minutes_between("started_at", "ended_at")
        )


class EntranceToCheckoutJob(TableBackedJob):
    """Matches each checkout line with its device's latest preceding entrance within ``lookback``.

    Either line may arrive first. A match can only move to a later entrance, so upserts keep the maximum time.
    """

    needs_arrival_order = False

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        sensors: DataFrame,
        lookback: timedelta = timedelta(hours=2),
    ):
        super().__init__(spark, output_dir)
        self._sensors = sensors.filter("zone IN ('entrance', 'checkout')")
        self._reach = lookback
        self._passages = self.table(PASSAGES)
        self._checkouts = self.table(CHECKOUTS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        lines_df = with_site(get_valid_lines(batch_df), self._sensors)
        self._passages.upsert(lines_df.withColumn("batch", lit(batch_id)), batch_id)
        salt = expr(f"IF(zone = 'checkout', pmod(hash(line_id), {_CHECKOUT_SALTS}), 0)")
        candidates_df = self._passages_around(batch_id).withColumn("salt", salt)

        # Deduplicate lines for the entrance lookup. Salting spreads the duplicates to avoid skew in the join back.
        event_keys = [*SITE_DEVICE, "seen_at", "zone", "salt"]
        deduplicated_df = candidates_df.groupBy(*event_keys).agg(
            F.max("batch").alias("batch")
        )
        with_entrance_df = with_previous_row(
            deduplicated_df,
            SITE_DEVICE,
            ["batch"],
            self._reach,
            expr("zone = 'entrance'"),
        )
        matches_df = (
            candidates_df.filter("zone = 'checkout'")
            .join(with_entrance_df.drop("batch"), event_keys)
            .filter(f"{batch_id} IN (batch, previous.batch)")
            .selectExpr(
                "line_id",
                *SITE_DEVICE,
                "seen_at AS checkout_at",
                "previous.seen_at AS entered_at",
            )
        )
        self._checkouts.upsert(matches_df, batch_id)

    def result(self) -> DataFrame:
        return self._checkouts.read().withColumn(
            "elapsed_s", seconds_between("entered_at", "checkout_at")
        )

    def _passages_around(self, batch_id: int) -> DataFrame:
        """Return a batch's passages plus its devices' stored passages from the hours within +/- the lookback."""
        new_passages_df = self._passages.written_in(batch_id)
        period = explode(
            _hour_periods_in_range("seen_at", self._reach, self._reach)
        ).alias("period")
        # Spark splits a hot device's skewed partition only if there is a shuffle both before and after the lookup.
        lookup_keys_df = (
            new_passages_df.select(*SITE_DEVICE, period).distinct().hint("rebalance")
        )
        return new_passages_df.unionByName(
            self._passages.lookup(lookup_keys_df, batch_id).hint("rebalance")
        )


class ApproximateDayVisitsJob(TableBackedJob):
    """Counts exact sightings and approximate distinct devices per sensor and date, with no per-device state.

    Results are published as the plain table ``approx_day_visits.parquet``, partitioned by date.
    """

    needs_arrival_order = False

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self._sketches = self.table(DAY_SKETCHES)
        self._published = Folder(spark, table_path(output_dir, "approx_day_visits"))
        self._published.create()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        sketch = hll_sketch_agg("device_mac", _LOG_REGISTERS).alias("devices")
        daily_df = (
            get_valid_lines(batch_df)
            .groupBy(*SENSOR_DAY)
            .agg(count("*").alias("total_sightings"), sketch)
        )
        self._sketches.upsert(daily_df, batch_id)
        affected_df = self._sketches.read(
            periods=self._sketches.periods_of(self._sketches.written_in(batch_id))
        )
        estimate_expr = (
            "least(hll_sketch_estimate(devices), total_sightings) AS approx_devices"
        )
        overwrite_metric_partitions(
            affected_df.selectExpr(*SENSOR_DAY, "total_sightings", estimate_expr),
            self._published.path,
        )

    def result(self) -> DataFrame:
        schema = "sensor_mac STRING, visit_date STRING, total_sightings BIGINT, approx_devices BIGINT"
        published_df = self.spark.read.schema(schema).parquet(self._published.path)
        return published_df.select(*SENSOR_DAY, "total_sightings", "approx_devices")


def _hour_periods_in_range(time_col: str, back: timedelta, ahead: timedelta) -> Column:
    """Return an array of the hourly partition values from ``time_col - back`` to ``time_col + ahead``."""
    first_hour = slot_start(col(time_col) - back, HOUR)
    num_hours = minutes_between(first_hour, col(time_col) + ahead) / 60
    hour_starts = transform(
        sequence(lit(0), num_hours.cast("int")),
        lambda offset: first_hour + lit(HOUR) * offset,
    )
    return transform(
        hour_starts, lambda start: concat_ws("T", start.cast("date"), hour(start))
    )
