"""Streaming jobs that track per-device state. All of them require the feed in arrival order."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    make_interval,
    row_number,
    session_window,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from passerby.functions.times import DAY, HOUR, SECOND, as_utc_timestamp
from passerby.keys import ARRIVAL_ORDER, SENSOR_DEVICE, VISITOR, order_keys_device_first
from passerby.operators.arrivals import running_counts
from passerby.operators.lines import arrival_order_struct, get_valid_lines
from passerby.operators.visitors import (
    dwell_minutes,
    is_shop_visitor,
    presence_merge_aggregates,
)
from passerby.operators.windows import cumulative_window
from passerby.sinks.upsert import Layout
from passerby.storage import Folder, cached
from passerby.streaming.job import (
    LOCAL_SESSION_MERGE_CONF,
    ROCKSDB_STATE_CONF,
    FeedJob,
    format_duration,
)
from passerby.streaming.memory import (
    VISITOR_COUNTERS,
    WHOLE_DAY,
    RememberingJob,
    lifetime,
    memory_layout,
)
from passerby.streaming.registry import PairRegistry

_VISITOR_SCHEMA = "sensor_mac STRING, visit_date STRING, device_mac STRING"

RUNNING_COUNTS = Layout(
    "running_counts",
    "line_id BIGINT, sensor_mac STRING, device_mac STRING, visit_date STRING, visit_hour STRING, "
    "day_count BIGINT, hour_count BIGINT",
    period="visit_date",
)
VISITOR_SPANS = memory_layout("visitor_spans", _VISITOR_SCHEMA, "visit_date")
SHOP_VISITOR_EVENTS = Layout(
    "shop_visitor_events",
    f"{_VISITOR_SCHEMA}, line_id BIGINT, received_at TIMESTAMP_NTZ, dwell_minutes BIGINT, in_history BOOLEAN",
    period="visit_date",
)

_COUNTER_KEYS = [*SENSOR_DEVICE, "period"]
_SESSION_COLUMNS = ["opened_at", "last_arrival", "sightings"]
_SESSION_SCHEMA = (
    "sensor_mac STRING, device_mac STRING, period STRING, "
    "opened_at TIMESTAMP_NTZ, last_arrival TIMESTAMP_NTZ, sightings BIGINT"
)


class RunningCountsJob(RememberingJob):
    """Appends, for every line, the running daily and hourly sighting counts of its sensor-device pair."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir, VISITOR_COUNTERS, [DAY, HOUR])
        self._lines = self.table(RUNNING_COUNTS)

    def parse(self, feed_df: DataFrame) -> DataFrame:
        return feed_df

    def keyed(self, lines_df: DataFrame) -> DataFrame:
        day_struct = struct(lit(WHOLE_DAY).alias("visit_hour"), *lifetime(DAY))
        hour_struct = struct("visit_hour", *lifetime(HOUR))
        return get_valid_lines(lines_df).select(
            *VISITOR, "seen_at", inline(array(day_struct, hour_struct))
        )

    def process(
        self,
        lines_df: DataFrame,
        updates_df: DataFrame,
        prior_state_df: DataFrame,
        batch_id: int,
    ) -> None:
        # State is loaded only for the batch's hours. The remainder of the daily count is treated as one extra hour.
        counts_df = prior_state_df.select(*VISITOR, "visit_hour", "sightings")
        hourly_counts_df = counts_df.filter(col("visit_hour") != WHOLE_DAY)
        initial_counts_df = counts_df.union(
            hourly_counts_df.select(*VISITOR, lit(WHOLE_DAY), -col("sightings"))
        )
        initial_counts_df = initial_counts_df.groupBy(*VISITOR, "visit_hour").agg(
            F.sum("sightings").alias("sightings")
        )
        self._lines.upsert(running_counts(lines_df, initial_counts_df), batch_id)

    def result(self) -> DataFrame:
        return self._lines.read()


class ShopVisitorEventsJob(RememberingJob):
    """Appends one event per visitor and date, for the first line that qualifies the device as a shop visitor."""

    needs_times = True

    def __init__(self, spark: SparkSession, output_dir: str, history: DataFrame):
        super().__init__(spark, output_dir, VISITOR_SPANS, [DAY])
        self._events = self.table(SHOP_VISITOR_EVENTS)
        self._registry = PairRegistry(spark, output_dir)
        self._registry.load(history)

    def parse(self, feed_df: DataFrame) -> DataFrame:
        return get_valid_lines(feed_df).select(*VISITOR, "seen_at", *ARRIVAL_ORDER)

    def keyed(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.select(*VISITOR, "seen_at", *lifetime(DAY, with_times=True))

    def process(
        self,
        lines_df: DataFrame,
        updates_df: DataFrame,
        prior_state_df: DataFrame,
        batch_id: int,
    ) -> None:
        # Only a timestamp's first arrival can extend a span, so deduplicate to at most one row per visitor per second.
        deduplicated_df = lines_df.groupBy(
            *order_keys_device_first(VISITOR), "seen_at"
        ).agg(F.min(arrival_order_struct()).alias("first"))
        prior_spans_df = prior_state_df.groupBy(*VISITOR).agg(
            *presence_merge_aggregates()
        )
        with cached(
            _find_threshold_crossings(
                deduplicated_df.select(*VISITOR, "seen_at", "first.*"), prior_spans_df
            )
        ) as events_df:
            known_pairs_df = self._registry.table.lookup(
                events_df.select(*SENSOR_DEVICE)
            ).selectExpr(*SENSOR_DEVICE, "true AS in_history")
            self._events.upsert(
                events_df.join(known_pairs_df, SENSOR_DEVICE, "left").fillna(
                    {"in_history": False}
                ),
                batch_id,
            )

    def result(self) -> DataFrame:
        return self._events.read()


class CounterSessionsJob(FeedJob):
    """Counts each sensor-device pair's lines per day and hour, resetting counters after an idle timeout.

    Each counter lifetime is a session window over arrival time. Once the watermark passes its timeout, the
    session is evicted from state and appended to a table. Open sessions are read from the checkpointed state.
    """

    settings = ROCKSDB_STATE_CONF | LOCAL_SESSION_MERGE_CONF

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        day_timeout: timedelta = DAY,
        hour_timeout: timedelta = HOUR,
    ):
        super().__init__(spark, output_dir)
        self._periods = {
            "visit_date": day_timeout,
            "concat(visit_date, ' ', visit_hour)": hour_timeout,
        }

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        counter_structs = [
            struct(
                expr(period_expr).alias("period"),
                lit(timeout // SECOND).alias("timeout"),
            )
            for period_expr, timeout in self._periods.items()
        ]
        sessions_df = (
            get_valid_lines(feed_df)
            .select(*SENSOR_DEVICE, "received_at", inline(array(*counter_structs)))
            .withColumn("clock", as_utc_timestamp("received_at"))
            # The next batch may contain more lines with the same arrival time, which can still extend a session.
            .withWatermark("clock", format_duration(SECOND))
            .groupBy(
                session_window("clock", make_interval(secs="timeout")),
                *order_keys_device_first(_COUNTER_KEYS),
            )
            .agg(
                F.min("received_at").alias("opened_at"),
                F.max("received_at").alias("last_arrival"),
                count("*").alias("sightings"),
            )
        )
        return {
            "lives": self.file_writer(
                sessions_df.select(*_COUNTER_KEYS, *_SESSION_COLUMNS), "expired_lives"
            )
        }

    def expired_lives(self) -> DataFrame:
        return self.spark.read.schema(_SESSION_SCHEMA).parquet(
            self.path("expired_lives")
        )

    def open_lives(self) -> DataFrame:
        checkpoint_dir = Folder(self.spark, self.path("progress/lives"))
        if not (checkpoint_dir / "commits").names():
            return self.expired_lives().limit(0)
        state_df = self.spark.read.format("statestore").load(checkpoint_dir.path)
        return (
            state_df.select("value.*")
            .select(*_COUNTER_KEYS, "min", "max", "count")
            .toDF(*_COUNTER_KEYS, *_SESSION_COLUMNS)
        )

    def result(self) -> DataFrame:
        """Return all sessions, numbered per counter. A counter has at most one session per timeout interval."""
        session_number = row_number().over(
            Window.partitionBy(*_COUNTER_KEYS).orderBy("opened_at")
        )
        sessions_df = self.expired_lives().unionByName(self.open_lives())
        return sessions_df.select(
            *_COUNTER_KEYS, session_number.alias("life_no"), *_SESSION_COLUMNS
        )


def _find_threshold_crossings(
    lines_df: DataFrame, prior_spans_df: DataFrame
) -> DataFrame:
    """Return the first line per visitor that extends its prior span to reach the shop visitor threshold."""
    running_window = cumulative_window(VISITOR, *ARRIVAL_ORDER)
    running_bounds = {
        "first_seen": least("first_seen", F.min("seen_at").over(running_window)),
        "last_seen": greatest("last_seen", F.max("seen_at").over(running_window)),
    }
    return (
        lines_df.join(prior_spans_df, VISITOR, "left")
        .filter(~is_shop_visitor().eqNullSafe(True))
        .withColumns(running_bounds)
        .filter(is_shop_visitor())
        .withColumn("dwell_minutes", dwell_minutes())
        .groupBy(*VISITOR)
        .agg(F.min(arrival_order_struct("dwell_minutes")).alias("event"))
        .select(*VISITOR, "event.*")
    )
