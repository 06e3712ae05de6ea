"""Monitoring jobs driven by arrival time at the receiver: feed health, silent sensors and closed hours."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    count,
    count_if,
    expr,
    lead,
    make_interval,
)
from pyspark.sql.streaming import DataStreamWriter

from passerby.functions.times import (
    HALF_MINUTE,
    HOUR,
    as_utc_timestamp,
    elapsed,
    minutes_between,
    slot_start,
)
from passerby.keys import SENSOR_HOUR, VISITOR_HOUR, order_keys_device_first
from passerby.operators.figures import sum_measures, visit_measures
from passerby.operators.lines import parse_lines, get_valid_lines
from passerby.operators.visits import spans
from passerby.sinks.upsert import Layout
from passerby.sources.tables import SCHEMAS
from passerby.storage import cached
from passerby.streaming.job import (
    LOCAL_SESSION_MERGE_CONF,
    ROCKSDB_STATE_CONF,
    TableBackedJob,
    FeedJob,
    commit_state,
)

SENSOR_LOAD = Layout(
    "sensor_load",
    "batch_start TIMESTAMP_NTZ, sensor_mac STRING, lines BIGINT, delayed_lines BIGINT",
    merge={"lines": F.sum, "delayed_lines": F.sum},
    period="concat(DATE(batch_start), 'T', hour(batch_start))",
    found_by=["batch_start"],
)
_HEALTH_METRICS = {
    "total_lines": "sum(lines)",
    "rejected_lines": "sum(nvl2(sensor_mac, 0, lines))",
    "active_sensors": "count(sensor_mac)",
    "top_sensor_lines": "max(nvl2(sensor_mac, lines, 0))",
    "delayed_lines": "sum(nvl2(sensor_mac, delayed_lines, 0))",
}
FEED_HEALTH = Layout(
    "feed_health",
    ", ".join(
        ["batch_start TIMESTAMP_NTZ", *[f"{name} BIGINT" for name in _HEALTH_METRICS]]
    ),
    merge=dict.fromkeys(_HEALTH_METRICS, F.max),
    period="DATE(batch_start)",
)
SENSOR_LAST_SEEN = Layout(
    "last_heard", "sensor_mac STRING, ended_at TIMESTAMP_NTZ", merge={"ended_at": F.max}
)
SILENCE_ALERTS = Layout(
    "silences",
    "sensor_mac STRING, silent_from TIMESTAMP_NTZ, silent_until TIMESTAMP_NTZ, silent_minutes BIGINT",
    merge={"silent_until": F.max, "silent_minutes": F.max},
)
CLOSED_HOURS = Layout(
    "closed_hours", SCHEMAS["stored_hour_visits"], period="visit_date"
)


class FeedHealthJob(TableBackedJob):
    """Tracks volume, rejected lines, active sensors and delayed lines per 30-second arrival window."""

    needs_arrival_order = False

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        max_delay: timedelta = timedelta(minutes=5),
    ):
        super().__init__(spark, output_dir)
        self._max_delay = max_delay
        self._load = self.table(SENSOR_LOAD)
        self._health = self.table(FEED_HEALTH)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_delayed = elapsed("seen_at", "received_at") > self._max_delay
        sensor_load_df = (
            _parse_with_nullable_sensor(batch_df)
            .groupBy(
                slot_start("received_at", HALF_MINUTE).alias("batch_start"),
                "sensor_mac",
            )
            .agg(count("*").alias("lines"), count_if(is_delayed).alias("delayed_lines"))
        )
        self._load.upsert(sensor_load_df, batch_id)
        affected_load_df = self._load.lookup(
            self._load.written_in(batch_id).select("batch_start").distinct()
        )
        metric_exprs = [
            expr(f"{sql} AS {name}") for name, sql in _HEALTH_METRICS.items()
        ]
        self._health.upsert(
            affected_load_df.groupBy("batch_start").agg(*metric_exprs), batch_id
        )

    def result(self) -> DataFrame:
        return self._health.read()


class SensorSilenceJob(TableBackedJob):
    """Raises an alert when a sensor has sent no valid lines for longer than ``max_silence``.

    An alert has a null ``silent_until`` until the sensor reports again. The latest arrival time in the feed
    is used as the current time, so a replay raises the same alerts as the live run.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, max_silence: timedelta = HOUR
    ):
        super().__init__(spark, output_dir)
        self._patience = max_silence
        self._last_heard = self.table(SENSOR_LAST_SEEN)
        self._silences = self.table(SILENCE_ALERTS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            spans(
                _parse_with_nullable_sensor(batch_df),
                ["sensor_mac"],
                self._patience,
                time="received_at",
            )
        ) as spans_df:
            last_seen_df = spans_df.groupBy("sensor_mac").agg(
                F.max("ended_at").alias("ended_at")
            )
            self._last_heard.upsert(last_seen_df, batch_id)
            activity_df = self._last_heard.read(before=batch_id).unionByName(
                spans_df, allowMissingColumns=True
            )
            latest_arrival = activity_df.agg(F.max("ended_at")).scalar()
            sensor_window = Window.partitionBy("sensor_mac").orderBy(
                asc_nulls_first("started_at")
            )
            alerts_df = (
                activity_df.filter("sensor_mac IS NOT NULL")
                .withColumnRenamed("ended_at", "silent_from")
                .withColumn("silent_until", lead("started_at").over(sensor_window))
                .withColumn("known_until", coalesce("silent_until", latest_arrival))
                .filter(elapsed("silent_from", "known_until") > self._patience)
                .withColumn(
                    "silent_minutes", minutes_between("silent_from", "known_until")
                )
            )
            self._silences.upsert(alerts_df, batch_id)

    def result(self) -> DataFrame:
        return self._silences.read()


class ClosedHoursJob(FeedJob):
    """Publishes each sensor-hour once, ``grace_period`` after it ends, and routes late lines to a separate table.

    The watermark uses arrival time, because a single sensor with its clock years ahead would otherwise close
    every hour. Each line opens a session window from its arrival until its hour closes, so Spark emits and
    evicts all of an hour's visitors together.
    """

    settings = ROCKSDB_STATE_CONF | LOCAL_SESSION_MERGE_CONF

    def __init__(
        self, spark: SparkSession, output_dir: str, grace_period: timedelta = HOUR
    ):
        super().__init__(spark, output_dir)
        self._grace = grace_period
        self._hours = self.table(CLOSED_HOURS)

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        time_to_close = elapsed(
            "received_at", slot_start("seen_at", HOUR) + (HOUR + self._grace)
        )
        is_on_time = time_to_close > timedelta(0)
        session_window = F.session_window(
            "clock", make_interval(secs=time_to_close.cast("decimal(18, 6)"))
        )
        watermarked_df = feed_df.withColumn(
            "clock", as_utc_timestamp("received_at")
        ).withWatermark("clock", "0 seconds")
        visitors_df = (
            get_valid_lines(watermarked_df)
            .filter(is_on_time)
            .groupBy(session_window, *order_keys_device_first(VISITOR_HOUR))
            .agg(count("*").alias("sightings"))
        )
        late_df = get_valid_lines(feed_df).filter(~is_on_time).select(*feed_df.columns)
        return {
            "hours": visitors_df.writeStream.foreachBatch(self.process),
            "late_lines": self.file_writer(late_df, "late_lines"),
        }

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append hourly metrics for the visitors whose session windows have just closed."""
        if not self._hours.upsert(
            batch_df.groupBy(*SENSOR_HOUR).agg(*sum_measures(visit_measures())),
            batch_id,
        ):
            commit_state(batch_df)

    def result(self) -> DataFrame:
        return self._hours.read()

    def late_lines(self) -> DataFrame:
        return self.spark.read.schema(SCHEMAS["feed_lines"]).parquet(
            self.path("late_lines")
        )


def _parse_with_nullable_sensor(feed_df: DataFrame) -> DataFrame:
    """Parse all feed rows, setting ``sensor_mac`` to null on invalid ones."""
    return parse_lines(feed_df).withColumn(
        "sensor_mac", expr("nvl2(reason, NULL, sensor_mac)")
    )
