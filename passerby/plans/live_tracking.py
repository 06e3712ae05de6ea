"""Run the streaming ingestion, tracking and monitoring jobs over a recorded feed and return their final tables.

``batches`` is the minimum number of micro-batches for the replay; the default uses as few as the feed size allows.
"""

from pyspark.sql import DataFrame, SparkSession

from passerby.sinks.files import resolve_output_dir, write_table
from passerby.sources.tables import read_table, table_path
from passerby.streaming.ingest import DeduplicateLinesJob
from passerby.streaming.job import FeedJob
from passerby.streaming.monitoring import (
    ClosedHoursJob,
    FeedHealthJob,
    SensorSilenceJob,
)
from passerby.streaming.presence import (
    ApproximateDayVisitsJob,
    EntranceToCheckoutJob,
    LivePresenceJob,
    StaysJob,
)
from passerby.streaming.registry import HistoryJob
from passerby.streaming.visitors import (
    CounterSessionsJob,
    RunningCountsJob,
    ShopVisitorEventsJob,
)


def history_insert_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Copy the device history and insert each unknown sensor-device pair on first arrival.

    The history is later used to classify devices as new or returning. An ``inserted`` pair is dated by its
    first-arriving line, even if a later line has an earlier event time. Existing pairs are never updated.
    """
    history = read_table(spark, data_dir, "device_history")
    return _run_job(
        HistoryJob(spark, resolve_output_dir(spark, output_dir), history),
        data_dir,
        batches,
    )


def resent_lines_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Deduplicate valid lines, keeping the first occurrence.

    Sensors resend lines, which inflates sighting counts. Lines are duplicates only if their full text
    matches, and they are detected no matter how far apart they arrive.
    """
    return _run_job(
        DeduplicateLinesJob(spark, resolve_output_dir(spark, output_dir)),
        data_dir,
        batches,
    ).drop("line")


def running_visit_counts_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Emit the running daily and hourly sighting counts for each line's sensor-device pair.

    Intended for consumers that react to individual lines, such as a device's third sighting. Counts follow
    arrival order, start at 1 and never expire.
    """
    return _run_job(
        RunningCountsJob(spark, resolve_output_dir(spark, output_dir)),
        data_dir,
        batches,
    )


def shop_visitor_events_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Emit one event when a device becomes a shop visitor.

    Lets a shop react while the visitor is still present. The event identifies the first line at which the
    device's sightings for that date span ten minutes, and flags whether the pair is in the device history.
    """
    history = read_table(spark, data_dir, "device_history")
    return _run_job(
        ShopVisitorEventsJob(spark, resolve_output_dir(spark, output_dir), history),
        data_dir,
        batches,
    )


def idle_state_expiry_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Sessionize daily and hourly device counters that reset to zero after an idle timeout.

    Shows how a timeout would affect a job that discards evicted state. A line that arrives more than 24 hours
    (60 minutes for hourly counters) after its counter's previous line starts a new session.
    """
    output_path = resolve_output_dir(spark, output_dir)
    return write_table(
        _run_job(CounterSessionsJob(spark, output_path), data_dir, batches),
        output_path,
        "lives",
    )


def sensor_silence_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Open an alert when a sensor sends no valid lines for over an hour, and close it when the sensor recovers.

    An offline sensor would otherwise look like an empty shop. Only arrival times are used, so sensor clock
    skew does not trigger alerts. ``silent_until`` is null for open alerts.
    """
    return _run_job(
        SensorSilenceJob(spark, resolve_output_dir(spark, output_dir)),
        data_dir,
        batches,
    )


def closed_hours_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Publish hourly metrics once, an hour after each window ends, and route late lines to a side table.

    Intended for consumers that cannot handle corrections, such as billing. Open windows have no row.
    """
    return _run_job(
        ClosedHoursJob(spark, resolve_output_dir(spark, output_dir)), data_dir, batches
    )


def live_presence_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Count unique devices per site over a ten-minute window that slides every five minutes.

    Feeds a live occupancy display. A device counts once per window no matter how many of the site's sensors
    detect it, and every line falls into two windows.
    """
    sensors = read_table(spark, data_dir, "sensors")
    return _run_job(
        LivePresenceJob(spark, resolve_output_dir(spark, output_dir), sensors),
        data_dir,
        batches,
    )


def stay_sessions_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Sessionize each device's sightings at a sensor into stays, merging sessions bridged by a late line.

    Unlike daily dwell time, a session ends after a gap of more than 30 minutes and can span midnight.
    """
    return _run_job(
        StaysJob(spark, resolve_output_dir(spark, output_dir)), data_dir, batches
    )


def entrance_to_checkout_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Compute the entrance-to-checkout time for each line from a checkout sensor.

    Increasing times suggest queues. Each line is matched to the device's latest entrance line at that site in
    the preceding two hours. If there is no match, ``entered_at`` and ``elapsed_s`` are null.
    """
    sensors = read_table(spark, data_dir, "sensors")
    return _run_job(
        EntranceToCheckoutJob(spark, resolve_output_dir(spark, output_dir), sensors),
        data_dir,
        batches,
    )


def feed_health_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Report feed volume, invalid lines, active sensors and latency per 30-second window.

    Check this first when metrics look wrong. ``top_sensor_lines`` reveals a sensor flooding the feed, and a
    line counts as delayed if it arrives more than five minutes after its event time.
    """
    return _run_job(
        FeedHealthJob(spark, resolve_output_dir(spark, output_dir)), data_dir, batches
    )


def approx_day_visits_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Estimate daily unique devices per sensor using bounded-size cardinality sketches.

    A cheaper alternative to the exact metric that needs no per-device state. Sighting counts remain exact,
    and device counts have a standard error of about 1%.
    """
    return _run_job(
        ApproximateDayVisitsJob(spark, resolve_output_dir(spark, output_dir)),
        data_dir,
        batches,
    )


def _run_job(job: FeedJob, data_dir: str, batches: int) -> DataFrame:
    return job.run_recorded(table_path(data_dir, "feed_lines"), batches).result()
