"""Run the streaming metrics job over a recorded feed and return the final state of its tables.

``batches`` is the minimum number of micro-batches for the replay; the default uses as few as the feed size allows.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from passerby.functions.times import DAY, DateRange, format_time
from passerby.keys import SENSOR_HOUR, VISITOR
from passerby.operators.membership import (
    DEFAULT_CAPACITY,
    DEFAULT_ERROR_RATE,
    PairFilter,
)
from passerby.operators.privacy import opted_out_keys
from passerby.operators.stored_figures import daily_overview
from passerby.sinks.figures import (
    DAY_VISITS,
    DWELL,
    FIGURES,
    HOUR_VISITS,
    MEAN,
    NEW_OLD,
    Figure,
)
from passerby.sinks.files import resolve_output_dir, write_table
from passerby.sources.tables import read_sightings, read_table, read_tables, table_path
from passerby.storage import Folder, materialize
from passerby.streaming.app import AppSettings, build_job
from passerby.streaming.figures import FigureJob
from passerby.streaming.recovery import simulate_crash_recovery
from passerby.streaming.upkeep import correct_metrics, maintain_history


def day_visits_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Upsert daily sighting and unique device counts per sensor into the stored metrics.

    This is the basic measure of sensor traffic. Existing keys keep the larger value of each metric, so
    metrics from an earlier deployment are neither lost nor double-counted.
    """
    return _stream_figure(spark, data_dir, output_dir, batches, DAY_VISITS)


def hour_visits_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Upsert hourly sighting and unique device counts per sensor into the stored metrics.

    Shows how traffic is distributed over the day. A line that arrives days late still counts toward its
    event-time hour, and existing keys keep the larger value of each metric.
    """
    return _stream_figure(spark, data_dir, output_dir, batches, HOUR_VISITS)


def dwell_traffic_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Upsert daily passer-by counts, shop visitor counts and mean dwell time per sensor into the stored metrics.

    Distinguishes passers-by (at least one minute) from shop visitors (at least ten). Counts keep the larger
    value. The mean is overwritten because it can decrease, and its peak is stored in a separate column.
    """
    return _stream_figure(spark, data_dir, output_dir, batches, DWELL)


def new_old_devices_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Upsert daily new and returning device counts per sensor into the stored metrics, and extend the history.

    Distinguishes audience growth from loyalty. A sensor-device pair missing from the history is new on the
    date of its first-arriving line and returning on all other dates.
    """
    return _stream_figure(spark, data_dir, output_dir, batches, NEW_OLD)


def new_old_filtered_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 1,
    capacity: int = DEFAULT_CAPACITY,
    error_rate: float = DEFAULT_ERROR_RATE,
) -> DataFrame:
    """Count new and returning devices using a probabilistic membership filter instead of history lookups.

    Use when the history is too large to copy. The two counts still sum to the exact device count, but
    false positives misclassify up to about ``error_rate`` of new devices as returning.
    """
    output_path = resolve_output_dir(spark, output_dir)
    pair_filter = PairFilter.build(
        read_table(spark, data_dir, "device_history"), capacity, error_rate
    ).save(output_path)
    job = FigureJob(spark, output_path, [NEW_OLD], known=pair_filter)
    return job.run_recorded(table_path(data_dir, "feed_lines"), batches).published(
        NEW_OLD
    )


def all_figures_app(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 1
) -> DataFrame:
    """Run the application behind the ``figures`` command, populating all four metric tables from one feed.

    The tables start empty. Returns their counts joined into one row per sensor and date, with the hourly
    table represented by the device count of the peak hour.
    """
    settings = AppSettings(
        source=table_path(data_dir, "feed_lines"),
        output_dir=resolve_output_dir(spark, output_dir),
        history=table_path(data_dir, "device_history"),
    )
    job = build_job(spark, settings).run_recorded(settings.source, batches)
    return daily_overview(*[job.published(figure) for figure in FIGURES.values()])


def restart_visitor_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Crash and restart the metrics job mid-run, then write each device's daily count, times and ``is_new`` flag.

    Use to verify crash recovery on new storage: the output must match that of an uninterrupted run.
    """
    output_path = resolve_output_dir(spark, output_dir)
    job = simulate_crash_recovery(
        *read_tables(spark, data_dir, "feed_lines", "device_history"), output_path
    )
    visitors = job.result().select(
        *VISITOR,
        "sightings",
        format_time("first_seen").alias("first_time"),
        format_time("last_seen").alias("last_time"),
        "is_new",
    )
    return write_table(visitors, output_path, "visitors")


def history_reload_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    restart_on: date = date(2025, 4, 5),
    as_of: date = date(2025, 3, 31),
    retention: timedelta = timedelta(days=180),
) -> DataFrame:
    """Count new and returning devices, stopping the job for history maintenance and then resuming it.

    The job stops before the lines received on ``restart_on``. Maintenance expires entries older than ``retention``
    at ``as_of``, adds the archive's sensor-device pairs, and deletes opted-out devices, which are ignored from then
    on. An expired pair is new again, even on a date when it had counted as returning; a device already counted as
    new stays new.
    """
    output_path = resolve_output_dir(spark, output_dir)
    feed_path = table_path(data_dir, "feed_lines")
    history, sightings, tags = read_tables(
        spark, data_dir, "device_history", "sightings", "device_tags"
    )
    opted_out = materialize(opted_out_keys(tags), "opted-out")
    maintenance_marker = Folder(spark, f"{output_path}/maintained/{restart_on}")
    if not maintenance_marker.exists():
        job = FigureJob(spark, output_path, [NEW_OLD], known=history)
        job.run_recorded(feed_path, arrivals=DateRange(last=restart_on - DAY))
        maintain_history(job.registry, sightings, opted_out, as_of, retention)
        maintenance_marker.create()
    return (
        FigureJob(spark, output_path, [NEW_OLD], opted_out=opted_out)
        .run_recorded(feed_path)
        .published(NEW_OLD)
    )


def published_tables_correction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = 2,
    first_date: date = date.min,
    last_date: date = date.max,
) -> DataFrame:
    """Stream the feed into the four published tables, then correct them from the archive.

    Upserting by maximum cannot fix an overstated metric. Each sensor and date in the archive is therefore
    recomputed from its sightings and feed lines combined, and hours with neither are deleted. Returns the
    union of the published day, hour and dwell tables.
    """
    stored_metrics = {
        name: read_table(spark, data_dir, f"stored_{name}") for name in FIGURES
    }
    history = read_table(spark, data_dir, "device_history")
    job = FigureJob(
        spark,
        resolve_output_dir(spark, output_dir),
        stored=stored_metrics,
        known=history,
    )
    job.run_recorded(table_path(data_dir, "feed_lines"), batches)
    correct_metrics(
        job,
        read_sightings(spark, data_dir, DateRange(last=last_date)),
        DateRange(first_date, last_date),
    )
    daily, hourly, dwell = (
        job.published(figure).withColumn("table_name", lit(name))
        for name, figure in (
            ("day", DAY_VISITS),
            ("hour", HOUR_VISITS),
            ("dwell", DWELL),
        )
    )
    combined = daily.unionByName(hourly, allowMissingColumns=True).unionByName(
        dwell, allowMissingColumns=True
    )
    return combined.select(
        "table_name", *SENSOR_HOUR, *DAY_VISITS.counts, *DWELL.counts, MEAN
    )


def _stream_figure(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    batches: int,
    figure: Figure,
) -> DataFrame:
    stored_metrics = {figure.name: read_table(spark, data_dir, f"stored_{figure.name}")}
    history = (
        read_table(spark, data_dir, "device_history") if figure is NEW_OLD else None
    )
    job = FigureJob(
        spark, resolve_output_dir(spark, output_dir), [figure], stored_metrics, history
    )
    return job.run_recorded(table_path(data_dir, "feed_lines"), batches).published(
        figure
    )
