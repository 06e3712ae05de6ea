"""Maintain, audit and clean the stored tables. Inputs are never modified; the plans write copies."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passerby.keys import SENSOR_DEVICE
from passerby.operators import figures, history, stored_figures
from passerby.operators.lines import get_valid_lines
from passerby.operators.membership import (
    DEFAULT_CAPACITY,
    DEFAULT_ERROR_RATE,
    PairFilter,
    filter_errors,
)
from passerby.operators.profiles import DeviceProfileTable
from passerby.sinks.files import resolve_output_dir, write_table
from passerby.sinks.upsert import Layout, UpsertTable
from passerby.sources.tables import SCHEMAS, read_table, read_tables
from passerby.storage import materialize

MERGED_HOUR_VISITS = Layout(
    "merged_hour_visits",
    SCHEMAS["stored_hour_visits"],
    merge={"total_sightings": F.max, "unique_devices": F.max},
    period="visit_date",
)


def max_merge_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert recomputed hourly metrics into a copy of the stored table, and report what changed.

    The merge keeps the maximum of each metric, so it is idempotent and safe to rerun after an interruption.
    """
    hourly_metrics = figures.hour_visits(read_table(spark, data_dir, "sightings"))
    table = UpsertTable(
        spark, resolve_output_dir(spark, output_dir), MERGED_HOUR_VISITS
    )
    table.seed(read_table(spark, data_dir, "stored_hour_visits"))
    batch_id = table.next_batch_id()
    table.upsert(hourly_metrics, batch_id)
    return stored_figures.merge_changes(
        table.read(before=batch_id), table.written_in(batch_id), table.read()
    )


def device_profiles_incremental(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Bootstrap lifetime sensor-device profiles from the archive, then merge each day of the feed incrementally.

    Updates first and last seen times, sighting counts and active days without rereading old input. A rerun
    on the same directory merges only the days that are new or have received more data.
    """
    profiles = DeviceProfileTable(spark, resolve_output_dir(spark, output_dir))
    profiles.start_from(read_table(spark, data_dir, "sightings"))
    profiles.merge_feed(read_table(spark, data_dir, "feed_lines"))
    return profiles.read()


def stored_figures_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every consistency violation across the four stored metric tables.

    The tables are written separately and can drift apart: a key goes missing, hourly counts do not sum to the
    daily count, or a subtotal exceeds its total. Each row contains the two conflicting values.
    """
    table_names = (
        "stored_day_visits",
        "stored_hour_visits",
        "stored_dwell",
        "stored_new_old",
    )
    return stored_figures.audit(*read_tables(spark, data_dir, *table_names))


def history_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history with missing pairs backfilled and late entries backdated, and return those repairs.

    A sensor-device pair missing from the history would be counted as new again. The archive is the source of
    truth; entries with an unparseable date or time are left unchanged.
    """
    entries, sightings = read_tables(spark, data_dir, "device_history", "sightings")
    target_dir = resolve_output_dir(spark, output_dir)
    repairs = write_table(
        history.find_repairs(entries, sightings), target_dir, "repairs"
    )
    write_table(history.apply_repairs(entries, repairs), target_dir, "device_history")
    return repairs


def history_expiry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = date(2025, 3, 31),
    retention: timedelta = timedelta(days=180),
) -> DataFrame:
    """Write the history without expired sensor-device pairs, and count removed and retained pairs per sensor.

    Prevents unbounded growth of the history. A pair expires if its entry and all of its sightings are older
    than ``as_of - retention``. Pairs without any known date are retained.
    """
    entries, sightings = read_tables(spark, data_dir, "device_history", "sightings")
    flagged_entries = materialize(
        history.mark_expired(entries, sightings, as_of, retention), "expiry"
    )
    write_table(
        history.drop_expired(flagged_entries),
        resolve_output_dir(spark, output_dir),
        "device_history",
    )
    return history.expiry_summary(flagged_entries)


def history_address_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate history entries by normalized MAC address pair, and quarantine unparseable addresses.

    Case, spaces, colons and hyphens are ignored. A merged entry keeps its earliest parseable time.
    """
    entries = read_table(spark, data_dir, "device_history")
    target_dir = resolve_output_dir(spark, output_dir)
    write_table(history.get_unparseable_entries(entries), target_dir, "quarantine")
    return write_table(
        history.deduplicate_by_normalized_mac(entries), target_dir, "cleaned_history"
    )


def history_filter_probe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    capacity: int = DEFAULT_CAPACITY,
    error_rate: float = DEFAULT_ERROR_RATE,
) -> DataFrame:
    """Save a membership filter of the history, and probe the saved filter with each sensor-device pair in the feed.

    The filter uses a few bits per pair and has no false negatives. It is sized for ``capacity`` or the whole
    history, whichever is larger, and has a false positive rate of about ``error_rate``.
    """
    entries, feed = read_tables(spark, data_dir, "device_history", "feed_lines")
    saved_filter = PairFilter.build(entries, capacity, error_rate).save(
        resolve_output_dir(spark, output_dir)
    )
    return saved_filter.probe(get_valid_lines(feed).select(*SENSOR_DEVICE).distinct())


def history_filter_errors(
    spark: SparkSession,
    data_dir: str,
    capacity: int = DEFAULT_CAPACITY,
    error_rate: float = DEFAULT_ERROR_RATE,
) -> DataFrame:
    """Report the new devices per sensor lost to false positives if a filter of this size replaced the history.

    Run it on a recent feed before switching the live job to the filter.
    """
    entries, feed = read_tables(spark, data_dir, "device_history", "feed_lines")
    history_filter = PairFilter.build(entries, capacity, error_rate)
    return filter_errors(
        history_filter, get_valid_lines(feed).select(*SENSOR_DEVICE).distinct(), entries
    )
