"""Maintenance of a stopped ``FigureJob``: its copy of the device history and its published tables."""

from collections import defaultdict
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from passerby.functions.times import DateRange, date_of, format_date, pad_two_digits
from passerby.keys import (
    SENSOR_DEVICE,
    SENSOR_DAY,
    SENSOR_HOUR,
    order_keys_device_first,
)
from passerby.operators import figures, history, privacy
from passerby.operators.visitors import (
    filter_complete_sightings,
    presence_merge_aggregates,
)
from passerby.session import run_in_parallel
from passerby.sinks.figures import DWELL, HOUR_VISITS, NEW_OLD, Figure, FigureTable
from passerby.storage import ZSTD_OPTIONS, cached, materialize
from passerby.streaming.figures import FigureJob
from passerby.streaming.memory import WHOLE_DAY
from passerby.streaming.registry import PairRegistry


def maintain_history(
    registry: PairRegistry,
    sightings_df: DataFrame,
    opted_out_df: DataFrame,
    as_of: date,
    retention: timedelta,
) -> None:
    """Apply retention, repairs and opt-out erasure to a stopped job's copy of the history, in that order.

    Drops entries older than ``retention``, ensures every sensor-device pair in ``sightings_df`` is present, then
    deletes devices whose key is in ``opted_out_df``. Restart the job with these opt-out keys, or the devices'
    next lines will register them again.
    """

    def apply_retention(df: DataFrame) -> DataFrame:
        return history.drop_expired(
            history.mark_expired(df, sightings_df.limit(0), as_of, retention)
        )

    history_df = registry.table.read()
    join_keys = order_keys_device_first(SENSOR_DEVICE)
    repairs_df = materialize(
        history.find_repairs(apply_retention(history_df), sightings_df), "repairs"
    )
    # Track only the entries inserted by the job through maintenance. The preloaded set can be far larger.
    inserted_df = history_df.filter("inserted")
    loaded_df = history_df.filter("inserted IS NOT TRUE")
    repaired_inserted_df = history.apply_repairs(
        apply_retention(inserted_df),
        repairs_df.join(inserted_df, join_keys, "left_semi"),
    )
    repaired_inserted_df = repaired_inserted_df.join(
        inserted_df.drop("add_time"), [*join_keys, "add_date"], "left"
    ).fillna({"inserted": False})
    repaired_loaded_df = history.apply_repairs(
        apply_retention(loaded_df), repairs_df.join(inserted_df, join_keys, "left_anti")
    )
    with cached(repaired_inserted_df):
        repaired_df = repaired_loaded_df.withColumn("inserted", lit(False)).unionByName(
            repaired_inserted_df
        )
        registry.revise(privacy.erase(repaired_df, "device_mac", opted_out_df))


def correct_metrics(
    job: FigureJob, sightings_df: DataFrame, date_range: DateRange = DateRange()
) -> None:
    """Replace a stopped job's metrics for each sensor and date in ``sightings_df`` within ``date_range``.

    The new metrics combine the sightings with the lines that the job has already counted. If the archive
    already contains those lines, run the backfills into the job's output directory instead.
    """
    archived_df = filter_complete_sightings(sightings_df).withColumn(
        "seen_date", date_of("seen_at")
    )
    hourly_df = archived_df.groupBy(
        "sensor_mac", "seen_date", F.hour("seen_at").alias("hour")
    ).count()
    hourly_df = hourly_df.withColumns(
        {"visit_date": format_date("seen_date"), "visit_hour": pad_two_digits("hour")}
    )
    hourly_df = hourly_df.filter(date_range.holds("visit_date")).selectExpr(
        *SENSOR_HOUR, "count AS sightings"
    )
    hourly_df = materialize(
        hourly_df.hint("rebalance", "sensor_mac"), "archived-hours", **ZSTD_OPTIONS
    )
    affected_days_df = materialize(
        hourly_df.select(*SENSOR_DAY).distinct(), "archived-days", **ZSTD_OPTIONS
    )
    (last_date,) = affected_days_df.agg(F.max("visit_date")).first()

    def read_counters(metric: Figure) -> DataFrame:
        """Read counters through ``last_date``. Earlier dates determine if a device is new; later ones have no effect."""
        return job.counted_in(metric).filter(col("visit_date") <= last_date)

    def correct_table(table: FigureTable, visitors_df: DataFrame) -> None:
        metric = table.figure
        if metric == NEW_OLD:
            metrics_df = figures.aggregate_new_old_devices(visitors_df, job.history())
        elif metric == DWELL:
            metrics_df = figures.aggregate_dwell(visitors_df)
        elif metric == HOUR_VISITS:
            metrics_df = _compute_hour_visits(
                visitors_df,
                hourly_df.union(read_counters(metric).select(*hourly_df.columns)),
            )
        else:
            metrics_df = visitors_df.groupBy(*metric.key).agg(
                *figures.sum_measures(figures.visit_measures())
            )
        table.correct(
            metrics_df.filter(date_range.holds("visit_date")).join(
                affected_days_df, SENSOR_DAY, "left_semi"
            )
        )

    # All tables reflect the same lines, unless the job stopped after writing a batch to only some of them.
    tables_by_next_batch = defaultdict(list)
    for table in job.tables.values():
        tables_by_next_batch[table.log.next_batch_id()].append(table)
    for tables in tables_by_next_batch.values():
        counters_by_grain = {
            tuple(table.figure.key): read_counters(table.figure) for table in tables
        }
        visitors_df = _merge_visitor_days(
            archived_df, reduce(DataFrame.union, counters_by_grain.values())
        )
        # Co-locate each sensor's visitors so metrics are pre-aggregated before the shuffle. Hot sensors are split.
        visitors_df = materialize(
            visitors_df.hint("rebalance", "sensor_mac"),
            "corrected-visitors",
            **ZSTD_OPTIONS
        )
        visitors_df = visitors_df.withColumn("visit_date", format_date("seen_date"))
        run_in_parallel(
            job.spark, [partial(correct_table, table, visitors_df) for table in tables]
        )


def _merge_visitor_days(sightings_df: DataFrame, counters_df: DataFrame) -> DataFrame:
    """Merge archived sightings with a job's daily and hourly counters into one row per sensor, date and device."""
    group_keys = [*order_keys_device_first(SENSOR_DEVICE), "seen_date"]
    archived_df = sightings_df.selectExpr(
        *group_keys,
        "1L AS sightings",
        "seen_at AS first_seen",
        "seen_at AS last_seen",
        "hour(seen_at) AS hour"
    )
    is_daily = col("visit_hour") == WHOLE_DAY
    streamed_df = counters_df.withColumns(
        {
            "seen_date": date_of("visit_date"),
            "sightings": when(is_daily, col("sightings")),
            "hour": when(~is_daily, col("visit_hour").cast("int")),
        }
    )
    combined_df = archived_df.union(streamed_df.select(*archived_df.columns))
    return combined_df.groupBy(*group_keys).agg(
        *presence_merge_aggregates(), expr("bit_or(shiftleft(1, hour)) AS hours_heard")
    )


def _compute_hour_visits(
    visitors_df: DataFrame, hourly_counts_df: DataFrame
) -> DataFrame:
    """Compute hourly metrics from the daily visitors' ``hours_heard`` bitmask and the hourly sighting counts."""
    hour = explode(lit(list(range(24)))).alias("hour")
    active_hours_df = visitors_df.select(*SENSOR_DAY, "hours_heard", hour).filter(
        "getbit(hours_heard, hour) = 1"
    )
    devices_df = active_hours_df.select(
        *SENSOR_DAY, pad_two_digits("hour").alias("visit_hour"), lit(1).alias("devices")
    )
    return (
        devices_df.unionByName(hourly_counts_df, allowMissingColumns=True)
        .groupBy(*SENSOR_HOUR)
        .agg(
            F.sum("sightings").alias("total_sightings"),
            F.sum("devices").alias("unique_devices"),
        )
    )
