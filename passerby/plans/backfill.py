"""Backfill metrics from the sightings archive, for all dates or from ``first_date`` to ``last_date``.

A rerun overwrites the dates it covers. Given the output directory of a stopped streaming metrics job, a
backfill overwrites the rows for each sensor and date it covers in that job's table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from passerby.functions.times import DateRange
from passerby.operators import figures, visitors
from passerby.operators.visitors import DEFAULT_THRESHOLDS, DwellThresholds
from passerby.sinks.figures import (
    DAY_VISITS,
    DWELL,
    HOUR_VISITS,
    NEW_OLD,
    PEAK,
    Figure,
    FigureTable,
)
from passerby.sinks.files import resolve_output_dir, overwrite_date_partitions
from passerby.sources.tables import read_sightings, read_table


def day_visits_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: date = date.min,
    last_date: date = date.max,
) -> DataFrame:
    """Backfill daily sighting and unique device counts per sensor.

    Use for dates before the streaming job was deployed or when it was down. Duplicate rows count as sightings.
    """
    sightings = read_sightings(spark, data_dir, DateRange(first_date, last_date))
    return _publish(figures.day_visits(sightings), output_dir, DAY_VISITS)


def hour_visits_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: date = date.min,
    last_date: date = date.max,
) -> DataFrame:
    """Backfill hourly sighting and unique device counts per sensor.

    Rebuilds the streaming job's hourly table for past dates. A device seen in two different hours counts in
    both, and hours with no sightings have no row.
    """
    sightings = read_sightings(spark, data_dir, DateRange(first_date, last_date))
    return _publish(figures.hour_visits(sightings), output_dir, HOUR_VISITS)


def dwell_traffic_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    passer_by_minutes: int = DEFAULT_THRESHOLDS.passer_by,
    shop_visitor_minutes: int = DEFAULT_THRESHOLDS.shop_visitor,
    first_date: date = date.min,
    last_date: date = date.max,
) -> DataFrame:
    """Backfill daily passer-by counts, shop visitor counts and mean dwell time per sensor.

    Rebuilds the streaming job's dwell table for past dates, optionally with different thresholds. The mean is
    computed over passers-by, and a day with none still gets a row of zeros.
    """
    sightings = read_sightings(spark, data_dir, DateRange(first_date, last_date))
    thresholds = DwellThresholds(passer_by_minutes, shop_visitor_minutes)
    return _publish(
        figures.dwell_traffic(sightings, thresholds), output_dir, DWELL
    ).drop(PEAK)


def new_old_devices_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: date = date.min,
    last_date: date = date.max,
) -> DataFrame:
    """Backfill daily new and returning device counts per sensor.

    The device history already covers past dates, so having an entry does not make a device returning. A
    sensor-device pair is new on the date of its first sighting unless its entry has an earlier or unparseable
    date. Finding that sighting also requires scanning the archive before ``first_date``.
    """
    sightings = read_sightings(spark, data_dir, DateRange(last=last_date))
    device_counts = figures.new_old_devices(
        sightings, read_table(spark, data_dir, "device_history")
    )
    return _publish(
        device_counts.filter(DateRange(first_date).holds("visit_date")),
        output_dir,
        NEW_OLD,
    )


def visitor_dwell(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: date = date.min,
    last_date: date = date.max,
) -> DataFrame:
    """Build the daily per-device table that underlies all metrics.

    Use for ad-hoc analysis or to trace a metric back to its devices. Each device is classified as brief,
    passer-by or shop visitor by its dwell time at the sensor on that date.
    """
    daily_dwell = visitors.compute_visitor_dwell(
        read_sightings(spark, data_dir, DateRange(first_date, last_date))
    )
    return overwrite_date_partitions(
        daily_dwell, resolve_output_dir(spark, output_dir), "visitors"
    )


def _publish(rows: DataFrame, output_dir: str | None, figure: Figure) -> DataFrame:
    table = FigureTable(
        rows.sparkSession, resolve_output_dir(rows.sparkSession, output_dir), figure
    )
    table.correct(rows)
    return table.read()
