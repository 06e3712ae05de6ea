"""The input tables and their declared schemas.

A data directory holds each table as ``<name>.parquet``, either a single file or a directory tree, such as a
landed feed or an archive partitioned by date.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from passerby.functions.times import DateRange

SCHEMAS = {
    # Raw sensor lines with the arrival time and unique ID assigned by the receiver.
    "feed_lines": "line_id BIGINT, received_at TIMESTAMP_NTZ, line STRING",
    # Historical records, typed but not cleaned: any column may be null and rows may be duplicated.
    "sightings": "sensor_mac STRING, seen_at TIMESTAMP_NTZ, device_mac STRING, rssi INT",
    # One row per known sensor-device pair, with the time of the sighting that registered it.
    "device_history": "sensor_mac STRING, device_mac STRING, add_date STRING, add_time STRING",
    # Published metrics, one row per key.
    "stored_day_visits": (
        "sensor_mac STRING, visit_date STRING, total_sightings BIGINT, unique_devices BIGINT"
    ),
    "stored_hour_visits": (
        "sensor_mac STRING, visit_date STRING, visit_hour STRING, "
        "total_sightings BIGINT, unique_devices BIGINT"
    ),
    "stored_dwell": (
        "sensor_mac STRING, visit_date STRING, "
        "passenger_flow BIGINT, shop_count BIGINT, avg_duration_minute BIGINT"
    ),
    "stored_new_old": "sensor_mac STRING, visit_date STRING, new_devices BIGINT, old_devices BIGINT",
    # Dimension tables; the first column is the primary key.
    "sensors": "sensor_mac STRING, site_id BIGINT, zone STRING, x_m DOUBLE, y_m DOUBLE",
    "sites": "site_id BIGINT, site_name STRING, city STRING, kind STRING, open_hour INT, close_hour INT",
    "mac_prefixes": "prefix STRING, maker STRING",
    # Manually entered tags and counter readings; may contain duplicate or conflicting rows.
    "device_tags": "device_mac STRING, tag STRING, tagged_on DATE",
    "door_counts": "site_id BIGINT, count_date DATE, people INT",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        table_path(data_dir, name), recursiveFileLookup=True
    )


def read_sightings(spark: SparkSession, data_dir: str, dates: DateRange) -> DataFrame:
    """Read the sightings in a date range, skipping non-matching pages in files with a ``seen_date`` column."""
    reader = spark.read.schema(f"{SCHEMAS['sightings']}, seen_date DATE")
    df = reader.parquet(table_path(data_dir, "sightings"), recursiveFileLookup=True)
    return df.filter(
        (isnull("seen_date") | dates.holds("seen_date")) & dates.holds("seen_at")
    ).drop("seen_date")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]
