"""Registers each sensor-device pair the first time it arrives."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, sha2, to_json

from passerby.functions.times import format_date, format_time
from passerby.keys import SENSOR_DEVICE, VISITOR, order_keys_device_first
from passerby.operators.lines import arrival_order_struct, get_valid_lines
from passerby.sinks.upsert import FOLDERS_PER_MERGE, Layout, UpsertTable
from passerby.sources.tables import SCHEMAS
from passerby.storage import cached
from passerby.streaming.job import TableBackedJob

HISTORY = Layout(
    "device_history",
    f"{SCHEMAS['device_history']}, inserted BOOLEAN",
    found_by=SENSOR_DEVICE,
)
# Hashed keys of visitors who were counted as new and whose history entries have since been removed.
EXPIRED_NEW_VISITORS = Layout("lapsed_newcomers", "digest STRING", found_by=["digest"])


def _history_to_visitor_keys(history_df: DataFrame) -> DataFrame:
    return history_df.withColumnRenamed("add_date", "visit_date").select(*VISITOR)


def _with_digest(visitors_df: DataFrame) -> DataFrame:
    return visitors_df.withColumn("digest", sha2(to_json(array(*VISITOR)), 256))
