"""Parquet and JSON writers for batch jobs."""

import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from passerby.session import get_shuffle_partitions
from passerby.sources.feed import read_feed, find_undelivered_lines
from passerby.sources.tables import table_path
from passerby.storage import Folder, scratch_path

_log = logging.getLogger(__name__)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if given, otherwise a new path in the cluster's shared scratch directory."""
    target_dir = output_dir or scratch_path(spark, "output")
    _log.info("writing to %s", target_dir)
    return target_dir


@contextmanager
def new_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a new staging path, and move it to ``path`` once the block succeeds.

    Any previous version is retained indefinitely in ``<path>.versions``, so a rerun loses no data.
    """
    current_dir = Folder(spark, path)
    versions_dir = Folder(spark, f"{path}.versions")
    version_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    staging_dir = Folder(spark, f"{path}.draft-{version_id}")
    yield staging_dir.path
    if current_dir.exists():
        versions_dir.create()
        current_dir.move_to(versions_dir / f"until-{version_id}")
        _log.warning("the earlier %s is kept in %s", path, versions_dir.path)
    staging_dir.move_to(current_dir)


def write_table(df: DataFrame, output_dir: str, table_name: str) -> DataFrame:
    """Write a new version of a table, and read it back."""
    path = table_path(output_dir, table_name)
    with new_version(df.sparkSession, path) as staging_path:
        df.write.parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def append_new_feed_lines(lines: DataFrame, output_dir: str) -> None:
    """Atomically append the ``lines`` whose ``line_id`` is not yet in the feed in ``output_dir``."""
    spark = lines.sparkSession
    batch_name = uuid.uuid4().hex
    feed_dir = Folder(spark, table_path(output_dir, "feed_lines"))
    staging_dir = Folder(spark, f"{output_dir}/pending/{batch_name}")
    feed_dir.create()
    existing_lines = read_feed(spark, feed_dir.path)
    find_undelivered_lines(
        lines.select(*existing_lines.columns), existing_lines
    ).write.parquet(staging_dir.path)
    if read_feed(spark, staging_dir.path).isEmpty():
        staging_dir.remove()
    else:
        staging_dir.move_to(feed_dir / batch_name)


def overwrite_partitions(df: DataFrame, path: str, partition_column: str) -> None:
    """Dynamically overwrite the partitions present in ``df``, leaving all others unchanged."""
    df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, mode="overwrite", partitionBy=partition_column
    )


def overwrite_metric_partitions(metrics_df: DataFrame, path: str) -> None:
    """Overwrite date partitions of a per-sensor metrics table in parallel. Each is small, so it gets one file."""
    overwrite_partitions(
        metrics_df.repartition(
            get_shuffle_partitions(metrics_df.sparkSession), "visit_date"
        ),
        path,
        "visit_date",
    )


def overwrite_date_partitions(
    df: DataFrame,
    output_dir: str,
    table_name: str,
    date_column: str = "visit_date",
    *sort_columns: str,
) -> DataFrame:
    """Overwrite the date partitions present in ``df``, and read back the whole table.

    Rebalancing keeps small date partitions in one file each and splits large ones across many tasks.
    """
    path = table_path(output_dir, table_name)
    rebalanced_df = df.hint("rebalance", date_column).sortWithinPartitions(
        date_column, *sort_columns
    )
    overwrite_partitions(rebalanced_df, path, date_column)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_report(
    spark: SparkSession, metrics: Mapping[str, float | None], output_dir: str
) -> None:
    """Log the metrics and write them as a single JSON object to ``<output_dir>/report``."""
    _log.info("report for %s: %s", output_dir, dict(metrics))
    columns = [lit(value).cast("double").alias(name) for name, value in metrics.items()]
    with new_version(spark, f"{output_dir}/report") as staging_path:
        spark.range(1, numPartitions=1).select(*columns).write.json(
            staging_path, ignoreNullFields=False
        )
