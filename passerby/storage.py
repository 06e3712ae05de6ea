"""Helpers for shared storage and intermediate tables.

Intermediate results are stored on the shared file system configured in ``spark.checkpoint.dir``, so they
survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from threading import get_ident

from pyspark.sql import DataFrame, SparkSession

from passerby.session import default_settings, get_shuffle_partitions

# Write options that force a _SUCCESS marker, regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Write options that roughly halve the size of large tables with normal-sized pages.
ZSTD_OPTIONS = {"compression": "zstd"}
# Let AQE size the partitions of cached DataFrames, and therefore the files written from them.
_ADAPTIVE_CACHE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}
# Clean up upstream shuffle files, which are no longer needed once a table is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Per-thread stack of open ``temporary_tables`` scopes, innermost last. Each lists its intermediate table paths.
_scratch_scopes_by_thread: dict[int, list[list[str]]] = {}


class Folder:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self._spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI. The catalog would resolve a relative path against the warehouse."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_complete(self) -> bool:
        """Return True if the directory has a ``_SUCCESS`` marker from a finished Spark write."""
        return (self / "_SUCCESS").exists()

    def size(self) -> int:
        """Return the total size in bytes of all files under the path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def modified_at(self) -> int:
        """Return the modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def set_modified_at(self, mtime_ms: int) -> None:
        """Set the modification time. Some file systems round it, and some ignore it."""
        self._file_system.setTimes(self._hadoop_path, mtime_ms, -1)

    def create(self) -> None:
        self._file_system.mkdirs(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._file_system.listStatus(self._hadoop_path)
        )

    def add_file(self, name: str, text: str) -> None:
        """Write a small file atomically, so Spark readers never see partial content."""
        temp_file = self / f"_{name}"
        with closing(self._file_system.create(temp_file._hadoop_path)) as stream:
            stream.write(text.encode())
        temp_file.move_to(self / name)

    def move_to(self, target: "Folder") -> None:
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete the directory. Use only on directories the caller created in this run."""
        self._file_system.delete(self._hadoop_path, True)


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the cluster's shared checkpoint directory."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="passerby-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex}"


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables materialized in a ``with`` block on exit. Write results before exiting."""
    scopes = _scratch_scopes_by_thread.setdefault(get_ident(), [])
    scopes.append([])
    try:
        yield
    finally:
        for path in scopes.pop():
            Folder(spark, path).remove()


def materialize(
    rows: DataFrame, label: str, divided_by: str | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This computes the rows once, truncates their lineage and gives the planner accurate size statistics.
    ``divided_by`` sets a partition column for partition pruning. ``options`` are passed to the Parquet writer.
    """
    return _write_and_read(
        rows, _temporary_path(rows.sparkSession, label), divided_by, **options
    )


def materialize_bucketed(rows: DataFrame, label: str, *keys: str) -> DataFrame:
    """Like ``materialize``, but bucketed so that grouping or joining by ``keys`` needs no shuffle.

    Each task writes one file per bucket it has rows for, so each input partition should hold few keys.
    """
    spark = rows.sparkSession
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return write_bucketed(
            rows,
            _temporary_path(spark, label),
            keys,
            bucket_count(spark),
            compression="zstd",
        )


def bucket_count(spark: SparkSession) -> int:
    return min(
        get_shuffle_partitions(spark),
        int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")),
    )


def write_bucketed(
    rows: DataFrame,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
    *sort_cols: str,
    **options: str,
) -> DataFrame:
    """Write a new Parquet directory bucketed by ``keys``, and return a DataFrame that reads it."""
    writer = rows.write.format("parquet").bucketBy(num_buckets, *keys)
    location = Folder(rows.sparkSession, path).uri()
    with _temporary_table_name(rows.sparkSession) as table_name:
        (writer.sortBy(*sort_cols) if sort_cols else writer).saveAsTable(
            table_name, path=location, **options
        )
        return rows.sparkSession.table(table_name)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read the ``write_bucketed`` directories that match the glob ``path`` as one bucketed table."""
    location = Folder(spark, path).uri().replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({', '.join(keys)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, keeping only the latest iteration on disk."""

    def __init__(self, label: str):
        self._label = label
        self._current: Folder | None = None
        self._released_with = _current_scratch_scope()

    def advance(self, rows: DataFrame) -> DataFrame:
        """Checkpoint the next state. DataFrames returned by earlier calls become unreadable."""
        spark = rows.sparkSession
        previous, self._current = self._current, Folder(
            spark, scratch_path(spark, self._label)
        )
        self._released_with.append(self._current.path)
        checkpoint_df = _write_and_read(rows, self._current.path)
        if previous is not None:
            previous.remove()
        return checkpoint_df


@contextmanager
def cached(rows: DataFrame, fill: bool = True) -> Iterator[DataFrame]:
    """Cache ``rows`` inside a ``with`` block. Lost cache blocks are recomputed from their lineage.

    With ``fill`` the cache is populated eagerly. Spark then knows its size before planning a join with a large
    table, and avoids shuffling that table when it could broadcast these rows.
    """
    with default_settings(rows.sparkSession, _ADAPTIVE_CACHE_CONF):
        rows.persist()
    try:
        if fill:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def _current_scratch_scope() -> list[str]:
    return (_scratch_scopes_by_thread.get(get_ident()) or [[]])[-1]


def _temporary_path(spark: SparkSession, label: str) -> str:
    path = scratch_path(spark, label)
    _current_scratch_scope().append(path)
    return path


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit.

    Spark reads bucketing metadata only from the catalog, but a DataFrame retains it after the drop.
    """
    table_name = f"passerby_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _write_and_read(
    rows: DataFrame, path: str, divided_by: str | None = None, **options: str
) -> DataFrame:
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**options).parquet(path, partitionBy=divided_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
