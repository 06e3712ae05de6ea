"""Base classes for streaming jobs, providing an output directory, checkpointing and three run modes."""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from passerby.functions.times import MICROSECOND, DateRange
from passerby.session import default_settings
from passerby.sinks.upsert import (
    FOLDERS_PER_MERGE,
    POINT_LOOKUP_CONF,
    Layout,
    UpsertTable,
)
from passerby.sources.feed import (
    backlog_batch_bytes,
    read_feed,
    replay_feed,
    stream_feed,
)
from passerby.storage import Folder

BATCH_INTERVAL = timedelta(seconds=30)

# Keep streaming state off-heap and checkpoint only the changelog after each batch.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# For self-terminating runs that emit nothing when the watermark advances; the next run evicts their state.
SKIP_EMPTY_BATCHES_CONF = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# Merge session windows before the shuffle so that a hot key does not send all its lines to one task.
LOCAL_SESSION_MERGE_CONF = {
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true"
}

# During map-side aggregation, a task holds its input in memory at roughly 40x its size on disk.
SMALL_SCAN_PARTITIONS_CONF = {"spark.sql.files.maxPartitionBytes": "8m"}

_AQE_CONFIG_KEY = "spark.sql.adaptive.enabled"


def format_duration(duration: timedelta) -> str:
    """Format ``duration`` as an interval string for Spark triggers, windows and watermarks."""
    return f"{duration // MICROSECOND} microseconds"


def commit_state(batch_df: DataFrame) -> None:
    """Write a stateful batch to the no-op sink. The state store commits only what has been consumed."""
    batch_df.write.format("noop").mode("append").save()


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query for query in active_queries if not query.awaitTermination(1)
            ]
    finally:
        for query in queries:
            query.stop()


class FeedJob(ABC):
    """A streaming job that stores its tables and checkpoints in ``output_dir``.

    A job recreated on the same directory resumes from the last checkpoint. If ``needs_arrival_order`` is set,
    no batch may contain a line that arrived before a line of an earlier batch. Queries start with ``settings``
    as defaults; values already set on the session take precedence.
    """

    needs_arrival_order = True
    settings: ClassVar[Mapping[str, str]] = {}
    folders_per_merge: ClassVar[int] = FOLDERS_PER_MERGE

    def __init__(self, spark: SparkSession, output_dir: str):
        self.spark = spark
        self.output_dir = output_dir

    @abstractmethod
    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name, configured except for trigger and checkpoint location."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(
        self, feed_df: DataFrame, interval: timedelta | None = BATCH_INTERVAL
    ) -> list[StreamingQuery]:
        """Start the queries, triggering every ``interval``. If it is None, process the available data and stop."""
        trigger = (
            {"availableNow": True}
            if interval is None
            else {"processingTime": format_duration(interval)}
        )
        with default_settings(self.spark, self.settings):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=self.path(f"progress/{name}")
                )
                for name, writer in self.writers(feed_df).items()
            ]

    def catch_up(self, feed_df: DataFrame) -> Self:
        """Process all data currently available in the stream ``feed_df``, blocking until done."""
        # Input files are split across tasks using the feed session's settings at the time of each batch.
        with default_settings(feed_df.sparkSession, SMALL_SCAN_PARTITIONS_CONF):
            await_all(self.start(feed_df, interval=None))
        return self

    def run_recorded(
        self, path: str, num_batches: int = 1, arrivals: DateRange = DateRange()
    ) -> Self:
        """Stream the recorded feed at ``path``, whose rows may be stored in any order, through the job.

        Each run consumes all unprocessed lines in batches of bounded size. The lines are sorted into the job's
        replay directory if it needs arrival order, if ``num_batches`` exceeds one, or if ``arrivals`` restricts
        the dates. Later runs use the same source as the first: the replay directory or the original files.
        """
        max_batch_bytes = backlog_batch_bytes(self.spark)
        is_first_run = not Folder(self.spark, self.path("progress")).exists()
        if (
            self.has_replayed()
            or is_first_run
            and (self.needs_arrival_order or num_batches > 1 or arrivals != DateRange())
        ):
            num_slices = max(
                num_batches,
                math.ceil(Folder(self.spark, path).size() / max_batch_bytes),
            )
            lines_df = read_feed(self.spark, path).filter(arrivals.holds("received_at"))
            for feed_df in replay_feed(lines_df, self.path("replay"), num_slices):
                self.catch_up(feed_df)
            return self
        if arrivals != DateRange():
            raise ValueError(
                f"the job in {self.output_dir} takes whole files, so it cannot choose dates"
            )
        return self.catch_up(stream_feed(self.spark, path, max_batch_bytes))

    def has_replayed(self) -> bool:
        """Return True if the job has read a sorted copy of a feed, so reading the originals would double-count."""
        return Folder(self.spark, self.path("replay")).exists()

    def path(self, name: str) -> str:
        return f"{self.output_dir}/{name}"

    def table(self, layout: Layout) -> UpsertTable:
        return UpsertTable(self.spark, self.output_dir, layout, self.folders_per_merge)

    def batch_writer(
        self, stream_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a writer that calls ``process_batch`` on each batch, with settings tuned for point lookups.

        Spark disables adaptive query execution (AQE) for stateful streams, but per-batch processing can use it.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_session = batch_df.sparkSession
            original_aqe = batch_session.conf.get(_AQE_CONFIG_KEY)
            batch_session.conf.set(
                _AQE_CONFIG_KEY, self.spark.conf.get(_AQE_CONFIG_KEY)
            )
            try:
                with default_settings(self.spark, POINT_LOOKUP_CONF), default_settings(
                    batch_session, POINT_LOOKUP_CONF
                ):
                    process_batch(batch_df, batch_id)
            finally:
                batch_session.conf.set(_AQE_CONFIG_KEY, original_aqe)

        return stream_df.writeStream.foreachBatch(run_batch)

    def file_writer(self, stream_df: DataFrame, name: str) -> DataStreamWriter:
        """Return a writer that appends a stream to one of the job's Parquet tables with exactly-once semantics."""
        return stream_df.writeStream.format("parquet").option("path", self.path(name))


class TableBackedJob(FeedJob):
    """A job that stores its state in tables, so arbitrarily late lines can still update its results."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one batch of the feed. Reprocessing the latest batch is idempotent."""

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"main": self.batch_writer(feed_df, self.process)}
