"""Jobs that ingest sensor lines into tables."""

import uuid
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    expr,
    monotonically_increasing_id,
    sha2,
    spark_partition_id,
    unhex,
)
from pyspark.sql.streaming import DataStreamWriter

from passerby.functions.times import DAY
from passerby.keys import SENSOR_DEVICE
from passerby.operators.lines import arrival_order_struct, parse_lines, get_valid_lines
from passerby.sinks.upsert import Layout
from passerby.sources.feed import read_feed
from passerby.sources.tables import SCHEMAS, table_path
from passerby.storage import Folder, cached
from passerby.streaming.job import TableBackedJob, FeedJob
from passerby.streaming.memory import RememberingJob, lifetime, memory_layout

_LOADED_SCHEMA = (
    f"{SCHEMAS['sightings']}, visit_hour STRING, line STRING, reason STRING, "
    "outcome STRING, visit_date STRING"
)
DISTINCT_LINES = Layout(
    "distinct_lines",
    f"{SCHEMAS['feed_lines']}, sensor_mac STRING, device_mac STRING, seen_at TIMESTAMP_NTZ",
    period="DATE(seen_at)",
)
LINE_DIGESTS = memory_layout(
    "line_digests",
    "digest BINARY, visit_date STRING, visit_hour STRING",
    "concat(visit_date, 'T', visit_hour)",
)


class LineFileJob(FeedJob):
    """Loads text lines into a typed table partitioned by date, and quarantines invalid lines.

    Both outcomes are partitions of one table, so the files are read once and a batch's stored and
    quarantined lines are committed atomically. The checkpoint prevents a rerun from loading a file twice.
    """

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        parsed_df = parse_lines(feed_df).withColumns(
            {
                "outcome": expr("nvl2(reason, 'quarantined', 'stored')"),
                "visit_date": expr("nvl2(reason, NULL, visit_date)"),
                "line": expr("nvl2(reason, line, NULL)"),
            }
        )
        return {
            "main": self.file_writer(parsed_df, "lines").partitionBy(
                "outcome", "visit_date"
            )
        }

    def result(self) -> DataFrame:
        columns = [
            "sensor_mac",
            "seen_at",
            "device_mac",
            "rssi",
            "visit_date",
            "visit_hour",
        ]
        return self._loaded().filter("outcome = 'stored'").select(*columns)

    def quarantine(self) -> DataFrame:
        return self._loaded().filter("outcome = 'quarantined'").select("line", "reason")

    def _loaded(self) -> DataFrame:
        return self.spark.read.schema(_LOADED_SCHEMA).parquet(self.path("lines"))


class LandingJob(TableBackedJob):
    """Assigns IDs to the lines of a non-replayable stream and lands them as a replayable feed.

    The input has ``received_at`` and ``line``. Each batch is published atomically under ``feed_path``, in a
    directory named after its highest ``line_id``, so IDs continue after a restart. The source checkpoint is
    not reused, because offsets restart from zero on a new connection.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.feed_path = table_path(output_dir, "feed_lines")
        self._feed = Folder(spark, self.feed_path)
        self._feed.create()
        self._last_id = max(
            (int(name) for name in self._feed.names() if name.isdigit()), default=0
        )

    def writers(self, feed_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            f"connection-{uuid.uuid4().hex}": self.batch_writer(feed_df, self.process)
        }

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # The socket source partitions lines round-robin, so this recovers their order without a shuffle.
        row_in_partition = monotonically_increasing_id() % 2**33
        position = (
            row_in_partition * batch_df.rdd.getNumPartitions() + spark_partition_id()
        )
        numbered_df = batch_df.select(
            (position + self._last_id + 1).alias("line_id"), "received_at", "line"
        )
        staging_dir = self._write_pending(numbered_df.repartitionByRange("line_id"))
        last_id = (
            read_feed(self.spark, staging_dir.path).agg(F.max("line_id")).first()[0]
        )
        if last_id is None:
            staging_dir.remove()
            return
        if not self._date_in_order(staging_dir):
            # If modification times cannot be set, fall back to a single file to preserve ordering.
            old_dir = staging_dir
            staging_dir = self._write_pending(
                read_feed(self.spark, staging_dir.path).repartition(1)
            )
            old_dir.remove()
        staging_dir.move_to(self._landed(last_id))
        self._last_id = last_id

    def result(self) -> DataFrame:
        return read_feed(self.spark, self.feed_path)

    def _landed(self, last_id: int) -> Folder:
        return self._feed / f"{last_id:020d}"

    def _write_pending(self, lines_df: DataFrame) -> Folder:
        staging_dir = Folder(self.spark, self.path(f"pending/{uuid.uuid4().hex}"))
        lines_df.sortWithinPartitions("line_id").write.parquet(staging_dir.path)
        return staging_dir

    def _date_in_order(self, staging_dir: Folder) -> bool:
        """Set increasing file modification times after the previous batch's, and return whether the order held.

        Readers process a backlog oldest file first, so lines stay in order across any micro-batch boundaries.
        """
        files = _list_data_files(staging_dir)
        lower_bounds = [
            file.modified_at() + 1
            for file in _list_data_files(self._landed(self._last_id))[-1:]
        ]
        for mtime_ms, file in enumerate(
            files, max([files[0].modified_at(), *lower_bounds])
        ):
            file.set_modified_at(mtime_ms)
        return all(
            mtime < next_mtime
            for mtime, next_mtime in pairwise(file.modified_at() for file in files)
        )


class DeduplicateLinesJob(RememberingJob):
    """Deduplicates valid lines, keeping the first occurrence no matter how late the duplicates arrive."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir, LINE_DIGESTS, [DAY])
        self._kept = self.table(DISTINCT_LINES)

    def parse(self, feed_df: DataFrame) -> DataFrame:
        return get_valid_lines(feed_df).withColumn("digest", unhex(sha2("line", 256)))

    def keyed(self, lines_df: DataFrame) -> DataFrame:
        return lines_df.select(*LINE_DIGESTS.found_by, "seen_at", *lifetime(DAY))

    def process(
        self,
        lines_df: DataFrame,
        batch_state_df: DataFrame,
        prior_state_df: DataFrame,
        batch_id: int,
    ) -> None:
        # Re-parse digests and MAC addresses later: they would triple the shuffle size. seen_at speeds up the sort.
        deduplicated_df = lines_df.groupBy("seen_at", "line").agg(
            F.min(arrival_order_struct()).alias("first")
        )
        with cached(prior_state_df.select("digest")) as seen_digests_df:
            new_df = self.parse(deduplicated_df.select("first.*", "line")).join(
                seen_digests_df, "digest", "left_anti"
            )
            self._kept.upsert(new_df, batch_id)

    def result(self) -> DataFrame:
        return self._kept.read()


def _list_data_files(folder: Folder) -> list[Folder]:
    """List the Parquet files from a single write, in partition order."""
    return [folder / name for name in folder.names() if name.endswith(".parquet")]
