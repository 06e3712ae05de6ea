"""Batch and streaming sources for sensor lines."""

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, expr, xxhash64

from passerby.functions.times import date_of
from passerby.keys import ARRIVAL_ORDER
from passerby.session import get_shuffle_partitions
from passerby.sources.tables import SCHEMAS
from passerby.storage import ZSTD_OPTIONS, SUCCESS_MARKER_OPTIONS, Folder

_BATCH_BYTES_PER_PARTITION = 64 * 2**20
_MIN_FILE_LINES, _MAX_FILE_LINES = 20_000, 250_000
# By default Spark skips files a week older than the newest, and copied files often keep their modification time.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def backlog_batch_bytes(spark: SparkSession) -> int:
    """Return the byte limit per micro-batch when processing a backlog. It scales with cluster size."""
    return _BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_id``, ``received_at`` and ``line`` from all Parquet files under ``path``."""
    return spark.read.schema(SCHEMAS["feed_lines"]).parquet(
        path, recursiveFileLookup=True
    )


def stream_feed(
    spark: SparkSession, path: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream the feed files that appear under ``path``, regardless of file age.

    Without a size limit, a micro-batch reads all new files; with one, files are read in write order.
    """
    reader = spark.readStream.schema(SCHEMAS["feed_lines"]).options(
        **_FILE_SOURCE_OPTIONS
    )
    if max_batch_bytes is not None:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(path)


def stream_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Stream each ``line`` of the UTF-8 files under ``path``, regardless of age. Lines end in CR, LF or CRLF."""
    reader = spark.readStream.schema("line STRING").options(**_FILE_SOURCE_OPTIONS)
    return reader.option("maxBytesPerTrigger", backlog_batch_bytes(spark)).text(path)


def stream_socket(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream ``received_at`` (wall-clock time in the session time zone) and ``line`` from a TCP connection.

    A socket cannot be replayed, so land this stream with ``LandingJob`` and run the jobs on the files.
    """
    if not host or not 0 < port < 2**16:
        raise ValueError(f"not a valid host and port: {host!r}, {port!r}")
    socket_df = (
        spark.readStream.format("socket")
        .options(host=host, port=port, includeTimestamp=True)
        .load()
    )
    return socket_df.selectExpr(
        "CAST(timestamp AS TIMESTAMP_NTZ) AS received_at", "value AS line"
    )


def replay_feed(
    recorded_df: DataFrame, replay_dir: str, slices: int
) -> Iterator[DataFrame]:
    """Replay a recorded feed in arrival order, regardless of storage order.

    Each iteration moves one slice to an inbox in ``replay_dir`` and yields the inbox as a stream, which the
    caller must fully consume before the next iteration. A rerun on the same directory first delivers any
    slices left by an interrupted replay, then every line whose ``line_id`` has not been delivered yet.
    """
    spark = recorded_df.sparkSession
    root = Folder(spark, replay_dir)
    inbox = root / "inbox"
    inbox.create()
    stream_df = stream_feed(spark, inbox.path)

    def deliver_staged_slices() -> Iterator[DataFrame]:
        for staging_name in filter(
            lambda name: (root / name).is_complete(), root.names()
        ):
            for name in filter(
                lambda name: name.startswith("slice="), (root / staging_name).names()
            ):
                (root / staging_name / name).move_to(
                    inbox / f"{staging_name}-{name.removeprefix('slice=')}"
                )
                yield stream_df

    if inbox.names():
        # The latest slice may have been delivered but not yet consumed.
        yield stream_df
    yield from deliver_staged_slices()
    pending_count = total_count = recorded_df.count()
    if inbox.names():
        recorded_df = find_undelivered_lines(recorded_df, read_feed(spark, inbox.path))
        pending_count = recorded_df.count()
    if pending_count:
        _write_slices(
            recorded_df,
            pending_count,
            root / uuid.uuid4().hex,
            -(-slices * pending_count // total_count),
        )
        yield from deliver_staged_slices()
    elif not inbox.names():
        yield stream_df


def find_undelivered_lines(
    recorded_df: DataFrame, delivered_df: DataFrame
) -> DataFrame:
    """Anti-join ``recorded_df`` with ``delivered_df`` on ``line_id``, only for dates whose checksums differ."""
    received_date = date_of("received_at")

    def collect_checksums(df: DataFrame) -> set:
        return set(
            df.groupBy(received_date)
            .agg(count("*"), bit_xor(xxhash64("line_id")))
            .collect()
        )

    is_changed = received_date.isin(
        [
            row[0]
            for row in collect_checksums(recorded_df) - collect_checksums(delivered_df)
        ]
    )
    return recorded_df.filter(is_changed).join(
        delivered_df.filter(is_changed), "line_id", "left_anti"
    )


def _write_slices(
    recorded_df: DataFrame, num_lines: int, target: Folder, slices: int
) -> None:
    """Write the feed as consecutive, equal-sized slices using a single range shuffle.

    A task reads a whole row group, so the files are kept small enough to spread a slice over all tasks.
    """
    slice_expr = "0"
    files_per_slice = max(
        1,
        min(
            num_lines // slices // _MIN_FILE_LINES,
            get_shuffle_partitions(recorded_df.sparkSession),
        ),
    )
    if slices > 1:
        recorded_df = recorded_df.repartitionByRange(
            slices * files_per_slice, *ARRIVAL_ORDER
        )
        slice_expr = f"spark_partition_id() DIV {files_per_slice}"
    lines_per_file = (
        _MAX_FILE_LINES
        if slices > 1
        else min(-(-num_lines // files_per_slice), _MAX_FILE_LINES)
    )
    writer = recorded_df.withColumn("slice", expr(f"lpad({slice_expr}, 9, '0')")).write
    writer.options(
        **SUCCESS_MARKER_OPTIONS, **ZSTD_OPTIONS, maxRecordsPerFile=lines_per_file
    ).parquet(target.path, partitionBy="slice")
