"""Helpers that build inputs and compare results."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from passerby.plans.definitions import expand_shared_ctes
from passerby.session import build_session
from passerby.sources.feed import stream_feed
from passerby.sources.tables import SCHEMAS, table_path
from passerby.streaming.job import FeedJob

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def create_local_session() -> SparkSession:
    """Create a small local session whose time zone has a DST gap in the test data (2025-03-09, 02:00-03:00)."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # Test jobs are too short to benefit from the optimising (C2) JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        # Each state store would otherwise preallocate about 70 MB of disk.
        "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("passerby-tests", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


def create_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    columns = map(str.split, SCHEMAS.get(schema, schema).split(","))
    fields = [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns]
    names = [name for name, _ in fields]
    return pa.Table.from_pylist(
        [dict(zip(names, row, strict=True)) for row in rows], pa.schema(fields)
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``; ``schema`` is a DDL string or the name of an input table."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, ())),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> list[tuple]:
    """Run a DuckDB query against the tables in ``data_dir``. The query may reference the shared CTEs."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{table_path(data_dir, name)}'")
    return connection.sql(expand_shared_ctes(sql)).fetchall()


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that rows match in any order, including duplicates, allowing only for floating-point rounding."""

    def collect_sorted(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
        rows = rows.collect() if isinstance(rows, DataFrame) else rows
        return sorted(
            map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
        )

    def values_match(left, right) -> bool:
        if isinstance(left, float) and right is not None:
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual_rows = collect_sorted(actual)
    expected_rows = collect_sorted(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


@contextmanager
def side_by_side(
    request: pytest.FixtureRequest, run: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run`` to a thread pool for the ``plan`` of every selected test that uses the calling fixture.

    Yields futures keyed by plan. Single-threaded query planning dominates small jobs, so running them
    concurrently is much faster.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    plans = dict.fromkeys(test.callspec.params["plan"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=6)
    try:
        yield {plan: pool.submit(run, plan) for plan in plans}
    finally:
        pool.shutdown(cancel_futures=True)


def parse_test_time(time: str) -> datetime:
    """Parse an ISO timestamp, defaulting the date to 2025-04-01 if only a time of day is given."""
    return datetime.fromisoformat(time if "-" in time else f"2025-04-01 {time}")


def line(sensor: str, time: str, device: str) -> str:
    return f"{sensor}\t{parse_test_time(time).isoformat(' ')}\t{device}\t-60"


class Inbox:
    """A streaming source directory that tests write feed lines to, one batch at a time."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self.folder = folder
        self.stream = stream_feed(spark, str(folder))
        self._last_id = 0

    def add_rows(self, rows: Iterable[Sequence]) -> None:
        filename = f"{uuid.uuid4().hex}.parquet"
        pq.write_table(
            create_arrow_table("feed_lines", rows), self.folder / f"_{filename}"
        )
        (self.folder / f"_{filename}").rename(self.folder / filename)

    def add(self, *lines: str | tuple[str, str]) -> None:
        """Write lines or (arrival time, line) pairs. Default arrival times are one second apart."""
        rows = []
        for entry in lines:
            self._last_id += 1
            if isinstance(entry, tuple):
                rows.append((self._last_id, parse_test_time(entry[0]), entry[1]))
            else:
                rows.append(
                    (
                        self._last_id,
                        parse_test_time("12:00:00") + timedelta(seconds=self._last_id),
                        entry,
                    )
                )
        self.add_rows(rows)

    def deliver(self, job: FeedJob, *lines: str | tuple[str, str]) -> None:
        """Write lines and run ``job`` to process them as one micro-batch."""
        self.add(*lines)
        job.catch_up(self.stream)


def delete_last_commit(job: FeedJob) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(job.output_dir).glob("progress/*/commits"):
        latest_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(latest_batch_id)).unlink()
        (commits_dir / f".{latest_batch_id}.crc").unlink(missing_ok=True)
