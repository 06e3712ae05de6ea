"""A merge-on-read Parquet table with idempotent upserts by batch ID.

Parquet cannot be updated in place, so each batch writes its rows to a separate directory (a part) and readers
merge rows by key with one aggregate per column, such as ``F.max``. This makes the table safe for
``foreachBatch``:

* a part is visible only once Spark has written its success marker, so interrupted writes are ignored;
* a batch that is already committed is skipped, so replays are idempotent;
* a job can read the snapshot from before a batch, so a replay sees the same state as the first attempt.

Small parts are regularly compacted into larger ones, which keeps the number of files logarithmic in the number
of batches. A lookup costs far less than a scan. Compacted parts are partitioned by period, or else bucketed so
that joins do not shuffle them. Rows are sorted by key hash, so Parquet can skip pages without matching keys.
"""

import logging
import re
import uuid
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import StructType

from passerby.session import get_shuffle_partitions
from passerby.storage import (
    ZSTD_OPTIONS,
    SUCCESS_MARKER_OPTIONS,
    Folder,
    bucket_count,
    read_bucketed,
    write_bucketed,
)

MergeRule = Callable[[str], Column]

FOLDERS_PER_MERGE = 16
# A lookup pushes down at most this many key hashes to Parquet. Periods that exceed the limit are scanned.
MAX_POINT_LOOKUPS = 4096
_HASHES_PER_IN_FILTER = 128
# Spark pushes down IN lists above this threshold only as a min/max range, which defeats page skipping.
POINT_LOOKUP_CONF = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(_HASHES_PER_IN_FILTER)
}

_SEED_BATCH_ID = -1
# Reserve a range of versions after each batch for changes made while the job is stopped.
_VERSIONS_PER_BATCH = 1_000_000
_VERSION = "version"
_PERIOD = "period"
_SLOT = "slot"
_SMALL_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "256",
    f"parquet.enable.dictionary#{_SLOT}": "false",
}
# Approximate size of one small page across all columns. With few pages, a scan is cheaper than page pruning.
_PAGE_BYTES, _FEW_PAGES = 8192, 64
_PART_NAME_PATTERN = re.compile(
    r"versions_(-?\d+)_to_(-?\d+)_level_(\d+)_buckets_(\d+)_[0-9a-f]+"
)

# Paths of the parts written by this run. Cleanup never deletes any others.
_written_here: set[str] = set()
_log = logging.getLogger(__name__)


def latest(column: str) -> Column:
    """Merge rule that selects the value with the highest version."""
    return max_by(column, _VERSION)


@dataclass(frozen=True)
class Layout:
    """Schema, merge rules and physical layout of an upsert table.

    ``merge`` maps each value column to its aggregate, for example ``F.max``; the remaining columns form the
    key. A table without merge rules is append-only. ``period`` is a SQL expression over the key that gives a
    row's date or hour partition. ``found_by`` lists the key columns that every lookup must provide.
    ``kept_apart`` lists clustering columns, whose values are sorted into separate pages for page skipping.
    ``come_grouped`` skips the write shuffle for batches that are already grouped by key; until they are
    compacted, a lookup must check every file.
    """

    name: str
    schema: str
    merge: Mapping[str, MergeRule] = field(default_factory=dict)
    period: str | None = None
    found_by: Sequence[str] = ()
    kept_apart: Sequence[str] = ()
    come_grouped: bool = False


@dataclass(frozen=True)
class _Part:
    """A directory holding versions ``first`` to ``last`` at compaction level ``level``."""

    name: str
    first: int
    last: int
    level: int
    buckets: int


class UpsertTable:
    """An upsert table defined by ``layout`` and stored under ``base_dir``. Supports one writer at a time."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        layout: Layout,
        folders_per_merge: int = FOLDERS_PER_MERGE,
    ):
        self.layout = layout
        self.folder = Folder(spark, f"{base_dir}/{layout.name}")
        self._spark = spark
        self._folders_per_merge = folders_per_merge
        self._schema = StructType.fromDDL(f"{layout.schema}, {_VERSION} BIGINT")
        self._file_schema = f"{layout.schema}, {_VERSION} BIGINT, {_SLOT} BIGINT"
        self._key = [
            name for name in self._schema.names if name not in (*layout.merge, _VERSION)
        ]
        # Cached size in bytes of each part known to be committed.
        self._sizes: dict[str, int] = {}

    def exists(self) -> bool:
        return bool(self._parts())

    def seed(self, df: DataFrame) -> None:
        """Load the initial rows into a new table. Does nothing if the table already exists."""
        if not self.exists():
            self.upsert(df, _SEED_BATCH_ID)

    def next_batch_id(self) -> int:
        """Return the next batch ID, for writers that do not track their own."""
        return (
            max(
                (part.last // _VERSIONS_PER_BATCH for part in self._parts()),
                default=_SEED_BATCH_ID,
            )
            + 1
        )

    def upsert(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert ``df`` into the table. Returns False, without evaluating it, if the batch is already committed."""
        parts = self._parts()
        version = batch_id * _VERSIONS_PER_BATCH
        if parts and version <= parts[-1].last:
            latest_batch_id = parts[-1].last // _VERSIONS_PER_BATCH
            if batch_id < latest_batch_id:
                raise ValueError(
                    f"{self.folder.path} already holds batch {latest_batch_id} and cannot take batch {batch_id}; "
                    "keep a job's tables together with the progress they were written with"
                )
            return False
        self._compact(parts)
        self._write(df.withColumn(_VERSION, lit(version)), version, version, level=0)
        return True

    def amend(self, df: DataFrame) -> None:
        """Upsert ``df`` between batches. Its version is higher than the last batch's, even after a replay."""
        version = self._next_version()
        self._write(df.withColumn(_VERSION, lit(version)), version, version, level=0)

    def replace(self, df: DataFrame) -> None:
        """Overwrite a table that has no merge rules with ``df``. Call only between batches.

        Rows from the latest batch keep that batch's version. Superseded parts written by an earlier run
        are no longer read, but stay on disk.
        """
        seed_version = _SEED_BATCH_ID * _VERSIONS_PER_BATCH
        join_keys = list(self.layout.found_by)
        latest_batch_df = self._rows_of(max(self.next_batch_id() - 1, 0)).select(
            *join_keys, _VERSION
        )
        df = df.join(latest_batch_df.hint("shuffle_hash"), join_keys, "left")
        df = df.withColumn(_VERSION, coalesce(_VERSION, lit(seed_version)))
        new_part = self._write(df, seed_version, self._next_version(), level=0)
        if orphaned_names := self._remove_all_but([new_part]):
            _log.warning(
                "%s no longer uses %s; delete them to complete an erasure",
                self.folder.path,
                orphaned_names,
            )

    def read(
        self, before: int | None = None, periods: Collection[str] | None = None
    ) -> DataFrame:
        """Read the merged table, optionally as of before the in-progress batch or filtered to ``periods``."""
        df = self._rows(self._parts(before), periods).filter(_is_before_batch(before))
        return self._merged(
            df if periods is None else df.filter(self._period().isin(*periods))
        ).drop(_VERSION)

    def unmerged(self, before: int | None = None) -> DataFrame:
        """Read the stored rows without merging by key, for callers that aggregate them anyway."""
        return (
            self._rows(self._parts(before))
            .filter(_is_before_batch(before))
            .drop(_VERSION, _SLOT)
        )

    def written_in(self, batch_id: int) -> DataFrame:
        """Return the rows written by ``batch_id``, which must be the latest batch."""
        return self._rows_of(batch_id).drop(_VERSION, _SLOT)

    def periods_of(self, df: DataFrame) -> list[str]:
        """Return the distinct period partition values of ``df``."""
        return [period for (period,) in df.select(self._period()).distinct().collect()]

    def lookup(
        self,
        keys_df: DataFrame,
        before: int | None = None,
        predicate: Column | None = None,
    ) -> DataFrame:
        """Return the merged rows that match ``keys_df`` on all its columns and whose key satisfies ``predicate``.

        If the period cannot be derived from the keys, a ``period`` column must list each period to search.
        """
        parts = self._parts(before)
        join_keys = [name for name in keys_df.columns if name != _PERIOD]
        if not parts:
            return self.read(before)
        periods, scan_filter = None, lit(True)
        num_pages = sum(self._sizes[part.name] for part in parts) // _PAGE_BYTES
        if num_pages > _FEW_PAGES or any(
            self._is_divided(part.level) for part in parts
        ):
            periods, scan_filter = self._places_of(
                keys_df, budget=min(num_pages, MAX_POINT_LOOKUPS)
            )
        scan_filter &= _is_before_batch(before) & (
            lit(True) if predicate is None else predicate
        )
        keys_df = keys_df.select(*join_keys)
        unbucketed_df = self._rows(
            [part for part in parts if not part.buckets], periods
        )
        matched_dfs = [
            unbucketed_df.filter(scan_filter).join(keys_df, join_keys, "left_semi")
        ]
        for num_buckets in {part.buckets for part in parts} - {0}:
            part_names = ",".join(
                part.name for part in parts if part.buckets == num_buckets
            )
            path = f"{self.folder.path}/{{{part_names}}}"
            bucketed_df = read_bucketed(
                self._spark, path, self._file_schema, self.layout.found_by, num_buckets
            )
            # Co-partition the keys with the buckets so the hash join neither shuffles nor sorts the table.
            partitioned_keys_df = keys_df.repartition(
                num_buckets, *self.layout.found_by
            ).distinct()
            matched_dfs.append(
                bucketed_df.filter(scan_filter).join(
                    partitioned_keys_df.hint("shuffle_hash"), join_keys
                )
            )
        return self._merged(reduce(DataFrame.unionByName, matched_dfs)).drop(_VERSION)

    def _places_of(self, keys_df: DataFrame, budget: int) -> tuple[list[str], Column]:
        """Return the periods of ``keys_df`` and a pushdown predicate that covers its keys, for page skipping."""
        period = (
            col(_PERIOD).cast("string")
            if _PERIOD in keys_df.columns
            else self._period()
        )
        slots_df = keys_df.select(
            period.alias(_PERIOD), self._slot(period).alias(_SLOT)
        )
        period_counts = (
            slots_df.groupBy(_PERIOD, shiftright(_SLOT, 32)).count().collect()
        )
        sparse_periods, conditions = [], []
        for period_value, prefix, count in sorted(
            period_counts, key=lambda row: row["count"]
        ):
            budget -= count
            if budget >= 0:
                sparse_periods.append(period_value)
            else:
                conditions.append(
                    f"{_SLOT} >= {prefix << 32}L AND {_SLOT} <= {(prefix + 1 << 32) - 1}L"
                )
        hashes = (
            sorted(
                {
                    row.slot
                    for row in slots_df.filter(
                        col(_PERIOD).isin(sparse_periods)
                    ).collect()
                }
            )
            if sparse_periods
            else []
        )
        for start in range(0, len(hashes), _HASHES_PER_IN_FILTER):
            conditions.append(
                f"{_SLOT} IN ({', '.join(map(str, hashes[start : start + _HASHES_PER_IN_FILTER]))})"
            )
        return [row.period for row in period_counts], expr(
            _build_balanced_or(conditions)
        )

    def _period(self) -> Column:
        return expr(self.layout.period or "''").cast("string")

    def _slot(self, period: Column) -> Column:
        """Build the sort key: the period hash in the high 32 bits and the ``found_by`` hash in the low 32."""
        key_hash = shiftrightunsigned(xxhash64(lit(0), *self.layout.found_by), 32)
        return shiftleft(F.hash(period).cast("long"), 32) + key_hash

    def _parts(self, before: int | None = None) -> list[_Part]:
        """List the committed parts, oldest first, excluding those superseded by a later part."""
        matches = filter(None, map(_PART_NAME_PATTERN.fullmatch, self.folder.names()))
        candidates = [_Part(match[0], *map(int, match.groups())) for match in matches]
        parts: list[_Part] = []
        for part in sorted(candidates, key=lambda part: (part.first, -part.last)):
            if (not parts or part.first > parts[-1].last) and self._is_complete(part):
                parts.append(part)
        return [
            part
            for part in parts
            if before is None or part.first < before * _VERSIONS_PER_BATCH
        ]

    def _next_version(self) -> int:
        return max(
            (part.last + 1 for part in self._parts()),
            default=_SEED_BATCH_ID * _VERSIONS_PER_BATCH,
        )

    def _is_complete(self, part: _Part) -> bool:
        if part.name not in self._sizes and (self.folder / part.name).is_complete():
            self._sizes[part.name] = (self.folder / part.name).size()
        return part.name in self._sizes

    def _is_divided(self, level: int) -> bool:
        return level > 0 and self.layout.period is not None

    def _rows_of(self, batch_id: int) -> DataFrame:
        version = batch_id * _VERSIONS_PER_BATCH
        parts = [part for part in self._parts() if part.first <= version <= part.last]
        return self._rows(parts).filter(col(_VERSION) == version)

    def _rows(
        self, parts: list[_Part], periods: Collection[str] | None = None
    ) -> DataFrame:
        subdirs, partitions = [], {f"{_PERIOD}={period}" for period in periods or ()}
        for part in parts:
            if periods is not None and self._is_divided(part.level):
                subdirs += [
                    f"{part.name}/{name}"
                    for name in (self.folder / part.name).names()
                    if name in partitions
                ]
            else:
                subdirs.append(part.name)
        if not subdirs:
            columns = [
                f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self._schema
            ]
            return self._spark.range(0).limit(0).selectExpr(*columns, f"id AS {_SLOT}")
        paths = [f"{self.folder.path}/{subdir}" for subdir in subdirs]
        return self._spark.read.schema(self._file_schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        if self.layout.merge:
            agg_exprs = [
                rule(name).alias(name) for name, rule in self.layout.merge.items()
            ]
            df = df.groupBy(*self._key).agg(*agg_exprs, F.max(_VERSION).alias(_VERSION))
        return df.select(*self._schema.names)

    def _write(
        self, df: DataFrame, first_version: int, last_version: int, level: int
    ) -> _Part:
        layout = self.layout
        is_large = level > 0 or first_version < 0
        num_buckets = (
            bucket_count(self._spark)
            if is_large and layout.found_by and not layout.period
            else 0
        )
        name = f"versions_{first_version}_to_{last_version}_level_{level}_buckets_{num_buckets}_{uuid.uuid4().hex[:8]}"
        path = f"{self.folder.path}/{name}"
        options = SUCCESS_MARKER_OPTIONS | (
            _SMALL_PAGE_OPTIONS if layout.found_by else ZSTD_OPTIONS
        )
        df = df.selectExpr(
            *[f"CAST({f.name} AS {f.dataType.simpleString()})" for f in self._schema]
        )
        df = df.withColumn(_SLOT, self._slot(self._period()))
        partition_cols = []
        if self._is_divided(level):
            df = df.withColumn(_PERIOD, self._period())
            partition_cols = [_PERIOD]
        if num_buckets:
            # Slot hashes are incompressible, so compute them after the shuffle.
            df = df.repartition(num_buckets, *layout.found_by).withColumn(
                _SLOT, self._slot(self._period())
            )
            write_bucketed(df, path, layout.found_by, num_buckets, _SLOT, **options)
        else:
            if partition_cols or layout.found_by:
                if is_large or not layout.come_grouped:
                    # Keep each slot range in one file, so a key lookup reads one page instead of one per file.
                    slot_range = shiftright(
                        _SLOT, 32 - get_shuffle_partitions(self._spark).bit_length()
                    )
                    df = (
                        df.withColumn("stretch", slot_range)
                        .hint("rebalance", "stretch")
                        .drop("stretch")
                    )
                    df = df.withColumn(_SLOT, self._slot(self._period()))
                df = df.sortWithinPartitions(
                    *partition_cols, shiftright(_SLOT, 32), *layout.kept_apart, _SLOT
                )
            df.write.options(**options).parquet(path, partitionBy=partition_cols)
        _written_here.add(path)
        return _Part(name, first_version, last_version, level, num_buckets)

    def _compact(self, parts: list[_Part]) -> None:
        """Compact the newest parts while enough of them share a compaction level.

        Superseded parts are retained until the next compaction so that in-flight reads can finish.
        """
        threshold = self._folders_per_merge
        active_parts = parts
        if self.layout.period is None:
            # Skip the seed data: it can be far larger than all batches and gains nothing without partitioning.
            parts = [part for part in parts if part.first >= 0]

        def needs_compaction() -> bool:
            return (
                len(parts) >= threshold and parts[-threshold].level == parts[-1].level
            )

        if needs_compaction():
            self._remove_all_but(active_parts)
        while needs_compaction():
            inputs = [part for part in parts if part.level == parts[-1].level]
            compacted = self._write(
                self._merged(self._rows(inputs)),
                inputs[0].first,
                inputs[-1].last,
                inputs[0].level + 1,
            )
            parts = [*parts[: -len(inputs)], compacted]

    def _remove_all_but(self, active_parts: list[_Part]) -> list[str]:
        """Delete inactive parts written by this run, and return the names of inactive parts from other runs."""
        orphaned_names = []
        for name in sorted(
            set(filter(_PART_NAME_PATTERN.fullmatch, self.folder.names()))
            - {part.name for part in active_parts}
        ):
            if (path := f"{self.folder.path}/{name}") in _written_here:
                (self.folder / name).remove()
                _written_here.discard(path)
                self._sizes.pop(name, None)
            else:
                orphaned_names.append(name)
        return orphaned_names


def _is_before_batch(batch_id: int | None) -> Column:
    return (
        lit(True)
        if batch_id is None
        else col(_VERSION) < batch_id * _VERSIONS_PER_BATCH
    )


def _build_balanced_or(conditions: Sequence[str]) -> str:
    """Combine SQL conditions into a balanced OR tree, because Spark and Parquet traverse it recursively."""
    if len(conditions) <= 1:
        return "".join(conditions) or "false"
    return f"({_build_balanced_or(conditions[::2])}) OR ({_build_balanced_or(conditions[1::2])})"
