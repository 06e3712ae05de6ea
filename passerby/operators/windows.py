"""Window functions for skewed keys that are too large for one task.

A standard window sends all rows of a key to a single task, and one sensor or placeholder address can account
for a third of the data. These operators partition each key into blocks, process each block separately, and
exchange only one row of partial aggregates per block. Key columns must not be null.

Computing the partial aggregates scans the input a second time. Spark reuses the input's shuffles if both
scans need the same columns; otherwise, consider materializing an expensive input first.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    last,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from passerby.functions.numbers import ColumnOrName
from passerby.functions.times import elapsed, epoch_micros, slot_number
from passerby.keys import order_keys_device_first
from passerby.session import get_shuffle_partitions

_BLOCK = "_block"
_SALTS_PER_PARTITION = 4
_LOOKBACKS_PER_BLOCK = 12


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate of ``value`` whose partial results can be re-aggregated or merged pairwise."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]

    def over(self, window: WindowSpec) -> Column:
        return self.aggregate(self.value).over(window)


def total(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def min_aggregate(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(value, F.min, least)


def max_aggregate(value: ColumnOrName) -> MergeableAggregate:
    return MergeableAggregate(value, F.max, greatest)


def preceding_window(keys: Sequence[str], *order_by: ColumnOrName) -> WindowSpec:
    """Return a standard window over a key's preceding rows, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def cumulative_window(keys: Sequence[str], *order_by: ColumnOrName) -> WindowSpec:
    """Return a standard window over a key's rows up to and including the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: ColumnOrName,
    **aggs: MergeableAggregate,
) -> DataFrame:
    """Add columns aggregated over all rows with the same key.

    Rows are salted by ``salt_by``, which should vary within a skewed key. Results are replicated only to
    the salt buckets in which a key occurs, so small keys do not fan out.
    """
    num_salts = _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    # A nullable salt would make Spark add a filter to one of the two scans, preventing shuffle reuse.
    salted = df.withColumn(
        _BLOCK, coalesce(pmod(xxhash64(salt_by), lit(num_salts)), lit(0))
    )
    group_aggs = _aggregate_across_blocks(salted, keys, aggs, Window.partitionBy(*keys))
    return salted.join(group_aggs, [*keys, _BLOCK]).drop(_BLOCK)


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_id: Column,
    is_split: Column | None = None,
    **aggs: MergeableAggregate,
) -> DataFrame:
    """Add columns aggregated over the key's strictly preceding rows, ordered by ``order_by``.

    ``block_id`` partitions each key and must be non-decreasing in ``order_by``. If only some keys span
    multiple blocks, pass an ``is_split`` predicate that selects them to skip partial aggregation for the rest.
    """
    blocks = df.withColumn(_BLOCK, block_id)
    block_keys = [*keys, _BLOCK]
    split_rows = blocks if is_split is None else blocks.filter(is_split)
    prefix_aggs = _aggregate_across_blocks(
        split_rows, keys, aggs, preceding_window(keys, _BLOCK)
    )
    block_window = preceding_window(block_keys, *order_by)
    return (
        blocks.join(
            prefix_aggs.dropna(how="all", subset=list(aggs)), block_keys, "left"
        )
        .withColumns(
            {
                name: agg.combine(col(name), agg.over(block_window))
                for name, agg in aggs.items()
            }
        )
        .drop(_BLOCK)
    )


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    lookback: timedelta,
    condition: Column | None = None,
) -> DataFrame:
    """Add a ``previous`` struct with ``seen_at`` and ``columns`` from the key's latest strictly earlier row.

    Only rows within ``lookback`` that satisfy ``condition`` qualify; the struct is null if there are none. Rows
    are bucketed into time blocks, and those near the end of a block are replicated to the next, so one shuffle
    suffices.
    """
    block_width = lookback * _LOOKBACKS_PER_BLOCK
    replicated = df.withColumn("_home", slot_number("seen_at", block_width)).withColumn(
        _BLOCK,
        explode(sequence("_home", slot_number(col("seen_at") + lookback, block_width))),
    )
    candidate = struct("seen_at", *columns)
    window = (
        Window.partitionBy(*order_keys_device_first(keys), _BLOCK)
        .orderBy(epoch_micros("seen_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    latest = last(
        candidate if condition is None else when(condition, candidate), ignorenulls=True
    )
    return (
        replicated.withColumn("previous", latest.over(window))
        .filter(f"{_BLOCK} = _home")
        .withColumn(
            "previous",
            when(elapsed("previous.seen_at", "seen_at") <= lookback, col("previous")),
        )
        .drop(_BLOCK, "_home")
    )


def _aggregate_across_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    aggs: Mapping[str, MergeableAggregate],
    window: WindowSpec,
) -> DataFrame:
    """Return one row per key and block, merging the partial aggregates of all blocks in its ``window``."""
    partial_aggs = [agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()]
    merged_aggs = {name: agg.aggregate(name).over(window) for name, agg in aggs.items()}
    return (
        blocks.groupBy(*order_keys_device_first(keys), _BLOCK)
        .agg(*partial_aggs)
        .withColumns(merged_aggs)
    )
