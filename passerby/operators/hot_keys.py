"""Detects hot keys: the few skewed keys in a feed whose lines would overload a single task.

A plain window is the cheapest way to process a key's lines in arrival order, so operators split only hot
keys. Detection uses a sample, which affects partitioning but never the output: every line is processed
either way.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    expr,
    get,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from passerby.functions.times import epoch_micros
from passerby.operators.lines import get_valid_lines
from passerby.session import get_shuffle_partitions
from passerby.storage import cached

# A key with fewer lines than this cannot overload a task, regardless of its share of the feed.
MIN_HOT_LINES = 10_000
SAMPLED_FRACTION = 1 / 256

_SPLITS_PER_PARTITION = 8
_MAX_SPLITS = 4096


@dataclass(frozen=True)
class HotKeys:
    """The ``hashes`` of the hot values of ``keys``, and the arrival-order boundaries (``cuts``) of their blocks."""

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    cuts: Sequence[tuple[int, int]] = ()

    @classmethod
    def find(cls, feed: DataFrame, keys: Sequence[str]) -> "HotKeys":
        """Find keys with at least half an average partition's lines, which yields at most two per partition."""
        num_partitions = get_shuffle_partitions(feed.sparkSession)
        lines = get_valid_lines(feed.sample(SAMPLED_FRACTION, seed=0))
        with cached(
            lines.select(xxhash64(*keys).alias("hash"), *_arrival_sort_keys()),
            fill=False,
        ) as sample:
            counts = sample.groupBy("hash").count()
            half_partition_size = counts.agg(
                F.sum("count") / num_partitions / 2
            ).scalar()
            threshold = greatest(
                half_partition_size, lit(MIN_HOT_LINES * SAMPLED_FRACTION)
            )
            hashes = [
                row.hash for row in counts.filter(col("count") >= threshold).collect()
            ]
            if not hashes:
                return cls(keys)
            randomized = sample.filter(col("hash").isin(hashes)).orderBy(
                xxhash64("line_id")
            )
            return cls(
                keys,
                hashes,
                sorted(
                    randomized.drop("hash").take(
                        min(_SPLITS_PER_PARTITION * num_partitions, _MAX_SPLITS)
                    )
                ),
            )

    def is_hot(self) -> Column:
        """Return a predicate for hot-key rows. With no hot keys it is constant, so Spark prunes the plans it guards."""
        return xxhash64(*self.keys).isin(*self.hashes) if self.hashes else lit(False)

    def block(self) -> Column:
        """Return a line's block index: the number of boundaries before it for a hot key, otherwise 0."""
        if not self.cuts:
            return lit(0)
        struct_literals = (
            f"struct({micros}L AS micros, {line_id}L AS line_id)"
            for micros, line_id in self.cuts
        )
        boundaries = expr(f"array({', '.join(struct_literals)})")
        arrival_key = struct(*_arrival_sort_keys())

        def bisect(index: Column, step: Column) -> Column:
            return when(
                get(boundaries, index + step - 1) < arrival_key, index + step
            ).otherwise(index)

        steps = lit(
            [2**power for power in reversed(range(len(self.cuts).bit_length()))]
        )
        return when(self.is_hot(), aggregate(steps, lit(0), bisect)).otherwise(0)


def _arrival_sort_keys() -> list[Column]:
    return [epoch_micros("received_at").alias("micros"), col("line_id")]
