"""Bin packing of document pieces into training sequences, using large-item matching and best-fit decreasing.

At most two pieces longer than a third of the capacity fit in a sequence, so these are paired greedily. Smaller
pieces are then placed, longest first, in the smallest gap that fits. Pieces of equal length are interchangeable,
so the plan is computed from the length histogram, whose size is bounded by the capacity. Each piece is then
assigned a slot by its rank among pieces of the same length. The result is equivalent to a single greedy pass over
the whole corpus, regardless of partitioning, and no pieces are shuffled.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
)

from passerby.llm.columns import columns_except
from passerby.storage import materialize_bucketed

_SLOT_COLUMNS = [
    "length",
    "first_rank",
    "end_rank",
    "each",
    "first_sequence",
    "first_offset",
]


class Layout(NamedTuple):
    """A packing pattern for ``count`` sequences: ``runs`` of (piece length, piece count) and ``gap`` unused tokens."""

    gap: int
    runs: tuple[tuple[int, int], ...]
    count: int

    def plus(self, length: int, n_pieces: int, n_sequences: int) -> "Layout":
        """Return a layout for ``n_sequences`` sequences that extends this one with ``n_pieces`` of ``length``."""
        return Layout(
            self.gap - length * n_pieces, (*self.runs, (length, n_pieces)), n_sequences
        )


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, whose ``length`` must be between 1 and ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Every row gets its own slot, including
    duplicates. The order among rows of equal length depends on the input partitioning. Existing columns with the
    output names are overwritten, and all others are preserved. Empty input gives empty output.
    """
    spark = pieces.sparkSession
    piece = struct(*columns_except(pieces, ["sequence_id", "offset"]))
    rows = pieces.select(
        piece.alias("piece"), col("length").cast("long").alias("length")
    )
    id_columns = {"part": spark_partition_id(), "row": monotonically_increasing_id()}
    rows = materialize_bucketed(
        rows.sortWithinPartitions("length").withColumns(id_columns), "pieces", "part"
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    # The plan has at most a few layouts per length, regardless of the number of pieces. Pass it through Arrow,
    # because Spark would start a second pool of Python workers on the executors to read a list.
    plan = np.array(
        list(_generate_slots(plan_layouts(histogram, capacity))), np.int64
    ).reshape(-1, len(_SLOT_COLUMNS))
    slots = broadcast(spark.createDataFrame(pa.table(list(plan.T), _SLOT_COLUMNS)))
    return (
        _rank_within_length(rows)
        .join(slots, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV each AS sequence_id",
            "first_offset + (rank - first_rank) % each * length AS offset",
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and ``pieces`` metadata for attention masking."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Compute the sequence layouts from a histogram of piece lengths."""
    large_counts = Counter(
        {length: count for length, count in histogram.items() if 3 * length > capacity}
    )
    layouts = sorted(_pair_longest_pieces(+large_counts, capacity))
    for length in sorted(histogram.keys() - large_counts.keys(), reverse=True):
        _place_best_fit(layouts, length, histogram[length], capacity)
    return layouts


def _pair_longest_pieces(pending: Counter, capacity: int) -> Iterator[Layout]:
    """Repeatedly pair the longest pending piece with the longest one that still fits, if any."""
    while pending:
        longest = max(pending)
        candidates = [
            other
            for other in pending
            if other + longest <= capacity and pending[other] > (other == longest)
        ]
        selected = Counter([longest, max(candidates)] if candidates else [longest])
        n_sequences = min(
            pending[length] // n_pieces for length, n_pieces in selected.items()
        )
        yield Layout(
            capacity - sum(selected.elements()), tuple(selected.items()), n_sequences
        )
        pending -= Counter(
            {length: n_pieces * n_sequences for length, n_pieces in selected.items()}
        )


def _place_best_fit(
    layouts: list[Layout], length: int, n_pending: int, capacity: int
) -> None:
    """Add ``n_pending`` pieces of ``length`` to ``layouts`` in place, keeping the list sorted by gap.

    Placing a piece only shrinks the best-fitting gap, so that gap is filled with as many pieces as fit at once.
    """
    while n_pending:
        idx = bisect_left(layouts, length, key=lambda layout: layout.gap)
        is_new = idx == len(layouts)
        best_fit = Layout(capacity, (), n_pending) if is_new else layouts.pop(idx)
        per_sequence = min(best_fit.gap // length, n_pending)
        n_sequences = min(best_fit.count, n_pending // per_sequence)
        insort(layouts, best_fit.plus(length, per_sequence, n_sequences))
        if n_sequences < best_fit.count and not is_new:
            insort(layouts, best_fit._replace(count=best_fit.count - n_sequences))
        n_pending -= per_sequence * n_sequences


def _generate_slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield a ``_SLOT_COLUMNS`` row for each run of each layout, mapping a range of piece ranks to positions."""
    next_rank, sequence_id = Counter(), 0
    for layout in layouts:
        offset = 0
        for length, n_pieces in layout.runs:
            yield length, next_rank[length], next_rank[
                length
            ] + n_pieces * layout.count, n_pieces, sequence_id, offset
            next_rank[length] += n_pieces * layout.count
            offset += n_pieces * length
        sequence_id += layout.count


def _rank_within_length(rows: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` per length without shuffling the rows.

    Relies on rows of equal length already being consecutive within each ``part``.
    """
    runs = rows.groupBy("part", "length").agg(
        F.count("*").alias("count"), F.min("row").alias("first_row")
    )
    n_preceding = F.sum("count").over(
        Window.partitionBy("length").orderBy("part")
    ) - col("count")
    rank_offsets = runs.withColumn("shift", n_preceding - col("first_row")).groupBy(
        "part"
    )
    rank_offsets = rank_offsets.agg(
        map_from_entries(collect_list(struct("length", "shift"))).alias("shifts")
    )
    return rows.join(rank_offsets.hint("shuffle_hash"), "part").withColumn(
        "rank", expr("row + shifts[length]")
    )
