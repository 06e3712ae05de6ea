"""Corpus-wide lookups that avoid shuffling document text.

The corpus is written once, as a table bucketed by *block*: a size-bounded group of consecutive rows. Each block
sends its distinct keys to the *shards* that own their hash ranges, as one packed array per shard, and the replies
are routed back to the block's bucket. Blocks are split by position and send each key once, so skewed ids, texts
or keys cannot overload a task.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.types import StructType

from passerby.llm.arrays import run_start_mask, from_binary, to_binary
from passerby.llm.columns import columns_except
from passerby.llm.workers import release_memory
from passerby.storage import materialize_bucketed

BLOCK_BYTES = 8 << 20
# Schema of the packed records exchanged between blocks and shards.
MESSAGE_SCHEMA = "receiver BIGINT, sender BIGINT, records BINARY"
# Sentinel that makes null document ids sort last.
MAX_DOC_ID = np.iinfo(np.int64).max

# Per-row overhead added to the text size, so that empty texts also count toward the block size.
_ROW_BYTES = 64
_RESERVED_COLUMNS = ["block", "row", "doc_id", "text"]


class Block:
    """The rows of one block within a task, in deterministic order."""

    def __init__(self, table: pa.Table):
        self.table = table.sort_by("row").combine_chunks()
        release_memory()
        self.number = self.table["block"][0].as_py()
        self.texts = self.table["text"].chunk(0)
        self.ranks = self.table["doc_id"].fill_null(MAX_DOC_ID).to_numpy()


class BlockedCorpus:
    """Documents (``doc_id``, ``text`` and any other columns) split into blocks of about ``block_bytes`` of text.

    Each document gets a unique ``row`` id. There is one shard per ``block_bytes`` of the corpus, so a shard
    receives about as many keys as a block sends. A task needs up to 25 times ``block_bytes`` of memory.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        extra_cols = columns_except(docs, ["doc_id", "text"])
        self._names = docs.columns
        self._others = {
            f"other_{index}": name
            for index, name in enumerate(docs.select(extra_cols).columns)
        }
        weighted_df = docs.select(
            monotonically_increasing_id().alias("row"),
            col("doc_id").cast("long").alias("doc_id"),
            col("text").cast("string").alias("text"),
            (coalesce(octet_length("text"), lit(0)).cast("long") + _ROW_BYTES).alias(
                "weight"
            ),
            *[column.alias(alias) for column, alias in zip(extra_cols, self._others)],
        )
        blocked_df = weighted_df.withColumn("block", _block_number(block_bytes))
        self._rows = materialize_bucketed(blocked_df, "blocks", "block")
        self.shards = math.ceil(
            (self._rows.agg(F.sum("weight")).first()[0] or 1) / block_bytes
        )

    def send(self, build_messages: Callable[[Block], pa.Table]) -> DataFrame:
        """Apply ``build_messages`` to each block and return the resulting messages."""
        return self._grouped().applyInArrow(
            lambda table: build_messages(Block(table)), MESSAGE_SCHEMA
        )

    def receive(
        self,
        replies_df: DataFrame,
        handler: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``handler`` to each block and its incoming messages, and return the resulting rows."""
        return _cogroup_with_messages(self._grouped(), replies_df, handler, schema)

    def rewrite(
        self,
        replies_df: DataFrame,
        edit: Callable[[Block, pa.Table], pa.Table],
        added_ddl: str,
    ) -> DataFrame:
        """Return the documents with rewritten text and the columns in ``added_ddl``, replacing same-named columns.

        ``edit`` must return ``text`` and the added columns for each row of a block.
        """

        def rewrite_block(block: Block, messages: pa.Table) -> pa.Table:
            passthrough = block.table.drop_columns(["block", "row", "text"])
            updated = edit(block, messages)
            return pa.table(
                passthrough.columns + updated.columns,
                passthrough.column_names + updated.column_names,
            )

        new_fields = StructType.fromDDL(f"text STRING, {added_ddl}")
        schema = StructType(
            self._rows.select("doc_id", *self._others).schema.fields + new_fields.fields
        )
        result_df = _cogroup_with_messages(
            self._grouped(*self._others), replies_df, rewrite_block, schema
        )
        aliases = {name: alias for alias, name in self._others.items()}
        added_names = new_fields.names[1:]
        retained_names = [
            name for name in self._names if name.lower() not in added_names
        ]
        return result_df.select(
            *[col(aliases.get(name, name)).alias(name) for name in retained_names],
            *added_names,
        )

    def _grouped(self, *extra_cols: str) -> GroupedData:
        return self._rows.select(*_RESERVED_COLUMNS, *extra_cols).groupBy("block")


def hash_to_shard(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes into shards. Sorted hashes produce sorted shard ids."""
    return (((hashes >> 32) * np.uint64(num_shards)) >> 32).astype(np.int64)


def pack_messages(sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
    """Pack each run of consecutive records with the same receiver into one message."""
    starts = np.flatnonzero(run_start_mask(receivers))
    return pa.table(
        {
            "receiver": receivers[starts],
            "sender": np.full(len(starts), sender, np.int64),
            "records": to_binary(records, np.append(starts, len(records))),
        }
    )


def unpack_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked records, ordered by sender, and the sender of each record."""
    messages = messages.sort_by("sender")
    records, offsets = from_binary(messages["records"], dtype)
    return records, np.repeat(messages["sender"].to_numpy(), np.diff(offsets))


def _cogroup_with_messages(
    blocks: GroupedData,
    replies_df: DataFrame,
    handler: Callable[[Block, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    cogrouped = blocks.cogroup(replies_df.groupBy("receiver"))
    return cogrouped.applyInArrow(
        lambda table, messages: handler(Block(table), messages), schema
    )


def _block_number(block_bytes: int) -> Column:
    """Compute each row's block id: the partition's first row id plus its number of full blocks before the row."""

    @arrow_udf("long")
    def assign_block_ids(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        first_row_id, total_bytes = None, 0
        for row_ids, weights in batches:
            first_row_id = row_ids[0].as_py() if first_row_id is None else first_row_id
            end_offsets = total_bytes + np.cumsum(weights.to_numpy())
            total_bytes = end_offsets[-1]
            yield pa.array(
                first_row_id + (end_offsets - weights.to_numpy()) // block_bytes
            )

    return assign_block_ids("row", "weight")
