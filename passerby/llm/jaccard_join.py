"""Exact Jaccard self-join on word shingles, using a token-group matrix.

1. Deduplicate the sets and partition similar ones into groups of bounded size. Each group stores its token union.
2. Apply prefix filtering: a set can only match a group containing one of its rarest tokens, so only those matrix
   rows are looked up. Its overlap with the group's union is an upper bound on its overlap with any member.
3. Verify candidates by computing exact overlaps, only for sets whose upper bound meets the threshold.

A ``crowd`` is a near-duplicate cluster too large for one group. These clusters are connected first through a few
representatives, and groups in the same cluster are never compared, so the cost is linear rather than quadratic.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from passerby.llm.arrays import lengths_to_run_ids
from passerby.llm.blocks import BLOCK_BYTES, Block, BlockedCorpus
from passerby.llm.shingles import build_shingle_sets
from passerby.llm.token_groups import TokenGroup
from passerby.operators.graph import connected_components, with_component
from passerby.storage import materialize

_MATRIX_SCHEMA = (
    f"group BIGINT, label BIGINT, members {TokenGroup.SCHEMA}, "
    "probes ARRAY<BIGINT>, entries ARRAY<BIGINT>, links ARRAY<STRUCT<node: BIGINT, other: BIGINT>>"
)
# Sets with more tokens than this count as multiple members towards the group size.
_TOKENS_PER_MEMBER = 2048
# Approximate minimum group size N for large sets. A component also needs 1/N of its group to form a cluster.
_SMALL_SIZE_THRESHOLD = 8


class _Member(NamedTuple):
    node: int
    size: int
    shared: np.ndarray


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is ``words`` consecutive words, or the
    whole text if shorter, and is compared by its 64-bit hash. ``group_size`` and ``block_bytes`` limit
    per-task memory and do not affect the result.

    Null or blank text has an empty shingle set and never matches. Each row is a separate document, so
    duplicate rows match each other. Rows with a null ``doc_id`` sort last. Long texts are not truncated.
    Empty input produces empty output.
    """

    words: int = 5
    percent: int = 80
    group_size: int = 512
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if not (0 < self.percent <= 100 and self.words > 0 and self.group_size > 0):
            raise ValueError(
                "percent must be 1 to 100, and words and group_size must be positive"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

        Each connected component of the similarity graph is identified by its smallest ``doc_id``, or null if
        all its ids are null. Other input columns are ignored.
        """
        rows = self._classify(
            BlockedCorpus(docs.select("doc_id", "text"), self.block_bytes)
        )
        return rows.selectExpr(
            "doc_id", "size AS n_shingles", "component_id", "component_size"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` in each component, preserving all its columns."""
        corpus = BlockedCorpus(docs, self.block_bytes)
        duplicates = (
            self._classify(corpus)
            .where("row <> first_row")
            .selectExpr("block AS receiver", "row AS copy")
        )
        flag_col = "is_copy".ljust(max(map(len, docs.columns)) + 1, "_")

        def flag_duplicates(block: Block, block_duplicates: pa.Table) -> pa.Table:
            return pa.table(
                {
                    "text": block.texts,
                    flag_col: np.isin(block.table["row"], block_duplicates["copy"]),
                }
            )

        return (
            corpus.rewrite(duplicates, flag_duplicates, f"{flag_col} BOOLEAN")
            .where(~col(flag_col))
            .drop(flag_col)
        )

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets, and the document-to-set mapping.

        A set is identified by its smallest ``doc_id``. Pairs have ``set_id``, a larger ``other_id`` and
        ``similarity``; the mapping has ``doc_id`` and ``set_id``. The pair count is quadratic in cluster size, so
        prefer ``components`` unless the individual pairs are needed.
        """
        corpus = BlockedCorpus(docs.select("doc_id", "text"), self.block_bytes)
        rows, nodes, sets = self._distinct_sets(corpus, alike_from=100)
        matrix = self._matrix(sets.withColumn("crowd", lit(None).cast("long")))
        group_pairs = _candidate_groups(matrix).union(matrix.select("group", "group"))
        edges = self._open(
            matrix,
            group_pairs,
            TokenGroup.pairs,
            "node BIGINT, other BIGINT, similarity DOUBLE",
        )
        edges = (
            edges.where("node <> other")
            .selectExpr(
                "least(node, other) AS node",
                "greatest(node, other) AS other",
                "similarity",
            )
            .distinct()
            .join(nodes.selectExpr("node", "set_id AS a"), "node")
            .join(nodes.selectExpr("node AS other", "set_id AS b"), "other")
            .selectExpr(
                "least(a, b) AS set_id",
                "IF(a <=> least(a, b), b, a) AS other_id",
                "similarity",
            )
        )
        members = rows.join(nodes, "identity").select("doc_id", "set_id")
        return edges, members.union(
            rows.where("identity IS NULL").select("doc_id", "doc_id")
        )

    def _distinct_sets(
        self, corpus: BlockedCorpus, alike_from: int
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Deduplicate shingle sets, returning the rows, the ``node`` for each ``identity``, and each node's set.

        ``identity`` is the deduplication key, and is null for rows that cannot match. Sets with the same size and
        shared tokens are equally similar to any third set, so they share a key if those tokens also make them at
        least ``alike_from`` percent similar to each other.
        """
        meets_threshold = f"octet_length(shared) DIV 8 * {100 + alike_from} >= size * {2 * alike_from}"
        identity_expr = f"concat(unhex(sha2(shared, 256)), binary(string(IF({meets_threshold}, -size, row))))"
        rows = build_shingle_sets(corpus, self.words, self.percent)
        rows = materialize(
            rows.withColumn("identity", expr(f"nvl2(anchor, {identity_expr}, NULL)")),
            "shingles",
        )
        nodes = rows.where("identity IS NOT NULL").groupBy("identity")
        nodes = materialize(
            nodes.agg(F.min("row").alias("node"), F.min("doc_id").alias("set_id")),
            "nodes",
        )
        sets = rows.selectExpr("row AS node", "size", "anchor", "shared").join(
            nodes, "node", "semi"
        )
        return rows, nodes, materialize(sets, "sets")

    def _classify(self, corpus: BlockedCorpus) -> DataFrame:
        rows, nodes, sets = self._distinct_sets(corpus, alike_from=self.percent)
        nodes = with_component(nodes.drop("set_id"), "node", self._connect(sets))
        labelled = rows.select("identity", "block", "row", "doc_id", "size").join(
            nodes, "identity"
        )
        labelled = materialize(labelled.drop("identity", "node"), "placed-sets")
        summaries = labelled.groupBy("component").agg(
            F.min("doc_id").alias("component_id"),
            count("*").alias("component_size"),
            expr("min(struct(doc_id IS NULL, doc_id, row)).row AS first_row"),
        )
        singletons = rows.where("identity IS NULL").selectExpr(
            "block",
            "row",
            "doc_id",
            "size",
            "doc_id AS component_id",
            "1L AS component_size",
            "row AS first_row",
        )
        # Spark can split a skewed component across tasks only if both sides of the join are shuffled.
        return (
            labelled.join(summaries.hint("rebalance"), "component")
            .drop("component")
            .unionByName(singletons)
        )

    def _connect(self, sets: DataFrame) -> DataFrame:
        """Compute connected components for ``sets``, which has ``node``, ``size``, ``anchor`` and ``shared``."""
        clusters = self._crowds(sets)
        matrix = self._matrix(sets.join(clusters, "node", "left"))
        cross_group_edges = self._open(
            matrix,
            _candidate_groups(matrix),
            TokenGroup.links,
            "node BIGINT, other BIGINT",
        )
        edges = cross_group_edges.union(matrix.select(inline("links"))).union(
            clusters.select("node", "crowd")
        )
        return connected_components(materialize(edges, "links"))

    def _crowds(self, sets: DataFrame) -> DataFrame:
        """Find large clusters in oversized families, returning each member's ``node`` and cluster id (``crowd``)."""
        oversized = self._in_groups(
            sets.withColumn("crowd", lit(None).cast("long"))
        ).where("groups > 1")
        members = materialize(
            _map_groups(oversized, self._large_parts, "node BIGINT, centre BIGINT"),
            "crowds",
        )
        if members.isEmpty():
            return members.selectExpr("node", "centre AS crowd").limit(0)
        representatives = materialize(
            sets.join(members.where("node = centre"), "node", "semi"), "centres"
        )
        labelled = with_component(members, "centre", self._connect(representatives))
        return materialize(labelled.selectExpr("node", "component AS crowd"), "crowds")

    def _in_groups(self, sets: DataFrame) -> DataFrame:
        """Add a ``salt`` that splits each ``family`` (sets sharing a ``crowd`` or ``anchor``) into ``groups``."""
        sets = sets.withColumn("family", coalesce("crowd", "anchor"))
        num_groups_expr = f"sum(greatest(octet_length(shared) / {8 * _TOKENS_PER_MEMBER}, 1)) / {self.group_size}"
        group_counts = sets.groupBy("family").agg(
            expr(
                f"ceil(least({num_groups_expr}, count(*) / {_SMALL_SIZE_THRESHOLD})) AS groups"
            )
        )
        sets = sets.join(
            materialize(group_counts.where("groups > 1"), "overfull"), "family", "left"
        )
        return sets.withColumn(
            "salt", expr("pmod(xxhash64(node), coalesce(groups, 1))")
        )

    def _large_parts(
        self, cluster_id: int | None, members: list[_Member]
    ) -> Iterator[dict]:
        """Yield each node in a group's large connected components, with its component's most central member."""
        group = TokenGroup.of(*zip(*members))
        labels = group.parts(self.percent)
        centrality = (
            np.bincount(
                lengths_to_run_ids(group.lengths),
                np.bincount(group.places)[group.places],
            )
            / group.sizes
        )
        for label in np.flatnonzero(
            np.bincount(labels) >= max(2, len(members) / _SMALL_SIZE_THRESHOLD)
        ):
            nodes = group.nodes[labels == label].tolist()
            representative = nodes[centrality[labels == label].argmax()]
            yield from ({"node": node, "centre": representative} for node in nodes)

    def _matrix(self, sets: DataFrame) -> DataFrame:
        keyed_sets = sets.withColumn("anchor", expr("nvl2(crowd, NULL, anchor)"))
        return materialize(
            _map_groups(
                self._in_groups(keyed_sets), self._matrix_column, _MATRIX_SCHEMA
            ),
            "matrix",
        )

    def _matrix_column(
        self, cluster_id: int | None, members: list[_Member]
    ) -> Iterator[dict]:
        """Yield a record with the serialized group, its internal edges and its prefix filter tokens.

        Two similar sets must share a token in the larger set's probe prefix (``probes``) and the smaller set's
        index prefix (``entries``). Beyond these rarest tokens, too few remain to reach the required overlap.
        """

        def get_prefix_tokens(numerator: int, denominator: int) -> np.ndarray:
            min_overlaps = [
                -(-member.size * numerator // denominator) for member in members
            ]
            prefixes = [
                m.shared[: max(len(m.shared) - overlap + 1, 0)]
                for m, overlap in zip(members, min_overlaps)
            ]
            return np.unique(np.concatenate(prefixes))

        group = TokenGroup.of(*zip(*members))
        roots = (
            group.nodes[group.parts(self.percent)]
            if cluster_id is None and len(members) > 1
            else group.nodes
        )
        yield {
            "group": group.nodes.min(),
            "label": group.nodes.min() if cluster_id is None else cluster_id,
            "members": group.dump(),
            "probes": get_prefix_tokens(self.percent, 100),
            "entries": get_prefix_tokens(2 * self.percent, 100 + self.percent),
            "links": [
                edge
                for edge in zip(group.nodes.tolist(), roots.tolist())
                if edge[0] != edge[1]
            ],
        }

    def _open(
        self,
        matrix: DataFrame,
        group_pairs: DataFrame,
        compare_fn: Callable,
        schema: str,
    ) -> DataFrame:
        """Apply the ``TokenGroup`` method ``compare_fn`` to each (``group``, ``query_group``) pair."""
        column_names = StructType.fromDDL(schema).names
        percent = self.percent

        def compare_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for pair in zip(batch["members"], batch["queries"]):
                    columns = compare_fn(
                        *(TokenGroup.load(fields.as_py()) for fields in pair), percent
                    )
                    if len(columns[0]):
                        yield pa.record_batch(list(columns), column_names)

        return (
            group_pairs.join(
                matrix.selectExpr("group AS query_group", "members AS queries"),
                "query_group",
            )
            .join(matrix.select("group", "members"), "group")
            .mapInArrow(compare_batches, schema)
        )


def _map_groups(
    sets: DataFrame,
    group_fn: Callable[[int | None, list[_Member]], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Apply ``group_fn`` to each group. Most groups are tiny, so many are packed into each Arrow batch."""
    key_cols = ["crowd", "anchor", "salt"]
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def iter_keyed_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[list, _Member]]:
        for batch in batches:
            for *group_key, node, size, shared in zip(
                *(column.to_pylist() for column in batch.columns)
            ):
                yield group_key, _Member(node, size, np.frombuffer(shared, "<i8"))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows, token_count = [], 0
        for (cluster_id, _, _), pairs in groupby(
            iter_keyed_members(batches), lambda pair: pair[0]
        ):
            members = [member for _, member in pairs]
            rows.extend(group_fn(cluster_id, members))
            token_count += sum(member.size for member in members)
            if token_count > 100 * _TOKENS_PER_MEMBER:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, token_count = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    sorted_sets = (
        sets.select(*key_cols, *_Member._fields)
        .repartition(*key_cols)
        .sortWithinPartitions(*key_cols)
    )
    return sorted_sets.mapInArrow(process_partition, schema)


def _candidate_groups(matrix: DataFrame) -> DataFrame:
    """Return (``query_group``, ``group``) pairs where one group's ``probes`` overlap the other's ``entries``.

    Labels are joined before expanding to groups, so pairs within a cluster are never generated.
    """
    probes = matrix.selectExpr(
        "explode(probes) AS token", "label AS query_label", "group AS query_group"
    )
    entries = matrix.selectExpr("explode(entries) AS token", "label", "group")
    label_pairs = (
        probes.select("token", "query_label")
        .distinct()
        .join(entries.select("token", "label").distinct(), "token")
        .where("query_label <> label")
    )
    return (
        label_pairs.join(probes, ["token", "query_label"])
        .join(entries, ["token", "label"])
        .selectExpr(
            "least(query_group, group) AS query_group",
            "greatest(query_group, group) AS group",
        )
        .distinct()
    )
