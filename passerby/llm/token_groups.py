"""One column of the token-group matrix (Li, Yu and Koudas, 2021): a group of similar sets and their token union."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from passerby.llm.arrays import lengths_to_run_ids
from passerby.operators.graph import find_local_components

_FIELD_DTYPES = {
    "nodes": "<i8",
    "sizes": "<i8",
    "tokens": "<i8",
    "lengths": "<i4",
    "places": "<i4",
}
# Number of tokens per tile when computing overlaps.
_TILE_SIZE = 4096


class TokenGroup(NamedTuple):
    """A group of token sets, where member ``i`` has node id ``nodes[i]`` and ``sizes[i]`` tokens.

    ``tokens`` is the sorted union of the members' tokens, excluding those unique to one set in the corpus.
    ``places`` concatenates the members' indices into ``tokens``, with ``lengths[i]`` entries for member ``i``.
    """

    nodes: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    lengths: np.ndarray
    places: np.ndarray

    SCHEMA = "STRUCT<nodes: BINARY, sizes: BINARY, tokens: BINARY, lengths: BINARY, places: BINARY>"

    @classmethod
    def of(
        cls,
        nodes: Sequence[int],
        sizes: Sequence[int],
        shared_tokens: Sequence[np.ndarray],
    ) -> "TokenGroup":
        tokens, token_indices = np.unique(
            np.concatenate(shared_tokens), return_inverse=True
        )
        return cls(
            np.array(nodes),
            np.array(sizes),
            tokens,
            np.array([len(x) for x in shared_tokens]),
            token_indices,
        )

    @classmethod
    def load(cls, fields: Mapping[str, bytes]) -> "TokenGroup":
        return cls(
            **{
                name: np.frombuffer(fields[name], dtype)
                for name, dtype in _FIELD_DTYPES.items()
            }
        )

    def dump(self) -> dict[str, bytes]:
        return {
            name: getattr(self, name).astype(dtype).tobytes()
            for name, dtype in _FIELD_DTYPES.items()
        }

    def parts(self, threshold_pct: int) -> np.ndarray:
        """Label each member with the smallest member index in its connected component within the group."""
        return find_local_components(
            np.stack(self.matches(self, threshold_pct)[:2]), len(self.nodes)
        )

    def links(
        self, queries: "TokenGroup", threshold_pct: int
    ) -> tuple[np.ndarray, ...]:
        """Return (node, root) edges, at most one per set, that preserve the connectivity of all query matches."""
        query_indices, member_indices, _ = self.matches(queries, threshold_pct)
        nodes = np.concatenate([queries.nodes, self.nodes])
        roots = nodes[
            find_local_components(
                np.stack([query_indices, member_indices + len(queries.nodes)]),
                len(nodes),
            )
        ]
        return nodes[nodes != roots], roots[nodes != roots]

    def pairs(
        self, queries: "TokenGroup", threshold_pct: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query node, member node and similarity of every match."""
        query_indices, member_indices, similarity = self.matches(queries, threshold_pct)
        return queries.nodes[query_indices], self.nodes[member_indices], similarity

    def matches(
        self, queries: "TokenGroup", threshold_pct: int
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, member index and Jaccard similarity of pairs at or above ``threshold_pct`` percent.

        A query's overlap with the token union is an upper bound on its overlap with any member. Queries that
        cannot reach the threshold under this bound are pruned before exact overlaps are computed.
        """
        _, query_token_indices, group_token_indices = np.intersect1d(
            queries.tokens, self.tokens, True, return_indices=True
        )
        query_indices, columns = queries._cells(query_token_indices)
        max_overlap = np.bincount(query_indices, minlength=len(queries.nodes))
        is_candidate = 100 * max_overlap >= threshold_pct * (
            queries.sizes + np.maximum(self.sizes.min() - max_overlap, 0)
        )
        candidates = np.flatnonzero(is_candidate)
        if len(candidates) == 0:
            return candidates, candidates, np.empty(0)
        query_coords = (
            np.searchsorted(candidates, query_indices[is_candidate[query_indices]]),
            columns[is_candidate[query_indices]],
        )
        member_coords = self._cells(group_token_indices)
        overlap = np.zeros((len(candidates), len(self.nodes)), np.int64)
        for start in range(0, len(group_token_indices), _TILE_SIZE):
            tile = range(start, min(start + _TILE_SIZE, len(group_token_indices)))
            overlap += (
                _build_dense_tile(*query_coords, len(candidates), tile)
                @ _build_dense_tile(*member_coords, len(self.nodes), tile).T
            ).astype(int)
        union = queries.sizes[candidates, None] + self.sizes - overlap
        query_indices, member_indices = np.nonzero(
            100 * overlap >= threshold_pct * union
        )
        return (
            candidates[query_indices],
            member_indices,
            overlap[query_indices, member_indices]
            / union[query_indices, member_indices],
        )

    def _cells(self, token_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the nonzero coordinates of the member-by-token matrix restricted to ``token_indices``."""
        token_to_column = np.full(len(self.tokens), -1)
        token_to_column[token_indices] = np.arange(len(token_indices))
        columns = token_to_column[self.places]
        return lengths_to_run_ids(self.lengths)[columns >= 0], columns[columns >= 0]


def _build_dense_tile(
    rows: np.ndarray, columns: np.ndarray, n_rows: int, tile: range
) -> np.ndarray:
    in_tile = (columns >= tile.start) & (columns < tile.stop)
    matrix = np.zeros((n_rows, len(tile)), np.float32)
    matrix[rows[in_tile], columns[in_tile] - tile.start] = 1
    return matrix
