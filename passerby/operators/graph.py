"""Iterative graph algorithms. Every step is a distributed join; state is checkpointed to shared storage."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from passerby.operators.windows import min_aggregate, with_group_aggregates
from passerby.storage import IterationCheckpointer, materialize

# One delta column per step of a cycle; state is checkpointed once per cycle.
_DELTA_COLUMNS = [f"move_{step}" for step in range(8)]
# Successive deltas are nearly collinear, so their Gram matrix needs ridge regularization to be invertible.
_RIDGE = 1e-12


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in ``links``, a two-column undirected edge list, to the smallest node in its component.

    That root node, the ``component``, has no row itself. Each batch of edges is first contracted to stars with
    the same components. Components that span batches are then merged with the large-star and small-star steps
    of Kiveris et al. (2014), so a long chain takes a logarithmic number of iterations.
    """
    checkpointer = IterationCheckpointer("components")
    links = links.mapInArrow(_contract_to_stars, links.schema)
    edges = links.select(
        greatest(*links.columns).alias("node"), least(*links.columns).alias("parent")
    )
    edges = checkpointer.advance(edges.filter("node <> parent").distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.advance(
            _small_star(checkpointer.advance(_large_star(edges)))
        )
    return edges.withColumnRenamed("parent", "component")


def with_component(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Add the ``component`` of ``column``, defaulting to the value itself if it is not in ``components``."""
    labelled = df.join(components.withColumnRenamed("node", column), column, "left")
    return labelled.withColumn("component", coalesce("component", column))


def find_local_components(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return each node's smallest connected node index, computed within a task. Edges are columns of ``endpoints``."""
    root = np.arange(num_nodes)
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root != root[root]).any():
            root = root[root]
    return root


def solve_fixed_point(
    nodes: DataFrame,
    edges: DataFrame,
    tolerance: float = 1e-10,
    max_cycles: int = 10_000,
) -> DataFrame:
    """Solve ``value[node] = constant + sum(weight * value[source])`` by fixed-point iteration.

    ``nodes`` has ``node``, ``constant`` and an initial ``value``; ``edges`` has ``node``, ``source`` and
    ``weight``. Stops when a step changes no value by more than ``tolerance`` (relative for magnitudes above 1).

    After each cycle of steps the values are extrapolated from their deltas, which saves most cycles.
    Extrapolation only applies while the deltas keep halving, so this converges whenever plain iteration does.
    """
    self_terms = nodes.selectExpr(
        "node", "node AS source", "0D AS weight", "constant", "value AS guess"
    )
    terms = materialize(
        self_terms.unionByName(edges, allowMissingColumns=True), "terms"
    )
    values = terms.filter("constant IS NOT NULL").selectExpr("source", "guess AS value")
    checkpointer = IterationCheckpointer("fixed-point")
    best_delta = math.inf
    for _ in range(max_cycles):
        updated = checkpointer.advance(_run_substitution_cycle(values, terms))
        last_delta, gram_matrix = _measure_deltas(updated)
        if last_delta <= tolerance:
            return updated.selectExpr("source AS node", "value")
        if last_delta <= best_delta / 2:
            best_delta = last_delta
            updated = updated.withColumn("value", _extrapolate(gram_matrix))
        values = updated.select("source", "value")
    raise ArithmeticError(f"no fixed point within {max_cycles} cycles")


def _run_substitution_cycle(values: DataFrame, terms: DataFrame) -> DataFrame:
    """Run one cycle of steps. Each node's self term (the row with a constant) carries its deltas forward."""
    value_sql = "sum(weight * value + coalesce(constant, 0))"
    for step, delta_column in enumerate(_DELTA_COLUMNS):
        aggregates = [
            f"{value_sql} AS value",
            f"{value_sql} - max(nvl2(constant, value, NULL)) AS {delta_column}",
            *[
                f"max(nvl2(constant, {prior_column}, NULL)) AS {prior_column}"
                for prior_column in _DELTA_COLUMNS[:step]
            ],
        ]
        # The values are already partitioned for a sort-merge join, and all steps reuse one shuffle of the terms.
        weighted = values.join(terms.hint("merge"), "source")
        values = weighted.groupBy(col("node").alias("source")).agg(
            *map(expr, aggregates)
        )
    return values


def _measure_deltas(deltas: DataFrame) -> tuple[float, np.ndarray]:
    """Return the largest scaled delta in a cycle's last step and the Gram matrix of the per-step deltas."""
    upper_indices = np.triu_indices(len(_DELTA_COLUMNS))
    last_delta, *inner_products = deltas.selectExpr(
        f"coalesce(max(abs({_DELTA_COLUMNS[-1]}) / greatest(abs(value), 1)), 0)",
        *[
            f"coalesce(sum({_DELTA_COLUMNS[i]} * {_DELTA_COLUMNS[j]}), 0)"
            for i, j in zip(*upper_indices)
        ],
    ).first()
    gram_matrix = np.zeros((len(_DELTA_COLUMNS), len(_DELTA_COLUMNS)))
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = inner_products
    return last_delta, gram_matrix


def _extrapolate(gram_matrix: np.ndarray) -> Column:
    """Return the combination of a cycle's iterates that minimizes the residual (reduced rank extrapolation)."""
    coefficients = np.linalg.solve(
        gram_matrix + _RIDGE * np.diag(gram_matrix.diagonal()),
        np.ones(len(_DELTA_COLUMNS)),
    )
    delta_weights = (np.cumsum(coefficients) - coefficients) / coefficients.sum()
    return col("value") - sum(
        col(name) * weight
        for name, weight in zip(_DELTA_COLUMNS, delta_weights.tolist())
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link each node directly to the smallest node it is connected to within its batch."""
    for batch in batches:
        nodes = pa.concat_arrays(batch.columns).unique().sort()
        endpoints = np.stack(
            [pc.index_in(column, nodes).to_numpy() for column in batch.columns]
        )
        yield pa.record_batch(
            [nodes, nodes.take(find_local_components(endpoints, len(nodes)))],
            schema=batch.schema,
        )


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach every node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("parent")).agg(
        F.min(edges["parent"]).alias("lowest")
    )
    # Spark only splits the skewed partition of a large component if both sides of the join are shuffled.
    joined = edges.join(min_neighbours.hint("rebalance"), "parent", "left")
    return joined.selectExpr("node", "coalesce(lowest, parent) AS parent").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach every node, and its smaller neighbours, to the smallest of them."""
    return (
        with_group_aggregates(edges, ["node"], "parent", lowest=min_aggregate("parent"))
        .selectExpr("IF(parent = lowest, node, parent) AS node", "lowest AS parent")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node is either a root or a leaf with exactly one parent."""
    return (
        edges.selectExpr("stack(2, node, 1, parent, 0) AS (node, parents)")
        .groupBy("node")
        .agg(expr("sum(parents) > 0 AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
