"""Random-walk models over observed sensor transitions."""

from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    explode,
    expr,
    lit,
    row_number,
    when,
)

from passerby.functions.numbers import share_of_total
from passerby.keys import SITE_DEVICE
from passerby.operators.graph import solve_fixed_point
from passerby.operators.movement import (
    ROUTE,
    detect_sensor_transitions,
    build_device_tracks,
)
from passerby.operators.visitors import get_site_sightings
from passerby.operators.visits import VISIT_GAP
from passerby.storage import IterationCheckpointer, materialize

# The two absorbing states. Sensor states are named "at <sensor>", so they cannot collide with these.
_LEFT, _CHECKED_OUT = "left", "checked out"
# Maximum number of states a task eliminates per site in each iteration. Does not affect the result.
_STATES_PER_BLOCK = 512
_ORIGIN = ["site_id", "origin"]
_TARGET = ["site_id", "target"]


def compute_sensor_pagerank(
    sightings: DataFrame, damping: float = 0.85, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Compute sensor PageRank with transitions as weighted edges, normalized to a mean of 1.

    Teleportation and dangling nodes both distribute rank uniformly, so they only rescale the solution.
    The iteration therefore needs no global sum; ranks are normalized once at the end.
    """
    routes = materialize(
        detect_sensor_transitions(sightings, gap).groupBy(*ROUTE).count(), "routes"
    )
    edges = routes.select(
        col("to_sensor").alias("node"),
        col("from_sensor").alias("source"),
        (damping * share_of_total("count", "from_sensor")).alias("weight"),
    )
    nodes = routes.select(explode(array(*ROUTE)).alias("node")).distinct()
    ranks = solve_fixed_point(
        nodes.withColumns({"constant": lit(1.0 - damping), "value": lit(1.0)}), edges
    )
    mean_rank = ranks.agg(avg("value")).scalar()
    return ranks.select(
        col("node").alias("sensor_mac"), (col("value") / mean_rank).alias("flow_rank")
    )


def compute_checkout_probability(
    sightings: DataFrame, sensors: DataFrame, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Compute the probability that a random walk from each sensor reaches a checkout before leaving the site.

    Each site is a separate absorbing Markov chain. Sightings are first aggregated into transition counts, so
    chain size depends on the number of sensors rather than on traffic. States are eliminated block by block,
    and joins redirect a block's incoming transitions to its exits, so no task holds more than one block of a chain.
    """
    tracks = build_device_tracks(
        get_site_sightings(sightings, sensors), SITE_DEVICE, gap, "zone"
    )
    target = when(col("zone") == "checkout", _CHECKED_OUT).otherwise(
        expr("'at ' || sensor_mac")
    )
    origin = expr("'at ' || previous.sensor_mac AS origin")
    step_counts = materialize(
        tracks.groupBy("site_id", origin, "sensor_mac", target.alias("target")).count(),
        "steps",
    )
    sensor_counts = step_counts.groupBy("sensor_mac", *_TARGET).agg(
        F.sum("count").alias("outcomes")
    )
    absorption_probs = _compute_absorption_probabilities(step_counts)
    return sensor_counts.join(absorption_probs, _TARGET).select(
        "sensor_mac", "site_id", "outcomes", "reach"
    )


def _build_markov_chain(step_counts: DataFrame) -> DataFrame:
    """Build weighted transitions. A sighting with no successor counts as leaving, and checkouts are absorbing."""
    stack_expr = f"stack(3, origin, target, count, origin, '{_LEFT}', -count, target, '{_LEFT}', count)"
    return (
        step_counts.selectExpr("site_id", f"{stack_expr} AS (origin, target, weight)")
        .groupBy(*_ORIGIN, "target")
        .agg(F.sum("weight").cast("double").alias("weight"))
        .filter((col("weight") > 0) & (col("origin") != _CHECKED_OUT))
        .join(
            step_counts.selectExpr("site_id", "target AS origin"), _ORIGIN, "left_semi"
        )
    )


def _compute_absorption_probabilities(step_counts: DataFrame) -> DataFrame:
    """Compute ``reach``, the probability of absorption at a checkout, for each ``target`` state."""
    chain_checkpointer = IterationCheckpointer("chain")
    prob_checkpointer = IterationCheckpointer("reach")
    blocks = []
    steps = chain_checkpointer.advance(_build_markov_chain(step_counts))
    while not steps.isEmpty():
        exits = materialize(
            _compute_exit_probabilities(_select_min_degree_block(steps), steps),
            "block-exits",
        )
        blocks.append(exits)
        steps = chain_checkpointer.advance(
            _compose_transitions(steps.join(exits, _ORIGIN, "left_anti"), exits)
        )
    absorbing_states_expr = (
        f"stack(2, '{_LEFT}', 0D, '{_CHECKED_OUT}', 1D) AS (target, reach)"
    )
    probs = (
        step_counts.select("site_id")
        .distinct()
        .selectExpr("site_id", absorbing_states_expr)
    )
    for exits in reversed(blocks):
        weighted_mean = expr("sum(weight * reach) / sum(weight) AS reach")
        probs = prob_checkpointer.advance(
            probs.union(exits.join(probs, _TARGET).groupBy(_ORIGIN).agg(weighted_mean))
        )
    return probs


def _select_min_degree_block(steps: DataFrame) -> DataFrame:
    """Select each site's states with the lowest in-degree * out-degree. Eliminating these first limits fill-in."""
    endpoints = steps.selectExpr(
        "site_id", "stack(2, origin, 1, 0, target, 0, 1) AS (origin, exits, entries)"
    )
    degrees = endpoints.groupBy(_ORIGIN).agg(
        F.sum("exits").alias("exits"), F.sum("entries").alias("entries")
    )
    rank = row_number().over(
        Window.partitionBy("site_id").orderBy(expr("exits * entries"), "origin")
    )
    ranked = degrees.filter("exits > 0").withColumn("rank", rank)
    return materialize(
        ranked.filter(col("rank") <= _STATES_PER_BLOCK).select(_ORIGIN), "block"
    )


def _compute_exit_probabilities(block: DataFrame, steps: DataFrame) -> DataFrame:
    """For each state in ``block``, compute the probability that ``target`` is the first state reached outside it."""
    block_targets = block.selectExpr("site_id", "origin AS target", "origin AS inside")
    block_steps = steps.join(block, _ORIGIN).join(block_targets, _TARGET, "left")
    weights = block_steps.groupBy(*_ORIGIN, "inside").agg(
        F.sum("weight").alias("weight")
    )
    schema = "site_id BIGINT, origin STRING, target STRING, weight DOUBLE"
    return _compose_transitions(
        weights.groupBy("site_id").applyInArrow(_eliminate_block_states, schema),
        block_steps.filter("inside IS NULL"),
    )


def _compose_transitions(steps: DataFrame, next_steps: DataFrame) -> DataFrame:
    """Extend each transition in ``steps`` with the ``next_steps`` that start at its target, if any."""
    next_steps = next_steps.select(*_ORIGIN, "target", "weight").toDF(
        *_TARGET, "next", "share"
    )
    return (
        steps.join(next_steps, _TARGET, "left")
        .groupBy(*_ORIGIN, coalesce("next", "target").alias("target"))
        .agg(expr("sum(weight * coalesce(share, 1)) AS weight"))
    )


def _eliminate_block_states(steps: pa.Table) -> pa.Table:
    """Compute the probability that a walk from ``origin`` exits the block via ``target``, per unit of exit weight.

    Uses GTH elimination (Grassmann, Taksar and Heyman, 1985), redirecting each state's incoming transitions to
    its successors in turn. It is subtraction-free, so the result is exact up to rounding even if absorption is slow.
    """
    states = steps["origin"].unique()
    num_states = len(states)
    origin_idx = pc.index_in(steps["origin"], states).to_numpy()
    inside_idx = pc.index_in(steps["inside"], states).fill_null(-1).to_numpy()
    # The right half of the matrix has one column per state for its transitions out of the block.
    weights = np.zeros((num_states, 2 * num_states))
    weights[
        origin_idx, np.where(inside_idx < 0, num_states + origin_idx, inside_idx)
    ] = steps["weight"].to_numpy()
    exit_weights = weights[:, num_states:].sum(axis=0)
    for state in range(num_states):
        # Drop self-loops, which only delay absorption.
        weights[state, state] = 0
        weights[state] /= weights[state].sum()
        predecessors = np.flatnonzero(weights[:, state])
        weights[predecessors] += np.outer(weights[predecessors, state], weights[state])
        weights[predecessors, state] = 0
    start_idx, exit_idx = np.nonzero(weights[:, num_states:])
    return pa.table(
        {
            "site_id": pa.repeat(steps["site_id"][0], len(start_idx)),
            "origin": states.take(start_idx),
            "target": states.take(exit_idx),
            "weight": weights[start_idx, num_states + exit_idx]
            / exit_weights[exit_idx],
        }
    )
