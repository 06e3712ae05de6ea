"""Tests for graph algorithms against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import GroupedData

from passerby.operators import encounters, overlap, walks
from passerby.operators.encounters import EncounterRule, find_encounter_links
from passerby.operators.graph import connected_components, solve_fixed_point
from passerby.plans.audience import trade_areas
from passerby.plans.catalog import PLANS
from passerby.plans.definitions import load_plan_sql
from passerby.plans.movement import sensor_flow_rank
from passerby.sources.tables import read_tables
from passerby.storage import materialize
from tests.support import (
    assert_same_rows,
    parse_test_time,
    create_df,
    run_sql,
    write_tables,
)

OUTCOMES_SQL = """
    WITH $at_sites,
    kept AS (
        FROM at_sites
        QUALIFY row_number() OVER (PARTITION BY site_id, device_mac, seen_at
                                   ORDER BY rssi DESC NULLS LAST, sensor_mac) = 1
    )
    SELECT sensor_mac, zone = 'checkout',
           CASE WHEN lead(seen_at) OVER track - seen_at <= INTERVAL 30 MINUTE
                THEN lead(sensor_mac) OVER track END
    FROM kept WINDOW track AS (PARTITION BY site_id, device_mac ORDER BY seen_at)
"""


def spy_on_materialize(monkeypatch, module):
    """Patch ``module.materialize`` and return a dict that captures its results by label."""
    materialized = {}

    def materialize_spy(df, label):
        materialized[label] = materialize(df, label)
        return materialized[label]

    monkeypatch.setattr(module, "materialize", materialize_spy)
    return materialized


def expected_connected_components(edges):
    """Return (node, smallest node in its component) pairs, excluding self-pairs."""
    components = {}
    for left, right in edges:
        merged = components.get(left, {left}) | components.get(right, {right})
        components.update(dict.fromkeys(merged, merged))
    return [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]


@pytest.mark.parametrize("links_per_batch", [2, 10_000])
def test_connected_components_handles_long_chain_hub_and_self_loops(
    spark, links_per_batch
):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", links_per_batch)
    chain = random.Random(3).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *[(500, leaf) for leaf in range(400, 600)],
        (7, 7),
        (900, 900),
    ] * 2
    actual = connected_components(create_df(session, "a BIGINT, b BIGINT", edges))
    assert_same_rows(actual, expected_connected_components(edges))


def test_encounter_components_match_brute_force_for_dense_cells(spark, monkeypatch):
    monkeypatch.setattr(encounters, "HARMLESS_PAIRS", 0)
    rng, cells = random.Random(5), defaultdict(set)
    for member in range(240):
        cells[0, 0].add(member)
        if member % 3 == 0:
            cells[1, member % 2].add(member)
            cells[2, member % 2].add(member)
        for occasion in rng.sample(range(3, 9), 2):
            cells[occasion, rng.randrange(12 if occasion > 4 else 3)].add(member)
    cooccurrences = Counter(
        pair for members in cells.values() for pair in combinations(sorted(members), 2)
    )
    expected = expected_connected_components(
        pair for pair, count in cooccurrences.items() if count >= 3
    )

    presences = [
        (member, *cell_key, 0)
        for cell_key, members in cells.items()
        for member in members
    ]
    presences_df = create_df(
        spark, "member BIGINT, occasion BIGINT, cell BIGINT, detail BIGINT", presences
    )
    assert_same_rows(
        connected_components(find_encounter_links(presences_df, EncounterRule(3))),
        expected,
    )


def test_dense_cells_with_identical_members_produce_one_edge_per_member(spark):
    presences = spark.range(60_000).selectExpr(
        "id DIV 2 AS member",
        "id % 2 AS occasion",
        "id DIV 2 % 3 AS cell",
        "0 AS detail",
    )
    edges = find_encounter_links(presences, EncounterRule(2))
    assert_same_rows(
        edges.groupBy("other").count(), [(0, 10_000), (1, 10_000), (2, 10_000)]
    )


@pytest.mark.parametrize("plan", ["visitor_parties", "coverage_clusters"])
def test_clusters_are_independent_of_crowd_size_threshold(
    spark, sample_dir, monkeypatch, plan
):
    monkeypatch.setattr(encounters, "CROWD_SIZE", 1)
    monkeypatch.setattr(encounters, "HARMLESS_PAIRS", 0)
    assert_same_rows(
        PLANS[plan](spark, sample_dir), run_sql(sample_dir, load_plan_sql(plan))
    )


def test_flow_rank_matches_stationary_distribution(spark, awkward_dir):
    transitions = run_sql(awkward_dir, load_plan_sql("sensor_moves"))
    sensors = sorted(
        {sensor for transition in transitions for sensor in transition[:2]}
    )
    counts = np.zeros((len(sensors), len(sensors)))
    for origin, target, count, *_ in transitions:
        counts[sensors.index(origin), sensors.index(target)] = count
    counts[counts.sum(axis=1) == 0] = 1
    transition_matrix = 0.85 * counts / counts.sum(axis=1, keepdims=True) + 0.15 / len(
        sensors
    )
    ranks = np.linalg.matrix_power(transition_matrix, 1000)[0] * len(sensors)
    assert dict(sensor_flow_rank(spark, awkward_dir).collect()) == pytest.approx(
        dict(zip(sensors, ranks)), rel=1e-8
    )


def test_fixed_point_on_directed_cycle_with_sink_node(spark):
    edges = [((node + 1) % 20, node, 0.5) for node in range(20)] + [(20, 0, 0.25)]
    weights = np.zeros((21, 21))
    constants = np.eye(21)[0]
    for node, source, weight in edges:
        weights[node, source] = weight
    nodes = [(node, constant, 0) for node, constant in enumerate(constants)]
    solution = solve_fixed_point(
        create_df(spark, "node BIGINT, constant DOUBLE, value DOUBLE", nodes),
        create_df(spark, "node BIGINT, source BIGINT, weight DOUBLE", edges),
    )
    expected = dict(enumerate(np.linalg.solve(np.eye(21) - weights, constants)))
    assert dict(solution.collect()) == pytest.approx(expected, abs=1e-9)


def test_checkout_probability_matches_markov_chain_absorption_probability(
    spark, awkward_dir
):
    outcomes, checkouts = defaultdict(Counter), set()
    for sensor, is_checkout, next_sensor in run_sql(awkward_dir, OUTCOMES_SQL):
        outcomes[sensor][next_sensor] += 1
        if is_checkout:
            checkouts.add(sensor)
    probabilities = defaultdict(float, dict.fromkeys(checkouts, 1.0))
    for sensor in [*(outcomes.keys() - checkouts)] * 1000:
        probabilities[sensor] = (
            sum(probabilities[dst] * n for dst, n in outcomes[sensor].items())
            / outcomes[sensor].total()
        )

    tables = read_tables(spark, awkward_dir, "sightings", "sensors")
    actual = walks.compute_checkout_probability(*tables).collect()
    assert {row.sensor_mac: row.outcomes for row in actual} == {
        s: c.total() for s, c in outcomes.items()
    }
    assert {0, 1} < {row.reach for row in actual}
    for row in actual:
        expected = probabilities[row.sensor_mac]
        assert row.reach == (
            expected if expected in (0, 1) else pytest.approx(expected, rel=1e-8)
        )


def test_checkout_probability_on_path_graph_of_1500_sensors(spark):
    # One device moves from exit to checkout and another moves back and leaves, giving a symmetric random walk.
    length = 1500
    sightings = spark.range(2 * length).selectExpr(
        f"STRING(IF(id < {length}, id, {2 * length - 1} - id)) AS sensor_mac",
        "TIMESTAMP_NTZ '2025-04-01 10:00:00' + id * INTERVAL 1 SECOND AS seen_at",
        f"STRING(id DIV {length}) AS device_mac",
        "-60 AS rssi",
    )
    sensors = [
        (str(node), 1, "checkout" if node == length - 1 else None, 0, 0)
        for node in range(length)
    ]
    sensors_df = create_df(spark, "sensors", sensors)
    actual = {
        row.sensor_mac: row.reach
        for row in walks.compute_checkout_probability(sightings, sensors_df).collect()
    }
    assert actual == pytest.approx(
        {str(node): (node + 1) / length for node in range(length)}, rel=1e-11
    )


def test_large_site_markov_chain_is_not_loaded_into_single_task(spark, monkeypatch):
    def apply_in_arrow_spy(grouped, func, schema):
        def apply_with_size_check(transitions):
            assert len(transitions["origin"].unique()) < num_sensors
            return func(transitions)

        return original_apply(grouped, apply_with_size_check, schema)

    original_apply = GroupedData.applyInArrow
    num_sensors = 600
    monkeypatch.setattr(GroupedData, "applyInArrow", apply_in_arrow_spy)
    walk = [*range(num_sensors), *random.Random(1).choices(range(num_sensors), k=2400)]
    sightings = [
        (str(node), parse_test_time(f"10:00:{n % 30:02d}"), str(n // 30), -60)
        for n, node in enumerate(walk)
    ]
    sensors = [
        (str(node), 1, None if node else "checkout", 0, 0)
        for node in range(num_sensors)
    ]
    actual = walks.compute_checkout_probability(
        create_df(spark, "sightings", sightings), create_df(spark, "sensors", sensors)
    ).collect()

    transition_matrix = np.zeros((num_sensors, num_sensors))
    outcomes = Counter(walk)
    for n, node in enumerate(walk):
        if node and n % 30 < 29:
            transition_matrix[node, walk[n + 1]] += 1 / outcomes[node]
    expected = np.linalg.solve(
        np.eye(num_sensors) - transition_matrix, np.arange(num_sensors) == 0
    )
    assert {int(row.sensor_mac): row.reach for row in actual} == pytest.approx(
        dict(enumerate(expected)), rel=1e-9
    )


def test_trade_areas_count_device_at_60_sites_without_generating_all_pairs(
    spark, monkeypatch
):
    materialized = spy_on_materialize(monkeypatch, overlap)
    sightings = create_df(
        spark,
        "sightings",
        [(str(site), parse_test_time("10:00"), "courier", None) for site in range(60)],
    )
    sensors = create_df(
        spark, "sensors", [(str(site), site, None, None, None) for site in range(60)]
    )
    assert [
        row.shared_outside
        for row in overlap.cluster_trade_areas(sightings, sensors).collect()
    ] == [1] * 60
    assert materialized["site-ties"].count() == 2 * 60


@pytest.mark.parametrize(
    ("cell", "linked"),
    [
        ("pmod(xxhash64(id), 8)", 2499),
        ("(member % 50 + occasion * (member DIV 50)) % 53", 0),
    ],
    ids=["all linked", "none linked"],
)
def test_dense_cells_with_varying_members_skip_pair_generation(
    spark, monkeypatch, cell, linked
):
    monkeypatch.setattr(encounters, "HARMLESS_PAIRS", 0)
    materialized = spy_on_materialize(monkeypatch, encounters)
    columns = [
        "id DIV 4 AS member",
        "id % 4 AS occasion",
        f"{cell} AS cell",
        "0 AS detail",
    ]
    presences = spark.range(10_000).selectExpr(*columns)
    assert (
        connected_components(find_encounter_links(presences, EncounterRule(2))).count()
        == linked
    )
    assert materialized["meetings"].isEmpty()


def test_candidate_pairs_exclude_sensors_with_low_overlap(spark):
    hashes = "concat(sequence(-8L, -1L), sequence(12 * id, 12 * id + 11)) AS hashes"
    assert overlap.generate_candidate_pairs(
        spark.range(2000).selectExpr("STRING(id) AS sensor_mac", hashes), 0.4
    ).isEmpty()


def test_candidate_pairs_are_complete_for_salted_hash(spark):
    sketches = spark.range(600).selectExpr(
        "STRING(id) AS sensor_mac", "array(7L) AS hashes"
    )
    assert overlap.generate_candidate_pairs(sketches, 0.4).count() == 600 * 599 // 2


def test_trade_areas_recover_planted_communities(spark, tmp_path):
    rng = random.Random(2)
    communities = [range(1, 7), range(7, 11), range(11, 14)]
    trips = [
        rng.sample(community, 2)
        for community in communities
        for _ in range(40 * len(community))
    ]
    trips += [rng.sample(range(1, 14), 2) for _ in range(30)] + [[14], range(1, 15)]
    data_dir = write_tables(
        tmp_path,
        sensors=[(f"s{site}", site, None, None, None) for site in range(1, 16)],
        sightings=[
            *[
                (f"s{site}", parse_test_time("10:00"), f"d{n}", None)
                for n, trip in enumerate(trips)
                for site in trip
            ]
            * 2,
            ("s15", None, "d1", None),
            ("unlisted", parse_test_time("10:00"), "d1", None),
        ],
    )
    areas = trade_areas(spark, data_dir).collect()
    expected = {
        site: community[0] for community in [*communities, [14]] for site in community
    }
    assert {row.site_id: row.area_id for row in areas} == expected
    assert all(row.inside_share > 0.8 for row in areas if row.site_id != 14)
