"""Tests for URL rules and trust propagation over the link graph. All hosts are fictitious."""

import random

import numpy as np
import pytest

from passerby.llm import url_filter
from passerby.llm.queries import URL_RULES
from passerby.llm.url_filter import (
    HUB_DEGREE,
    apply_rules,
    exposure,
    filter_urls,
    propagate_trust,
)
from tests.llm.corpora import (
    SCHEMAS,
    assert_passthrough_columns_preserved,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, create_df


def run_url_filter(spark, outlinks: dict[str, list[str]]) -> dict:
    """Build one page per host from ``outlinks``, run the URL filter and return the rows keyed by host."""
    pages = [
        (f"https://{host}/", "".join(f"<a href=//{target}>" for target in targets))
        for host, targets in outlinks.items()
    ]
    return {
        row.host: row
        for row in filter_urls(
            create_df(spark, "url STRING, html STRING", pages), URL_RULES
        ).collect()
    }


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "http://WWW.Example.com/en/A?x=/#y",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?to=/en/", "example.com", "", None, None),
        ("x://É.net/es/a://b\nc", "É.net", "/es/a://b\nc", "net/es/", "block"),
        ("http://a.net:80/fr/", "a.net:80", "/fr/", None, None),
        ("http://net/fr/", "net", "/fr/", "net/fr/", "block"),
        *[(url, "", "", None, None) for url in ("example.com/en/", "", None)],
    ]
    assert_same_rows(
        apply_rules(
            create_df(spark, "url STRING", [row[:1] for row in expected]), URL_RULES
        ),
        expected,
    )


@pytest.mark.parametrize("hub_degree", [HUB_DEGREE, 2])
def test_scores_solve_the_pagerank_equations(spark, hub_degree):
    rng, n_hosts = random.Random(1), 30
    links = {(rng.randrange(n_hosts), rng.randrange(n_hosts)) for _ in range(60)} | {
        (n, 0) for n in range(1, 15)
    }
    seeds = [(1, "allow"), (2, "allow"), (2, "allow"), (0, "block")]
    graph = create_df(spark, "source INT, target INT", links), create_df(
        spark, "host INT, verdict STRING", seeds
    )
    scores_df = propagate_trust(*graph, 0.4, 1e-4, hub_degree)
    scores = np.zeros((n_hosts, 2))
    adjacency = np.zeros((n_hosts, n_hosts))
    for host, *host_scores in scores_df.collect():
        scores[host] = host_scores
    adjacency[tuple(zip(*links))] = 1
    for column, (edges, seed_hosts) in enumerate(
        [(adjacency, [1, 2]), (adjacency.T, [0])]
    ):
        transition_matrix = edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected = np.linalg.solve(
            np.eye(n_hosts) - 0.4 * transition_matrix.T,
            np.isin(range(n_hosts), seed_hosts),
        )
        assert scores[:, column] == pytest.approx(expected, abs=3e-4)


def test_hub_edges_are_salted_and_bucketed_to_avoid_reshuffling(spark, monkeypatch):
    def spy_step(hosts_df, edges_df, *args):
        propagated_df = original_step(hosts_df, edges_df, *args)
        calls.append(
            (edges_df, propagated_df._jdf.queryExecution().executedPlan().toString())
        )
        return propagated_df

    original_step = url_filter._passed_on
    calls = []
    session = spark.newSession()
    monkeypatch.setattr(url_filter, "_passed_on", spy_step)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    links_df = session.range(1, 3001).selectExpr("id AS source", "0L AS target")
    scores_df = propagate_trust(
        links_df,
        create_df(session, "host BIGINT, verdict STRING", [(0, "block")]),
        hub_degree=100,
    )
    assert [
        row.distrust for row in scores_df.filter("host > 0").collect()
    ] == pytest.approx([0.85 / 3000] * 3000)
    ((edges_df, physical_plan),) = calls
    assert (
        max(
            row["count"]
            for row in edges_df.groupBy("verdict", "host", "part").count().collect()
        )
        < 150
    )
    assert "Bucketed: true" in physical_plan and physical_plan.count("Exchange") == 1


def test_distrust_propagates_through_link_farm_to_upstream_host(spark):
    doorways = [f"doorway{i}.test" for i in range(1000)]
    rows_by_host = run_url_filter(
        spark,
        {"casino.test": [], "behind.test": doorways}
        | dict.fromkeys(doorways, ["casino.test"]),
    )
    assert (
        rows_by_host["behind.test"].distrust,
        rows_by_host["behind.test"].verdict,
    ) == (pytest.approx(0.85**2), "block")


@pytest.mark.parametrize("count", [9, 1000])
def test_hosts_linking_to_blocked_seed_are_blocked_regardless_of_its_in_degree(
    spark, count
):
    links_to_seed = {f"feeder{i}.test": ["casino.test"] for i in range(count)}
    directory_links = ["feeder0.test", *[f"shop{i}.test" for i in range(20)]]
    rows_by_host = run_url_filter(
        spark, {"casino.test": [], "directory.test": directory_links} | links_to_seed
    )
    assert {host for host, row in rows_by_host.items() if row.verdict == "allow"} == {
        "directory.test"
    }


def test_exposure_is_probability_of_random_walk_reaching_blocked_seed(spark):
    links_df = create_df(
        spark, "source INT, target INT", [(0, 1), (1, 0), (1, 2), (2, 1), (2, 3)]
    )
    seeds_df = create_df(
        spark, "host INT, verdict STRING", [(0, "block"), (0, "block"), (3, "allow")]
    )
    host1_exposure = 0.425 / (1 - 0.425**2)
    actual = dict(exposure(links_df, seeds_df, hub_degree=1).collect())
    assert actual == pytest.approx(
        {0: 1, 1: host1_exposure, 2: 0.425 * host1_exposure}, abs=1e-3
    )


def test_hosts_are_blocked_based_on_outbound_links(spark):
    def make_page(host: str, verdict: str, *links: str) -> tuple:
        return (
            len(host),
            f"https://{host}/de/",
            "".join(f"<A class=x {link}>link</a>" for link in links),
            verdict,
        )

    pages = [
        make_page("casino.test", "block", "href='http://victim.test'"),
        make_page("feeder.test", "block", 'HREF="https://Casino.test/x"'),
        make_page("feeder.test", "block", 'HREF="https://Casino.test/x"'),
        make_page(
            "second-hand.test",
            "block",
            f"title='{generate_prose(1, 20_000)}' href=//feeder.test",
        ),
        make_page("victim.test", "allow", 'href="/casino.test"'),
        make_page(
            "forum.test", "allow", 'rel="ugc nofollow" href="http://casino.test/"'
        ),
        make_page("trusted.example.com", "allow", 'href="http://press.test/"'),
        make_page("press.test", "allow", 'href="http://casino.test/"'),
        make_page("casino.example.com", "allow"),
        (None, None, None, "allow"),
    ]
    pages_df = create_df(spark, SCHEMAS["pages"] + ", expected STRING", pages)
    rows = filter_urls(
        with_clashing_columns(pages_df, "host", "trust", "verdict"), URL_RULES
    ).collect()
    assert_passthrough_columns_preserved(rows)
    assert_same_rows(
        [(row.url, row.verdict) for row in rows],
        [(url, verdict) for _, url, _, verdict in pages],
    )
