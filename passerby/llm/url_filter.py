"""Allow or block pages using URL rules and link-based host reputation.

Matching rules take precedence. Other URLs are classified by host, using the host link graph:
trust propagates forward from trusted seeds (Gyöngyi et al., 2004), and distrust propagates backward from blocked
seeds (Krishnan and Raj, 2006), each as a personalised PageRank. Distrust is diluted across the hosts that link to a
seed, so hosts are also scored by exposure: the probability that a random walk from the host reaches a blocked seed.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrays_overlap,
    ceil,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    split,
    translate,
    when,
)

from passerby.llm.columns import columns_except
from passerby.storage import (
    IterationCheckpointer,
    bucket_count,
    materialize,
    materialize_bucketed,
)

# Hostname keywords that indicate gambling, pill selling, pornography, spam or advertising.
ABUSE_WORDS = (
    "casino",
    "poker",
    "bets",
    "betting",
    "pills",
    "viagra",
    "porn",
    "xxx",
    "spam",
    "ads",
)

# Hosts above this degree are hubs. Their edges are salted across several tasks to limit skew.
HUB_DEGREE = 1 << 16

# Trust and distrust propagate in the same loop, so each host has one row per verdict.
_NODE_KEYS = ["verdict", "host"]
_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ANCHOR_TAG = r"(?i)<a\s[^<>]*+"
_LINKED_HOST = r"""(?i)\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s]+)"""
# These links are not endorsed by the page; a visitor or an advertiser may have placed them.
_NOFOLLOW_REL = r"""(?i)\srel\s*+=\s*+["']?[\w ]*\b(?:nofollow|ugc|sponsored)\b"""


class Rule(NamedTuple):
    """Assigns ``verdict`` (allow or block) to paths with the prefix ``path`` on ``host`` and its subdomains."""

    verdict: str
    host: str
    path: str


def apply_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, plus the longest matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased. If the URL is
    null or has no ``://``, host and path are empty. If no rule matches, rule and verdict are null. Ties in length
    go to the first rule listed. Existing columns with the output names are overwritten.
    """
    url = coalesce(col("url"), lit(""))
    host = col("host")
    path = col("path")
    parsed_pages = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return parsed_pages.withColumns(
        {"rule": longest_match[0], "verdict": longest_match[1]}
    )


def host_links(labelled_pages: DataFrame) -> DataFrame:
    """Extract distinct (``source``, ``target``) links between different hosts from each page's ``html``."""
    return (
        labelled_pages.select(
            "host",
            explode(regexp_extract_all("html", lit(_ANCHOR_TAG), 0)).alias("tag"),
        )
        .filter(col("tag").contains("//") & ~col("tag").rlike(_NOFOLLOW_REL))
        .select(
            col("host").alias("source"),
            _ascii_lower(regexp_extract("tag", _LINKED_HOST, 1)).alias("target"),
        )
        .filter("source <> '' AND target <> '' AND source <> target")
        .distinct()
    )


def seed_hosts(
    labelled_pages: DataFrame, abuse_words: Sequence[str] = ABUSE_WORDS
) -> DataFrame:
    """Return ``host`` and ``verdict`` for hosts with an abuse word in their name or a majority page verdict."""
    has_abuse_word = arrays_overlap(
        split("host", "[^a-z]+"), lit(list(abuse_words)).cast("array<string>")
    )

    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("verdict") == verdict) > count("*")

    seed_verdict = when(has_abuse_word | has_majority("block"), "block").when(
        has_majority("allow"), "allow"
    )
    return (
        labelled_pages.groupBy("host")
        .agg(seed_verdict.alias("verdict"))
        .filter("verdict IS NOT NULL")
    )


def propagate_trust(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Compute ``trust`` and ``distrust`` for each ``host`` reachable from the seeds.

    Seeds start at 1, and each host splits a ``damping`` fraction of its incoming score evenly among its neighbours.
    The result is a personalised PageRank with unit mass per seed. Iteration stops when further steps could add at
    most ``tolerance`` to the total score across hosts. Links are bucketed once and never reshuffled.
    ``hub_degree`` limits the load that one host adds to a task and does not affect the result.
    """
    _validate_settings(damping, tolerance, hub_degree)
    bidirectional_expr = "stack(2, 'allow', source, target, 'block', target, source) AS (verdict, host, neighbour)"
    arcs = materialize(links, "host-links").selectExpr(bidirectional_expr)
    initial_hosts = arcs.groupBy(_NODE_KEYS).agg(
        count("*").alias("degree"), lit(0.0).alias("score")
    )
    checkpointer = IterationCheckpointer("host-scores")
    parts = ceil(col("degree") / hub_degree)
    hosts = checkpointer.advance(
        _merged(
            initial_hosts, seeds.selectExpr(*_NODE_KEYS, "1D AS arrived").distinct()
        )
    )
    arcs = _salt_hub_edges(
        arcs, hosts.select(*_NODE_KEYS, parts.alias("parts")).filter("parts > 1")
    )
    while _max_residual(hosts) * damping / (1 - damping) > tolerance:
        hosts = checkpointer.advance(
            _merged(hosts.drop("arrived"), _passed_on(hosts, arcs, parts, damping))
        )
    scores = (
        hosts.filter("score > 0")
        .groupBy("host")
        .pivot("verdict", ["allow", "block"])
        .sum("score")
    )
    return checkpointer.advance(scores.fillna(0.0).toDF("host", "trust", "distrust"))


def exposure(
    links: DataFrame,
    seeds: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    hub_degree: int = HUB_DEGREE,
) -> DataFrame:
    """Compute ``exposure``, the probability that a random walk hits a blocked seed, for each ``host`` leading to one.

    The walk follows a random link with probability ``damping`` and otherwise stops. Unlike distrust, exposure is not
    diluted when other hosts link to the same seed. Values are accurate to ``tolerance``. ``links`` is read twice.
    """
    _validate_settings(damping, tolerance, hub_degree)
    arcs = links.selectExpr(
        "'block' AS verdict", "target AS host", "source AS neighbour"
    )
    endpoints = arcs.selectExpr(
        "verdict", "stack(2, host, 1, 0, neighbour, 0, 1) AS (host, degree, choices)"
    )
    blocked_seeds = seeds.filter("verdict = 'block'").selectExpr(
        *_NODE_KEYS, "1D AS seed"
    )
    # A walk ends at the first seed, so a seed's outgoing links have zero weight.
    initial_aggs = [
        "(1 - max(seed)) / greatest(sum(choices), 1) AS weight",
        "max(seed) AS arrived",
        "max(seed) AS score",
    ]
    mean_expr = "sum(weight) * sum(arrived)"
    step_aggs = [
        "sum(weight) AS weight",
        f"{mean_expr} AS arrived",
        f"sum(score) + {mean_expr} AS score",
    ]
    checkpointer = IterationCheckpointer("host-exposure")
    parts = ceil(col("degree") / hub_degree)
    hosts = checkpointer.advance(
        _aggregate_by_host(endpoints, blocked_seeds, initial_aggs)
    )
    arcs = _salt_hub_edges(
        arcs, hosts.select(*_NODE_KEYS, parts.alias("parts")).filter("parts > 1")
    )
    # Each host averages over its links, so the largest single residual bounds the remaining error of any host.
    while not hosts.filter(
        (col("arrived") * damping / (1 - damping) > tolerance) & (col("degree") > 0)
    ).isEmpty():
        degree_scaled = hosts.withColumn("arrived", col("arrived") * col("degree"))
        hosts = checkpointer.advance(
            _aggregate_by_host(
                hosts.drop("arrived"),
                _passed_on(degree_scaled, arcs, parts, damping),
                step_aggs,
            )
        )
    return checkpointer.advance(
        hosts.filter("score > 0").selectExpr("host", "score AS exposure")
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    max_distrust: float = 0.1,
    max_exposure: float = 0.5,
) -> DataFrame:
    """Add the columns of ``apply_rules`` to ``pages`` (``url``, ``html``), with a ``verdict`` for every page.

    If no rule matches, a page is blocked when its host's ``distrust`` exceeds ``trust`` by more than
    ``max_distrust``, or its ``exposure`` exceeds ``trust`` by more than ``max_exposure``. All three scores are
    added as columns. ``seeds`` (``host``, ``verdict``) defaults to the result of ``seed_hosts``.

    Pages without a usable URL and hosts unreachable from any seed are allowed. Null HTML has no links, and
    long HTML is not truncated. Duplicate rows are preserved and add no links. Existing columns with the
    output names are overwritten. Empty input produces empty output.
    """
    score_columns = ["trust", "distrust", "exposure"]
    labelled_pages = apply_rules(
        pages.select(columns_except(pages, score_columns)), rules
    )
    links = materialize(host_links(labelled_pages), "host-links")
    seeds = materialize(
        seed_hosts(labelled_pages) if seeds is None else seeds.select(_NODE_KEYS),
        "seed-hosts",
    )
    scores = propagate_trust(links, seeds).join(exposure(links, seeds), "host", "full")
    scored_pages = labelled_pages.join(
        materialize(scores, "host-measures"), "host", "left"
    ).select(
        *columns_except(labelled_pages, []),
        *[coalesce(name, lit(0.0)).alias(name) for name in score_columns],
    )
    is_suspect = (expr("distrust - trust") > max_distrust) | (
        expr("exposure - trust") > max_exposure
    )
    graph_verdict = when(is_suspect, "block").otherwise("allow")
    return scored_pages.withColumn("verdict", coalesce("verdict", graph_verdict))


def _validate_settings(damping: float, tolerance: float, hub_degree: int) -> None:
    if not (0 <= damping < 1 and tolerance > 0 and hub_degree > 0):
        raise ValueError(
            "damping must be from 0 to below 1, and tolerance and hub_degree positive"
        )


def _salt_hub_edges(arcs: DataFrame, hubs: DataFrame) -> DataFrame:
    """Bucket edges by host and salt (``part``), spreading each hub's edges evenly over ``parts`` salt values."""
    salted = arcs.join(materialize(hubs, "hubs"), _NODE_KEYS, "left")
    salted = salted.selectExpr(
        *arcs.columns, "pmod(xxhash64(neighbour), coalesce(parts, 1)) AS part"
    )
    partitioned = salted.repartition(
        bucket_count(arcs.sparkSession), *_NODE_KEYS, "part"
    )
    return materialize_bucketed(partitioned, "host-arcs", *_NODE_KEYS, "part")


def _max_residual(hosts: DataFrame) -> float:
    """Return the larger of the trust and distrust residuals, each summed because it could all reach one host."""
    totals = hosts.filter("degree > 0").groupBy("verdict").sum("arrived")
    return max((total for _, total in totals.collect()), default=0.0)


def _passed_on(
    hosts: DataFrame, arcs: DataFrame, parts: Column, damping: float
) -> DataFrame:
    """Run one propagation step, sending each neighbour its damped share of the host's ``arrived`` score."""
    contributions = hosts.filter("arrived > 0 AND degree > 0").select(
        *_NODE_KEYS,
        explode(sequence(lit(0), parts - 1)).alias("part"),
        (col("arrived") * damping / col("degree")).alias("arrived"),
    )
    return contributions.join(arcs, [*_NODE_KEYS, "part"]).selectExpr(
        "verdict", "neighbour AS host", "arrived"
    )


def _merged(hosts: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Sum each host's incoming contributions into ``arrived`` and add them to its ``score``."""
    return _aggregate_by_host(
        hosts, arrivals, ["sum(arrived) AS arrived", "sum(score + arrived) AS score"]
    )


def _aggregate_by_host(
    hosts: DataFrame, updates: DataFrame, aggregates: Sequence[str]
) -> DataFrame:
    """Union both inputs and compute ``degree`` and ``aggregates`` per host, filling missing columns with 0."""
    combined = hosts.unionByName(updates, allowMissingColumns=True).fillna(0)
    return combined.groupBy(_NODE_KEYS).agg(
        *map(expr, ["sum(degree) AS degree", *aggregates])
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
