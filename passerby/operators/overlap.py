"""Audience overlap between sites and between sensors."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    first,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from passerby.keys import SITE_DEVICE
from passerby.operators.visitors import filter_complete_sightings, get_site_sightings
from passerby.operators.windows import total, with_group_aggregates
from passerby.storage import IterationCheckpointer, materialize

MAX_SITES_PER_VISITOR = 50
_SKETCH_BINS = 1024
_SENSORS_PER_SALT = 256


def compute_site_overlap(
    sightings: DataFrame, sensors: DataFrame, max_sites: int = MAX_SITES_PER_VISITOR
) -> DataFrame:
    """Compute shared devices, audience sizes and the Jaccard index for each site pair with a device in common.

    A MAC address seen at more than ``max_sites`` sites is excluded from all audiences as a placeholder, which
    bounds the number of pairs per device. Devices with the same set of sites are aggregated before pairing.
    """
    # max_sites + 1 rows are enough to identify a placeholder address, so its other rows are never shuffled.
    site_number = row_number().over(Window.partitionBy("device_mac").orderBy("site_id"))
    site_sets = materialize(
        get_site_sightings(sightings, sensors)
        .select(*SITE_DEVICE)
        .distinct()
        .withColumn("site_number", site_number)
        .filter(col("site_number") <= max_sites + 1)
        .groupBy("device_mac")
        .agg(sort_array(collect_list("site_id")).alias("sites"))
        .filter(size("sites") <= max_sites)
        .groupBy("sites")
        .count(),
        "itineraries",
    )
    exploded_sites = site_sets.selectExpr(
        "*", "posexplode(sites) AS (position, site_a)"
    )
    audience_sizes = exploded_sites.groupBy("site_a").agg(
        F.sum("count").alias("devices_a")
    )
    return (
        exploded_sites.withColumn(
            "site_b", expr("explode(slice(sites, position + 2, size(sites)))")
        )
        .groupBy("site_a", "site_b")
        .agg(F.sum("count").alias("shared_devices"))
        .join(audience_sizes, "site_a")
        .join(audience_sizes.toDF("site_b", "devices_b"), "site_b")
        .selectExpr(
            "site_a",
            "site_b",
            "shared_devices",
            "devices_a",
            "devices_b",
            "shared_devices / (devices_a + devices_b - shared_devices) AS jaccard",
        )
    )


def find_redundant_sensors(
    sightings: DataFrame, min_similarity: float = 0.4, min_devices: int = 20
) -> DataFrame:
    """Find sensor pairs whose audiences have an estimated Jaccard index of at least ``min_similarity``.

    Each audience is summarized by a one-permutation MinHash sketch (Li, Owen and Zhang, 2012) with a standard
    error of at most 0.016, so the default separates pairs at 0.5 from pairs at 0.3. Candidates come from prefix
    and positional filtering (Xiao et al., 2008): hashes are sorted by ascending frequency, and two sensors are
    paired on a hash only if it and the remaining hashes could reach the threshold. Very common addresses
    therefore only pair sensors that detect few other devices.
    """
    sketches = materialize(
        filter_complete_sightings(sightings)
        .select("sensor_mac", xxhash64("device_mac").alias("hash"))
        .distinct()
        .groupBy("sensor_mac", pmod("hash", lit(_SKETCH_BINS)).alias("bin"))
        .agg(F.min("hash").alias("hash"), count("*").alias("devices"))
        .groupBy("sensor_mac")
        .agg(collect_list("hash").alias("hashes"), F.sum("devices").alias("devices"))
        .filter(col("devices") >= min_devices)
        .drop("devices"),
        "audience-sketches",
    )
    similarity = _estimate_jaccard(
        "size(array_intersect(hashes_a, hashes_b))", "size(hashes_a)", "size(hashes_b)"
    )
    return (
        generate_candidate_pairs(sketches, min_similarity)
        .distinct()
        .join(sketches.toDF("sensor_a", "hashes_a"), "sensor_a")
        .join(sketches.toDF("sensor_b", "hashes_b"), "sensor_b")
        .select("sensor_a", "sensor_b", similarity.alias("approx_similarity"))
        .filter(col("approx_similarity") >= min_similarity)
    )


def generate_candidate_pairs(sketches: DataFrame, min_similarity: float) -> DataFrame:
    """Return (``sensor_a``, ``sensor_b``) once per shared hash that passes the prefix and positional filters."""
    sensor_hashes = sketches.selectExpr(
        "sensor_mac", "size(hashes) AS size", "explode(hashes) AS hash"
    )
    frequency_window = Window.partitionBy("sensor_mac").orderBy("holders", "hash")
    num_salts = ceil(col("holders") / _SENSORS_PER_SALT)
    shared_hashes = (
        with_group_aggregates(
            sensor_hashes, ["hash"], "sensor_mac", holders=total(lit(1))
        )
        .withColumn("remaining", col("size") - row_number().over(frequency_window) + 1)
        .filter("holders > 1")
    )
    sensor_salt = pmod(xxhash64("sensor_mac"), num_salts)
    all_salts = explode(sequence(lit(0), num_salts - 1))
    sensor_struct = struct("size", "sensor_mac", "remaining")
    smaller_prefixes = shared_hashes.filter(
        _estimate_jaccard("remaining", "size", "size") >= min_similarity
    )
    larger_prefixes = shared_hashes.filter(
        _estimate_jaccard("remaining", "remaining", "size") >= min_similarity
    )
    upper_bound = _estimate_jaccard(
        "least(a.remaining, b.remaining)", "a.size", "b.size"
    )
    return (
        smaller_prefixes.select(
            "hash", sensor_salt.alias("salt"), sensor_struct.alias("a")
        )
        .join(
            larger_prefixes.select(
                "hash", all_salts.alias("salt"), sensor_struct.alias("b")
            ),
            ["hash", "salt"],
        )
        .filter((col("a") < col("b")) & (upper_bound >= min_similarity))
        .selectExpr(
            "least(a.sensor_mac, b.sensor_mac) AS sensor_a",
            "greatest(a.sensor_mac, b.sensor_mac) AS sensor_b",
        )
    )


def cluster_trade_areas(sightings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Cluster sites into trade areas, labelled by smallest site ID, and measure each site's overlap within its area.

    Each site starts as its own area. An area that shares more devices externally than internally merges into
    the larger area it is most strongly connected to, until no merges remain. Self-contained areas never merge
    into another, so a regional hub that shares visitors with all of them does not collapse them into one.

    Every device is included, with a total weight of 1. It connects its n sites in a ring, in a device-specific
    order, with weight 1/n per edge. An address seen everywhere therefore adds only one low-weight edge per site.
    A device is split between ``shared_inside`` and ``shared_outside`` in proportion to where its other sites are.
    """
    visits = get_site_sightings(sightings, sensors).select(*SITE_DEVICE).distinct()
    ring_window = Window.partitionBy("device_mac").orderBy(
        xxhash64(*SITE_DEVICE), "site_id"
    )
    next_site = coalesce(
        lead("site_id").over(ring_window), first("site_id").over(ring_window)
    )
    site_count = count("*").over(
        ring_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    visits = materialize(
        visits.withColumns({"following": next_site, "sites": site_count}), "site-visits"
    )
    symmetric_edges_sql = (
        "stack(2, site_id, following, following, site_id) AS (site_id, other_site)"
    )
    site_edges = visits.filter("sites > 1").selectExpr(
        symmetric_edges_sql, "CAST(1 / sites AS DECIMAL(18, 15)) AS weight"
    )
    site_edges = materialize(
        site_edges.groupBy("site_id", "other_site").agg(
            F.sum("weight").alias("shared")
        ),
        "site-ties",
    )

    area_checkpointer, link_checkpointer, merge_checkpointer = (
        IterationCheckpointer(f"area-{name}") for name in ("sites", "links", "mergers")
    )
    areas = area_checkpointer.advance(
        visits.selectExpr("site_id", "site_id AS area").distinct()
    )
    while True:
        labelled_edges = site_edges.join(areas, "site_id").join(
            areas.toDF("other_site", "other"), "other_site"
        )
        links = labelled_edges.groupBy("area", "other").agg(
            F.sum("shared").cast("double").alias("shared")
        )
        merges = merge_checkpointer.advance(
            _select_area_merges(link_checkpointer.advance(links))
        )
        if merges.isEmpty():
            break
        areas = area_checkpointer.advance(
            areas.join(merges, "area", "left").selectExpr(
                "site_id", "coalesce(other, area) AS area"
            )
        )

    area_labels = areas.groupBy("area").agg(
        F.min("site_id").alias("area_id"), count("*").alias("area_sites")
    )
    site_overlap = (
        visits.filter("sites > 1")
        .join(areas, "site_id")
        .withColumn("inside", count("*").over(Window.partitionBy("device_mac", "area")))
        .groupBy("site_id")
        .agg(
            expr("sum((inside - 1) / (sites - 1)) AS shared_inside"),
            expr("sum((sites - inside) / (sites - 1)) AS shared_outside"),
        )
    )
    return (
        areas.join(area_labels, "area")
        .join(site_overlap, "site_id", "left")
        .fillna(0, ["shared_inside", "shared_outside"])
        .withColumn(
            "inside_share",
            expr("try_divide(shared_inside, shared_inside + shared_outside)"),
        )
        .drop("area")
    )


def _estimate_jaccard(matches: str, size_a: str, size_b: str) -> Column:
    """Divide the matching bins by the bins that either sketch is expected to fill. Increases with ``matches``."""
    only_a = f"({size_a} - {matches})"
    only_b = f"({size_b} - {matches})"
    expected_collisions = (
        f"{only_a} * {only_b} / greatest({_SKETCH_BINS} - {matches}, 1)"
    )
    return expr(
        f"{matches} / ({matches} + {only_a} + {only_b} - {expected_collisions})"
    )


def _select_area_merges(links: DataFrame) -> DataFrame:
    """Select one iteration's merges from source ``area`` to target ``other``. A target is never also a source.

    Closeness is the overlap beyond that expected from the two areas' volumes, divided by its standard deviation.
    Edges with a weight below half a device never trigger a merge.
    """
    volumes = links.groupBy("area").agg(
        F.sum("shared").alias("volume"),
        expr("sum(IF(area = other, shared, -shared)) > 0 AS contained"),
    )
    expected_overlap = (
        col("volume") * col("other_volume") / links.agg(F.sum("shared")).scalar()
    )
    merge_candidates = (
        links.filter("area <> other AND shared >= 0.5")
        .join(volumes.filter("NOT contained"), "area")
        .join(volumes.selectExpr("area AS other", "volume AS other_volume"), "other")
        .withColumn(
            "closeness", (col("shared") - expected_overlap) / sqrt(expected_overlap)
        )
        .groupBy("area", "volume")
        .agg(F.max(struct("closeness", "other", "other_volume")).alias("best"))
        .selectExpr("area", "volume", "best.*")
        .filter(
            "closeness > 0 AND (volume < other_volume OR volume = other_volume AND area < other)"
        )
        .select("area", "other")
    )
    return merge_candidates.join(
        merge_candidates.selectExpr("area AS other"), "other", "left_anti"
    )
