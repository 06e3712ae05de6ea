"""Approximate counts and quantiles from mergeable sketches of bounded size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    pmod,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from passerby.functions.times import seconds_between, truncate_to_week
from passerby.keys import SITE_DAY
from passerby.operators.traffic import expand_grouping_sets
from passerby.operators.visitors import (
    is_passer_by,
    get_site_sightings,
    aggregate_site_visitor_days,
)

REACH_LEVELS = {
    "site_week": ("site_id", "week_start"),
    "site": ("site_id",),
    "week": ("week_start",),
    "all": (),
}
DWELL_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}

# A sketch keeps the 2**13 smallest hashes: at most 64 KB, exact below that many devices, ~1.1% error above.
_LOG_SKETCH_ENTRIES = 13
_UNION_FAN_IN = 256


def build_reach_sketches(sightings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the sighting count and a theta sketch of devices per site and date.

    A theta sketch depends only on the set of devices, not on their order or on duplicates. MAC addresses
    are hashed first because the sketch ignores empty strings.
    """
    sketch = theta_sketch_agg(xxhash64("device_mac"), _LOG_SKETCH_ENTRIES)
    return (
        get_site_sightings(sightings, sensors)
        .groupBy(*SITE_DAY)
        .agg(count("*").alias("total_sightings"), sketch.alias("devices"))
    )


def reach(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into sighting counts and estimated unique devices at each of ``REACH_LEVELS``.

    The union is a salted two-stage aggregation, so no single task receives the whole network's sketches.
    """
    group_keys = ["level", "site_id", "week_start"]
    merge_aggs = [
        F.sum("total_sightings").alias("total_sightings"),
        theta_union_agg("devices", _LOG_SKETCH_ENTRIES).alias("devices"),
    ]
    salted = sketches.withColumns(
        {
            "week_start": truncate_to_week("seen_date"),
            "salt": pmod(F.hash("site_id"), lit(_UNION_FAN_IN)),
        }
    )
    return (
        expand_grouping_sets(salted, REACH_LEVELS)
        .groupBy(*group_keys, "salt")
        .agg(*merge_aggs)
        .groupBy(*group_keys)
        .agg(*merge_aggs)
        .select(
            *group_keys,
            "total_sightings",
            theta_sketch_estimate("devices").alias("approx_devices")
        )
    )


def estimate_dwell_quantiles(
    sightings: DataFrame, sensors: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate ``DWELL_QUANTILES`` of passer-by dwell in seconds, per site and overall (null ``site_id``)."""
    quantiles = percentile_approx(
        seconds_between("first_seen", "last_seen"),
        list(DWELL_QUANTILES.values()),
        round(1 / rank_error),
    )
    quantile_cols = [
        col("quantiles")[index].alias(name)
        for index, name in enumerate(DWELL_QUANTILES)
    ]
    return (
        aggregate_site_visitor_days(sightings, sensors)
        .filter(is_passer_by())
        .rollup("site_id")
        .agg(count("*").alias("dwell_count"), quantiles.alias("quantiles"))
        .select("site_id", "dwell_count", *quantile_cols)
    )
