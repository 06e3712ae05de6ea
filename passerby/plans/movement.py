"""Device positioning and movement analysis."""

from pyspark.sql import DataFrame, SparkSession

from passerby.operators import movement, positions, walks
from passerby.sources.tables import read_table, read_tables


def strongest_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the sensor with the strongest signal for each device and 30-second window.

    Nearby sensors detect the same device, so this assigns it to exactly one of them.
    """
    return movement.select_strongest_sensor(read_table(spark, data_dir, "sightings"))


def sensor_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate device transitions between sensors, with typical travel times.

    Shows the routes that people take. A transition is a change of strongest sensor within 30 minutes.
    """
    return movement.sensor_moves(read_table(spark, data_dir, "sightings"))


def top_zone_paths(spark: SparkSession, data_dir: str, places: int = 5) -> DataFrame:
    """Find the most common three-zone paths through each site.

    Used for floor planning. A path never spans two visits, and consecutive sightings in a zone are one step.
    """
    return movement.find_top_zone_paths(
        *read_tables(spark, data_dir, "sightings", "sensors"), places
    )


def sensor_flow_rank(
    spark: SparkSession, data_dir: str, damping: float = 0.85
) -> DataFrame:
    """Rank sensors by PageRank over the graph of device transitions.

    Identifies foot traffic hubs. The random walk follows an observed transition with probability ``damping``
    and otherwise jumps to a random sensor. Ranks average 1.
    """
    return walks.compute_sensor_pagerank(
        read_table(spark, data_dir, "sightings"), damping
    )


def checkout_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the probability that a visitor at each sensor goes on to a checkout.

    Shows which parts of a site lead to sales. The visitor is modelled as a random walk that follows the
    observed transitions until it reaches a checkout or exits.
    """
    return walks.compute_checkout_probability(
        *read_tables(spark, data_dir, "sightings", "sensors")
    )


def floor_heatmap(
    spark: SparkSession, data_dir: str, cell_size_m: float = 5.0
) -> DataFrame:
    """Build a heatmap of where devices spend time on each site's floor.

    Shows high- and low-traffic areas. One position per device and 30-second window is binned into a square grid.
    """
    return positions.build_floor_heatmap(
        *read_tables(spark, data_dir, "sightings", "sensors"), cell_size_m
    )


def device_position_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trilaterate device positions from the distances measured by three or more sensors.

    More precise than the heatmap, which cannot locate a device outside the area spanned by its sensors. A
    large ``misfit`` indicates an unreliable position.
    """
    return positions.fit_positions(
        *read_tables(spark, data_dir, "sightings", "sensors")
    )
