"""Clusters sites by their hourly traffic profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, xxhash64

from passerby.functions.times import is_weekend
from passerby.operators.visitors import count_hourly_site_devices

# 24 weekday hours followed by 24 weekend hours.
PROFILE_LENGTH = 48
_RESTARTS = 3
_MAX_ATTEMPTS = 30


def build_site_profiles(sightings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Compute each site's ``device_hours`` and their distribution by day type and hour (``profile``)."""
    position = col("hour_of_day") + 24 * is_weekend("seen_date").cast("int")
    shares = ", ".join(
        f"sum(IF(position = {p}, devices, 0)) / sum(devices)"
        for p in range(PROFILE_LENGTH)
    )
    return (
        count_hourly_site_devices(sightings, sensors)
        .withColumn("position", position)
        .groupBy("site_id")
        .agg(
            F.sum("devices").alias("device_hours"), expr(f"array({shares}) AS profile")
        )
    )


def assign_clusters(profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add a ``cluster`` number from the lowest-cost of several k-means runs with no empty clusters.

    If there are at most ``num_clusters`` distinct profiles, each gets its own cluster.
    """
    if (
        len(profiles.select("profile").distinct().take(num_clusters + 1))
        <= num_clusters
    ):
        return profiles.withColumn("cluster", xxhash64("profile"))
    points = profiles.withColumn("features", array_to_vector(col("profile")))
    k_means = KMeans(
        k=num_clusters, initSteps=3, tol=0, maxIter=300, predictionCol="cluster"
    )
    models = []
    for seed in range(_MAX_ATTEMPTS):
        model = k_means.setSeed(seed).fit(points)
        if min(model.summary.clusterSizes) > 0:
            models.append(model)
        if len(models) == _RESTARTS:
            break
    if not models:
        raise ArithmeticError(f"k-means found no {num_clusters} non-empty clusters")
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(points)
        .drop("features")
    )


def compute_centroids(assignments: DataFrame) -> DataFrame:
    """Compute each cluster's ``cluster_id`` (minimum site ID), number of ``sites`` and ``mean_profile``."""
    means = ", ".join(f"avg(profile[{position}])" for position in range(PROFILE_LENGTH))
    return assignments.groupBy("cluster").agg(
        F.min("site_id").alias("cluster_id"),
        count("*").alias("sites"),
        expr(f"array({means}) AS mean_profile"),
    )


def compute_centroid_distances(
    assignments: DataFrame, centroids: DataFrame
) -> DataFrame:
    """Return each site's cluster and the Euclidean distance from its profile to the cluster centroid."""
    squared_diffs = "zip_with(profile, mean_profile, (a, b) -> (a - b) * (a - b))"
    return assignments.join(centroids, "cluster").selectExpr(
        "site_id",
        "device_hours",
        "cluster_id",
        f"sqrt(aggregate({squared_diffs}, 0D, (total, square) -> total + square)) AS distance",
    )
