"""Estimate device positions on a site's floor plan from signal strength."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_distinct,
    floor,
    size,
    sort_array,
    struct,
)

from passerby.functions.numbers import is_finite, share_of_total
from passerby.functions.signals import rssi_to_amplitude, is_valid_rssi, rssi_to_metres
from passerby.functions.times import HALF_MINUTE, slot_start
from passerby.keys import SENSOR_DEVICE, SITE_DEVICE, order_keys_device_first
from passerby.operators.visitors import filter_complete_sightings, with_site

_FIX_KEYS = [*SITE_DEVICE, "slot_start"]
_MIN_SENSORS = 3
_START_DIRECTIONS = 8
# The solver converges when an iteration reduces the loss by no more than tolerance * max(loss, 1).
_COARSE_TOLERANCE = 1e-3
_FINE_TOLERANCE = 1e-7
# Any factor below 2 still reduces the loss on every iteration, and a larger one converges faster.
_OVER_RELAXATION = 1.7


def build_floor_heatmap(
    sightings: DataFrame, sensors: DataFrame, cell_size_m: float = 5.0
) -> DataFrame:
    """Count fixes and distinct devices per floor cell. A fix is the signal-weighted centroid of the sensors."""
    weight = rssi_to_amplitude("rssi")
    cell_indices = [
        floor(
            F.round(F.sum(weight * col(axis)) / F.sum(weight), 6) / cell_size_m
        ).alias(cell_col)
        for cell_col, axis in (("cell_x", "x_m"), ("cell_y", "y_m"))
    ]
    return (
        _get_strongest_readings(sightings, sensors)
        .groupBy(*_FIX_KEYS)
        .agg(*cell_indices)
        .groupBy("site_id", "cell_x", "cell_y")
        .agg(count("*").alias("fixes"), count_distinct("device_mac").alias("devices"))
        .withColumn("share", share_of_total("fixes", "site_id"))
    )


def fit_positions(sightings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Fit a least-squares position per device and half-minute slot with readings from three or more sensors.

    A fix holds at most one range per sensor at the site, regardless of how often the device was detected.
    """
    fit_udf = arrow_udf(_fit_batch, "x_m DOUBLE, y_m DOUBLE, misfit DOUBLE")
    circle = struct("x_m", "y_m", rssi_to_metres("rssi").alias("range_m"))
    return (
        _get_strongest_readings(sightings, sensors)
        .groupBy(*order_keys_device_first(_FIX_KEYS))
        .agg(sort_array(collect_list(circle)).alias("circles"))
        .withColumn("sensor_count", size("circles"))
        .filter(col("sensor_count") >= _MIN_SENSORS)
        .withColumn("fit", fit_udf("circles"))
        .select(*_FIX_KEYS, "sensor_count", "fit.*")
    )


def _get_strongest_readings(sightings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the maximum valid ``rssi`` per fix and sensor, for sensors with known coordinates."""
    readings = (
        filter_complete_sightings(sightings.filter(is_valid_rssi("rssi")))
        .groupBy(*SENSOR_DEVICE, slot_start("seen_at", HALF_MINUTE).alias("slot_start"))
        .agg(F.max("rssi").alias("rssi"))
    )
    return with_site(readings, sensors.filter(is_finite("x_m") & is_finite("y_m")))


def _fit_batch(circles: pa.Array) -> pa.Array:
    """Fit an Arrow batch, vectorising over fixes with the same sensor count. Points are complex numbers."""
    x, y, ranges = (field.to_numpy() for field in circles.flatten().flatten())
    sensor_counts = circles.value_lengths().to_numpy()
    offsets = np.cumsum(sensor_counts) - sensor_counts
    points = np.empty(len(sensor_counts), complex)
    losses = np.empty(len(sensor_counts))
    for sensor_count in np.unique(sensor_counts):
        mask = sensor_counts == sensor_count
        indices = offsets[mask] + np.arange(sensor_count)[:, None]
        points[mask], losses[mask] = _fit(x[indices] + 1j * y[indices], ranges[indices])
    return pa.StructArray.from_arrays(
        [points.real, points.imag, losses], ["x_m", "y_m", "misfit"]
    )


def _fit(centres: np.ndarray, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the sum of squared range residuals by majorisation; both inputs have shape (sensors, fixes).

    The loss has local minima, so the solver runs a coarse multi-start search from the sensors' centroid
    and a ring around it, then refines the best candidate.
    """
    directions = np.exp(
        2j * np.pi * (np.arange(_START_DIRECTIONS) + 0.5) / _START_DIRECTIONS
    )
    starts = centres.mean(axis=0) + np.outer([0, *directions], ranges.mean(axis=0))
    candidates, losses = zip(
        *(
            _minimize_residuals(start, centres, ranges, _COARSE_TOLERANCE)
            for start in starts
        )
    )
    return _minimize_residuals(
        np.choose(np.argmin(losses, axis=0), candidates),
        centres,
        ranges,
        _FINE_TOLERANCE,
    )


def _minimize_residuals(
    points: np.ndarray, centres: np.ndarray, ranges: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Update each fix's position until its own loss converges; return the positions and losses."""
    points, losses, active_indices = (
        points.copy(),
        np.full(len(points), np.inf),
        np.arange(len(points)),
    )
    while len(active_indices):
        point = points[active_indices]
        centre = centres[:, active_indices]
        radius = ranges[:, active_indices]
        nearest_on_circles = centre + radius * np.sign(point - centre)
        point += _OVER_RELAXATION * (nearest_on_circles.mean(axis=0) - point)
        loss = ((np.abs(point - centre) - radius) ** 2).sum(axis=0)
        has_improved = losses[active_indices] - loss > tolerance * np.maximum(loss, 1)
        points[active_indices], losses[active_indices] = point, loss
        active_indices = active_indices[has_improved]
    return points, losses
