"""Models each site's short and long dwell times with a Gaussian mixture."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from passerby.functions.times import seconds_between
from passerby.operators.visitors import DEFAULT_THRESHOLDS, aggregate_site_visitor_days

MIN_DWELLS_PER_SIDE = 20
MIN_DEVIATION = 0.1
_SPLIT_SECONDS = 60 * DEFAULT_THRESHOLDS.shop_visitor
_CONVERGENCE_TOLERANCE = 1e-7
_FIT_COLUMNS = [
    "short_weight",
    "short_mean",
    "short_sd",
    "long_mean",
    "long_sd",
    "log_likelihood",
]


def fit_dwell_mixture(sightings: DataFrame, sensors: DataFrame) -> DataFrame:
    """Fit a two-component Gaussian mixture to the log of each site's dwell times in seconds.

    Expectation-maximisation is initialised by splitting at the shop-visitor threshold; a site needs
    ``MIN_DWELLS_PER_SIDE`` observations on each side. Dwell times are shorter than a day, so each site's
    histogram has fewer than 86,400 rows regardless of traffic.
    """
    schema = ", ".join(
        [
            "site_id BIGINT",
            "dwell_count BIGINT",
            *[f"{name} DOUBLE" for name in _FIT_COLUMNS],
        ]
    )
    return (
        aggregate_site_visitor_days(sightings, sensors)
        .withColumn("seconds", seconds_between("first_seen", "last_seen"))
        .where("seconds > 0")
        .groupBy("site_id", "seconds")
        .count()
        .groupBy("site_id")
        .applyInPandas(_fit_site, schema)
    )


def _fit_site(histogram: pd.DataFrame) -> pd.DataFrame:
    histogram = histogram.sort_values("seconds")
    seconds = histogram["seconds"].to_numpy()
    counts = histogram["count"].to_numpy()
    split_masks = np.stack([seconds < _SPLIT_SECONDS, seconds >= _SPLIT_SECONDS])
    rows = []
    if (split_masks @ counts).min() >= MIN_DWELLS_PER_SIDE:
        rows.append(
            (
                histogram["site_id"].iloc[0],
                counts.sum(),
                *_run_expectation_maximisation(np.log(seconds), counts, split_masks),
            )
        )
    return pd.DataFrame(rows, columns=["site_id", "dwell_count", *_FIT_COLUMNS])


def _run_expectation_maximisation(
    values: np.ndarray, counts: np.ndarray, responsibilities: np.ndarray
) -> tuple[float, ...]:
    """Run EM until the log-likelihood converges and return the fit in ``_FIT_COLUMNS`` order."""
    best_fit = (-np.inf,)
    while True:
        weighted_counts = responsibilities * counts
        component_sizes = weighted_counts.sum(axis=1)
        weights = component_sizes / counts.sum()
        means = weighted_counts @ values / component_sizes
        squared_diffs = (values - means[:, None]) ** 2
        stddevs = np.sqrt(
            (weighted_counts * squared_diffs).sum(axis=1) / component_sizes
        ).clip(min=MIN_DEVIATION)

        log_coefficients = np.log(weights / stddevs / np.sqrt(2 * np.pi))
        log_joint = log_coefficients[:, None] - squared_diffs / (
            2 * stddevs[:, None] ** 2
        )
        log_density = np.logaddexp(*log_joint)
        log_likelihood = np.average(log_density, weights=counts)
        if not log_likelihood - best_fit[-1] > _CONVERGENCE_TOLERANCE:
            return best_fit
        short, long = np.argsort(means)
        best_fit = (
            weights[short],
            means[short],
            stddevs[short],
            means[long],
            stddevs[long],
            log_likelihood,
        )
        responsibilities = np.exp(log_joint - log_density)
