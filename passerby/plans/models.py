"""Train the models, save them, report their holdout metrics and return their predictions."""

from datetime import date

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from passerby.functions.times import DateRange
from passerby.keys import SITE_DAY
from passerby.models import (
    device_roles,
    footfall,
    forecast,
    returns,
    rhythms,
    silent_days,
    stay_lengths,
)
from passerby.operators.visitors import count_hourly_site_devices
from passerby.sinks.files import (
    new_version,
    resolve_output_dir,
    write_report,
    write_table,
)
from passerby.sources.tables import read_tables
from passerby.storage import materialize

DEFAULT_CUTOFF = date(2025, 3, 24)


def device_role_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every device as visitor, staff or fixture, training on manually tagged devices.

    Few devices are tagged, so the model generalizes the labels to all of them. About a quarter of the tagged
    devices are ``held_out`` of training to measure per-role recall.
    """
    tables = read_tables(spark, data_dir, "sightings", "device_tags")
    examples = materialize(device_roles.build_device_examples(*tables), "devices")
    model = device_roles.train(examples)
    predictions = device_roles.predict(model, examples)
    _save_model_and_report(spark, output_dir, model, device_roles.evaluate(predictions))
    return predictions.select("device_mac", "held_out", "role")


def footfall_calibration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Estimate daily footfall per site, training on door counts dated before ``cutoff``.

    Device counts need calibration because some people carry no device and others several. Sites without a
    door counter also get an estimate. Counts on or after ``cutoff`` are used only for evaluation.
    """
    tables = read_tables(
        spark, data_dir, "sightings", "sensors", "sites", "door_counts"
    )
    examples = materialize(footfall.build_site_day_examples(*tables), "site-days")
    model = footfall.train(examples, cutoff)
    predictions = footfall.predict(model, examples)
    _save_model_and_report(
        spark, output_dir, model, footfall.evaluate(predictions, cutoff)
    )
    return predictions.select(
        *SITE_DAY, "devices", "counted_people", "estimated_people"
    )


def return_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Predict the probability that each of a site's devices returns in the week starting at ``cutoff``.

    Training uses only earlier sightings. ``returned`` holds the actual outcome, for evaluation.
    """
    tables = read_tables(spark, data_dir, "sightings", "sensors")
    examples = materialize(
        returns.build_return_examples(*tables, cutoff), "site-devices"
    )
    model = returns.train(examples)
    predictions = returns.predict(model, examples)
    _save_model_and_report(spark, output_dir, model, returns.evaluate(predictions))
    return predictions


def hourly_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return forecast and actual unique devices per site and hour for the week starting at ``cutoff``.

    Used for staff planning. The report compares the forecast with a baseline that repeats the previous week.
    """
    hourly_counts = materialize(
        count_hourly_site_devices(
            *read_tables(spark, data_dir, "sightings", "sensors")
        ),
        "hourly",
    )
    target_dir = resolve_output_dir(spark, output_dir)
    predictions = forecast.forecast_week(hourly_counts, cutoff)
    comparison = write_table(
        forecast.with_actuals_and_baseline(predictions, hourly_counts),
        target_dir,
        "forecast",
    )
    write_report(spark, forecast.evaluate(comparison), target_dir)
    return comparison.select(
        "site_id", "hour_start", "actual_devices", "forecast_devices"
    )


def silent_day_estimates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_date: date = date(2025, 3, 3),
    last_date: date = date(2025, 3, 30),
) -> DataFrame:
    """Return daily device counts per sensor over a date range, with the estimated count for a working sensor.

    Prevents outages from appearing as traffic drops. The ``daily_devices`` output table holds observed counts
    where available and flagged, imputed counts elsewhere. Some counts are ``held_out`` to measure the error.
    """
    tables = read_tables(spark, data_dir, "sightings", "sensors", "sites")
    examples = materialize(
        silent_days.build_sensor_day_examples(
            *tables, DateRange(first_date, last_date)
        ),
        "sensor-days",
    )
    estimates = silent_days.estimate(examples)
    target_dir = resolve_output_dir(spark, output_dir)
    imputation_exprs = [
        "nvl(devices, estimated_devices) AS devices",
        "devices IS NULL AS is_estimated",
    ]
    write_table(
        estimates.selectExpr("sensor_mac", "seen_date", *imputation_exprs),
        target_dir,
        "daily_devices",
    )
    write_report(spark, silent_days.evaluate(estimates), target_dir)
    return estimates.select(
        "sensor_mac", "seen_date", "devices", "held_out", "estimated_devices"
    )


def site_rhythm_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster sites by their daily traffic profile, and write each cluster's centroid.

    A site's cluster is a better peer group than its registered type. A large ``distance`` indicates an
    outlier that fits no cluster well.
    """
    tables = read_tables(spark, data_dir, "sightings", "sensors")
    assignments = rhythms.assign_clusters(
        materialize(rhythms.build_site_profiles(*tables), "profiles"), clusters
    )
    centroids = write_table(
        rhythms.compute_centroids(assignments),
        resolve_output_dir(spark, output_dir),
        "cluster_profiles",
    )
    return rhythms.compute_centroid_distances(assignments, centroids)


def dwell_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a mixture of short and long dwell times per site, to validate the shop-visitor threshold.

    Means and standard deviations refer to the natural logarithm of the dwell time in seconds.
    """
    return stay_lengths.fit_dwell_mixture(
        *read_tables(spark, data_dir, "sightings", "sensors")
    )


def _save_model_and_report(
    spark: SparkSession,
    output_dir: str | None,
    model: MLWritable | None,
    quality: dict[str, float | None],
) -> None:
    target_dir = resolve_output_dir(spark, output_dir)
    if model is not None:
        with new_version(spark, f"{target_dir}/model") as staging_path:
            model.save(staging_path)
    write_report(spark, quality, target_dir)
