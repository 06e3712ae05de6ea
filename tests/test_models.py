"""Tests that the models outperform their baselines on held-out data, with no data leakage."""

import json
from datetime import date, datetime
from itertools import cycle
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
)

from passerby.models.device_roles import ROLES
from passerby.plans import models
from passerby.plans.catalog import PLANS
from tests.awkward import DEVICES, SENSORS, generate_edge_case_tables
from tests.support import assert_same_rows, run_sql, side_by_side, write_tables

CUTOFF = datetime(2025, 3, 24)
PREDICTION_COLUMNS = {
    "device_role_model": ["device_mac", "role"],
    "footfall_calibration": ["site_id", "seen_date", "round(estimated_people, 6)"],
    "return_propensity": [
        "site_id",
        "device_mac",
        "prior_days",
        "round(return_probability, 6)",
    ],
    "hourly_traffic_forecast": ["site_id", "hour_start", "forecast_devices"],
}
ROLE_LABELS_SQL = """
    SELECT device_mac, min(tag) FROM device_tags WHERE tag IN ('visitor', 'staff', 'fixture')
    GROUP BY ALL HAVING count(DISTINCT tag) = 1
"""
SITE_DAILY_COUNTS_SQL = """
    WITH $at_sites
    SELECT site_id, seen_date, count(*),
           (SELECT max(people) FROM door_counts c
            WHERE c.site_id = d.site_id AND count_date = seen_date AND people > 0)
    FROM site_dwells d GROUP BY site_id, seen_date
"""
RETURN_VISITS_SQL = """
    WITH $at_sites
    SELECT site_id, device_mac, count(*) FILTER (seen_date < '2025-03-24') AS prior_days,
           bool_or(seen_date BETWEEN '2025-03-24' AND '2025-03-30')
    FROM site_dwells GROUP BY ALL HAVING prior_days > 0
"""
SITE_HOURLY_COUNTS_SQL = """
    WITH $at_sites
    SELECT site_id, date_trunc('hour', seen_at), count(DISTINCT device_mac) FROM at_sites GROUP BY ALL
"""
DWELL_TIMES_SQL = """
    WITH $at_sites
    SELECT site_id, list(seconds)
    FROM (SELECT site_id, date_sub('second', first_seen, last_seen) AS seconds FROM site_dwells)
    WHERE seconds > 0 GROUP BY ALL HAVING count_if(seconds < 600) >= 20 AND count_if(seconds >= 600) >= 20
"""


def read_report(output_dir):
    return json.loads(next(Path(output_dir).glob("report/*.json")).read_text())


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


@pytest.fixture(scope="module")
def with_and_without_held_out(request, spark, tmp_path_factory):
    """Yield futures for each plan's predictions on the edge-case tables and on a copy with modified held-out data."""
    tables = generate_edge_case_tables()
    # Each model needs multiple distinct labels; otherwise its predictions are constant and cannot reveal leakage.
    tables["device_tags"] += [
        (device, role, None) for device, role in zip(DEVICES, cycle(ROLES))
    ]
    tables["sightings"] += [
        (SENSORS[0][0], datetime(2025, 3, 20), device, None) for device in DEVICES[::2]
    ]
    before_cutoff = {
        "sightings": [row for row in tables["sightings"] if row[1] and row[1] < CUTOFF]
    }
    overrides = {
        "device_role_model": {
            "device_tags": [
                (device, "fixture" if device.endswith(tuple("0123")) else tag, day)
                for device, tag, day in tables["device_tags"]
            ]
        },
        "footfall_calibration": {
            "door_counts": [
                (site, day, people if day < CUTOFF.date() else 999)
                for site, day, people in tables["door_counts"]
            ]
        },
        "return_propensity": before_cutoff,
        "hourly_traffic_forecast": before_cutoff,
    }
    original_dir = write_tables(tmp_path_factory.mktemp("original"), **tables)
    modified_dirs = {
        plan: write_tables(tmp_path_factory.mktemp(plan), **tables | overrides[plan])
        for plan in overrides
    }

    def run_plan(plan):
        data_dirs = (original_dir, modified_dirs[plan])
        return [
            PLANS[plan](spark, data_dir).selectExpr(*PREDICTION_COLUMNS[plan]).collect()
            for data_dir in data_dirs
        ]

    with side_by_side(request, run_plan) as futures:
        yield futures


@pytest.mark.parametrize("plan", PREDICTION_COLUMNS)
def test_held_out_data_does_not_leak_into_predictions(with_and_without_held_out, plan):
    original, modified = with_and_without_held_out[plan].result()
    assert len({row[-1] for row in original}) > 1
    assert_same_rows(modified, original)


def test_role_model_meets_recall_threshold_on_held_out_devices(
    spark, large_dir, output
):
    predictions = models.device_role_model(spark, large_dir, output).toPandas()
    labels = predictions.device_mac.map(dict(run_sql(large_dir, ROLE_LABELS_SQL)))
    assert (
        predictions.held_out
        == (labels.notna() & predictions.device_mac.str.endswith(tuple("0123")))
    ).all()
    recalls = (predictions.role == labels)[predictions.held_out].groupby(labels).mean()
    assert len(recalls) == 3 and recalls.mean() >= 0.7
    assert read_report(output) == pytest.approx(recalls.add_suffix("_recall").to_dict())
    assert RandomForestClassificationModel.load(f"{output}/model").numClasses == 3


def test_footfall_model_beats_global_rate_baseline_on_held_out_days(
    spark, large_dir, output
):
    estimates = models.footfall_calibration(spark, large_dir, output)
    assert_same_rows(
        estimates.drop("estimated_people"), run_sql(large_dir, SITE_DAILY_COUNTS_SQL)
    )
    labeled = estimates.dropna().toPandas()
    train, held_out = (
        split for _, split in labeled.groupby(labeled.seen_date >= date(2025, 3, 24))
    )
    rate = train.counted_people.sum() / train.devices.sum()
    metrics = {
        "model_mae": (held_out.estimated_people - held_out.counted_people).abs().mean(),
        "baseline_mae": (held_out.devices * rate - held_out.counted_people)
        .abs()
        .mean(),
    }
    assert metrics["model_mae"] <= 0.8 * metrics["baseline_mae"]
    assert read_report(output) == pytest.approx(metrics)
    assert PipelineModel.load(f"{output}/model").stages


def test_return_propensity_beats_prior_days_and_constant_baselines(
    spark, sample_dir, output
):
    predictions = models.return_propensity(spark, sample_dir, output)
    assert_same_rows(
        predictions.drop("return_probability"), run_sql(sample_dir, RETURN_VISITS_SQL)
    )
    pdf = predictions.toPandas()
    metrics = {
        "model_mse": ((pdf.return_probability - pdf.returned) ** 2).mean(),
        "constant_mse": pdf.returned.var(ddof=0),
        "model_auc": compute_roc_auc(pdf.return_probability, pdf.returned),
        "prior_days_auc": compute_roc_auc(pdf.prior_days, pdf.returned),
    }
    assert (
        metrics["model_mse"] < metrics["constant_mse"]
        and metrics["model_auc"] > metrics["prior_days_auc"]
    )
    assert read_report(output) == pytest.approx(metrics, abs=1e-3)
    assert LogisticRegressionModel.load(f"{output}/model").numClasses == 2


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, output):
    counts = {
        (site, hour): devices
        for site, hour, devices in run_sql(sample_dir, SITE_HOURLY_COUNTS_SQL)
    }
    forecast = models.hourly_traffic_forecast(spark, sample_dir, output).toPandas()
    site_hours = list(zip(forecast.site_id, forecast.hour_start))
    sites = sorted({site for site, hour in counts if hour < CUTOFF})
    horizon = pd.date_range(CUTOFF, periods=168, freq="h")
    assert sorted(site_hours) == [(site, hour) for site in sites for hour in horizon]
    assert forecast.actual_devices.tolist() == [
        counts.get(site_hour, 0) for site_hour in site_hours
    ]

    prior_week_counts = [
        counts.get((site, hour - pd.Timedelta(weeks=1)), 0) for site, hour in site_hours
    ]
    metrics = {
        "forecast_mse": (
            (forecast.actual_devices - forecast.forecast_devices) ** 2
        ).mean(),
        "baseline_mse": ((forecast.actual_devices - prior_week_counts) ** 2).mean(),
    }
    assert metrics["forecast_mse"] <= 0.9 * metrics["baseline_mse"]
    assert read_report(output) == pytest.approx(metrics)


def test_sites_are_assigned_to_nearest_cluster_centroid(spark, large_dir, output):
    hourly_counts = pd.DataFrame(
        run_sql(large_dir, SITE_HOURLY_COUNTS_SQL),
        columns=["site_id", "hour", "devices"],
    )
    feature_index = hourly_counts.hour.dt.hour + 24 * (
        hourly_counts.hour.dt.weekday >= 5
    )
    counts = (
        hourly_counts.groupby(["site_id", feature_index])
        .devices.sum()
        .unstack(fill_value=0)
    )
    profiles = counts.div(counts.sum(axis=1), axis=0)

    sites = (
        models.site_rhythm_clusters(spark, large_dir, output)
        .toPandas()
        .set_index("site_id")
        .sort_index()
    )
    centroids = profiles.groupby(sites.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert sites.device_hours.to_dict() == counts.sum(axis=1).to_dict()
    assert (
        centroids.index.tolist() == sites.drop_duplicates("cluster_id").index.tolist()
        and len(centroids) == 5
    )
    assert sites.distance.to_numpy() == pytest.approx(distances.min(axis=1))
    assert (sites.distance**2).sum() <= (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum() / 2
    saved_profiles = pd.read_parquet(f"{output}/cluster_profiles.parquet").sort_values(
        "cluster_id"
    )
    assert np.stack(saved_profiles.mean_profile) == pytest.approx(centroids.to_numpy())


def test_fewer_profiles_than_clusters_yields_singleton_clusters(spark, awkward_dir):
    sites = models.site_rhythm_clusters(spark, awkward_dir).select(
        "site_id", "cluster_id", "distance"
    )
    assert_same_rows(sites, [(site, site, 0.0) for site in (1, 2, 3, 99)])


def estimate_mixture_params(log_dwells, responsibilities):
    """Estimate each component's weight, mean and standard deviation from its responsibilities (EM M-step)."""
    means = [np.average(log_dwells, weights=resp) for resp in responsibilities]
    return [
        (
            resp.mean(),
            mean,
            max(0.1, np.average((log_dwells - mean) ** 2, weights=resp) ** 0.5),
        )
        for resp, mean in zip(responsibilities, means)
    ]


def compute_component_densities(log_dwells, mixture):
    gaussians = [
        weight * np.exp(-(((log_dwells - mean) / sd) ** 2) / 2) / sd
        for weight, mean, sd in mixture
    ]
    return np.array(gaussians) / np.sqrt(2 * np.pi)


def compute_mean_log_likelihood(log_dwells, mixture):
    return np.log(compute_component_densities(log_dwells, mixture).sum(axis=0)).mean()


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
def test_dwell_mixture_converges_and_beats_fixed_threshold_baseline(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    dwells = {
        site: np.array(seconds) for site, seconds in run_sql(data_dir, DWELL_TIMES_SQL)
    }
    fits = models.dwell_mixture(spark, data_dir).collect()
    assert fits and {fit.site_id: fit.dwell_count for fit in fits} == {
        s: len(dwells[s]) for s in dwells
    }
    for fit in fits:
        log_dwells = np.log(dwells[fit.site_id])
        is_short = dwells[fit.site_id] < 600
        mixture = [
            (fit.short_weight, fit.short_mean, fit.short_sd),
            (1 - fit.short_weight, fit.long_mean, fit.long_sd),
        ]
        densities = compute_component_densities(log_dwells, mixture)
        assert fit.short_mean <= fit.long_mean and min(fit.short_sd, fit.long_sd) >= 0.1
        assert fit.log_likelihood == pytest.approx(
            compute_mean_log_likelihood(log_dwells, mixture)
        )
        assert (
            fit.log_likelihood
            >= compute_mean_log_likelihood(
                log_dwells, estimate_mixture_params(log_dwells, [is_short, ~is_short])
            )
            - 1e-12
        )
        assert (
            compute_mean_log_likelihood(
                log_dwells,
                estimate_mixture_params(log_dwells, densities / densities.sum(axis=0)),
            )
            - fit.log_likelihood
            <= 1e-4
        )
