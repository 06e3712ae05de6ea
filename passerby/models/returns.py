"""Predicts which of a site's devices will return within a week."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    datediff,
    explode,
    expr,
    lit,
    when,
)

from passerby.functions.addresses import is_random
from passerby.keys import SITE_DEVICE
from passerby.operators.visitors import dwell_minutes, aggregate_site_visitor_days

HORIZON = timedelta(days=7)

# `age` is days from visit to cutoff and `dwell` is in minutes; both are null for visits on or after the cutoff.
_FEATURES = {
    "log_days": "ln(count(age))",
    "came_again": "INT(count(age) > 1)",
    "recent_days": "sum(pow(0.5, age / 7))",
    "log_absence": "ln(min(age))",
    "log_dwell": "avg(ln(1 + dwell))",
    "ever_stayed": "INT(max(dwell) >= 1)",
}


def build_return_examples(
    sightings: DataFrame, sensors: DataFrame, cutoff: date
) -> DataFrame:
    """Build features per site and device as of ``cutoff`` and, for ``is_training`` rows, one horizon earlier.

    The ``returned`` label marks devices seen again within the following horizon. Training labels only use
    visits before ``cutoff``, which prevents data leakage.
    """
    example_cutoff = when(col("is_training"), cutoff - HORIZON).otherwise(cutoff)
    is_before_cutoff = col("days_before") > 0
    return (
        aggregate_site_visitor_days(sightings, sensors)
        .withColumn("is_training", explode(lit([True, False])))
        .withColumn("days_before", datediff(example_cutoff, "seen_date"))
        .withColumn("age", when(is_before_cutoff, col("days_before")))
        .withColumn("dwell", when(is_before_cutoff, dwell_minutes()))
        .groupBy("is_training", *SITE_DEVICE)
        .agg(
            count("age").alias("prior_days"),
            bool_or(col("days_before").between(1 - HORIZON.days, 0)).alias("returned"),
            *[expr(f"{sql} AS {name}") for name, sql in _FEATURES.items()],
        )
        .filter("prior_days > 0")
        .withColumn(
            "throwaway_address",
            (is_random("device_mac") & (col("prior_days") == 1)).cast("int"),
        )
    )


def train(examples: DataFrame) -> LogisticRegressionModel | None:
    """Fit a logistic regression to the training rows, or return None if there are none."""
    training = examples.filter("is_training")
    if training.isEmpty():
        return None
    prepared = _with_features(training).withColumn(
        "label", col("returned").cast("double")
    )
    return LogisticRegression(
        family="binomial", regParam=0.001, maxIter=25, tol=1e-5
    ).fit(prepared)


def predict(model: LogisticRegressionModel | None, examples: DataFrame) -> DataFrame:
    """Predict ``return_probability`` for the non-training rows, defaulting to 0.5 if there is no model."""
    current = examples.filter("NOT is_training")
    if model is None:
        scored = current.withColumn("return_probability", lit(0.5))
    else:
        scored = model.transform(_with_features(current))
        scored = scored.withColumn(
            "return_probability", vector_to_array(col("probability"))[1]
        )
    return scored.select(*SITE_DEVICE, "prior_days", "returned", "return_probability")


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Return ROC AUC and MSE for the model and its baselines (``prior_days`` for AUC, a constant for MSE)."""
    labelled = predictions.selectExpr(
        "DOUBLE(returned) AS label",
        "return_probability AS model",
        "DOUBLE(prior_days) AS prior_days",
    )
    errors = labelled.selectExpr(
        "avg(pow(model - label, 2)) AS model_mse", "var_pop(label) AS constant_mse"
    )
    metrics = errors.first().asDict()
    for score_col in ("model", "prior_days"):
        evaluator = BinaryClassificationEvaluator(rawPredictionCol=score_col, numBins=0)
        metrics[f"{score_col}_auc"] = (
            evaluator.evaluate(labelled) if metrics["constant_mse"] else None
        )
    return metrics


def _with_features(examples: DataFrame) -> DataFrame:
    assembler = VectorAssembler(
        inputCols=[*_FEATURES, "throwaway_address"], outputCol="features"
    )
    return assembler.transform(examples)
