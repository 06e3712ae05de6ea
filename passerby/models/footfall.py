"""Estimates site footfall with a regression calibrated against door counters."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Interaction, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, greatest, lit

from passerby.functions.addresses import is_random
from passerby.keys import SITE_DAY
from passerby.operators.visitors import dwell_minutes, aggregate_site_visitor_days

_DEVICE_COUNTS = {
    "devices": "true",
    "passers_by": "dwell >= 1",
    "lingering": "dwell >= 3",
    "shop_visitors": "dwell >= 10",
    "all_day": "dwell >= 240",
    "random_devices": "random",
    "random_passers_by": "random AND dwell >= 1",
}


def build_site_day_examples(
    sightings: DataFrame, sensors: DataFrame, sites: DataFrame, door_counts: DataFrame
) -> DataFrame:
    """Build one example per site and date with device counts, site kind and the ``counted_people`` label.

    The label is the day's maximum positive door count, or null if there is none: a day can have both a
    partial and a final reading, and a blocked counter reads 0.
    """
    daily_readings = door_counts.filter("people > 0").groupBy(
        "site_id", col("count_date").alias("seen_date")
    )
    return (
        aggregate_site_visitor_days(sightings, sensors)
        .withColumns({"dwell": dwell_minutes(), "random": is_random("device_mac")})
        .groupBy(*SITE_DAY)
        .agg(
            *[
                expr(f"count_if({sql}) AS {name}")
                for name, sql in _DEVICE_COUNTS.items()
            ]
        )
        .join(
            daily_readings.agg(F.max("people").alias("counted_people")),
            SITE_DAY,
            "left",
        )
        .join(sites.select("site_id", "kind"), "site_id", "left")
        .withColumn("kind", expr("coalesce(nullif(kind, ''), 'unknown')"))
    )


def train(examples: DataFrame, cutoff: date) -> PipelineModel | None:
    """Fit a linear regression of footfall on device counts, with a passer-by coefficient per site kind.

    Larger counts are noisier, so rows are weighted by the inverse of their device count. Returns None if
    there are fewer than two distinct label values before ``cutoff``.
    """
    training = _filter_labelled(examples).filter(col("seen_date") < cutoff)
    if not training.agg(expr("min(counted_people) < max(counted_people)")).first()[0]:
        return None
    stages = [
        StringIndexer(inputCol="kind", outputCol="kind_index", handleInvalid="keep"),
        Interaction(
            inputCols=["kind_index", "passers_by"], outputCol="passers_by_kind"
        ),
        VectorAssembler(
            inputCols=[*_DEVICE_COUNTS, "passers_by_kind"], outputCol="features"
        ),
        LinearRegression(
            labelCol="counted_people",
            weightCol="weight",
            fitIntercept=False,
            regParam=0.05,
        ),
    ]
    return Pipeline(stages=stages).fit(
        training.withColumn("weight", 1 / col("devices"))
    )


def predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """Add ``estimated_people``, falling back to one person per device if there is no model."""
    scored = (
        model.transform(examples)
        if model
        else examples.withColumn("prediction", col("devices"))
    )
    return scored.select(
        *examples.columns, greatest("prediction", lit(0.0)).alias("estimated_people")
    )


def evaluate(predictions: DataFrame, cutoff: date) -> dict[str, float | None]:
    """Return the MAE of the model and of a constant people-per-device baseline from ``cutoff`` onward."""
    labelled = _filter_labelled(predictions)
    training = labelled.filter(col("seen_date") < cutoff)
    people_per_device = training.agg(
        expr("sum(counted_people) / sum(devices)")
    ).scalar()
    estimates = {
        "model_mae": col("estimated_people"),
        "baseline_mae": col("devices") * people_per_device,
    }
    errors = labelled.filter(col("seen_date") >= cutoff).withColumns(
        {
            name: F.abs(value - col("counted_people"))
            for name, value in estimates.items()
        }
    )
    return errors.agg(*[avg(name).alias(name) for name in estimates]).first().asDict()


def _filter_labelled(examples: DataFrame) -> DataFrame:
    return examples.filter("counted_people IS NOT NULL")
