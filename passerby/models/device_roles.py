"""Classify devices as visitors, staff phones or installed equipment from their presence patterns."""

from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, expr, get, lit, substring

from passerby.functions.times import date_of
from passerby.operators.visitors import (
    filter_complete_sightings,
    dwell_minutes,
    active_hours_bitmask,
    presence_aggregates,
)
from passerby.session import get_shuffle_partitions

ROLES = ["visitor", "staff", "fixture"]

# Hold out labelled devices whose MAC address ends in one of these digits (about 25%).
HOLDOUT_SUFFIXES = ["0", "1", "2", "3"]

_FEATURES = {
    "days": "count(*)",
    "long_days": "count_if(dwell >= 240)",
    "mean_dwell": "sum(dwell) / count(*)",
    "longest_dwell": "max(dwell)",
    "sightings_per_hour": "sum(sightings) / sum(bit_count(hours_heard))",
    "hours_per_day": "sum(bit_count(hours_heard)) / count(*)",
    "hours_of_the_clock": "bit_count(bit_or(hours_heard))",
}


def build_device_examples(sightings: DataFrame, tags: DataFrame) -> DataFrame:
    """Return one row per observed device with its features, ``tag`` (if its role tags agree) and ``held_out`` flag."""
    labels = (
        tags.filter(col("tag").isin(ROLES))
        .groupBy("device_mac")
        .agg(expr("IF(min(tag) = max(tag), min(tag), NULL) AS tag"))
    )
    is_held_out = col("tag").isNotNull() & substring("device_mac", -1, 1).isin(
        HOLDOUT_SUFFIXES
    )
    return (
        filter_complete_sightings(sightings)
        .groupBy("device_mac", date_of("seen_at"))
        .agg(*presence_aggregates(), active_hours_bitmask())
        .withColumn("dwell", dwell_minutes())
        .groupBy("device_mac")
        .agg(*[expr(f"{sql} AS {name}") for name, sql in _FEATURES.items()])
        .join(labels, "device_mac", "left")
        .withColumn("held_out", is_held_out)
    )


def train(examples: DataFrame) -> RandomForestClassificationModel | None:
    """Fit a random forest with balanced class weights, or return None if there are no training examples."""
    training = examples.filter("tag IS NOT NULL AND NOT held_out")
    class_counts = dict(training.groupBy("tag").count().collect())
    if not class_counts:
        return None
    class_weights = lit(
        [max(class_counts.values()) / class_counts.get(role, 1) for role in ROLES]
    )
    label = (array_position(lit(ROLES), col("tag")) - 1).cast("int")
    # Bootstrap sampling depends on row position, so fix the partitioning and sort order for reproducibility.
    prepared = (
        _with_features(
            training.repartition(
                get_shuffle_partitions(training.sparkSession), "device_mac"
            )
        )
        .sortWithinPartitions("device_mac")
        .withColumns({"label": label, "weight": get(class_weights, label)})
        .withMetadata("label", {"ml_attr": {"type": "nominal", "vals": ROLES}})
    )
    classifier = RandomForestClassifier(
        numTrees=30, maxDepth=5, minInstancesPerNode=2, weightCol="weight", seed=1
    )
    return classifier.fit(prepared)


def predict(
    model: RandomForestClassificationModel | None, examples: DataFrame
) -> DataFrame:
    """Add the predicted ``role``. If ``model`` is None, every device defaults to visitor."""
    if model is None:
        return examples.withColumn("role", lit(ROLES[0]))
    role = get(lit(ROLES), col("prediction").cast("int"))
    return model.transform(_with_features(examples)).select(
        *examples.columns, role.alias("role")
    )


def evaluate(predictions: DataFrame) -> dict[str, float | None]:
    """Compute per-role recall on the holdout set."""
    recalls = [
        expr(f"avg(IF(tag = '{role}', INT(role = tag), NULL)) AS {role}_recall")
        for role in ROLES
    ]
    return predictions.filter("held_out").agg(*recalls).first().asDict()


def _with_features(examples: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(_FEATURES), outputCol="features").transform(
        examples
    )
