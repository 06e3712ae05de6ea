"""Tests that splitting hot keys preserves results and distributes their rows across partitions."""

import pytest
from pyspark.sql.functions import spark_partition_id

from passerby.keys import SENSOR_DEVICE, VISITOR
from passerby.operators import arrivals, hot_keys
from passerby.operators.hot_keys import HotKeys
from passerby.operators.lines import get_valid_lines
from passerby.plans.catalog import PLANS
from passerby.plans.definitions import load_plan_sql
from passerby.sources.tables import read_table
from tests.support import assert_same_rows, create_df, run_sql, side_by_side

LINES = 90_000
SKEW_SPLITTING_PLANS = {
    "running_dwell": {},
    "flag_new_sightings": {},
    "per_batch_dwell_traffic": {},
    "late_lines_report": {},
    "running_visit_counts_stream": {"batches": 3},
}


@pytest.fixture(scope="module")
def with_split_keys(request, spark, awkward_dir):
    """Return each plan's rows, using enough shuffle partitions that several small keys are detected as hot."""

    def run_plan(plan):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", 100)
        assert (
            len(
                HotKeys.find(
                    read_table(session, awkward_dir, "feed_lines"), VISITOR
                ).hashes
            )
            > 3
        )
        return PLANS[plan](session, awkward_dir, **SKEW_SPLITTING_PLANS[plan]).collect()

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(hot_keys, "MIN_HOT_LINES", 1)
        patch.setattr(hot_keys, "SAMPLED_FRACTION", 0.5)
        with side_by_side(request, run_plan) as futures:
            return {plan: future.result() for plan, future in futures.items()}


@pytest.fixture(scope="module")
def skewed_feed(spark):
    """Return a 16-partition feed in which every third line is a duplicate with the same arrival time."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 16)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session.range(LINES, numPartitions=16).selectExpr(
        "id AS line_id",
        "TIMESTAMP_NTZ '2025-04-01 12:00:00' AS received_at",
        r"concat('s1\t2025-04-01 11:00:00\t', IF(id % 3 = 0, 'copied', STRING(id))) AS line",
    )


def get_largest_partition_share(df, column):
    """Return the largest partition's fraction of rows. Selects ``column`` so Spark cannot prune its window."""
    partition_ids = df.select(spark_partition_id().alias("task"), column).toPandas()[
        "task"
    ]
    assert len(partition_ids) == LINES
    return partition_ids.value_counts(normalize=True).max()


@pytest.mark.parametrize("plan", SKEW_SPLITTING_PLANS)
def test_results_with_split_keys_match_reference_sql(
    with_split_keys, awkward_dir, plan
):
    assert_same_rows(with_split_keys[plan], run_sql(awkward_dir, load_plan_sql(plan)))


def test_only_skewed_key_is_detected_as_hot(skewed_feed):
    hot_lines = get_valid_lines(skewed_feed).where(
        HotKeys.find(skewed_feed, SENSOR_DEVICE).is_hot()
    )
    assert_same_rows(hot_lines.groupBy("device_mac").count(), [("copied", LINES // 3)])


def test_running_dwell_distributes_duplicates_across_partitions(skewed_feed):
    assert (
        get_largest_partition_share(
            arrivals.running_dwell(skewed_feed), "sightings_so_far"
        )
        < 0.15
    )


def test_flag_new_sightings_distributes_duplicates_across_partitions(skewed_feed):
    history = create_df(
        skewed_feed.sparkSession, "device_history", [("s1", "copied", None, None)]
    )
    assert (
        get_largest_partition_share(
            arrivals.flag_new_sightings(skewed_feed, history), "registers"
        )
        < 0.15
    )


def test_running_counts_distribute_duplicates_and_resume_from_prior_counts(skewed_feed):
    schema = "sensor_mac STRING, visit_date STRING, device_mac STRING, visit_hour STRING, sightings BIGINT"
    prior_counts = [
        ("s1", "2025-04-01", "copied", "10", 5),
        ("s1", "2025-04-01", "copied", "11", 2),
    ]
    counts = arrivals.running_counts(
        skewed_feed, create_df(skewed_feed.sparkSession, schema, prior_counts)
    )
    assert get_largest_partition_share(counts, "day_count") < 0.15
    offsets = counts.where("device_mac = 'copied'").selectExpr(
        "day_count - line_id DIV 3", "hour_count - line_id DIV 3"
    )
    assert_same_rows(offsets.distinct(), [(8, 3)])
