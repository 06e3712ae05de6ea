"""Tests that the Bloom filter has no false negatives and stays within its false positive rate."""

from collections import Counter

import pytest
from passerby.plans.live_figures import new_old_filtered_stream
from passerby.plans.upkeep import history_filter_errors, history_filter_probe
from tests.support import assert_same_rows, run_sql

VISITORS_SQL = """
    WITH $usable_lines, $flagged_lines
    SELECT DISTINCT sensor_mac, device_mac, visit_date, in_history, is_new FROM flagged_lines
"""
# Undersize the filter so that it produces false positives even on a small history.
UNDERSIZED_BLOOM_OPTIONS = {"capacity": 1, "error_rate": 0.3}


@pytest.fixture(scope="module")
def visitors(awkward_dir):
    return run_sql(awkward_dir, VISITORS_SQL)


@pytest.fixture(scope="module")
def answers(spark, awkward_dir):
    return {
        row[:2]: row.maybe_known
        for row in history_filter_probe(
            spark, awkward_dir, **UNDERSIZED_BLOOM_OPTIONS
        ).collect()
    }


def pairs(spark, id_range):
    df = spark.range(id_range.start, id_range.stop)
    return df.selectExpr("STRING(id % 3) AS sensor_mac", "STRING(id) AS device_mac")


def test_probe_covers_all_pairs_with_no_false_negatives(answers, visitors):
    in_history = {
        (sensor, device): is_known for sensor, device, _, is_known, _ in visitors
    }
    assert answers.keys() == in_history.keys()
    outcomes = {(in_history[pair], answers[pair]) for pair in answers}
    assert outcomes == {(True, True), (False, False), (False, True)}


def test_error_report_counts_false_positives(spark, awkward_dir, answers, visitors):
    counts = Counter(
        (sensor, answers[sensor, device])
        for sensor, device, *_, is_new in visitors
        if is_new
    )
    new_counts = {
        sensor: counts[sensor, True] + counts[sensor, False] for sensor, _ in counts
    }
    expected = [
        (sensor, n, counts[sensor, True], counts[sensor, True] / n)
        for sensor, n in new_counts.items()
    ]
    assert_same_rows(
        history_filter_errors(spark, awkward_dir, **UNDERSIZED_BLOOM_OPTIONS), expected
    )


def test_filtered_stream_misclassifies_exactly_the_false_positives(
    spark, awkward_dir, answers, visitors
):
    counts = Counter(
        (sensor, day, is_new and not answers[sensor, device])
        for sensor, device, day, _, is_new in visitors
    )
    expected = {
        (s, day, counts[s, day, True], counts[s, day, False]) for s, day, _ in counts
    }
    assert_same_rows(
        new_old_filtered_stream(
            spark, awkward_dir, batches=2, **UNDERSIZED_BLOOM_OPTIONS
        ),
        expected,
    )
