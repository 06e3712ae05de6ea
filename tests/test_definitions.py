"""Tests that every plan with a SQL definition returns the same rows as its reference query."""

import pytest

from passerby.plans.catalog import PLANS
from passerby.plans.definitions import list_sql_plans, load_plan_sql
from tests.support import assert_same_rows, run_sql, side_by_side

PUBLISHED_METRIC_PLANS = [
    f"{metric}_{mode}"
    for metric in ("day_visits", "hour_visits", "dwell_traffic", "new_old_devices")
    for mode in ("stream", "backfill")
]


@pytest.fixture(scope="module")
def on_awkward_rows(request, spark, awkward_dir):
    with side_by_side(
        request, lambda plan: PLANS[plan](spark.newSession(), awkward_dir).collect()
    ) as futures:
        yield futures


@pytest.fixture(scope="module")
def on_the_sample(request, spark, sample_dir):
    with side_by_side(
        request, lambda plan: PLANS[plan](spark.newSession(), sample_dir).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("plan", list_sql_plans())
def test_plan_matches_reference_sql_on_edge_cases(on_awkward_rows, awkward_dir, plan):
    expected = run_sql(awkward_dir, load_plan_sql(plan))
    assert expected
    assert_same_rows(on_awkward_rows[plan].result(), expected)
