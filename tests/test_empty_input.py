"""Tests that every plan returns an empty result, without errors, when the input tables are empty."""

import pytest

from passerby.plans.catalog import PLANS
from tests.support import side_by_side


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, empty_dir):
    with side_by_side(
        request, lambda plan: PLANS[plan](spark.newSession(), empty_dir).collect()
    ) as futures:
        yield futures


@pytest.mark.parametrize("plan", PLANS)
def test_plan_returns_no_rows(on_empty_tables, plan):
    assert on_empty_tables[plan].result() == []
