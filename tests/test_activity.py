"""Totals of a user's day: large days are totalled apart, with the same result."""

import pytest
from convspark.plans.common import click_frame
from tests.compare import data_dir


def test_clicks_sent_once_are_not_shuffled(spark):
    plan = click_frame(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
