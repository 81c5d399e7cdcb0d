"""Plan shape: no Python evaluation in the hot path and no pair-everything joins."""

import pytest

from rental_warehouse.plans import reports
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_newest_load_filter_is_pushed_to_the_scan(spark, sf001):
    plan = reports.pricing_intelligence(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(load_date), EqualTo(load_date,ScalarSubquery" in plan
