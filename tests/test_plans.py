"""Physical plans stay JVM-side, prune columns at the scan and never form cartesian products."""

from __future__ import annotations

import pytest
from conftest import data_dir

from ridelens.plans import daily, reports

QUERIES = [
    daily.day_summary,
    daily.chain,
    daily.chain_range,
    daily.cohort_rate_range,
    daily.trips_with_age,
    reports.busiest_routes,
    reports.route_percentiles,
    reports.added_riders,
    reports.daily_cohort_curve,
    reports.feed_profile,
    reports.heavy_hitter_routes,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_plan_shape(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_day_filter_and_columns_reach_the_scan(spark):
    plan = _plan(daily.day_summary(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(start_date), EqualTo(start_date,2025-04-10)]" in plan
    assert "start_timestamp" not in plan.split("ReadSchema:")[1].split("\n")[0]


@pytest.mark.parametrize(
    "query", [daily.first_seen_all, daily.day_summary, reports.daily_active, reports.station_balance],
    ids=lambda q: q.__name__,
)
def test_per_key_work_combines_before_the_shuffle(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    before_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "partial_" in before_shuffle
