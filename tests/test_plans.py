"""Physical plans: no nested-loop or cartesian joins, Python only for JSON checks, pruned scans."""

import pytest

from martlet import runs
from tests.compare import data_dir

LAZY = [
    "table_preview", "table_row_counts", "load_status", "users_by_country", "premium_by_country",
    "yesterday_events_by_type", "event_distribution", "top_active_users", "top_order_days",
    "monthly_revenue", "monthly_revenue_by_currency", "avg_order_by_country", "platform_conversion",
    "approx_event_distribution", "approx_platform_active_users", "approx_top_active_users",
    "cumulative_users", "daily_metrics_day", "daily_metrics_range", "daily_metrics_all_orders",
    "stale_mart_days", "revenue_by_day", "new_users_by_day", "total_users", "top_revenue_days",
    "orders_by_category", "mart_summary", "mart_summary_active", "mart_first_days", "mart_latest_days",
    "check_mart_invariants", "check_primary_keys", "check_foreign_keys", "check_columns",
    "deduplicate_events", "late_events_by_day", "daily_active_users", "session_summary", "conversion_funnel",
]
PYTHON_ALLOWED = {"check_columns"}


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY)
def test_plan_shape(spark, name):
    plan = plan_of(getattr(runs, name)(spark, data_dir("sf0.01")))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    has_python = "ArrowEvalPython" in plan or "BatchEvalPython" in plan
    assert has_python == (name in PYTHON_ALLOWED)


def test_window_bounds_reach_the_scan(spark):
    plan = plan_of(runs.yesterday_events_by_type(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<event_id:bigint,event_type:string,event_date:timestamp_ntz,ingested_at:timestamp_ntz>" \
        in plan
    plan = plan_of(runs.monthly_revenue(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(status), IsNotNull(currency), EqualTo(status,completed), EqualTo(currency,USD)]" \
        in plan
    plan = plan_of(runs.daily_metrics_range(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(order_date,2024-06-01T00:00)" in plan
