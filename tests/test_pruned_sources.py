"""On the de-duplicated, day-partitioned events table, reports prune day folders and agree with raw input."""

import pytest
from pyspark.sql import functions as F

from martlet.operators import approx, engagement, mart, reports
from martlet.operators.events import deduplicate_events
from martlet.plans.layout import cluster_orders_by_day
from martlet.sources.tables import ShopTables
from tests.compare import data_dir

AS_OF = "2025-11-15"


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    t = ShopTables(spark, data_dir("sf0.01"))
    root = tmp_path_factory.mktemp("stored")
    (deduplicate_events(t.events).withColumn("event_day", F.to_date("event_date"))
     .write.partitionBy("event_day").parquet(str(root / "events")))
    orders = cluster_orders_by_day(t.orders, str(root / "orders"))
    return t, spark.read.parquet(str(root / "events")), orders


def same(a, b):
    return sorted(tuple(r) for r in a.collect()) == sorted(tuple(r) for r in b.collect())


def test_reports_agree(stored):
    t, events, _ = stored
    assert same(reports.yesterday_events_by_type(events, AS_OF, deduplicated=True),
                reports.yesterday_events_by_type(t.events, AS_OF))
    assert same(reports.event_distribution(events, AS_OF, deduplicated=True),
                reports.event_distribution(t.events, AS_OF))
    assert same(reports.top_active_users(events, t.users, AS_OF, deduplicated=True),
                reports.top_active_users(t.events, t.users, AS_OF))
    assert same(engagement.session_summary(events, "2025-10-01", "2025-10-31", deduplicated=True),
                engagement.session_summary(t.events, "2025-10-01", "2025-10-31"))
    assert same(engagement.daily_active_users(events, "2025-10-01", "2025-10-31", deduplicated=True),
                engagement.daily_active_users(t.events, "2025-10-01", "2025-10-31"))
    a = approx.approx_event_distribution(events, AS_OF, deduplicated=True).select("event_type", "event_count")
    assert same(a, approx.approx_event_distribution(t.events, AS_OF).select("event_type", "event_count"))


def test_mart_day_agrees_and_prunes(stored):
    t, events, orders = stored
    pruned = mart.daily_metrics_day(t.users, events, orders, AS_OF, events_deduplicated=True)
    assert same(pruned, mart.daily_metrics_day(t.users, t.events, t.orders, AS_OF))
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_day" in plan
    assert "PartitionFilters: [isnotnull(order_day" in plan
