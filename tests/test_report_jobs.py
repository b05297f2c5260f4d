"""Scheduled report jobs and database seeding."""

import os

from pyspark.sql import functions as F

from martlet.plans import reports as report_jobs
from martlet.plans.initialize import initialize_shop_database
from martlet.sources.tables import ShopTables
from tests.compare import data_dir


def test_daily_user_report_writes_both_steps(spark, tmp_path):
    t = ShopTables(spark, data_dir("sf0.01"))
    run = report_jobs.daily_user_report(t.events, t.users, "2025-11-15", sink=str(tmp_path))
    assert sorted(os.listdir(tmp_path)) == ["premium_by_country", "yesterday_events_by_type"]
    assert run.results["premium_by_country"].count() == 10
    assert run.results["yesterday_events_by_type"].agg(F.sum("event_count")).first()[0] > 0


def test_event_activity_report_isolates_failures(spark):
    t = ShopTables(spark, data_dir("sf0.01"))
    broken_users = t.users.drop("country")
    run = report_jobs.event_activity_report(t.events, broken_users, "2025-11-15")
    assert set(run.failures) == {"top_active_users"}
    assert run.results["event_distribution"].count() > 0


def test_initialize_shop_database(spark, tmp_path):
    root = str(tmp_path / "shop")
    status = initialize_shop_database(spark, root, seed=3, n_users=500, n_events=4000, n_orders=2000,
                                      run_ts="2025-11-15 00:05:00")
    assert status.first()["status"] == "Database initialized: 500 users, 4000 events, 2000 orders"
    assert os.path.isdir(os.path.join(root, "sandbox"))
    days = [d for d in os.listdir(os.path.join(root, "shared_data", "events")) if d.startswith("event_day=")]
    assert len(days) > 100
    orders = spark.read.parquet(os.path.join(root, "shared_data", "orders"))
    assert orders.filter(F.col("order_day") != F.to_date("order_date")).count() == 0


def test_activity_report_stores_the_report_that_runs(spark, tmp_path):
    t = ShopTables(spark, data_dir("sf0.01"))
    # made up for the test: a user table whose country fails only when it is read
    failing = t.users.withColumn("country", F.raise_error(F.lit("unreadable")).cast("string"))
    run = report_jobs.event_activity_report(t.events, failing, "2025-11-15", sink=str(tmp_path))
    assert set(run.failures) == {"top_active_users"}
    assert spark.read.parquet(str(tmp_path / "event_distribution")).count() == run.results["event_distribution"].count() > 0
