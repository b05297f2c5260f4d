"""Ready-made runs over a folder of shop tables.

Each function takes a session and a folder holding ``shop_users``,
``shop_events``, ``shop_orders`` and ``metrics_snapshot`` and runs one
operator or job with the parameters of the shop's standard schedule: the
run of 2025-11-15 at 00:05, the mart range 2024-06-01 to 2026-01-31, and
the report sizes the dashboard uses. They are what a scheduler would call;
the operators themselves take any parameters.

Runs that write put their output in a fresh folder under the shared
checkpoint folder (``spark.checkpoint.dir``) and return what they stored,
read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.operators import approx, dashboard, engagement, lateness, mart, profiles, properties, quality, reports
from martlet.operators.events import deduplicate_events as _deduplicate_events
from martlet.plans import dashboard as dashboard_job
from martlet.plans import layout, outlook, practice, rebuild
from martlet.plans import reports as report_jobs
from martlet.sinks.storage import fresh_dir
from martlet.sources.tables import EVENTS, MART, ORDERS, USERS, ShopTables
from martlet.streaming import counts as stream_counts
from martlet.streaming import ingest as stream_ingest
from martlet.streaming import lateness as stream_lateness
from martlet.streaming import mart as stream_mart

AS_OF = dt.date(2025, 11, 15)
RUN_TS = dt.datetime(2025, 11, 15, 0, 5, 0)
RANGE_START = dt.date(2024, 6, 1)
RANGE_END = dt.date(2026, 1, 31)
STORED_RANGE_END = dt.date(2025, 12, 31)
LAST_REFRESH = dt.datetime(2025, 11, 10, 0, 0, 0)


def _t(spark: SparkSession, folder: str) -> ShopTables:
    return ShopTables(spark, folder)


# Reports -----------------------------------------------------------------

def table_preview(spark, folder):
    return reports.table_preview(_t(spark, folder).orders, "order_id", 10)


def table_row_counts(spark, folder):
    t = _t(spark, folder)
    return reports.table_row_counts({USERS: t.users, EVENTS: t.events, ORDERS: t.orders})


def load_status(spark, folder):
    t = _t(spark, folder)
    return reports.load_status(t.users, t.events, t.orders)


def users_by_country(spark, folder):
    return reports.users_by_country(_t(spark, folder).users)


def premium_by_country(spark, folder):
    return reports.premium_by_country(_t(spark, folder).users, 10)


def yesterday_events_by_type(spark, folder):
    return reports.yesterday_events_by_type(_t(spark, folder).events, AS_OF)


def event_distribution(spark, folder):
    return reports.event_distribution(_t(spark, folder).events, AS_OF, 7)


def top_active_users(spark, folder):
    t = _t(spark, folder)
    return reports.top_active_users(t.events, t.users, AS_OF, 7, 10)


def top_order_days(spark, folder):
    return reports.top_order_days(_t(spark, folder).orders, 5)


def monthly_revenue(spark, folder):
    return reports.monthly_revenue(_t(spark, folder).orders, "completed", "USD")


def monthly_revenue_by_currency(spark, folder):
    return reports.monthly_revenue_by_currency(_t(spark, folder).orders)


def avg_order_by_country(spark, folder):
    t = _t(spark, folder)
    return reports.avg_order_by_country(t.orders, t.users)


def platform_conversion(spark, folder):
    t = _t(spark, folder)
    return reports.platform_conversion(t.events, t.orders)


def daily_user_report(spark, folder):
    t = _t(spark, folder)
    return report_jobs.daily_user_report(t.events, t.users, AS_OF, fresh_dir(spark, "daily-user-report")).results["premium_by_country"]


def event_activity_report(spark, folder):
    t = _t(spark, folder)
    run = report_jobs.event_activity_report(t.events, t.users, AS_OF, 7, 10, fresh_dir(spark, "event-activity-report"))
    if "event_distribution" in run.failures:
        raise run.failures["event_distribution"]
    return run.results["event_distribution"]


def rerun_activity_reports(spark, folder):
    t = _t(spark, folder)
    run = report_jobs.rerun_activity_reports(t.events, t.users, RANGE_START, RANGE_END, fresh_dir(spark, "activity-reports"))
    if "event_distribution" in run.failures:
        raise run.failures["event_distribution"]
    return run.results["event_distribution"]


# Users and their visits --------------------------------------------------------

def build_user_profiles(spark, folder):
    t = _t(spark, folder)
    return rebuild.store_user_profiles(t.users, t.events, t.orders, fresh_dir(spark, "user-profiles"))


def attribute_orders_to_visits(spark, folder):
    t = _t(spark, folder)
    return profiles.attribute_orders(t.orders, t.events)


def flatten_event_properties(spark, folder):
    return properties.flatten_properties(_t(spark, folder).events)


def publish_practice_data(spark, folder):
    t = _t(spark, folder)
    return practice.publish_practice_data(t.users, t.events, t.orders, fresh_dir(spark, "practice-data"))


# Outlook -----------------------------------------------------------------------

def forecast_daily_metrics(spark, folder):
    t = _t(spark, folder)
    return outlook.store_forecast(t.users, t.events, t.orders, fresh_dir(spark, "forecast"), AS_OF)


def score_likely_buyers(spark, folder):
    t = _t(spark, folder)
    return outlook.score_likely_buyers(t.users, t.events, t.orders, fresh_dir(spark, "likely-buyers"), AS_OF)


# Engagement ------------------------------------------------------------------

def daily_active_users(spark, folder):
    return engagement.daily_active_users(_t(spark, folder).events, RANGE_START, RANGE_END)


def conversion_funnel(spark, folder):
    return engagement.conversion_funnel(_t(spark, folder).events, AS_OF, 7)


def session_summary(spark, folder):
    return engagement.session_summary(_t(spark, folder).events, RANGE_START, RANGE_END)


def signup_cohort_retention(spark, folder):
    t = _t(spark, folder)
    return engagement.signup_cohort_retention(t.users, t.events)


# Approximate reports -------------------------------------------------------

def approx_event_distribution(spark, folder):
    return approx.approx_event_distribution(_t(spark, folder).events, AS_OF, 7)


def approx_platform_active_users(spark, folder):
    return approx.approx_platform_active_users(_t(spark, folder).events)


def approx_top_active_users(spark, folder):
    t = _t(spark, folder)
    return approx.approx_top_active_users(t.events, t.users, AS_OF, 7, 10)


# Mart ----------------------------------------------------------------------

def cumulative_users(spark, folder):
    return mart.cumulative_users(_t(spark, folder).users, RANGE_START, RANGE_END)


def daily_metrics_day(spark, folder):
    t = _t(spark, folder)
    return mart.daily_metrics_day(t.users, t.events, t.orders, AS_OF)


def daily_metrics_range(spark, folder):
    t = _t(spark, folder)
    return mart.daily_metrics(t.users, t.events, t.orders, RANGE_START, RANGE_END)


def daily_metrics_all_orders(spark, folder):
    t = _t(spark, folder)
    return mart.daily_metrics(t.users, t.events, t.orders, RANGE_START, RANGE_END, avg_scope="all")


def stale_mart_days(spark, folder):
    t = _t(spark, folder)
    return mart.stale_mart_days(t.mart, t.users, t.events, t.orders, RANGE_START, STORED_RANGE_END)


def rebuild_mart_from_landed_data(spark, folder):
    t = _t(spark, folder)
    return rebuild.rebuild_mart(t.users, t.events, t.orders, fresh_dir(spark, "rebuild-mart"), RANGE_START, RANGE_END, RUN_TS)


# Dashboard and mart summaries ----------------------------------------------

def revenue_by_day(spark, folder):
    return dashboard.revenue_by_day(_t(spark, folder).mart)


def new_users_by_day(spark, folder):
    return dashboard.new_users_by_day(_t(spark, folder).mart)


def total_users(spark, folder):
    return dashboard.total_users(_t(spark, folder).users)


def top_revenue_days(spark, folder):
    return dashboard.top_revenue_days(_t(spark, folder).mart, 10)


def orders_by_category(spark, folder):
    return dashboard.orders_by_category(_t(spark, folder).orders)


def mart_summary(spark, folder):
    return dashboard.mart_summary(_t(spark, folder).mart)


def mart_summary_active(spark, folder):
    return dashboard.mart_summary_active(_t(spark, folder).mart)


def mart_first_days(spark, folder):
    return dashboard.mart_first_days(_t(spark, folder).mart, 20)


def mart_latest_days(spark, folder):
    return dashboard.mart_latest_days(_t(spark, folder).mart, 10)


def build_dashboard_datasets(spark, folder):
    t = _t(spark, folder)
    return dashboard_job.build_dashboard_datasets(t.mart, t.users, t.orders, fresh_dir(spark, "dashboard"))


# Checks ----------------------------------------------------------------------

def check_mart_fresh(spark, folder):
    findings = quality.check_mart_fresh(_t(spark, folder).mart, AS_OF)
    quality.raise_if_not_fresh(findings)
    return findings


def check_mart_invariants(spark, folder):
    return quality.check_mart_invariants(_t(spark, folder).mart)


def check_primary_keys(spark, folder):
    t = _t(spark, folder)
    return quality.check_primary_keys([
        (USERS, "user_id", t.users), (EVENTS, "event_id", t.events),
        (ORDERS, "order_id", t.orders), (MART, "report_date", t.mart),
    ])


def check_foreign_keys(spark, folder):
    t = _t(spark, folder)
    return quality.check_foreign_keys([(EVENTS, t.events), (ORDERS, t.orders)], t.users)


def check_columns(spark, folder):
    t = _t(spark, folder)
    return quality.check_columns({USERS: t.users, EVENTS: t.events, ORDERS: t.orders})


def quarantine_invalid_events(spark, folder):
    t = _t(spark, folder)
    out = fresh_dir(spark, "quarantine-events")
    return layout.quarantine_invalid_events(t.events, t.users, f"{out}/clean", f"{out}/quarantine")


def quarantine_invalid_orders(spark, folder):
    t = _t(spark, folder)
    out = fresh_dir(spark, "quarantine-orders")
    return layout.quarantine_invalid_orders(t.orders, t.users, f"{out}/clean", f"{out}/quarantine")


# Events as landed ------------------------------------------------------------

def deduplicate_events(spark, folder):
    return _deduplicate_events(_t(spark, folder).events)


def late_events_by_day(spark, folder):
    return lateness.late_events_by_day(_t(spark, folder).events)


def cluster_events_by_day(spark, folder):
    return layout.cluster_events_by_day(_t(spark, folder).events, fresh_dir(spark, "events-by-day"))


def cluster_orders_by_day(spark, folder):
    return layout.cluster_orders_by_day(_t(spark, folder).orders, fresh_dir(spark, "orders-by-day"))


# Streams -----------------------------------------------------------------------

def stream_events_ingest(spark, folder):
    t = _t(spark, folder)
    out = fresh_dir(spark, "ingest")
    return stream_ingest.ingest_events(spark, t.path(EVENTS), f"{out}/events", f"{out}/checkpoint")


def stream_daily_event_counts(spark, folder):
    t = _t(spark, folder)
    out = fresh_dir(spark, "event-counts")
    return stream_counts.stream_daily_event_counts(
        spark, t.path(EVENTS), f"{out}/events", f"{out}/counts", f"{out}/checkpoint")


def stream_daily_metrics(spark, folder):
    t = _t(spark, folder)
    out = fresh_dir(spark, "stream-mart")
    return stream_mart.stream_daily_metrics(
        spark, t.users, t.path(EVENTS), t.path(ORDERS), out, RANGE_START, RANGE_END, f"{out}/checkpoint")


def stream_event_counts_with_lateness_bound(spark, folder):
    t = _t(spark, folder)
    out = fresh_dir(spark, "bounded-counts")
    return stream_lateness.stream_event_counts_with_lateness_bound(
        spark, t.path(EVENTS), f"{out}/counts", f"{out}/checkpoint", "2 days")
