"""Datasets behind the daily-metrics dashboard, and summaries of the stored mart.

These read the stored mart as it stands: missing days stay missing and
stored NULL measures stay NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.exact import exact_mean
from martlet.schemas import MART_COLUMNS


def revenue_by_day(mart: DataFrame) -> DataFrame:
    """``report_date, total_revenue``: revenue summed at day grain (line chart)."""
    return (
        mart.groupBy("report_date").agg(F.sum("total_revenue").alias("total_revenue"))
        .orderBy("report_date")
    )


def new_users_by_day(mart: DataFrame) -> DataFrame:
    """``report_date, new_users``: sign-ups summed at day grain (line chart)."""
    return (
        mart.groupBy("report_date").agg(F.sum("new_users").cast("bigint").alias("new_users"))
        .orderBy("report_date")
    )


def total_users(users: DataFrame) -> DataFrame:
    """One row: how many users are registered (headline number)."""
    return users.agg(F.count(F.lit(1)).alias("total_users"))


def top_revenue_days(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stored days with the most revenue; ties go to the earlier day."""
    return (
        mart.filter(F.col("total_revenue").isNotNull())
        .select("report_date", "total_revenue")
        .orderBy(F.desc("total_revenue"), F.asc("report_date"))
        .limit(n)
    )


def orders_by_category(orders: DataFrame) -> DataFrame:
    """``product_category, total_orders`` for every stored category value (bar chart)."""
    return (
        orders.groupBy("product_category").agg(F.count(F.lit(1)).alias("total_orders"))
        .orderBy(F.desc("total_orders"), F.asc_nulls_last("product_category"))
    )


def mart_summary(mart: DataFrame) -> DataFrame:
    """One row over all stored days: count, first and last day, mean daily revenue.

    Idle days with revenue 0 lower the mean; NULL revenue is skipped.
    """
    return mart.agg(
        F.count(F.lit(1)).alias("total_days"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        exact_mean(F.sum("total_revenue"), F.count("total_revenue"), 2, "decimal(12,2)").alias("avg_daily_revenue"),
    )


def mart_summary_active(mart: DataFrame) -> DataFrame:
    """One row over stored days with orders: count, first and last day, mean revenue and sign-ups."""
    return mart.filter(F.col("total_orders") > 0).agg(
        F.count(F.lit(1)).alias("total_days"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        exact_mean(F.sum("total_revenue"), F.count("total_revenue"), 2, "decimal(12,2)").alias("avg_daily_revenue"),
        exact_mean(F.sum("new_users"), F.count("new_users"), 1, "decimal(20,1)").alias("avg_daily_new_users"),
    )


def mart_first_days(mart: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` earliest stored rows, every column as stored."""
    return mart.select(*MART_COLUMNS).orderBy(F.asc("report_date")).limit(n)


def mart_latest_days(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest stored rows, every column as stored."""
    return mart.select(*MART_COLUMNS).orderBy(F.desc("report_date")).limit(n)
