"""Writing the six datasets behind the daily-metrics dashboard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators import dashboard as dash
from martlet.operators.reports import users_by_country
from martlet.sinks.tables import write_dataset


def dashboard_datasets(mart: DataFrame, users: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    """The six chart datasets by name."""
    return {
        "revenue_by_day": dash.revenue_by_day(mart),
        "new_users_by_day": dash.new_users_by_day(mart),
        "users_by_country": users_by_country(users),
        "orders_by_category": dash.orders_by_category(orders),
        "total_users": dash.total_users(users),
        "top_revenue_days": dash.top_revenue_days(mart, 10),
    }


def build_dashboard_datasets(mart: DataFrame, users: DataFrame, orders: DataFrame, root: str) -> DataFrame:
    """Write each dataset as ``<root>/<name>`` (a rewrite replaces it whole); report rows written.

    Returns ``dataset, row_count`` with one row per dataset, counted from
    the stored datasets.
    """
    parts = []
    for name, df in dashboard_datasets(mart, users, orders).items():
        stored = write_dataset(df, f"{root.rstrip('/')}/{name}")
        parts.append(stored.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"),
                                                                               "row_count"))
    return reduce(DataFrame.unionByName, parts)
