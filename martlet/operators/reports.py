"""Engagement, revenue and conversion reports over users, events and orders.

Text is grouped exactly as stored: case, blanks and spelling matter, and NULL
forms a group of its own. Ties in every ranked report are broken by the
group key, ascending with NULL last, so results are determined.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.exact import exact_mean, exact_ratio
from martlet.functions.time import as_date, day_of, day_start
from martlet.operators.events import events_between, events_since

COMPLETED = "completed"


def table_preview(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest ``key``, every column unchanged (a top-n, not a sort)."""
    return df.orderBy(F.asc_nulls_last(key)).limit(n)


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name, row_count``: stored rows of each table, repeats and NULLs included."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def load_status(users: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row: ``Database initialized: U users, E events, O orders`` from the stored counts."""
    counts = table_row_counts({"users": users, "events": events, "orders": orders})

    def pick(name):
        return F.max(F.when(F.col("table_name") == name, F.col("row_count"))).cast("string")

    return counts.agg(
        F.concat(
            F.lit("Database initialized: "), pick("users"), F.lit(" users, "),
            pick("events"), F.lit(" events, "), pick("orders"), F.lit(" orders"),
        ).alias("status")
    )


def users_by_country(users: DataFrame) -> DataFrame:
    """``country, total_users`` for every country value, largest first."""
    return (
        users.groupBy("country").agg(F.count(F.lit(1)).alias("total_users"))
        .orderBy(F.desc("total_users"), F.asc_nulls_last("country"))
    )


def premium_by_country(users: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` countries by users with ``premium_users`` and ``premium_pct`` (one decimal).

    A NULL ``is_premium`` is not premium. Over all time, no date filter.
    """
    return (
        users.groupBy("country")
        .agg(
            F.count(F.lit(1)).alias("total_users"),
            F.count_if(F.col("is_premium")).alias("premium_users"),
        )
        .select(
            "country", "total_users", "premium_users",
            exact_ratio(F.col("premium_users"), F.col("total_users"), 1, "decimal(4,1)", factor=100)
            .alias("premium_pct"),
        )
        .orderBy(F.desc("total_users"), F.asc_nulls_last("country"))
        .limit(n)
    )


def yesterday_events_by_type(events: DataFrame, as_of, deduplicated: bool = False) -> DataFrame:
    """``event_type, event_count`` for events dated in ``[as_of - 1 day, as_of)``."""
    d = as_date(as_of)
    yesterday = d - dt.timedelta(days=1)
    ev = events_between(events, day_start(yesterday), day_start(d), deduplicated, ["event_type"],
                        yesterday, yesterday)
    return (
        ev.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))
        .orderBy(F.desc("event_count"), F.asc_nulls_last("event_type"))
    )


def _window_first_day(as_of, days: int) -> dt.date:
    return as_date(as_of) - dt.timedelta(days=days)


def _window_start(as_of, days: int):
    return day_start(_window_first_day(as_of, days))


def event_distribution(events: DataFrame, as_of, days: int = 7, deduplicated: bool = False) -> DataFrame:
    """Per event type since ``as_of - days`` (no upper bound): events, distinct users, events per user.

    ``events_per_user`` is ``event_count / max(unique_users, 1)`` to one decimal.
    """
    ev = events_since(events, _window_start(as_of, days), deduplicated, ["user_id", "event_type"],
                      _window_first_day(as_of, days))
    return (
        ev.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("event_count"), F.count_distinct("user_id").alias("unique_users"))
        .select(
            "event_type", "event_count", "unique_users",
            exact_ratio(F.col("event_count"), F.greatest(F.col("unique_users"), F.lit(1)), 1, "decimal(21,1)")
            .alias("events_per_user"),
        )
        .orderBy(F.desc("event_count"), F.asc_nulls_last("event_type"))
    )


def user_type_counts(events: DataFrame) -> DataFrame:
    """``user_id, event_type, n``: events per user and type, for known (non-NULL) users.

    Reducing events to this grain before joining users keeps a hot user (a
    robot making a tenth of all events) from landing in one join task: after
    the map-side partial aggregate it is a handful of rows.
    """
    return (
        events.filter(F.col("user_id").isNotNull())
        .groupBy("user_id", "event_type").agg(F.count(F.lit(1)).alias("n"))
    )


def top_active_users(events: DataFrame, users: DataFrame, as_of, days: int = 7, n: int = 10,
                     deduplicated: bool = False) -> DataFrame:
    """The ``n`` most active ``(username, country)`` groups since ``as_of - days``.

    Events join users on ``user_id`` (NULL and unknown users drop out);
    namesakes in one country merge, as the report has always grouped by name.
    ``event_types_used`` counts distinct event types.
    """
    ev = events_since(events, _window_start(as_of, days), deduplicated, ["user_id", "event_type"],
                      _window_first_day(as_of, days))
    per_user = user_type_counts(ev)
    return (
        per_user.join(users.select("user_id", "username", "country"), "user_id", "inner")
        .groupBy("username", "country")
        .agg(F.sum("n").cast("bigint").alias("total_events"), F.count_distinct("event_type").alias("event_types_used"))
        .orderBy(F.desc("total_events"), F.asc_nulls_last("username"), F.asc_nulls_last("country"))
        .limit(n)
    )


def top_order_days(orders: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` calendar days with the most orders of any status; ties go to the earlier day."""
    return (
        orders.groupBy(day_of(F.col("order_date")).alias("order_day"))
        .agg(F.count(F.lit(1)).alias("total_orders"))
        .orderBy(F.desc("total_orders"), F.asc("order_day"))
        .limit(n)
    )


def _month(ts_col: str):
    return F.trunc(day_of(F.col(ts_col)), "month")


def monthly_revenue(orders: DataFrame, status: str = COMPLETED, currency: str = "USD") -> DataFrame:
    """``month, total_revenue``: exact revenue per calendar month for one status and currency.

    Both are matched exactly; months without such orders are absent.
    """
    return (
        orders.filter((F.col("status") == F.lit(status)) & (F.col("currency") == F.lit(currency)))
        .groupBy(_month("order_date").alias("month"))
        .agg(F.sum("amount").cast("decimal(20,2)").alias("total_revenue"))
        .orderBy("month")
    )


def monthly_revenue_by_currency(orders: DataFrame, status: str = COMPLETED) -> DataFrame:
    """``month, currency, total_revenue, orders`` for completed orders, never converted.

    Currency spellings stay separate (``USD``, ``usd`` and `` EUR`` are rows of their own).
    """
    return (
        orders.filter(F.col("status") == F.lit(status))
        .groupBy(_month("order_date").alias("month"), "currency")
        .agg(F.sum("amount").cast("decimal(20,2)").alias("total_revenue"), F.count(F.lit(1)).alias("orders"))
        .orderBy("month", F.asc_nulls_last("currency"))
    )


def avg_order_by_country(orders: DataFrame, users: DataFrame, status: str = COMPLETED) -> DataFrame:
    """``country, avg_order``: exact mean completed order per buyer country, largest first.

    Guest orders and unknown users drop out. Orders are first reduced to one
    row per buyer, so the join to users carries no hot keys. Amounts in
    different currencies are added unconverted.
    """
    per_buyer = (
        orders.filter((F.col("status") == F.lit(status)) & F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.sum("amount").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    )
    return (
        per_buyer.join(users.select("user_id", "country"), "user_id", "inner")
        .groupBy("country")
        .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
        .select("country", exact_mean(F.col("_sum"), F.col("_n"), 2, "decimal(10,2)").alias("avg_order"))
        .orderBy(F.desc("avg_order"), F.asc_nulls_last("country"))
    )


def platform_conversion(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Per platform: users with events, those of them with any order, and the share.

    A user counts on every platform they used and converts with an order of
    any status at any time. Every platform value of the events appears, with
    ``conversion_pct`` NULL when it has no known user.
    """
    active = events.select("platform", "user_id").distinct()
    buyers = (
        orders.filter(F.col("user_id").isNotNull()).select("user_id").distinct()
        .withColumn("_buyer", F.lit(True))
    )
    return (
        active.join(buyers, "user_id", "left")
        .groupBy("platform")
        .agg(
            F.count("user_id").alias("active_users"),
            F.count_if(F.col("_buyer") & F.col("user_id").isNotNull()).alias("ordering_users"),
        )
        .select(
            "platform", "active_users", "ordering_users",
            exact_ratio(F.col("ordering_users"), F.col("active_users"), 1, "decimal(4,1)", factor=100)
            .alias("conversion_pct"),
        )
        .orderBy(F.asc_nulls_last("platform"))
    )


__all__ = [
    "table_preview", "table_row_counts", "load_status", "users_by_country", "premium_by_country",
    "yesterday_events_by_type", "event_distribution", "top_active_users", "top_order_days",
    "monthly_revenue", "monthly_revenue_by_currency", "avg_order_by_country", "platform_conversion",
    "user_type_counts",
]
