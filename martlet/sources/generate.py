"""Synthetic users, events and orders with the shop's value sets and shares.

Values are drawn from a keyed hash of ``(seed, column, id)`` instead of
``rand``, so the same seed gives the same rows whatever the partitioning
or the number of executors, and every row is computed independently in
parallel from ``spark.range``.

A draw ``u`` is uniform on [0, 1). A choice among ``k + 1`` values is
``round(u * k)``, as the seed data did it, which gives the first and the
last value half weight.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.time import ntz, run_timestamp

# The seed data's value sets, in the order the draws index them.
COUNTRIES = ["RU", "US", "DE", "FR", "UK", "BR", "IN", "JP", "KR", "PL"]
EVENT_TYPES = ["page_view", "click", "purchase", "signup", "search", "add_to_cart", "checkout"]
PLATFORMS = ["web", "ios", "android"]
CURRENCIES = ["USD", "EUR", "RUB"]
STATUSES = ["completed", "pending", "refunded", "cancelled"]
CATEGORIES = ["electronics", "clothing", "food", "books", "games", "software"]

SIGNUP_FIRST = dt.date(2024, 1, 1)
SIGNUP_DAYS = 730
ACTIVITY_START = dt.datetime(2024, 6, 1)
ACTIVITY_DAYS = 600

_BITS = 53


def uniform(seed: int, column: str, key: Column) -> Column:
    """A uniform draw on [0, 1) determined by ``seed``, ``column`` and the row ``key``."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(column), key)
    return F.pmod(h, F.lit(1 << _BITS)).cast("double") / float(1 << _BITS)


def rounded(u: Column, k: int) -> Column:
    """``round(u * k)`` as an int in ``0..k``; the two end values get half weight."""
    return F.rint(u * F.lit(float(k))).cast("int")


def pick(values: list[str], u: Column) -> Column:
    return F.element_at(F.array(*[F.lit(v) for v in values]), rounded(u, len(values) - 1) + 1)


def _ids(spark: SparkSession, n: int, partitions: int | None) -> DataFrame:
    return spark.range(1, n + 1, 1, partitions) if partitions else spark.range(1, n + 1)


def generate_users(spark: SparkSession, n: int = 10000, seed: int = 0, run_ts=None,
                   partitions: int | None = None) -> DataFrame:
    """``n`` users with ids 1..n, handle ``user_<id>``, one of ten countries, sign-up in 2024-2025, 30% premium."""
    run = run_timestamp(run_ts)
    i = F.col("id")
    name = F.concat(F.lit("user_"), i.cast("string"))
    return _ids(spark, n, partitions).select(
        i.alias("user_id"),
        name.alias("username"),
        F.concat(name, F.lit("@example.com")).alias("email"),
        pick(COUNTRIES, uniform(seed, "country", i)).alias("country"),
        F.date_add(F.lit(SIGNUP_FIRST), rounded(uniform(seed, "signup_date", i), SIGNUP_DAYS)).alias("signup_date"),
        (uniform(seed, "is_premium", i) > F.lit(0.7)).alias("is_premium"),
        ntz(run).alias("created_at"),
    )


def _user(seed: int, i: Column, n_users: int) -> Column:
    return (F.lit(1) + rounded(uniform(seed, "user_id", i), n_users - 1)).cast("bigint")


def generate_events(spark: SparkSession, n: int = 100000, n_users: int = 10000, seed: int = 0,
                    partitions: int | None = None) -> DataFrame:
    """``n`` events over 601 days from 2024-06-01: type, whole-second time, platform, a fresh session id."""
    i = F.col("id")
    when = (
        ntz(ACTIVITY_START)
        + F.make_dt_interval(rounded(uniform(seed, "event_day", i), ACTIVITY_DAYS), F.lit(0), F.lit(0),
                             rounded(uniform(seed, "event_second", i), 86400).cast("decimal(18,6)"))
    )
    return _ids(spark, n, partitions).select(
        i.alias("event_id"),
        _user(seed, i, n_users).alias("user_id"),
        pick(EVENT_TYPES, uniform(seed, "event_type", i)).alias("event_type"),
        when.cast("timestamp_ntz").alias("event_date"),
        pick(PLATFORMS, uniform(seed, "platform", i)).alias("platform"),
        F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit("session"), i.cast("string"))).alias("session_id"),
        F.lit("{}").alias("properties"),
    )


def generate_orders(spark: SparkSession, n: int = 50000, n_users: int = 10000, seed: int = 0,
                    partitions: int | None = None) -> DataFrame:
    """``n`` orders at midnight over 601 days from 2024-06-01, amounts 5.00..505.00, seed value sets."""
    i = F.col("id")
    day = rounded(uniform(seed, "order_day", i), ACTIVITY_DAYS)
    amount = F.round((uniform(seed, "amount", i) * F.lit(500.0) + F.lit(5.0)).cast("decimal(20,10)"), 2)
    return _ids(spark, n, partitions).select(
        i.alias("order_id"),
        _user(seed, i, n_users).alias("user_id"),
        (ntz(ACTIVITY_START) + F.make_dt_interval(day)).cast("timestamp_ntz").alias("order_date"),
        amount.cast("decimal(10,2)").alias("amount"),
        pick(CURRENCIES, uniform(seed, "currency", i)).alias("currency"),
        pick(STATUSES, uniform(seed, "status", i)).alias("status"),
        pick(CATEGORIES, uniform(seed, "product_category", i)).alias("product_category"),
    )
