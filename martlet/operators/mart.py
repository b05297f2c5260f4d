"""The daily-metrics mart: one row per calendar day.

For a day ``d``:

* ``total_users`` -- users with ``signup_date <= d`` (sign-ups before the range count);
* ``new_users`` -- users with ``signup_date = d``;
* ``total_events`` -- events dated on ``d``, each event once (its earliest-ingested row);
* ``total_orders`` -- orders dated on ``d``, any status;
* ``total_revenue`` -- exact sum of ``amount`` over ``d``'s orders whose status is
  exactly ``completed``, 0 if none;
* ``avg_order_amount`` -- exact mean of those amounts, rounded once half away from
  zero to cents, 0 if none.

Currencies are added as they are; the tables carry no exchange rates.

Plan shape: each source is filtered to the range and reduced to one row per
day with a partial (map-side) aggregate, so only per-day partial sums cross
the shuffle however many rows or hot users the facts hold. The per-day
results have at most one row per day of the range, a bound known before the
job runs, so they are broadcast into the joins with the day spine. The running
user total is a window over those day rows only.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.exact import exact_mean
from martlet.functions.time import as_date, day_of, day_start, days_between, next_day_start, prune_days
from martlet.operators.calendar import date_spine
from martlet.operators.events import first_ingested_within

# A day-level result has at most one row per day; below this many days it is
# broadcast (a million 64-byte rows is 64 MB).
BROADCAST_MAX_DAYS = 1_000_000

#: Up to so many days, events are first reduced to those with a copy in the range, whatever the table spans.
SHORT_DAYS = 7

COMPLETED = "completed"


def _day_sized(df: DataFrame, n_days: int) -> DataFrame:
    return F.broadcast(df) if n_days <= BROADCAST_MAX_DAYS else df


def cumulative_users(users: DataFrame, start, end) -> DataFrame:
    """User growth per day from ``start`` to ``end``: ``report_date, new_users, total_users``.

    Sign-ups before ``start`` are grouped onto ``start`` for the running total
    but not counted as new, so the total includes them. Each stored user row
    counts once. Empty when ``start > end``.
    """
    first, last = as_date(start), as_date(end)
    n = days_between(first, last)
    spark = users.sparkSession
    lo = F.lit(first)
    signup = F.col("signup_date")
    daily = (
        users.filter(signup <= F.lit(last))
        .groupBy(F.greatest(signup, lo).alias("report_date"))
        .agg(
            F.count(F.lit(1)).alias("_signed"),
            F.count_if(signup >= lo).alias("new_users"),
        )
    )
    running = Window.orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        date_spine(spark, first, last)
        .join(_day_sized(daily, n), "report_date", "left")
        .select(
            "report_date",
            F.coalesce("new_users", F.lit(0)).cast("bigint").alias("new_users"),
            F.coalesce("_signed", F.lit(0)).cast("bigint").alias("_signed"),
        )
        .select(
            "report_date", "new_users",
            F.sum("_signed").over(running).cast("bigint").alias("total_users"),
        )
    )


def events_per_day(events: DataFrame, start, end, deduplicated: bool = False) -> DataFrame:
    """``report_date, total_events``: events per day of the range, each event once."""
    lo, hi = day_start(start), next_day_start(end)
    if deduplicated:
        ev = prune_days(events, "event_day", start, end).select("event_id", "event_date").filter(
            (F.col("event_date") >= lo) & (F.col("event_date") < hi))
    else:
        ev = first_ingested_within(events, lo, hi, short=days_between(start, end) <= SHORT_DAYS)
    return (
        ev.groupBy(day_of(F.col("event_date")).alias("report_date"))
        .agg(F.count(F.lit(1)).alias("total_events"))
    )


def orders_per_day(orders: DataFrame, start, end, avg_scope: str = "completed") -> DataFrame:
    """``report_date, total_orders, total_revenue, avg_order_amount`` per day with orders.

    ``avg_scope="completed"`` averages the completed orders (the mart's
    definition); ``avg_scope="all"`` averages every order of the day,
    whatever its status.
    """
    if avg_scope not in ("completed", "all"):
        raise ValueError(f"avg_scope must be 'completed' or 'all', not {avg_scope!r}")
    completed = F.col("status") == F.lit(COMPLETED)
    agg = (
        prune_days(orders, "order_day", start, end).filter((F.col("order_date") >= day_start(start)) & (F.col("order_date") < next_day_start(end)))
        .groupBy(day_of(F.col("order_date")).alias("report_date"))
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.sum(F.when(completed, F.col("amount"))).alias("_revenue"),
            F.count_if(completed).alias("_completed"),
            F.sum("amount").alias("_all_amount"),
        )
    )
    if avg_scope == "completed":
        mean = exact_mean(F.col("_revenue"), F.col("_completed"), 2, "decimal(10,2)")
    else:
        mean = exact_mean(F.col("_all_amount"), F.col("total_orders"), 2, "decimal(10,2)")
    return agg.select(
        "report_date", "total_orders",
        F.coalesce(F.col("_revenue"), F.lit(0)).cast("decimal(12,2)").alias("total_revenue"),
        F.coalesce(mean, F.lit(0)).cast("decimal(10,2)").alias("avg_order_amount"),
    )


def daily_metrics(users: DataFrame, events: DataFrame, orders: DataFrame, start, end, *,
                  avg_scope: str = "completed", events_deduplicated: bool = False) -> DataFrame:
    """Mart rows for every day from ``start`` to ``end``, idle days included.

    ``avg_scope="all"`` gives the variant whose mean covers every order
    status. Set ``events_deduplicated`` when ``events`` already holds one row
    per event (then the date bounds prune its scan). Empty when ``start > end``.
    """
    first, last = as_date(start), as_date(end)
    n = days_between(first, last)
    growth = cumulative_users(users, first, last)
    ev = events_per_day(events, first, last, events_deduplicated)
    od = orders_per_day(orders, first, last, avg_scope)
    return (
        growth.join(_day_sized(ev, n), "report_date", "left")
        .join(_day_sized(od, n), "report_date", "left")
        .select(
            "report_date",
            "total_users",
            "new_users",
            F.coalesce("total_events", F.lit(0)).cast("bigint").alias("total_events"),
            F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
            F.coalesce("total_revenue", F.lit(0)).cast("decimal(12,2)").alias("total_revenue"),
            F.coalesce("avg_order_amount", F.lit(0)).cast("decimal(10,2)").alias("avg_order_amount"),
        )
        # The running-total window already holds the day rows in one partition,
        # so a local sort orders them without a sampling job and a range exchange.
        .coalesce(1)
        .sortWithinPartitions("report_date")
    )


def daily_metrics_day(users: DataFrame, events: DataFrame, orders: DataFrame, as_of, **kwargs) -> DataFrame:
    """Exactly one mart row, for the day before ``as_of``, even when nothing happened."""
    d = as_date(as_of) - dt.timedelta(days=1)
    return daily_metrics(users, events, orders, d, d, **kwargs)


def stale_mart_days(mart: DataFrame, users: DataFrame, events: DataFrame, orders: DataFrame,
                    start, end) -> DataFrame:
    """Days of the range whose stored row is absent or disagrees with a fresh computation.

    ``status`` is ``missing`` or ``different``; a stored NULL measure counts as
    different and ``created_at`` is ignored. Matching days are not returned.
    """
    first, last = as_date(start), as_date(end)
    fresh = daily_metrics(users, events, orders, first, last)
    measures = ["total_users", "new_users", "total_events", "total_orders", "total_revenue", "avg_order_amount"]
    stored = mart.filter(F.col("report_date").between(F.lit(first), F.lit(last))).select(
        "report_date", F.lit(True).alias("_stored"), *[F.col(m).alias(f"_s_{m}") for m in measures]
    )
    differs = None
    for m in measures:
        cond = ~F.col(m).eqNullSafe(F.col(f"_s_{m}"))
        differs = cond if differs is None else (differs | cond)
    status = F.when(F.col("_stored").isNull(), F.lit("missing")).when(differs, F.lit("different"))
    n = days_between(first, last)
    return (
        fresh.join(_day_sized(stored, n), "report_date", "left")
        .select("report_date", status.alias("status"))
        .filter(F.col("status").isNotNull())
        .orderBy("report_date")
    )
