"""The mart and reports on a small hand-built shop with every edge case in a few rows.

Yesterday is a leap day; there are sign-ups before the range, events on the
midnight bounds, an anonymous event, namesakes, NULL groups and idle days.
"""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlet.operators import mart, reports
from martlet.schemas import EVENTS, ORDERS, USERS

D = dt.date
T = dt.datetime


@pytest.fixture(scope="module")
def shop(spark):
    users = spark.createDataFrame([
        (1, "ann", "a@x", "US", D(2024, 1, 10), True, None),
        (2, "bob", "b@x", "US", D(2024, 2, 27), False, None),
        (3, "bob", "c@x", "US", D(2024, 2, 29), None, None),
        (4, "dee", "d@x", "DE", D(2024, 2, 29), True, None),
        (5, "eli", "e@x", None, D(2024, 3, 1), False, None),
    ], USERS)
    ing = T(2024, 3, 10)
    events = spark.createDataFrame([
        (1, 1, "click", T(2024, 2, 22, 23, 59, 59), "web", None, "{}", ing),
        (2, 1, "click", T(2024, 2, 23, 0, 0, 0), "ios", None, "{}", ing),
        (3, 2, "click", T(2024, 2, 29, 0, 0, 0), "web", None, "{}", ing),
        (4, 3, "search", T(2024, 2, 29, 23, 59, 59), "web", None, "{}", ing),
        (5, None, "page_view", T(2024, 2, 29, 12, 0, 0), "android", None, "{}", ing),
        (6, 4, "click", T(2024, 3, 1, 0, 0, 0), None, None, "{}", ing),
        (7, 1, "click", T(2024, 3, 5, 8, 0, 0), "ios", None, "{}", ing),
        # a redelivered copy of event 3, landed later: it must not count again
        (3, 2, "click", T(2024, 2, 29, 0, 0, 0), "web", None, "{}", T(2024, 3, 11)),
    ], EVENTS)
    orders = spark.createDataFrame([
        (1, 1, T(2024, 1, 31), Decimal("100.00"), "USD", "completed", "books"),
        (2, 1, T(2024, 2, 29), Decimal("10.00"), "USD", "completed", "books"),
        (3, 4, T(2024, 2, 29), Decimal("10.01"), "EUR", "completed", "food"),
        (4, 2, T(2024, 2, 29), Decimal("40.00"), "USD", "refunded", "food"),
        (5, None, T(2024, 2, 27), Decimal("7.00"), "RUB", "pending", None),
        (6, 5, T(2024, 3, 1), Decimal("5.00"), "USD", None, "games"),
    ], ORDERS)
    return users, events, orders


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_mart_range(shop):
    users, events, orders = shop
    got = rows(mart.daily_metrics(users, events, orders, "2024-02-27", "2024-03-01"))
    assert got == [
        (D(2024, 2, 27), 2, 1, 0, 1, Decimal("0.00"), Decimal("0.00")),
        (D(2024, 2, 28), 2, 0, 0, 0, Decimal("0.00"), Decimal("0.00")),
        (D(2024, 2, 29), 4, 2, 3, 3, Decimal("20.01"), Decimal("10.01")),
        (D(2024, 3, 1), 5, 1, 1, 1, Decimal("0.00"), Decimal("0.00")),
    ]


def test_mart_all_orders_mean(shop):
    users, events, orders = shop
    got = [r[-1] for r in rows(mart.daily_metrics(users, events, orders, "2024-02-27", "2024-03-01",
                                                  avg_scope="all"))]
    assert got == [Decimal("7.00"), Decimal("0.00"), Decimal("20.00"), Decimal("5.00")]


def test_day_equals_range_row(shop):
    users, events, orders = shop
    day = rows(mart.daily_metrics_day(users, events, orders, "2024-03-01"))
    assert day == [rows(mart.daily_metrics(users, events, orders, "2024-02-27", "2024-03-01"))[2]]


def test_adjacent_ranges_equal_their_union(shop):
    users, events, orders = shop
    whole = rows(mart.daily_metrics(users, events, orders, "2024-02-20", "2024-03-06"))
    parts = rows(mart.daily_metrics(users, events, orders, "2024-02-20", "2024-02-28")) + rows(
        mart.daily_metrics(users, events, orders, "2024-02-29", "2024-03-06"))
    assert whole == parts


def test_empty_range(shop):
    users, events, orders = shop
    assert rows(mart.daily_metrics(users, events, orders, "2024-03-02", "2024-03-01")) == []
    assert rows(mart.cumulative_users(users, "2024-03-02", "2024-03-01")) == []


def test_premium_by_country(shop):
    users, _, _ = shop
    assert rows(reports.premium_by_country(users)) == [
        ("US", 3, 1, Decimal("33.3")), ("DE", 1, 1, Decimal("100.0")), (None, 1, 0, Decimal("0.0"))]


def test_yesterday_events(shop):
    _, events, _ = shop
    assert rows(reports.yesterday_events_by_type(events, "2024-03-01")) == [
        ("click", 1), ("page_view", 1), ("search", 1)]


def test_event_distribution_has_no_upper_bound(shop):
    _, events, _ = shop
    assert rows(reports.event_distribution(events, "2024-03-01")) == [
        ("click", 4, 3, Decimal("1.3")), ("page_view", 1, 0, Decimal("1.0")), ("search", 1, 1, Decimal("1.0"))]


def test_top_active_users_merges_namesakes(shop):
    users, events, _ = shop
    assert rows(reports.top_active_users(events, users, "2024-03-01")) == [
        ("ann", "US", 2, 1), ("bob", "US", 2, 2), ("dee", "DE", 1, 1)]


def test_monthly_revenue(shop):
    _, _, orders = shop
    assert rows(reports.monthly_revenue(orders)) == [(D(2024, 1, 1), Decimal("100.00")), (D(2024, 2, 1), Decimal("10.00"))]


def test_avg_order_by_country(shop):
    users, _, orders = shop
    assert rows(reports.avg_order_by_country(orders, users)) == [("US", Decimal("55.00")), ("DE", Decimal("10.01"))]


def test_platform_conversion(shop):
    _, events, orders = shop
    assert rows(reports.platform_conversion(events, orders)) == [
        ("android", 0, 0, None), ("ios", 1, 1, Decimal("100.0")), ("web", 3, 2, Decimal("66.7")),
        (None, 1, 1, Decimal("100.0"))]


def test_mean_rounds_once(spark):
    # 10,000 orders of 0.01 and 10,001 of 0.00 on one day: the mean 0.0049997... rounds to 0.00,
    # where rounding Spark's six-place average would give 0.01.
    day = dt.datetime(2024, 5, 1)
    data = [(i, 1, day, Decimal("0.01"), "USD", "completed", "x") for i in range(10000)] + [
        (10000 + i, 1, day, Decimal("0.00"), "USD", "completed", "x") for i in range(10001)]
    orders = spark.createDataFrame(data, ORDERS)
    got = rows(mart.orders_per_day(orders, "2024-05-01", "2024-05-01"))
    assert got == [(D(2024, 5, 1), 20001, Decimal("100.00"), Decimal("0.00"))]


def test_negative_mean_rounds_away_from_zero(spark):
    day = dt.datetime(2024, 5, 1)
    orders = spark.createDataFrame([
        (1, 1, day, Decimal("-0.01"), "USD", "completed", "x"),
        (2, 1, day, Decimal("0.00"), "USD", "completed", "x"),
    ], ORDERS)
    got = rows(mart.orders_per_day(orders, "2024-05-01", "2024-05-01"))
    assert got == [(D(2024, 5, 1), 2, Decimal("-0.01"), Decimal("-0.01"))]


def test_window_follows_each_events_earliest_copy(spark):
    from martlet.operators.events import first_ingested, first_ingested_within
    # Made-up landings: event 1's earliest copy is dated before the window (it must not count);
    # event 2's earliest copy is inside and a later copy outside (it counts once); event 3 only inside.
    rows = [
        (1, 1, "click", T(2024, 2, 28, 23, 0), None, None, None, T(2024, 3, 1, 0, 0)),
        (1, 1, "click", T(2024, 3, 1, 1, 0), None, None, None, T(2024, 3, 1, 2, 0)),
        (2, 1, "search", T(2024, 3, 2, 9, 0), None, None, None, T(2024, 3, 2, 9, 1)),
        (2, 1, "search", T(2024, 2, 20, 9, 0), None, None, None, T(2024, 3, 3, 9, 0)),
        (3, 2, "click", T(2024, 3, 5, 9, 0), None, None, None, T(2024, 3, 5, 9, 1)),
        (3, 2, "click", T(2024, 3, 5, 9, 0), None, None, None, T(2024, 3, 5, 9, 1)),
    ]
    events = spark.createDataFrame(rows, EVENTS)
    lo = F.lit("2024-03-01 00:00:00").cast("timestamp_ntz")
    got = sorted(tuple(r) for r in first_ingested_within(events, lo, None, ["event_type", "ingested_at"]).collect())
    want = sorted(tuple(r) for r in first_ingested(events, ["event_date", "event_type", "ingested_at"])
                  .filter(F.col("event_date") >= lo).collect())
    assert got == want
    assert [r[0] for r in got] == [2, 3]
    assert rows_of(reports.event_distribution(events, "2024-03-08")) == [
        ("click", 1, 1, Decimal("1.0")), ("search", 1, 1, Decimal("1.0"))]


def rows_of(df):
    return [tuple(r) for r in df.collect()]
