"""Synthetic tables keep the seed data's shares; approximate reports stay within their bounds."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from martlet.operators import approx, reports
from martlet.sources import generate
from martlet.sources.tables import ShopTables
from tests.compare import data_dir


def shares(df, col):
    n = df.count()
    return {r[0]: r[1] / n for r in df.groupBy(col).count().collect()}


def close(observed, expected, tol=0.015):
    assert set(observed) == set(expected)
    for k, v in expected.items():
        assert abs(observed[k] - v) <= tol, (k, observed[k], v)


def test_users(spark):
    users = generate.generate_users(spark, 10000, seed=7, run_ts="2025-11-15 00:05:00")
    assert users.count() == 10000
    assert users.agg(F.min("user_id"), F.max("user_id"), F.countDistinct("user_id")).first() == (1, 10000, 10000)
    close(shares(users, "country"), {c: (1 / 18 if c in ("RU", "PL") else 1 / 9) for c in generate.COUNTRIES})
    close(shares(users, "is_premium"), {True: 0.3, False: 0.7})
    lo, hi = users.agg(F.min("signup_date"), F.max("signup_date")).first()
    assert lo >= dt.date(2024, 1, 1) and hi <= dt.date(2025, 12, 31)
    row = users.filter("user_id = 42").first()
    assert row["username"] == "user_42" and row["email"] == "user_42@example.com"
    assert users.select("created_at").distinct().count() == 1


def test_events_and_orders(spark):
    events = generate.generate_events(spark, 100000, 10000, seed=7)
    close(shares(events, "event_type"), {"page_view": 1 / 12, "checkout": 1 / 12, "click": 1 / 6, "purchase": 1 / 6,
                                         "signup": 1 / 6, "search": 1 / 6, "add_to_cart": 1 / 6})
    close(shares(events, "platform"), {"web": 0.25, "ios": 0.5, "android": 0.25})
    stats = events.agg(F.min("user_id"), F.max("user_id"), F.min("event_date"), F.max("event_date"),
                       F.count_if(F.length("session_id") != 32), F.countDistinct("properties")).first()
    assert stats[0] >= 1 and stats[1] <= 10000
    assert stats[2] >= dt.datetime(2024, 6, 1) and stats[3] <= dt.datetime(2026, 1, 23)
    assert stats[4] == 0 and stats[5] == 1
    orders = generate.generate_orders(spark, 50000, 10000, seed=7)
    close(shares(orders, "currency"), {"USD": 0.25, "EUR": 0.5, "RUB": 0.25})
    close(shares(orders, "status"), {"completed": 1 / 6, "pending": 1 / 3, "refunded": 1 / 3, "cancelled": 1 / 6})
    close(shares(orders, "product_category"), {"electronics": 0.1, "software": 0.1, "clothing": 0.2, "food": 0.2,
                                               "books": 0.2, "games": 0.2})
    lo, hi, mean, midnight = orders.agg(F.min("amount"), F.max("amount"), F.avg("amount"),
                                        F.count_if(F.date_format("order_date", "HH:mm:ss") != "00:00:00")).first()
    assert lo >= 5 and hi <= 505 and abs(float(mean) - 255) <= 3 and midnight == 0


def test_same_rows_at_any_partitioning(spark):
    a = generate.generate_orders(spark, 5000, 100, seed=3, partitions=1)
    b = generate.generate_orders(spark, 5000, 100, seed=3, partitions=13)
    assert sorted(a.collect()) == sorted(b.collect())
    c = generate.generate_orders(spark, 5000, 100, seed=4, partitions=1)
    assert sorted(a.collect()) != sorted(c.collect())


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, request):
    return ShopTables(spark, data_dir(request.param))


def test_approx_event_distribution(tables):
    exact = {r["event_type"]: r for r in reports.event_distribution(tables.events, "2025-11-15").collect()}
    got = approx.approx_event_distribution(tables.events, "2025-11-15").collect()
    assert {r["event_type"] for r in got} == set(exact)
    for r in got:
        e = exact[r["event_type"]]
        assert r["event_count"] == e["event_count"]
        assert abs(r["unique_users"] - e["unique_users"]) <= 0.05 * e["unique_users"]
        assert r["events_per_user"] == pytest.approx(r["event_count"] / max(r["unique_users"], 1))


def test_approx_platform_active_users(tables):
    exact = {r["platform"]: r["active_users"] for r in reports.platform_conversion(tables.events, tables.events.limit(0)
                                                                                   .select("user_id")).collect()}
    got = {r["platform"]: r["active_users"] for r in approx.approx_platform_active_users(tables.events).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert (got[k] == 0) == (v == 0)
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_top_active_users(tables):
    exact = reports.top_active_users(tables.events, tables.users, "2025-11-15", n=10_000).collect()
    counts = {(r["username"], r["country"]): r["total_events"] for r in exact}
    nth = exact[9]["total_events"]
    got = approx.approx_top_active_users(tables.events, tables.users, "2025-11-15").collect()
    assert len(got) == 10
    for r in got:
        true = counts[(r["username"], r["country"])]
        assert abs(r["total_events"] - true) <= 0.01 * true
    returned = {(r["username"], r["country"]) for r in got}
    assert all(k in returned for k, v in counts.items() if v >= 1.02 * nth)
