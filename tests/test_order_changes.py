"""A change feed applied to stored orders and the mart, on a few orders made up here."""

import datetime as dt
from decimal import Decimal

import pytest

from martlet.plans import mart_jobs, order_changes
from martlet.schemas import MART, ORDERS
from martlet.sinks import versioned

D, T, RUN = dt.date, dt.datetime, dt.datetime(2025, 11, 15, 0, 5)
FEED = "change int, kind string, " + ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ORDERS.fields)


def order(order_id, day, amount, status="completed", user=1):
    return (order_id, user, T(2025, 1, day, 9), Decimal(amount), "USD", status, None)


def test_changes_reach_orders_and_their_mart_days(spark, tmp_path, monkeypatch):
    orders, mart = str(tmp_path / "orders"), str(tmp_path / "mart")
    stored = [order(1, 1, "10.00"), order(2, 1, "20.00", "pending"), order(3, 2, "5.00"), order(4, 3, "7.00"), order(5, 4, "1.00"), order(6, 5, "3.00")]
    order_changes.store_orders(spark.createDataFrame(stored, ORDERS), orders)
    off = Decimal("99.00")
    mart_jobs.store_mart(spark, spark.createDataFrame([(D(2025, 1, d), 8, 1, 50, 9, off, off, None) for d in range(1, 7)], MART), mart)
    feed = [
        (1, "insert", *order(7, 1, "4.00")), (3, "update", *order(2, 1, "20.01")), (2, "update", *order(2, 1, "0.00", "refunded")),
        (9, "delete", *order(3, 2, "5.00")), (4, "update", *order(3, 2, "6.00")), (5, "update", *order(4, 3, "7.00")),
        # moved to a day without a mart row, and one deleted that never was stored
        (6, "update", *order(5, 9, "1.00")), (7, "delete", *order(8, 6, "1.00"))]
    changes = spark.createDataFrame(feed + feed[::-1], FEED).repartition(3)

    monkeypatch.setattr(versioned, "_commit", lambda spark, path, *rest, commit=versioned._commit: stop() if path == orders else commit(spark, path, *rest))

    def stop():
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        order_changes.apply_order_changes(changes, orders, mart, RUN)
    monkeypatch.undo()
    want = sorted([order(1, 1, "10.00"), order(2, 1, "20.01"), order(4, 3, "7.00"), order(5, 9, "1.00"), order(6, 5, "3.00"), order(7, 1, "4.00")])
    zero = Decimal("0.00")
    days = {D(2025, 1, 1): (3, Decimal("34.01"), Decimal("11.34")), D(2025, 1, 2): (0, zero, zero), D(2025, 1, 4): (0, zero, zero)}
    for _ in range(2):
        assert sorted(map(tuple, order_changes.apply_order_changes(changes, orders, mart, RUN).collect())) == want
        found = {r.report_date: tuple(r)[1:] for r in mart_jobs.read_mart(spark, mart).collect()}
        assert found == {D(2025, 1, d): (8, 1, 50, *days[D(2025, 1, d)], RUN) if D(2025, 1, d) in days else (8, 1, 50, 9, off, off, None) for d in range(1, 7)}
    before = versioned.data_paths(spark, orders)
    order_changes.apply_order_changes(changes, orders, mart)
    assert versioned.data_paths(spark, orders) == before
