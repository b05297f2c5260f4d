"""Checks catch their planted faults; the JSON rule matches a direct parse."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlet.functions.json import INVALID, OBJECT, VALUE, json_kind_of, with_json_kind
from martlet.operators import quality
from martlet.schemas import EVENTS, MART_ROW, ORDERS, USERS

D = dt.date
T = dt.datetime


def mart_rows(spark, rows):
    return spark.createDataFrame(rows, MART_ROW)


@pytest.fixture(scope="module")
def good_mart(spark):
    z = Decimal("0.00")
    return [
        (D(2024, 2, 27), 2, 1, 0, 1, z, z),
        (D(2024, 2, 28), 2, 0, 0, 0, z, z),
        (D(2024, 2, 29), 4, 2, 3, 3, Decimal("20.01"), Decimal("10.01")),
        (D(2024, 3, 1), 5, 1, 1, 1, z, z),
    ]


def findings(df):
    return {r["rule"]: (r["violations"], r["blocking"]) for r in df.collect()}


def test_fresh_row_missing_fails(spark, good_mart):
    mart = mart_rows(spark, [r for r in good_mart if r[0] != D(2024, 2, 29)])
    out = quality.check_mart_fresh(mart, "2024-03-01")
    assert [tuple(r) for r in out.collect()] == [(D(2024, 2, 29), 0, None, None)]
    with pytest.raises(quality.CheckFailed, match="2024-02-29"):
        quality.raise_if_not_fresh(out)


def test_fresh_row_of_zeros_passes(spark, good_mart):
    out = quality.check_mart_fresh(mart_rows(spark, good_mart), "2024-02-29")
    assert [tuple(r) for r in out.collect()] == [(D(2024, 2, 28), 1, 0, Decimal("0.00"))]
    quality.raise_if_not_fresh(out)


def test_invariants_clean_mart_only_warns(spark, good_mart):
    out = quality.check_mart_invariants(mart_rows(spark, good_mart))
    assert findings(out) == {"null_measure": (0, True), "users_fall": (0, True),
                             "orders_without_revenue": (2, False)}
    assert len(quality.raise_on_blocking(out)) == 1


def test_invariants_catch_fall_and_null(spark, good_mart):
    rows = [list(r) for r in good_mart]
    rows[1][1] = 1  # total_users falls on 02-28
    rows[3][5] = None  # NULL revenue on 03-01
    out = quality.check_mart_invariants(mart_rows(spark, [tuple(r) for r in rows]))
    got = findings(out)
    assert got["users_fall"] == (1, True) and got["null_measure"] == (1, True)
    with pytest.raises(quality.CheckFailed):
        quality.raise_on_blocking(out)


def test_invariants_skip_missing_days_and_nulls(spark, good_mart):
    rows = [list(r) for r in good_mart]
    rows[2][1] = None  # a NULL total is no fall on either side
    out = quality.check_mart_invariants(mart_rows(spark, [tuple(r) for r in rows]))
    assert findings(out)["users_fall"] == (0, True)


def test_primary_and_foreign_keys(spark):
    ing = T(2024, 3, 1)
    users = spark.createDataFrame([(1, "a", "e", None, D(2024, 1, 1), True, None),
                                   (None, "b", "e", None, D(2024, 1, 1), True, None)], USERS)
    events = spark.createDataFrame([
        (1, 1, "click", ing, None, None, None, ing),
        (1, 1, "click", ing, None, None, None, ing),
        (1, 1, "click", ing, None, None, None, ing),
        (2, 99, "click", ing, None, None, None, ing),
        (3, 99, "click", ing, None, None, None, ing),
        (4, None, "click", ing, None, None, None, ing),
    ], EVENTS)
    pk = {r["table_name"]: (r["duplicate_keys"], r["null_keys"]) for r in quality.check_primary_keys(
        [("u", "user_id", users), ("e", "event_id", events)]).collect()}
    assert pk == {"u": (0, 1), "e": (1, 0)}
    fk = [tuple(r) for r in quality.check_foreign_keys([("e", events)], users).collect()]
    assert fk == [("e", 2, 1)]


# Made-up property texts for the test: well-formed and malformed JSON.
TEXTS = ["{}", ' {"a": 1} ', '{"a":1,"a":2}', "{", "null", "[]", "{'a':1}", '{"a":1,}', "", "  ",
         "{} x", "1", '"s"', '{"a":[1,2,3]}', "NaN", '{"a":NaN}', '\t{"q":"é"}\n', "[1,]", '{"a":01}']


def test_json_kind_matches_direct_parse():
    expected = {
        "{}": OBJECT, ' {"a": 1} ': OBJECT, '{"a":1,"a":2}': OBJECT, "{": INVALID, "null": VALUE, "[]": VALUE,
        "{'a':1}": INVALID, '{"a":1,}': INVALID, "": INVALID, "  ": INVALID, "{} x": INVALID, "1": VALUE,
        '"s"': VALUE, '{"a":[1,2,3]}': OBJECT, "NaN": INVALID, '{"a":NaN}': INVALID,
        '\t{"q":"é"}\n': OBJECT, "[1,]": INVALID, '{"a":01}': INVALID,
    }
    assert {t: json_kind_of(t) for t in TEXTS} == expected


def test_json_kind_column_keeps_every_row(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS + [None])], "i int, s string")
    got = {r["i"]: r["k"] for r in with_json_kind(df, "s", "k").collect()}
    assert len(got) == len(TEXTS) + 1
    assert got[len(TEXTS)] is None
    assert all(got[i] == json_kind_of(t) for i, t in enumerate(TEXTS))


def test_check_columns_counts(spark):
    ing = T(2024, 3, 1)
    long_name = "x" * 51
    users = spark.createDataFrame([
        (1, None, "e", "US", D(2024, 1, 1), True, None),
        (2, long_name, "e", "é" * 50, D(2024, 1, 1), True, None),
    ], USERS)
    events = spark.createDataFrame([
        (i, 1, "click", ing, "web", None, t, ing) for i, t in enumerate(TEXTS)
    ], EVENTS)
    orders = spark.createDataFrame([(1, 1, ing, Decimal("1.00"), "USDT", "completed", None)], ORDERS)
    got = {(r["table_name"], r["column_name"], r["rule"]): r["violations"] for r in quality.check_columns(
        {"shop_users": users, "shop_events": events, "shop_orders": orders}).collect()}
    assert len(got) == 17
    assert got[("shop_users", "username", "not_null")] == 1
    assert got[("shop_users", "username", "max_length_50")] == 1
    assert got[("shop_users", "country", "max_length_50")] == 0
    assert got[("shop_orders", "currency", "max_length_3")] == 1
    assert got[("shop_events", "properties", "valid_json")] == sum(json_kind_of(t) == INVALID for t in TEXTS)


def test_event_quarantine_reasons_and_split(spark, tmp_path):
    from martlet.plans.layout import quarantine_invalid_events
    ing = T(2024, 3, 1)
    users = spark.createDataFrame([(1, "a", "e", None, D(2024, 1, 1), True, None)], USERS)
    events = spark.createDataFrame([
        (1, 1, "click", ing, None, None, "{}", ing),
        (2, 1, "Click", ing, None, None, "{", ing),
        (3, 9, "click", ing, None, None, "{", ing),
        (4, 1, "click", ing, None, None, "[]", ing),
        (5, None, "click", ing, None, None, None, ing),
        (5, None, "click", ing, None, None, None, ing),
        (6, 1, "click", ing, None, None, '{"a":1,"a":2}', ing),
    ], EVENTS)
    bad = quarantine_invalid_events(events, users, str(tmp_path / "clean"), str(tmp_path / "bad"))
    assert sorted((r["event_id"], r["reason"]) for r in bad.collect()) == [
        (2, "unknown_event_type"), (3, "orphan_user"), (4, "bad_properties")]
    clean = spark.read.parquet(str(tmp_path / "clean"))
    assert clean.count() + bad.count() == events.count()
    assert sorted(clean.columns) == sorted(events.columns)


def test_order_quarantine_reasons(spark):
    ing = T(2024, 3, 1)
    users = spark.createDataFrame([(1, "a", "e", None, D(2024, 1, 1), True, None)], USERS)
    orders = spark.createDataFrame([
        (1, 1, ing, Decimal("-1.00"), "usd", "x", None),
        (2, 1, ing, Decimal("1.00"), "usd", "x", None),
        (3, 1, ing, Decimal("1.00"), None, "Completed", None),
        (4, 7, ing, Decimal("0.00"), "USD", None, None),
        (5, None, ing, Decimal("0.00"), None, None, None),
    ], ORDERS)
    got = sorted((r["order_id"], r["reason"]) for r in
                 quality.order_quarantine_reasons(orders, users).filter("reason is not null").collect())
    assert got == [(1, "bad_amount"), (2, "bad_currency"), (3, "bad_status"), (4, "orphan_user")]


def test_composite_primary_key(spark):
    df = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "b"), (2, None), (2, None)], "k1 int, k2 string")
    got = [tuple(r) for r in quality.check_primary_keys([("t", ["k1", "k2"], df)]).collect()]
    assert got == [("t", "k1, k2", 1, 3)]


def test_json_of_any_length_and_depth():
    from martlet.functions.json import json_kind_of

    deep = 20_000
    assert json_kind_of("9" * 5000) == "value"
    assert json_kind_of("[" * deep + "]" * deep) == "value"
    assert json_kind_of('{"a":' * deep + "1" + "}" * deep) == "object"
    for text in ("[" * deep + "]" * (deep - 1), "[" * deep + "1,]" + "]" * (deep - 1), "[" * deep + "]" * deep + "]"):
        assert json_kind_of(text) == "invalid"


def test_rows_of_one_busy_user_are_spread_over_tasks(spark):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        # made up for the test: one unknown user, one known user and no user, each on a third of the rows
        rows = spark.range(0, 600_000, 1, 4).selectExpr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN 8 END AS user_id")
        flagged = quality.orphan_flag(rows, spark.createDataFrame([(8,)], "user_id bigint"))
        found = flagged.groupBy("user_id", "_orphan", F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    for user, orphan in ((7, True), (8, False), (None, False)):
        counts = [r["count"] for r in found if r.user_id == user]
        assert sum(counts) == 200_000 and max(counts) < 80_000
        assert {r["_orphan"] for r in found if r.user_id == user} == {orphan}
