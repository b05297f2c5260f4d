"""The mart's rebuild from landed rows, event properties and past activity reports, on small tables and against plain Python."""

import datetime as dt
import json
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from martlet import runs
from martlet.functions.json import _outer_scalars, json_kind_of, object_scalars
from martlet.operators.properties import flatten_properties
from martlet.operators.quality import CURRENCIES, EVENT_TYPES, ORDER_STATUSES, CheckFailed
from martlet.plans import rebuild
from martlet.plans.reports import rerun_activity_reports
from martlet.schemas import EVENTS, ORDERS, USERS
from martlet.sources.tables import ShopTables
from tests.compare import data_dir


def rebuilt_by_hand(t):
    """The mart's measures per day from plain loops over all rows."""
    users = t.users.select("user_id", "signup_date").collect()
    known, first = {u.user_id for u in users}, {}
    for e in t.events.collect():
        good = e.event_type in EVENT_TYPES and e.user_id in known | {None}
        if good and (e.properties is None or json_kind_of(e.properties) == "object"):
            if e.event_id not in first or e.ingested_at < first[e.event_id].ingested_at:
                first[e.event_id] = e
    events = Counter(e.event_date.date() for e in first.values())
    orders = defaultdict(list)
    for o in t.orders.collect():
        if o.amount >= 0 and o.currency in [*CURRENCIES, None] and o.status in [*ORDER_STATUSES, None] and o.user_id in known | {None}:
            orders[o.order_date.date()].append(o)
    signed, out, day = Counter(u.signup_date for u in users), {}, runs.RANGE_START
    total = sum(n for d, n in signed.items() if d < day)
    while day <= runs.RANGE_END:
        total += signed[day]
        paid = [o.amount for o in orders[day] if o.status == "completed"]
        mean = (sum(paid) / len(paid)).quantize(Decimal("0.01"), ROUND_HALF_UP) if paid else 0
        out[day] = (total, signed[day], events[day], len(orders[day]), sum(paid), mean, runs.RUN_TS)
        day += dt.timedelta(days=1)
    return out


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_rebuilt_mart_matches_plain_loops(spark, sf):
    found = {r.report_date: tuple(r)[1:] for r in runs.rebuild_mart_from_landed_data(spark, data_dir(sf)).collect()}
    assert found == rebuilt_by_hand(ShopTables(spark, data_dir(sf)))


def test_a_failed_check_keeps_the_stored_mart(spark, tmp_path, monkeypatch):
    t, root = ShopTables(spark, data_dir("sf0.001")), str(tmp_path)
    days = dt.date(2025, 1, 1), dt.date(2025, 1, 20)
    before = rebuild.rebuild_mart(t.users, t.events, t.orders, root, *days, runs.RUN_TS).collect()
    tables = {p.name for p in tmp_path.iterdir()}
    assert tables == {"quarantine_events", "quarantine_orders", "events", "orders", "daily_metrics", "dashboard"}
    computed = rebuild.daily_metrics
    for fault in (F.when(F.col("report_date") == dt.date(2025, 1, 9), 1).otherwise(F.col("total_users")), F.lit(None).cast("long")):
        monkeypatch.setattr(rebuild, "daily_metrics", lambda *a, fault=fault, **k: computed(*a, **k).withColumn("total_users", fault))
        with pytest.raises(CheckFailed):
            rebuild.rebuild_mart(t.users, t.events, t.orders, root, *days)
        assert rebuild.read_rebuilt_mart(spark, root).collect() == before


# texts made up for the test, some malformed on purpose, and the page, ref, item_id and query expected of each
PROPERTIES = [
    ('{"page": "/a", "ref": "", "item_id": 7, "query": " Tea \\u00e9\\n"}', ("/a", "", 7, " Tea é\n")),
    ('{"page":"/a","page":"/b","item_id":"7","query":null}', ("/b", None, None, None)),
    ('{"page":"/a","page":3}', (None,) * 4),
    ('{"item_id":9223372036854775807}', (None, None, 2**63 - 1, None)),
    ('{"item_id":-9223372036854775808,"other":9223372036854775808}', (None, None, -(2**63), None)),
    ('{"item_id":9223372036854775808}', (None,) * 4), ('{"item_id":1e3}', (None,) * 4), ('{"item_id":7.0}', (None,) * 4),
    ('{"item_id":-0}', (None, None, 0, None)), ('{"item_id":true,"ref":"r"}', (None, "r", None, None)),
    ('{"Page":"/a","inner":{"page":"/b"},"x":["page","/c"]}', (None,) * 4),
    (' \t{ "query" : "\\ud83d\\ude00\\ud83d" } \n', (None, None, None, "😀�")),
    ('{"page":"/a"} x', (None,) * 4), ("{'page':'/a'}", (None,) * 4), ('{"page":"/a",}', (None,) * 4), ('["page"]', (None,) * 4),
    ("{}", (None,) * 4), ("", (None,) * 4), (None, (None,) * 4), ("null", (None,) * 4), ('{"page":"/a","x":NaN}', (None,) * 4),
    ('{"x":' + "[" * 100_000 + "]" * 100_000 + ',"page":"/\\u0061","item_id":12,"y":{"ref":"no"}}', ("/a", None, 12, None)),
    ('{"item_id":' + "1" * 5000 + ',"ref":"r"}', (None, "r", None, None)),
]


def test_properties_become_typed_columns(spark):
    at = dt.datetime(2025, 1, 1)
    rows = [(i, None, "click", at, None, None, text, at) for i, (text, _) in enumerate(PROPERTIES)]
    rows += [(0, None, "click", at, None, None, '{"page":"later"}', at + dt.timedelta(hours=1))]
    found = {r.event_id: tuple(r)[1:] for r in flatten_properties(spark.createDataFrame(rows, EVENTS)).collect()}
    assert found == {i: want for i, (_, want) in enumerate(PROPERTIES)}


def test_scalars_of_deeply_nested_objects_equal_those_of_the_parser():
    for text, _ in PROPERTIES:
        if text and len(text) < 1000 and json_kind_of(text) == "object":
            assert {k: v if isinstance(v, str) else None for k, v in _outer_scalars(text).items()} == object_scalars(text)
            assert object_scalars(text).keys() == json.loads(text).keys()


def test_most_active_users_of_past_days(spark, tmp_path):
    t = ShopTables(spark, data_dir("odd"))
    first, last = dt.date(2025, 3, 1), dt.date(2025, 3, 6)
    run = rerun_activity_reports(t.events, t.users, first, last, str(tmp_path), n=10)
    assert not run.failures
    group, once = {u.user_id: (u.username, u.country) for u in t.users.collect()}, {}
    for e in t.events.collect():
        if e.event_id not in once or e.ingested_at < once[e.event_id].ingested_at:
            once[e.event_id] = e
    found = defaultdict(list)
    for r in sorted(run.results["top_active_users"].collect(), key=lambda r: r["rank"]):
        found[r.report_date].append((r.username, r.country, r.total_events, r.event_types_used))
    for i in range(6):
        day = first + dt.timedelta(days=i)
        counts = defaultdict(list)
        for e in once.values():
            if e.user_id in group and day - dt.timedelta(days=7) <= e.event_date.date() < day:
                counts[group[e.user_id]].append(e.event_type)
        best = sorted(counts.items(), key=lambda g: (-len(g[1]), g[0][0].encode(), g[0][1] is None, (g[0][1] or "").encode()))[:10]
        assert found[day] == [(*g, len(types), len(set(types))) for g, types in best]


def test_one_failed_report_leaves_the_other(spark, tmp_path):
    t = ShopTables(spark, data_dir("sf0.001"))
    run = rerun_activity_reports(t.events, t.users.drop("username"), "2025-03-01", "2025-03-02", str(tmp_path))
    assert set(run.failures) == {"top_active_users"} and run.results["event_distribution"].count() > 0


def test_profiles_and_orders_of_empty_tables(spark, tmp_path):
    users, events, orders = (spark.createDataFrame([], s) for s in (USERS, EVENTS, ORDERS))
    assert rebuild.store_user_profiles(users, events, orders, str(tmp_path / "profiles")).count() == 0
    one = spark.createDataFrame([(1, "ann", "ann@example.com", None, dt.date(2025, 1, 1), None, None)], USERS)
    assert rebuild.store_user_profiles(one, events, orders, str(tmp_path / "profiles")).first()[4:] == (0, 0, None, 0, None, 0)


def test_clean_and_bad_rows_are_written_as_they_come(spark, tmp_path):
    rows = spark.createDataFrame([(1, None), (2, "bad"), (3, None)], "id long, reason string")
    clean, bad = rebuild._clean_and_bad(rows, str(tmp_path / "stage"))
    assert sorted(map(tuple, clean.collect())) == [(1,), (3,)] and [tuple(r) for r in bad.collect()] == [(2, "bad")]
    # a folder for each kind would have every task sort its rows
    assert not [f for f in (tmp_path / "stage").iterdir() if f.is_dir()]
