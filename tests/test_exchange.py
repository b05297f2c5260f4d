"""Text exports read back exactly, and practice data that joins alike but names nobody."""

import datetime as dt
from collections import Counter

from martlet import runs
from martlet.operators.events import deduplicate_events
from martlet.plans import practice
from martlet.schemas import EVENTS, ORDERS, USERS
from martlet.sinks import versioned
from martlet.sources.exports import load_export
from martlet.sources.tables import ShopTables
from tests.compare import data_dir

# an export made up for the test, with awkward texts and damaged records
EXPORT = (
    'user_id,username,email,country,signup_date,is_premium,created_at\n'
    '1,ann,,"",2025-01-01,t,2025-01-01 10:00:00.123456\n'
    '2," a, ""b""\nc\r\nd",\\N,\t ,2025-01-02,f,\n'
    '3,too few\n'
    '4,x,y,z,2025-01-03,true,2025-01-01 10:00:00,one more\n'
    'five,"say ""hi""",y,"",2025-01-03,,\n'
    '6,\\,é日,DE ,2025-02-30,,\n'
    ',"""",#,null,,,\n')


def test_export_is_read_exactly(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_bytes(EXPORT.encode())
    rejects = str(tmp_path / "rejects")
    for _ in range(2):
        found = {r.user_id: tuple(r)[1:] for r in load_export(spark, str(tmp_path / "in"), USERS, str(tmp_path / "users"), rejects).collect()}
        assert found == {
            1: ("ann", None, "", dt.date(2025, 1, 1), True, dt.datetime(2025, 1, 1, 10, 0, 0, 123456)),
            2: (' a, "b"\nc\r\nd', "\\N", "\t ", dt.date(2025, 1, 2), False, None), None: ('"', "#", "null", None, None, None)}
        assert {r.record for r in spark.read.parquet(*versioned.data_paths(spark, rejects)).collect()} == {
            "3,too few", "4,x,y,z,2025-01-03,true,2025-01-01 10:00:00,one more", 'five,"say ""hi""",y,"",2025-01-03,,', '6,\\,é日,DE ,2025-02-30,,'}


def test_practice_tables_join_alike_and_name_nobody(spark, tmp_path):
    t, path = ShopTables(spark, data_dir("odd")), str(tmp_path / "shared")
    for _ in range(2):
        events = practice.publish_practice_data(t.users, t.events, t.orders, path).collect()
    users = versioned.read_member(spark, path, practice.USERS, USERS).collect()
    orders = {o.order_id: o for o in versioned.read_member(spark, path, practice.ORDERS, ORDERS).collect()}
    stored = {e.event_id: e for e in deduplicate_events(t.events).collect()}
    known = {u.user_id: u for u in t.users.collect()}
    assert sorted(u.user_id for u in users) == list(range(1, len(known) + 1))
    assert all((u.username, u.email) == (f"user_{u.user_id}", f"user_{u.user_id}@example.com") for u in users)
    assert Counter(tuple(u)[3:] for u in users) == Counter(tuple(u)[3:] for u in known.values())
    number, session = {}, {}
    for e in events:
        old = stored.pop(e.event_id)
        assert (e.event_type, e.event_date, e.platform, e.properties) == (old.event_type, old.event_date, old.platform, "{}")
        assert number.setdefault(old.user_id if old.user_id in known else None, e.user_id) == e.user_id
        assert session.setdefault(old.session_id, e.session_id) == e.session_id
    assert not stored and number[None] is None and session.get(None) is None
    assert len(set(number.values())) == len(number) and len(set(session.values())) == len(session)
    assert not set(session.values()) - {None} & set(session)
    for o in t.orders.collect():
        new = orders.pop(o.order_id)
        assert tuple(new)[2:] == tuple(o)[2:]
        assert number.setdefault(o.user_id if o.user_id in known else None, new.user_id) == new.user_id
    assert not orders
    countries = {u.user_id: (u.country, u.signup_date) for u in users}
    assert all(countries[n] == (known[i].country, known[i].signup_date) for i, n in number.items() if n)
