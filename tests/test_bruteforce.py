"""Column rules and event quarantine against a row-by-row recomputation in pandas."""

import json
import os

import pandas as pd
import pytest

from martlet import runs
from martlet.operators.quality import COLUMN_RULES, EVENT_TYPES
from tests.compare import data_dir


def parses(text, want_object):
    try:
        value = json.loads(text, parse_constant=lambda name: (_ for _ in ()).throw(ValueError(name)))
    except (ValueError, RecursionError):
        return False
    return isinstance(value, dict) or not want_object


def table(folder, name):
    return pd.read_parquet(os.path.join(folder, f"{name}.parquet"))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_check_columns(spark, sf):
    folder = data_dir(sf)
    frames = {t: table(folder, t) for t in ("shop_users", "shop_events", "shop_orders")}
    expected = {}
    for t, c, rule in COLUMN_RULES:
        col = frames[t][c]
        if rule == "not_null":
            bad = col.isna()
        elif rule == "valid_json":
            bad = col.map(lambda v: v is not None and not parses(v, False))
        else:
            limit = int(rule.rsplit("_", 1)[1])
            bad = col.map(lambda v: v is not None and len(v) > limit)
        expected[(t, c, rule)] = int(bad.sum())
    got = {(r[0], r[1], r[2]): r[3] for r in runs.check_columns(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_quarantine_invalid_events(spark, sf):
    folder = data_dir(sf)
    events = table(folder, "shop_events")
    known = set(table(folder, "shop_users")["user_id"].dropna())

    def reason(row):
        if row.event_type not in EVENT_TYPES:
            return "unknown_event_type"
        if not pd.isna(row.user_id) and row.user_id not in known:
            return "orphan_user"
        if row.properties is not None and not parses(row.properties, True):
            return "bad_properties"
        return None

    reasons = [reason(r) for r in events.itertuples()]
    expected = sorted((int(e), pd.Timestamp(i).to_pydatetime(), r)
                      for e, i, r in zip(events.event_id, events.ingested_at, reasons) if r)
    got = sorted((r[0], r[1], r[2]) for r in runs.quarantine_invalid_events(spark, folder).collect())
    assert got == expected
