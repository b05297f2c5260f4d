"""Comparing a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["shop_users", "shop_events", "shop_orders", "metrics_snapshot"]


def data_dir(sf: str) -> str:
    """The folder of scale ``sf`` under the test-data root named by ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(type(v).__name__), v) for v in row)


def normalize(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def same_value(a, b, tol=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def diff(spark_df, sql: str, folder: str, check_columns: bool = True) -> list[str]:
    """Differences between the Spark result and the SQL's rows (order ignored); empty if equal."""
    con = duck(folder)
    rel = con.execute(sql)
    want_cols = [d[0] for d in rel.description]
    want = normalize(rel.fetchall())
    got = normalize(spark_df.collect())
    problems = []
    if check_columns and list(spark_df.columns) != want_cols:
        problems.append(f"columns {spark_df.columns} != {want_cols}")
    if len(got) != len(want):
        problems.append(f"{len(got)} rows != {len(want)} rows")
    for g, w in zip(got, want):
        if len(g) != len(w) or not all(same_value(a, b) for a, b in zip(g, w)):
            problems.append(f"row {g} != {w}")
            if len(problems) > 5:
                break
    return problems
