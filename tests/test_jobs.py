"""Stored-table jobs: upserts, refresh, backfills, catch-up, appends and day layouts."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlet.plans import mart_jobs
from martlet.plans.layout import cluster_events_by_day, cluster_orders_by_day
from martlet.schemas import MART, MART_COLUMNS, USERS
from martlet.sinks.tables import append_with_defaults
from martlet.sinks.versioned import DuplicateKeys
from martlet.sources.tables import ShopTables
from tests.compare import data_dir

D = dt.date
RUN = dt.datetime(2025, 11, 15, 0, 5)


def mart_of(spark, rows):
    return spark.createDataFrame(rows, MART)


def row(day, users=1, ts=None):
    z = Decimal("0.00")
    return (day, users, 0, 0, 0, z, z, ts)


def stored(spark, path):
    return sorted(tuple(r) for r in mart_jobs.read_mart(spark, path).collect())


def test_upsert_replaces_inserts_and_keeps(spark, tmp_path):
    path = str(tmp_path / "mart")
    mart_jobs.store_mart(spark, mart_of(spark, [row(D(2024, 2, 27)), row(D(2024, 2, 28)),
                                                row(D(2024, 2, 29)), row(D(2024, 3, 1))]), path)
    updates = mart_of(spark, [row(D(2024, 2, 29), 9, RUN), row(D(2024, 3, 2), 7, RUN)])
    mart_jobs.upsert_daily_metrics(updates, path)
    after = stored(spark, path)
    assert after == sorted([row(D(2024, 2, 27)), row(D(2024, 2, 28)), row(D(2024, 2, 29), 9, RUN),
                            row(D(2024, 3, 1)), row(D(2024, 3, 2), 7, RUN)])
    mart_jobs.upsert_daily_metrics(updates, path)
    assert stored(spark, path) == after


def test_upsert_rejects_repeated_days_and_leaves_target(spark, tmp_path):
    path = str(tmp_path / "mart")
    mart_jobs.store_mart(spark, mart_of(spark, [row(D(2024, 2, 27))]), path)
    before = stored(spark, path)
    with pytest.raises(DuplicateKeys):
        mart_jobs.upsert_daily_metrics(mart_of(spark, [row(D(2024, 2, 28), 1), row(D(2024, 2, 28), 2)]), path)
    assert stored(spark, path) == before


def test_upsert_changes_all_months_or_none(spark, tmp_path, monkeypatch):
    from martlet.sinks import versioned
    path = str(tmp_path / "mart")
    mart_jobs.store_mart(spark, mart_of(spark, [row(D(2024, m, 1)) for m in range(1, 7)]), path)
    before, commit = stored(spark, path), versioned._commit
    updates = mart_of(spark, [row(D(2024, m, 1), 5, RUN) for m in range(1, 7)])

    def stopped(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(versioned, "_commit", stopped)
    with pytest.raises(KeyboardInterrupt):
        mart_jobs.upsert_daily_metrics(updates, path)
    assert stored(spark, path) == before
    monkeypatch.setattr(versioned, "_commit", commit)
    mart_jobs.upsert_daily_metrics(updates, path)
    assert stored(spark, path) == sorted(tuple(r) for r in updates.collect())


def test_one_day_of_events_is_bounded_below_the_deduplication(spark, tables):
    from martlet.operators.mart import events_per_day
    plan = events_per_day(tables.events, "2025-11-14", "2025-11-14")._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftSemi" in plan.split("Aggregate", 2)[2]


def test_create_table_keeps_rows_and_creates_empty(spark, tmp_path):
    path = str(tmp_path / "mart")
    assert mart_jobs.create_daily_metrics_table(spark, path).count() == 0
    assert mart_jobs.create_daily_metrics_table(spark, path).columns == MART_COLUMNS
    mart_jobs.upsert_daily_metrics(mart_of(spark, [row(D(2024, 2, 27))]), path)
    assert mart_jobs.create_daily_metrics_table(spark, path).count() == 1


@pytest.fixture(scope="module")
def tables(spark):
    return ShopTables(spark, data_dir("sf0.01"))


def test_refresh_is_idempotent_and_validates(spark, tables, tmp_path):
    path = str(tmp_path / "mart")
    mart_jobs.refresh_daily_metrics(tables.users, tables.events, tables.orders, path, "2025-11-15", RUN)
    first = stored(spark, path)
    assert [r[0] for r in first] == [D(2025, 11, 14)]
    mart_jobs.refresh_daily_metrics(tables.users, tables.events, tables.orders, path, "2025-11-15", RUN)
    assert stored(spark, path) == first


def test_resumable_backfill_resumes_after_stop(spark, tables, tmp_path):
    path, progress = str(tmp_path / "mart"), str(tmp_path / "progress")
    args = (tables.users, tables.events, tables.orders, path, "2025-09-15", "2025-12-10", progress)
    with pytest.raises(mart_jobs.BackfillStopped):
        mart_jobs.resumable_backfill(*args, run_ts=RUN, stop_after=2)
    partial = stored(spark, path)
    assert {r[0].month for r in partial} == {9, 10}
    later = RUN + dt.timedelta(hours=1)
    mart_jobs.resumable_backfill(*args, run_ts=later)
    final = stored(spark, path)
    assert [r[0] for r in final] == [D(2025, 9, 15) + dt.timedelta(days=i) for i in range(87)]
    assert {r[-1] for r in final if r[0].month in (9, 10)} == {RUN}
    assert {r[-1] for r in final if r[0].month in (11, 12)} == {later}
    expected = [tuple(r) for r in mart_jobs.daily_metrics(
        tables.users, tables.events, tables.orders, "2025-09-15", "2025-12-10").collect()]
    assert [r[:-1] for r in final] == expected


def test_restarted_backfill_counts_rows_that_landed_meanwhile(spark, tmp_path):
    from martlet.schemas import EVENTS, ORDERS
    path, progress = str(tmp_path / "mart"), str(tmp_path / "progress")

    # Made-up events, one on the first of each month.
    def events(*ids):
        at = [dt.datetime(2025, 1 + i % 3, 1, 12) for i in ids]
        return spark.createDataFrame([(i, 1, "click", t, "web", None, "{}", t) for i, t in zip(ids, at)], EVENTS)

    users, orders = spark.createDataFrame([], USERS), spark.createDataFrame([], ORDERS)
    days = ("2025-01-01", "2025-03-02", progress)
    with pytest.raises(mart_jobs.BackfillStopped):
        mart_jobs.resumable_backfill(users, events(0, 1, 2), orders, path, *days, run_ts=RUN, stop_after=1)
    mart_jobs.resumable_backfill(users, events(*range(6)), orders, path, *days, run_ts=RUN)
    counts = {r["report_date"]: r["total_events"] for r in mart_jobs.read_mart(spark, path).collect()}
    assert len(counts) == 61
    assert [counts[D(2025, m, 1)] for m in (1, 2, 3)] == [1, 2, 2]
    with pytest.raises(ValueError, match="another range"):
        mart_jobs.resumable_backfill(users, events(0), orders, path, "2025-01-01", "2025-04-01", progress)


def test_catch_up_adds_only_missing_days(spark, tables, tmp_path):
    path = str(tmp_path / "mart")
    mart_jobs.store_mart(spark, mart_of(spark, [row(D(2025, 11, 1)), row(D(2025, 11, 5))]), path)
    mart_jobs.catch_up_missed_days(tables.users, tables.events, tables.orders, path, "2025-11-08", RUN)
    after = stored(spark, path)
    assert [r[0] for r in after] == [D(2025, 11, d) for d in range(1, 8)]
    assert row(D(2025, 11, 1)) in after and row(D(2025, 11, 5)) in after
    mart_jobs.catch_up_missed_days(tables.users, tables.events, tables.orders, path, "2025-11-08", RUN)
    assert stored(spark, path) == after


def test_append_with_defaults(spark, tables, tmp_path):
    path = str(tmp_path / "users")
    tables.users.write.parquet(path)
    original = spark.read.parquet(path).collect()
    # Made-up sign-ups for the test, one with an explicit NULL country.
    batch = spark.createDataFrame([("new1", "n1@x", None, D(2025, 11, 14)), ("new2", "n2@x", "DE", D(2025, 11, 14))],
                                  "username string, email string, country string, signup_date date")
    out = append_with_defaults(batch.repartition(2), path, USERS, {"is_premium": False, "created_at": RUN}, "user_id")
    rows = out.collect()
    assert len(rows) == len(original) + 2
    top = max(r["user_id"] for r in original)
    new = sorted((r for r in rows if r["user_id"] > top), key=lambda r: r["username"])
    assert [(r["username"], r["country"], r["is_premium"], r["created_at"]) for r in new] == [
        ("new1", None, False, RUN), ("new2", "DE", False, RUN)]
    assert sorted(r["user_id"] for r in new) == [top + 1, top + 2]


def test_cluster_events_by_day_keeps_rows_and_prunes(spark, tables, tmp_path):
    path = str(tmp_path / "events")
    out = cluster_events_by_day(tables.events, path)
    assert out.count() == tables.events.count()
    assert out.columns == tables.events.columns + ["event_day"]
    one_day = out.filter(F.col("event_day") == F.lit(D(2025, 11, 14)))
    plan = one_day._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_day" in plan
    files = {r[0] for r in one_day.select(F.col("_metadata.file_path")).distinct().collect()}
    assert files and all("event_day=2025-11-14" in f for f in files)


def test_cluster_orders_by_day_sorted_within_day(spark, tables, tmp_path):
    path = str(tmp_path / "orders")
    out = cluster_orders_by_day(tables.orders, path)
    assert out.count() == tables.orders.count()
    for f in spark.read.parquet(path).filter(F.col("order_day") == F.lit(D(2025, 11, 14))).inputFiles():
        users = [r[0] for r in spark.read.parquet(f).select("user_id").collect()]
        keys = [(u is None, u or 0) for u in users]
        assert keys == sorted(keys)


def test_cluster_splits_one_hot_row_across_tasks(spark, tmp_path):
    from martlet.schemas import EVENTS
    ts = dt.datetime(2025, 1, 1, 12, 0)
    # Made-up landing: one event redelivered 20,000 times, next to a few ordinary ones.
    hot = spark.range(20000).select(
        F.lit(1).cast("bigint").alias("event_id"), F.lit(7).cast("bigint").alias("user_id"),
        F.lit("page_view").alias("event_type"), F.lit(ts).cast("timestamp_ntz").alias("event_date"),
        F.lit("web").alias("platform"), F.lit(None).cast("string").alias("session_id"),
        F.lit("{}").alias("properties"), F.lit(ts).cast("timestamp_ntz").alias("ingested_at"))
    other = spark.createDataFrame([(i, i, "click", ts, "ios", None, "{}", ts) for i in range(2, 50)], EVENTS)
    out = cluster_events_by_day(hot.unionByName(other).repartition(8), str(tmp_path / "events"), partitions=8)
    assert out.count() == 20048
    day = tmp_path / "events" / "event_day=2025-01-01"
    assert len([f for f in day.iterdir() if f.name.endswith(".parquet")]) >= 4


def test_catalog_table_over_stored_mart(spark, tmp_path):
    from martlet.sinks import catalog
    path = str(tmp_path / "mart")
    mart_jobs.create_daily_metrics_table(spark, path, "sandbox_test.daily_metrics")
    assert spark.table("sandbox_test.daily_metrics").count() == 0
    mart_jobs.upsert_daily_metrics(mart_of(spark, [row(D(2024, 2, 27)), row(D(2024, 3, 1))]), path)
    catalog.refresh(spark, "sandbox_test.daily_metrics")
    got = spark.sql("SELECT count(*), min(report_date) FROM sandbox_test.daily_metrics").first()
    assert tuple(got) == (2, D(2024, 2, 27))
    mart_jobs.create_daily_metrics_table(spark, path, "sandbox_test.daily_metrics")
    assert spark.table("sandbox_test.daily_metrics").count() == 2
