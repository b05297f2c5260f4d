"""Streams resume from their checkpoint without loss or double counting."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from martlet.operators.events import deduplicate_events
from martlet.operators.mart import daily_metrics
from martlet.streaming import counts, ingest, lateness
from martlet.streaming import mart as stream_mart
from martlet.sources.tables import ShopTables
from tests.compare import data_dir

CUTS = ["2025-01-01", "2025-07-01"]


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    """The sf0.01 events and orders split into landing files by ingestion time, in three drops."""
    t = ShopTables(spark, data_dir("sf0.01"))
    root = tmp_path_factory.mktemp("landing")
    bounds = [None, *CUTS, None]
    drops = []
    for i in range(3):
        lo, hi = bounds[i], bounds[i + 1]
        cond = F.lit(True)
        if lo:
            cond = cond & (F.col("ingested_at") >= F.lit(lo).cast("timestamp_ntz"))
        if hi:
            cond = cond & (F.col("ingested_at") < F.lit(hi).cast("timestamp_ntz"))
        path = str(root / f"events-{i}")
        t.events.filter(cond).coalesce(1).write.parquet(path)
        drops.append(path)
    return t, drops, root


def land(drops, n, folder):
    """Move the first ``n`` drops' files into the watched folder (as the landing process would)."""
    os.makedirs(folder, exist_ok=True)
    for i, d in enumerate(drops[:n]):
        for name in sorted(os.listdir(d)):
            if name.endswith(".parquet") and not os.path.exists(os.path.join(folder, f"{i}-{name}")):
                os.link(os.path.join(d, name), os.path.join(folder, f"{i}-{name}"))


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_resumes_without_loss_or_duplicates(spark, landed, tmp_path):
    t, drops, _ = landed
    watched, target, ck = str(tmp_path / "in"), str(tmp_path / "events"), str(tmp_path / "ck")
    land(drops, 1, watched)
    ingest.ingest_events(spark, watched, target, ck)
    land(drops, 3, watched)
    out = ingest.ingest_events(spark, watched, target, ck)
    expected = deduplicate_events(t.events).withColumn("event_day", F.to_date("event_date"))
    assert sorted_rows(out) == sorted_rows(expected)


def test_replayed_batch_adds_nothing(spark, landed, tmp_path):
    t, drops, _ = landed
    target = str(tmp_path / "events")
    batch = spark.read.parquet(drops[0])
    ingest.merge_event_batch(batch, target)
    before = ingest.read_ingested(spark, target).count()
    ingest.merge_event_batch(batch, target)
    assert ingest.read_ingested(spark, target).count() == before


def test_counts_resume_and_include_late_rows(spark, landed, tmp_path):
    t, drops, _ = landed
    watched = str(tmp_path / "in")
    args = (str(tmp_path / "events"), str(tmp_path / "counts"), str(tmp_path / "ck"))
    land(drops, 2, watched)
    counts.stream_daily_event_counts(spark, watched, *args)
    land(drops, 3, watched)
    out = counts.stream_daily_event_counts(spark, watched, *args)
    expected = (deduplicate_events(t.events).groupBy(F.to_date("event_date").alias("event_day"), "event_type")
                .agg(F.count(F.lit(1)).alias("event_count")))
    assert sorted_rows(out) == sorted_rows(expected)


def test_counts_read_only_the_days_of_the_batch(spark, landed, tmp_path):
    _, drops, _ = landed
    target = str(tmp_path / "events")
    ingest.merge_event_batch(spark.read.parquet(drops[0]), target)
    found = counts.day_counts(ingest.read_ingested(spark, target), [dt.date(2024, 7, 1), dt.date(2024, 7, 3)])
    assert {r["event_day"] for r in found.collect()} == {dt.date(2024, 7, 1), dt.date(2024, 7, 3)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [event_day" in plan


def test_streaming_mart_equals_batch_mart(spark, landed, tmp_path):
    t, drops, _ = landed
    watched, orders_in = str(tmp_path / "in"), str(tmp_path / "orders")
    t.orders.coalesce(1).write.parquet(orders_in)
    land(drops, 1, watched)

    def run():
        return stream_mart.stream_daily_metrics(
            spark, t.users, watched, orders_in, str(tmp_path / "mart"), "2024-06-01", "2026-01-31",
            str(tmp_path / "ck"))
    run()
    land(drops, 3, watched)
    out = run()
    expected = daily_metrics(t.users, t.events, t.orders, "2024-06-01", "2026-01-31")
    assert sorted_rows(out) == sorted_rows(expected)


def test_bounded_counts_close_days_once(spark, landed, tmp_path):
    t, drops, _ = landed
    watched = str(tmp_path / "in")
    land(drops, 3, watched)
    out = lateness.stream_event_counts_with_lateness_bound(
        spark, watched, str(tmp_path / "out"), str(tmp_path / "ck"), "2 days")
    got = {r["event_day"]: r["event_count"] for r in out.collect()}
    assert len(got) == out.count()
    exact = {r[0]: r[1] for r in deduplicate_events(t.events).groupBy(F.to_date("event_date")).count().collect()}
    # A closed day never counts more than its events; rows later than the bound may be missing.
    assert all(got[d] <= exact[d] for d in got)
    assert max(got) < max(exact)
    assert sum(got.values()) > 0.9 * sum(exact[d] for d in got)
    assert min(got) == dt.date(2024, 6, 1)


def test_copy_with_another_date_is_recognised(spark, tmp_path):
    from martlet.schemas import EVENTS
    target = str(tmp_path / "events")
    t = dt.datetime
    first = spark.createDataFrame([(1, 5, "click", t(2025, 1, 1, 23, 0), "web", None, "{}", t(2025, 1, 1, 23, 1))],
                                  EVENTS)
    # A made-up redelivery of event 1 whose device clock moved it to the next day.
    again = spark.createDataFrame([(1, 5, "click", t(2025, 1, 2, 0, 30), "web", None, "{}", t(2025, 1, 2, 5, 0)),
                                   (2, 5, "click", t(2025, 1, 2, 1, 0), "web", None, "{}", t(2025, 1, 2, 5, 0))],
                                  EVENTS)
    assert ingest.merge_event_batch(first, target) == 1
    assert ingest.merge_event_batch(again, target) == 1
    rows = sorted((r["event_id"], r["event_day"]) for r in ingest.read_ingested(spark, target).collect())
    assert rows == [(1, dt.date(2025, 1, 1)), (2, dt.date(2025, 1, 2))]


def made_up_events(first_id, days, per_day):
    """Rows invented for the test: ``per_day`` events on each of ``days``, ids ascending from ``first_id``."""
    at = [dt.datetime.combine(day, dt.time(12)) for day in days for _ in range(per_day)]
    return [(first_id + i, 5, "click", t, "web", None, "{}", t) for i, t in enumerate(at)]


def test_merge_writes_the_events_of_a_day_together(spark, tmp_path):
    from martlet.schemas import EVENTS
    target = tmp_path / "events"
    days = [dt.date(2025, 1, 1), dt.date(2025, 1, 2), dt.date(2025, 1, 3)]
    # small partitions stay apart, as those of a large batch do
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert ingest.merge_event_batch(spark.createDataFrame(made_up_events(1, days, 100), EVENTS), str(target)) == 300
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [len(list(target.glob(f"event_day={day}/*.parquet"))) for day in days] == [1, 1, 1]


def test_merge_of_no_events_and_of_events_without_id_or_date(spark, tmp_path):
    from martlet.schemas import EVENTS
    target = tmp_path / "events"
    assert ingest.merge_event_batch(spark.createDataFrame([], EVENTS), str(target)) == 0
    assert not target.exists()
    t = dt.datetime(2025, 1, 1, 12)
    rows = [(None, 5, "click", t, "web", None, "{}", t), (1, 5, None, None, None, None, None, t)]
    assert ingest.merge_event_batch(spark.createDataFrame(rows, EVENTS), str(target)) == 2
    assert ingest.merge_event_batch(spark.createDataFrame(rows[1:], EVENTS), str(target)) == 0
    stored = ingest.read_ingested(spark, str(target)).select("event_id", "event_day").collect()
    assert sorted(map(tuple, stored), key=str) == [(1, None), (None, dt.date(2025, 1, 1))]


def counted(spark, rows, schema):
    """``rows`` as a table, and an accumulator of how many of them were read from it."""
    read = spark.sparkContext.accumulator(0)

    def passed(row):
        read.add(1)
        return row

    return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(passed), schema), read


def test_counts_read_a_batch_once(spark, tmp_path):
    from martlet.schemas import EVENTS
    events, table = str(tmp_path / "events"), str(tmp_path / "counts")
    day, next_day = dt.date(2025, 1, 1), dt.date(2025, 1, 2)
    rows = made_up_events(1, [day, next_day], 3)
    rows += [rows[0], (99, 5, None, None, None, None, None, dt.datetime(2025, 1, 3))]
    batch, read = counted(spark, rows, EVENTS)
    counts.count_batch(batch, events, table)
    assert read.value == len(rows)
    expected = [(day, "click", 3), (next_day, "click", 3)]
    assert sorted_rows(counts.read_counts(spark, table)) == expected
    # a stop after the events were stored and before their days were counted
    late = spark.createDataFrame(made_up_events(200, [day], 2), EVENTS)
    ingest.merge_event_batch(late, events)
    counts.count_batch(late, events, table)
    assert sorted_rows(counts.read_counts(spark, table)) == [(day, "click", 5), (next_day, "click", 3)]


def test_streaming_mart_reads_a_batch_once_for_events_and_once_for_orders(spark, tmp_path):
    from martlet.schemas import EVENTS, ORDERS, USERS
    t, root = dt.datetime, str(tmp_path)
    day = dt.date(2025, 1, 1)
    users = spark.createDataFrame([(5, "u", None, None, day, None, None)], USERS)
    job = stream_mart.StreamingMart(spark, users, f"{root}/mart", f"{root}/events", f"{root}/orders", day, "2025-01-03")
    job.initialize()

    def both(events, orders):
        """Events and orders in the form of the joint stream."""
        return (stream_mart._tagged(spark.createDataFrame(events, EVENTS), "event")
                .unionByName(stream_mart._tagged(spark.createDataFrame(orders, ORDERS), "order")))

    # made-up orders: one landed twice, one without a date, one after the range
    order = (1, 5, t(2025, 1, 3, 9), Decimal("10.00"), "USD", "completed", None)
    orders = [order, order, (2, 5, None, Decimal("7.00"), "USD", "completed", None),
              (3, 5, t(2025, 2, 1), Decimal("7.00"), "USD", "completed", None)]
    joint = both(made_up_events(1, [day], 3), orders)
    batch, read = counted(spark, [tuple(r) for r in joint.collect()], joint.schema)
    job.process(batch, 0)
    assert read.value == 2 * 7
    expected = [(day, 3, 0, Decimal("0.00")), (dt.date(2025, 1, 2), 0, 0, Decimal("0.00")),
                (dt.date(2025, 1, 3), 0, 1, Decimal("10.00"))]
    measures = ("report_date", "total_events", "total_orders", "total_revenue")
    assert sorted_rows(job.read().select(*measures)) == expected
    # batches of one kind alone, and a replay
    job.process(both([], [(4, 5, t(2025, 1, 2), Decimal("1.00"), "USD", "pending", None)]), 1)
    job.process(both(made_up_events(10, [day], 1), []), 2)
    job.process(batch, 3)
    expected[0], expected[1] = (day, 4, 0, Decimal("0.00")), (dt.date(2025, 1, 2), 0, 1, Decimal("0.00"))
    assert sorted_rows(job.read().select(*measures)) == expected
