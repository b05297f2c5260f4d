"""Rebuilding stored tables whole: the mart from landed data, and user profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.time import day_of, ntz, run_timestamp
from martlet.operators.events import first_ingested
from martlet.operators.mart import daily_metrics
from martlet.operators.profiles import user_profiles
from martlet.operators.quality import (
    check_mart_invariants, event_quarantine_reasons, order_quarantine_reasons, raise_on_blocking,
)
from martlet.plans.dashboard import build_dashboard_datasets
from martlet.schemas import MART, MART_COLUMNS
from martlet.sinks import versioned
from martlet.sinks.storage import fresh_dir, remove_own

EVENT_DAY = T.StructField("event_day", T.DateType())


def _clean_and_bad(flagged: DataFrame, stage: str) -> tuple[DataFrame, DataFrame]:
    """Rows without and with a ``reason``, written once so that the checks run once.

    They are told apart when read: a folder for each kind would have every task sort its rows.
    """
    flagged.write.parquet(stage)
    staged = flagged.sparkSession.read.schema(flagged.schema).parquet(stage)
    return staged.where("reason IS NULL").drop("reason"), staged.where("reason IS NOT NULL")


def rebuild_mart(users: DataFrame, events: DataFrame, orders: DataFrame, root: str, start, end, run_ts=None) -> DataFrame:
    """From landed rows to dashboard data, in tables under ``root``; returns the new mart.

    In this order it writes

    1. ``quarantine_events`` and ``quarantine_orders``: rows that break a rule,
       whole and with the first rule they break;
    2. ``events``: each event once, as its earliest-ingested clean row,
       partitioned by day, and ``orders``: the clean orders;
    3. ``daily_metrics``: a row for every day from ``start`` to ``end``, computed
       from the clean tables. The new rows are checked before they replace the
       stored ones: a NULL measure or a falling user total fails the job and
       leaves the earlier mart;
    4. ``dashboard``: the six datasets behind the charts.

    Each table is replaced in one step, and a job that stopped is simply run
    again.
    """
    spark, root, run = users.sparkSession, root.rstrip("/"), run_timestamp(run_ts)
    stage = fresh_dir(spark, "rebuild")
    clean_events, bad_events = _clean_and_bad(event_quarantine_reasons(events, users), f"{stage}/events")
    clean_orders, bad_orders = _clean_and_bad(order_quarantine_reasons(orders, users), f"{stage}/orders")
    versioned.replace(bad_events, f"{root}/quarantine_events")
    versioned.replace(bad_orders, f"{root}/quarantine_orders")
    once = first_ingested(clean_events).withColumn(EVENT_DAY.name, day_of(F.col("event_date")))
    # sorted ranges of a day, so that a busy day is spread over tasks and a quiet one is one file
    versioned.replace(once.repartitionByRange(EVENT_DAY.name, "event_id"), f"{root}/events", EVENT_DAY)
    orders = versioned.replace(clean_orders, f"{root}/orders")
    remove_own(spark, stage)

    events = versioned.read(spark, f"{root}/events", T.StructType([f for f in once.schema.fields if f.name != EVENT_DAY.name]), EVENT_DAY)
    rows = daily_metrics(users, events, orders, start, end, events_deduplicated=True).withColumn("created_at", ntz(run))
    mart = versioned.replace(rows.select(*MART_COLUMNS), f"{root}/daily_metrics",
                             check=lambda written: raise_on_blocking(check_mart_invariants(written)))
    build_dashboard_datasets(mart, users, orders, f"{root}/dashboard")
    return mart


def read_rebuilt_mart(spark: SparkSession, root: str) -> DataFrame:
    """The mart that :func:`rebuild_mart` last stored under ``root``."""
    return versioned.read(spark, f"{root.rstrip('/')}/daily_metrics", MART)


def store_user_profiles(users: DataFrame, events: DataFrame, orders: DataFrame, path: str) -> DataFrame:
    """Replace the stored profiles at ``path`` by new ones of all users; readers see the old or the new table, never a mixture."""
    return versioned.replace(user_profiles(users, events, orders), path)
