"""Jobs that keep the stored daily-metrics mart.

The mart is a versioned table keyed by ``report_date``. Every job computes day
rows with :func:`martlet.operators.mart.daily_metrics` -- one pass over each
source, never a loop over days -- and writes them with a keyed upsert. All days
of a run change together, and a rerun leaves the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.time import as_date, days_between, ntz, run_timestamp
from martlet.operators.calendar import date_spine
from martlet.operators.lateness import days_touched_since
from martlet.operators.mart import daily_metrics, daily_metrics_day
from martlet.operators.quality import (
    check_mart_fresh, check_mart_invariants, raise_if_not_fresh, raise_on_blocking,
)
from martlet.schemas import MART, MART_COLUMNS
from martlet.sinks import catalog, versioned
from martlet.sinks.storage import fresh_dir, list_names, mark_done, remove_own


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """The stored mart at ``path`` with its eight columns."""
    return versioned.read(spark, path, MART)


def store_mart(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Store mart rows as a new mart at ``path``, which must hold none."""
    if versioned.exists(spark, path):
        raise FileExistsError(f"{path} holds a mart already")
    return versioned.replace(rows.select(*MART_COLUMNS), path)


def _create(spark: SparkSession, path: str) -> None:
    if not versioned.exists(spark, path):
        versioned.replace(spark.createDataFrame([], MART), path)


def create_daily_metrics_table(spark: SparkSession, path: str, table_name: str | None = None) -> DataFrame:
    """Create the mart table at ``path`` if absent, keeping any stored rows; returns it.

    With ``table_name`` (for example ``sandbox.daily_metrics``) the namespace
    is created too, if absent, and the mart gets that name for SQL users.
    """
    _create(spark, path)
    if table_name:
        catalog.register(spark, table_name, path)
    return read_mart(spark, path)


def upsert_daily_metrics(updates: DataFrame, path: str, table_name: str | None = None) -> DataFrame:
    """Insert or replace mart rows by ``report_date``; other days stay as stored.

    All days change in one step. Fails on repeated update days with the target
    unchanged. SQL users of ``table_name`` see the new rows afterwards. Returns
    the stored mart.
    """
    out = versioned.upsert(updates, path, MART, ["report_date"])
    if table_name:
        catalog.refresh(updates.sparkSession, table_name)
    return out


def _stamped(rows: DataFrame, run: dt.datetime) -> DataFrame:
    return rows.withColumn("created_at", ntz(run)).select(*MART_COLUMNS)


def refresh_daily_metrics(users: DataFrame, events: DataFrame, orders: DataFrame, path: str,
                          as_of=None, run_ts=None, events_deduplicated: bool = False,
                          table_name: str | None = None) -> DataFrame:
    """The daily job: create the table if absent, upsert yesterday's row, confirm it is stored.

    ``as_of`` and ``run_ts`` are resolved once (default: now, UTC). Steps run
    in order and the first failure stops the job; every step is safe to
    rerun. With ``table_name`` the mart is also kept as a catalog table.
    Returns the stored mart.
    """
    run = run_timestamp(run_ts)
    day = as_date(as_of) if as_of is not None else run.date()
    spark = users.sparkSession
    create_daily_metrics_table(spark, path, table_name)
    row = _stamped(daily_metrics_day(users, events, orders, day, events_deduplicated=events_deduplicated), run)
    upsert_daily_metrics(row, path, table_name)
    mart = read_mart(spark, path)
    raise_if_not_fresh(check_mart_fresh(mart, day))
    return mart


def backfill_daily_metrics(users: DataFrame, events: DataFrame, orders: DataFrame, path: str,
                           start, end, run_ts=None, events_deduplicated: bool = False,
                           table_name: str | None = None) -> DataFrame:
    """Fill or repair every day from ``start`` to ``end`` in one job, then check the mart's rules.

    Stale stored values in the range are replaced; rows outside it stay.
    Blocking rule violations raise after the write; revenue gaps are warnings.
    Returns the stored mart.
    """
    run = run_timestamp(run_ts)
    spark = users.sparkSession
    create_daily_metrics_table(spark, path, table_name)
    rows = _stamped(daily_metrics(users, events, orders, start, end, events_deduplicated=events_deduplicated), run)
    upsert_daily_metrics(rows, path, table_name)
    mart = read_mart(spark, path)
    raise_on_blocking(check_mart_invariants(mart))
    return mart


def catch_up_missed_days(users: DataFrame, events: DataFrame, orders: DataFrame, path: str,
                         as_of=None, run_ts=None) -> DataFrame:
    """Add rows for days the schedule missed, from the first stored day to yesterday.

    Stored rows are never changed, stale or not; a rerun adds nothing.
    Metrics are computed once for the span of the missing days. Returns the
    stored mart.
    """
    run = run_timestamp(run_ts)
    last = (as_date(as_of) if as_of is not None else run.date()) - dt.timedelta(days=1)
    spark = users.sparkSession
    _create(spark, path)
    stored = read_mart(spark, path)
    first = stored.agg(F.min("report_date")).first()[0]
    if first is None or first > last:
        return stored
    missing = date_spine(spark, first, last).join(stored.select("report_date"), "report_date", "left_anti")
    lo, hi = missing.agg(F.min("report_date"), F.max("report_date")).first()
    if lo is None:
        return stored
    n = days_between(lo, hi)
    days = missing.filter(F.col("report_date").between(F.lit(lo), F.lit(hi)))
    rows = daily_metrics(users, events, orders, lo, hi).join(
        F.broadcast(days) if n <= 1_000_000 else days, "report_date", "left_semi")
    return versioned.upsert(_stamped(rows, run), path, MART, ["report_date"], replace_stored=False)


def repair_late_days(users: DataFrame, events: DataFrame, orders: DataFrame, path: str,
                     cutoff, run_ts=None) -> DataFrame:
    """Recompute the days before ``cutoff`` that received event rows since ``cutoff``.

    ``cutoff`` is the time of the last refresh. Touched days are upserted;
    all other stored days stay. Returns the rewritten rows, read back from
    the stored mart.
    """
    run = run_timestamp(run_ts)
    spark = users.sparkSession
    _create(spark, path)
    # calendar days, so few that the driver can hold them
    touched = [day for (day,) in days_touched_since(events, cutoff).collect()]
    if not touched:
        return read_mart(spark, path).limit(0)
    rows = daily_metrics(users, events, orders, min(touched), max(touched)).where(F.col("report_date").isin(touched))
    return upsert_daily_metrics(_stamped(rows, run), path).where(F.col("report_date").isin(touched))


class BackfillStopped(RuntimeError):
    """The backfill stopped before its last month (a requested stop)."""


def _months(start: dt.date, end: dt.date) -> list[dt.date]:
    months, m = [], dt.date(start.year, start.month, 1)
    while m <= end:
        months.append(m)
        m = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
    return months


def resumable_backfill(users: DataFrame, events: DataFrame, orders: DataFrame, path: str,
                       start, end, progress: str, run_ts=None, stop_after: int | None = None) -> DataFrame:
    """Backfill ``start..end`` month by month, recording each finished month under ``progress``.

    A run computes the day rows of all unfinished months in one pass over the
    sources, then upserts them month by month in calendar order, marking each
    one done. After a stop, a restart with the same ``progress`` folder skips
    finished months and computes the others anew, so rows that landed in
    between count. The upsert is keyed by day, so a month interrupted halfway
    is simply written again. ``created_at`` is the time of the run that wrote
    the day's month. A folder that holds another range's progress is rejected.
    ``stop_after`` stops the run (raising :class:`BackfillStopped`) after that
    many months, which is how an interruption is rehearsed. Returns the stored
    mart once all months are done.
    """
    run = run_timestamp(run_ts)
    first, last = as_date(start), as_date(end)
    spark = users.sparkSession
    progress = progress.rstrip("/")
    own_range = f"{first}_{last}"
    if set(list_names(spark, f"{progress}/range")) - {own_range}:
        raise ValueError(f"{progress} holds the progress of another range than {first} to {last}")
    mark_done(spark, f"{progress}/range/{own_range}")
    _create(spark, path)
    done = set(list_names(spark, f"{progress}/months"))
    waiting = [month for month in _months(first, last) if month.strftime("%Y-%m") not in done]
    if not waiting:
        return read_mart(spark, path)
    stage = fresh_dir(spark, "backfill")
    try:
        daily_metrics(users, events, orders, max(first, waiting[0]), last).write.parquet(f"{stage}/days")
        staged = spark.read.parquet(f"{stage}/days")
        for written, month in enumerate(waiting):
            tag = month.strftime("%Y-%m")
            if stop_after is not None and written >= stop_after:
                raise BackfillStopped(f"stopped before {tag}")
            upsert_daily_metrics(_stamped(staged.where(F.trunc("report_date", "month") == F.lit(month)), run), path)
            mark_done(spark, f"{progress}/months/{tag}")
    finally:
        remove_own(spark, stage)
    return read_mart(spark, path)
