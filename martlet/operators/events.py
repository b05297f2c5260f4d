"""Landed events: one row per event.

The event stream is landed at least once: a redelivered event repeats its
``event_id``. Every event count in the library goes through
:func:`first_ingested`, which keeps each event's earliest-ingested row, or
through :func:`first_ingested_within` for reports over a date window. With
``deduplicated=True`` the input is taken to hold one row per event already,
as the ingest stream's table does, and day partitions are pruned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.time import prune_days

EVENT_COLUMNS = [
    "event_id", "user_id", "event_type", "event_date",
    "platform", "session_id", "properties", "ingested_at",
]


_FIXED_WIDTH = (T.NumericType, T.DateType, T.TimestampType, T.TimestampNTZType, T.BooleanType)


def first_ingested(events: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``event_id``: the values of its row with the earliest ``ingested_at``.

    Only ``event_id`` and ``columns`` (default: all) are carried through the
    shuffle by ``event_id``, so a count by day moves three narrow columns
    rather than whole rows. Rows that share ``event_id`` and ``ingested_at``
    are copies, so any of them may be kept.

    It is an aggregate with a map-side partial step, so the copies of an
    event collapse in each task before the shuffle: even one event landed
    millions of times reaches a single reducer as one row per map task.
    With only fixed-width columns, a per-column ``min_by`` runs as a hash
    aggregate. With text, Spark sorts instead, and the minimum of one
    ``struct(ingested_at, ...)`` (earliest first, ties only between copies)
    measured faster than a ``min_by`` per column. A ``row_number`` window
    would skip the partial step and send every copy of an event to one task.
    """
    wanted = [c for c in (columns or EVENT_COLUMNS) if c != "event_id"]
    if not wanted:
        return events.select("event_id").distinct()
    types = {f.name: f.dataType for f in events.schema.fields}
    if all(isinstance(types[c], _FIXED_WIDTH) for c in wanted):
        aggs = [
            F.min("ingested_at").alias(c) if c == "ingested_at" else F.min_by(c, "ingested_at").alias(c)
            for c in wanted
        ]
        return events.groupBy("event_id").agg(*aggs)
    carried = [c for c in wanted if c != "ingested_at"]
    first = F.min(F.struct(F.col("ingested_at").alias("_at"), *carried)).alias("_first")
    row = [F.col(f"_first.{c}").alias(c) for c in carried]
    if "ingested_at" in wanted:
        row.append(F.col("_first._at").alias("ingested_at"))
    return events.groupBy("event_id").agg(first).select("event_id", *row)


def first_ingested_within(events: DataFrame, lo_ts, hi_ts=None, columns: Sequence[str] = (), short: bool = False) -> DataFrame:
    """Events whose earliest copy is dated in ``[lo_ts, hi_ts)`` (no upper bound when ``hi_ts`` is None).

    Equal to ``first_ingested(events).filter(window)``. With only fixed-width
    columns that is how it runs: a hash aggregate over a few narrow columns.
    When text columns are carried, whose de-duplication would sort whole
    rows, or the window is ``short`` against the table, the events are first reduced to those with a copy dated in the
    window (a semi-join; the bound is pushed into its scan), and only their
    copies, wherever dated, are compared.
    """
    cols = list(dict.fromkeys(["event_date", *columns]))
    in_window = F.col("event_date") >= lo_ts
    if hi_ts is not None:
        in_window = in_window & (F.col("event_date") < hi_ts)
    types = {f.name: f.dataType for f in events.schema.fields}
    if short or not all(isinstance(types[c], _FIXED_WIDTH) for c in cols):
        seen = events.filter(in_window).select("event_id").distinct()
        events = events.join(seen, "event_id", "left_semi")
    return first_ingested(events, cols).filter(in_window).select("event_id", *cols)


def deduplicate_events(events: DataFrame) -> DataFrame:
    """The landed events reduced to one row per event, all columns unchanged.

    Nothing else is filtered or corrected: unknown users, odd spellings and
    malformed properties stay as landed.
    """
    return first_ingested(events).select(*EVENT_COLUMNS)


def _pruned(events: DataFrame, first, last=None) -> DataFrame:
    return prune_days(events, "event_day", first, last)


def events_since(events: DataFrame, start_ts, deduplicated: bool = False,
                 columns: Sequence[str] = ("user_id", "event_type"), start_day=None) -> DataFrame:
    """Events (one row each) whose ``event_date`` is at or after ``start_ts``.

    There is no upper bound: rows dated after the run count too. With
    ``deduplicated=True`` the input already holds one row per event (for
    example the day-partitioned table written by the ingest stream) and the
    bound prunes partitions and row groups; otherwise the earliest copy of
    each event is chosen first and the bound applies to it.
    """
    cols = list(dict.fromkeys(["event_date", *columns]))
    if deduplicated:
        return _pruned(events, start_day).select("event_id", *cols).filter(F.col("event_date") >= start_ts)
    return first_ingested_within(events, start_ts, None, cols)


def events_between(events: DataFrame, lo_ts, hi_ts, deduplicated: bool = False,
                   columns: Sequence[str] = ("event_type",), first_day=None, last_day=None) -> DataFrame:
    """Events (one row each) with ``lo_ts <= event_date < hi_ts``."""
    cols = list(dict.fromkeys(["event_date", *columns]))
    if not deduplicated:
        return first_ingested_within(events, lo_ts, hi_ts, cols)
    ev = _pruned(events, first_day, last_day).select("event_id", *cols)
    return ev.filter((F.col("event_date") >= lo_ts) & (F.col("event_date") < hi_ts))
