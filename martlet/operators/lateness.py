"""Late-arriving events: which days received events after they closed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.time import as_date, as_datetime, day_of, ntz
from martlet.operators.events import first_ingested


def late_events_by_day(events: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Per event day: events, late events and the largest delay in whole seconds.

    An event is late when it was ingested on a later calendar day than it
    happened; one ingested before its ``event_date`` (device clock ahead) is
    never late. ``max_delay_seconds`` is NULL for a day without late events.
    Seconds are counted on the zoneless clock, so the session time zone
    (and its daylight-saving shifts) plays no part.
    """
    ev = events.select("event_id", "event_date", "ingested_at") if deduplicated else first_ingested(
        events, ["event_date", "ingested_at"])
    day = day_of(F.col("event_date"))
    late = day_of(F.col("ingested_at")) > day
    delay = F.timestamp_diff("SECOND", F.col("event_date"), F.col("ingested_at"))
    return (
        ev.groupBy(day.alias("event_day"))
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(late).alias("late_events"),
            F.max(F.when(late, delay)).cast("bigint").alias("max_delay_seconds"),
        )
        .orderBy("event_day")
    )


def days_touched_since(events: DataFrame, cutoff) -> DataFrame:
    """``report_date``: days before ``cutoff``'s day that received an event row at or after ``cutoff``.

    Redelivered copies count: any landed row is a change to its day. The
    result has at most one row per calendar day.
    """
    cut = as_datetime(cutoff)
    return (
        events.filter((F.col("ingested_at") >= ntz(cut)) & (F.col("event_date") < ntz(as_date(cut))))
        .select(day_of(F.col("event_date")).alias("report_date"))
        .distinct()
    )
