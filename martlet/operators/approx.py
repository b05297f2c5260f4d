"""Approximate reports for very large event volumes.

Distinct users are counted with HyperLogLog++ (``approx_count_distinct``),
which merges fixed-size sketches instead of shuffling every
``(group, user)`` pair. The sketch has 2**13 registers, a relative standard
deviation of about 1.2%, so the 5% the reports promise is over four standard
deviations away; 2**14 registers would double the per-group state for
little gain.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.time import as_date, day_start
from martlet.operators.events import events_since

RSD = 0.015


def approx_event_distribution(events: DataFrame, as_of, days: int = 7, deduplicated: bool = False) -> DataFrame:
    """Per event type since ``as_of - days``: exact events, approximate distinct users, their ratio.

    ``events_per_user`` is ``event_count / max(unique_users, 1)`` using the
    returned approximate count, as a double.
    """
    first_day = as_date(as_of) - dt.timedelta(days=days)
    ev = events_since(events, day_start(first_day), deduplicated, ["user_id", "event_type"], first_day)
    return (
        ev.groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("event_count"), F.approx_count_distinct("user_id", RSD).alias("unique_users"))
        .select(
            "event_type", "event_count", "unique_users",
            (F.col("event_count") / F.greatest(F.col("unique_users"), F.lit(1))).cast("double")
            .alias("events_per_user"),
        )
        .orderBy(F.desc("event_count"), F.asc_nulls_last("event_type"))
    )


def approx_platform_active_users(events: DataFrame) -> DataFrame:
    """Per platform value: approximate distinct users with an event there, at any time.

    Exactly 0 for a platform whose events are all anonymous. Repeated rows
    do not matter, so no de-duplication pass is needed.
    """
    return (
        events.groupBy("platform")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(14))).alias("active_users"))
        .orderBy(F.asc_nulls_last("platform"))
    )


def approx_top_active_users(events: DataFrame, users: DataFrame, as_of, days: int = 7, n: int = 10) -> DataFrame:
    """The ``n`` most active ``(username, country)`` groups since ``as_of - days``, approximately.

    The exact report picks each event's earliest copy among all landed rows, a
    shuffle of the whole table. Here only copies dated inside the window are
    compared, so the date bound prunes the scan before anything moves. A count
    differs from the exact one only for an event whose copies carry different
    dates on either side of the window start.
    """
    start = day_start(as_date(as_of) - dt.timedelta(days=days))
    ev = (
        events.filter(F.col("event_date") >= start).groupBy("event_id")
        .agg(F.min_by("user_id", "ingested_at").alias("user_id")).filter(F.col("user_id").isNotNull())
    )
    per_user = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_user.join(users.select("user_id", "username", "country"), "user_id", "inner")
        .groupBy("username", "country")
        .agg(F.sum("n").cast("bigint").alias("total_events"))
        .orderBy(F.desc("total_events"), F.asc_nulls_last("username"), F.asc_nulls_last("country"))
        .limit(n)
    )


__all__ = ["approx_event_distribution", "approx_platform_active_users", "approx_top_active_users"]
