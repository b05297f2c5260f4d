"""Engagement: daily active users, sessions, sign-up cohort retention and the purchase funnel.

Both reduce events to one row per user and period before anything meets
the users table, so a hot user (a robot making a tenth of all events) is a
handful of rows by the time it is shuffled or joined.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.functions.exact import exact_ratio
from martlet.functions.time import as_date, day_of, day_start, days_between, next_day_start, prune_days
from martlet.operators.calendar import date_spine
from martlet.operators.events import events_between, events_since, first_ingested
from martlet.operators.mart import BROADCAST_MAX_DAYS


def daily_active_users(events: DataFrame, start, end, deduplicated: bool = False) -> DataFrame:
    """Per day of the range: distinct known users with an event, events, and events per active user.

    Each event counts once (its earliest copy); anonymous events count as
    events but not as users. Idle days are rows of zeros, with
    ``events_per_user`` NULL when nobody was active.
    """
    first, last = as_date(start), as_date(end)
    cols = ["event_date", "user_id"]
    ev = events_between(events, day_start(first), next_day_start(last), deduplicated, cols, first, last)
    per_day = (
        ev.groupBy(day_of(F.col("event_date")).alias("report_date"))
        .agg(F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("events"))
    )
    n = days_between(first, last)
    per_day = F.broadcast(per_day) if n <= BROADCAST_MAX_DAYS else per_day
    return (
        date_spine(events.sparkSession, first, last)
        .join(per_day, "report_date", "left")
        .select(
            "report_date",
            F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
            F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        )
        .withColumn("events_per_user", exact_ratio(F.col("events"), F.col("active_users"), 2, "decimal(20,2)"))
        .orderBy("report_date")
    )


def signup_cohort_retention(users: DataFrame, events: DataFrame, deduplicated: bool = False) -> DataFrame:
    """Monthly sign-up cohorts and the share of each still active ``k`` months after signing up.

    A cohort is the users who signed up in one calendar month; cohort size
    counts every stored user row. A user is active in a month when one of
    their events (earliest copy) is dated in it. Rows exist for every month
    from the cohort's own (``months_since_signup`` 0) to the last month with
    landed events; activity dated before sign-up is not counted.
    ``retention_pct`` is active users over cohort size, in percent, to one
    decimal. Events of unknown or anonymous users drop out.
    """
    cols = ["event_date", "user_id"]
    ev = events.select("event_id", *cols) if deduplicated else first_ingested(events, cols)
    active = (
        ev.filter(F.col("user_id").isNotNull())
        .select("user_id", F.trunc(day_of(F.col("event_date")), "month").alias("activity_month"))
        .distinct()
    )
    members = users.select("user_id", F.trunc(F.col("signup_date"), "month").alias("cohort_month")).filter(
        F.col("cohort_month").isNotNull())
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = F.months_between(F.col("activity_month"), F.col("cohort_month")).cast("int")
    retained = (
        active.join(members.dropDuplicates(["user_id"]), "user_id", "inner")
        .filter(F.col("activity_month") >= F.col("cohort_month"))
        .groupBy("cohort_month", months.alias("months_since_signup"))
        .agg(F.count(F.lit(1)).alias("active_users"))
    )
    latest = events.agg(F.max("event_date")).first()[0]
    if latest is None:
        return _empty_retention(users)
    last_month = F.lit(latest.date().replace(day=1))
    # One row per cohort and month up to the last month with landed events;
    # both are calendar-bounded, so the grid stays small.
    grid = (
        sizes.filter(F.col("cohort_month") <= last_month)
        .select("cohort_month", "cohort_size", F.explode(F.sequence(
            F.lit(0), F.months_between(last_month, F.col("cohort_month")).cast("int"))).alias("months_since_signup"))
    )
    return (
        grid.join(retained, ["cohort_month", "months_since_signup"], "left")
        .select(
            "cohort_month", "months_since_signup", "cohort_size",
            F.coalesce("active_users", F.lit(0)).cast("bigint").alias("active_users"),
        )
        .withColumn("retention_pct",
                    exact_ratio(F.col("active_users"), F.col("cohort_size"), 1, "decimal(4,1)", factor=100))
        .orderBy("cohort_month", "months_since_signup")
    )


def _empty_retention(users: DataFrame) -> DataFrame:
    return users.limit(0).select(
        F.lit(None).cast("date").alias("cohort_month"), F.lit(None).cast("int").alias("months_since_signup"),
        F.lit(None).cast("bigint").alias("cohort_size"), F.lit(None).cast("bigint").alias("active_users"),
        F.lit(None).cast("decimal(4,1)").alias("retention_pct"),
    )


def session_summary(events: DataFrame, start, end, deduplicated: bool = False) -> DataFrame:
    """Per day: visits (sessions) that started that day, their events, length and bounces.

    A session is the events (earliest copies) sharing a ``session_id``;
    events without one belong to no session. A session starts at its first
    event and lasts until its last; it is a bounce when it has one event.
    ``avg_events`` and ``avg_duration_seconds`` are exact means rounded half
    up to two and one decimals. Days of the range without a session start
    are absent.

    Sessions are reduced with partial aggregates (count, first and last
    time), so even a session of millions of robot events is one row per
    task before the shuffle by ``session_id``.
    """
    first, last = as_date(start), as_date(end)
    cols = ["event_date", "session_id"]
    if deduplicated:
        # Only a lower bound: a session that starts in the range may run past its end.
        ev = prune_days(events, "event_day", first).select("event_id", *cols)
    else:
        ev = first_ingested(events, cols)
    sessions = (
        ev.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("n"), F.min("event_date").alias("t0"), F.max("event_date").alias("t1"))
        .filter((F.col("t0") >= day_start(first)) & (F.col("t0") < next_day_start(last)))
    )
    seconds = F.timestamp_diff("MICROSECOND", F.col("t0"), F.col("t1"))
    per_day = sessions.groupBy(day_of(F.col("t0")).alias("report_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("n").alias("events"),
        F.count_if(F.col("n") == 1).alias("bounces"),
        F.sum(seconds).alias("_micros"),
    )
    return per_day.select(
        "report_date", "sessions", F.col("events").cast("bigint").alias("events"), "bounces",
        exact_ratio(F.col("events"), F.col("sessions"), 2, "decimal(20,2)").alias("avg_events"),
        exact_ratio(F.col("_micros"), F.col("sessions").cast("decimal(38,0)") * F.lit(1_000_000), 1,
                    "decimal(20,1)")
        .alias("avg_duration_seconds"),
    ).orderBy("report_date")


# The shop's purchase funnel, in order.
FUNNEL_STEPS = ["page_view", "add_to_cart", "checkout", "purchase"]


def conversion_funnel(events: DataFrame, as_of, days: int = 7, steps=FUNNEL_STEPS,
                      deduplicated: bool = False) -> DataFrame:
    """Users reaching each funnel step since ``as_of - days`` (no upper bound).

    A user reaches step ``k`` when, within the window, they have events of
    step ``k`` and of every earlier step (in any order). ``share_pct`` is the
    step's users over the first step's, in percent to one decimal; NULL when
    nobody reached the first step. Types are matched exactly as stored.

    Each user is reduced to one row of step flags with a partial aggregate,
    so a hot user costs one row per task; the flags then fold into one row
    of counts.
    """
    first_day = as_date(as_of) - dt.timedelta(days=days)
    cols = ["event_date", "user_id", "event_type"]
    ev = events_since(events, day_start(first_day), deduplicated, cols, first_day)
    flags = (
        ev.filter(F.col("user_id").isNotNull() & F.col("event_type").isin(list(steps)))
        .groupBy("user_id")
        .agg(*[F.max(F.col("event_type") == F.lit(s)).alias(f"_s{i}") for i, s in enumerate(steps)])
    )
    reached = []
    for i in range(len(steps)):
        cond = F.col("_s0")
        for j in range(1, i + 1):
            cond = cond & F.col(f"_s{j}")
        reached.append(F.count_if(cond).alias(f"_r{i}"))
    counts = flags.agg(*reached)
    rows = F.explode(F.array(*[
        F.struct(F.lit(i + 1).alias("step"), F.lit(s).alias("event_type"), F.col(f"_r{i}").alias("users"))
        for i, s in enumerate(steps)
    ])).alias("x")
    return (
        counts.select(F.col("_r0").alias("_first"), rows)
        .select("x.step", "x.event_type", "x.users",
                exact_ratio(F.col("x.users"), F.col("_first"), 1, "decimal(4,1)", factor=100).alias("share_pct"))
    )
