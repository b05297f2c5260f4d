"""Activity reports of many past days at once, each over the days before it.

The windows of neighbouring days overlap. Events are therefore reduced to counts
per type, user and day, which all reports share, and users are counted by when
they come into a window and when they drop out of it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.exact import exact_ratio
from martlet.functions.time import as_date, day_of, day_start
from martlet.operators.events import events_between


def daily_activity(events: DataFrame, first, last, days: int = 7, deduplicated: bool = False) -> DataFrame:
    """``event_type, user_id, day, n``: what the reports of ``first`` to ``last`` count, each event once."""
    begin, end = as_date(first) - dt.timedelta(days=days), as_date(last)
    inside = events_between(events, day_start(begin), day_start(end), deduplicated, ["user_id", "event_type"], begin, end)
    return inside.groupBy("event_type", "user_id", day_of(F.col("event_date")).alias("day")).agg(F.count("*").alias("n"))


def _report_days(days: int):
    return F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days)))


def event_distributions(activity: DataFrame, first, last, days: int = 7) -> DataFrame:
    """Per report day and event type: events, distinct users and events per user over the ``days`` days before it.

    A user active on day d counts in the reports of the next ``days`` days. Where
    these days overlap those of the user's day before, only the new ones count:
    the user enters once and leaves once however often they were active in between.
    The running sum of entries less exits is the exact number of users.
    """
    between = F.col("report_date").between(F.lit(as_date(first)), F.lit(as_date(last)))
    totals = activity.groupBy("event_type", "day").agg(F.sum("n").alias("n"))
    totals = totals.select("event_type", _report_days(days).alias("report_date"), "n").groupBy("event_type", "report_date").agg(F.sum("n").alias("event_count"))

    before = F.lag("day").over(Window.partitionBy("event_type", "user_id").orderBy("day"))
    spans = activity.where("user_id IS NOT NULL").select(
        "event_type", F.greatest(F.date_add("day", 1), F.date_add(before, days + 1)).alias("enters"), F.date_add("day", days + 1).alias("leaves"))
    steps = spans.select("event_type", F.explode(F.array(
        F.struct(F.col("enters").alias("report_date"), F.lit(1).alias("step")), F.struct(F.col("leaves").alias("report_date"), F.lit(-1).alias("step")))).alias("s"))
    steps = steps.groupBy("event_type", "s.report_date").agg(F.sum("s.step").alias("step"))
    # from here on, a row per type and day
    so_far = Window.partitionBy("event_type").orderBy("report_date").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = totals.unionByName(steps, allowMissingColumns=True).withColumn("unique_users", F.coalesce(F.sum("step").over(so_far), F.lit(0)))
    return merged.where(F.col("event_count").isNotNull() & between).select(
        "report_date", "event_type", "event_count", "unique_users",
        exact_ratio(F.col("event_count"), F.greatest("unique_users", F.lit(1)), 1, "decimal(21,1)").alias("events_per_user"))


def most_active_users(activity: DataFrame, users: DataFrame, first, last, days: int = 7, n: int = 10) -> DataFrame:
    """Per report day, the ``n`` most active (username, country) groups over the ``days`` days before it, ranked from 1."""
    between = F.col("report_date").between(F.lit(as_date(first)), F.lit(as_date(last)))
    group = ["username", "country"]
    by_day = activity.where("user_id IS NOT NULL").join(users.select("user_id", *group), "user_id").groupBy(*group, "event_type", "day").agg(F.sum("n").alias("n"))
    by_type = by_day.select(*group, "event_type", _report_days(days).alias("report_date"), "n").where(between).groupBy(
        "report_date", *group, "event_type").agg(F.sum("n").alias("n"))
    totals = by_type.groupBy("report_date", *group).agg(F.sum("n").alias("total_events"), F.count("*").alias("event_types_used"))
    place = Window.partitionBy("report_date").orderBy(F.desc("total_events"), F.asc_nulls_last("username"), F.asc_nulls_last("country"))
    return totals.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= n)
