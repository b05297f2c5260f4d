"""The scheduled report jobs.

Each job runs its reports in a fixed order and hands back the results as
DataFrames; a caller shows or stores them. A source table that cannot be
read raises when the job starts, failing the run.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from martlet.operators.activity import daily_activity, event_distributions, most_active_users
from martlet.operators.reports import event_distribution, premium_by_country, top_active_users, \
    yesterday_events_by_type
from martlet.sinks import versioned
from martlet.sinks.storage import fresh_dir, remove_own

log = logging.getLogger(__name__)


@dataclass
class ReportRun:
    """Results of a report job by name, and the reports that failed with their error."""

    results: dict[str, DataFrame] = field(default_factory=dict)
    failures: dict[str, BaseException] = field(default_factory=dict)


def daily_user_report(events: DataFrame, users: DataFrame, as_of, sink: str | None = None,
                      deduplicated: bool = False) -> ReportRun:
    """Yesterday's events by type, then the top ten countries with their premium share.

    The two steps run in this order; a failure in the first stops the job.
    With ``sink``, each report is written under it as it completes.
    """
    run = ReportRun()
    for name, report in (("yesterday_events_by_type", yesterday_events_by_type(events, as_of, deduplicated)),
                         ("premium_by_country", premium_by_country(users, 10))):
        run.results[name] = _store(report, sink, name) if sink else report
    return run


def _store(df: DataFrame, sink: str, name: str) -> DataFrame:
    target = f"{sink.rstrip('/')}/{name}"
    df.write.mode("overwrite").parquet(target)
    return df.sparkSession.read.parquet(target)


def event_activity_report(events: DataFrame, users: DataFrame, as_of, days: int = 7, n: int = 10,
                          sink: str | None = None, deduplicated: bool = False) -> ReportRun:
    """The weekly event distribution alongside the ``n`` most active users.

    The two reports are independent: each is built (and, with ``sink``,
    written) on its own, and a failure of one is recorded in
    ``failures`` without stopping the other.
    """
    run = ReportRun()
    builders = {
        "event_distribution": lambda: event_distribution(events, as_of, days, deduplicated),
        "top_active_users": lambda: top_active_users(events, users, as_of, days, n, deduplicated),
    }
    for name, build in builders.items():
        try:
            df = build()
            run.results[name] = _store(df, sink, name) if sink else df
        except Exception as exc:
            log.error("report %s failed: %s", name, exc)
            run.failures[name] = exc
    return run


def rerun_activity_reports(events: DataFrame, users: DataFrame, first, last, sink: str, days: int = 7, n: int = 10,
                           deduplicated: bool = False) -> ReportRun:
    """The event distribution and the ``n`` most active users of every day from ``first`` to ``last``, written anew.

    Each day's report covers the ``days`` days before it and nothing else, so a
    later run gives the same figures but for events that landed since. The
    events are counted once for both reports and all days. Each report replaces
    its table under ``sink`` in one step; a failure of one is recorded in
    ``failures`` and leaves its earlier table and the other report alone.
    """
    run, spark = ReportRun(), events.sparkSession
    stage = fresh_dir(spark, "activity")
    daily_activity(events, first, last, days, deduplicated).write.parquet(stage)
    activity = spark.read.parquet(stage)
    builders = {
        "event_distribution": lambda: event_distributions(activity, first, last, days),
        "top_active_users": lambda: most_active_users(activity, users, first, last, days, n),
    }
    for name, build in builders.items():
        try:
            run.results[name] = versioned.replace(build(), f"{sink.rstrip('/')}/{name}")
        except Exception as error:
            log.error("report %s failed: %s", name, error)
            run.failures[name] = error
    remove_own(spark, stage)
    return run
