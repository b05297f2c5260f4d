"""Day-clustered layouts of the fact tables and quarantine of invalid rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.quality import event_quarantine_reasons, order_quarantine_reasons
from martlet.sinks.storage import fresh_dir, remove_own
from martlet.sinks.tables import write_clustered_by_day


def cluster_events_by_day(events: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Store every landed event row (repeats kept) partitioned by ``event_day``, sorted by user and type."""
    return write_clustered_by_day(events, path, "event_date", "event_day", ["user_id", "event_type"],
                                  tiebreak="event_id", partitions=partitions)


def cluster_orders_by_day(orders: DataFrame, path: str, partitions: int | None = None) -> DataFrame:
    """Store every order partitioned by ``order_day``, sorted by user."""
    return write_clustered_by_day(orders, path, "order_date", "order_day", ["user_id"],
                                  tiebreak="order_id", partitions=partitions)


def _split(flagged: DataFrame, columns: list[str], clean_path: str, quarantine_path: str):
    spark = flagged.sparkSession
    # Stage once so the reasons (and the JSON parse behind them) are computed
    # a single time, then route rows by reason.
    staging = fresh_dir(spark, "quarantine")
    flagged.write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    staged.filter(F.col("reason").isNull()).select(*columns).write.mode("overwrite").parquet(clean_path)
    staged.filter(F.col("reason").isNotNull()).select(*columns, "reason").write.mode("overwrite").parquet(
        quarantine_path)
    remove_own(spark, staging)
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


def quarantine_invalid_events(events: DataFrame, users: DataFrame, clean_path: str,
                              quarantine_path: str) -> DataFrame:
    """Write clean event rows unchanged to ``clean_path`` and failing rows, whole, with ``reason``.

    Every landed copy is judged on its own, so clean plus quarantined rows
    equal the input rows. Returns ``event_id, ingested_at, reason`` of the
    quarantined rows, read back from the quarantine table.
    """
    _, bad = _split(event_quarantine_reasons(events, users), events.columns, clean_path, quarantine_path)
    return bad.select("event_id", "ingested_at", "reason")


def quarantine_invalid_orders(orders: DataFrame, users: DataFrame, clean_path: str,
                              quarantine_path: str) -> DataFrame:
    """Write clean orders unchanged to ``clean_path`` and failing orders, whole, with ``reason``.

    Returns ``order_id, reason`` of the quarantined orders.
    """
    _, bad = _split(order_quarantine_reasons(orders, users), orders.columns, clean_path, quarantine_path)
    return bad.select("order_id", "reason")
