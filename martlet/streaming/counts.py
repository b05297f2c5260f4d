"""Per-day, per-type event counts kept current from the event stream.

Each micro-batch is first merged into the ingested events table (one row
per event), then the counts of the days it touched are recomputed from that
table and written over those days' partitions of the counts table. Counts
are rebuilt rather than incremented, so a replayed batch rewrites the same
numbers: a restart neither loses nor double-counts, and late events update
their own day however late they land.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.streaming.ingest import DAY, event_stream, merge_event_batch, read_ingested

COUNTS = T.StructType([
    T.StructField("event_type", T.StringType()),
    T.StructField("event_count", T.LongType()),
    T.StructField(DAY, T.DateType()),
])


def day_counts(events: DataFrame, days: Collection[dt.date]) -> DataFrame:
    """Counts per type of ``days`` in the ingested table; only those days' partitions are read."""
    return (
        events.where(F.col(DAY).isin(list(days)))
        .groupBy(DAY, "event_type").agg(F.count(F.lit(1)).alias("event_count"))
        .select("event_type", "event_count", DAY)
    )


def count_batch(batch: DataFrame, events_table: str, counts_table: str) -> None:
    """Merge a micro-batch into the events table and rewrite the counts of its days (at most the calendar's)."""
    spark = batch.sparkSession
    days: set[dt.date] = set()
    merge_event_batch(batch, events_table, days)
    if days:
        (day_counts(read_ingested(spark, events_table), days).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(counts_table))


def read_counts(spark: SparkSession, counts_table: str) -> DataFrame:
    return spark.read.schema(COUNTS).parquet(counts_table).select(DAY, "event_type", "event_count")


def stream_daily_event_counts(spark: SparkSession, source: str, events_table: str, counts_table: str,
                              checkpoint: str) -> DataFrame:
    """Run the counting stream over what has landed under ``source``; return the counts table."""
    query = (
        event_stream(spark, source).writeStream
        .foreachBatch(lambda df, _batch_id: count_batch(df, events_table, counts_table))
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_counts(spark, counts_table)
