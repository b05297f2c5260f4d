"""Per-day event counts that close each day after a lateness bound.

A classic event-time pipeline: the watermark trails the latest
``event_date`` seen by the bound. Events are first grouped per day window
and ``event_id``, so copies of an event landed within the bound count once,
and then per day window; each day's count is emitted once, when the
watermark passes the end of the day (append mode), and rows arriving after
that are dropped. Both aggregations are partial on the map side, so even an
event landed a huge number of times reaches the state store as one row per
task. State holds only the days still open, so it stays bounded however
long the stream runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.time import instant, instant_day
from martlet.streaming.ingest import event_stream


def bounded_day_counts(stream: DataFrame, lateness: str = "2 days") -> DataFrame:
    """``event_day, event_count`` per closed day, from a stream of landed events."""
    per_event = (
        stream.withColumn("_at", instant(F.col("event_date")))
        .withWatermark("_at", lateness)
        .groupBy(F.window("_at", "1 day").alias("w"), "event_id")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        per_event.groupBy("w").agg(F.count(F.lit(1)).alias("event_count"))
        .select(instant_day(F.col("w.start")).alias("event_day"), "event_count")
    )


def stream_event_counts_with_lateness_bound(spark: SparkSession, source: str, target: str, checkpoint: str,
                                            lateness: str = "2 days") -> DataFrame:
    """Run the bounded counting stream over what has landed; return the closed days stored at ``target``."""
    query = (
        bounded_day_counts(event_stream(spark, source), lateness).writeStream
        .outputMode("append").format("parquet").option("path", target)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return spark.read.parquet(target).orderBy("event_day")
