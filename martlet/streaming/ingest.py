"""Exactly-once ingest of the landed event stream into a day-partitioned table.

Each micro-batch is merged by :func:`merge_event_batch`:

1. the batch is reduced to each event's earliest-ingested row;
2. events already stored are removed by an anti-join on ``event_id``
   against the stored ids within the batch's id range, whatever day they
   were stored under; only the id column is read, and Parquet row groups
   whose id range misses the batch's are skipped;
3. the remaining rows are appended under their own ``event_day``, however
   late they arrive. They are brought together by day and written once, so a
   day gets few files whatever the number of tasks, and one with many events
   is divided among tasks; each file is sorted by ``event_id`` so its
   row-group statistics stay narrow.

The stream reads in ingestion order, so the first stored copy of an event is
its earliest. A replayed batch (after a stop between the write and the
offset commit) finds its rows stored and appends nothing, so a restart from
the checkpoint neither loses nor duplicates events. The stored-id check is
exact for any copy; it reads little when the app's ids grow with time, as
sequential ids do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from martlet.operators.events import EVENT_COLUMNS, deduplicate_events
from martlet.schemas import EVENTS
from martlet.sinks.storage import fresh_dir, fs_path, path_exists, remove_own

DAY = "event_day"
INGESTED = T.StructType(EVENTS.fields + [T.StructField(DAY, T.DateType())])


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """The ingested events table: one row per event plus ``event_day``."""
    return spark.read.schema(INGESTED).parquet(path)


def append_by_day(rows: DataFrame, target: str, day: str, key: str) -> int:
    """Append ``rows`` to the table at ``target``, partitioned by ``day``; return how many there were.

    The rows of a day are brought together, so that it gets few files; each is sorted by ``key``.
    """
    appended = Observation()
    (rows.hint("rebalance", day).observe(appended, F.count(F.lit(1)).alias("rows"))
     .sortWithinPartitions(day, key).write.mode("append").partitionBy(day).parquet(target))
    return appended.get["rows"]


def merge_event_batch(batch: DataFrame, target: str, days: set[dt.date] | None = None) -> int:
    """Append the batch's events that are not stored yet; return how many were appended.

    ``days``, if given, receives the days of all events of the batch, stored
    before or not: after a stop, what depends on these days may still be behind.
    """
    spark = batch.sparkSession
    stage, seen = fresh_dir(spark, "ingest"), Observation()
    first = deduplicate_events(batch).withColumn(DAY, F.to_date("event_date"))
    first.observe(seen, F.min("event_id").alias("lo"), F.max("event_id").alias("hi"),
                  F.collect_set(DAY).alias("days")).write.parquet(stage)
    lo, hi = seen.get["lo"], seen.get["hi"]
    if days is not None:
        days.update(seen.get["days"])
    if lo is None:
        remove_own(spark, stage)
        return 0
    new = read_ingested(spark, stage)
    if path_exists(spark, target):
        stored_ids = read_ingested(spark, target).select("event_id").filter(
            F.col("event_id").between(F.lit(lo), F.lit(hi)))
        new = new.join(stored_ids, "event_id", "left_anti").select(*EVENT_COLUMNS, DAY)
    appended = append_by_day(new, target, DAY, "event_id")
    remove_own(spark, stage)
    return appended


def file_stream(spark: SparkSession, source: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet landed under ``source`` read as a stream, oldest files first.

    ``source`` is a folder the landing process adds files to, or a single
    file, which is watched through its folder with a name filter.
    """
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs, path = fs_path(spark, source)
    if fs.isFile(path):
        return reader.option("pathGlobFilter", path.getName()).parquet(path.getParent().toString())
    return reader.parquet(source)


def event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed events under ``source`` (a Parquet file or folder) read as a stream."""
    return file_stream(spark, source, EVENTS, max_files_per_trigger)


def start_event_ingest(stream: DataFrame, target: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Start the ingest of ``stream`` into ``target``; progress is kept in ``checkpoint``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it runs continuously. Restarting with the same checkpoint
    resumes from the recorded offsets.
    """
    writer = (
        stream.writeStream.foreachBatch(lambda df, _batch_id: merge_event_batch(df, target))
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def ingest_events(spark: SparkSession, source: str, target: str, checkpoint: str) -> DataFrame:
    """Ingest everything landed under ``source`` and return the stored table."""
    query = start_event_ingest(event_stream(spark, source), target, checkpoint)
    query.awaitTermination()
    return read_ingested(spark, target)
