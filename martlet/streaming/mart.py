"""The daily-metrics mart kept current from the event and order streams.

Users are a table; events and orders stream in. The two streams are
unioned into one query, so a single writer owns the mart. Each micro-batch

1. merges its events into the ingested events table (one row per event)
   and appends its orders not yet stored to the orders table, both
   partitioned by day;
2. recomputes the mart rows of the days the batch touched, from those
   tables (partition-pruned to the touched span) and the users table;
3. upserts those rows into the stored mart by ``report_date``.

Rows are rebuilt, not incremented, so a replayed batch writes the same
values: restarts neither lose nor double-count, and a late row updates its
own day. Before the stream starts, every day of the range gets a row, so
idle days are present from the first moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.time import as_date, ntz, run_timestamp
from martlet.operators.mart import daily_metrics
from martlet.plans.mart_jobs import read_mart, upsert_daily_metrics
from martlet.schemas import EVENTS, MART_COLUMNS, MART_ROW, ORDERS
from martlet.sinks.storage import fresh_dir, path_exists, remove_own
from martlet.streaming.ingest import DAY, INGESTED, append_by_day, file_stream, merge_event_batch

ORDER_DAY = "order_day"
STORED_ORDERS = T.StructType(ORDERS.fields + [T.StructField(ORDER_DAY, T.DateType())])
KIND = "_kind"


def _empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def merge_order_batch(batch: DataFrame, target: str, days: set[dt.date] | None = None) -> None:
    """Append the batch's orders whose ``order_id`` is not stored yet, under their ``order_day``.

    Stored ids are checked within the batch's id range (only the id column,
    row groups skipped by their statistics), so a replayed batch adds nothing.
    ``days``, if given, receives the days of all rows of the batch.
    """
    spark = batch.sparkSession
    stage, seen = fresh_dir(spark, "orders"), Observation()
    # staged as it came: a replay may keep another copy of a repeated order, so the days of all copies count
    (batch.withColumn(ORDER_DAY, F.to_date("order_date"))
     .observe(seen, F.min("order_id").alias("lo"), F.max("order_id").alias("hi"), F.collect_set(ORDER_DAY).alias("days"))
     .write.parquet(stage))
    lo, hi = seen.get["lo"], seen.get["hi"]
    if days is not None:
        days.update(seen.get["days"])
    if lo is not None:
        new = spark.read.schema(STORED_ORDERS).parquet(stage).dropDuplicates(["order_id"])
        if path_exists(spark, target):
            stored = spark.read.schema(STORED_ORDERS).parquet(target).select("order_id").filter(
                F.col("order_id").between(F.lit(lo), F.lit(hi)))
            new = new.join(stored, "order_id", "left_anti").select(*STORED_ORDERS.fieldNames())
        append_by_day(new, target, ORDER_DAY, "order_id")
    remove_own(spark, stage)


# The columns of both streams, so that events and orders can share one stream.
_UNION_FIELDS = list({f.name: f for f in EVENTS.fields + ORDERS.fields}.values())


def _tagged(df: DataFrame, kind: str) -> DataFrame:
    present = set(df.columns)
    return df.select(
        F.lit(kind).alias(KIND),
        *[(F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
          for f in _UNION_FIELDS],
    )


class StreamingMart:
    """Paths and range of a streaming mart."""

    def __init__(self, spark: SparkSession, users: DataFrame, mart: str, events_table: str,
                 orders_table: str, start, end):
        self.spark, self.users = spark, users
        self.mart, self.events_table, self.orders_table = mart, events_table, orders_table
        self.start, self.end = as_date(start), as_date(end)

    def _events(self) -> DataFrame:
        if path_exists(self.spark, self.events_table):
            return self.spark.read.schema(INGESTED).parquet(self.events_table)
        return _empty(self.spark, INGESTED)

    def _orders(self) -> DataFrame:
        if path_exists(self.spark, self.orders_table):
            return self.spark.read.schema(STORED_ORDERS).parquet(self.orders_table)
        return _empty(self.spark, STORED_ORDERS)

    def initialize(self) -> None:
        """Give every day of the range a row, once, before the first batch."""
        if path_exists(self.spark, self.mart):
            return
        rows = daily_metrics(self.users, _empty(self.spark, INGESTED), _empty(self.spark, STORED_ORDERS),
                             self.start, self.end, events_deduplicated=True)
        upsert_daily_metrics(rows.withColumn("created_at", ntz(run_timestamp())), self.mart)

    def process(self, batch: DataFrame, _batch_id: int) -> None:
        events = batch.filter(F.col(KIND) == "event").select(*[f.name for f in EVENTS.fields])
        orders = batch.filter(F.col(KIND) == "order").select(*[f.name for f in ORDERS.fields])
        touched: set[dt.date] = set()
        merge_event_batch(events, self.events_table, touched)
        merge_order_batch(orders, self.orders_table, touched)
        # days of the range, so few that the driver can hold them; only their folders are read
        days = [day for day in touched if self.start <= day <= self.end]
        if not days:
            return
        ev, od = self._events().where(F.col(DAY).isin(days)), self._orders().where(F.col(ORDER_DAY).isin(days))
        rows = (
            daily_metrics(self.users, ev, od, min(days), max(days), events_deduplicated=True)
            .where(F.col("report_date").isin(days)).withColumn("created_at", ntz(run_timestamp()))
        )
        upsert_daily_metrics(rows.select(*MART_COLUMNS), self.mart)

    def read(self) -> DataFrame:
        return read_mart(self.spark, self.mart).select(*[f.name for f in MART_ROW.fields])


def stream_daily_metrics(spark: SparkSession, users: DataFrame, event_source: str, order_source: str,
                         root: str, start, end, checkpoint: str) -> DataFrame:
    """Keep a mart under ``root`` current from the two streams; run over what has landed; return it."""
    job = StreamingMart(spark, users, f"{root}/daily_metrics", f"{root}/events", f"{root}/orders", start, end)
    job.initialize()
    events = _tagged(file_stream(spark, event_source, EVENTS), "event")
    orders = _tagged(file_stream(spark, order_source, ORDERS), "order")
    query = (
        events.unionByName(orders).writeStream.foreachBatch(job.process)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return job.read()
