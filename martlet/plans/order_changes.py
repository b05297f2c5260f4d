"""Applying the shop database's change feed to the stored orders and the mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.time import day_of, ntz, run_timestamp
from martlet.operators.mart import orders_per_day
from martlet.plans.mart_jobs import read_mart, upsert_daily_metrics
from martlet.schemas import MART_COLUMNS, ORDERS
from martlet.sinks import versioned
from martlet.sinks.storage import fresh_dir, remove_own

ORDER_DAY = T.StructField("order_day", T.DateType())
DELETE = "delete"


def store_orders(orders: DataFrame, path: str) -> DataFrame:
    """Replace the stored orders at ``path``, a versioned table partitioned by ``order_day``."""
    dated = orders.select(*ORDERS.fieldNames()).withColumn(ORDER_DAY.name, day_of(F.col("order_date")))
    versioned.replace(dated.repartitionByRange(ORDER_DAY.name, "order_id"), path, ORDER_DAY)
    return versioned.read(orders.sparkSession, path, ORDERS, ORDER_DAY)


def apply_order_changes(changes: DataFrame, orders_path: str, mart_path: str, run_ts=None) -> DataFrame:
    """Bring the stored orders up to date with ``changes`` and correct the mart days concerned; returns the orders.

    ``changes`` has ``change`` (a number that grows with time), ``kind``
    (``delete``, or anything else for a new or changed order) and the order's
    columns. It may come in any order and repeat changes: each order becomes what
    its change of the highest number says. Only the days of orders that differ
    afterwards are rewritten. Of these, stored mart days get new order counts,
    revenue and means; their other figures, and all other days, stay.

    The mart is corrected from the new orders just before they replace the old
    ones. A job that stops in between finds the old orders when it is started
    again, and so repeats the same correction. Applying a feed twice changes
    nothing.
    """
    spark, run = changes.sparkSession, run_timestamp(run_ts)
    values = [c for c in ORDERS.fieldNames() if c != "order_id"]
    last = changes.groupBy("order_id").agg(F.max_by(F.struct("kind", *values), "change").alias("new"))
    stored = versioned.read(spark, orders_path, ORDERS, ORDER_DAY)
    old = stored.select("order_id", F.struct(*values).alias("old"))
    deleted, known = F.coalesce(F.col("new.kind") == DELETE, F.lit(False)), F.col("old").isNotNull()
    differs = reduce(lambda a, b: a | b, [~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in values])

    stage = fresh_dir(spark, "order-changes")
    last.join(old, "order_id", "left").where((deleted & known) | (~deleted & (~known | differs))).select(
        "order_id", *[F.col(f"new.{c}").alias(c) for c in values], deleted.alias("deleted"), known.alias("known"),
        day_of(F.col("old.order_date")).alias("old_day"), day_of(F.col("new.order_date")).alias(ORDER_DAY.name)).write.parquet(stage)
    differing = spark.read.parquet(stage)
    days = differing.where("known").select(F.col("old_day").alias(ORDER_DAY.name)).unionByName(
        differing.where("NOT deleted").select(ORDER_DAY.name)).distinct()
    # calendar days, so few that the driver can hold them
    touched = [day for (day,) in days.collect() if day is not None]

    def changed(rows: DataFrame) -> DataFrame:
        kept = rows.join(differing.select("order_id"), "order_id", "left_anti")
        new = differing.where("NOT deleted").select(*ORDERS.fieldNames(), ORDER_DAY.name)
        return kept.unionByName(new).repartition(ORDER_DAY.name, F.pmod(F.xxhash64("order_id"), F.lit(4)))

    def correct_mart(orders: DataFrame) -> None:
        fresh = orders_per_day(orders, min(touched), max(touched))
        measures = [c for c in fresh.columns if c != "report_date"]
        rows = read_mart(spark, mart_path).where(F.col("report_date").isin(touched)).drop(*measures, "created_at").join(fresh, "report_date", "left")
        rows = rows.fillna(0, measures).withColumn("created_at", ntz(run))
        upsert_daily_metrics(rows.select(*MART_COLUMNS), mart_path)

    if touched:
        versioned.rewrite(spark, orders_path, ORDERS, ORDER_DAY, days, changed, correct_mart)
    remove_own(spark, stage)
    return versioned.read(spark, orders_path, ORDERS, ORDER_DAY).select(*ORDERS.fieldNames())
