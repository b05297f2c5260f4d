"""Writing stored Parquet tables: whole datasets, day-clustered layouts, and appends with defaults.

Tables that change in place are kept by :mod:`martlet.sinks.versioned`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martlet.functions.time import ntz
from martlet.sinks.storage import fresh_dir, remove_own


def write_dataset(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the whole dataset at ``path`` (a rewrite replaces it) and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_clustered_by_day(df: DataFrame, path: str, time_column: str, day_column: str,
                           sort_columns: Sequence[str], tiebreak: str | None = None,
                           partitions: int | None = None) -> DataFrame:
    """Store ``df`` partitioned by the calendar day of ``time_column``, sorted within each day.

    Rows are range-partitioned on ``(day, *sort_columns, tiebreak, row
    position)`` and sorted within each task, so every file holds one
    contiguous, sorted slice of a day. A hot day, a hot user, or even a
    single row repeated millions of times is split across tasks by the range
    boundaries instead of landing in one: the row's position in its input
    split makes every key distinct. A read filtered on the day column
    touches only that day's folder. Every row is kept. Returns the stored
    table read back.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with_day = df.withColumn(day_column, F.to_date(F.col(time_column))).withColumn(
        "_pos", F.monotonically_increasing_id())
    order = [day_column, *sort_columns] + ([tiebreak] if tiebreak else [])
    (
        with_day.repartitionByRange(n, *[F.col(c).asc_nulls_last() for c in [*order, "_pos"]])
        .sortWithinPartitions(*[F.col(c).asc_nulls_last() for c in order])
        .drop("_pos")
        .write.mode("overwrite").partitionBy(day_column).parquet(path)
    )
    out = spark.read.parquet(path)
    return out.select(*df.columns, day_column)


def dense_index(df: DataFrame, name: str = "_i") -> DataFrame:
    """``df`` plus ``name``: a dense 0-based row number, computed without a global sort.

    Each row's position inside its partition comes from
    ``monotonically_increasing_id``; the per-partition counts (one row per
    partition, so bounded by the partition count, not the data) give each
    partition its starting offset. ``df`` must read the same rows into the
    same partitions each time it is evaluated, as a stored table does.
    """
    tagged = df.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_pos", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_pid", "inner")
        .withColumn(name, F.col("_offset") + F.col("_pos"))
        .drop("_pid", "_pos", "_offset")
    )


def append_with_defaults(batch: DataFrame, path: str, schema: T.StructType, defaults: dict,
                         serial_column: str) -> DataFrame:
    """Append ``batch`` to the stored table, filling columns it lacks.

    Columns absent from the batch take their default (a column present with
    an explicit NULL keeps the NULL). ``serial_column`` gets new ids above
    every stored id: the batch is staged so its rows and partitions are
    fixed, then numbered densely with :func:`dense_index`.
    Returns the stored table read back.
    """
    spark = batch.sparkSession
    stored = spark.read.schema(schema).parquet(path)
    top = stored.agg(F.max(serial_column)).first()[0] or 0

    stage = fresh_dir(spark, "append")
    batch.write.parquet(stage)
    staged = dense_index(spark.read.parquet(stage), "_i")
    present = set(batch.columns)
    out_cols = []
    for f in schema.fields:
        if f.name == serial_column:
            out_cols.append((F.lit(top + 1) + F.col("_i")).cast(f.dataType).alias(f.name))
        elif f.name in present:
            out_cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            value = defaults.get(f.name)
            literal = ntz(value) if isinstance(value, dt.datetime) else F.lit(value)
            out_cols.append(literal.cast(f.dataType).alias(f.name))
    staged.select(*out_cols).write.mode("append").parquet(path)
    remove_own(spark, stage)
    return spark.read.schema(schema).parquet(path)
