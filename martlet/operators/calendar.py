"""The day axis of the mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.functions.time import as_date, days_between

# Day spines longer than this many days are spread over several partitions.
DAYS_PER_PARTITION = 100_000


def date_spine(spark: SparkSession, start, end, name: str = "report_date") -> DataFrame:
    """One row per calendar day from ``start`` to ``end``, both included.

    Empty when ``start`` is after ``end`` (never a backward sequence). Days are
    plain dates built from a row index, so the session time zone plays no part.
    """
    first = as_date(start)
    n = days_between(first, as_date(end))
    parts = max(1, n // DAYS_PER_PARTITION + (1 if n % DAYS_PER_PARTITION else 0))
    return spark.range(0, n, 1, parts).select(
        F.date_add(F.lit(first), F.col("id").cast("int")).alias(name)
    )
