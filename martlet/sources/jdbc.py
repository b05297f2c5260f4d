"""Parallel load of a table from a relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.schemas import USERS


def jdbc_load(spark: SparkSession, url: str, table: str, partition_column: str, lower: int, upper: int,
              partitions: int, properties: dict | None = None) -> DataFrame:
    """Read ``table`` in ``partitions`` parallel range queries on ``partition_column``.

    The bounds only split the work: the first and last ranges are open, so
    rows outside ``[lower, upper]`` (and NULL keys) still come back, and a
    different partition count returns the same rows.
    """
    return spark.read.jdbc(
        url, table, column=partition_column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=dict(properties or {}),
    )


def jdbc_load_users(spark: SparkSession, url: str, table: str = "shop_users", lower: int = 1,
                    upper: int = 1_000_000, partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """The users table from a database, split by ``user_id`` ranges, cast to the users schema."""
    df = jdbc_load(spark, url, table, "user_id", lower, upper, partitions, properties)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in USERS.fields])
