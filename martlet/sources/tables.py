"""Loading the shop tables.

A folder holds one Parquet dataset per table: ``shop_users``, ``shop_events``,
``shop_orders`` and the stored mart ``metrics_snapshot``. Each is read lazily
and only the columns a query uses are scanned.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

USERS = "shop_users"
EVENTS = "shop_events"
ORDERS = "shop_orders"
MART = "metrics_snapshot"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; a missing table raises, failing the caller's run."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


@dataclass
class ShopTables:
    """The source tables of one folder, read on first use."""

    spark: SparkSession
    folder: str

    @property
    def users(self) -> DataFrame:
        return read_table(self.spark, self.folder, USERS)

    @property
    def events(self) -> DataFrame:
        return read_table(self.spark, self.folder, EVENTS)

    @property
    def orders(self) -> DataFrame:
        return read_table(self.spark, self.folder, ORDERS)

    @property
    def mart(self) -> DataFrame:
        return read_table(self.spark, self.folder, MART)

    def path(self, name: str) -> str:
        return f"{self.folder.rstrip('/')}/{name}.parquet"
