"""Seeding a shop database: namespaces, generated tables and a load status."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlet.operators.reports import load_status
from martlet.plans.layout import cluster_events_by_day, cluster_orders_by_day
from martlet.sinks.storage import fs_path
from martlet.sources.generate import generate_events, generate_orders, generate_users

SOURCE_NAMESPACE = "shared_data"
SANDBOX_NAMESPACE = "sandbox"


def initialize_shop_database(spark: SparkSession, root: str, seed: int = 0, n_users: int = 10000,
                             n_events: int = 100000, n_orders: int = 50000, run_ts=None) -> DataFrame:
    """Create ``<root>/shared_data`` and ``<root>/sandbox``, store generated tables, report the load.

    Users are stored as they are; events and orders are stored laid out by
    day (partitioned by ``event_day`` / ``order_day``). The source namespace
    is for reading: jobs write to the sandbox. Returns the status line, with
    counts read back from the stored tables.
    """
    base = root.rstrip("/")
    src, sandbox = f"{base}/{SOURCE_NAMESPACE}", f"{base}/{SANDBOX_NAMESPACE}"
    fs, path = fs_path(spark, sandbox)
    fs.mkdirs(path)
    generate_users(spark, n_users, seed, run_ts).write.mode("overwrite").parquet(f"{src}/users")
    events = cluster_events_by_day(generate_events(spark, n_events, n_users, seed), f"{src}/events")
    orders = cluster_orders_by_day(generate_orders(spark, n_orders, n_users, seed), f"{src}/orders")
    users = spark.read.parquet(f"{src}/users")
    return load_status(users, events, orders)
