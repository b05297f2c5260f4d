"""Publishing the shop's data for practice without exposing a user."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlet.operators.events import first_ingested
from martlet.sinks import versioned
from martlet.sinks.storage import fresh_dir, remove_own
from martlet.sinks.tables import dense_index

USERS, EVENTS, ORDERS = "users", "events", "orders"


def _renumbered(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """``rows`` with the new number of each ``user_id``; NULL for users without one."""
    # rows without a user are left out of the join, which would gather them in one task
    named = rows.where("user_id IS NOT NULL").join(numbers, "user_id", "left")
    unnamed = rows.where("user_id IS NULL").withColumn("number", F.lit(None).cast("long"))
    return named.unionByName(unnamed).withColumn("user_id", F.col("number")).drop("number").select(*rows.columns)


def publish_practice_data(users: DataFrame, events: DataFrame, orders: DataFrame, path: str) -> DataFrame:
    """Replace the shared practice tables ``users``, ``events`` and ``orders`` at ``path`` together; returns the events.

    Users get numbers from 1 in a random order, the same in all three tables, and
    names and addresses made of these. Sessions get new names made with a key that
    is drawn for the run and kept nowhere. Properties, which may hold anything, are
    emptied. All else is as stored; each event stands once. Joins of the published
    tables match the same rows as joins of the stored ones.
    """
    spark, key = users.sparkSession, secrets.token_hex(32)
    stage = fresh_dir(spark, "practice")
    # the stored random order fixes the numbers, whichever task is repeated
    users.select("user_id").withColumn("_place", F.rand(secrets.randbits(62))).repartitionByRange("_place").sortWithinPartitions("_place").write.parquet(stage)
    numbers = dense_index(spark.read.parquet(stage), "number").select("user_id", (F.col("number") + 1).alias("number"))
    numbers.write.parquet(f"{stage}-numbers")
    numbers = spark.read.parquet(f"{stage}-numbers")

    name = F.concat(F.lit("user_"), F.col("user_id").cast("string"))
    session = F.substring(F.sha2(F.concat(F.lit(key), F.col("session_id")), 256), 1, 32)
    once = first_ingested(events, ["user_id", "event_type", "event_date", "platform", "session_id"])
    published = {
        USERS: _renumbered(users, numbers).withColumns({"username": name, "email": F.concat(name, F.lit("@example.com"))}),
        EVENTS: _renumbered(once, numbers).withColumns({"session_id": session, "properties": F.lit("{}")}),
        ORDERS: _renumbered(orders, numbers),
    }
    versioned.replace_together(published, path)
    remove_own(spark, stage)
    remove_own(spark, f"{stage}-numbers")
    return versioned.read_member(spark, path, EVENTS, published[EVENTS].schema)
