"""What each registered user did and bought, and which visit led to each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlet.functions.time import day_of
from martlet.operators.events import first_ingested
from martlet.operators.mart import COMPLETED


def user_profiles(users: DataFrame, events: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per user: country and sign-up, events and active days, orders and completed revenue.

    Facts count whenever they happened, also before the sign-up. Each event
    counts once, through its earliest-ingested row. Both facts are reduced to one
    row per user before they meet, so neither multiplies the other, and a user with
    a tenth of all events is one row in the join. Currencies are added as they are.
    """
    activity = first_ingested(events, ["user_id", "event_date"]).where("user_id IS NOT NULL")
    # a row per user and day first: the days of a very active user are then few rows
    days = activity.groupBy("user_id", day_of(F.col("event_date"))).agg(F.count("*").alias("n"), F.max("event_date").alias("last"))
    activity = days.groupBy("user_id").agg(
        F.sum("n").alias("total_events"), F.count("*").alias("active_days"), F.max("last").alias("last_event"))
    bought = orders.where("user_id IS NOT NULL").groupBy("user_id").agg(
        F.count("*").alias("total_orders"), F.max("order_date").alias("last_order"),
        F.sum(F.when(F.col("status") == COMPLETED, F.col("amount"))).alias("total_revenue"))
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint").alias(name)
    return users.join(activity, "user_id", "left").join(bought, "user_id", "left").select(
        "user_id", "username", "country", "signup_date", count("total_events"), count("active_days"), "last_event",
        count("total_orders"), "last_order", F.coalesce("total_revenue", F.lit(0)).cast("decimal(20,2)").alias("total_revenue"))


def attribute_orders(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Each order with its buyer's latest event on the order's day or earlier: ``order_id`` and four event columns.

    Among events of one time the largest ``event_id`` counts. Orders without a
    buyer, or whose buyer had no event yet, have NULLs.

    The latest event of each user and day is found first, so that a user has at
    most one row per day however many events; these are carried forward to the
    days with orders, and orders meet them by user and day.
    """
    visit = ["event_date", "event_id", "platform", "session_id"]
    seen = first_ingested(events, ["user_id", "event_date", "platform", "session_id"]).where("user_id IS NOT NULL")
    latest = seen.groupBy("user_id", day_of(F.col("event_date")).alias("day")).agg(F.max(F.struct(*visit)).alias("visit"))
    bought = orders.where("user_id IS NOT NULL").select("order_id", "user_id", day_of(F.col("order_date")).alias("day"))
    # an order day and an event day may be the same, so both sorts of row are brought to one per day
    days = latest.unionByName(bought.select("user_id", "day").distinct(), allowMissingColumns=True)
    days = days.groupBy("user_id", "day").agg(F.max("visit").alias("visit"))
    by_day = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = days.withColumn("visit", F.last("visit", ignorenulls=True).over(by_day))
    credited = bought.join(carried, ["user_id", "day"], "left").select("order_id", *[F.col(f"visit.{c}").alias(c) for c in visit])
    # guests are added afterwards: a join would gather them all under one NULL key
    guests = orders.where("user_id IS NULL").select("order_id")
    return credited.unionByName(guests, allowMissingColumns=True).select("order_id", "event_id", "event_date", "platform", "session_id")
